"""The insults and the prose around them are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import toxicity as tx

INSULTS = ["grobnik", "smelk", "dumfritz"]


def corpus(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(20, 80))
        if i % 6 == 0:
            text[3:3] = rng.sample(INSULTS, 2)
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = corpus(900, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, INSULTS[0], "x")],
                                 "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(1, 0), (77777, 1), (None, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    scored = {r.doc_id: r for r in tx.score_toxicity(docs, labels).collect()}
    assert len(scored) == 903 and all(0 <= r.score <= 1 for r in scored.values())
    assert all((scored[i].score >= 0.5) == bool(y) for i, _, y in rows if i % 4 == 0)
    assert all(i != e.doc_id for i, r in scored.items() for e in r.evidence)
    assert len(scored[7].evidence) == 15  # clean texts have neighbours too
    assert scored[5000].score == scored[5001].score < 0.5 and scored[0].evidence[0].toxic == 1
    kept = tx.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, y in rows if not y} | {5000, 5001, None}


def test_index_finds_the_exact_neighbours(monkeypatch):
    monkeypatch.setattr(tx, "BLOCK", 7)
    rng, vectors = np.random.default_rng(0), []
    for _ in range(200):
        columns = rng.choice(30, rng.integers(1, 6), replace=False)
        weights = rng.integers(1, 4, len(columns)).astype(float)
        vectors.append((columns, weights / np.linalg.norm(weights)))
    dense = np.zeros((200, 30))
    for row, (columns, weights) in zip(dense, vectors):
        row[columns] = weights
    ids = rng.permutation(200)
    index = tx.BlockMaxIndex(vectors, ids, ids % 2, 30)
    for columns, weights in vectors[:60]:
        at, cosines = index.nearest(columns, weights, 9)
        query = np.zeros(30)
        query[columns] = weights
        want = sorted((-round(c, 12), i) for c, i in zip(dense @ query, ids) if c > 0)[:9]
        assert [i for _, i in want] == index.ids[at].tolist() and np.allclose([-c for c, _ in want], cosines)


@pytest.mark.parametrize("labelled", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_without_useful_labels(spark, labelled):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    labels = spark.createDataFrame(labelled, "doc_id bigint, toxic int")
    share = float(bool(labelled) and labelled[0][1])
    assert {r.score for r in tx.score_toxicity(docs, labels).collect()} == {share}
    assert tx.score_toxicity(docs.limit(0), labels).count() == 0


def test_scores_equal_a_plain_comparison_with_all_examples(spark):
    """Weights of TF-IDF by the formula, all pairs, and copies that must score alike."""
    rows = corpus(240, 4)
    rows += [(1000 + i, text, toxic) for i, text, toxic in rows[:30]]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = [(i, y) for i, _, y in rows if i % 3]
    got = {r.doc_id: r for r in tx.score_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()}
    texts, toxic = {i: t for i, t, _ in rows}, dict(labels)
    examples = {}
    for i in sorted(toxic):
        examples.setdefault(texts[i], [i, toxic[i]])
    share = sum(y for _, y in examples.values()) / len(examples)
    tested: Counter = Counter()
    hits: Counter = Counter()
    for text, (_, y) in examples.items():
        tested.update(terms := tx.distinct_terms(text))
        hits.update({t: y for t in terms})
    counts = {t: (n, hits[t]) for t, n in tested.items() if n > 2}
    speaking = tx.speaking_terms({t: c for t, c in counts.items() if c[1] > max(2, 2 * share * c[0])},
                                 len(counts), len(examples), round(share * len(examples)))
    assert speaking

    def vector(text: str) -> dict[str, float]:
        times = Counter(t for w in tx.words_of(text) for t in {w, w[:5] + "*"})
        found = {t: (1 + math.log(n)) * (1 - math.log(tested[t] / len(examples))) * (tx.EMPHASIS if t in speaking else 1)
                 for t, n in times.items() if t in speaking or t in tested and not t.endswith("*")}
        length = math.sqrt(sum(w * w for w in found.values()))
        return {t: w / length for t, w in found.items()}

    vectors = {text: vector(text) for text in texts.values()}
    for i, text in texts.items():
        near = sorted(((-round(sum(w * vectors[other].get(t, 0) for t, w in vectors[text].items()), 12), j, y)
                       for other, (j, y) in examples.items() if other != text))[:15]
        near = [(-c, y) for c, _, y in near if c < 0]
        want = (3 * share + sum(c * y for c, y in near)) / (3 + sum(c for c, _ in near))
        assert got[i].score == pytest.approx(want, abs=1e-6)
    assert all(got[i].score == got[1000 + i].score for i in range(30))
