from __future__ import annotations

import random

import numpy as np
import pytest

from ridelake.llm import contamination as ct

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghijklmnoprstuvw", k=RNG.randint(2, 9))) for _ in range(300)]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(1, len(text) - 1)
        text = text[:at] + rng.choice(["", "z", "zq"[:1] + text[at]]) + text[at + 1:]
    return text


def fewest_edits(pattern: str, text: str) -> int:
    letters, along = np.array(list(text)), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, a in enumerate(pattern, 1):
        new = np.append(i, np.minimum(row[:-1] + (letters != a), row[1:] + 1))
        row = np.minimum.accumulate(new - along) + along
    return row.min()


def test_every_window_within_the_budget_is_found():
    rng = random.Random(2)
    items = [prose(rng, n) for n in (12, 20, 45, 3)] + ["tiny"]
    index = ct.PassageIndex(items)
    for trial in range(60):
        item = rng.choice(items[:3])
        text = prose(rng, rng.randint(0, 60)) + " " + edited(rng, item, rng.randint(0, 14)) + " " + prose(rng, rng.randint(0, 60))
        got = {}
        for window, _, edits in zip(*index.find(ct._codes(text))):
            got[window] = min(edits, got.get(window, 99))
        for i, item in enumerate(items):
            for w in range(index.counts[i]):
                least = fewest_edits(item[w:w + ct.WINDOW], text)
                assert got.get(index.begins[i] + w) == (least if least <= index.edits[i] else None)


def test_excerpts_are_found_wherever_they_are_cut(spark):
    rng = random.Random(4)
    item = prose(rng, 45)
    cuts = list(range(len(item) - 79))
    docs = [(at, f"{prose(rng, 20)} {item[at:at + 80]} {prose(rng, 20)}") for at in cuts]
    found = ct.find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in found) == cuts and {r.edits for r in found} == {0}


def test_banded_distance():
    rng = random.Random(1)
    for _ in range(50):
        pattern = prose(rng, 6)[:30].ljust(30, "x")
        text = ("#" * 6 + edited(rng, pattern, 3))[:42].ljust(42, "#")
        got = ct.banded_distances(ct._codes(pattern)[None], ct._codes(text)[None])[0]
        assert got == fewest_edits(pattern, text)


@pytest.mark.parametrize("text_chars, benchmark_chars", [(1_000_000, 10_000_000), (300, 200)])
def test_documents(spark, monkeypatch, text_chars, benchmark_chars):
    monkeypatch.setattr(ct, "TEXT_CHARS", text_chars)
    monkeypatch.setattr(ct, "BENCHMARK_CHARS", benchmark_chars)
    rng = random.Random(6)
    items = [(i, prose(rng, 40)) for i in range(6)] + [(6, None), (7, ""), (0, None), (None, prose(rng, 30))]
    docs = [(i, prose(rng, rng.choice([5, 100, 2000])), i) for i in range(30)]
    leaks = [(100, prose(rng, 900) + ". " + items[0][1].upper().replace(" ", ", ") + "! " + prose(rng, 400), 0),
             (101, items[1][1], 1), (102, items[2][1][60:190], 2), (103, items[9][1], 3), (104, items[3][1] + "\n" + items[4][1], 4)]
    odd = [(200, None, 5), (201, "", 6), (101, items[1][1], 1), (None, prose(rng, 50), 7), (202, "w" * 100_000, 8)]
    docs = spark.createDataFrame(docs + leaks + odd, "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in ct.find_passages(docs, benchmark).collect()}
    assert set(found) == {(100, 0), (101, 1), (102, 2), (103, None), (104, 3), (104, 4)}
    assert found[100, 0].coverage == found[101, 1].coverage == 1 and 0 < found[102, 2].coverage < 1
    kept = ct.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(30), 200, 201, 202, None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, prose(RNG, 30))], "item_id bigint, text string")
    assert ct.find_passages(docs.limit(0), items).count() == 0
    assert ct.find_passages(docs, items.limit(0)).count() == 0
