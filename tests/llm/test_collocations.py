from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ridelake.llm import collocations


def plain(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1)
                                         for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = [p for p, n in f.items() if len(p) > 1 and n >= least]
        inner = Counter()
        for p in frequent:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i:i + n]] = max(inner[p[i:i + n]], f[p])
        found = []
        for p in frequent:
            if 100 * inner[p] < 50 * f[p]:
                score, _, l, r = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total, -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 2000), (3, 5), (2, 50), (4, 50)])
def test_equals_plain_counts(spark, longest, top):
    rng = random.Random(longest)
    words = [f"w{i}" for i in range(25)] + ["É", "the", "THE", "new\x0byork", "\x1f"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))
        if i % 3 == 0:
            text += " Rio de Janeiro "
        rows.append((rng.choice(["en", "en", "de", None]), text))
    rows += [("en", None), ("xx", ""), ("yy", "..."), ("zz", "once only")] + [("en", "same text again")] * 30
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n bigint, w1 string")
    found = collocations.find_collocations(docs, longest, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, longest, 10, top)


def test_counts_beyond_64_bits(spark):
    """Squares of a million times a million don't fit a long; the scores stay exact."""
    docs = spark.createDataFrame([("en", "a b " * 3_000_000)], "lang string, text string")
    got = collocations.find_collocations(docs, longest=2).collect()
    n = 3_000_000
    assert [(r.phrase, r.a, r.score) for r in sorted(got, key=lambda r: r.rank)] == [("a b", n, 1_000_000), ("b a", n - 1, 10**6 * (n - 1)**2 // n**2)]


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert collocations.find_collocations(docs).count() == 0
    assert collocations.find_collocations(docs.limit(0)).count() == 0
