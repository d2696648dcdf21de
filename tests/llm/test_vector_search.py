from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import vector_search as vs

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def brute_force(rows: list, k: int) -> dict:
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = np.array(v, np.float32).astype(float)
    near = {}
    for q in usable:
        if q % 5 == 0:
            scores = [(-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            near[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return near


def found(df) -> dict:
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def recall(got: dict, want: dict) -> float:
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in near}) / len(near) for q, near in want.items() if near])


@pytest.mark.parametrize("lengths, hashes", [(False, 1), (True, 1), (False, 2)])
def test_finds_most_of_the_nearest(spark, monkeypatch, lengths, hashes):
    monkeypatch.setattr(vs, "WHOLE_ROWS", 50)  # so that buckets are searched
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 24 if hashes == 1 else 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if lengths:
        x *= rng.uniform(0.3, 3, (600, 1))
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    tables, probes = (16, 16) if hashes == 1 else (6, 60)
    got = found(vs.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=10,
                                   tables=tables, probes=probes, hashes=hashes))
    want = brute_force(rows, 10)
    assert set(got) == set(want) and recall(got, want) >= 0.9
    for q, near in got.items():
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(np.isclose(s, np.float32(x[q]).astype(float) @ np.float32(x[i]).astype(float), atol=1e-12) for i, s in near)


@pytest.mark.parametrize("spread, longest", [(0, 10), (0, 1.5), (0.7, 1)])
def test_vectors_of_other_lengths_hide_none(spark, spread, longest):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 64))
    x *= np.exp(spread * rng.normal(size=(3000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= longest
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    got = found(vs.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0))
    want = brute_force(rows, 20)
    assert all(len(got[q]) == 20 for q in want) and recall(got, want) >= 0.9


def test_queries_with_empty_buckets_get_all_their_rows(spark, monkeypatch):
    monkeypatch.setattr(vs, "WHOLE_ROWS", 5)  # so that buckets are searched
    rng = np.random.default_rng(6)
    x = 0.02 * rng.normal(size=(60, 32)) + np.eye(32)[3]
    x[::5] *= -1  # queries look away from most vectors
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)] + [(i, rng.normal(size=7).tolist(), "") for i in range(60, 72)]
    got = found(vs.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, tables=2, probes=2))
    want = brute_force(rows, 20)
    assert {q: len(near) for q, near in got.items()} == {q: len(near) for q, near in want.items()}
    assert recall(got, want) == 1


@pytest.mark.parametrize("bucket_rows", [20_000, 3])
def test_copies_ties_and_unusable_vectors(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(vs, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, 2.0, 0.5], "copy") for i in range(40)]
    rows += [(i, rng.normal(size=3).tolist(), "") for i in range(40, 70)]
    rows += [(70, None, ""), (75, [0.0, 0.0, 0.0], ""), (80, [1.0, None, 1.0], ""), (85, [float("nan"), 1.0, 1.0], ""),
             (90, [float("inf"), 1.0, 1.0], ""), (None, [1.0, 1.0, 1.0], ""), (95, [], ""), (100, [3.0, 1.0], ""), (5, [1.0, 2.0, 0.5], "copy")]
    got = found(vs.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=6, tables=12, probes=8))
    want = brute_force(rows, 6)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in n] for q, n in want.items() if n}


def test_empty_table(spark):
    assert vs.nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
