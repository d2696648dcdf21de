from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import sharding
from ridelake.llm.source_mixing import _at_most, mix_sources, source_rates

SCHEMA = "doc_id bigint, text string, source string, shard string, Copy int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i}" * (i % 7), "big" if i % 3 else "small", "x", i) for i in range(6000)]
    rows += [(None, None, None, None, None), (1, "text 1", "big", "x", 1), (1, "text 1", "big", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_poisson_probabilities(spark):
    sums = spark.range(1).select(_at_most(F.lit(2.5)).alias("p")).first().p
    want, term = [], np.exp(-2.5)
    for k in range(5):
        want.append(term + (want[-1] if want else 0))
        term *= 2.5 / (k + 1)
    assert np.allclose(sums[:5], want) and abs(sums[-1] - 1) < 1e-12


def test_sources_reach_their_weights(docs):
    mixed = mix_sources(docs, {"small": 3.0, "big": 1.0}, epochs=2.0, seed=4)
    size = {r.source: r.size for r in mixed.groupBy("source").agg(
        F.sum(F.octet_length("text") + 1).alias("size")).collect()}
    assert set(size) == {"small", "big"}
    assert abs(size["small"] / sum(size.values()) - 0.75) < 0.02
    assert abs(sum(size.values()) / docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] - 2) < 0.1


def test_copies_follow_the_poisson_distribution(docs):
    rate = {r.source: r.rate for r in source_rates(docs, {"small": 1.0}, epochs=1.0).collect()}["small"]
    drawn = Counter(r.doc_id for r in mix_sources(docs, {"small": 1.0}).collect())
    counts = [drawn.get(i, 0) for i in range(0, 6000, 3)]
    assert abs(np.mean(counts) - rate) < 0.15 and abs(np.var(counts) - rate) < 0.4


def test_high_rates_are_sums_of_draws(docs):
    one = docs.where("doc_id = 3000").withColumn("source", F.lit("one"))
    both = docs.where("doc_id > 3000").unionAll(one)
    copies = mix_sources(both, {"one": 1.0}, seed=1)
    rate = source_rates(both, {"one": 1.0}).where("source = 'one'").first().rate
    assert rate > 500 and abs(copies.count() - rate) < 6 * rate ** 0.5


def test_mixing_is_repeatable_and_replaces_clashing_columns(docs):
    first, again = (mix_sources(docs, seed=9).drop("rate") for _ in range(2))
    assert first.columns == ["doc_id", "text", "source", "shard", "copy"]
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_shards_are_exact_and_without_gaps(docs, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 300)
    placed = sharding.shard_rows(docs, shards=7, seed=2)
    assert placed.columns == ["doc_id", "text", "source", "Copy", "shard", "slot"]
    rows = placed.collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    order = [r.doc_id or 0 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05


def test_communication_matrix_adds_up():
    blocks, cells = np.array([5, 0, 17, 9, 30]), np.array([20, 21, 20])
    rows = np.array([sharding.sent_to_cells(b, np.cumsum(blocks), cells, 3) for b in range(5)])
    assert (rows >= 0).all() and (rows.sum(0) == cells).all() and (rows.sum(1) == blocks).all()


def test_communication_matrix_has_the_distribution_of_a_shuffle():
    rng, blocks, cells = np.random.default_rng(0), np.array([6, 4, 10]), np.array([10, 10])
    drawn = [sharding.sent_to_cells(0, np.cumsum(blocks), cells, s)[0] for s in range(4000)]
    plain = [(rng.permutation(20)[:6] < 10).sum() for _ in range(4000)]
    assert np.abs(np.bincount(drawn, minlength=7) - np.bincount(plain, minlength=7)).max() < 200


@pytest.mark.parametrize("few", [0, 64])
def test_large_draws_have_the_hypergeometric_distribution(monkeypatch, few):
    monkeypatch.setattr(sharding, "FEW_ROWS", few)
    rng, sizes = np.random.default_rng(1), np.array([700, 0, 300, 1000])
    drawn = np.array([sharding._split(rng, sizes, 500) for _ in range(20_000)])
    plain = rng.multivariate_hypergeometric(sizes, 500, size=20_000)
    assert (drawn.sum(1) == 500).all() and (drawn >= 0).all() and (drawn <= sizes).all()
    assert np.allclose(drawn.mean(0), plain.mean(0), atol=0.5)
    assert np.allclose(np.cov(drawn.T), np.cov(plain.T), atol=4)


def test_billions_of_rows_add_up():
    sizes = np.array([3 * 10**12, 10**12, 5, 2 * 10**8])
    taken = sharding._split(np.random.default_rng(1), sizes, 2 * 10**12)
    assert taken.sum() == 2 * 10**12 and abs(taken[0] / taken[1] - 3) < 0.001 and taken[2] <= 5
    assert (sharding._split(np.random.default_rng(1), sizes, int(sizes.sum())) == sizes).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == 0
    assert sharding.shard_rows(empty).count() == 0
