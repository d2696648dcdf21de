"""Deal a corpus into shards of exact sizes, in uniformly random order.

Rows lie in blocks and go to cells, the equal pieces of the shards. How many
rows each block sends to each cell is drawn first, from the distribution that a
uniform shuffle of all rows has (multivariate hypergeometric). Each block then
permutes its rows and deals them out by these counts, and each cell permutes
what it gets. All sizes are known before any text moves, so shards are exact and
slots have no gaps, without one task ever seeing a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import pack, unpack
from ridelake.session import cut_lineage

# Rows in a block or cell. Beyond MAX_SMALL_PIECES of them, pieces get larger first,
# up to LARGE_PIECE_ROWS, and then grow in number again.
PIECE_ROWS = 4000
MAX_SMALL_PIECES = 8192
LARGE_PIECE_ROWS = 2_000_000
# So many rows are drawn one by one.
FEW_ROWS = 64


def _pieces(rows: int) -> int:
    """Into how many pieces ``rows`` rows are cut."""
    return max(1, min(MAX_SMALL_PIECES, -(-rows // PIECE_ROWS)), -(-rows // LARGE_PIECE_ROWS))


def _split(rng: np.random.Generator, sizes: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` random rows fall to each of ``sizes``, drawn exactly at any size.

    Picking every row with the same chance gives about ``rows`` of them. The
    missing ones are then drawn from the rest in the same way, or the surplus
    from those picked. What is still to be drawn shrinks to about its square root
    each time.
    """
    taken, sign, left = np.zeros_like(sizes), 1, sizes
    while rows > FEW_ROWS:
        picked = rng.binomial(left, min(1.0, rows / int(left.sum())))
        taken += sign * picked
        surplus = int(picked.sum()) - rows
        if surplus > 0:
            left, rows, sign = picked, surplus, -sign
        else:
            left, rows = left - picked, -surplus
    places = rng.choice(int(left.sum()), rows, replace=False) if rows else np.empty(0, np.int64)
    cells = np.searchsorted(np.cumsum(left), places, side="right")
    return taken + sign * np.bincount(cells, minlength=len(sizes))


def sent_to_cells(block: int, block_ends: np.ndarray, cells: np.ndarray, seed: int) -> np.ndarray:
    """Rows that ``block`` sends to each of ``cells``.

    ``block_ends`` are running totals of the blocks' rows. Halves the blocks
    again and again, each time dealing the cells' places between both halves
    with a seed that the halving determines: all blocks agree on the whole
    matrix though each computes its own row only.
    """
    first, last = 0, len(block_ends)
    while last - first > 1:
        middle = (first + last) // 2
        start = int(block_ends[first - 1]) if first else 0
        lower = _split(np.random.default_rng([seed, first, last]), cells, int(block_ends[middle - 1]) - start)
        first, last, cells = (first, middle, lower) if block < middle else (middle, last, cells - lower)
    return cells


def _count_below(ends: str, value: str, length: int) -> Column:
    """How many numbers of the ascending array ``ends`` are less than ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(length.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(ends, found + step - 1) < F.col(value), found + step).otherwise(found))


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """The columns of ``docs``, and ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Shard sizes differ by one row at most, and every order of the rows is
    equally likely. All rows are dealt, repeated ones and those with NULLs or
    empty texts too; of equal rows it can't matter which is which. An empty
    input gives an empty result. Input columns named ``shard`` or ``slot`` are
    replaced.
    """
    key = F.xxhash64(F.lit(seed), *[f"`{name}`" for name, kind in docs.dtypes if "map<" not in kind])
    total = docs.count()
    blocks = _pieces(total)
    per_shard = -(-blocks // shards)
    block = F.pmod(key, F.lit(blocks)).cast("int")
    counts = cut_lineage(docs.groupBy(block.alias("block")).agg(F.count("*").alias("rows")))
    rows_of = {r.block: r.rows for r in counts.collect()}  # one for each piece
    block_ends = np.cumsum([rows_of.get(b, 0) for b in range(blocks)])
    shard_ends = [total * s // shards for s in range(shards + 1)]
    cells = np.diff([a + (b - a) * c // per_shard for a, b in zip(shard_ends, shard_ends[1:])
                     for c in range(per_shard)] + [total])

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sent = [np.cumsum(sent_to_cells(b, block_ends, cells, seed)) for b in part["block"]]
            yield pd.DataFrame({"block": part["block"], "sent": sent})

    dealt = counts.select("block").mapInPandas(deal, "block int, sent array<int>")
    # Equal rows get the same key; their first places tell them apart, so that copies scatter too.
    ranked = (pack(docs, row_key=key, block=block)
              .withColumn("first", F.expr("row_number() OVER (PARTITION BY block ORDER BY row_key)"))
              .withColumn("mixed", F.xxhash64(F.lit(seed + 1), "block", "first"))
              .withColumn("rank", F.expr("row_number() OVER (PARTITION BY block ORDER BY mixed)")))
    sent = ranked.join(dealt, "block").select(
        "packed_row", F.xxhash64(F.lit(seed + 2), "mixed").alias("again"),
        _count_below("sent", "rank", len(cells)).alias("cell"))
    placed = sent.withColumn("place", F.expr("row_number() OVER (PARTITION BY cell ORDER BY again)") - 1)
    shard = F.floor(F.col("cell") / per_shard).cast("int")
    # The shard's rows in the cells before this one.
    sizes = F.array(*[F.lit(b - a).cast("bigint") for a, b in zip(shard_ends, shard_ends[1:])])
    before = F.call_function("div", F.element_at(sizes, shard + 1) * F.pmod("cell", F.lit(per_shard)), F.lit(per_shard))
    return unpack(placed, docs.columns, shard=shard, slot=(F.col("place") + before).cast("bigint"))
