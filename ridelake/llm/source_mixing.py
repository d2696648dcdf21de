"""Mix the sources of a corpus to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate, so each source takes its target share of the
mixed corpus on average while every document is drawn by itself: no global
sampling state, and the same draw when a lost task runs again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import broadcast_up_to, pack, text_or_empty, unpack, utf8_bytes
from ridelake.session import cut_lineage

# A rate above this is drawn as a sum of Poisson numbers with smaller means,
# whose probabilities a double can hold.
MAX_MEAN = 32.0
# Far enough out that a Poisson number with mean MAX_MEAN exceeds it with
# probability below 2**-53, the finest step of a uniform draw.
MAX_COUNT = 100
BROADCAST_SOURCES = 10_000


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """``source``, its ``source_bytes`` (UTF-8 bytes of text, plus one a document) and ``rate``.

    The mixed corpus is ``epochs`` times as large as the input, and a source's
    expected share of it is its weight over the sum of weights. ``weights``
    maps sources to weights (a source that isn't named gets none); without it a
    source's weight is its size to the power ``smoothing``, which lifts small
    sources. A NULL source is a source of its own, named None in ``weights``.
    """
    sizes = docs.groupBy("source").agg(F.sum(utf8_bytes(text_or_empty()) + 1).alias("source_bytes"))
    if weights is None:
        weight = F.pow("source_bytes", F.lit(float(smoothing)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    weighted = cut_lineage(sizes.withColumn("weight", weight))
    all_bytes, all_weight = weighted.agg(F.sum("source_bytes"), F.sum("weight")).first()
    per_weight = epochs * all_bytes / all_weight if all_weight else 0.0
    return weighted.select("source", "source_bytes",
                           (F.col("weight") * per_weight / F.col("source_bytes")).alias("rate"))


def _at_most(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson number X, as an array."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def add(so_far: Column, k: Column) -> Column:
        term = so_far["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(
            so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_COUNT)), start, add, lambda all_: all_["sums"])


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that the hash of ``parts`` determines."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.7,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixed corpus in random order: the columns of ``docs``, and ``copy``
    (1, 2, ... within a document) and ``rate``, the source's repetition rate.

    See ``source_rates`` for the weights. Documents of a rate below one may be
    left out, that is what down-weighting means. A NULL or empty text is drawn
    like any other; rows that are equal in ``doc_id`` and ``text`` draw the same
    count. An empty input gives an empty result. Input columns named ``copy``
    or ``rate`` are replaced.
    """
    rates = source_rates(docs, weights, smoothing, epochs).where("rate > 0")
    draws = F.ceil(F.col("rate") / MAX_MEAN).cast("int")
    rates = cut_lineage(rates.withColumn("draws", draws).select(
        F.col("source").alias("of_source"), "rate", "draws",
        _at_most(F.col("rate") / F.col("draws")).alias("at_most")))
    rows = pack(docs, source=F.col("source"), row_hash=F.xxhash64(F.lit(seed), "doc_id", "text"))
    drawn = rows.join(broadcast_up_to(rates, BROADCAST_SOURCES), F.expr("source <=> of_source"))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda total, draw: total + F.size(F.filter(
            "at_most", lambda p: p < _uniform(F.col("row_hash"), draw))))
    copies = (drawn.withColumn("count", count).where("count > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "row_hash", "copy")))
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    return unpack(shuffled, docs.columns, copy=F.col("copy"), rate=F.col("rate"))
