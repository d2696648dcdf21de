"""Which columns of a feed determine others, as a station id does its name.

Comparing all pairs of columns on all lines would multiply the lines by a
hundred or more. The search therefore goes by levels, each of which rules out
pairs that can't qualify, and only the remaining ones are counted in full:

1. single columns: a determinant must repeat its values; a dependent must have
   several, but hardly more than the determinant, since each determinant value keeps
   only one of them;
2. lines with one in ``SHARE`` of the determinant's values: exceptions found there
   are exceptions among all lines too, so a pair with too many is out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import cut_lineage, work_path
from ridelake.sources.fact_store import read_table_as, write_table
from ridelake.sources.feed_lines import evaluate_once

SHARE = 16
# Longer values are compared by their SHA-256, which is longer than this.
LONGEST_VALUE = 40
PAIR = ["feed", "determinant", "dependent"]


def _cells(records: DataFrame) -> DataFrame:
    """Each line's ``values`` (NULL for an empty one) and their ``names`` (NULL for a name that isn't the column's own)."""
    lower = evaluate_once(records, F.transform("header_fields", F.lower).alias("lower"))
    # Few files head two columns alike, so names are rarely compared with each other.
    own = F.when(F.size(F.array_distinct("lower")) == F.size("lower"), F.col("lower")).otherwise(
        F.transform("lower", lambda n: F.when(F.size(F.filter("lower", lambda m: m == n)) == 1, n)))
    short = lambda v: F.when(v == "", None).when(F.length(v) <= LONGEST_VALUE, v).otherwise(F.sha2(v, 256))
    return lower.select("feed", own.alias("names"), F.transform("values", short).alias("values"))


def _promising_pairs(cells: DataFrame) -> DataFrame:
    """Pairs that single columns don't rule out, and ``both``, the lines with both values."""
    # Few sets of filled columns occur, so pairs are made from these and not from lines.
    filled = cut_lineage(cells.groupBy("feed", "names", F.transform("values", lambda v: v.isNotNull()).alias("filled")).count().select(
        "feed", "count", F.filter("names", lambda n, i: n.isNotNull() & F.get("filled", i)).alias("names")))
    both = filled.select("feed", "names", "count", F.explode("names").alias("determinant")).select(
        "feed", "determinant", "count", F.explode("names").alias("dependent")).where(
        "determinant <> dependent").groupBy(PAIR).agg(F.sum("count").alias("both"))
    # Values are counted by their column's number, which takes less memory than its feed and name.
    numbered = cut_lineage(filled.select("feed", F.explode("names").alias("name")).distinct().withColumn(
        "column", F.monotonically_increasing_id()))
    single = cells.select("feed", F.explode(F.arrays_zip("names", "values")).alias("cell")).select("feed", "cell.*").toDF(
        "feed", "name", "value").where("value IS NOT NULL").join(F.broadcast(numbered), ["feed", "name"])
    columns = cut_lineage(single.groupBy("column", "value").count().groupBy("column").agg(
        F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("repeated"),
        F.sum("count").alias("lines"), F.count("*").alias("values")).join(numbered, "column"))
    determinants = columns.select("feed", F.col("name").alias("determinant"), "repeated", F.col("values").alias("kept"))
    dependents = columns.where("values > 1").select("feed", F.col("name").alias("dependent"), "lines", "values")
    # Each dependent value beyond one for each determinant value is an exception, unless it stands only on lines without a determinant.
    exceptions = F.col("values") - (F.col("lines") - F.col("both")) - F.col("kept")
    return both.join(determinants, ["feed", "determinant"]).join(dependents, ["feed", "dependent"]).where(
        F.expr("2 * repeated >= both") & (100 * exceptions <= F.col("both"))).select(*PAIR, "both")


def _count_pairs(cells: DataFrame, pairs: DataFrame, share: int = 1) -> DataFrame:
    """``lines`` and those ``kept`` by each numbered ``pair``, and whether its dependent ``varies``, on
    lines with one in ``share`` of the determinant's values."""
    # Pairs of column names: their number depends on the headers, not on the lines.
    wanted = pairs.groupBy("feed").agg(F.collect_list(F.struct("pair", "determinant", "dependent")).alias("pairs")).withColumn(
        "columns", F.array_distinct(F.concat("pairs.determinant", "pairs.dependent")))
    place = lambda name: F.array_position("columns", name).cast("int") - 1
    wanted = wanted.select("feed", "columns", F.transform("pairs", lambda p: F.struct(
        p["pair"].alias("pair"), place(p["determinant"]).alias("x_at"), place(p["dependent"]).alias("y_at"))).alias("pairs"))
    # A line's values are looked up by name once, then by place for each pair.
    found = F.transform("columns", lambda c: F.get("values", F.array_position("names", c).cast("int") - 1))
    values = evaluate_once(cells.join(F.broadcast(wanted), "feed"), found.alias("found"))
    counted = values.select("found", F.inline("pairs")).select(
        "pair", F.get("found", "x_at").alias("x"), F.get("found", "y_at").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & (F.pmod(F.xxhash64("x"), F.lit(share)) == 0)).groupBy(
        "pair", "x", "y").agg(F.count("*").alias("n"))
    by_value = counted.groupBy("pair", "x").agg(
        F.sum("n").alias("lines"), F.max("n").alias("kept"), F.min("y").alias("least"), F.max("y").alias("most"))
    return by_value.where("lines > 1").groupBy("pair").agg(
        F.sum("lines").alias("lines"), F.sum("kept").alias("kept"),
        (F.min("least") != F.max("most")).alias("varies"))


def column_dependencies(records: DataFrame) -> DataFrame:
    """Pairs of a feed's columns of which one determines the other on 99% of lines.

    ``records`` are split lines (feed, header_fields, values). Column names are
    lower-cased; a column whose name a file's header holds twice is left out for that
    file. ``lines`` counts the lines with both values whose determinant value
    stands on two of them at least; these must be half of the lines with both
    values, with two different dependent values at least. ``strength`` is the share of
    them that agrees with the most frequent dependent value of their determinant value.
    """
    spark, path = records.sparkSession, work_path(records.sparkSession, "cells")
    cells = _cells(records)
    write_table(cells, path)  # as Parquet, which stores repeated names and values once
    cells = read_table_as(spark, path, cells)
    promising = cut_lineage(_promising_pairs(cells).withColumn("pair", F.monotonically_increasing_id()))
    # Without ``varies``, no values are compared here and so none are sorted.
    exceptions = _count_pairs(cells, promising, SHARE).select("pair", "lines", "kept")
    remaining = cut_lineage(promising.join(exceptions, "pair", "left").where(
        "100 * coalesce(lines - kept, 0) <= both").select("pair", *PAIR, "both"))
    strength = F.col("kept") / F.col("lines")
    return _count_pairs(cells, remaining).join(remaining, "pair").where(
        F.col("varies") & (2 * F.col("lines") >= F.col("both")) & (strength >= 0.99)).select(
        *PAIR, "lines", strength.alias("strength"))
