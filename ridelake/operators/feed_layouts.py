"""Propose the layout of a new feed from the layouts of known ones.

A header that names a field tends to be spelt like that field's headers in other
feeds, and its column to hold values of the same shape. Columns are profiled on
the cluster; what is left to compare is one short row per header of a feed.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import cut_lineage
from ridelake.sources.feed_lines import CANONICAL_FIELDS, distinct_lines, feed_records, file_headers

# Shares of a column's values that match each pattern make up its profile.
VALUE_SHAPES = {
    "filled": ".",
    "whole": r"^\d+$",
    "long_number": r"^\d{5,}$",
    "decimal": r"^-?\d+\.\d+$",
    "time": r"^\d{1,4}[-/]\d{1,2}[-/]\d{1,4} ",
    "words": "[A-Za-z]",
    "blanks": r"[A-Za-z] [A-Za-z]",
}


def _shapes(value: Column) -> Column:
    """The names of the shapes that ``value`` has, as bits in the order of ``VALUE_SHAPES``.

    No number has a time's or a word's shape, so most values are settled by a pattern or two."""
    def bits(*names: str) -> Column:
        return sum((value.rlike(VALUE_SHAPES[n]).cast("int") * (1 << list(VALUE_SHAPES).index(n)) for n in names), F.lit(0))

    return (F.when(value.isNull(), 0)
            .when(value.rlike(VALUE_SHAPES["whole"]), bits("filled", "whole", "long_number"))
            .when(value.rlike(VALUE_SHAPES["decimal"]), bits("filled", "decimal"))
            .otherwise(bits("filled", "time", "words", "blanks")))


def header_profiles(lines: DataFrame) -> DataFrame:
    """Per feed and lower-cased header, the share of values of each shape (0 for
    a header without data lines).

    Values are counted by header and shapes, which leaves a few rows for each header.
    Only lines of a file have a header; saying so lets both branches share one read."""
    lines = lines.where(F.col("file_id").isNotNull())
    counted = feed_records(lines, keep_feed=True).groupBy(
        "feed", "column_name", _shapes(F.col("value")).alias("shapes")).agg(F.count(F.lit(1)).alias("n"))
    named = file_headers(distinct_lines(lines)).select(
        "feed", F.explode("header_fields").alias("column_name"), F.lit(0).alias("shapes"), F.lit(0).cast("bigint").alias("n"))
    shares = [F.coalesce(F.try_divide(F.sum(F.when(F.col("shapes").bitwiseAND(1 << bit) != 0, F.col("n")).otherwise(0)), F.sum("n")),
                         F.lit(0.0)).alias(name) for bit, name in enumerate(VALUE_SHAPES)]
    return counted.unionByName(named).withColumn("header", F.lower("column_name")).where(
        F.col("header") != "").groupBy("feed", "header").agg(*shares)


def _trigrams(header: str) -> set[str]:
    letters = "^" + re.sub(r"[\W_]", "", header) + "$"
    return {letters[i:i + 3] for i in range(len(letters) - 2)}


def _likeness(column, example) -> float:
    """Likeness of two headers' names (0 to 1) plus that of their values (0 to 1)."""
    a, b = _trigrams(column.header), _trigrams(example.header)
    apart = sum(abs(getattr(column, shape) - getattr(example, shape)) for shape in VALUE_SHAPES)
    return len(a & b) / max(1, len(a | b)) + max(0.0, 1 - apart)


def choose_headers(columns: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Give each field one of a feed's ``columns``, the most alike pairs first.

    ``known`` has the columns that hold a field in any feed; those of the same
    feed are ignored."""
    feed = columns.feed.iloc[0]
    examples = list(known[known.feed != feed].itertuples())
    scores = []
    for column in columns.itertuples():
        best = dict.fromkeys(CANONICAL_FIELDS, 0.0)
        for example in examples:
            best[example.field] = max(best[example.field], _likeness(column, example))
        scores += [(-score, field, column.header) for field, score in best.items()]
    chosen = {}
    for _, field, header in sorted(scores):
        if field not in chosen and header not in chosen.values():
            chosen[field] = header
    return pd.DataFrame([(feed, field, header) for field, header in chosen.items()],
                        columns=["feed", "field", "proposed_header"])


def propose_layouts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One header for each canonical field of every feed with at least six headers.

    A feed's own rows in ``headers`` are never used for it, so known feeds show how
    good the proposals are. Only the columns that ``headers`` lists, at most as many
    as it has rows, pass through the driver."""
    profiles = cut_lineage(header_profiles(lines))
    listed = headers.where(F.col("field").isin(*CANONICAL_FIELDS)).select(
        "feed", "field", F.lower("raw_header").alias("header")).distinct()
    known = profiles.join(listed, ["feed", "header"]).toPandas()
    enough = profiles.groupBy("feed").count().where(F.col("count") >= len(CANONICAL_FIELDS))
    return profiles.join(enough, "feed", "left_semi").groupBy("feed").applyInPandas(
        lambda columns: choose_headers(columns, known), "feed string, field string, proposed_header string")


def proposal_accuracy(proposals: DataFrame, headers: DataFrame) -> DataFrame:
    """Per field, the known feeds with a proposal and the share of right ones."""
    right = headers.select("feed", "field", F.lower("raw_header").alias("proposed_header"),
                           F.lit(1).alias("right")).distinct()
    return proposals.join(headers.select("feed").distinct(), "feed", "left_semi").join(
        right, ["feed", "field", "proposed_header"], "left").groupBy("field").agg(
        F.count(F.lit(1)).alias("feeds"), F.count("right").alias("right_proposals")).withColumn(
        "share_right", F.col("right_proposals") / F.col("feeds"))
