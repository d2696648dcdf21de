"""Trips straight from delivered CSV files.

Companies deliver CSV files into one folder (bucket) per feed. Spark reads
large files in several parts at once, so a line's number in its file isn't
known, and binding doesn't need it: a file's header is the first line of its
first part, and the header line itself is skipped like any repeated header.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.csv_text import split_unquoted, strip_carriage_return
from ridelake.sources.feed_lines import FeedTables, bind_lines, type_trips


def feed_of_parent_folder(path: Column) -> Column:
    """The feed named by the folder a file sits in (``.../<feed>/<file>.csv``)."""
    return F.element_at(F.split(path, "/"), -2)


def read_csv_lines(spark: SparkSession, paths: str | list[str],
                   feed: Callable[[Column], Column] = feed_of_parent_folder,
                   file_id: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Lines of CSV files: file_id, feed, line, part_start (byte offset of the
    part that holds the line) and position (ascending within a part).

    ``feed`` and ``file_id`` derive both from a file's path. Only a line feed
    ends a line, so carriage returns stay (binding drops them) and every line is
    a record even if it leaves a quote open.
    """
    path = F.col("_metadata.file_path")
    return spark.read.text(paths, lineSep="\n").select(
        file_id(path).alias("file_id"), feed(path).alias("feed"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("part_start"),
        F.monotonically_increasing_id().alias("position"))


def csv_headers(lines: DataFrame) -> DataFrame:
    """Header line of each file, with the columns of ``feed_lines.file_headers``."""
    first = lines.where(F.col("part_start") == 0).groupBy("file_id", "feed").agg(
        F.min_by("line", "position").alias("line"))
    text = strip_carriage_return(F.col("line"))
    fields = split_unquoted(text)
    return first.select("file_id", "feed", text.alias("header_text"), fields.alias("header_fields"),
                        F.size(fields).alias("header_width"))


def load_csv_trips(lines: DataFrame, registry: DataFrame, headers: DataFrame) -> DataFrame:
    """Canonical trips, without line_no, of the files read by ``read_csv_lines``.

    Equal trips on different lines each give a row. Lines meet their header in a
    join on the file, whose large files adaptive execution splits.
    """
    data = lines.select("file_id", F.lit(None).cast("int").alias("line_no"), "feed", "line",
                        strip_carriage_return(F.col("line")).alias("text"))
    bound = bind_lines(data, csv_headers(lines), FeedTables(lines, registry, headers))
    return type_trips(bound).drop("line_no")
