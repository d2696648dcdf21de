"""Reading delivered CSV files gives the same trips as the line table."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.sources.csv_files import load_csv_trips, read_csv_lines
from ridelake.sources.feed_lines import FeedTables, load_trips


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of at most 16 kB."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    yield
    spark.conf.set(key, before)


def test_files_read_in_parts_give_the_trips_of_the_line_table(spark, small_dir, small_parts):
    lines = pd.read_parquet(f"{small_dir}/feed_lines.parquet").drop_duplicates(
        ["file_id", "line_no"])
    root = tempfile.mkdtemp(prefix="ridelake-csv-")
    for fid, g in lines.groupby("file_id"):
        folder = os.path.join(root, g.feed.iloc[0])
        os.makedirs(folder, exist_ok=True)
        g = g.sort_values("line_no")
        assert list(g.line_no) == list(range(1, len(g) + 1))
        with open(os.path.join(folder, f"{fid}.csv"), "w", newline="") as fh:
            fh.write("\n".join(g.line) + "\n")
    tables = FeedTables.read(spark, small_dir)
    read = read_csv_lines(spark, f"{root}/*/*.csv", file_id=lambda path: F.regexp_extract(
        path, r"(\d+)\.csv$", 1).cast("bigint"))
    parts = read.groupBy("file_id").agg(F.count_distinct("part_start").alias("parts"))
    assert parts.agg(F.max("parts")).first()[0] > 1
    from_csv = load_csv_trips(read, tables.registry, tables.headers)
    from_table = load_trips(tables).drop("line_no")
    assert from_csv.columns == from_table.columns
    assert from_csv.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_csv).count() == 0
