"""Trip binding from raw feed lines, checked against a row-by-row brute-force Python loader."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.functions.csv_text import FIELD_PATTERN, split_fields
from ridelake.operators.facts import hourly_facts
from ridelake.sources.feed_lines import FeedTables, classify_lines, feed_records, load_trips
from ridelake.sources.tables import read_table
from tests import brute_force as ref

TRIP_COLS = ["file_id", "line_no", "feed", "company_name", "start_date", "member_type",
             "ride_duration", "start_station", "end_station", "bike_number"]


def _spark_trips(spark, tables_dir):
    rows = load_trips(FeedTables.read(spark, tables_dir)).collect()
    return {(r.file_id, r.line_no): tuple(r[c] for c in TRIP_COLS) for r in rows}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_trips_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = _spark_trips(spark, tables_dir)
    expected = {(t["file_id"], t["line_no"]): tuple(t[c] for c in TRIP_COLS)
                for t in ref.load_trips(tables_dir)}
    assert set(got) == set(expected)
    diffs = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not diffs, diffs[:5]


def test_every_data_line_is_a_trip_or_set_aside(spark, small_dir):
    tables = FeedTables.read(spark, small_dir)
    classified = classify_lines(tables)
    lines = tables.lines.where(F.col("line_no") > 1).select("file_id", "line_no").distinct()
    assert classified.count() == lines.count()
    reasons = {r.reason for r in classified.select("reason").distinct().collect()}
    assert reasons <= {None, "unregistered_feed", "no_layout", "blank", "repeated_header",
                       "field_count"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hourly_facts_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    classes_df = read_table(spark, tables_dir, "rider_classes")
    classes = {r.member_label: r.rider_class for r in classes_df.collect()}
    trips = load_trips(FeedTables.read(spark, tables_dir))
    for method in ("sets", "count"):
        facts = hourly_facts(trips, classes_df, grain="feed", distinct=method)
        got = sorted(map(tuple, facts.collect()), key=repr)
        expected = sorted(ref.hourly_facts(ref.load_trips(tables_dir), classes), key=repr)
        assert got == expected


def test_feed_records_positions_and_names(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines")
    recs = feed_records(lines)
    one = recs.where(F.col("line_no") == 2).limit(50).collect()
    assert one and all(r.position >= 1 for r in one)
    head = {(r.file_id, r.line_no) for r in one}
    assert len(head) >= 1
    pdf = pd.read_parquet(f"{small_dir}/feed_lines.parquet").drop_duplicates(["file_id", "line_no"])
    fid, no = next(iter(head))
    header = ref.split(pdf[(pdf.file_id == fid) & (pdf.line_no == 1)].line.iloc[0].rstrip("\r"))
    values = ref.split(pdf[(pdf.file_id == fid) & (pdf.line_no == no)].line.iloc[0].rstrip("\r"))
    got = {r.position: (r.column_name, r.value) for r in
           recs.where((F.col("file_id") == fid) & (F.col("line_no") == no)).collect()}
    assert got == {i + 1: (h, v if v != "" else None) for i, (h, v) in enumerate(zip(header, values))}


def test_typing_options_convert_minutes_and_separators(spark):
    from ridelake.sources.feed_lines import TypingOptions, type_trips
    # Made-up lines for the test: one minute-based feed and one with a thousands separator.
    rows = [(1, 2, "m", "M", "rename", 'x,"45",1,2,3,Member,2019-01-01 10:00'),
            (2, 2, "s", "S", "rename", 'x,"1,801.0",1,2,3,Member,2019-01-01 10:00')]
    from ridelake.functions.csv_text import split_fields
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, feed string, company_name string, "
                               "parse_mode string, text string")
    bound = df.select("*", split_fields(F.col("text")).alias("fields"),
                      F.lit(None).cast("string").alias("reason"),
                      F.lit(2).alias("pos_ride_duration"), F.lit(3).alias("pos_start_station"),
                      F.lit(4).alias("pos_end_station"), F.lit(5).alias("pos_bike_number"),
                      F.lit(6).alias("pos_member_type"), F.lit(7).alias("pos_start_date"))
    plain = {r.feed: r.ride_duration for r in type_trips(bound).collect()}
    assert plain["m"] == 45 and plain["s"] is None
    opts = TypingOptions(minute_feeds=("m",), thousands_separator_feeds=("s",))
    fixed = {r.feed: r.ride_duration for r in type_trips(bound, opts).collect()}
    assert fixed["m"] == 2700 and fixed["s"] == 1801


def test_lines_meet_their_headers_without_being_sorted(spark, small_dir):
    trips = load_trips(FeedTables.read(spark, small_dir))
    assert "SortMergeJoin" not in trips._jdf.queryExecution().executedPlan().toString()


def test_lines_without_quotes_split_as_the_pattern_splits_them(spark):
    texts = ["", ",", "a", ",a,,b,", "a b, c", 'a,"b,""c",d', "é,\r"]
    both = spark.createDataFrame([(t,) for t in texts], "line string").select(
        split_fields(F.col("line")).alias("got"), F.regexp_extract_all("line", F.lit(FIELD_PATTERN), 1).alias("want"))
    assert all(r.got == r.want for r in both.collect())
