"""Load order over many partitions, small groups in sketches, clock checks and SQL measures."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from ridelake.operators import trip_analytics as ta
from ridelake.operators.facts import ordered_facts
from ridelake.plans import stored_fact_reports, trip_reports

TRIPS = ("file_id bigint, line_no int, feed string, company_name string, start_date timestamp, member_type string, "
         "ride_duration decimal(18,3), start_station string, end_station string, bike_number string")


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def test_sequence_over_many_partitions(spark, small_dir, many_partitions):
    rows = trip_reports.ordered_feed_facts(spark, small_dir).collect()
    first_null = lambda v: (v is not None, v if v is not None else 0)
    key = lambda r: (r.feed, first_null(r.ride_date and r.ride_date.timestamp()), first_null(r.ride_dow),
                     (r.member_type is not None, (r.member_type or "").encode()))
    assert len(rows) > 500
    assert [r.seq for r in sorted(rows, key=key)] == list(range(1, len(rows) + 1))


def test_sequence_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "feed string, ride_date timestamp, ride_dow int, member_type string")
    assert ordered_facts(empty).count() == 0


def test_small_groups_are_estimated_within_five_percent(spark):
    groups = spark.range(4000).select(F.col("id").alias("g"), (F.col("id") % 20 + 1).alias("n"))
    values = groups.select("g", "n", F.explode(F.sequence(F.lit(1), "n")).alias("v")).select(
        "g", "n", F.concat_ws("-", "g", "v").alias("bike"))
    off = values.groupBy("g", "n").agg(ta._estimated("bike").alias("e")).where("abs(e - n) > 0.05 * n")
    assert off.count() == 0


def _trip(i: int, duration, start="a", end="b", company="c", bike="1"):
    return (1, i, "f", company, None, None, None if duration is None else Decimal(duration), start, end, bike)


def test_speed_outliers(spark):
    durations = [100, 100, 101, 500, 20, "19.999", "20.001", 0, -5, None]
    rows = [_trip(i, d) for i, d in enumerate(durations)]
    rows += [_trip(20, 1, end="a"), _trip(21, 0, "x", "y"), _trip(22, 1, None), _trip(23, 900, "b", "a")]
    got = {r.line_no: r for r in ta.trip_speed_outliers(spark.createDataFrame(rows, TRIPS)).collect()}
    above = [Decimal(d) for d in durations if d is not None and Decimal(d) > 0]
    typical = median_low(above)
    assert set(got) == {i for i, d in enumerate(durations) if d is not None and Decimal(d) * 5 < typical}
    assert {(r.typical_duration, r.pair_trips) for r in got.values()} == {(typical, len(above))}


def test_measures_by_sql(spark):
    rows = [_trip(1, 1800, "s", "t"), _trip(2, 1801, "s", None, bike=None), _trip(3, None, None), _trip(4, 1, company="it's")]
    trips = spark.createDataFrame(rows, TRIPS)
    got = {r.column_value: tuple(r)[1:] for r in ta.ride_measures_by_sql(trips, "c", "start_station").collect()}
    assert got == {"s": (2, 1, 1, 1, 2, 1), None: (1, 0, 0, None, 1, 1)}
    assert ta.ride_measures_by_sql(trips, "it's", "feed").first().total_rides == 1
    assert ta.ride_measures_by_sql(trips, None, "feed").count() == 0
    with pytest.raises(ValueError):
        ta.ride_measures_by_sql(trips, "c", "1); --")


def test_dashboard_start_agrees_with_the_single_reports(spark, small_dir):
    rows = stored_fact_reports.dashboard_start(spark, small_dir).collect()
    frames = Counter(r.frame for r in rows)
    yearly = {(r.company_name, r.ride_year): r.total_rides for r in stored_fact_reports.yearly_rides(spark, small_dir).collect()}
    assert {(r.company_name, r[2]): r.total_rides for r in rows if r.frame == "yearly_rides"} == yearly
    assert frames["monthly_rides"] == stored_fact_reports.monthly_rides(spark, small_dir).count()


def test_cleaning_overwrites_the_store(spark, tmp_path):
    store = str(tmp_path / "facts")
    facts = spark.createDataFrame([(1, None), (1, None), (2, "x")], "total_rides bigint, member string")
    for column in ("company_name", "ride_date", "ride_dow", "total_rides_under_30min", "total_rides_greater_30min",
                   "total_duration_hours", "total_stations", "total_bikes"):
        facts = facts.withColumn(column, F.lit(1))
    facts.write.parquet(store)
    copies = stored_fact_reports.dedupe_store(spark, store)
    assert sorted(r.copies for r in copies.collect()) == [1, 2]
    assert spark.read.parquet(store).count() == 2 and "copies" not in spark.read.parquet(store).columns
