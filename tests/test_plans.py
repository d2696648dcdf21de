"""Physical plans: the shapes the library relies on for scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.operators.facts import hourly_facts
from ridelake.plans import trip_reports
from ridelake.session import work_path
from ridelake.sources.fact_store import read_facts, write_facts
from ridelake.sources.feed_lines import FeedTables, load_trips, split_records
from ridelake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_trip_queries(spark, small_dir):
    for job in (trip_reports.monthly_rider_mix_from_feeds, trip_reports.top_routes,
                trip_reports.bike_relocations, trip_reports.hourly_facts_company_grain):
        plan = plan_of(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_binding_reads_the_lines_once(spark, small_dir):
    trips = load_trips(FeedTables.read(spark, small_dir))
    trips.collect()
    final = plan_of(trips).split("== Initial Plan ==")[0]
    assert "ReadSchema: struct<file_id:bigint,line_no:int,feed:string,line:string>" in final
    reads = [line for line in final.splitlines() if "FileScan" in line and "feed_lines" in line]
    assert final.count("ReusedExchange") >= 1 and len(reads) == 1


def test_relocations_load_the_trips_once(spark, small_dir):
    moved = trip_reports.bike_relocations(spark, small_dir)
    assert moved.collect()
    final = plan_of(moved).split("== Initial Plan ==")[0]
    assert final.count("start_date, coalesce(") == 1  # where start times are read


def test_binding_keeps_all_cores_busy(spark, small_dir):
    tables, cores = FeedTables.read(spark, small_dir), spark.sparkContext.defaultParallelism
    for bound in (load_trips(tables), split_records(tables.lines)):
        assert bound.rdd.getNumPartitions() >= 4 * cores


def test_feed_filter_reaches_the_line_scan(spark, small_dir):
    trips = load_trips(FeedTables.read(spark, small_dir)).where(F.col("feed") == "cityloop-data")
    assert 'EqualTo(feed,cityloop-data)' in plan_of(trips)


def test_fact_aggregation_needs_one_exchange_over_trips(spark, small_dir):
    trips = load_trips(FeedTables.read(spark, small_dir)).checkpoint()
    classes = read_table(spark, small_dir, "rider_classes")
    plan = plan_of(hourly_facts(trips, classes, grain="feed"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" not in plan and "Sort [" not in plan


def test_fact_store_prunes_partitions(spark, small_dir):
    trips = load_trips(FeedTables.read(spark, small_dir))
    classes = read_table(spark, small_dir, "rider_classes")
    store = work_path(spark, "plan-store")
    write_facts(hourly_facts(trips, classes, grain="feed"), store, mode="append")
    year = read_facts(spark, store).where(F.col("ride_year") == 2018)
    plan = plan_of(year)
    assert "PartitionFilters: [isnotnull(ride_year" in plan and "(ride_year#" in plan
