"""Delivery and data-quality jobs over the delivered feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import column_dependencies, feed_audit, feed_layouts
from ridelake.session import ensure_utc, work_path
from ridelake.sources.feed_lines import (
    FeedTables, classify_lines, feed_records, line_outcomes, raw_trip_fields, split_records, type_trips,
)
from ridelake.sources.fact_store import read_table_as, write_table
from ridelake.sources.tables import FEED_FILES, FEED_LINES, read_hourly_usage, read_table
from ridelake.plans.trip_reports import rider_classes_of, trips_of


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_FILES, ["file_id", "feed", "object_key", "received_at"])


def feed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = FeedTables.read(spark, tables_dir)
    return feed_audit.feed_catalog(tables.registry, _files(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.redelivered_files(_files(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.late_files(trips_of(spark, tables_dir), _files(spark, tables_dir))


def feed_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.feed_delivery_delay(trips_of(spark, tables_dir), _files(spark, tables_dir))


def dedupe_redelivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of first deliveries, written as a trip table and read back."""
    kept = feed_audit.dedupe_redelivered_trips(trips_of(spark, tables_dir),
                                               _files(spark, tables_dir))
    path = work_path(spark, "trips-first-delivery")
    write_table(kept, path)
    return read_table_as(spark, path, kept)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-aside lines with reasons, written to a quarantine table and read back."""
    ensure_utc(spark)
    bad = feed_audit.quarantine(classify_lines(FeedTables.read(spark, tables_dir)))
    path = work_path(spark, "quarantine")
    write_table(bad, path)
    return read_table_as(spark, path, bad)


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    outcomes = line_outcomes(classify_lines(FeedTables.read(spark, tables_dir)))
    return feed_audit.file_load_audit(_files(spark, tables_dir), outcomes)


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.feed_quality_summary(trips_of(spark, tables_dir),
                                           rider_classes_of(spark, tables_dir))


def unparsed_start_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.unparsed_start_times(raw_trip_fields(FeedTables.read(spark, tables_dir)))


def header_layout_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FeedTables.read(spark, tables_dir)
    return feed_audit.header_layout_by_file(t.lines, t.registry, t.headers)


def read_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, FEED_LINES, ["file_id", "line_no", "feed", "line"])
    return feed_records(lines)


def infer_feed_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    lines = read_table(spark, tables_dir, FEED_LINES, ["file_id", "line_no", "feed", "line"])
    return feed_audit.infer_column_types(feed_records(lines, keep_feed=True))


def reconcile_store_with_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.reconcile_rides(read_hourly_usage(spark, tables_dir), trips_of(spark, tables_dir),
                                      _files(spark, tables_dir))


def propose_feed_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = FeedTables.read(spark, tables_dir)
    return feed_layouts.propose_layouts(tables.lines, tables.headers)


def feed_layout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often proposed layouts are right for the feeds whose layout is known."""
    headers = FeedTables.read(spark, tables_dir).headers
    return feed_layouts.proposal_accuracy(propose_feed_layout(spark, tables_dir), headers)


def feed_column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns determine others, to understand a new feed before it is loaded."""
    lines = read_table(spark, tables_dir, FEED_LINES, ["file_id", "line_no", "feed", "line"])
    return column_dependencies.column_dependencies(split_records(lines))


def duration_units_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unit of each feed's durations: a wrong one makes riding hours 60 times too small."""
    ensure_utc(spark)
    lines = classify_lines(FeedTables.read(spark, tables_dir), further=feed_audit.END_TIME_COLUMN)
    return feed_audit.duration_units(type_trips(lines, further=tuple(feed_audit.END_TIME_COLUMN)))
