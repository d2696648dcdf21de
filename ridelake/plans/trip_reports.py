"""Jobs that load trips from the delivered feed lines and analyse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import trip_analytics as ta
from ridelake.operators import (
    bikes_in_use, double_reports, duration_summaries, fleet_utilisation, opening_stock,
    station_directory as stations,
)
from ridelake.operators.facts import hourly_facts, ordered_facts
from ridelake.operators.feed_audit import replaced_deliveries
from ridelake.session import cut_lineage, ensure_utc, work_path
from ridelake.sources.feed_lines import FeedTables, classify_lines, load_trips, type_trips
from ridelake.sources.tables import FEED_FILES, RIDER_CLASSES, read_table


def trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical trips bound from the delivered feed lines of ``tables_dir``."""
    ensure_utc(spark)
    return load_trips(FeedTables.read(spark, tables_dir))


def rider_classes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RIDER_CLASSES, ["member_label", "rider_class"])


def hourly_facts_company_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_facts(trips_of(spark, tables_dir), rider_classes_of(spark, tables_dir),
                        grain="company")


def ordered_feed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed-grain facts with their raw label, numbered in load order. The
    fact aggregate is checkpointed first so numbering (which reads its input
    twice) does not recompute the trips."""
    facts = hourly_facts(trips_of(spark, tables_dir), rider_classes_of(spark, tables_dir),
                         grain="feed", keep_label=True)
    return ordered_facts(cut_lineage(facts))


def monthly_rider_mix_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.monthly_rider_mix_from_trips(trips_of(spark, tables_dir),
                                           rider_classes_of(spark, tables_dir))


def trip_rider_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.trip_rider_classes(trips_of(spark, tables_dir), rider_classes_of(spark, tables_dir))


def rider_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.rider_label_audit(trips_of(spark, tables_dir), rider_classes_of(spark, tables_dir))


def busiest_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.busiest_start_stations(trips_of(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.top_routes(trips_of(spark, tables_dir))


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.station_daily_net_flow(trips_of(spark, tables_dir))


def bike_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.bike_monthly_usage(trips_of(spark, tables_dir))


def fleet_size_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.fleet_size_monthly(trips_of(spark, tables_dir))


def fleet_size_monthly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.fleet_size_monthly_approx(trips_of(spark, tables_dir))


def active_stations_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.active_stations_monthly(trips_of(spark, tables_dir))


def active_stations_monthly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.active_stations_monthly_approx(trips_of(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.duration_histogram(trips_of(spark, tables_dir), rider_classes_of(spark, tables_dir))


def duration_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.duration_percentiles_approx(trips_of(spark, tables_dir),
                                          rider_classes_of(spark, tables_dir))


def frequent_routes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.frequent_routes(trips_of(spark, tables_dir))


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.round_trip_share(trips_of(spark, tables_dir))


def feed_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = FeedTables.read(spark, tables_dir)
    ensure_utc(spark)
    return ta.feed_month_coverage(load_trips(tables), tables.registry)


def new_stations_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.new_stations_first_seen(trips_of(spark, tables_dir))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.bike_relocations(trips_of(spark, tables_dir))


def repeated_trip_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.repeated_trip_signatures(trips_of(spark, tables_dir))


def station_rebalancing_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.station_rebalancing_needs(trips_of(spark, tables_dir))


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ta.trip_speed_outliers(trips_of(spark, tables_dir))


def ride_measures_by_sql(spark: SparkSession, tables_dir: str, company: str | None = "MetroCycle_Bayport",
                         column: str = "start_station") -> DataFrame:
    return ta.ride_measures_by_sql(trips_of(spark, tables_dir), company, column)


def timed_trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical trips with ``ride_seconds``, whatever unit their feed delivers."""
    ensure_utc(spark)
    tables = FeedTables.read(spark, tables_dir)
    trips = type_trips(classify_lines(tables), carry=("layout",))
    return bikes_in_use.with_ride_seconds(trips, tables.headers)


def peak_bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bikes_in_use.peak_bikes_in_use(timed_trips_of(spark, tables_dir))


def fleet_utilisation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From delivered files to whether a city needs more bicycles: files that a later
    delivery replaces are left out before the trips are summed."""
    files = read_table(spark, tables_dir, FEED_FILES, ["file_id", "feed", "object_key", "received_at"])
    current = timed_trips_of(spark, tables_dir).join(replaced_deliveries(files), "file_id", "left_anti")
    return fleet_utilisation.fleet_utilisation(current, rider_classes_of(spark, tables_dir))


def station_opening_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opening_stock.station_opening_stock(timed_trips_of(spark, tables_dir))


def match_trips_reported_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_reports.match_double_reports(trips_of(spark, tables_dir))


def nearby_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.nearby_stations(station_directory(spark, tables_dir))


def period_duration_percentiles(spark: SparkSession, tables_dir: str, first_day: str = "2018-04-01",
                                last_day: str = "2018-09-30") -> DataFrame:
    """Store the duration summaries of all trips, then answer the period from them."""
    path = work_path(spark, "duration-summaries")
    duration_summaries.write_duration_summaries(trips_of(spark, tables_dir), path)
    return duration_summaries.period_duration_percentiles(spark, path, first_day, last_day)


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    lines = classify_lines(FeedTables.read(spark, tables_dir), further=stations.STATION_COLUMNS)
    return stations.station_directory(type_trips(lines, further=tuple(stations.STATION_COLUMNS)))
