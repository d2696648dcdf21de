"""Reports and dashboard data over the stored hourly facts (``hourly_usage``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import level_changes, reports, selections
from ridelake.sources.tables import read_hourly_usage
from ridelake.session import cut_lineage, ensure_utc, work_path


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_hourly_usage(spark, tables_dir)


def monthly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_rides(_facts(spark, tables_dir))


def yearly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_rides(_facts(spark, tables_dir))


def ride_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ride_subtotals(_facts(spark, tables_dir))


def riding_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_changes.riding_level_changes(reports.monthly_rides(_facts(spark, tables_dir)))


def monthly_rider_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_rider_mix(_facts(spark, tables_dir))


def weekday_rider_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_rider_mix(_facts(spark, tables_dir))


def weekday_trip_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_trip_length(_facts(spark, tables_dir))


def hour_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_weekday_profile(_facts(spark, tables_dir))


def member_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.member_share_monthly(_facts(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_growth(_facts(spark, tables_dir))


def weekend_rider_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekend_rider_mix(_facts(spark, tables_dir))


def monthly_riding_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_riding_hours(_facts(spark, tables_dir))


def peak_hour_by_company_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_hour_by_company_month(_facts(spark, tables_dir))


def company_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_year_summary(_facts(spark, tables_dir))


def year_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.year_options(_facts(spark, tables_dir))


def company_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.company_options(_facts(spark, tables_dir))


# The selections a dashboard shows first: the year and companies to chart.
DEFAULT_YEAR = 2018
DEFAULT_COMPANY = "MetroCycle_Bayport"
DEFAULT_MIX_COMPANY = "CityLoop_Ashbury"


def monthly_series_for_year(spark: SparkSession, tables_dir: str,
                            year: int | None = DEFAULT_YEAR) -> DataFrame:
    return selections.monthly_series_for_year(_facts(spark, tables_dir), year)


def yearly_series_for_company(spark: SparkSession, tables_dir: str,
                              company: str | None = DEFAULT_COMPANY) -> DataFrame:
    return selections.yearly_series_for_company(_facts(spark, tables_dir), company)


def rider_mix_series_for_company(spark: SparkSession, tables_dir: str,
                                 company: str | None = DEFAULT_MIX_COMPANY) -> DataFrame:
    return selections.rider_mix_series_for_company(_facts(spark, tables_dir), company)


def dashboard_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up data of the dashboard as one long frame (see selections)."""
    return selections.dashboard_start(_facts(spark, tables_dir))


def read_stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fact row unchanged. The Parquet scan is split into byte
    ranges of ``spark.sql.files.maxPartitionBytes``; each row group belongs
    to exactly one range, so each row is read once."""
    return _facts(spark, tables_dir)


def dedupe_store(spark: SparkSession, store: str) -> DataFrame:
    """Overwrite the fact table at ``store`` with its distinct rows; returns them
    with the number of ``copies`` each had."""
    cleaned = cut_lineage(reports.dedupe_facts(spark.read.parquet(store)))  # before its source goes
    cleaned.drop("copies").write.mode("overwrite").parquet(store)
    return cleaned


def dedupe_stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered facts into a store of their own and clean that."""
    store = work_path(spark, "fact-store")
    _facts(spark, tables_dir).write.parquet(store)
    return dedupe_store(spark, store)
