"""Dashboard data: selector options and chart series, drawn from the reports.

Each function returns a small DataFrame; nothing is collected or drawn here.
A chart series is long-form ``(series, x, y)``. A selection of ``None``
matches nothing (it compares with NULL), so an unset selector shows no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import year_or_zero
from ridelake.functions.riders import CASUAL, MEMBER
from ridelake.operators.reports import monthly_rider_mix, monthly_rides, yearly_rides
from ridelake.session import cut_lineage


def year_options(facts: DataFrame) -> DataFrame:
    """Distinct fact years (0 for undated facts) as (label, value)."""
    years = facts.select(year_or_zero(F.col("ride_date")).alias("value")).distinct()
    return years.select(F.col("value").cast("string").alias("label"), "value").orderBy("value")


YEAR_OPTIONS_SQL = """
SELECT DISTINCT CAST(coalesce(year(ride_date AT TIME ZONE 'UTC'), 0) AS VARCHAR) AS label,
       CAST(coalesce(year(ride_date AT TIME ZONE 'UTC'), 0) AS BIGINT) AS value
FROM hourly_usage
"""


def company_options(facts: DataFrame) -> DataFrame:
    """Distinct companies with facts as (label, value)."""
    names = facts.select("company_name").distinct()
    return names.select(F.col("company_name").alias("label"),
                        F.col("company_name").alias("value")).orderBy("value")


COMPANY_OPTIONS_SQL = """
SELECT DISTINCT company_name AS label, company_name AS value FROM hourly_usage
"""


def monthly_series_for_year(facts: DataFrame, year: int | None) -> DataFrame:
    """One series per company of rides by month for the selected year."""
    rides = monthly_rides(facts).where(F.col("ride_year") == F.lit(year).cast("bigint"))
    return rides.select(F.col("company_name").alias("series"),
                        F.col("ride_month").alias("x"), F.col("total_rides").alias("y"))


def monthly_series_sql(year: int) -> str:
    return f"""
SELECT company_name AS series, CAST(coalesce(month(ride_date AT TIME ZONE 'UTC'), 0) AS BIGINT) AS x,
       CAST(sum(total_rides) AS BIGINT) AS y
FROM hourly_usage WHERE coalesce(year(ride_date AT TIME ZONE 'UTC'), 0) = {int(year)} GROUP BY 1, 2
"""


def yearly_series_for_company(facts: DataFrame, company: str | None) -> DataFrame:
    """The selected company's rides by year (0 for undated facts)."""
    rides = yearly_rides(facts).where(F.col("company_name") == F.lit(company).cast("string"))
    return rides.select(F.col("company_name").alias("series"),
                        F.col("ride_year").alias("x"), F.col("total_rides").alias("y"))


def yearly_series_sql(company: str) -> str:
    name = company.replace("'", "''")
    return f"""
SELECT company_name AS series, CAST(coalesce(year(ride_date AT TIME ZONE 'UTC'), 0) AS BIGINT) AS x,
       CAST(sum(total_rides) AS BIGINT) AS y
FROM hourly_usage WHERE company_name = '{name}' GROUP BY 1, 2
"""


def rider_mix_series_for_company(facts: DataFrame, company: str | None) -> DataFrame:
    """Two series, Member and Casual, of the selected company's rides by year."""
    mix = monthly_rider_mix(facts).where(F.col("company_name") == F.lit(company).cast("string"))
    yearly = mix.groupBy("ride_year").agg(
        F.sum("total_member").cast("bigint").alias(MEMBER),
        F.sum("total_casual").cast("bigint").alias(CASUAL))
    long_form = yearly.unpivot("ride_year", [MEMBER, CASUAL], "series", "y")
    return long_form.select("series", F.col("ride_year").alias("x"), F.col("y").cast("bigint"))


def rider_mix_series_sql(company: str) -> str:
    name = company.replace("'", "''")
    return f"""
WITH y AS (SELECT CAST(coalesce(year(ride_date AT TIME ZONE 'UTC'), 0) AS BIGINT) AS x,
  CAST(sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS BIGINT) AS m,
  CAST(sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS BIGINT) AS c
  FROM hourly_usage WHERE company_name = '{name}' GROUP BY 1)
SELECT 'Member' AS series, x, m AS y FROM y UNION ALL SELECT 'Casual', x, c FROM y
"""


def dashboard_reports(facts: DataFrame) -> dict[str, DataFrame]:
    """The five frames a dashboard loads once at start-up."""
    return {
        "monthly_rides": monthly_rides(facts),
        "yearly_rides": yearly_rides(facts),
        "monthly_rider_mix": monthly_rider_mix(facts),
        "year_options": year_options(facts),
        "company_options": company_options(facts),
    }


def dashboard_start(facts: DataFrame) -> DataFrame:
    """All start-up frames as one long table: (frame, company_name, year,
    month, total_rides, total_casual, total_member, label).

    Built from one pass over the facts: the monthly rider mix holds every
    number the other frames need, so the yearly totals and option lists are
    derived from that small aggregate instead of re-reading the facts.
    """
    mix = cut_lineage(monthly_rider_mix(facts))
    monthly = mix.select(
        F.lit("monthly_rides").alias("frame"), "company_name", "ride_year",
        F.coalesce("ride_month", F.lit(0).cast("bigint")).alias("ride_month"),
        "total_rides", F.lit(None).cast("bigint").alias("total_casual"),
        F.lit(None).cast("bigint").alias("total_member"), F.lit(None).cast("string").alias("label"))
    monthly = monthly.groupBy("frame", "company_name", "ride_year", "ride_month").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"),
        F.first("total_casual").alias("total_casual"), F.first("total_member").alias("total_member"),
        F.first("label").alias("label"))
    yearly = mix.groupBy("company_name", "ride_year").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides")).select(
        F.lit("yearly_rides").alias("frame"), "company_name", "ride_year",
        F.lit(None).cast("bigint").alias("ride_month"), "total_rides",
        F.lit(None).cast("bigint").alias("total_casual"),
        F.lit(None).cast("bigint").alias("total_member"), F.lit(None).cast("string").alias("label"))
    rider = mix.select(
        F.lit("monthly_rider_mix").alias("frame"), "company_name", "ride_year", "ride_month",
        "total_rides", "total_casual", "total_member", F.lit(None).cast("string").alias("label"))
    years = mix.select("ride_year").distinct().select(
        F.lit("year_options").alias("frame"), F.lit(None).cast("string").alias("company_name"),
        "ride_year", F.lit(None).cast("bigint").alias("ride_month"),
        F.lit(None).cast("bigint").alias("total_rides"),
        F.lit(None).cast("bigint").alias("total_casual"),
        F.lit(None).cast("bigint").alias("total_member"),
        F.col("ride_year").cast("string").alias("label"))
    companies = mix.select("company_name").distinct().select(
        F.lit("company_options").alias("frame"), "company_name",
        F.lit(None).cast("bigint").alias("ride_year"), F.lit(None).cast("bigint").alias("ride_month"),
        F.lit(None).cast("bigint").alias("total_rides"),
        F.lit(None).cast("bigint").alias("total_casual"),
        F.lit(None).cast("bigint").alias("total_member"), F.col("company_name").alias("label"))
    return monthly.unionByName(yearly).unionByName(rider).unionByName(years).unionByName(companies)


# Spark SQL form of the per-company yearly series, for callers that keep
# reports as SQL text over registered views; the company is a bound
# parameter, never spliced into the text.
YEARLY_SERIES_SPARK_SQL = """
SELECT company_name AS series,
       coalesce(CAST(year(ride_date) AS BIGINT), 0) AS x,
       CAST(sum(total_rides) AS BIGINT) AS y
FROM IDENTIFIER(:facts_view)
WHERE company_name = :company
GROUP BY 1, 2
"""


def yearly_series_via_sql(facts: DataFrame, company: str | None,
                          view: str = "ridelake_hourly_facts") -> DataFrame:
    """The yearly series of one company, run as parameterised Spark SQL."""
    from ridelake.sources.tables import register_views
    register_views(**{view: facts})
    return facts.sparkSession.sql(YEARLY_SERIES_SPARK_SQL,
                                  args={"facts_view": view, "company": company})
