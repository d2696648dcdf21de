"""Reports over stored hourly facts: who rides, and when.

Every function takes a fact DataFrame with the ten fact columns (every row
counts, repeated rows each time) and returns an aggregated DataFrame. Only
``total_rides`` and the short/long counts are additive; the distinct counts
of the facts are never summed here.

Conventions shared by all reports:

* a fact without a start hour has year 0 (and month 0 where a month number
  is reported by ``monthly_rides``, NULL in ``monthly_rider_mix``);
* ``total_member`` / ``total_casual`` count rides whose ``member`` is exactly
  ``Member`` / ``Casual``; other labels count only in ``total_rides``.

The ``*_SQL`` constants state the same reports in plain SQL over a table
named ``hourly_usage``; the test suite runs them on DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import (
    hour_of_day, month_label, month_number, month_or_zero, year_or_zero, zero_last,
)
from ridelake.functions.riders import CASUAL, MEMBER, rides_of_class

def _member_rides():
    return F.sum(rides_of_class(F.col("member"), F.col("total_rides"), MEMBER)).cast("bigint")


def _casual_rides():
    return F.sum(rides_of_class(F.col("member"), F.col("total_rides"), CASUAL)).cast("bigint")


def monthly_rides(facts: DataFrame) -> DataFrame:
    """Rides per company, year and month; year and month 0 for undated facts.
    Ordered by company (binary), year with 0 last, month."""
    keyed = facts.select(
        "company_name", year_or_zero(F.col("ride_date")).alias("ride_year"),
        month_or_zero(F.col("ride_date")).alias("ride_month"), "total_rides")
    agg = keyed.groupBy("company_name", "ride_year", "ride_month").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"))
    return agg.orderBy(F.col("company_name"), zero_last(F.col("ride_year")), F.col("ride_month"))


MONTHLY_RIDES_SQL = """
SELECT company_name,
       coalesce(CAST(year(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_year,
       coalesce(CAST(month(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_month,
       CAST(sum(total_rides) AS BIGINT) AS total_rides
FROM hourly_usage GROUP BY 1, 2, 3
"""


def yearly_rides(facts: DataFrame) -> DataFrame:
    """Rides per company and year (0 for undated), ordered with year 0 last."""
    keyed = facts.select("company_name", year_or_zero(F.col("ride_date")).alias("ride_year"),
                         "total_rides")
    agg = keyed.groupBy("company_name", "ride_year").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"))
    return agg.orderBy(F.col("company_name"), zero_last(F.col("ride_year")))


YEARLY_RIDES_SQL = """
SELECT company_name, coalesce(CAST(year(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_year,
       CAST(sum(total_rides) AS BIGINT) AS total_rides
FROM hourly_usage GROUP BY 1, 2
"""


def monthly_rider_mix(facts: DataFrame) -> DataFrame:
    """Total, casual and member rides per company, year and month. Undated
    facts give year 0 and month NULL."""
    keyed = facts.select(
        "company_name", year_or_zero(F.col("ride_date")).alias("ride_year"),
        month_number(F.col("ride_date")).alias("ride_month"), "member", "total_rides")
    agg = keyed.groupBy("company_name", "ride_year", "ride_month").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"),
        _casual_rides().alias("total_casual"),
        _member_rides().alias("total_member"))
    return agg.orderBy(F.col("company_name"), zero_last(F.col("ride_year")),
                       F.col("ride_month").asc_nulls_last())


MONTHLY_RIDER_MIX_SQL = """
SELECT company_name,
       coalesce(CAST(year(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_year,
       CAST(month(ride_date AT TIME ZONE 'UTC') AS BIGINT) AS ride_month,
       CAST(sum(total_rides) AS BIGINT) AS total_rides,
       CAST(sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS BIGINT) AS total_casual,
       CAST(sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS BIGINT) AS total_member
FROM hourly_usage GROUP BY 1, 2, 3
"""


def weekday_rider_mix(facts: DataFrame) -> DataFrame:
    """Casual and member rides per company, month label and stored weekday."""
    keyed = facts.select("company_name", month_label(F.col("ride_date")).alias("ride_month"),
                         "ride_dow", "member", "total_rides")
    return keyed.groupBy("company_name", "ride_month", "ride_dow").agg(
        _casual_rides().alias("total_casual"), _member_rides().alias("total_member"))


WEEKDAY_RIDER_MIX_SQL = """
SELECT company_name, strftime(ride_date AT TIME ZONE 'UTC', '%Y-%m') AS ride_month, ride_dow,
       CAST(sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS BIGINT) AS total_casual,
       CAST(sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS BIGINT) AS total_member
FROM hourly_usage GROUP BY 1, 2, 3
"""


def weekday_trip_length(facts: DataFrame) -> DataFrame:
    """Short and long trips per company, month label and stored weekday."""
    keyed = facts.select("company_name", month_label(F.col("ride_date")).alias("ride_month"),
                         "ride_dow", "total_rides_under_30min", "total_rides_greater_30min")
    return keyed.groupBy("company_name", "ride_month", "ride_dow").agg(
        F.sum("total_rides_under_30min").cast("bigint").alias("short_trip"),
        F.sum("total_rides_greater_30min").cast("bigint").alias("long_trip"))


WEEKDAY_TRIP_LENGTH_SQL = """
SELECT company_name, strftime(ride_date AT TIME ZONE 'UTC', '%Y-%m') AS ride_month, ride_dow,
       CAST(sum(total_rides_under_30min) AS BIGINT) AS short_trip,
       CAST(sum(total_rides_greater_30min) AS BIGINT) AS long_trip
FROM hourly_usage GROUP BY 1, 2, 3
"""


def hour_weekday_profile(facts: DataFrame) -> DataFrame:
    """Rides per company, stored weekday and hour of day (dated facts only)."""
    dated = facts.where(F.col("ride_date").isNotNull())
    keyed = dated.select("company_name", "ride_dow",
                         hour_of_day(F.col("ride_date")).alias("hour_of_day"),
                         "member", "total_rides")
    return keyed.groupBy("company_name", "ride_dow", "hour_of_day").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"),
        _member_rides().alias("total_member"), _casual_rides().alias("total_casual"))


HOUR_WEEKDAY_PROFILE_SQL = """
SELECT company_name, ride_dow, CAST(hour(ride_date AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(sum(total_rides) AS BIGINT) AS total_rides,
       CAST(sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS BIGINT) AS total_member,
       CAST(sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS BIGINT) AS total_casual
FROM hourly_usage WHERE ride_date IS NOT NULL GROUP BY 1, 2, 3
"""


def member_share_monthly(facts: DataFrame) -> DataFrame:
    """Member share of classified rides per company and month label."""
    dated = facts.where(F.col("ride_date").isNotNull())
    keyed = dated.select("company_name", month_label(F.col("ride_date")).alias("ride_month"),
                         "member", "total_rides")
    agg = keyed.groupBy("company_name", "ride_month").agg(
        _member_rides().alias("member_rides"), _casual_rides().alias("casual_rides"))
    classified = F.col("member_rides") + F.col("casual_rides")
    return agg.withColumn(
        "member_share",
        F.when(classified == 0, F.lit(None).cast("double"))
        .otherwise(F.col("member_rides").cast("double") / classified))


MEMBER_SHARE_MONTHLY_SQL = """
SELECT company_name, ride_month, member_rides, casual_rides,
       CASE WHEN member_rides + casual_rides = 0 THEN NULL
            ELSE member_rides::DOUBLE / (member_rides + casual_rides) END AS member_share
FROM (SELECT company_name, strftime(ride_date AT TIME ZONE 'UTC', '%Y-%m') AS ride_month,
       CAST(sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS BIGINT) AS member_rides,
       CAST(sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS BIGINT) AS casual_rides
      FROM hourly_usage WHERE ride_date IS NOT NULL GROUP BY 1, 2)
"""


def yearly_growth(facts: DataFrame) -> DataFrame:
    """Year-over-year change of dated rides per company.

    The per-year totals are tiny (companies x years), so the previous-year
    lookup is a self-join of the aggregate, not a window over raw facts.
    """
    dated = facts.where(F.col("ride_date").isNotNull())
    years = dated.groupBy("company_name", F.year("ride_date").alias("ride_year")).agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"))
    prev = years.select(F.col("company_name").alias("p_company"),
                        (F.col("ride_year") + 1).alias("p_year"),
                        F.col("total_rides").alias("prev_rides"))
    joined = years.join(prev, (years.company_name == prev.p_company)
                        & (years.ride_year == prev.p_year), "left")
    return joined.select(
        "company_name", F.col("ride_year").cast("int"), "total_rides", "prev_rides",
        (F.col("total_rides") / F.col("prev_rides") - 1).cast("double").alias("growth"))


YEARLY_GROWTH_SQL = """
WITH y AS (SELECT company_name, CAST(year(ride_date AT TIME ZONE 'UTC') AS INTEGER) AS ride_year,
                  CAST(sum(total_rides) AS BIGINT) AS total_rides
           FROM hourly_usage WHERE ride_date IS NOT NULL GROUP BY 1, 2)
SELECT y.company_name, y.ride_year, y.total_rides, p.total_rides AS prev_rides,
       y.total_rides::DOUBLE / p.total_rides - 1 AS growth
FROM y LEFT JOIN y p ON p.company_name = y.company_name AND p.ride_year = y.ride_year - 1
"""


def weekend_rider_mix(facts: DataFrame) -> DataFrame:
    """Weekend (stored weekday 1 or 7) versus weekday rides per company and year."""
    dated = facts.where(F.col("ride_date").isNotNull())
    day_type = F.when(F.col("ride_dow").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    keyed = dated.select("company_name", F.year("ride_date").alias("ride_year"),
                         day_type.alias("day_type"), "member", "total_rides")
    return keyed.groupBy("company_name", "ride_year", "day_type").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"),
        _member_rides().alias("total_member"), _casual_rides().alias("total_casual"))


WEEKEND_RIDER_MIX_SQL = """
SELECT company_name, CAST(year(ride_date AT TIME ZONE 'UTC') AS INTEGER) AS ride_year,
       CASE WHEN ride_dow IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(sum(total_rides) AS BIGINT) AS total_rides,
       CAST(sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS BIGINT) AS total_member,
       CAST(sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS BIGINT) AS total_casual
FROM hourly_usage WHERE ride_date IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_riding_hours(facts: DataFrame) -> DataFrame:
    """Riding hours and long-trip share per company and month label."""
    keyed = facts.select("company_name", month_label(F.col("ride_date")).alias("ride_month"),
                         "total_duration_hours", "total_rides_under_30min",
                         "total_rides_greater_30min")
    agg = keyed.groupBy("company_name", "ride_month").agg(
        F.sum("total_duration_hours").cast("bigint").alias("riding_hours"),
        F.sum("total_rides_under_30min").alias("_short"),
        F.sum("total_rides_greater_30min").alias("_long"))
    timed = F.col("_short") + F.col("_long")
    return agg.select(
        "company_name", "ride_month", "riding_hours",
        F.when(timed == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_long").cast("double") / timed).alias("long_share"))


MONTHLY_RIDING_HOURS_SQL = """
SELECT company_name, strftime(ride_date AT TIME ZONE 'UTC', '%Y-%m') AS ride_month,
       CAST(sum(total_duration_hours) AS BIGINT) AS riding_hours,
       CASE WHEN sum(total_rides_under_30min) + sum(total_rides_greater_30min) = 0 THEN NULL
            ELSE sum(total_rides_greater_30min)::DOUBLE
                 / (sum(total_rides_under_30min) + sum(total_rides_greater_30min)) END AS long_share
FROM hourly_usage GROUP BY 1, 2
"""


def peak_hour_by_company_month(facts: DataFrame) -> DataFrame:
    """Busiest hour of day per company and month label (earliest on ties)."""
    dated = facts.where(F.col("ride_date").isNotNull())
    hourly = dated.groupBy(
        "company_name", month_label(F.col("ride_date")).alias("ride_month"),
        hour_of_day(F.col("ride_date")).alias("hour")).agg(
        F.sum("total_rides").cast("bigint").alias("rides"))
    best = hourly.groupBy("company_name", "ride_month").agg(
        F.max(F.struct(F.col("rides"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
        F.sum("rides").cast("bigint").alias("month_rides"))
    return best.select(
        "company_name", "ride_month", (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.rides").alias("peak_rides"), "month_rides")


PEAK_HOUR_BY_COMPANY_MONTH_SQL = """
WITH h AS (SELECT company_name, strftime(ride_date AT TIME ZONE 'UTC', '%Y-%m') AS ride_month,
                  CAST(hour(ride_date AT TIME ZONE 'UTC') AS INTEGER) AS hr, CAST(sum(total_rides) AS BIGINT) AS rides
           FROM hourly_usage WHERE ride_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT company_name, ride_month,
       CAST(arg_max(hr, rides * 100 - hr) AS INTEGER) AS peak_hour,
       max(rides) AS peak_rides, CAST(sum(rides) AS BIGINT) AS month_rides
FROM h GROUP BY 1, 2
"""


def company_year_summary(facts: DataFrame) -> DataFrame:
    """Headline row per company and year, with the busiest month."""
    keyed = facts.select(
        "company_name", year_or_zero(F.col("ride_date")).alias("ride_year"),
        month_number(F.col("ride_date")).alias("m"), "member", "total_rides",
        "total_rides_under_30min", "total_rides_greater_30min", "total_duration_hours")
    monthly = keyed.groupBy("company_name", "ride_year", "m").agg(
        F.sum("total_rides").cast("bigint").alias("total_rides"),
        _member_rides().alias("total_member"), _casual_rides().alias("total_casual"),
        F.sum("total_rides_under_30min").cast("bigint").alias("short_trips"),
        F.sum("total_rides_greater_30min").cast("bigint").alias("long_trips"),
        F.sum("total_duration_hours").cast("bigint").alias("riding_hours"))
    best = F.max(F.when(F.col("m").isNotNull(),
                        F.struct(F.col("total_rides"), (-F.col("m")).alias("neg_m"))))
    yearly = monthly.groupBy("company_name", "ride_year").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("total_rides", "total_member", "total_casual", "short_trips", "long_trips",
           "riding_hours")],
        best.alias("best"))
    return yearly.select(
        "company_name", "ride_year", "total_rides", "total_member", "total_casual",
        "short_trips", "long_trips", "riding_hours",
        F.when(F.col("ride_year") == 0, F.lit(None))
        .otherwise(-F.col("best.neg_m")).cast("int").alias("busiest_month"))


COMPANY_YEAR_SUMMARY_SQL = """
WITH m AS (
  SELECT company_name, coalesce(CAST(year(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_year,
         CAST(month(ride_date AT TIME ZONE 'UTC') AS INTEGER) AS m,
         sum(total_rides) AS rides,
         sum(CASE WHEN member = 'Member' THEN total_rides ELSE 0 END) AS mem,
         sum(CASE WHEN member = 'Casual' THEN total_rides ELSE 0 END) AS cas,
         sum(total_rides_under_30min) AS short_trips, sum(total_rides_greater_30min) AS long_trips,
         sum(total_duration_hours) AS hours
  FROM hourly_usage GROUP BY 1, 2, 3)
SELECT company_name, ride_year, CAST(sum(rides) AS BIGINT) AS total_rides,
       CAST(sum(mem) AS BIGINT) AS total_member, CAST(sum(cas) AS BIGINT) AS total_casual,
       CAST(sum(short_trips) AS BIGINT) AS short_trips, CAST(sum(long_trips) AS BIGINT) AS long_trips,
       CAST(sum(hours) AS BIGINT) AS riding_hours,
       CASE WHEN ride_year = 0 THEN NULL
            ELSE CAST(arg_max(m, rides * 100 - m) FILTER (WHERE m IS NOT NULL) AS INTEGER) END
         AS busiest_month
FROM m GROUP BY 1, 2
"""


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct fact row (NULLs equal), ``copies`` = times stored."""
    cols = [c for c in facts.columns]
    return facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_STORED_FACTS_SQL = """
SELECT company_name, ride_date, ride_dow, member, total_rides, total_rides_under_30min,
       total_rides_greater_30min, total_duration_hours, total_stations, total_bikes,
       count(*) AS copies
FROM hourly_usage GROUP BY ALL
"""


SUBTOTAL_KEYS = ("company_name", "ride_year", "ride_month", "ride_dow", "member")


def ride_subtotals(facts: DataFrame) -> DataFrame:
    """Ride counts for every combination of company, year, month, weekday and member label.

    ``grouped_by`` names the columns that a row is grouped by, so that a NULL value and a
    column that is summed over stay apart. Facts are first combined at the finest
    level; all 32 groupings are then made from those few rows in one pass."""
    measures = ("total_rides", "total_rides_under_30min", "total_rides_greater_30min")
    finest = facts.select(
        "company_name", year_or_zero(F.col("ride_date")).alias("ride_year"), month_or_zero(F.col("ride_date")).alias("ride_month"),
        "ride_dow", "member", *measures).groupBy(*SUBTOTAL_KEYS).agg(*[F.sum(m).alias(m) for m in measures])
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(k) == 0, k) for k in SUBTOTAL_KEYS])
    return finest.cube(*SUBTOTAL_KEYS).agg(
        grouped_by.alias("grouped_by"), *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]).select(
        "grouped_by", *SUBTOTAL_KEYS, *measures)


RIDE_SUBTOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(company_name) = 0 THEN 'company_name' END,
                 CASE WHEN grouping(ride_year) = 0 THEN 'ride_year' END,
                 CASE WHEN grouping(ride_month) = 0 THEN 'ride_month' END,
                 CASE WHEN grouping(ride_dow) = 0 THEN 'ride_dow' END,
                 CASE WHEN grouping(member) = 0 THEN 'member' END) AS grouped_by,
       company_name, ride_year, ride_month, ride_dow, member,
       CAST(sum(total_rides) AS BIGINT) AS total_rides,
       CAST(sum(total_rides_under_30min) AS BIGINT) AS total_rides_under_30min,
       CAST(sum(total_rides_greater_30min) AS BIGINT) AS total_rides_greater_30min
FROM (SELECT *, coalesce(CAST(year(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_year,
             coalesce(CAST(month(ride_date AT TIME ZONE 'UTC') AS BIGINT), 0) AS ride_month
      FROM hourly_usage)
GROUP BY CUBE (company_name, ride_year, ride_month, ride_dow, member)
"""
