"""How well a company's bicycles are used, by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.riders import CASUAL, MEMBER, with_rider_class

TRIP = ["company_name", "start_date", "member_type", "ride_duration", "start_station", "end_station", "bike_number"]
LONGEST_RIDE_SECONDS = 24 * 3600


def fleet_utilisation(trips: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """Trips, riding hours and rides per bicycle and day, per company and year.

    ``trips`` have ``ride_seconds`` beside the trip columns. Undated trips are left
    out and trips equal in company and all six fields count once. Durations that are not
    positive or exceed 24 hours add no hours. A bicycle's days run from its first to
    its last start of the year, both included; trips without a bicycle number
    don't count towards rides per bicycle and day.

    Trips are summed by bicycle first, so no set of bicycles is held in memory.
    """
    # Feeds of one company may deliver in different units: of equal trips the shortest time counts.
    single = trips.where("start_date IS NOT NULL").groupBy(TRIP).agg(F.min("ride_seconds").alias("ride_seconds"))
    ridden = F.when((F.col("ride_seconds") > 0) & (F.col("ride_seconds") <= LONGEST_RIDE_SECONDS), F.col("ride_seconds"))
    by_bike = with_rider_class(single, rider_classes).groupBy(
        "company_name", F.year("start_date").cast("bigint").alias("ride_year"), "bike_number").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("rider_class") == MEMBER).alias("member_trips"),
        F.count_if(F.col("rider_class") == CASUAL).alias("casual_trips"),
        F.sum(ridden).alias("seconds"),
        (F.date_diff(F.max("start_date"), F.min("start_date")) + 1).alias("days"))
    has_bike = F.col("bike_number").isNotNull()
    totals = by_bike.groupBy("company_name", "ride_year").agg(
        *[F.sum(c).alias(c) for c in ("trips", "member_trips", "casual_trips")],
        (F.coalesce(F.sum("seconds").cast("double"), F.lit(0.0)) / 3600).alias("riding_hours"),
        F.count("bike_number").alias("bikes"),
        F.coalesce(F.sum(F.when(has_bike, F.col("days"))), F.lit(0)).cast("bigint").alias("bike_days"),
        F.sum(F.when(has_bike, F.col("trips"))).alias("bike_trips"))
    return totals.withColumn("rides_per_bike_day", F.try_divide("bike_trips", "bike_days")).drop("bike_trips")
