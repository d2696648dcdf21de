"""How many bicycles are out at the same moment.

Every ride is cut at full hours, so each hour of a company is counted by itself:
no bicycle's and no company's whole history has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import cut_lineage

MICROS_PER_HOUR = 3_600_000_000
LONGEST_RIDE = 24 * MICROS_PER_HOUR


def with_ride_seconds(trips: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``ride_seconds``: the duration, times 60 where the trip's ``layout``
    heads durations with a name that ends in Min."""
    minutes = headers.where((F.col("field") == "ride_duration") & F.lower("raw_header").endswith("min")).select(
        "feed", "layout", F.lit(60).alias("_factor")).distinct()
    factor = F.coalesce("_factor", F.lit(1))
    return trips.join(minutes, ["feed", "layout"], "left").withColumn(
        "ride_seconds", F.col("ride_duration") * factor).drop("_factor")


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Most bicycles out at once per company and month, the earliest such moment,
    and the bicycles out at any time of the month.

    A bicycle is out from ``start_date`` for ``ride_seconds``, that end excluded;
    overlapping rides of one bicycle count it once. Rides without a start, bicycle
    or positive duration, and those of more than 24 hours, are left out. The rides
    are stored once, since both the peaks and the bicycles used are taken from them.
    """
    begin = F.unix_micros("start_date")
    length = (F.col("ride_seconds") * 1_000_000).cast("bigint")
    rides = cut_lineage(trips.where(F.col("bike_number").isNotNull()).select(
        "company_name", "bike_number", begin.alias("begin"), (begin + length).alias("end")).where(
        (F.col("end") > F.col("begin")) & (F.col("end") - F.col("begin") <= LONGEST_RIDE)))
    hour_of_begin = F.col("begin") - F.pmod("begin", F.lit(MICROS_PER_HOUR))
    pieces = rides.select("*", F.explode(F.sequence(
        hour_of_begin, F.col("end") - 1, F.lit(MICROS_PER_HOUR))).alias("hour")).select(
        "company_name", "bike_number", "hour", F.greatest("begin", "hour").alias("begin"),
        F.least("end", F.col("hour") + MICROS_PER_HOUR).alias("end"))

    # Of each piece, only the time that earlier pieces of the bicycle don't cover.
    earlier = Window.partitionBy("company_name", "hour", "bike_number").orderBy("begin", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    uncovered = pieces.distinct().withColumn("begin", F.greatest("begin", F.max("end").over(earlier))).where(
        F.col("begin") < F.col("end"))
    changes = uncovered.select("company_name", "hour", F.inline(F.array(
        F.struct(F.col("begin").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))))).groupBy(
        "company_name", "hour", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("company_name", "hour").orderBy("moment")
    out = changes.withColumn("out", F.sum("change").over(so_far))

    month = F.date_format(F.timestamp_micros("hour"), "yyyy-MM").alias("ride_month")
    peaks = out.groupBy("company_name", month).agg(
        F.max(F.struct("out", (-F.col("moment")).alias("earliest"))).alias("peak"))
    used = pieces.select("company_name", month, "bike_number").distinct().groupBy(
        "company_name", "ride_month").agg(F.count("bike_number").alias("bikes"))
    return peaks.join(used, ["company_name", "ride_month"]).select(
        "company_name", "ride_month", F.col("peak.out").alias("peak_bikes"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"), "bikes")
