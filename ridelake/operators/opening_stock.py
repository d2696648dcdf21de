"""How many bicycles a station must hold when a month begins so that it never runs empty.

A station's departures and arrivals are added up in time order. That sum is taken day
by day: each day gives its total and its lowest point, and a month combines at most 31
of these in order. So no station's history passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.bikes_in_use import LONGEST_RIDE
from ridelake.sources.feed_lines import CANONICAL_FIELDS

MICROS_PER_DAY = 24 * 3_600_000_000


def station_opening_stock(trips: DataFrame) -> DataFrame:
    """Departures, arrivals, ``opening_stock`` and ``emptiest_at`` per company, station and month.

    ``trips`` have ``ride_seconds``. Those without a start or with a duration outside 0 to 24
    hours are left out; trips that agree in all fields count once. A bicycle leaves
    ``start_station`` when the trip starts and is back at ``end_station`` when it ends, each
    counted in its own month. ``emptiest_at`` is the first moment at which a station with
    the least sufficient stock holds nothing, NULL if it needs none.
    """
    begin = F.unix_micros("start_date")
    length = (F.col("ride_seconds") * 1_000_000).cast("bigint")
    rides = trips.where(F.col("start_date").isNotNull() & (length > 0) & (length <= LONGEST_RIDE)).groupBy(
        "company_name", *CANONICAL_FIELDS).agg(F.min(begin + length).alias("end"))
    changes = rides.select("company_name", F.inline(F.array(
        F.struct(F.col("start_station").alias("station"), begin.alias("moment"), F.lit(1).alias("out"), F.lit(0).alias("back")),
        F.struct(F.col("end_station").alias("station"), F.col("end").alias("moment"), F.lit(0).alias("out"), F.lit(1).alias("back")),
    ))).where(F.col("station").isNotNull()).groupBy("company_name", "station", "moment").agg(
        F.sum("out").alias("out"), F.sum("back").alias("back"))

    station = ["company_name", "station"]
    day = F.col("moment") - F.pmod("moment", F.lit(MICROS_PER_DAY))
    so_far = Window.partitionBy(*station, "day").orderBy("moment")
    days = changes.withColumn("day", day).withColumn("held", F.sum(F.col("back") - F.col("out")).over(so_far)).groupBy(
        *station, "day").agg(F.sum("out").alias("out"), F.sum("back").alias("back"),
                             F.min(F.struct("held", "moment")).alias("low"))

    earlier = Window.partitionBy(*station, "ride_month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    at_start = F.coalesce(F.sum(F.col("back") - F.col("out")).over(earlier), F.lit(0))
    low = F.struct((F.col("at_start") + F.col("low.held")).alias("held"), F.col("low.moment").alias("moment"))
    return days.withColumn("ride_month", F.date_format(F.timestamp_micros("day"), "yyyy-MM")).withColumn(
        "at_start", at_start).groupBy(*station, "ride_month").agg(
        F.sum("out").alias("departures"), F.sum("back").alias("arrivals"), F.min(low).alias("low")).select(
        *station, "ride_month", "departures", "arrivals", F.greatest(-F.col("low.held"), F.lit(0)).alias("opening_stock"),
        F.when(F.col("low.held") < 0, F.timestamp_micros("low.moment")).alias("emptiest_at"))
