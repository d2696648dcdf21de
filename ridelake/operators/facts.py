"""Hourly facts: trips reduced to one row per group of start hour and rider.

Two grains are offered:

* ``feed`` (the stored grain): feed x start hour x *raw* rider label. The
  label is mapped to its class only after grouping, so two labels of one
  class in one hour give two rows -- exactly what the fact store holds.
* ``company``: company x start hour x rider class, with distinct stations
  and bicycles counted across all of the company's feeds.

Measures: trips; short (<= 1800 s) and long (> 1800 s) trips, NULL durations
in neither; riding hours, the exact decimal sum of durations divided by 3600
and rounded half away from zero once per group (NULL without durations);
distinct start stations plus distinct end stations; distinct bicycles.

Distinct counts: ``distinct="sets"`` sizes per-group sets built with partial
(map-side) aggregation -- one shuffle, no Expand. The sets are bounded by the
stations and bicycles active in one hour. ``distinct="count"`` uses
``countDistinct``, which Spark plans with an Expand and two shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import ride_dow, ride_hour
from ridelake.functions.riders import class_lookup, member_or_label, with_rider_class
from ridelake.session import cut_lineage

SHORT_TRIP_LIMIT_SECONDS = 1800
SECONDS_PER_HOUR = 3600

# A stored fact stands for the trips that agree in these.
FEED_GROUP = ("feed", "company_name", "ride_date", "member_type")

FACT_MEASURES = (
    "total_rides", "total_rides_under_30min", "total_rides_greater_30min",
    "total_duration_hours", "total_stations", "total_bikes",
)


def rounded_hours(seconds_sum: Column) -> Column:
    """Exact ``round(sum / 3600)`` half away from zero, as int (NULL stays NULL).

    Integral division (``div``) of the exact decimal sum avoids both
    floating-point summation order and rounding of a decimal quotient.
    """
    half = F.lit(SECONDS_PER_HOUR // 2)
    hour = F.lit(SECONDS_PER_HOUR)
    up = F.call_function("div", seconds_sum + half, hour)
    down = -F.call_function("div", half - seconds_sum, hour)
    return F.when(seconds_sum >= 0, up).otherwise(down).cast("int")


def _distinct_count(col: str, method: str) -> Column:
    if method == "sets":
        return F.size(F.collect_set(col)).cast("bigint")
    if method == "count":
        return F.count_distinct(F.col(col))
    raise ValueError(f"unknown distinct method {method!r}")


def _measures(distinct: str) -> list[Column]:
    d = F.col("ride_duration")
    return [
        F.count(F.lit(1)).alias("total_rides"),
        F.count_if(d <= SHORT_TRIP_LIMIT_SECONDS).alias("total_rides_under_30min"),
        F.count_if(d > SHORT_TRIP_LIMIT_SECONDS).alias("total_rides_greater_30min"),
        F.sum(d).alias("_duration_sum"),
        _distinct_count("start_station", distinct).alias("_starts"),
        _distinct_count("end_station", distinct).alias("_ends"),
        _distinct_count("bike_number", distinct).alias("total_bikes"),
    ]


def _finish(agg: DataFrame, keys: list[str]) -> DataFrame:
    return agg.select(
        *keys,
        F.col("total_rides"), F.col("total_rides_under_30min"),
        F.col("total_rides_greater_30min"),
        rounded_hours(F.col("_duration_sum")).alias("total_duration_hours"),
        (F.col("_starts") + F.col("_ends")).alias("total_stations"),
        F.col("total_bikes"),
    )


def _with_member(facts: DataFrame, rider_classes: DataFrame, keep_label: bool = False) -> DataFrame:
    """Feed-grain facts with weekday and rider class in place of the raw label."""
    lookup = class_lookup(rider_classes)
    mapped = facts.join(lookup, F.col("member_type") == F.col("_label"), "left")
    member = member_or_label(F.col("_label_class"), F.col("member_type"))
    return mapped.select("feed", "company_name", "ride_date", ride_dow(F.col("ride_date")).alias("ride_dow"),
                         member.alias("member"), *FACT_MEASURES, *(["member_type"] if keep_label else []))


def partial_facts(trips: DataFrame) -> DataFrame:
    """Feed-grain facts that can still be merged: sums, and the stations and
    bicycles themselves instead of their numbers."""
    duration = F.col("ride_duration")
    return trips.groupBy("feed", "company_name", ride_hour(F.col("start_date")).alias("ride_date"), "member_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(duration <= SHORT_TRIP_LIMIT_SECONDS).alias("short_rides"),
        F.count_if(duration > SHORT_TRIP_LIMIT_SECONDS).alias("long_rides"),
        F.sum(duration).alias("seconds"),
        *[F.collect_set(c).alias(c) for c in ("start_station", "end_station", "bike_number")])


def merge_partial_facts(partials: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """The hourly facts of all trips behind ``partials`` (see ``partial_facts``).

    Sets are unfolded and counted again, so a group never holds more than its
    distinct stations and bicycles, however many partial rows it has."""
    sets = ("start_station", "end_station", "bike_number")
    rows = partials.select(*FEED_GROUP, "rides", "short_rides", "long_rides", "seconds",
                           F.posexplode_outer(F.arrays_zip(*sets)).alias("place", "ids"))

    def total(column: str) -> Column:
        return F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col(column)))

    merged = rows.groupBy(*FEED_GROUP).agg(
        total("rides").alias("total_rides"), total("short_rides").alias("total_rides_under_30min"),
        total("long_rides").alias("total_rides_greater_30min"), total("seconds").alias("_duration_sum"),
        *[F.size(F.collect_set(f"ids.{column}")).cast("bigint").alias(name)
          for column, name in zip(sets, ("_starts", "_ends", "total_bikes"))])
    return _with_member(_finish(merged, list(FEED_GROUP)), rider_classes)


def hourly_facts(trips: DataFrame, rider_classes: DataFrame, grain: str = "feed",
                 keep_label: bool = False, distinct: str = "sets") -> DataFrame:
    """Hourly facts of ``trips`` (canonical trip columns).

    ``grain="feed"`` returns feed, company_name, ride_date, ride_dow, member
    and the six measures (plus ``member_type`` when ``keep_label``);
    ``grain="company"`` returns the ten fact columns with one row per
    company, start hour and member.
    """
    if grain == "feed":
        base = trips.select(
            "feed", "company_name", ride_hour(F.col("start_date")).alias("ride_date"),
            "member_type", "ride_duration", "start_station", "end_station", "bike_number")
        agg = base.groupBy(*FEED_GROUP).agg(*_measures(distinct))
        return _with_member(_finish(agg, list(FEED_GROUP)), rider_classes, keep_label)
    if grain == "company":
        classed = with_rider_class(trips, rider_classes)
        base = classed.select(
            "company_name", ride_hour(F.col("start_date")).alias("ride_date"),
            member_or_label(F.col("rider_class"), F.col("member_type")).alias("member"),
            "ride_duration", "start_station", "end_station", "bike_number")
        agg = base.groupBy("company_name", "ride_date", "member").agg(*_measures(distinct))
        facts = _finish(agg, ["company_name", "ride_date", "member"])
        return facts.select(
            "company_name", "ride_date", ride_dow(F.col("ride_date")).alias("ride_dow"),
            "member", *FACT_MEASURES)
    raise ValueError(f"unknown grain {grain!r}")


def ordered_facts(facts_with_label: DataFrame) -> DataFrame:
    """Feed-grain facts numbered in load order: feed, then start hour (NULL
    first), weekday, raw label (NULL first, binary text order).

    The global order needs one range-partitioned sort; ``seq`` is then the
    1-based position in that order (``row_number`` over a global window
    would move every row through one task, so the numbering is derived
    from partition offsets instead).
    """
    order = [F.col("feed").asc(), F.col("ride_date").asc_nulls_first(),
             F.col("ride_dow").asc_nulls_first(), F.col("member_type").asc_nulls_first()]
    ordered = facts_with_label.orderBy(*order)
    return with_sequence(ordered, "seq")


def with_sequence(ordered: DataFrame, name: str) -> DataFrame:
    """Add a 1-based consecutive ``name`` following the frame's current order.

    Uses ``monotonically_increasing_id`` (partition index in the upper bits)
    plus per-partition row counts: one small aggregate of (partition, count)
    turns ids into exact positions without funnelling rows through one task.
    The sorted rows are stored with their ids first, since sorting again could
    cut the partitions at other rows than those that were counted.
    """
    with_id = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    with_part = with_id.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    counts = with_part.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = with_part.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    seq = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return joined.withColumn(name, seq).drop("_mid", "_part", "_offset", "_first")
