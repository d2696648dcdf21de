"""Trip-level analytics over the canonical trip table.

Inputs are canonical trips (file_id, line_no, feed, company_name, start_date,
member_type, ride_duration, start_station, end_station, bike_number). Station
and bicycle ids are compared as text, so one id in two feeds of a company is
one station.

Skew: a single station, bicycle or feed may carry a large share of trips.
Every operator here aggregates with map-side partial aggregation before its
shuffle, ranks on already-aggregated rows, and splits per-bicycle sequences
by day so no single task has to hold one hot key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import month_label, month_or_zero, year_or_zero
from ridelake.functions.riders import CASUAL, MEMBER, member_or_label, with_rider_class
from ridelake.operators.facts import rounded_hours
from ridelake.session import cut_lineage
from ridelake.sources.tables import register_views

# Salt buckets for two-phase top-k: each bucket keeps its own top k first.
TOP_K_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank",
                    salt_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order), ``rank_col`` int.

    Two phases: rows are first ranked inside (group, hash bucket) and cut to
    k, then ranked within the group. The global top k of a group is always
    inside the union of its buckets' top k, so the result is exact while the
    final window sees at most ``k * buckets`` rows per group.
    """
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_src), F.lit(TOP_K_SALT_BUCKETS)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = first.withColumn(rank_col, F.row_number().over(w2).cast("int"))
    return ranked.where(F.col(rank_col) <= k).drop("_salt", "_r")


def trip_rider_classes(trips: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """Every trip with its rider class (NULL when unknown) and reported member."""
    classed = with_rider_class(trips.select("file_id", "line_no", "member_type"), rider_classes)
    return classed.select(
        "file_id", "line_no", "member_type", "rider_class",
        member_or_label(F.col("rider_class"), F.col("member_type")).alias("member"))


def rider_label_audit(trips: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """Per feed, every raw label (NULL one value) with trips and its class."""
    labels = trips.groupBy("feed", "member_type").agg(F.count(F.lit(1)).alias("trips"))
    return with_rider_class(labels, rider_classes).select("feed", "member_type", "trips",
                                                          "rider_class")


def monthly_rider_mix_from_trips(trips: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """Total, casual and member trips per company, year (0 undated) and month
    (NULL undated), counted straight from trips."""
    labels = trips.groupBy(
        "company_name", year_or_zero(F.col("start_date")).alias("ride_year"),
        F.month("start_date").cast("bigint").alias("ride_month"), "member_type").agg(
        F.count(F.lit(1)).alias("n"))
    classed = with_rider_class(labels, rider_classes)
    cls = F.col("rider_class")
    return classed.groupBy("company_name", "ride_year", "ride_month").agg(
        F.sum("n").cast("bigint").alias("total_rides"),
        F.sum(F.when(cls == CASUAL, F.col("n")).otherwise(0)).cast("bigint").alias("total_casual"),
        F.sum(F.when(cls == MEMBER, F.col("n")).otherwise(0)).cast("bigint").alias("total_member"))


def busiest_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` start stations per company by trips (ties: id ascending)."""
    counts = trips.where(F.col("start_station").isNotNull()).groupBy(
        "company_name", "start_station").agg(F.count(F.lit(1)).alias("trips"))
    ranked = top_k_per_group(counts, ["company_name"],
                             [F.col("trips").desc(), F.col("start_station").asc()], k,
                             salt_cols=["start_station"])
    return ranked.select("company_name", "rank", "start_station", "trips")


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (start, end) station pairs per company by trips."""
    counts = trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
                         ).groupBy("company_name", "start_station", "end_station").agg(
        F.count(F.lit(1)).alias("trips"))
    ranked = top_k_per_group(
        counts, ["company_name"],
        [F.col("trips").desc(), F.col("start_station").asc(), F.col("end_station").asc()], k,
        salt_cols=["start_station", "end_station"])
    return ranked.select("company_name", "rank", "start_station", "end_station", "trips")


def _station_ends(trips: DataFrame, *extra: str) -> DataFrame:
    """One row per trip end: (…extra, station, departure 0/1, arrival 0/1)."""
    ends = F.array(
        F.struct(F.col("start_station").alias("station"), F.lit(1).alias("dep"),
                 F.lit(0).alias("arr")),
        F.struct(F.col("end_station").alias("station"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr")))
    return trips.select(*extra, F.inline(ends)).where(F.col("station").isNotNull())


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per company, day and station."""
    dated = trips.where(F.col("start_date").isNotNull()).withColumn(
        "ride_day", F.to_date("start_date"))
    ends = _station_ends(dated, "company_name", "ride_day")
    agg = ends.groupBy("company_name", "ride_day", "station").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"))
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_rebalancing_needs(trips: DataFrame) -> DataFrame:
    """Per company and station, how often and by how much the station runs
    short: over its active days (a departure or arrival that day), the days
    with more departures than arrivals, the bicycles those days lacked
    (departures minus arrivals, summed), and the surplus on the other days.
    Stations that are short most days are where bicycles must be added or
    brought by staff."""
    daily = station_daily_net_flow(trips)
    short = F.greatest(-F.col("net_flow"), F.lit(0))
    surplus = F.greatest(F.col("net_flow"), F.lit(0))
    return daily.groupBy("company_name", "station").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("net_flow") < 0).alias("shortfall_days"),
        F.sum(short).cast("bigint").alias("total_shortfall"),
        F.sum(surplus).cast("bigint").alias("total_surplus"),
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"))


def bike_monthly_usage(trips: DataFrame) -> DataFrame:
    """Trips and exact riding seconds per company, bicycle and month label."""
    use = trips.where(F.col("bike_number").isNotNull() & F.col("start_date").isNotNull())
    return use.groupBy("company_name", "bike_number",
                       month_label(F.col("start_date")).alias("ride_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("ride_duration").cast("decimal(38,3)").alias("riding_seconds"))


def _month_keys(trips: DataFrame) -> list[Column]:
    return ["company_name", year_or_zero(F.col("start_date")).alias("ride_year"),
            month_or_zero(F.col("start_date")).alias("ride_month")]


def fleet_size_monthly(trips: DataFrame) -> DataFrame:
    """Exact distinct bicycles and trips per company and month (0/0 undated)."""
    return trips.groupBy(*_month_keys(trips)).agg(
        F.count_distinct("bike_number").alias("bikes"), F.count(F.lit(1)).alias("trips"))


# Two to this power registers: a standard error below 1%.
SKETCH_SIZE = 14


def _estimated(column: str) -> Column:
    """Estimated distinct values by a mergeable sketch, which lists the values
    of small groups and is therefore near exact for them."""
    sketch = F.hll_sketch_agg(F.col(column).cast("string"), F.lit(SKETCH_SIZE))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def fleet_size_monthly_approx(trips: DataFrame) -> DataFrame:
    """Estimated distinct bicycles per company and month."""
    return trips.groupBy(*_month_keys(trips)).agg(
        _estimated("bike_number").alias("approx_bikes"),
        F.count(F.lit(1)).alias("trips"))


def _both_stations(trips: DataFrame) -> DataFrame:
    both = F.filter(F.array("start_station", "end_station"), lambda s: s.isNotNull())
    return trips.select(*_month_keys(trips), F.explode_outer(both).alias("station"))


def active_stations_monthly(trips: DataFrame) -> DataFrame:
    """Exact distinct stations (start and end together) per company and month."""
    return _both_stations(trips).groupBy("company_name", "ride_year", "ride_month").agg(
        F.count_distinct("station").alias("stations"))


def active_stations_monthly_approx(trips: DataFrame) -> DataFrame:
    """Estimated distinct stations per company and month."""
    return _both_stations(trips).groupBy("company_name", "ride_year", "ride_month").agg(
        _estimated("station").alias("approx_stations"))


def duration_histogram(trips: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """Trips per company, member and five-minute duration bucket.

    Buckets: floor(d / 300) for 0 <= d < 7200, 24 for 7200 s and above,
    -1 for negative durations.
    """
    timed = trips.where(F.col("ride_duration").isNotNull())
    d = F.col("ride_duration")
    bucket = (F.when(d < 0, F.lit(-1)).when(d >= 7200, F.lit(24))
              .otherwise(F.floor(d / 300)).cast("int"))
    labels = timed.groupBy("company_name", "member_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    classed = with_rider_class(labels, rider_classes)
    member = member_or_label(F.col("rider_class"), F.col("member_type"))
    return classed.groupBy("company_name", member.alias("member"), "bucket").agg(
        F.sum("n").cast("bigint").alias("trips"))


def duration_percentiles_approx(trips: DataFrame, rider_classes: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 duration per company and member.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the rank error is bounded by 1/accuracy of the group size without
    sorting any group in one task.
    """
    timed = with_rider_class(trips.where(F.col("ride_duration").isNotNull()), rider_classes)
    member = member_or_label(F.col("rider_class"), F.col("member_type"))
    agg = timed.groupBy("company_name", member.alias("member")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("ride_duration", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("company_name", "member", "trips",
                      *[F.col("q")[i].cast("decimal(18,3)").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def frequent_routes(trips: DataFrame, support: float = 0.01) -> DataFrame:
    """Routes carrying at least ``support`` of their company's trips.

    Counts are exact: route counts are combined map-side, so the shuffle
    carries at most one partial count per route and partition, and the
    company totals come from the same aggregate. ``est_trips`` is the count.
    """
    routed = trips.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())
    pairs = routed.groupBy("company_name", "start_station", "end_station").agg(
        F.count(F.lit(1)).alias("c"))
    totals = pairs.groupBy(F.col("company_name").alias("t_company")).agg(
        F.sum("c").alias("n"))
    joined = pairs.join(totals, pairs.company_name == totals.t_company)
    return joined.where(F.col("c") >= F.lit(support) * F.col("n")).select(
        "company_name", "start_station", "end_station", F.col("c").cast("double").alias("est_trips"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of trips returning to their start station, per company and month."""
    use = trips.where(F.col("start_date").isNotNull() & F.col("start_station").isNotNull()
                      & F.col("end_station").isNotNull())
    agg = use.groupBy("company_name", month_label(F.col("start_date")).alias("ride_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("start_station") == F.col("end_station")).alias("round_trips"))
    return agg.withColumn("share", F.col("round_trips").cast("double") / F.col("trips"))


def feed_month_coverage(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Trips per registered feed and every month of its registry years."""
    months = registry.select(
        "feed",
        F.explode(F.sequence(
            F.make_date("first_year", F.lit(1), F.lit(1)),
            F.make_date("last_year", F.lit(12), F.lit(1)),
            F.expr("INTERVAL 1 MONTH"))).alias("m"),
    ).select("feed", F.date_format("m", "yyyy-MM").alias("ride_month"))
    counts = trips.where(F.col("start_date").isNotNull()).groupBy(
        F.col("feed").alias("c_feed"), month_label(F.col("start_date")).alias("c_month")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = months.join(counts, (months.feed == counts.c_feed)
                         & (months.ride_month == counts.c_month), "left")
    return joined.select("feed", "ride_month",
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("trips"))


def new_stations_first_seen(trips: DataFrame) -> DataFrame:
    """First start time and trips per company and station (either end)."""
    dated = trips.where(F.col("start_date").isNotNull())
    stations = F.array_distinct(F.filter(F.array("start_station", "end_station"),
                                         lambda s: s.isNotNull()))
    ends = dated.select("company_name", "start_date", F.explode(stations).alias("station"))
    return ends.groupBy("company_name", "station").agg(
        F.min("start_date").alias("first_seen"), F.count(F.lit(1)).alias("trips"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Consecutive trips of one bicycle where the next starts away from where
    the previous ended (both stations known, compared as text).

    Each bicycle's trips are ordered by (start_date, file_id, line_no). To
    keep a heavily used bicycle from landing in one task, the sequence is cut
    into calendar days: successors are found inside each day by a window, and
    the last trip of each active day is linked to the first trip of the
    bicycle's next active day through a small per-day summary. Both start from
    the same shuffled trips, so the trips are loaded once.
    """
    use = trips.where(F.col("start_date").isNotNull() & F.col("bike_number").isNotNull()).select(
        "company_name", "bike_number", "file_id", "line_no", "start_date",
        "start_station", "end_station", F.to_date("start_date").alias("day")).repartition("company_name", "bike_number", "day")
    order = [F.col("start_date"), F.col("file_id"), F.col("line_no")]
    w = Window.partitionBy("company_name", "bike_number", "day").orderBy(*order)
    inner = use.select(
        "company_name", "bike_number",
        F.col("file_id").alias("prev_file_id"), F.col("line_no").alias("prev_line_no"),
        F.col("end_station").alias("from_station"),
        F.lead("file_id").over(w).alias("next_file_id"),
        F.lead("line_no").over(w).alias("next_line_no"),
        F.lead("start_station").over(w).alias("to_station"))
    inner = inner.where(F.col("next_file_id").isNotNull())

    key = F.struct(*order)
    days = use.groupBy("company_name", "bike_number", "day").agg(
        F.min_by(F.struct("file_id", "line_no", "start_station"), key).alias("first"),
        F.max_by(F.struct("file_id", "line_no", "end_station"), key).alias("last"))
    wd = Window.partitionBy("company_name", "bike_number").orderBy("day")
    across = days.select(
        "company_name", "bike_number",
        F.col("last.file_id").alias("prev_file_id"), F.col("last.line_no").alias("prev_line_no"),
        F.col("last.end_station").alias("from_station"),
        F.lead("first").over(wd).alias("nxt"))
    across = across.where(F.col("nxt").isNotNull()).select(
        "company_name", "bike_number", "prev_file_id", "prev_line_no", "from_station",
        F.col("nxt.file_id").alias("next_file_id"), F.col("nxt.line_no").alias("next_line_no"),
        F.col("nxt.start_station").alias("to_station"))
    pairs = inner.unionByName(across)
    moved = pairs.where(F.col("from_station").isNotNull() & F.col("to_station").isNotNull()
                        & (F.col("from_station") != F.col("to_station")))
    return moved.select(
        "company_name", "bike_number", F.col("prev_file_id").cast("bigint"),
        F.col("prev_line_no").cast("int"), F.col("next_file_id").cast("bigint"),
        F.col("next_line_no").cast("int"), "from_station", "to_station")


SIGNATURE = ("company_name", "start_date", "member_type", "ride_duration",
             "start_station", "end_station", "bike_number")


def repeated_trip_signatures(trips: DataFrame) -> DataFrame:
    """Trip signatures held by trips in at least two files (NULLs equal)."""
    use = trips.where(F.col("start_date").isNotNull() & F.col("bike_number").isNotNull())
    agg = use.groupBy(*SIGNATURE).agg(F.count(F.lit(1)).alias("copies"),
                                      F.count_distinct("file_id").alias("files"))
    return agg.where(F.col("files") >= 2)


def trip_speed_outliers(trips: DataFrame, share: int = 5) -> DataFrame:
    """Trips that took less than one ``share``-th of their route's median duration.

    Such trips point to wrong clocks. A route is a company's ordered pair of
    different stations; its median (the lower one of an even count) is taken
    over durations above zero. The trips are stored once, since both the medians
    and the comparison read them.
    """
    route = ["company_name", "start_station", "end_station"]
    ridden = cut_lineage(trips.where(F.col("start_station") != F.col("end_station")).where(
        F.col("ride_duration").isNotNull()).select(
        "file_id", "line_no", "feed", *route, "ride_duration"))
    typical = ridden.where("ride_duration > 0").groupBy(*route).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ride_duration)")
        .cast("decimal(18,3)").alias("typical_duration"), F.count(F.lit(1)).alias("pair_trips"))
    return ridden.join(typical, route).where(
        F.col("ride_duration") * share < F.col("typical_duration")).select(
        "file_id", "line_no", "feed", *route, "ride_duration", "typical_duration", "pair_trips")


RIDE_MEASURES_SQL = """
SELECT CAST(IDENTIFIER(:column) AS STRING) AS column_value,
       count(*) AS total_rides,
       count_if(ride_duration <= 1800) AS total_rides_under_30min,
       count_if(ride_duration > 1800) AS total_rides_greater_30min,
       sum(ride_duration) AS duration_sum,
       count(DISTINCT start_station) + count(DISTINCT end_station) AS total_stations,
       count(DISTINCT bike_number) AS total_bikes
FROM trips
WHERE company_name = :company
GROUP BY IDENTIFIER(:column)
"""


def ride_measures_by_sql(trips: DataFrame, company: str | None, column: str) -> DataFrame:
    """The six hourly-fact measures of a company's trips per value of ``column``.

    Registers the trips as the view ``trips`` and passes both parameters to one
    SQL text, which an analyst can change; quotes in a company name are text. A
    column that trips don't have raises an error."""
    if column.lower() not in (c.lower() for c in trips.columns):
        raise ValueError(f"trips have no column {column!r}")
    register_views(trips=trips)
    measured = trips.sparkSession.sql(RIDE_MEASURES_SQL, args={"company": company, "column": column})
    return measured.select(
        "column_value", "total_rides", "total_rides_under_30min", "total_rides_greater_30min",
        rounded_hours(F.col("duration_sum")).alias("total_duration_hours"), "total_stations", "total_bikes")
