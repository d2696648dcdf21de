"""Delivery and data-quality audits of the feeds.

These operators answer operational questions about what was delivered and
how well it loaded: the feed catalogue, re-delivered and late files, lines
set aside and why, per-file reconciliation, per-feed quality scorecards,
rider labels, unparsed start times, header bindings and inferred column
types. Inputs are the delivered tables and the outputs of
``ridelake.sources.feed_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import month_or_zero, year_or_zero
from ridelake.functions.parsing import parse_start_time
from ridelake.functions.riders import CLASS_NAMES, class_lookup
from ridelake.sources.feed_lines import (
    CANONICAL_FIELDS, distinct_lines, file_bindings, file_headers,
)

MICROS_PER_DAY = 86_400_000_000


def feed_catalog(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Every registered or delivered feed with its deliveries summarised."""
    delivered = files.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("object_key").alias("objects"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    reg = registry.select(F.col("feed").alias("r_feed"), "company_name", "parse_mode")
    joined = reg.join(delivered, reg.r_feed == delivered.feed, "full_outer")
    return joined.select(
        F.coalesce("r_feed", "feed").alias("feed"), "company_name", "parse_mode",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.col("first_received").cast("timestamp"), F.col("last_received").cast("timestamp"))


def redelivered_files(files: DataFrame) -> DataFrame:
    """Objects delivered more than once, with every delivery's file id."""
    agg = files.groupBy("feed", "object_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return agg.where(F.col("deliveries") > 1).select(
        "feed", "object_key", "deliveries", F.col("file_ids").cast("array<bigint>"),
        F.col("first_received").cast("timestamp"), F.col("last_received").cast("timestamp"))


def first_deliveries(files: DataFrame) -> DataFrame:
    """file_id of each (feed, object_key)'s first delivery (least received_at,
    then least file_id)."""
    first = files.groupBy("feed", "object_key").agg(
        F.min(F.struct("received_at", "file_id")).alias("f"))
    return first.select(F.col("f.file_id").alias("file_id"))


def later_deliveries(files: DataFrame) -> DataFrame:
    """file_id of every delivery but the first of its (feed, object_key)."""
    return files.select("file_id").distinct().join(first_deliveries(files), "file_id", "left_anti")


def replaced_deliveries(files: DataFrame) -> DataFrame:
    """file_id of every delivery but the latest of its (feed, object_key)
    (greatest received_at, then greatest file_id)."""
    latest = files.groupBy("feed", "object_key").agg(
        F.max(F.struct("received_at", "file_id")).alias("l")).select("l.file_id")
    return files.select("file_id").distinct().join(latest, "file_id", "left_anti")


def reconcile_rides(usage: DataFrame, trips: DataFrame, files: DataFrame) -> DataFrame:
    """Stored rides beside delivered trips per company and month (0 without a date).

    ``repeated_rides`` is the part of the stored rides that repeated fact rows
    hold, ``redelivered_rides`` the part of the trips that came with a later
    delivery of the same object: the two usual reasons for a difference.
    """
    month = [year_or_zero(F.col("date")).alias("ride_year"), month_or_zero(F.col("date")).alias("ride_month")]
    zero = F.lit(0).cast("bigint")
    stored = usage.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "date", F.col("ride_date")).select(
        "company_name", *month, (F.col("total_rides") * F.col("copies")).alias("stored_rides"),
        (F.col("total_rides") * (F.col("copies") - 1)).alias("repeated_rides"),
        zero.alias("feed_rides"), zero.alias("redelivered_rides"))
    per_file = trips.withColumn("date", F.col("start_date")).groupBy("file_id", "company_name", *month).agg(
        F.count(F.lit(1)).alias("feed_rides"))
    later = later_deliveries(files).withColumn("later", F.lit(True))
    delivered = per_file.join(later, "file_id", "left").select(
        "company_name", "ride_year", "ride_month", zero.alias("stored_rides"), zero.alias("repeated_rides"),
        "feed_rides", F.when(F.col("later"), F.col("feed_rides")).otherwise(0).alias("redelivered_rides"))
    sums = [F.sum(c).alias(c) for c in ("stored_rides", "repeated_rides", "feed_rides", "redelivered_rides")]
    return stored.unionByName(delivered).groupBy("company_name", "ride_year", "ride_month").agg(*sums).withColumn(
        "difference", F.col("stored_rides") - F.col("feed_rides"))


def dedupe_redelivered_trips(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Trips of first deliveries only (a semi join on the file id)."""
    return trips.join(first_deliveries(files), "file_id", "left_semi")


def late_files(trips: DataFrame, files: DataFrame, max_lag_days: int = 31) -> DataFrame:
    """Files received more than ``max_lag_days`` whole days after their
    latest trip start (wall clock, compared without zone conversion)."""
    latest = trips.where(F.col("start_date").isNotNull()).groupBy("file_id").agg(
        F.max("start_date").alias("latest_start"))
    joined = latest.join(files.select("file_id", "feed", "received_at"), "file_id")
    micros = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros("latest_start")
    lag = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
    out = joined.select("file_id", "feed", "latest_start",
                        F.col("received_at").cast("timestamp"), lag.alias("lag_days"))
    return out.where(F.col("lag_days") > max_lag_days)


def feed_delivery_delay(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Delivery delay per feed and covered month.

    A file covers the month of its latest trip start; its delay is the whole
    days from the end of that month to its arrival (negative if it arrived
    before the month ended). Per feed and covered month: files delivered,
    and the median (exact, by percentile) and longest delay.
    """
    latest = trips.where(F.col("start_date").isNotNull()).groupBy("file_id").agg(
        F.max("start_date").alias("latest_start"))
    month_start = F.date_trunc("month", F.col("latest_start"))
    month_end = F.add_months(month_start, 1).cast("timestamp")
    per_file = latest.join(files.select("file_id", "feed", "received_at"), "file_id").select(
        "feed", F.date_format("latest_start", "yyyy-MM").alias("covered_month"),
        F.floor((F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(month_end))
                / F.lit(MICROS_PER_DAY)).cast("bigint").alias("delay_days"))
    return per_file.groupBy("feed", "covered_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.median("delay_days").cast("double").alias("median_delay_days"),
        F.max("delay_days").alias("max_delay_days"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Data lines that give no trip, with the first reason; line as stored."""
    bad = classified.where(F.col("reason").isNotNull())
    return bad.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
                      "feed", "reason", "line")


def file_load_audit(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per delivered file: data lines, trips, lines set aside, and trips
    lacking a start time or duration. Files without lines report zeros.

    ``outcomes`` are the per-line outcomes of a load (one row per distinct
    data line with its typed trip columns and ``outcome``), so the whole
    reconciliation is one aggregation over one binding of the lines.
    """
    trip = F.col("outcome") == "trip"
    per_file = outcomes.groupBy(F.col("file_id").alias("o_file")).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(trip).alias("trips"),
        F.count_if(~trip).alias("set_aside"),
        F.count_if(trip & F.col("start_date").isNull()).alias("null_start_date"),
        F.count_if(trip & F.col("ride_duration").isNull()).alias("null_duration"))
    joined = files.select("file_id", "feed", "received_at").join(
        per_file, F.col("file_id") == F.col("o_file"), "left")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(
        F.col("file_id").cast("bigint"), "feed", F.col("received_at").cast("timestamp"),
        zero("data_lines"), zero("trips"), zero("set_aside"), zero("null_start_date"),
        zero("null_duration"))


def feed_quality_summary(trips: DataFrame, rider_classes: DataFrame) -> DataFrame:
    """Per feed scorecard of missing and suspicious trip fields."""
    lookup = class_lookup(rider_classes)
    joined = trips.join(lookup, F.col("member_type") == F.col("_label"), "left")
    d = F.col("ride_duration")
    unmapped = (F.col("member_type").isNotNull() & F.col("_label_class").isNull()
                & ~F.col("member_type").isin(*CLASS_NAMES))
    return joined.groupBy("feed").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("start_date").isNull()).alias("null_start_date"),
        F.count_if(d.isNull()).alias("null_duration"),
        F.count_if(F.col("member_type").isNull()).alias("null_member_type"),
        F.count_if(F.col("start_station").isNull()).alias("null_start_station"),
        F.count_if(F.col("end_station").isNull()).alias("null_end_station"),
        F.count_if(F.col("bike_number").isNull()).alias("null_bike"),
        F.count_if(d <= 0).alias("negative_or_zero_duration"),
        F.count_if(d > 86400).alias("over_24h"),
        F.count_if(unmapped).alias("unmapped_label"))


def unparsed_start_times(raw_fields: DataFrame) -> DataFrame:
    """Per feed, raw start-time texts (NULL when empty) that give no time."""
    failed = raw_fields.where(parse_start_time(F.col("raw_start_date")).isNull())
    return failed.groupBy("feed", F.col("raw_start_date").alias("raw_start")).agg(
        F.count(F.lit(1)).alias("trips"))


def header_layout_by_file(lines: DataFrame, registry: DataFrame, headers: DataFrame) -> DataFrame:
    """For every delivered file of a registered feed and each canonical field:
    the chosen layout and where its header column sits (NULLs when no layout
    fits or the file has no header line)."""
    clean = distinct_lines(lines)
    files = lines.select("file_id", "feed").distinct()
    files = files.join(registry.select("feed"), "feed", "left_semi")
    bound = file_bindings(file_headers(clean), headers).select(
        "file_id", "layout", "header_fields", "_chosen",
        *[F.col(f"pos_{f}") for f in CANONICAL_FIELDS])
    with_binding = files.join(bound, "file_id", "left")
    per_field = with_binding.select(
        "file_id", "feed", "layout", "header_fields", "_chosen",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"pos_{f}").alias("position"))
                           for f in CANONICAL_FIELDS])))
    raw = F.try_element_at(
        F.filter(F.col("_chosen.fields"), lambda x: x["field"] == F.col("field")), F.lit(1)
    )["raw_header"]
    return per_field.select(
        F.col("file_id").cast("bigint"), "feed", "field", "layout",
        raw.alias("raw_header"), F.col("position").cast("int"),
        F.try_element_at(F.col("header_fields"), F.col("position")).alias("header_as_written"))


INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def infer_column_types(records: DataFrame) -> DataFrame:
    """Inferred type per feed and lower-cased column name over the column's
    non-NULL values: int, bigint, double, timestamp or string. ``records``
    are feed records carrying their line's ``feed``."""
    vals = records.select("feed", F.lower("column_name").alias("column_name"), "value")
    v = F.col("value")
    present = v.isNotNull()
    is_int = v.rlike(INTEGER) & v.try_cast("int").isNotNull()
    is_long = v.rlike(INTEGER) & v.try_cast("bigint").isNotNull()
    is_dec = v.rlike(DECIMAL)
    is_ts = parse_start_time(v).isNotNull()
    agg = vals.groupBy("feed", "column_name").agg(
        F.count_if(present).alias("non_null"),
        F.count_if(present & ~is_int).alias("not_int"),
        F.count_if(present & ~is_long).alias("not_long"),
        F.count_if(present & ~is_dec).alias("not_dec"),
        F.count_if(present & ~is_ts).alias("not_ts"))
    kind = (F.when(F.col("non_null") == 0, "string")
            .when(F.col("not_int") == 0, "int")
            .when(F.col("not_long") == 0, "bigint")
            .when(F.col("not_dec") == 0, "double")
            .when(F.col("not_ts") == 0, "timestamp")
            .otherwise("string"))
    return agg.select("feed", "column_name", kind.alias("inferred_type"), "non_null")


# Headers of the columns that hold a trip's end time.
END_TIME_COLUMN = {"end_time": ("end date", "end time", "end_time", "stoptime")}
# Durations and end times are rounded differently; up to this many seconds apart they agree.
UNIT_TOLERANCE = 120


def duration_units(trips: DataFrame) -> DataFrame:
    """Whether each feed's durations are seconds or minutes, judged by its end times.

    ``trips`` carry ``end_time`` as delivered text. Compared are trips with a start, a
    readable end and a positive duration; the unit that fits more of them wins, and is NULL
    if both fit equally many. Feeds without such trips have zero counts.
    """
    elapsed = F.unix_micros("ended") - F.unix_micros("start_date")
    fits = lambda seconds: F.abs(F.col("ride_duration") * seconds * 1_000_000 - elapsed) < UNIT_TOLERANCE * 1_000_000
    compared = (F.col("ride_duration") > 0) & elapsed.isNotNull()
    counts = trips.withColumn("ended", parse_start_time(F.col("end_time"))).groupBy("feed").agg(
        F.count_if(compared).alias("compared"),
        F.count_if(compared & fits(1)).alias("fits_seconds"),
        F.count_if(compared & fits(60)).alias("fits_minutes"))
    return counts.withColumn("unit", F.when(F.col("fits_seconds") > F.col("fits_minutes"), "seconds").when(
        F.col("fits_minutes") > F.col("fits_seconds"), "minutes"))
