"""Binding delivered feed lines to canonical trips.

Feeds arrive as CSV files whose header names the columns; column order
changes from file to file, one feed mixes two header sets, and a few lines
are blank, repeated headers or ragged. Each file is therefore read with its
*own* header: the header line is split, matched by name (ignoring case)
against the feed's known layouts, and every data line of the file is bound
by the positions found there -- never by position across files.

Scale: the line table is the largest input. It is hash-partitioned by
``file_id`` exactly once; deduplication of (file_id, line_no), header
resolution and the header-to-line join all reuse that partitioning, so the
whole binding costs a single shuffle of the lines. A file holds a bounded
number of lines, so the key cannot be skewed by a hot feed or station.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.csv_text import (
    empty_to_null, split_fields, split_unquoted, strip_carriage_return, unquote,
)
from ridelake.functions.parsing import (
    integer_id, normalize_id, parse_duration, parse_start_time,
)
from ridelake.sources.tables import FEED_HEADERS, FEED_LINES, FEED_REGISTRY, read_table

# The six canonical trip fields every layout must name.
CANONICAL_FIELDS = (
    "start_date", "member_type", "ride_duration",
    "start_station", "end_station", "bike_number",
)

# Reasons a data line gives no trip, in the order they are tested.
REASONS = ("unregistered_feed", "no_layout", "blank", "repeated_header", "field_count")

# parse_mode values of the registry.
RENAME, CAST, CAST_KEEP_STATIONS = "rename", "cast", "cast_keep_stations"

# Files differ in size, so some tasks for each core keep all cores busy to the end.
TASKS_PER_CORE = 4

TRIP_COLUMNS = (
    "file_id", "line_no", "feed", "company_name", "start_date", "member_type",
    "ride_duration", "start_station", "end_station", "bike_number",
)


@dataclass(frozen=True)
class FeedTables:
    """The three inputs of trip binding."""

    lines: DataFrame      # file_id, line_no, feed, line
    registry: DataFrame   # feed, company_name, parse_mode, first_year, last_year
    headers: DataFrame    # feed, layout, field, raw_header

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "FeedTables":
        return cls(
            lines=read_table(spark, tables_dir, FEED_LINES, ["file_id", "line_no", "feed", "line"]),
            registry=read_table(spark, tables_dir, FEED_REGISTRY,
                                ["feed", "company_name", "parse_mode", "first_year", "last_year"]),
            headers=read_table(spark, tables_dir, FEED_HEADERS, ["feed", "layout", "field", "raw_header"]),
        )


def distinct_lines(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (file_id, line_no), hash-partitioned by file_id.

    Rows sharing (file_id, line_no) are identical copies, so a hash
    ``distinct`` over the four columns keeps one of each; it runs on the
    file_id partitioning without a further shuffle. Adds ``text``, the line
    without its trailing carriage return; ``line`` stays as stored.

    ``line_no`` passes through a generator, so a filter on it stays above the
    shuffle: header and data lines then come from one read of the lines and one
    exchange, which both branches share. It runs before the copies are removed,
    so that each branch only compares its own lines.

    Binding a line costs far more than moving it. Without ``partitions`` their
    number is therefore fixed too, or Spark would merge them by their bytes into
    fewer than the cores can share evenly.
    """
    cols = lines.select("file_id", "line_no", "feed", "line")
    spark = lines.sparkSession
    parted = cols.repartition(partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                                TASKS_PER_CORE * spark.sparkContext.defaultParallelism), "file_id")
    numbered = parted.select("file_id", "feed", "line", F.inline(F.array(F.struct("line_no"))))
    return evaluate_once(numbered.distinct(), strip_carriage_return(F.col("line")).alias("text"))


def file_headers(clean: DataFrame) -> DataFrame:
    """file_id, feed, header_text, header_fields (unquoted), header_width."""
    head = clean.where(F.col("line_no") == 1)
    fields = split_unquoted(F.col("text"))
    return head.select(
        "file_id", "feed",
        F.col("text").alias("header_text"),
        fields.alias("header_fields"),
        F.size(fields).alias("header_width"),
    )


def layout_catalog(headers: DataFrame) -> DataFrame:
    """One row per feed: its layouts in alphabetical order, each with its
    fields (field, raw_key = lower-cased raw header, raw_header).

    One aggregation: the feed's header rows are collected (copies removed
    with ``array_distinct``) and grouped into layouts with array functions.
    """
    rows = headers.select("feed", F.struct(
        "layout", "field", F.lower("raw_header").alias("raw_key"), "raw_header").alias("h"))
    per_feed = rows.groupBy(F.col("feed").alias("c_feed")).agg(
        F.array_distinct(F.collect_list("h")).alias("hs"))
    names = F.array_sort(F.array_distinct(F.transform("hs", lambda h: h["layout"])))

    def layout(name: Column) -> Column:
        mine = F.filter("hs", lambda h: h["layout"] == name)
        fields = F.transform(mine, lambda h: F.struct(
            h["field"].alias("field"), h["raw_key"].alias("raw_key"),
            h["raw_header"].alias("raw_header")))
        return F.struct(name.alias("layout"), F.array_sort(fields).alias("fields"))

    return per_feed.select("c_feed", F.transform(names, layout).alias("layouts"))


def _count_equal(keys: Column, key: Column) -> Column:
    return F.size(F.filter(keys, lambda k: k == key))


def _field_is(name: str):
    return lambda x: x["field"] == F.lit(name)


def file_bindings(file_heads: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file with a header line: the chosen layout (NULL when none fits)
    and, for each canonical field, its 1-based header position.

    A layout fits when each of its raw headers equals exactly one header
    column ignoring case; the alphabetically first fitting layout wins.
    Evaluated per header row with array functions against the file's feed's
    small layout catalogue -- no shuffle of its own.
    """
    catalog = layout_catalog(headers)
    joined = file_heads.join(catalog, file_heads.feed == catalog.c_feed, "left")
    keys = F.transform(F.col("header_fields"), lambda h: F.lower(h))
    fitting = F.filter(
        F.coalesce(F.col("layouts"), F.array()),
        lambda lay: F.forall(lay["fields"], lambda f: _count_equal(F.col("_keys"), f["raw_key"]) == 1))
    bound = joined.withColumn("_keys", keys).withColumn(
        "_chosen", F.try_element_at(fitting, F.lit(1)))
    cols = [F.col(c) for c in file_heads.columns]
    positions = []
    for f in CANONICAL_FIELDS:
        raw_key = F.try_element_at(
            F.filter(F.col("_chosen.fields"), _field_is(f)), F.lit(1))["raw_key"]
        positions.append(F.when(F.col("_chosen").isNotNull(),
                                F.array_position(F.col("_keys"), raw_key).cast("int"))
                         .alias(f"pos_{f}"))
    return bound.select(*cols, F.col("_chosen.layout").alias("layout"), "_chosen", *positions)


def classify_lines(tables: FeedTables, partitions: int | None = None,
                   further: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Every distinct data line (line_no > 1) with its file's binding and the
    first reason it gives no trip (``reason`` NULL for lines that become trips).

    Columns: file_id, line_no, feed, line, text, reason, company_name,
    parse_mode, layout, header_width, fields (raw, still quoted), pos_*.
    ``further`` locates more columns than the six fields, see ``bind_lines``.
    """
    clean = distinct_lines(tables.lines, partitions)
    return bind_lines(clean.where(F.col("line_no") > 1), file_headers(clean), tables, further, beside=True)


def bind_lines(data: DataFrame, heads: DataFrame, tables: FeedTables,
               further: Mapping[str, Sequence[str]] | None = None, beside: bool = False) -> DataFrame:
    """Bind data lines to their files' headers (``heads``, see ``file_headers``).

    ``further`` maps a name to lower-case headers; ``pos_<name>`` is then the
    position of the file's first column headed by one of them, else NULL.
    ``beside`` says that both are partitioned by file already. A task then hashes
    its few headers, which spares sorting all of its lines.
    """
    bindings = file_bindings(heads, tables.headers).drop("feed", "_chosen").withColumns(
        {f"pos_{name}": _first_headed(headers) for name, headers in (further or {}).items()})
    registry = tables.registry.select(
        F.col("feed").alias("r_feed"), "company_name", "parse_mode")
    joined = (data.join(bindings.hint("shuffle_hash") if beside else bindings, "file_id", "left")
              .join(registry, F.col("feed") == F.col("r_feed"), "left"))
    reason = (
        F.when(F.col("r_feed").isNull(), F.lit("unregistered_feed"))
        .when(F.col("layout").isNull(), F.lit("no_layout"))
        .when(F.col("text") == "", F.lit("blank"))
        .when((F.length("text") == F.length("header_text"))
              & (F.lower(F.col("text")) == F.lower(F.col("header_text"))), F.lit("repeated_header"))
        .when(F.size(F.col("fields")) != F.col("header_width"), F.lit("field_count"))
    )
    with_fields = evaluate_once(joined, split_fields(F.col("text")).alias("fields"))
    return with_fields.withColumn("reason", reason).drop("r_feed", "header_fields")


def _first_headed(headers: Sequence[str]) -> Column:
    matches = F.transform("header_fields", lambda h: F.lower(h).isin(*headers))
    return F.nullif(F.array_position(matches, True), F.lit(0)).cast("int")


def evaluate_once(df: DataFrame, *exprs: Column) -> DataFrame:
    """Append ``exprs`` as columns computed exactly once per row.

    The columns come out of a one-row ``inline`` generator. A generator is an
    optimisation fence: predicates on its output are not pushed below it and
    its expressions are not inlined into later projections, so an expensive
    expression (the regex CSV split, the typing of six fields) is never
    re-evaluated inside a pushed-down filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*exprs))))


def _field(pos: str) -> Column:
    return empty_to_null(unquote(F.try_element_at(F.col("fields"), F.col(pos))))


@dataclass(frozen=True)
class TypingOptions:
    """Opt-in corrections to how feed text is typed (defaults keep values as
    delivered).

    ``minute_feeds``: feeds whose durations are minutes; they are converted
    to seconds. ``thousands_separator_feeds``: feeds whose numbers may carry
    ``,`` thousands separators (``"1,801.0"``), removed before parsing.
    """

    minute_feeds: tuple[str, ...] = ()
    thousands_separator_feeds: tuple[str, ...] = ()


def _typed(raw: DataFrame, options: TypingOptions, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type the six raw fields of ``raw`` (see ``_raw_fields``)."""
    if options.thousands_separator_feeds:
        raw = raw.withColumn("raw_ride_duration", F.when(
            F.col("feed").isin(*options.thousands_separator_feeds)
            & F.col("raw_ride_duration").rlike(r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?$"),
            F.regexp_replace("raw_ride_duration", ",", "")).otherwise(F.col("raw_ride_duration")))
    mode = F.col("parse_mode")
    duration = parse_duration(F.col("raw_ride_duration"), mode != F.lit(RENAME))
    if options.minute_feeds:
        duration = F.when(F.col("feed").isin(*options.minute_feeds),
                          (duration * 60).cast("decimal(18,3)")).otherwise(duration)
    cast_stations = mode == F.lit(CAST)
    cast_bike = mode.isin(CAST, CAST_KEEP_STATIONS)

    def ident(col: str, cast: Column) -> Column:
        text = F.col(col)
        return F.when(cast, integer_id(text)).otherwise(normalize_id(text))

    # Identifying columns pass through the generator untouched (so filters on
    # feed, company or file reach the scan); the typed fields come out of it.
    return raw.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("int").alias("line_no"),
        "feed", "company_name", *carry,
        F.inline(F.array(F.struct(
            parse_start_time(F.col("raw_start_date")).alias("start_date"),
            F.col("raw_member_type").alias("member_type"),
            duration.alias("ride_duration"),
            ident("raw_start_station", cast_stations).alias("start_station"),
            ident("raw_end_station", cast_stations).alias("end_station"),
            ident("raw_bike_number", cast_bike).alias("bike_number"),
        ))))


def _raw_fields(bound: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return bound.select(
        "file_id", "line_no", "feed", "company_name", "parse_mode", *carry,
        *[_field(f"pos_{f}").alias(f"raw_{f}") for f in CANONICAL_FIELDS],
    )


def type_trips(bound: DataFrame, options: TypingOptions = TypingOptions(),
               further: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Canonical typed trips from lines that bind (reason NULL).

    ``further`` names columns located by ``bind_lines``, added as unquoted text;
    ``carry`` names columns of ``bound`` to keep.

    Only lines of a file bind. Saying so gives them the same scan condition as
    the header lines that are joined to them, so both share one read."""
    lines = bound.where(F.col("reason").isNull() & F.col("file_id").isNotNull()).withColumns(
        {name: _field(f"pos_{name}") for name in further})
    kept = (*further, *carry)
    return _typed(_raw_fields(lines, kept), options, kept)


def line_outcomes(bound: DataFrame, options: TypingOptions = TypingOptions()) -> DataFrame:
    """Every classified data line once, without filtering: the trip columns
    (NULL for a line set aside), ``reason`` and the stored ``line`` (NULL for
    a trip), and ``outcome`` = ``trip`` or ``set_aside``. Lets one pass over
    the lines feed both the trip table and the quarantine."""
    typed = _typed(_raw_fields(bound, carry=("reason", "line")), options,
                   carry=("reason", "line"))
    is_trip = F.col("reason").isNull()
    trip_cols = ("start_date", "member_type", "ride_duration", "start_station",
                 "end_station", "bike_number")
    return typed.select(
        "file_id", "line_no", "feed",
        *[F.when(is_trip, F.col(c)).alias(c) for c in ("company_name", *trip_cols)],
        "reason", F.when(~is_trip, F.col("line")).alias("line"),
        F.when(is_trip, F.lit("trip")).otherwise(F.lit("set_aside")).alias("outcome"))


def load_trips(tables: FeedTables, partitions: int | None = None,
               options: TypingOptions = TypingOptions()) -> DataFrame:
    """The canonical trip table: one row per binding data line."""
    return type_trips(classify_lines(tables, partitions), options)


def raw_trip_fields(tables: FeedTables) -> DataFrame:
    """Binding lines with their six fields as unquoted text (before typing)."""
    return _raw_fields(classify_lines(tables).where(F.col("reason").isNull()))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Every data line whose field count equals its file's header width, with its
    file's ``header_fields`` and its own ``fields``, quotes still in place."""
    clean = distinct_lines(lines)
    heads = file_headers(clean).select("file_id", "header_fields", "header_width")
    data = clean.where((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = data.join(heads.hint("shuffle_hash"), "file_id")
    return evaluate_once(joined, split_fields(F.col("text")).alias("fields")).where(F.size("fields") == F.col("header_width"))


def split_records(lines: DataFrame) -> DataFrame:
    """Every data line whose field count equals its file's header width, split:
    file_id, line_no, feed, header_fields, header_width and ``values``, both
    arrays unquoted and in file order."""
    values = F.when(F.col("text").contains('"'), F.transform("fields", unquote)).otherwise(F.col("fields"))
    return _split_lines(lines).select("file_id", "line_no", "feed", "header_fields", "header_width", values.alias("values"))


def feed_records(lines: DataFrame, keep_feed: bool = False) -> DataFrame:
    """Generic CSV records: one row per field of every data line whose field
    count equals its file's header width, named by that file's header.

    Columns: file_id, line_no, position (1-based), column_name, value (and
    the line's feed when ``keep_feed``).
    """
    cells = _split_lines(lines).select("file_id", "line_no", "feed", "header_fields", F.posexplode("fields").alias("at", "field"))
    out = cells.select(
        F.col("file_id").cast("bigint"),
        F.col("line_no").cast("int"),
        (F.col("at") + 1).cast("int").alias("position"),
        F.get("header_fields", F.col("at")).alias("column_name"),
        empty_to_null(unquote(F.col("field"))).alias("value"),
        "feed",
    )
    return out if keep_feed else out.drop("feed")
