"""The Parquet fact store: hourly facts kept between the load and the reports.

Facts are stored partitioned by ``feed`` and ``ride_year`` (0 for undated
facts). Two write modes:

* ``append`` adds rows, as a plain load does; running it twice doubles them.
* ``replace`` overwrites only the (feed, ride_year) partitions present in
  the written frame (dynamic partition overwrite), so a rerun, or one run per
  feed in any order, leaves the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.calendar import year_or_zero

PARTITION_COLUMNS = ("feed", "ride_year")


def with_ride_year(facts: DataFrame) -> DataFrame:
    """Add ``ride_year``, the calendar year of ``ride_date``, 0 when NULL."""
    return facts.withColumn("ride_year", year_or_zero(F.col("ride_date")))


def write_facts(facts: DataFrame, path: str, mode: str = "append") -> None:
    """Store feed-grain facts under ``path``, partitioned by feed and year."""
    frame = facts if "ride_year" in facts.columns else with_ride_year(facts)
    # Rebalance by the partition columns: few files per partition, hot
    # partitions split across writers by adaptive execution.
    writer = frame.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS)
    if mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "replace":
        (writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
    else:
        raise ValueError(f"unknown fact store mode {mode!r}")


# Declared schema of the fact store, so partition columns read back with
# their own types rather than types guessed from folder names.
FACT_STORE_SCHEMA = (
    "company_name string, ride_date timestamp, ride_dow int, member string, "
    "total_rides bigint, total_rides_under_30min bigint, total_rides_greater_30min bigint, "
    "total_duration_hours int, total_stations bigint, total_bikes bigint, "
    "feed string, ride_year bigint"
)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Load the store; filters on feed or ride_year prune partitions.

    Facts have one ride at least; a row without rides only marks a partition that
    a correction has emptied."""
    return spark.read.schema(FACT_STORE_SCHEMA).parquet(path).where("total_rides > 0")


def read_table_as(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like`` with ``like``'s schema and column
    order (partition columns keep their declared types)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write any result table as Parquet (used for trips and quarantine). By
    default the path must be new, so no earlier result can be lost."""
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)
