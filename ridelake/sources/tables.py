"""Read the delivered Parquet tables of one folder by name.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Callers
pass the columns they need so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The six delivered tables of the trip domain.
FEED_REGISTRY = "feed_registry"
FEED_HEADERS = "feed_headers"
RIDER_CLASSES = "rider_classes"
FEED_FILES = "feed_files"
FEED_LINES = "feed_lines"
HOURLY_USAGE = "hourly_usage"

# Column order of the stored hourly facts (the ten-column fact table).
FACT_COLUMNS = [
    "company_name", "ride_date", "ride_dow", "member", "total_rides",
    "total_rides_under_30min", "total_rides_greater_30min",
    "total_duration_hours", "total_stations", "total_bikes",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table, optionally projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_hourly_usage(spark: SparkSession, tables_dir: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The stored hourly facts, with their declared column types."""
    df = read_table(spark, tables_dir, HOURLY_USAGE)
    typed = df.select(
        F.col("company_name").cast("string"),
        F.col("ride_date").cast("timestamp"),
        F.col("ride_dow").cast("int"),
        F.col("member").cast("string"),
        F.col("total_rides").cast("bigint"),
        F.col("total_rides_under_30min").cast("bigint"),
        F.col("total_rides_greater_30min").cast("bigint"),
        F.col("total_duration_hours").cast("int"),
        F.col("total_stations").cast("bigint"),
        F.col("total_bikes").cast("bigint"),
    )
    return typed.select(*columns) if columns is not None else typed


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names (session temp views),
    for reports written as parameterised SQL, e.g.
    ``spark.sql("... WHERE company_name = :company", args={"company": c})``."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
