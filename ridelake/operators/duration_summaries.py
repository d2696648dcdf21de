"""Trip durations summed up per company and day, so that any period can be answered from storage.

A day's durations are kept as a KLL sketch. Sketches of many days merge into one, whose
quantiles stay within a known distance of the exact ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Values a sketch keeps at least; the rank of a quantile is then off by about 0.3 percent.
SKETCH_SIZE = 1000


def write_duration_summaries(trips: DataFrame, path: str) -> None:
    """Store ``company_name``, ``ride_day``, ``trips`` and ``durations`` (a sketch) under ``path``,
    ordered by day. Trips without a start or a duration are left out."""
    days = trips.where(F.col("start_date").isNotNull() & F.col("ride_duration").isNotNull()).groupBy(
        "company_name", F.to_date("start_date").alias("ride_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.kll_sketch_agg_double(F.col("ride_duration").cast("double"), F.lit(SKETCH_SIZE)).alias("durations"))
    days.repartitionByRange("ride_day").sortWithinPartitions("ride_day").write.parquet(path)


def period_duration_percentiles(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Trips, median and 90th percentile of their duration per company from ``first_day`` to
    ``last_day``, both included, read from the stored summaries alone."""
    days = spark.read.parquet(path).where(F.col("ride_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = days.groupBy("company_name").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("durations", F.lit(SKETCH_SIZE)).alias("durations"))
    return merged.select("company_name", "trips", *[
        F.kll_sketch_get_quantile_double("durations", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])
