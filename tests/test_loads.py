"""Loading jobs: nightly append, rerun-safe replace, late merges, database export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators.facts import hourly_facts
from ridelake.session import work_path
from ridelake.sources.fact_store import read_facts, with_ride_year, write_facts
from ridelake.sources.feed_lines import FeedTables, load_trips
from ridelake.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replace_is_idempotent_per_feed_in_any_order(spark, small_dir):
    tables = FeedTables.read(spark, small_dir)
    classes = read_table(spark, small_dir, "rider_classes")
    facts = with_ride_year(hourly_facts(load_trips(tables), classes, grain="feed")).cache()
    feeds = [r.feed for r in facts.select("feed").distinct().collect()]
    store = work_path(spark, "replace-test")
    for feed in reversed(feeds):
        write_facts(facts.where(F.col("feed") == feed), store, mode="replace")
    write_facts(facts, store, mode="replace")
    write_facts(facts.where(F.col("feed") == feeds[0]), store, mode="replace")
    stored = read_facts(spark, store).select(*facts.columns).withColumn(
        "ride_year", F.col("ride_year").cast("bigint"))
    assert _same(stored, facts)
    append_store = work_path(spark, "append-test")
    write_facts(facts, append_store, mode="append")
    write_facts(facts, append_store, mode="append")
    assert read_facts(spark, append_store).count() == 2 * facts.count()


def test_even_ranges_of_skewed_facts(spark):
    """Made-up facts: most of them in one month, some without a time."""
    import uuid

    from ridelake.sources.jdbc import JdbcTarget, read_jdbc_evenly, write_jdbc
    hour = F.expr("make_interval(0, 0, 0, 0, CASE WHEN id % 10 = 0 THEN id * 8 ELSE id % 700 END)")
    facts = spark.range(4000).select("id", F.when(F.col("id") % 100 != 3, F.lit("2016-01-01").cast("timestamp") + hour).alias("ride_date"))
    target = JdbcTarget(url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true",
                        table="FACTS", driver="org.apache.derby.jdbc.EmbeddedDriver")
    write_jdbc(facts, target)
    back = read_jdbc_evenly(spark, target, "ride_date", facts)
    assert _same(back.toDF("id", "ride_date"), facts)
    sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * 4000 / 8
    assert read_jdbc_evenly(spark, target, "ride_date", facts.limit(0)).count() == 4000
