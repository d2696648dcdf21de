"""Properties that must hold whatever the data's layout: results do not
depend on how the input is partitioned or ordered, and totals agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators.facts import hourly_facts
from ridelake.operators.reports import monthly_rider_mix, monthly_rides, yearly_rides
from ridelake.sources.feed_lines import FeedTables, load_trips
from ridelake.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts,seed", [(1, 1), (7, 2), (23, 3)])
def test_trips_do_not_depend_on_input_layout(spark, odd_dir, parts, seed):
    tables = FeedTables.read(spark, odd_dir)
    shuffled_lines = (tables.lines.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
                      .repartition(parts).select("line", "feed", "line_no", "file_id"))
    shuffled = FeedTables(shuffled_lines, tables.registry, tables.headers)
    assert _same(load_trips(shuffled), load_trips(tables))


def test_totals_agree_and_classes_never_exceed_total(spark, odd_dir):
    trips = load_trips(FeedTables.read(spark, odd_dir)).cache()
    classes = read_table(spark, odd_dir, "rider_classes")
    facts = hourly_facts(trips, classes, grain="feed").drop("feed").cache()
    n = trips.count()
    assert facts.agg(F.sum("total_rides")).collect()[0][0] == n
    assert monthly_rides(facts).agg(F.sum("total_rides")).collect()[0][0] == n
    assert yearly_rides(facts).agg(F.sum("total_rides")).collect()[0][0] == n
    bad = facts.where(F.col("total_rides_under_30min") + F.col("total_rides_greater_30min")
                      > F.col("total_rides"))
    assert bad.count() == 0
    mix = monthly_rider_mix(facts)
    assert mix.where(F.col("total_casual") + F.col("total_member") > F.col("total_rides")).count() == 0
    company = hourly_facts(trips, classes, grain="company")
    assert _same(monthly_rider_mix(company), mix)
