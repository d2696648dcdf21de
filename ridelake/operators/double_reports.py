"""Find trips that two files report, though their clocks differ a little."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import cut_lineage

RIDE = ("company_name", "start_station", "end_station", "bike_number")
PAIR = ("first_file_id", "first_line_no", "second_file_id", "second_line_no")


def candidate_pairs(trips: DataFrame, seconds: int) -> DataFrame:
    """Trips of different files with the same company, stations and bicycle that start at most
    ``seconds`` apart.

    Time is cut into slots of that length, so a trip meets only those of its own
    and the neighbouring slots, however often a bicycle rides between two stations."""
    slot = F.floor(F.col("start_micros") / (seconds * 1_000_000))
    known = cut_lineage(trips.where(F.col("start_date").isNotNull()).dropna(subset=list(RIDE)).select(
        *RIDE, "file_id", "line_no", F.unix_micros("start_date").alias("start_micros")))
    first = known.select(*RIDE, slot.alias("slot"), F.col("file_id").alias("first_file_id"),
                         F.col("line_no").alias("first_line_no"), F.col("start_micros").alias("first_start"))
    second = known.select(*RIDE, F.explode(F.sequence(slot - 1, slot + 1)).alias("slot"), F.col("file_id").alias("second_file_id"),
                          F.col("line_no").alias("second_line_no"), F.col("start_micros").alias("second_start"))
    apart = F.abs(F.col("first_start") - F.col("second_start"))
    return first.join(second, [*RIDE, "slot"]).where("first_file_id < second_file_id").where(
        apart <= seconds * 1_000_000).select("company_name", *PAIR, apart.alias("micros_apart"))


def match_double_reports(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of trips that are one trip reported twice, each trip in at most one pair.

    Pairs are matched in order of time apart, then by file and line. A pair can be matched
    as soon as it comes first for both of its trips, whatever happens elsewhere: each
    pass matches all such pairs at once and leaves those whose trips are still free."""
    pairs = cut_lineage(candidate_pairs(trips, seconds))
    matched = []
    while not pairs.isEmpty():
        pair = F.struct("micros_apart", *PAIR, "company_name").alias("pair")
        best = pairs.select(pair, F.inline(F.array(*[
            F.struct(F.col(f"{side}_file_id").alias("file_id"), F.col(f"{side}_line_no").alias("line_no"))
            for side in ("first", "second")]))).groupBy("file_id", "line_no").agg(F.min("pair").alias("pair"))
        chosen = cut_lineage(best.groupBy("pair").count().where("count = 2").select("pair.*"))
        matched.append(chosen)
        for side in ("first", "second"):
            for taken in ("first", "second"):
                pairs = pairs.join(chosen.select(F.col(f"{taken}_file_id").alias(f"{side}_file_id"),
                                                 F.col(f"{taken}_line_no").alias(f"{side}_line_no")),
                                   [f"{side}_file_id", f"{side}_line_no"], "left_anti")
        pairs = cut_lineage(pairs)
    return reduce(DataFrame.unionByName, matched, pairs).select(
        "company_name", *PAIR, (F.col("micros_apart") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(8,6)").alias("seconds_apart"))
