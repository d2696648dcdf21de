from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from ridelake.operators.level_changes import riding_level_changes, split_series


def plain_split(levels: list[float]) -> list[int]:
    """Tries every split."""
    n = len(levels)
    steps = [(a - b) ** 2 for a, b in zip(levels, levels[1:])]
    noise = sum(steps) / len(steps) / 2 if steps else 0
    found = []
    for k in range(n // 6 or 1):
        for changes in combinations(range(6, n - 5), k):
            starts = [0, *changes, n]
            if all(b - a >= 6 for a, b in zip(starts, starts[1:])) or k == 0:
                parts = [levels[a:b] for a, b in zip(starts, starts[1:])]
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * noise * math.log(n) * k
                found.append((cost, k, changes))
    least = min(found)[0]
    return [0, *min((k, changes) for cost, k, changes in found if cost <= least + 1e-9)[1]]


def test_split_is_the_cheapest():
    draw = random.Random(1)
    for n in (1, 2, 5, 11, 12, 13, 20, 25):
        for _ in range(6):
            levels, level = [], 1.0
            for _ in range(n):
                level = draw.choice([0.3, 1.0, 2.0]) if draw.random() < 0.1 else level
                levels.append(level + draw.choice([0, 0.05, 0.2]) * draw.random())
            assert split_series(np.array(levels)) == plain_split(levels), levels
    assert split_series(np.ones(30)) == [0]


def test_planted_changes_are_found_despite_seasons(spark):
    draw, rows = random.Random(5), []
    for company, levels in {"grows": [1] * 24 + [2.5] * 24, "steady": [1] * 36, "short": [1, 9, 1], "none": [0] * 13}.items():
        for i, level in enumerate(levels):
            season = 1 + 0.5 * math.sin(i % 12 / 12 * 2 * math.pi)
            rows.append((company, 2016 + i // 12, i % 12 + 1, round(10_000 * level * season * draw.uniform(0.97, 1.03))))
    rows.append(("steady", 0, 0, 999_999))
    monthly = spark.createDataFrame(rows, "company_name string, ride_year bigint, ride_month bigint, total_rides bigint")
    got = sorted(tuple(r) for r in riding_level_changes(monthly).collect())
    assert [r[:4] for r in got] == [
        ("grows", "2016-01", "2017-12", 24), ("grows", "2018-01", "2019-12", 24), ("none", "2016-01", "2017-01", 13),
        ("short", "2016-01", "2016-03", 3), ("steady", "2016-01", "2018-12", 36)]
    assert got[3][4] == sum(r[3] for r in rows if r[0] == "short") / 3
    tenfold = riding_level_changes(monthly.selectExpr("company_name", "ride_year", "ride_month", "total_rides * 7 AS total_rides"))
    assert sorted(tuple(r)[:4] for r in tenfold.collect()) == [r[:4] for r in got]
