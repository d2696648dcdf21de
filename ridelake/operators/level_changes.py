"""Find the months in which a company's level of riding changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 6
EQUAL_COST = 1e-9


def split_series(levels: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the periods of the cheapest split begin, the first at 0.

    The cost is the squared distance of the levels from their period's mean, and for
    each further period three times the noise times the logarithm of the length;
    the noise is half the mean squared step between neighbours. Of equally cheap
    splits that with fewer periods wins, then the one that changes earlier."""
    n = len(levels)
    noise = float(np.mean(np.diff(levels) ** 2)) / 2 if n > 1 else 0.0
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (levels - levels.mean(), (levels - levels.mean()) ** 2))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # cheapest[k][i]: cost of months i and later in k + 1 periods; following[k][i]: where the second one begins.
    cheapest, following = [np.full(n + 1, np.inf)], [np.full(n + 1, n)]
    for start in range(n - min(shortest, n) + 1):
        cheapest[0][start] = spread(start, np.array([n]))[0]
    for k in range(1, n // shortest):
        cost, then = np.full(n + 1, np.inf), np.full(n + 1, n)
        for start in range(n - (k + 1) * shortest + 1):
            ends = np.arange(start + shortest, n - k * shortest + 1)
            total = spread(start, ends) + cheapest[-1][ends]
            then[start] = ends[np.flatnonzero(total <= total.min() + EQUAL_COST)[0]]
            cost[start] = total.min()
        cheapest.append(cost)
        following.append(then)
    totals = np.array([cost[0] + 3 * noise * np.log(n) * k for k, cost in enumerate(cheapest)])
    k = int(np.flatnonzero(totals <= totals.min() + EQUAL_COST)[0])
    starts = [0]
    for later in range(k, 0, -1):
        starts.append(int(following[later][starts[-1]]))
    return starts


def riding_level_changes(monthly: DataFrame) -> DataFrame:
    """Periods of steady riding per company: first and last month, months and mean rides.

    ``monthly`` has ``company_name``, ``ride_year``, ``ride_month`` and ``total_rides``; the year 0 is left
    out and missing months aren't filled in. A month is measured against the company's
    mean of the same calendar month, so that seasons don't count as changes. One
    company's months, a few hundred at most, are split in one task."""
    def split(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values(["ride_year", "ride_month"], ignore_index=True)
        rides = months["total_rides"].astype(float)
        usual = rides.groupby(months["ride_month"]).transform("mean")
        starts = split_series((rides / usual.where(usual != 0, 1)).to_numpy())
        names = [f"{y:04d}-{m:02d}" for y, m in zip(months["ride_year"], months["ride_month"])]
        return pd.DataFrame([(key[0], names[a], names[z - 1], z - a, rides[a:z].mean())
                             for a, z in zip(starts, [*starts[1:], len(months)])],
                            columns=["company_name", "first_month", "last_month", "months", "mean_rides"])

    return monthly.where(F.col("ride_year") > 0).groupBy("company_name").applyInPandas(
        split, "company_name string, first_month string, last_month string, months int, mean_rides double")
