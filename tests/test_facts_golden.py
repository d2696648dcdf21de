"""Hand-worked hourly facts for a small set of trips built in the test.

The trips are made up for the test; they pin the measure semantics: 1800 s
is short, NULL durations count in neither class, exact half hours round up,
a round trip counts two stations, labels match case-sensitively, and a trip
without a start time forms its own group.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ridelake.operators.facts import hourly_facts

SCHEMA = ("file_id bigint, line_no int, feed string, company_name string, start_date timestamp, "
          "member_type string, ride_duration decimal(18,3), start_station string, "
          "end_station string, bike_number string")


def T(y, mo, d, h, mi, s=0):
    return dt.datetime(y, mo, d, h, mi, s)


TRIPS = [
    (T(2019, 1, 6, 8, 0), "Subscriber", "1800", "1", "1", "10"),
    (T(2019, 1, 6, 8, 59, 59), "Subscriber", "1801", "1", "2", "10"),
    (T(2019, 1, 6, 8, 30), "Subscriber", None, "2", None, "11"),
    (T(2019, 1, 6, 8, 15), "Annual Pass", "9000", "1", "2", "10"),
    (T(2019, 1, 6, 8, 20), "Walk-up", "1799", "3", "3", "W7"),
    (T(2019, 1, 6, 9, 0), "subscriber", "60", "1", "2", "12"),
    (T(2019, 1, 6, 9, 10), None, None, None, None, None),
    *[(T(2020, 2, 29, 23, 10 * i), "Member", "300", "4" if i % 2 == 0 else "5",
       "5" if i % 2 == 0 else "4", "20") for i in range(6)],
    (None, "Customer", "-60", "6", "6", "30"),
]

CLASSES = [("Subscriber", "Member"), ("Annual Pass", "Member"), ("Walk-up", "Casual"),
           ("Customer", "Casual")]

EXPECTED = {
    (T(2019, 1, 6, 8, 0), 1, "Member", 3, 1, 1, 1, 4, 2),
    (T(2019, 1, 6, 8, 0), 1, "Member", 1, 0, 1, 3, 2, 1),
    (T(2019, 1, 6, 8, 0), 1, "Casual", 1, 1, 0, 0, 2, 1),
    (T(2019, 1, 6, 9, 0), 1, "subscriber", 1, 1, 0, 0, 2, 1),
    (T(2019, 1, 6, 9, 0), 1, None, 1, 0, 0, None, 0, 0),
    (T(2020, 2, 29, 23, 0), 7, "Member", 6, 6, 0, 1, 4, 1),
    (None, None, "Casual", 1, 1, 0, 0, 2, 1),
}


def _trips(spark):
    rows = [(i, i + 2, "f", "Co", s, m, Decimal(d) if d is not None else None, a, b, c)
            for i, (s, m, d, a, b, c) in enumerate(TRIPS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_feed_grain(spark):
    classes = spark.createDataFrame(CLASSES, "member_label string, rider_class string")
    for method in ("sets", "count"):
        facts = hourly_facts(_trips(spark), classes, grain="feed", distinct=method)
        got = {tuple(r) for r in facts.drop("feed", "company_name").collect()}
        assert got == EXPECTED


def test_company_grain_merges_labels_of_one_class(spark):
    classes = spark.createDataFrame(CLASSES, "member_label string, rider_class string")
    facts = hourly_facts(_trips(spark), classes, grain="company")
    eight = [r for r in facts.collect() if r.ride_date == T(2019, 1, 6, 8, 0) and r.member == "Member"]
    assert len(eight) == 1
    r = eight[0]
    # Three Subscriber trips and one Annual Pass trip: 1800+1801+9000 s = 3.5003 h -> 4.
    assert (r.total_rides, r.total_rides_under_30min, r.total_rides_greater_30min,
            r.total_duration_hours, r.total_stations, r.total_bikes) == (4, 1, 2, 4, 4, 2)
