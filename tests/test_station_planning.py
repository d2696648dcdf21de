"""Opening stock, double reports, near stations and duration summaries against plain Python. All trips are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from ridelake.operators.double_reports import match_double_reports
from ridelake.operators.duration_summaries import period_duration_percentiles, write_duration_summaries
from ridelake.operators.opening_stock import station_opening_stock
from ridelake.operators.station_directory import nearby_stations
from ridelake.session import work_path

TRIP = ("file_id bigint, line_no int, company_name string, start_date timestamp, member_type string, "
        "ride_duration decimal(18,3), start_station string, end_station string, bike_number string, ride_seconds decimal(18,3)")
MONTH_END = dt.datetime(2019, 1, 30, 20)


def test_opening_stock_equals_a_walk_through_the_month(spark):
    draw = random.Random(8)
    trips = []
    for i in range(500):
        seconds = Decimal(draw.choice([0, -5, 60, 600, 7200, 86_400, 86_401]))
        trips.append((1, i, draw.choice("AB"), MONTH_END + dt.timedelta(minutes=10 * draw.randrange(600)), None, seconds,
                      draw.choice(["1", "1", "2", "3", None]), draw.choice(["1", "2", "2", "3", None]), f"b{i % 90}", seconds))
    trips += trips[:40] + [(2, 1, "A", None, "x", Decimal(60), "1", "2", "b", Decimal(60)),
                           (2, 2, "A", MONTH_END, "x", None, "1", "2", "b", None)]
    got = {(r.company_name, r.station, r.ride_month): tuple(r[3:]) for r in station_opening_stock(
        spark.createDataFrame(trips, TRIP)).collect()}

    events = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for _, _, company, start, _, _, out, back, _, seconds in {t[2:]: t for t in trips}.values():
        if start and seconds and 0 < seconds <= 86_400:
            end = start + dt.timedelta(seconds=int(seconds))
            for k, (station, moment) in enumerate([(out, start), (back, end)]):
                if station:
                    events[company, station, moment.strftime("%Y-%m")][moment][k] += 1
    expected = {}
    for key, moments in events.items():
        held, low, at = 0, 0, None
        for moment in sorted(moments):
            held += moments[moment][1] - moments[moment][0]
            if held < low:
                low, at = held, moment
        expected[key] = (sum(m[0] for m in moments.values()), sum(m[1] for m in moments.values()), -low, at)
    assert len(expected) == 12 and got == expected


def test_double_reports_equal_greedy_matching(spark):
    draw = random.Random(4)
    start = dt.datetime(2019, 5, 1)
    trips = [(draw.randrange(1, 5), i, "A", start + dt.timedelta(seconds=draw.randrange(4000), microseconds=draw.choice([0, 250_000])),
              draw.choice(["x", None]), None, draw.choice("12"), "9", draw.choice("78"), None) for i in range(300)]
    trips += [(1, 900 + i, "B", start + dt.timedelta(seconds=7 * i), None, None, "1", "1", "1", None) for i in range(12)]
    trips += [(2, 900 + i, "B", start + dt.timedelta(seconds=7 * i + 3), None, None, "1", "1", "1", None) for i in range(12)]
    trips += [(3, 1, "A", start, None, None, None, "9", "7", None), (4, 1, "A", None, None, None, "1", "9", "7", None)]
    got = {tuple(r) for r in match_double_reports(spark.createDataFrame(trips, TRIP)).collect()}

    pairs = []
    for a, b in combinations(sorted(t for t in trips if t[3] and t[6]), 2):
        apart = abs(a[3] - b[3])
        if a[0] < b[0] and (a[2], *a[6:9]) == (b[2], *b[6:9]) and apart <= dt.timedelta(seconds=60):
            pairs.append((apart, a[0], a[1], b[0], b[1], a[2]))
    taken, expected = set(), set()
    for apart, *ids, company in sorted(pairs):
        ends = {tuple(ids[:2]), tuple(ids[2:])}
        if not ends & taken:
            taken |= ends
            expected.add((company, *ids, Decimal(apart // dt.timedelta(microseconds=1)) / 1_000_000))
    assert len(expected) > 50 and got == expected
    assert match_double_reports(spark.createDataFrame(trips[:1], TRIP)).count() == 0


def test_nearby_stations_equal_all_pairs(spark):
    draw = random.Random(6)
    places = [(draw.choice("AB"), str(i), 52 + draw.random() / 50, 13 + draw.random() / 50) for i in range(150)]
    places += [("C", "1", 89.9999, 10.0), ("C", "2", 89.9999, -170.0), ("C", "3", 10.0, 180.0), ("C", "4", 10.0, -180.0),
               ("C", "5", 10.0, -179.999), ("D", "1", 10.0, 180.0), ("D", "2", None, 5.0), ("D", "3", 91.0, 5.0)]
    rows = spark.createDataFrame(places, "company_name string, start_station string, latitude double, longitude double")
    got = {tuple(r[:4]): r.distance_m for r in nearby_stations(rows).collect()}

    def metres(a, b):
        (p, q), (u, v) = ([math.radians(x) for x in place[2:]] for place in (a, b))
        h = math.sin((p - u) / 2) ** 2 + math.cos(p) * math.cos(u) * math.sin((q - v) / 2) ** 2
        return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))

    valid = sorted(p for p in places if p[2] is not None and p[2] <= 90)
    expected = {(*a[:2], *b[:2]): d for a, b in combinations(valid, 2) if (d := metres(a, b)) <= 300}
    assert len(expected) > 100 and got.keys() == expected.keys()
    assert all(abs(got[k] - d) < 1e-3 for k, d in expected.items())


def test_percentiles_from_stored_days(spark):
    draw = random.Random(2)
    trips = [(1, i, company, dt.datetime(2019, 1, 1) + dt.timedelta(hours=draw.randrange(24 * days)), None,
              Decimal(draw.choice([60, 300, draw.randrange(1, 90_000)])), None, None, None, None)
             for company, days, count in (("A", 60, 30_000), ("B", 40, 7), ("C", 1, 1), ("D", 300, 0)) for i in range(count)]
    trips += [(1, 1, "A", None, None, Decimal(1), None, None, None, None), (1, 1, "A", dt.datetime(2019, 1, 5), None, None, None, None, None, None)]
    path = work_path(spark, "durations")
    write_duration_summaries(spark.createDataFrame(trips, TRIP), path)
    for first, last in (("2019-01-01", "2019-12-31"), ("2019-01-10", "2019-01-11"), ("2019-01-02", "2019-01-01")):
        within = defaultdict(list)
        for t in trips:
            if t[3] and t[5] is not None and first <= str(t[3].date()) <= last:
                within[t[2]].append(float(t[5]))
        got = {r.company_name: r for r in period_duration_percentiles(spark, path, first, last).collect()}
        assert got.keys() == within.keys()
        for company, durations in within.items():
            durations.sort()
            assert got[company].trips == len(durations)
            for q, value in ((0.5, got[company].p50), (0.9, got[company].p90)):
                least, most = durations.index(value) + 1, len(durations) - durations[::-1].index(value)
                want = math.ceil(q * len(durations))
                assert least - 0.01 * len(durations) <= want <= most + 0.01 * len(durations)
