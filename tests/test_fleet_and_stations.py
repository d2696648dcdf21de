"""Bicycles in use at once and the station directory against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from ridelake.operators.bikes_in_use import peak_bikes_in_use, with_ride_seconds
from ridelake.operators.station_directory import station_directory

START = dt.datetime(2019, 1, 31, 12)


def _month(moment):
    return moment.strftime("%Y-%m")


def test_peak_bikes_equals_counting_at_every_moment(spark):
    draw = random.Random(3)
    rides = [("A" if draw.random() < 0.8 else "B", f"bike{draw.randrange(12)}",
              START + dt.timedelta(minutes=10 * draw.randrange(150)), Decimal(600 * draw.randrange(-1, 30)))
             for _ in range(150)]
    rides += rides[:20] + [("A", None, START, Decimal(600)), ("A", "bike1", None, Decimal(600)),
                           ("A", "bike1", START, None), ("A", "bike99", START, Decimal(86_401)),
                           ("A", "bike98", START, Decimal(86_400))]
    got = {(r.company_name, r.ride_month): (r.peak_bikes, r.peak_at, r.bikes) for r in peak_bikes_in_use(
        spark.createDataFrame(rides, "company_name string, bike_number string, start_date timestamp, "
                                     "ride_seconds decimal(18,3)")).collect()}

    out = defaultdict(set)  # every ten minutes, the bicycles out
    for company, bike, start, seconds in rides:
        if bike and start and seconds and 0 < seconds <= 86_400:
            for step in range(int(seconds) // 600):
                out[company, start + dt.timedelta(minutes=10 * step)].add(bike)
    expected = {}
    for company, month in {(c, _month(at)) for c, at in out}:
        moments = {at: bikes for (c, at), bikes in out.items() if c == company and _month(at) == month}
        peak = max(len(bikes) for bikes in moments.values())
        expected[company, month] = (peak, min(at for at, bikes in moments.items() if len(bikes) == peak),
                                    len(set().union(*moments.values())))
    assert len(expected) == 4 and got == expected


def test_durations_under_a_minutes_header_are_minutes(spark):
    trips = spark.createDataFrame([("f", "a", Decimal(5)), ("f", "b", Decimal(5)), ("g", "a", None)],
                                  "feed string, layout string, ride_duration decimal(18,3)")
    headers = spark.createDataFrame([("f", "a", "ride_duration", "TripDurationMIN"), ("f", "b", "ride_duration", "secs"),
                                     ("f", "b", "bike_number", "admin")],
                                    "feed string, layout string, field string, raw_header string")
    got = {(r.feed, r.layout): r.ride_seconds for r in with_ride_seconds(trips, headers).collect()}
    assert got == {("f", "a"): 300, ("f", "b"): 5, ("g", "a"): None}


def test_station_directory_takes_the_most_frequent_name_and_place(spark):
    draw = random.Random(5)
    rows = [("A", draw.choice(["1", "2", None]), draw.choice(["Quay", "quay", " Quay", None]),
             draw.choice(["47.5", "47.50", "-1", "n/a", None]), draw.choice(["8", "08.0", "9.25", None]))
            for _ in range(300)]
    rows += [("B", "7", None, None, "1"), ("B", "7", None, "x", "1")]
    got = {(r.company_name, r.start_station): tuple(r)[2:] for r in station_directory(spark.createDataFrame(
        rows, "company_name string, start_station string, station_name string, start_lat string, "
              "start_lon string")).collect()}
    expected = {}
    for key in {r[:2] for r in rows if r[1]}:
        mine = [r for r in rows if r[:2] == key]
        names = Counter(r[2] for r in mine if r[2])
        places = Counter((float(r[3]), float(r[4])) for r in mine if r[3] not in (None, "n/a", "x") and r[4])
        name = min(names, key=lambda n: (-names[n], n)) if names else None
        place = min(places, key=lambda p: (-places[p], p)) if places else (None, None)
        expected[key] = (len(mine), name, len(names), *place)
    assert got == expected
