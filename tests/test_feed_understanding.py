"""Column dependencies, duration units and fleet utilisation against plain Python.

All rows here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from ridelake.operators.column_dependencies import _cells, _count_pairs, _promising_pairs, column_dependencies
from ridelake.operators.feed_audit import duration_units
from ridelake.operators.feed_layouts import VALUE_SHAPES, header_profiles
from ridelake.operators.fleet_utilisation import fleet_utilisation


def plain_dependencies(records: list) -> dict:
    pairs = defaultdict(Counter)
    for feed, header, values in records:
        names = [h.lower() for h in header]
        cells = {n: v for n, v in zip(names, values) if v and names.count(n) == 1}
        for x in cells:
            for y in cells:
                if x != y:
                    pairs[feed, x, y][cells[x], cells[y]] += 1
    found = {}
    for pair, counts in pairs.items():
        by_value = defaultdict(dict)
        for (x, y), n in counts.items():
            by_value[x][y] = n
        repeated = [ys for ys in by_value.values() if sum(ys.values()) > 1]
        lines = sum(sum(ys.values()) for ys in repeated)
        if lines and 2 * lines >= sum(counts.values()) and len({y for ys in repeated for y in ys}) > 1:
            strength = sum(max(ys.values()) for ys in repeated) / lines
            if strength >= 0.99:
                found[pair] = (lines, strength)
    return found


def test_column_dependencies(spark):
    rng, records = random.Random(3), []
    for i in range(1500):
        station = rng.randrange(40)
        name = f"Station {station // 2} " + "x" * 60 * (station % 3 == 0)
        values = [str(station), name if rng.random() > 0.004 else "Depot", str(i), rng.choice("abc"), "same",
                  "" if i % 50 else str(station % 2), str(station * 7)]
        header = ["Id", "NAME", "trip", "kind", "city", "rare", "code"]
        if i % 2:  # another file of the feed, with its columns in another order
            header, values = header[::-1], values[::-1]
        if i % 10 == 0:  # a file that heads two columns alike
            header = [h if h != "kind" else "code" for h in header]
        records.append(("one" if i % 3 else "two", header, values))
    records += [("empty", ["a", "b"], ["", ""]), ("single", ["a", "b"], ["1", "2"])]
    frame = spark.createDataFrame(records, "feed string, header_fields array<string>, values array<string>")
    got = {(r.feed, r.determinant, r.dependent): (r.lines, r.strength) for r in column_dependencies(frame).collect()}
    want = plain_dependencies(records)
    assert got == want
    assert ("one", "id", "name") in want and ("one", "name", "id") not in want and ("one", "trip", "id") not in want


def test_columns_with_far_more_values_are_not_counted_as_dependents(spark):
    records = [("one", ["kind", "time", "note"], ["ab"[i % 2], str(i // 4), ""]) for i in range(400)]
    # Notes have many values too, but nearly all on lines without a kind.
    records += [("one", ["kind", "time", "note"], ["", "", str(i // 2)]) for i in range(400)]
    records += [("one", ["kind", "time", "note"], ["ab"[i % 2], None, "xy"[i % 2]]) for i in range(10)]
    records += [(None, ["kind", "time"], ["a", "1"]), ("one", None, None), ("one", ["kind", None], ["a", "1"])]
    frame = spark.createDataFrame(records, "feed string, header_fields array<string>, values array<string>")
    pairs = {(r.determinant, r.dependent): r.both for r in _promising_pairs(_cells(frame)).collect()}
    assert pairs == {("time", "kind"): 400, ("kind", "note"): 10, ("note", "kind"): 10}
    assert {tuple(r) for r in column_dependencies(frame).collect()} == {
        ("one", "kind", "note", 10, 1.0), ("one", "note", "kind", 10, 1.0)}


def test_pairs_are_counted_by_number_and_without_sorting(spark):
    # Two feeds head columns alike; "b" follows "a" in the first of them only.
    records = [("one", ["a", "b"], [str(i % 5), str(i % 5 // 2)]) for i in range(100)]
    records += [("two", ["b", "a"], [str(i % 7), str(i % 5)]) for i in range(100)]
    cells = _cells(spark.createDataFrame(records, "feed string, header_fields array<string>, values array<string>"))
    pairs = spark.createDataFrame([(7, "one", "a", "b"), (8, "two", "a", "b")], "pair bigint, feed string, determinant string, dependent string")
    counts = _count_pairs(cells, pairs).select("pair", "lines", "kept")
    assert {tuple(r) for r in counts.collect()} == {(7, 100, 100), (8, 100, 15)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[pair" in plan and "Sort" not in plan


def test_header_profiles(spark):
    cells = ["", "7", "123456", "-1.5", "2.25", "5/1/2018 8:10", "2018-05-01 08:10", "Main St", "x", '"a, b"', '"12345"', "12.", "\u00e9", '""', "1 a"]
    lines = [(1, 1, "one", "Id,NAME,"), (2, 1, "one", "name,id,x"), (3, 1, "two", "id,Empty"), (2, 9, "one", "too,few")]
    lines += [(1, n, "one", f"{cell},{n},z") for n, cell in enumerate(cells, 2)]
    lines += [(2, n, "one", f"{cell},{cells[n % 7]},") for n, cell in enumerate(cells, 10)]
    frame = spark.createDataFrame(lines + lines[-3:], "file_id bigint, line_no int, feed string, line string")
    values = defaultdict(list)
    for n, cell in enumerate(cells):
        plain = cell.strip('"')
        values["one", "id"] += [plain, cells[(n + 10) % 7]]
        values["one", "name"] += [str(n + 2), plain]
        values["one", "x"].append("")
    values["two", "id"], values["two", "empty"] = [], []
    want = {key: tuple(sum(bool(re.search(shape, v, re.ASCII)) for v in found) / max(1, len(found)) for shape in VALUE_SHAPES.values())
            for key, found in values.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in header_profiles(frame).collect()} == want


def test_duration_units(spark):
    start = datetime(2018, 5, 1, 8)
    rows = [("sec", start, "5/1/2018 8:10", Decimal(600)), ("sec", start, "5/1/2018 8:20", Decimal(1290)),
            ("sec", start, "5/1/2018 8:20", Decimal(1320)), ("sec", start, "soon", Decimal(600)), ("sec", None, "5/1/2018 8:10", Decimal(600)),
            ("min", start, "2018-05-01 08:10:30", Decimal(10)), ("min", start, "2018-05-01 08:10:30", Decimal(0)),
            ("both", start, "2018-05-01 08:01", Decimal(1)), ("none", start, None, Decimal(5))]
    trips = spark.createDataFrame(rows, "feed string, start_date timestamp, end_time string, ride_duration decimal(18,3)")
    got = {r.feed: tuple(r)[1:] for r in duration_units(trips).collect()}
    assert got == {"sec": (3, 2, 0, "seconds"), "min": (1, 0, 1, "minutes"), "both": (1, 1, 1, None), "none": (0, 0, 0, None)}


def test_fleet_utilisation(spark):
    day = datetime(2018, 1, 10, 23, 50)
    trip = lambda days, label, seconds, bike, company="A": (
        company, day + timedelta(days=days), label, Decimal(seconds), "1", None, bike, Decimal(seconds))
    rows = [trip(0, "Sub", 1800, "7"), trip(0, "Sub", 1800, "7"), trip(4, "Casual", 5400, "7"), trip(1, "odd", 90000, "8"),
            trip(2, None, 3600, None), trip(400, "Member", -5, "7"), trip(0, "Sub", 60, None, "B"),
            ("A", None, "Sub", Decimal(60), "1", "2", "9", Decimal(60))]
    trips = spark.createDataFrame(rows, """company_name string, start_date timestamp, member_type string, ride_duration decimal(18,3),
        start_station string, end_station string, bike_number string, ride_seconds decimal(29,3)""")
    classes = spark.createDataFrame([("Sub", "Member")], "member_label string, rider_class string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fleet_utilisation(trips, classes).collect()}
    assert got == {("A", 2018): (4, 1, 1, 3.0, 2, 6, 0.5), ("A", 2019): (1, 1, 0, 0.0, 1, 1, 1.0),
                   ("B", 2018): (1, 1, 0, 60 / 3600, 0, 0, None)}
