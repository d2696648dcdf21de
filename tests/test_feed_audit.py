"""Delivery and quality audits checked against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.plans import feed_audits
from tests import brute_force as ref


def _lines(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/feed_lines.parquet").drop_duplicates(["file_id", "line_no"])
    return df


def _files(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/feed_files.parquet")
    df["received_at"] = df["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_line_is_a_trip_or_quarantined(spark, request, which):
    d = request.getfixturevalue(which)
    q = feed_audits.quarantine_bad_lines(spark, d)
    trips = {(t["file_id"], t["line_no"]) for t in ref.load_trips(d)}
    bad = {(r.file_id, r.line_no): r.reason for r in q.collect()}
    lines = _lines(d)
    data = {(int(r.file_id), int(r.line_no)) for r in lines.itertuples() if r.line_no > 1}
    assert not (set(bad) & trips)
    assert set(bad) | trips == data
    reg = set(pd.read_parquet(f"{d}/feed_registry.parquet").feed)
    for r in lines.itertuples():
        k = (int(r.file_id), int(r.line_no))
        if k in bad and r.feed not in reg:
            assert bad[k] == "unregistered_feed"
        if k in bad and bad[k] == "blank":
            assert r.line.rstrip("\r") == ""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_file_load_audit_reconciles(spark, request, which):
    d = request.getfixturevalue(which)
    audit = {r.file_id: r for r in feed_audits.file_load_audit(spark, d).collect()}
    files = _files(d)
    assert set(audit) == set(int(x) for x in files.file_id)
    trips = ref.load_trips(d)
    per_file = Counter(t["file_id"] for t in trips)
    nulls = Counter(t["file_id"] for t in trips if t["start_date"] is None)
    lines = _lines(d)
    data_lines = Counter(int(r.file_id) for r in lines.itertuples() if r.line_no > 1)
    for fid, r in audit.items():
        assert r.trips == per_file.get(fid, 0)
        assert r.data_lines == data_lines.get(fid, 0) == r.trips + r.set_aside
        assert r.null_start_date == nulls.get(fid, 0)


def test_catalog_redelivered_and_first_delivery(spark, odd_dir):
    files = _files(odd_dir)
    cat = {r.feed: r for r in feed_audits.feed_catalog(spark, odd_dir).collect()}
    reg = pd.read_parquet(f"{odd_dir}/feed_registry.parquet")
    assert set(cat) == set(reg.feed) | set(files.feed)
    for feed, g in files.groupby("feed"):
        assert cat[feed].files == len(g) and cat[feed].objects == g.object_key.nunique()
    red = {(r.feed, r.object_key): r for r in feed_audits.redelivered_files(spark, odd_dir).collect()}
    for (feed, key), g in files.groupby(["feed", "object_key"]):
        if len(g) > 1:
            assert red[(feed, key)].file_ids == sorted(int(x) for x in g.file_id)
        else:
            assert (feed, key) not in red
    kept = {r.file_id for r in feed_audits.dedupe_redelivered_trips(spark, odd_dir)
            .select("file_id").distinct().collect()}
    first = set()
    for _, g in files.groupby(["feed", "object_key"]):
        first.add(int(g.sort_values(["received_at", "file_id"]).file_id.iloc[0]))
    trips_files = {t["file_id"] for t in ref.load_trips(odd_dir)}
    assert kept == first & trips_files


def test_late_files(spark, small_dir):
    files = _files(small_dir).set_index("file_id")
    latest = defaultdict(lambda: None)
    for t in ref.load_trips(small_dir):
        if t["start_date"] is not None:
            cur = latest[t["file_id"]]
            latest[t["file_id"]] = t["start_date"] if cur is None else max(cur, t["start_date"])
    exp = set()
    for fid, ts in latest.items():
        lag = (files.loc[fid, "received_at"].to_pydatetime() - ts) // dt.timedelta(days=1)
        if lag > 31:
            exp.add((fid, lag))
    got = {(r.file_id, r.lag_days) for r in feed_audits.late_files(spark, small_dir).collect()}
    assert got == exp


def test_unparsed_start_times_and_label_audit(spark, small_dir):
    got = {(r.feed, r.raw_start): r.trips for r in
           feed_audits.unparsed_start_times(spark, small_dir).collect()}
    assert all(ref.parse_time(raw) is None for _, raw in got)
    n_null = sum(1 for t in ref.load_trips(small_dir) if t["start_date"] is None)
    assert sum(got.values()) == n_null
    q = feed_audits.feed_quality_summary(spark, small_dir).collect()
    assert sum(r.null_start_date for r in q) == n_null
    assert sum(r.trips for r in q) == len(ref.load_trips(small_dir))


def test_header_layout_matches_binding(spark, odd_dir):
    hl = feed_audits.header_layout_by_file(spark, odd_dir)
    assert hl.groupBy("file_id").count().where(F.col("count") != 6).count() == 0
    bound_files = {t["file_id"] for t in ref.load_trips(odd_dir)}
    with_layout = {r.file_id for r in hl.where(F.col("layout").isNotNull()).select("file_id")
                   .distinct().collect()}
    assert bound_files <= with_layout
    for r in hl.where(F.col("layout").isNotNull()).collect():
        assert r.header_as_written.lower() == r.raw_header.lower() and r.position >= 1


def test_infer_column_types(spark, small_dir):
    got = {(r.feed, r.column_name): (r.inferred_type, r.non_null) for r in
           feed_audits.infer_feed_column_types(spark, small_dir).collect()}
    lines = _lines(small_dir)
    values = defaultdict(list)
    for fid, g in lines.groupby("file_id"):
        rows = {int(r.line_no): r.line.rstrip("\r") for r in g.itertuples()}
        if 1 not in rows:
            continue
        header = ref.split(rows[1])
        for no, text in rows.items():
            if no == 1 or text == "":
                continue
            vals = ref.split(text)
            if len(vals) != len(header):
                continue
            for h, v in zip(header, vals):
                values[(g.feed.iloc[0], h.lower())].append(v if v != "" else None)
    import re

    def kind(vs):
        vs = [v for v in vs if v is not None]
        if not vs:
            return "string"
        ints = all(re.fullmatch(r"[+-]?\d+", v) for v in vs)
        if ints and all(-2**31 <= int(v) < 2**31 for v in vs):
            return "int"
        if ints and all(-2**63 <= int(v) < 2**63 for v in vs):
            return "bigint"
        if all(ref.PLAIN.match(v) for v in vs):
            return "double"
        if all(ref.parse_time(v) is not None for v in vs):
            return "timestamp"
        return "string"

    exp = {k: (kind(vs), sum(v is not None for v in vs)) for k, vs in values.items()}
    assert got == exp


def test_feed_delivery_delay(spark, small_dir):
    import statistics
    files = _files(small_dir).set_index("file_id")
    latest = {}
    for t in ref.load_trips(small_dir):
        if t["start_date"] is not None:
            cur = latest.get(t["file_id"])
            latest[t["file_id"]] = t["start_date"] if cur is None else max(cur, t["start_date"])
    groups = defaultdict(list)
    for fid, ts in latest.items():
        end = dt.datetime(ts.year + ts.month // 12, ts.month % 12 + 1, 1)
        delay = (files.loc[fid, "received_at"].to_pydatetime() - end) // dt.timedelta(days=1)
        groups[(files.loc[fid, "feed"], ts.strftime("%Y-%m"))].append(delay)
    got = {(r.feed, r.covered_month): (r.files, r.median_delay_days, r.max_delay_days)
           for r in feed_audits.feed_delivery_delay(spark, small_dir).collect()}
    assert got == {k: (len(v), float(statistics.median(v)), max(v)) for k, v in groups.items()}
