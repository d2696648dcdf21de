"""Brute-force plain-Python implementations used only by the tests.

They follow the documented semantics row by row with the standard ``csv``
module, ``datetime`` and ``Decimal`` -- deliberately sharing no code with the
Spark implementation -- so agreement between the two is meaningful.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

US_TIME = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$")
ISO_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?$")
PLAIN = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
MAPPED = ("Member", "Casual")


def split(line: str) -> list[str]:
    return next(csv.reader([line])) if line != "" else [""]


def parse_time(text):
    if text is None:
        return None
    m = US_TIME.match(text)
    if m:
        mo, d, y, h, mi, s = m.groups()
        try:
            return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
        except ValueError:
            pass
    m = ISO_TIME.match(text)
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
        micros = int((frac or "0").ljust(6, "0"))
        try:
            return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros)
        except ValueError:
            return None
    return None


def int_part(text: str) -> int:
    head = text.split(".")[0]
    return 0 if head in ("", "+", "-") else int(head)


def parse_duration(text, truncate):
    if text is None or not PLAIN.match(text):
        return None
    if truncate:
        return Decimal(int_part(text)).quantize(Decimal("0.001"))
    return Decimal(text).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def ident(text, cast):
    if text is None:
        return None
    if cast:
        return str(int_part(text)) if PLAIN.match(text) else None
    if re.fullmatch(r"\d+", text):
        return str(int(text))
    return text


def load_trips(tables_dir: str) -> list[dict]:
    lines = pd.read_parquet(f"{tables_dir}/feed_lines.parquet").drop_duplicates(["file_id", "line_no"])
    reg = pd.read_parquet(f"{tables_dir}/feed_registry.parquet").set_index("feed")
    heads = pd.read_parquet(f"{tables_dir}/feed_headers.parquet").drop_duplicates(
        ["feed", "layout", "field"])
    layouts = defaultdict(dict)
    for r in heads.itertuples():
        layouts[(r.feed, r.layout)][r.field] = r.raw_header
    out = []
    for file_id, group in lines.groupby("file_id"):
        feed = group["feed"].iloc[0]
        if feed not in reg.index:
            continue
        rows = {int(r.line_no): r.line for r in group.itertuples()}
        if 1 not in rows:
            continue
        header_text = rows[1][:-1] if rows[1].endswith("\r") else rows[1]
        header = split(header_text)
        keys = [h.lower() for h in header]
        chosen = None
        for (f, lay), fields in sorted(layouts.items(), key=lambda kv: kv[0][1]):
            if f != feed:
                continue
            pos = {}
            for field, raw in fields.items():
                hits = [i for i, k in enumerate(keys) if k == raw.lower()]
                if len(hits) != 1:
                    break
                pos[field] = hits[0]
            else:
                chosen = pos
                break
        if chosen is None:
            continue
        mode = reg.loc[feed, "parse_mode"]
        company = reg.loc[feed, "company_name"]
        for no in sorted(rows):
            if no == 1:
                continue
            text = rows[no][:-1] if rows[no].endswith("\r") else rows[no]
            if text == "" or text.lower() == header_text.lower():
                continue
            values = split(text)
            if len(values) != len(header):
                continue
            v = {f: (values[i] if values[i] != "" else None) for f, i in chosen.items()}
            out.append({
                "file_id": int(file_id), "line_no": no, "feed": feed, "company_name": company,
                "start_date": parse_time(v["start_date"]),
                "member_type": v["member_type"],
                "ride_duration": parse_duration(v["ride_duration"], mode != "rename"),
                "start_station": ident(v["start_station"], mode == "cast"),
                "end_station": ident(v["end_station"], mode == "cast"),
                "bike_number": ident(v["bike_number"], mode in ("cast", "cast_keep_stations")),
            })
    return out


def hourly_facts(trips: list[dict], classes: dict[str, str]) -> list[tuple]:
    groups = defaultdict(list)
    for t in trips:
        s = t["start_date"]
        hour = s.replace(minute=0, second=0, microsecond=0) if s is not None else None
        groups[(t["feed"], t["company_name"], hour, t["member_type"])].append(t)
    rows = []
    for (feed, company, hour, label), ts in groups.items():
        durs = [t["ride_duration"] for t in ts if t["ride_duration"] is not None]
        total = sum(durs, Decimal(0)) if durs else None
        if total is None:
            hours = None
        else:
            q = (abs(total) / Decimal(3600)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
            hours = int(q) * (1 if total >= 0 else -1)
        member = classes.get(label, label) if label is not None else None
        dow = (hour.isoweekday() % 7) + 1 if hour else None
        rows.append((
            feed, company, hour, dow, member, len(ts),
            sum(1 for d in durs if d <= 1800), sum(1 for d in durs if d > 1800), hours,
            len({t["start_station"] for t in ts if t["start_station"] is not None})
            + len({t["end_station"] for t in ts if t["end_station"] is not None}),
            len({t["bike_number"] for t in ts if t["bike_number"] is not None}),
        ))
    return rows
