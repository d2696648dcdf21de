from __future__ import annotations

import hashlib
import io
import re

import zstandard

from ridelake.llm import web_archive as wa


def test_pages_come_back_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "FRAME_BYTES", 2000)
    same = "<p>the same page</p>" * 20
    rows = [(4, "http://a/4", same, 1), (2, "http://a/2\r\nX: y", same, 1), (9, None, same, 1), (5, "u", "short", 1),
            (6, "u", "short", 1), (7, "u", None, 1), (8, "ü", "é" * 5000 + "\r\n\r\n", 1), (None, "n", "no id", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, refers_to int").repartition(3)
    folder = str(tmp_path / "archives")
    index = wa.write_archives(pages, folder)
    got = {r.page_id: r for r in wa.read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == same and page_id != 2
        assert got[page_id].refers_to == (2 if revisit else None)
        assert got[page_id].record_type == ("revisit" if revisit else "response")
        assert got[page_id].payload == (None if revisit else payload)
    one = wa.read_records(index.where("page_id = 8"), folder).collect()
    assert [r.page_id for r in one] == [8]


def test_archives_are_ordinary_zstandard(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a", f"page {i}") for i in range(50)], "page_id bigint, url string, html string")
    folder = tmp_path / "archives"
    wa.write_archives(pages.coalesce(1), str(folder))
    text = b""
    for file in sorted(folder.glob("*.warc.zst")):
        text += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read_bytes()), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 50 and b"page 49\r\n\r\n" in text


def test_records_have_all_required_headers(spark, tmp_path):
    same = "<p>the same page</p>" * 20
    rows = [(1, "http://a/1", same), (2, "http://a/2", same), (3, "http://a/3", "x"), (3, "http://a/3", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = wa.write_archives(pages.coalesce(1), str(tmp_path / "a"))
    assert index.select("record_id").distinct().count() == 4  # also for the repeated row
    text = b""
    for file in (tmp_path / "a").glob("*.warc.zst"):
        text += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read_bytes()), read_across_frames=True).read()
    heads = [dict(line.split(": ", 1) for line in part.split("\r\n\r\n")[0].split("\r\n")[1:])
             for part in ("\r\n" + text.decode()).split("\r\nWARC/1.1")[1:]]
    assert len(heads) == 4
    for head in heads:
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type", "Content-Type", "WARC-Target-URI"} <= head.keys()
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["WARC-Date"])
    revisit = next(h for h in heads if h["WARC-Type"] == "revisit")
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a/1" and revisit["WARC-Refers-To-Date"] == revisit["WARC-Date"]
    assert revisit["WARC-Profile"].endswith("revisit/identical-payload-digest")


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    index = wa.write_archives(pages, str(tmp_path / "a"))
    assert wa.read_records(index, str(tmp_path / "a")).count() == 0
