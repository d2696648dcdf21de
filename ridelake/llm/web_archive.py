"""Write web pages to seekable WARC archives and read single records back.

Records lie in independent Zstandard frames of about a megabyte, so reading one
page costs one frame. Each archive ends in the seek table of the Zstandard
seekable format (a skippable frame that other readers ignore), and the index
maps every record to its frame and to its offset within the frame.

A page whose payload another page has already is written as a revisit record
that refers to that page and carries no payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow.fs as fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import text_or_empty, utf8_bytes

FRAME_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100

# The Zstandard seekable format: magic numbers of the seek table's frame and of its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_SCHEMA = "record_id string, page_id bigint, archive string, frame int, start bigint, length bigint"
RECORD_SCHEMA = ("record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
                 "payload_bytes bigint, payload_digest string, payload binary")


def with_record_types(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (the html), ``payload_digest``, ``refers_to`` and ``refers_to_url``.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the last two
    name the one with the smallest page_id; they are NULL on that page itself.
    """
    payload = pages.select("page_id", "url", text_or_empty("html").alias("payload")).withColumn(
        "payload_digest", F.sha2("payload", 256))
    first = (payload.where(utf8_bytes(F.col("payload")) >= MIN_REVISIT_BYTES)
             .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("pages"))
             .where("pages > 1").drop("pages"))
    copy = F.col("first_id") != F.coalesce("page_id", F.col("first_id") - 1)
    return payload.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(copy, F.col("first_id")).alias("refers_to"),
        F.when(copy, F.col("first_url")).alias("refers_to_url"))


def _record(record_id: str, date: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, refers_to_url: str | None) -> bytes:
    """A record with its headers. Those that no standard names carry what the index needs."""
    def target(name: str, address: str | None) -> list[str]:
        return [] if address is None else [f"{name}: " + "".join(address.splitlines())]

    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", "Content-Type: text/html; charset=utf-8",
               f"WARC-Payload-Digest: sha256:{digest}", f"Payload-Length: {len(payload)}"]
    headers += [] if page_id is None else [f"Page-ID: {page_id}"]
    headers += target("WARC-Target-URI", url)
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"Refers-To-Page: {refers_to}", f"WARC-Refers-To-Date: {date}",
                    *target("WARC-Refers-To-Target-URI", refers_to_url)]
        payload = b""
    head = "\r\n".join([*headers, f"Content-Length: {len(payload)}", "", ""])
    return head.encode() + payload + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for ``frames`` of (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def frame_starts(file) -> list[int]:
    """Where each frame of an open archive starts, and where the last one ends."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the archive doesn't end in a seek table")
    file.seek(size - 9 - 8 * count)
    starts = [0]
    for compressed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        starts.append(starts[-1] + compressed)
    return starts


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; return their index.

    Every task writes one archive, under a name of its own attempt: what a lost
    executor leaves behind is in no index. ``folder`` is any path or address
    that pyarrow's file systems open and all executors share. The index is
    stored there too, as the Parquet table ``index``. NULL html is an empty
    payload, a NULL page_id or url leaves its header out; repeated rows make
    records of their own. Further columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.zst"
        packer, frames, rows, records, size = zstandard.ZstdCompressor(level=3), [], [], [], 0
        file = None

        def close_frame() -> None:
            nonlocal records, size
            packed = packer.compress(b"".join(records))
            file.write(packed)
            frames.append((len(packed), size))
            records, size = [], 0

        for part in parts:
            file = file or store.open_output_stream(f"{root}/{name}", compression=None)
            for page_id, url, payload, digest, refers_to, refers_to_url in part.itertuples(index=False, name=None):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {len(frames)} {size}')}"
                record = _record(record_id, date, page_id, url, payload.encode(), digest, refers_to, refers_to_url)
                rows.append((record_id, page_id, name, len(frames), size, len(record)))
                records.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    close_frame()
            yield _index(rows)
            rows = []
        if file:
            if records:
                close_frame()
            file.write(seek_table(frames))
            file.close()

    written = with_record_types(pages).mapInPandas(write, INDEX_SCHEMA)
    written.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _index(rows: list[tuple]) -> pd.DataFrame:
    index = pd.DataFrame(rows, columns=["record_id", "page_id", "archive", "frame", "start", "length"])
    return index.astype({"page_id": "Int64"})


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA``; a revisit has the payload NULL."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name]) if name in fields else None
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "page_id": number("Page-ID"),
            "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("Refers-To-Page"),
            "payload_bytes": number("Payload-Length") if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
            else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload}


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (or any rows of it) names, read from the archives in ``folder``.

    Length and digest of a response are those of the payload just read, those
    of a revisit the ones its headers give. Only frames with wanted records are
    read, each once. An empty index gives an empty result.
    """
    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        unpacker, name, number, file, frame = zstandard.ZstdDecompressor(), None, None, None, b""
        for part in parts:
            found, held = [], 0
            for archive, wanted, start, length in part.itertuples(index=False, name=None):
                if archive != name:
                    if file:
                        file.close()
                    file, name, number = store.open_input_file(f"{root}/{archive}"), archive, None
                    starts = frame_starts(file)
                if wanted != number:
                    file.seek(starts[wanted])
                    frame, number = unpacker.decompress(file.read(starts[wanted + 1] - starts[wanted])), wanted
                found.append(parse_record(frame[start:start + length]))
                held += length
                if held > 16 * FRAME_BYTES:
                    yield _records(found)
                    found, held = [], 0
            yield _records(found)
        if file:
            file.close()

    order = ("archive", "frame", "start")
    # A stated number, since these few bytes stand for whole frames and must not be coalesced.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = index.select(*order, "length").repartition(tasks, "archive", F.floor(F.col("frame") / 4))
    return wanted.sortWithinPartitions(*order).mapInPandas(read, RECORD_SCHEMA)


def _records(found: list[dict]) -> pd.DataFrame:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
