"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes; documents whose fingerprints differ in few bits are near-duplicates.
Only distinct fingerprints are compared, so exact copies cost nothing.

Two fingerprints at most ``r`` bits apart agree on at least two of ``r + 2``
bit blocks. Each fingerprint is therefore filed once under every pair of its
blocks, and only members of one file are compared: first by the table of their
Hamming distances to fixed pivots (by the triangle inequality no coordinate of
a linked pair differs by more than ``r``), then, for the few survivors, bit by
bit. A file larger than ``FILE_ROWS`` is compared in pieces by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.common import text_or_empty
from ridelake.llm.components import connected_components
from ridelake.session import cut_lineage

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=32, dtype=np.uint64)
FILE_ROWS = 4096
SHINGLES_AT_ONCE = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text, unsigned: A-Z in lower case, shingles of ``words``
    words, each hashed with XXH64; a bit is set if over half the hashes have it.
    A text without words has the fingerprint zero."""
    found = text.encode().translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(found) - words + 1)
    set_in = np.zeros(64, np.int64)
    for k in range(0, last, SHINGLES_AT_ONCE):
        until = min(last, k + SHINGLES_AT_ONCE)
        upto = ends[np.minimum(np.arange(k, until) + words, len(found)) - 1]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:z], HASH_SEED)
                           for a, z in zip(starts[k:until].tolist(), upto.tolist())], dtype=">u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > last).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per row."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(of, schema)


def _block_masks(max_bits: int) -> list[int]:
    """For every pair of the ``max_bits + 2`` bit blocks, the mask of their bits."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >= 1 << 63 else value).cast("bigint")


def _spanning_links(file: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is linked within each file; rows come sorted by file.

    Compares each row with the first, second, ... one after it for as long as
    both are in one file."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept, rows, step = [], np.arange(len(file)), 1
    while len(rows := rows[rows + step < len(file)]) and len(rows := rows[file[rows + step] == file[rows]]):
        near = rows
        for pivots in (slice(0, 4), slice(4, None)):
            near = near[np.abs(table[near, pivots] - table[near + step, pivots]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        for a, b in zip(prints[near].tolist(), prints[near + step].tolist()):
            if (x := root(a)) != (y := root(b)):
                parent[x] = y
                kept.append((a, b))
        step += 1
    return kept


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values which
    chains of differences of at most ``max_bits`` bits connect."""
    filed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("masks"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("bits"))
        for i, mask in enumerate(_block_masks(max_bits))])).alias("file"))
    shared = filed.groupBy("file").count().where("count > 1").select(
        "file", F.ceil(F.col("count") / FILE_ROWS).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    compared = (filed.join(shared, "file").withColumn("piece", piece)
                .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
                .select("fingerprint", F.xxhash64("file", F.least("piece", "with"),
                                                  F.greatest("piece", "with")).alias("file"))
                .repartition("file").sortWithinPartitions("file"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                prints = np.concatenate((prints, batch.column(0).to_numpy().view(np.uint64)))
                file = np.concatenate((file, batch.column(1).to_numpy()))
            if not len(file):
                continue
            whole = len(file) if batch is None else int(np.searchsorted(file, file[-1]))
            found = np.array(_spanning_links(file[:whole], prints[:whole], max_bits), np.uint64).reshape(-1, 2)
            file, prints = file[whole:], prints[whole:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, k].copy().view(np.int64)) for k in (0, 1)], names=["a", "b"])

    return compared.mapInArrow(link, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach, the document's own included. A NULL text
    counts as empty; empty texts share the fingerprint zero. A document without
    an id takes part like any other but never names a group: the component of a
    group without any id is NULL. Repeated rows stay repeated. Further columns
    are ignored.
    """
    prints = cut_lineage(add_fingerprints(docs, words))
    # Nodes are ordered by their smallest id, so the smallest node of a group names it.
    node = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint")
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).select(
        "fingerprint", node.alias("node")))
    links = fingerprint_links(nodes, max_bits)
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")), end)
    group = connected_components(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))).select(
        F.col("node.fingerprint").alias("fingerprint"), "component")
    named = nodes.join(group, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "node")["first_id"].alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the
    smallest id stays. Rows that repeat an id count once; a document without
    an id can't be told from others and stays."""
    groups = near_duplicate_groups(docs, words, max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionAll(docs.where("doc_id IS NULL"))
