"""The corpus operators applied to whole tables.

Each function takes the session and the folder of the tables and returns one
row per document, page or query with the operator's result.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    collocations, contamination, manifest, near_duplicates, personal_data, sharding, site_lines,
    source_mixing, token_counts, toxicity, vector_search, web_archive,
)
from ridelake.llm.common import text_or_empty, utf8_bytes
from ridelake.session import work_path
from ridelake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def _joined(spans: str) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts of the pattern finds, their digest, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.expr(f"filter(pattern_spans, s -> s.kind = '{kind}')")).cast("bigint").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("pattern_spans"), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's text without the lines that its site repeats."""
    return site_lines.drop_boilerplate_lines(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed with small sources lifted, in random order."""
    return source_mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in eight shards of equal row counts."""
    placed = sharding.shard_rows(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", (utf8_bytes(text_or_empty()) + 1).alias("size"),
                         F.crc32(text_or_empty()).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document; TOKENIZER_DIR names the folder of the tokenizer's file."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), file, limit=512)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents, each with its place and edit distance."""
    return contamination.find_passages(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(documents, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    folder = work_path(spark, "archives")
    index = web_archive.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return web_archive.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against the manifest of all; as a drill, a fifth of the texts have lost their capitals."""
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    return manifest.prove_rows(read_table(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                               group="source", order="doc_id",
                               found={"text": F.when(hit, lowered).otherwise(F.col("text"))})
