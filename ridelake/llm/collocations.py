"""Phrases whose words stand together more often than chance explains.

Only the longest windows are counted: every word with the words that follow it in
its piece of text, padded where the piece ends. Each shorter phrase is the beginning
of some of these windows, so a ROLLUP over the columns of the window sums its count,
and no text is broken up a second time.

Most windows are rare and matter only for the phrases that they begin with. They are
cut back to their frequent beginning before the ROLLUP, which then sums few rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import text_or_empty
from ridelake.llm.language_model import mix
from ridelake.operators.trip_analytics import top_k_per_group
from ridelake.session import cut_lineage

TOKENS_AT_ONCE = 1 << 21
# Text whose windows make up one bucket, about 100 MB in memory.
BUCKET_BYTES = 1 << 24
NO_LANGUAGE = "und"

# A-Z in lower case, tabs as spaces, and all marks that end a piece as line feeds.
_READ = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
_BREAK = b"\xff"  # occurs in no UTF-8 text


def words_and_breaks(text: bytes) -> list[bytes]:
    """The text's words in order, with a break wherever a piece ends."""
    return text.translate(_READ).replace(b"\n", b" " + _BREAK + b" ").split()


def numbered_words() -> defaultdict[bytes, int]:
    """Gives each new word the next number; a break is 0."""
    ids: defaultdict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    ids[_BREAK] = 0
    return ids


def group_starts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Where a new group of equal rows begins; equal rows lie together."""
    return np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in columns], axis=0))


def by_words(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Order of the rows by their words, given as numbers from 0."""
    key, bits = np.zeros(len(columns[0]), np.int64), 0
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if bits + width > 63:  # number the different beginnings instead
            key = np.unique(key, return_inverse=True)[1]
            bits = len(key).bit_length()
        key, bits = key << width | column, bits + width
    return np.argsort(key)


def read_windows(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Windows with their counts, packed by ``lang`` and ``bucket``, a number that the first two words decide.

    ``words`` holds ``longest`` words for each window, separated by spaces and empty behind the
    piece's end, and ``n`` the counts. Tasks add up two million words before they send anything,
    so a frequent phrase can't burden its bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(lang: str, texts: list[np.ndarray], words: pa.Array, hashes: np.ndarray) -> pa.RecordBatch:
            stream = np.concatenate([*texts, np.zeros(longest, np.int32)])
            columns, size = [stream[:-longest]], len(stream) - longest
            for k in range(1, longest):
                columns.append(np.where(columns[-1] == 0, 0, stream[k:k + size]))
            columns = [c[stream[:-longest] > 0] for c in columns]
            order = by_words(columns)
            columns = [c[order] for c in columns]
            new = group_starts(columns)
            n, columns = np.diff(np.append(new, len(order))), [c[new] for c in columns]
            bucket = (mix(hashes[columns[0]], hashes[columns[1]]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first = group_starts([bucket[order]])
            ends = np.append(first, len(order)).astype(np.int32)
            together = pa.ListArray.from_arrays(ends * longest, words.take(pa.array(np.stack(columns, 1)[order].ravel())))
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(first), pa.string()), pa.array(bucket[order][first]), pc.binary_join(together, " "),
                 pa.ListArray.from_arrays(ends, pa.array(n[order], pa.int32()))], names=["lang", "bucket", "words", "n"])

        def all_counted(ids: dict[bytes, int], texts: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
            words = pa.array([b"", *list(ids)[1:]], pa.binary()).cast(pa.string())
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in ids], np.uint64)
            for lang, own in texts.items():
                if any(len(t) > 1 for t in own):
                    yield counted(lang, own, words, hashes)

        ids, texts, size = numbered_words(), defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [*words_and_breaks(text.as_py()), _BREAK]
                texts[lang].append(np.fromiter(map(ids.__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= TOKENS_AT_ONCE:
                    yield from all_counted(ids, texts)
                    ids, texts, size = numbered_words(), defaultdict(list), 0
        yield from all_counted(ids, texts)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       text_or_empty().cast("binary").alias("text")).mapInArrow(
        count, "lang string, bucket bigint, words string, n array<int>")


def count_windows(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, words ``w1`` to ``w<longest>`` and count ``n`` of all windows, each cut back to its longest
    beginning that occurs ``least`` times or more, a single word at least. Rows can repeat."""
    names = [f"w{k}" for k in range(1, longest + 1)]
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_or_empty()).cast("bigint")), F.lit(0))).first()[0]

    def merge(key: tuple, packed: pa.Table) -> pa.Table:
        words = pc.list_flatten(pc.split_pattern(packed["words"], " ")).combine_chunks().dictionary_encode()
        if isinstance(words, pa.ChunkedArray):
            words = words.combine_chunks()
        pad = pc.index(words.dictionary, "").as_py()
        rows = words.indices.to_numpy(zero_copy_only=False).reshape(-1, longest)
        n = pc.list_flatten(packed["n"]).to_numpy().astype(np.int64)
        order = by_words(list(rows.T))
        rows, n = rows[order], n[order]
        short = np.zeros(len(rows), bool)
        cut = rows.copy()
        for length in range(2, longest + 1):
            new = group_starts(list(rows[:, :length].T))
            short |= np.repeat(np.add.reduceat(n, new) < least, np.diff(np.append(new, len(rows))))
            cut[short, length - 1] = pad
        # Words of what was cut off come together again.
        order = by_words(list(cut.T))
        cut, n = cut[order], n[order]
        new = group_starts(list(cut.T))
        return pa.table([pa.array([key[0].as_py()] * len(new), pa.string()),
                         *[words.dictionary.take(pa.array(c)) for c in cut[new].T], pa.array(np.add.reduceat(n, new))],
                        names=["lang", *names, "n"])

    return read_windows(docs, longest, 1 + size // BUCKET_BYTES).groupBy("lang", "bucket").applyInArrow(
        merge, ", ".join(["lang string", *[f"{w} string" for w in names], "n bigint"]))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``words`` and count ``n`` of all phrases of up to ``longest`` words that occur at
    least ``least`` times, and per language one row without words that counts them all."""
    names = [f"w{k}" for k in range(1, longest + 1)]
    summed = count_windows(docs, longest, least).groupBy("lang", *names).agg(F.sum("n").alias("n")).rollup(
        "lang", *names).agg(F.sum("n").alias("n"))
    # A phrase ends at its last column that isn't summed over; padding there means a shorter phrase.
    length = sum((F.col(w).isNotNull().cast("int") for w in names), F.lit(0))
    words = F.slice(F.array(*names), F.lit(1), length)
    return summed.where(F.col("lang").isNotNull()).select("lang", words.alias("words"), "n").where(
        (F.size("words") == 0) | (F.col("n") >= least) & (F.element_at("words", -1) != ""))


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000,
                      share_of_longer: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words attract each other.

    Texts are split at ``.,;:!?`` and line ends into pieces, these at spaces and tabs
    into words; A-Z count as lower case. Phrases have two to ``longest`` words and
    occur ``a >= least`` times. Cut in two, the halves occur ``l`` and ``r`` times, which gives
    the score ``floor(1000000 * a * a / (l * r))``; the weakest cut counts, the first of
    equal ones. A phrase goes if at least ``share_of_longer`` percent of it lies within one longer
    phrase. Returns ``lang`` (``und`` for NULL), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``; ties go to the larger ``a``, then by text.

    NULL and empty texts have no words; repeated rows count each time; further
    columns are ignored. Without frequent phrases the result is empty.
    """
    counted = cut_lineage(frequent_phrases(docs, longest, least))
    totals = counted.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    phrases = counted.where(F.size("words") > 0)
    candidates = phrases.where(F.size("words") > 1).select(
        "lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"))

    def counts_as(part: str, count: str) -> DataFrame:
        return phrases.select("lang", F.array_join("words", " ").alias(part), F.col("n").alias(count))

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cuts = cuts.join(counts_as("left", "l"), ["lang", "left"]).join(counts_as("right", "r"), ["lang", "right"]).select(
        "lang", "phrase", "a", "k", "l", "r",
        (exact["a"] * exact["a"]).alias("together"), (exact["l"] * exact["r"]).alias("apart"))
    scored = cuts.withColumn("score", F.expr("together * 1000000BD div apart")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def parts_of(length: int) -> DataFrame:
        parts = F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.slice("words", at, F.lit(length)))
        return candidates.where(size > length).select("lang", F.explode(parts).alias("words"), "a")

    within = reduce(DataFrame.unionAll, map(parts_of, range(2, max(3, longest))))
    longer = within.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share_of_longer * F.col("a")))
    ranked = top_k_per_group(own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                             [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top, salt_cols=["phrase"])
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")
