"""Find passages of benchmark texts in documents, with small edits allowed.

A window of a benchmark text starts at each of its characters, so an excerpt is
found wherever it was cut. By the q-gram lemma a window that occurs with at most
``k`` edits shares a known number of its q-grams with that place, all on
diagonals of the alignment that lie in one narrow band. So shared q-grams are
sorted by overlapping bands of diagonals and place in the benchmark, and only
windows with enough of them are aligned, within the band. Windows that occur
without edits need no alignment.

Texts are compared in lower case, with one space for all that is neither letter
nor digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.common import text_or_empty

GRAM = 12
WINDOW = 80
EDITS = 5
BAND = EDITS + 1
# Characters of benchmark text that a task holds, and of document text that it looks at in one go.
BENCHMARK_CHARS = 10_000_000
TEXT_CHARS = 1_000_000
# Windows aligned at once, and neighbours that are first judged by what they have in common.
ALIGNED, NEIGHBOURS = 10_000, 16


def normalized(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position, built by doubling."""
    if len(codes) < GRAM:
        return np.empty(0, np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    one = (codes.astype(np.uint64) + np.uint64(1)) * mix
    two = (one[:-1] ^ (one[:-1] >> np.uint64(31))) * mix + one[1:]
    four = (two[:-2] ^ (two[:-2] >> np.uint64(29))) * mix + two[2:]
    eight = (four[:-4] ^ (four[:-4] >> np.uint64(32))) * mix + four[4:]
    return (eight[:-4] ^ (eight[:-4] >> np.uint64(30))) * mix + four[8:]


def banded_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each pattern into a part of its text.

    Pattern position i meets text positions i to i + (text length - pattern
    length) only, the band."""
    width = texts.shape[1] - patterns.shape[1] + 1
    row, along = np.zeros((len(patterns), width), np.int32), np.arange(width, dtype=np.int32)
    for i in range(patterns.shape[1]):
        best = row + (patterns[:, i, None] != texts[:, i:i + width])
        np.minimum(best[:, :-1], row[:, 1:] + 1, out=best[:, :-1])
        row = np.minimum.accumulate(best - along, axis=1) + along
    return row.min(axis=1)


class PassageIndex:
    """Benchmark texts by their q-grams.

    The texts lie one after another in ``codes``; a window's number is the place
    of its first character there."""

    def __init__(self, texts: list[str]):
        held = [_codes(text) for text in texts]
        self.sizes = np.array([len(codes) for codes in held], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.codes = np.concatenate([*held, np.empty(0, np.uint32)])
        # A band or diagonal and a place make one number, band x stride + place.
        self.stride = (len(self.codes) + WINDOW) // NEIGHBOURS * NEIGHBOURS + NEIGHBOURS
        self.lengths = np.minimum(self.sizes, WINDOW)
        self.counts = np.where(self.sizes >= GRAM, self.sizes - self.lengths + 1, 0)
        self.edits = self.lengths * EDITS // WINDOW
        self.needed = np.maximum(1, self.lengths - GRAM + 1 - GRAM * self.edits)
        hashes = np.concatenate([*map(gram_hashes, held), np.empty(0, np.uint64)])
        grams = np.maximum(0, self.sizes - GRAM + 1)
        places = np.arange(len(hashes)) + np.repeat(self.begins - np.cumsum(grams) + grams, grams)
        order = np.argsort(hashes, kind="stable")
        self.places = places[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(16, (64 * max(1, len(self.hashes))).bit_length()))
        self.present = np.zeros(1 << (64 - int(self.shift)), bool)
        self.present[self.hashes >> self.shift] = True

    def item(self, places: np.ndarray) -> np.ndarray:
        """The text that each place of ``codes`` belongs to."""
        return np.searchsorted(self.begins, places, "right") - 1

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, approximate position and edits for each window that occurs in
        ``codes``; near positions of one occurrence may both be given."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.present[hashes >> self.shift])
        known = np.searchsorted(self.hashes, hashes[at]).clip(max=len(self.hashes) - 1)
        same = self.hashes[known] == hashes[at]
        at, known = at[same], known[same]
        if not len(at):
            return at, at, at
        counts = self.count[known]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = self.places[np.repeat(self.first[known], counts) + within]
        stride = self.stride
        diagonal = np.repeat(at, counts) - place + stride  # never negative
        bands_of = lambda diagonals, places: np.unique(np.concatenate(
            [(diagonals // BAND - low) * stride + places for low in (0, 1)]))
        whole = self._unedited(np.sort(diagonal * stride + place))
        diagonals, windows = whole // stride, whole % stride
        near = np.setdiff1d(self._candidates(bands_of(diagonal, place)), bands_of(diagonals, windows), True)
        near, edits = self._aligned(near, codes)
        # Of a band the middle is given.
        starts = np.concatenate((diagonals + windows, near // stride * BAND + BAND - 1 + near % stride)) - stride
        return (np.concatenate((windows, near % stride)), starts.clip(0),
                np.concatenate((np.zeros(len(whole), np.int64), edits)))

    def _unedited(self, hits: np.ndarray) -> np.ndarray:
        """Of shared q-grams, sorted by diagonal and place, those that start a window
        whose q-grams are all shared on the diagonal."""
        span = self.lengths[self.item(hits % self.stride)] - GRAM
        last = np.arange(len(hits)) + span
        inside = last < len(hits)
        return hits[inside][hits[last[inside]] == hits[inside] + span[inside]]

    def _candidates(self, hits: np.ndarray) -> np.ndarray:
        """Bands and windows with enough of the shared q-grams ``hits``, both sorted."""
        item = self.item(hits % self.stride)
        span = self.lengths[item] - GRAM
        last = np.arange(len(hits)) + self.needed[item] - 1
        enough = last < len(hits)
        last = last.clip(max=len(hits) - 1)
        enough &= (hits[last] - hits <= span) & (item[last] == item)
        hits, last, item, span = hits[enough], hits[last[enough]], item[enough], span[enough]
        begin = hits - hits % self.stride + self.begins[item]
        low, high = np.maximum(last - span, begin), np.minimum(hits, begin + self.counts[item] - 1)
        # Each q-gram adds the windows that those before it didn't.
        low[1:] = np.maximum(low[1:], high[:-1] + 1)
        counts = np.maximum(0, high - low + 1)
        return np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

    def _aligned(self, near: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The candidates within their number of edits, and these."""
        stride = self.stride
        edge = np.zeros(2 * WINDOW + 8 * BAND, np.uint32)
        padded = np.concatenate((edge, codes, edge))

        def distances(windows: np.ndarray, skipped: int, length: int) -> np.ndarray:
            found = [np.empty(0, np.int64)]
            for i in range(0, len(windows), ALIGNED):
                band, place = np.divmod(windows[i:i + ALIGNED], stride)
                place += skipped
                start = band * BAND + place - stride - EDITS + len(edge)
                found.append(banded_distances(
                    self.codes[place[:, None] + np.arange(length)],
                    padded[start[:, None] + np.arange(length + 2 * BAND + 2 * EDITS)]))
            return np.concatenate(found)

        kept, edits = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        lengths = self.lengths[self.item(near % stride)]
        for length in np.unique(lengths):
            windows = near[lengths == length]
            if length == WINDOW:
                # What neighbours have in common can't need more edits than any of them.
                groups, group = np.unique(windows // NEIGHBOURS, return_inverse=True)
                common = distances(groups * NEIGHBOURS, NEIGHBOURS - 1, WINDOW - NEIGHBOURS + 1)
                windows = windows[common[group] <= EDITS]
            found = distances(windows, 0, length)
            good = found <= length * EDITS // WINDOW
            kept.append(windows[good])
            edits.append(found[good])
        return np.concatenate(kept), np.concatenate(edits)


def _in_pieces(texts: list[str]) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """The texts joined to pieces of about TEXT_CHARS, each with its parts as (start
    in the piece, text, start in the text). Parts of a long text overlap."""
    held, parts, size, overlap = [], [], 0, 2 * WINDOW
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), TEXT_CHARS):
            part = text[at:at + TEXT_CHARS + overlap]
            parts.append((size, number, at))
            held.append(part)
            size += len(part) + 1
            if size >= TEXT_CHARS:
                yield "\n".join(held), parts
                held, parts, size = [], [], 0
    if held:
        yield "\n".join(held), parts


def _covered(runs: Column) -> Column:
    """How many windows lie in at least one of the runs (first, last)."""
    return F.aggregate(
        F.array_sort(runs), F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("reached")),
        lambda seen, run: F.struct(
            (seen["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(seen["reached"], run["first"] - 1))).alias("n"),
            F.greatest(seen["reached"], run["last"]).alias("reached")), lambda seen: seen["n"])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in ``docs``: a row for each ``doc_id`` and ``item_id`` with ``coverage``
    (found windows of the item over all), ``start`` (the first passage's
    approximate place in the normalised text) and ``edits`` (fewest in a window).

    A window is any ``WINDOW`` characters in a row, or a shorter item as a whole, and may
    differ by ``EDITS`` edits, fewer in short items. An item of fewer than
    ``GRAM`` characters is too common to tell anything and is ignored, as are
    NULL texts. Equal benchmark rows count once; items may have NULL ids.
    Documents without a passage have no row. A benchmark larger than a task can
    hold is searched for in slices. Further columns are ignored.
    """
    id_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    items = benchmark.select("item_id", normalized(text_or_empty()).alias("text")).distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-chars // BENCHMARK_CHARS))
    texts = docs.select("doc_id", normalized(text_or_empty()).alias("text"))
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("item", T.IntegerType()),
                           T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
                           T.StructField("start", T.LongType()),
                           T.StructField("edits", T.IntegerType())])
    found = None
    for number in range(slices):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).collect()
        index = PassageIndex([r.text for r in held])
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                found = [np.empty((4, 0), np.int64)]
                for piece, parts in _in_pieces(batch.column(1).to_pylist()) if len(index.hashes) else ():
                    windows, at, edits = index.find(_codes(piece))
                    begins, texts, offsets = np.array(parts, np.int64).T
                    # By its middle, since the approximate start may lie in the text before.
                    part = np.searchsorted(begins, at + index.lengths[index.item(windows)] // 2, "right") - 1
                    found.append(np.stack((texts[part], windows, np.maximum(0, at - begins[part]) + offsets[part], edits)))
                found = np.concatenate(found, axis=1)
                text, window, start, edits = found[:, np.lexsort((found[1], found[0]))]
                # A row for each run of windows that follow each other.
                run = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(window, prepend=-1) > 1))
                last = np.append(run[1:], len(text))[:len(run)] - 1
                least = lambda x: np.minimum.reduceat(x, run) if len(run) else x
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[run])), pa.array(index.item(window[run]), pa.int32()),
                     pa.array(window[run]), pa.array(window[last]), pa.array(least(start)), pa.array(least(edits), pa.int32())],
                    names=schema.names)

        ids = sorted({(r.item_id is None, r.item_id) for r in held}, key=lambda x: (x[0], 0 if x[0] else x[1]))
        of_id = {key: n for n, (_, key) in enumerate(ids)}
        totals = np.bincount([of_id[r.item_id] for r in held], index.counts, len(ids))
        named = docs.sparkSession.createDataFrame(
            [(i, r.item_id, int(totals[of_id[r.item_id]])) for i, r in enumerate(held)],
            T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type),
                          T.StructField("windows", T.LongType())]))
        part = texts.mapInArrow(search, schema).join(F.broadcast(named), "item").groupBy("doc_id", "item_id").agg(
            (_covered(F.collect_set(F.struct("first", "last"))) / F.first("windows")).alias("coverage"),
            F.min("start").alias("start"), F.min("edits").alias("edits"))
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage. A document without an
    id stays, since a find can't name it."""
    found = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
