"""Score texts for toxicity by their nearest labelled examples.

A text is compared with labelled examples by the cosine of TF-IDF vectors over all
their words. Terms that speak for toxicity, words and word beginnings that stand in
toxic examples more often than chance explains, weigh more than others. The nearest
examples vote with their similarity as weight, and are returned as evidence.

An inverted index finds them exactly without comparing all examples: it keeps
each term's largest weight in every block of examples, which bounds what a block
can score, and stops at the first block whose bound is below the last neighbour.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.common import text_or_empty
from ridelake.session import cut_lineage

BEGINNING = 5
BLOCK = 1024
COMMON = 20
TEXTS_AT_ONCE = 64
EMPHASIS = 4.0
MAX_TERMS = 5000
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _beginning(word: str) -> str:
    return word[:BEGINNING] + "*"


def distinct_terms(text: str) -> set[str]:
    """The text's words, and the beginnings (marked by *) of those long enough."""
    words = set(words_of(text))
    return words | {_beginning(w) for w in words if len(w) >= BEGINNING}


class TermWeights:
    """TF-IDF vectors of unit length over all words of the examples. Terms that speak for toxicity
    weigh ``EMPHASIS`` times as much, so that they rather than the topic decide which texts are near."""

    def __init__(self, document_share: dict[str, float], speaking: Container[str] = ()):
        self.column = {term: i for i, term in enumerate(document_share)}
        self.weight = np.array([(1 - math.log(share)) * (EMPHASIS if term in speaking else 1)
                                for term, share in document_share.items()])

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weights; both empty if the text has none of the terms."""
        found: dict[int, int] = {}
        for word, times in Counter(words_of(text)).items():
            for term in (word, _beginning(word)):
                if (column := self.column.get(term)) is not None:
                    found[column] = found.get(column, 0) + times
        columns = np.fromiter(found, np.int64, len(found))
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found)))) * self.weight[columns]
        return columns, weights / (np.linalg.norm(weights) or 1)


class BlockMaxIndex:
    """Exact nearest examples by cosine.

    Terms of over a ``COMMON``th of the examples have no postings: what they add to the
    cosines is one product of matrices for many texts at once."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, labels: np.ndarray, terms: int):
        # Examples with the same strongest term lie together, which tightens the bounds.
        order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], i))
        self.ids, self.labels = ids[order], labels[order]
        members = [vectors[i] for i in order]
        row = np.repeat(np.arange(len(members)), [len(c) for c, _ in members])
        columns, weights = (np.concatenate(x) for x in zip(*members))
        common = np.flatnonzero(np.bincount(columns, minlength=terms) * COMMON > len(order))
        self.common = np.full(terms, -1)
        self.common[common] = np.arange(len(common))
        self.products = np.zeros((len(common), len(order)))
        own = self.common[columns]
        self.products[own[own >= 0], row[own >= 0]] = weights[own >= 0]
        self.blocks = []
        # A term's values for all blocks lie side by side, since a text asks for them together.
        self.most = np.zeros((terms, -(-len(order) // BLOCK)))
        self.first, self.count = np.zeros((2, *self.most.shape), np.int32)
        for b in range(self.most.shape[1]):
            here = slice(*np.searchsorted(row, (b * BLOCK, (b + 1) * BLOCK)))
            np.maximum.at(self.most[:, b], columns[here], weights[here])
            rare = here.start + np.flatnonzero(own[here] < 0)
            rare = rare[np.argsort(columns[rare], kind="stable")]
            self.count[:, b] = np.bincount(columns[rare], minlength=terms)
            self.first[:, b] = np.cumsum(self.count[:, b]) - self.count[:, b]
            self.blocks.append((row[rare] - b * BLOCK, weights[rare]))

    def from_common_terms(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What common terms add to the cosine of each text with each example."""
        texts = np.zeros((len(vectors), len(self.products)))
        for text, (columns, weights) in zip(texts, vectors):
            at = self.common[columns]
            text[at[at >= 0]] = weights[at >= 0]
        return texts @ self.products

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int,
                common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines (to 12 digits) of the ``k`` nearest examples with a common term,
        nearest first, ties by id. ``common`` is the text's row of ``from_common_terms``."""
        if common is None:
            common = self.from_common_terms([(columns, weights)])[0]
        bounds = weights @ self.most[columns]
        rare = self.common[columns] < 0
        columns, weights = columns[rare], weights[rare]
        firsts, counts = self.first[columns], self.count[columns]
        at, cosines = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(at) == k and bounds[b] < cosines[-1] - 1e-11:
                break
            row, own = self.blocks[b]
            found = common[b * BLOCK:(b + 1) * BLOCK]
            first, count = firsts[:, b], counts[:, b]
            postings = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            found = found + np.bincount(row[postings], own[postings] * np.repeat(weights, count), len(found))
            least = max(1e-12, cosines[-1] - 1e-9 if len(at) == k else 0,
                        np.partition(found, -k)[-k] - 1e-9 if len(found) > k else 0)
            near = np.flatnonzero(found >= least)
            at, cosines = np.concatenate((at, b * BLOCK + near)), np.concatenate((cosines, found[near].round(12)))
            best = np.lexsort((self.ids[at], -cosines))[:k]
            at, cosines = at[best], cosines[best]
        return at, cosines


def speaking_terms(counts: dict[str, tuple[int, int]], tested: int, examples: int, toxic: int) -> dict[str, float]:
    """Terms that toxic examples have more often than chance explains, with their document share.

    ``counts`` has each term's examples and toxic examples. The likelihood ratio
    must exceed the square of the number of terms ``tested``: its first power
    keeps chance finds below one, the second allows for examples that repeat
    each other. Of more than ``MAX_TERMS`` the most telling ones stay."""
    share = toxic / max(1, examples)
    if not 0 < share < 1:
        return {}

    def evidence(n: int, hits: int) -> float:
        rate = hits / n
        return (hits * math.log(rate / share)
                + (n - hits) * (math.log((1 - rate) / (1 - share)) if hits < n else 0)) if rate > share else 0

    told = {term: e for term, (n, hits) in counts.items() if (e := evidence(n, hits)) > 2 * math.log(tested + 1)}
    return {term: counts[term][0] / examples for term in sorted(told, key=lambda t: (-told[t], t))[:MAX_TERMS]}


def score_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = 15, prior_weight: float = 3.0,
                   max_examples: int = 5_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``evidence``, its nearest
    examples as (doc_id, similarity, toxic), nearest first.

    Examples are the documents that ``labels`` (doc_id, toxic 0 or 1) names; of
    more than ``max_examples`` a sample by the hash of doc_id. An example with the very
    same text doesn't count, so equal texts score alike. The score is the similarity-weighted share of toxic
    neighbours, with the share among all examples counted in as a neighbour of
    similarity ``prior_weight``; a text without a word in common with
    them, a NULL or empty one too, gets that share, and 0 if there are no examples. Repeated rows stay
    repeated, further columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = cut_lineage(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
                         .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    # max_examples rows at most; of equal texts one is enough
    examples = cut_lineage(texts.join(F.broadcast(sample), "doc_id").groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).select(
        "doc_id", "text", "toxic", F.xxhash64("text").alias("text_key")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                seen[toxic].update(distinct_terms(text))
        for toxic, terms in enumerate(seen):
            if terms:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(terms)), pa.array(list(terms.values()), pa.int64()),
                     pa.array([toxic * n for n in terms.values()], pa.int64())], names=["term", "n", "hits"])

    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counted = examples.mapInArrow(count, "term string, n bigint, hits bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    # A term is told from chance only if it stands in several toxic examples.
    tested = cut_lineage(counted.where("n > 2"))
    share = toxic / max(1, total)
    telling = tested.where(F.col("hits") > 2 * share * F.col("n")).where("hits > 2").orderBy(
        F.col("hits").desc(), "term").limit(20 * MAX_TERMS)
    frequent = {r.term: (r.n, r.hits) for r in telling.collect()}
    speaking = speaking_terms(frequent, tested.count(), total, toxic)
    # All words of at most max_examples texts.
    words = counted.where(~F.col("term").endswith("*")).select("term", F.col("n") / total).toArrow()
    weights = TermWeights(dict(zip(*(c.to_pylist() for c in words.columns))) | speaking, speaking)
    del words

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, y, key, *v) for i, text, y, key in zip(*(c.to_pylist() for c in batch.columns))
                    if len((v := weights.vector(text))[0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types],
                names=["doc_id", "toxic", "text_key", "columns", "weights"])

    id_type = docs.schema["doc_id"].dataType
    types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    vectors = examples.mapInArrow(
        embed, "doc_id bigint, toxic int, text_key bigint, columns array<bigint>, weights array<double>")
    # As Arrow tables, since rows of Python objects would take many times the memory.
    found = vectors.toArrow().sort_by("doc_id")
    index = BlockMaxIndex([(c.values.to_numpy(), w.values.to_numpy()) for c, w in zip(found["columns"], found["weights"])],
                          found["doc_id"].to_numpy(), found["toxic"].to_numpy().astype(np.int64),
                          len(weights.column)) if len(found) else None
    shared = spark.sparkContext.broadcast((weights, index, dict(zip(*(found[c].to_pylist() for c in ("doc_id", "text_key"))))))
    near = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, index, text_keys = shared.value
        for batch in batches:
            scores, evidence = [], []
            for start in range(0, len(batch) if index else 0, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                vectors = [weights.vector(text.as_py()) for text in part.column(1)]
                for text_key, vector, common in zip(part.column(2).to_pylist(), vectors, index.from_common_terms(vectors)):
                    at, cosines = index.nearest(*vector, neighbours + 1, common)
                    others = np.array([i for i, e in enumerate(at) if text_keys[index.ids[e]] != text_key][:neighbours], int)
                    at, cosines = at[others], cosines[others]
                    votes = index.labels[at]
                    scores.append((prior_weight * share + (votes * cosines).sum()) / (prior_weight + cosines.sum()))
                    evidence.append([{"doc_id": int(index.ids[i]), "similarity": min(1.0, float(c)), "toxic": int(y)}
                                     for i, c, y in zip(at, cosines, votes)])
            if not index:
                scores, evidence = [float(share)] * len(batch), [[]] * len(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, near)],
                                             names=["doc_id", "score", "evidence"])

    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("score", T.DoubleType()),
                           T.StructField("evidence", T._parse_datatype_string(
                               "array<struct<doc_id:bigint,similarity:double,toxic:int>>"))])
    return texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose score is ``threshold`` or more."""
    scored = score_toxicity(docs, labels)
    toxic = scored.where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
