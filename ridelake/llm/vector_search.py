"""Nearest vectors by inner product, with cross-polytope hashing.

A fast pseudo-rotation (signs and Hadamard transforms) spreads a vector evenly
over the axes; its bucket is the signed axis nearest to it. A query looks into
the buckets of its nearest axes in several independently rotated tables, and
what it finds there is ranked by exact inner products within the bucket. Work
goes by bucket: every bucket's vectors and queries meet in one task, as two
matrices, and only the best of each leave it.

Buckets follow directions only, but long vectors can have large products at wide
angles. What counts among the best is also one of the best of its own length, so
among many vectors of similar length it is near the query in angle, too, and
buckets find it. Where few vectors have similar lengths, all are compared.

Equal vectors are searched once, whatever their number, and a bucket of more
than ``BUCKET_ROWS`` vectors is searched in pieces by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import cut_lineage

BUCKET_ROWS = 20_000
# Up to so many vectors of a dimension and similar length (within a fifth) are searched whole.
WHOLE_ROWS = 1_000
# More than a result's length are scored again, so that rounding in the matrix
# product can't push one out.
SPARE = 8


def _rotations(size: int, count: int, seed: int) -> np.ndarray:
    """Random signs for ``count`` pseudo-rotations of three steps each."""
    return np.random.default_rng([seed, size]).choice([-1.0, 1.0], (count, 3, size))


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix, scaled to keep lengths."""
    size, half = x.shape[1], 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def nearest_axes(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int) -> np.ndarray:
    """Buckets of each row of ``x``, best first: rows x tables x probes.

    A bucket combines the nearest signed axes of ``hashes`` rotations."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), size))
    padded[:, :x.shape[1]] = x
    signs = _rotations(size, tables * hashes, seed)
    buckets = np.empty((len(x), tables, probes), np.int64)
    for table in range(tables):
        codes, scores = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
        for h in range(hashes):
            turned = padded
            for flips in signs[table * hashes + h]:
                turned = _hadamard(turned * flips)
            near = np.concatenate((turned, -turned), axis=1)
            sums = (scores[:, :, None] + near[:, None, :]).reshape(len(x), -1)
            codes = (codes[:, :, None] * (2 * size) + np.arange(2 * size)).reshape(len(x), -1)
            best = np.argsort(-sums, axis=1, kind="stable")[:, :probes]
            codes, scores = np.take_along_axis(codes, best, 1), np.take_along_axis(sums, best, 1)
        buckets[:, table, :codes.shape[1]] = codes
        buckets[:, table, codes.shape[1]:] = codes[:, :1]  # fewer axes than probes
    return buckets


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _usable(vector: Column) -> Column:
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fit & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 16, probes: int = 8,
                    hashes: int = 1, seed: int = 0) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` marks, the
    ``k`` nearest other rows found, or all if there are fewer: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Nearest means largest inner product; ties go to the smaller vec_id. Each of
    ``tables`` has (2 x dimensions) ** ``hashes`` buckets, of which a query sees
    ``probes``: more hashes suit larger tables, more tables and probes find more.
    Vectors that are NULL, zero or hold NULL or non-finite numbers take no part,
    neither do rows without vec_id. Only vectors of the same dimension are
    compared. A repeated vec_id counts as one row. Further columns are ignored.
    """
    usable = vectors.where(_usable(F.col("embedding"))).where("vec_id IS NOT NULL").select(
        "vec_id", "embedding", is_query.alias("is_query")).dropDuplicates(["vec_id"])
    # Of equal vectors no result can hold more than the k + 1 with the smallest ids.
    first = usable.withColumn("place", F.expr("row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"))
    points = cut_lineage(first.where(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("members")))
    asked = cut_lineage(usable.where("is_query").join(points.select("embedding", "point"), "embedding")
                        .select(F.col("vec_id").alias("query_id"), "point"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    points = points.withColumn("dimension", F.size("embedding")).withColumn(
        "length", F.coalesce(F.round(4 * F.log2(norm)), F.lit(float("-inf"))))
    few = cut_lineage(points.groupBy("dimension", "length").count().where(F.col("count") <= WHOLE_ROWS).drop("count"))

    def file(probing: int):
        def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch.column(1).value_lengths().to_numpy()
                for length in np.unique(lengths):
                    rows = pa.array(np.flatnonzero(lengths == length))
                    point, vector = (batch.column(c).take(rows) for c in (0, 1))
                    x = _matrix(vector)
                    scaled = x / np.linalg.norm(x, axis=1, keepdims=True)
                    found = nearest_axes(scaled, tables, hashes, probing, seed)
                    for table in range(tables):
                        for probe in range(probing):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(x), table, np.int32)), pa.array(found[:, table, probe]),
                                 pa.array(np.full(len(x), length, np.int32)), point, vector],
                                names=["table", "bucket", "dimension", "point", "embedding"])
        return buckets

    kind = points.schema["embedding"].dataType.simpleString()
    schema = f"table int, bucket bigint, dimension int, point bigint, embedding {kind}"
    place = ["table", "bucket", "dimension"]
    # New names keep the columns of vectors and queries apart.
    whole = lambda df, share: df.select(F.lit(-1).alias("table"), share.alias("bucket"), *(
        F.col(c).alias(c) for c in ("dimension", "point", "embedding")))
    shares = asked.count() // BUCKET_ROWS + 1  # of the queries; each meets all these vectors
    by_length = ["dimension", "length"]
    many = points.join(F.broadcast(few), by_length, "left_anti").select("point", "embedding")
    filed = many.mapInArrow(file(1), schema).unionAll(
        whole(points.join(F.broadcast(few), by_length), F.expr(f"explode(sequence(0L, {shares - 1}L))")))
    queries = points.join(asked.select("point").distinct(), "point")
    probing = queries.select("point", "embedding").mapInArrow(file(probes), schema).distinct().unionAll(
        whole(queries, F.pmod(F.xxhash64("point"), F.lit(shares))))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"point": pa.array([], pa.int64()), "found": pa.array([], found_type)})
        q, x = _matrix(queries["embedding"]), _matrix(rows["embedding"])
        ids, wanted = rows["point"].to_numpy(), min(k + 1, len(x))
        products = q @ x.T
        near = np.argpartition(-products, min(len(x), wanted + SPARE) - 1, axis=1)[:, :wanted + SPARE]
        scores = (q[:, None, :] * x[near]).sum(axis=2)
        order = np.lexsort((ids[near], -scores), axis=1)[:, :wanted]
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        pairs = pa.StructArray.from_arrays([pa.array(-scores.ravel()), pa.array(ids[near].ravel())],
                                           names=["distance", "point"])
        starts = pa.array(np.arange(0, near.size + 1, wanted), pa.int32())
        return pa.table({"point": queries["point"], "found": pa.ListArray.from_arrays(starts, pairs)})

    found_type = pa.list_(pa.struct([("distance", pa.float64()), ("point", pa.int64())]))

    def nearest(filed: DataFrame, probing: DataFrame) -> DataFrame:
        """The k + 1 nearest rows of each probing point among those filed in its buckets."""
        pieces = filed.groupBy(place).agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("pieces"))
        filed = filed.join(pieces, place).withColumn("piece", F.pmod(F.xxhash64("point"), "pieces").cast("int")).drop("pieces")
        probing = probing.join(pieces, place).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
        by = [*place, "piece"]
        found = probing.groupBy(by).cogroup(filed.groupBy(by)).applyInArrow(
            search, "point bigint, found array<struct<distance:double,point:bigint>>")
        # At most tables x probes lists of k + 1 for each query (times a large bucket's pieces).
        # Sorting puts what several buckets gave side by side.
        ranked = found.groupBy("point").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
        best = ranked.select("point", F.slice(F.expr(
            "filter(found, (x, i) -> i = 0 OR x.point <> found[greatest(i - 1, 0)].point)"), 1, k + 1).alias("found"))
        members = best.select("point", F.explode("found").alias("near")).join(
            points.select(F.col("point").alias("near_point"), "members"), F.expr("near.point = near_point"))
        return members.select("point", F.explode(F.transform("members", lambda m: F.struct(
            F.col("near.distance").alias("distance"), m.alias("vec_id")))).alias("near")).groupBy("point").agg(
            F.slice(F.array_sort(F.collect_list("near")), 1, k + 1).alias("near"))

    ranked = cut_lineage(nearest(filed, probing))
    # Where buckets held too few, all vectors of the dimension are searched.
    held = points.groupBy("dimension").agg(F.sum(F.size("members")).alias("held"))
    short = cut_lineage(queries.join(ranked, "point", "left").join(F.broadcast(held), "dimension").where(
        F.coalesce(F.size("near"), F.lit(0)) < F.least("held", F.lit(k + 1))).select("point", "dimension", "embedding"))
    if lacking := short.count():
        shares = lacking // BUCKET_ROWS + 1
        ranked = ranked.join(short, "point", "left_anti").unionAll(nearest(
            whole(points, F.expr(f"explode(sequence(0L, {shares - 1}L))")),
            whole(short, F.pmod(F.xxhash64("point"), F.lit(shares)))))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(ranked, "point").select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.distance")).alias("score"))
