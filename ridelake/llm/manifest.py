"""Merkle manifest of a dataset: one digest vouches for every row.

Each row is a leaf. The leaves of a group, in order of their ids, are hashed
together in runs until one node is left, the group's root; the groups' roots are
hashed in the same way to the root of the dataset. A row is proven by its leaf and
the other nodes of each run on its way up: folded together they must give the root.

Nodes are worked on in superblocks of 4,096 neighbours. A first pass reduces each
superblock to its top node. Only those tops, a small part of the rows, are needed
to find the nodes outside a superblock that its proofs require. A second pass
brings the leaves and these outer nodes together and finishes the proofs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.common import broadcast_up_to
from ridelake.operators.facts import with_sequence
from ridelake.session import cut_lineage

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS
MAX_GROUPS_BROADCAST = 100_000

_BLOCK_NODES = "tree string, position bigint, size bigint, digest string"
_SIBLINGS = "tree string, position bigint, before array<string>, after array<string>, top string"


def digest(*parts: str) -> str:
    """SHA-256 of the parts put together, as lowercase hex text."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its
    text, or a single hyphen for NULL, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels_above(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of one block and of each level that it is reduced to. ``size``
    counts the nodes of the whole tree at the level of ``nodes``."""
    levels = [nodes]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below = levels[-1]
        levels.append([digest(*below[i:i + RUN]) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """On each level, the nodes before and after the one above node ``at``, within its run."""
    before, after = [], []
    for level in levels[:-1]:
        first = at - at % RUN
        before.append("".join(level[first:at]))
        after.append("".join(level[at + 1:first + RUN]))
        at //= RUN
    return before, after


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The top that a node and its siblings on all levels give."""
    for left, right in zip(before, after):
        node = digest(left, node, right)
    return node


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).cast("bigint").alias("block")


def _block_tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block; these are the nodes of a tree with a block-th of the size."""
    def reduce(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        size = int(part["size"].iloc[0])
        top = levels_above(part.sort_values("position")["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // BLOCK)], "digest": [top]})

    return cut_lineage(nodes.select("tree", "position", "size", "digest")
                       .groupBy("tree", _block()).applyInPandas(reduce, _BLOCK_NODES))


def _siblings_to_top(nodes: DataFrame, largest: int) -> DataFrame:
    """Per node its siblings on all levels up to its tree's top, and that top.

    ``largest`` is the size of the largest tree. Calls itself on the block tops, so
    each step works on a block-th of the nodes."""
    if largest <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "position", none.alias("before"), none.alias("after"), F.col("digest").alias("top"))
    outer = _siblings_to_top(_block_tops(nodes), -(-largest // BLOCK))

    def join(part: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        part, above = part.sort_values("position"), outer.iloc[0]
        levels = levels_above(part["digest"].tolist(), int(part["size"].iloc[0]))
        own = [siblings(levels, i) for i in range(len(part))]
        return pd.DataFrame({"tree": part["tree"], "position": part["position"],
                             "before": [before + list(above["before"]) for before, _ in own],
                             "after": [after + list(above["after"]) for _, after in own], "top": above["top"]})

    return (nodes.select("tree", "position", "size", "digest").groupBy("tree", _block())
            .cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(join, _SIBLINGS))


def prove_rows(rows: DataFrame, fields: Sequence[str], group: str, order: str,
               found: Mapping[str, Column] | None = None) -> DataFrame:
    """Check every row against the manifest of ``rows``.

    Leaves are the digests of ``fields``; they form one tree per value of ``group``
    (NULL first, then by UTF-8 bytes), ascending by ``order`` (NULL first, equal
    values by digest). ``found`` gives fields as they are found now, if they may
    have changed since. Returns per row ``order``, its ``leaf``, the ``subroot`` of its
    group, the ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (from the row as found) and ``verified``.

    Repeated rows are leaves of their own. Without rows the result is empty.
    """
    found = found or {}
    leaf = row_digest([F.col(f"`{f}`") for f in fields])
    now = row_digest([found.get(f, F.col(f"`{f}`")) for f in fields])
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    # The digests are stored before they are sorted, so that long texts are read once.
    leaves = cut_lineage(rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("id"), leaf.alias("digest"),
                                     F.nullif(now, leaf).alias("changed")))
    numbered = with_sequence(leaves.orderBy("tree", F.col("id").asc_nulls_first(), "digest", "changed"), "seq")
    trees = cut_lineage(numbered.groupBy("tree").agg(F.min("seq").alias("first"), F.count("*").alias("size")))
    nodes = numbered.join(broadcast_up_to(trees, MAX_GROUPS_BROADCAST), "tree").select(
        "tree", (F.col("seq") - F.col("first")).alias("position"), "size", "digest", "id", "changed")
    largest = trees.agg(F.max("size")).first()[0] or 0

    in_group = cut_lineage(_siblings_to_top(_block_tops(nodes), -(-largest // BLOCK)))
    subroots = with_sequence(in_group.where("position = 0").select("tree", F.col("top").alias("digest")).orderBy("tree"),
                             "seq")
    groups = trees.count()
    upper = _siblings_to_top(subroots.select(F.lit("").alias("tree"), (F.col("seq") - 1).alias("position"),
                                             F.lit(groups).cast("bigint").alias("size"), "digest"), groups)
    in_dataset = subroots.select("tree", (F.col("seq") - 1).alias("at")).join(
        upper.select(F.col("position").alias("at"), F.col("before").alias("left"), F.col("after").alias("right"),
                     F.col("top").alias("root")), "at")
    outer = in_group.join(in_dataset, "tree").select(
        "tree", F.col("position").alias("block"), F.concat("before", "left").alias("before"),
        F.concat("after", "right").alias("after"), F.col("top").alias("subroot"), "root")

    def finish(part: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        part, above = part.sort_values("position"), outer.iloc[0]
        own = part["digest"].tolist()
        levels = levels_above(own, int(part["size"].iloc[0]))
        proofs, folded = [], []
        for i, (node, changed) in enumerate(zip(own, part["changed"])):
            before, after = (inner + list(above[side]) for inner, side in zip(siblings(levels, i), ("before", "after")))
            proofs.append(digest(*[node for pair in zip(before, after) for node in pair]))
            folded.append(fold(changed or node, before, after))
        return pd.DataFrame({order: part["id"], "leaf": own, "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": folded,
                             "verified": [top == above["root"] for top in folded]})

    schema = T.StructType([T.StructField(order, rows.schema[order].dataType)] + [
        T.StructField(name, T.StringType()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    ] + [T.StructField("verified", T.BooleanType())])
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)
