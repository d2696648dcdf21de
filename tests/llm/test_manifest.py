from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from ridelake.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """Top of the nodes, and the siblings of one of them, level by level."""
    met = []
    while len(nodes) > 1:
        first = at - at % 16
        met += nodes[first:at] + nodes[at + 1:first + 16]
        nodes, at = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], met


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
    tops = [climb([leaf_of(r) for r in groups[s]], 0)[0] for s in names]
    out = []
    for k, s in enumerate(names):
        leaves = [leaf_of(r) for r in groups[s]]
        root, above = climb(tops, k)
        out += [(r[0], leaves[i], tops[k], root, h(*climb(leaves, i)[1], *above)) for i, r in enumerate(groups[s])]
    return out


FIELDS = ["doc_id", "source", "text"]


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, f"s{i % 3}" if i % 7 == 0 else "hot", f"Text {i}") for i in range(manifest.BLOCK + 900)]
    rows += [(10_000 + i, f"lone-{i}", "x") for i in range(20)]
    rows += [(5, "s1", "Text 5"), (5, "s1", None), (None, None, None), (None, "hot", ""), (20_000, "", "é:1"), (20_001, None, "-")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("leaf", F.lit(1))
    proven = manifest.prove_rows(docs, FIELDS, "source", "doc_id",
                                 found={"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))})
    got = proven.collect()
    key = lambda r: tuple((v is not None, v) for v in r[:5])
    assert sorted([tuple(r[:5]) for r in got], key=key) == sorted(expected(rows), key=key)
    changed = {i for i, _, text in rows if i is not None and i % 5 == 0 and text not in (None, (text or "").lower())}
    for r in got:
        assert r.verified == (r.folded_root == r.root)
    assert {r.doc_id for r in got if not r.verified} == changed


def test_small_datasets(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id bigint, source string, text string")
    only = manifest.prove_rows(docs, FIELDS, "source", "doc_id").first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf_of((1, "a", "x"))
    assert only.proof_sha256 == h() and only.verified
    assert manifest.prove_rows(docs.limit(0), FIELDS, "source", "doc_id").count() == 0
