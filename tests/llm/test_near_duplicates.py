"""Fingerprints, links and groups against plain all-pairs versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ridelake.llm import near_duplicates as nd
from ridelake.llm.components import connected_components


def plain_fingerprint(text: str, words: int = 4) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not found:
        return 0
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: list, linked) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one two", "A b C d", "é\xa0ü x\x0by Z z z z z", "w " * 5000])
def test_fingerprint_of_odd_texts(text):
    assert nd.fingerprint(text, 4) == plain_fingerprint(text)


def test_fingerprint_in_pieces(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    whole = nd.fingerprint(text, 4)
    monkeypatch.setattr(nd, "SHINGLES_AT_ONCE", 64)
    assert nd.fingerprint(text, 4) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("file_rows", [4096, 5])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, file_rows):
    monkeypatch.setattr(nd, "FILE_ROWS", file_rows)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:12]:
        for _ in range(8):  # chains of small changes
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.append(base)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    df = spark.createDataFrame([(signed[p],) for p in prints + prints[:9]], "fingerprint bigint")
    groups = {r.node: r.component for r in connected_components(nd.fingerprint_links(df, 4)).collect()}
    want = plain_groups(sorted(signed.values()), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {s: groups.get(s, s) for s in signed.values()} == want


def test_groups_of_odd_rows(spark):
    copy = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(5, copy, 1), (3, copy.upper(), 2), (9, "something else entirely here now", 3), (7, None, 4), (8, "", 5),
            (None, copy, 6), (9, "something else entirely here now", 3), (None, "a text on its own", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    found = sorted(((r.doc_id, r.component_id) for r in nd.near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 9), (9, 9), (7, 7), (8, 7), (None, 3), (None, None)], key=str)
    kept = nd.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 7, 9, None, None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicate_groups(docs).count() == 0
    assert nd.keep_one_of_each_group(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    df = spark.createDataFrame(links, "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(df).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}
