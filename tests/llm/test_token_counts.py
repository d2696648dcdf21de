from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from ridelake.llm import token_counts as tc


@pytest.fixture(scope="module")
def file() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_are_the_library_s(file):
    tokenizer, lengths = Tokenizer.from_file(file), tc.TokenLengths(*(lambda d, f: (Tokenizer.from_str(d), f))(*tc.load_lengths(file)))
    rng = random.Random(4)
    pool = [chr(c) for c in [*range(0x180), 0x300, 0x4E00, 0x660, 0x2028, 0x2160, 0x3000, 0xFDD0, 0x10D40, 0x1F600]]
    pool += [" the", "'s", "'LL", "  ", "\n\n", "<|endoftext|>", "<|endof", "token"] * 12
    for _ in range(10_000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 20)))
        assert lengths.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_full_cache_and_long_texts(file, monkeypatch):
    definition, frequent = tc.load_lengths(file)
    plain = tc.TokenLengths(Tokenizer.from_str(definition), frequent)
    texts = [f"zzqx{i} yyy{i} " * 50 for i in range(30)]
    want = [plain.count(t) for t in texts]
    monkeypatch.setattr(tc, "CACHED_MISSES", 10)
    monkeypatch.setattr(tc, "LONG_TEXT", 100)
    small = tc.TokenLengths(Tokenizer.from_str(definition), frequent)
    assert [small.count(t) for t in texts] == want
    assert len(small) < len(frequent) + 10 + 500


def test_rows(spark, file):
    rows = [(1, "Hello world", 0), (1, "Hello world", 0), (2, None, 0), (3, "", 0), (None, "é", 0)]
    got = tc.count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int"), file, limit=1).collect()
    assert sorted(((str(r[0]), *r[1:]) for r in got)) == [
        ("1", 11, 2, True), ("1", 11, 2, True), ("2", 0, 0, False), ("3", 0, 0, False), ("None", 2, 1, False)]
    assert tc.count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), file).count() == 0


def test_other_kinds_of_tokenizer_are_refused(file):
    with pytest.raises(ValueError):
        tc.load_lengths(os.path.join(os.path.dirname(file), "word_bpe_49k.json"))


def test_tokenizers_of_one_session_keep_their_own_counts(spark, tmp_path):
    letters = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    docs = spark.createDataFrame([(i, "hehe") for i in range(64)], "doc_id bigint, text string")
    for name, merges, n_tokens in (("bytes", [], 4), ("pairs", [("h", "e")], 2)):
        tokenizer = Tokenizer(models.BPE(letters | {a + b: 256 for a, b in merges}, merges))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        tokenizer.save(str(tmp_path / name))
        assert {r.n_tokens for r in tc.count_tokens(docs, str(tmp_path / name)).collect()} == {n_tokens}
