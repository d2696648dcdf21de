"""Count the tokens of whole texts as a byte-level BPE tokenizer gives them.

Such a tokenizer cuts a text into pre-tokens and encodes each by itself, so a
text's count is the sum of its pre-tokens' counts. Two tiers look these up where
the text is: a broadcast table of frequent pre-tokens, and a cache in each
Python worker for the rest, which are encoded at their first sight. Nothing but
the counts leaves a task, and no pre-token is ever shuffled.

The frequent pre-tokens are the tokenizer's own vocabulary: it lists the most
frequent strings of the text that the tokenizer comes from.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ridelake.llm.common import text_or_empty, utf8_bytes

CACHED_MISSES = 1_000_000
LONG_TEXT = 1 << 20


# The byte-level pre-tokenizer's pattern: contractions; letters, numbers or other
# characters with a space before them; white space.
_PRE_TOKEN = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def _unlike_re() -> re.Pattern:
    """Characters that ``re`` may class otherwise than the tokenizer: numbers that
    aren't decimal digits, four separators, what this Python's Unicode tables don't
    have yet, and all beyond the first plane, whose single range is quick to search."""
    codes = [c for c in range(0x10000)
             if 0x1C <= c <= 0x1F or unicodedata.category(chr(c)) in ("Nl", "No", "Cn")]
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c + 1 != after]
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{z:08x}" for a, z in zip(starts, ends))
                      + "\U00010000-\U0010ffff]")


_UNLIKE_RE = _unlike_re()
_SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenLengths(dict):
    """Tokens of each pre-token; one that is missing is encoded and kept."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")

    def __missing__(self, pre_token: str) -> int:
        self[pre_token] = n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        if len(self) > len(self.frequent) + CACHED_MISSES:
            self.clear()
            self.update(self.frequent)
        if not text.isascii() and _UNLIKE_RE.search(text) or text.isascii() and _SEPARATORS.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, _pre_tokens(part))) for part in parts)


def _pre_tokens(text: str) -> Iterable[str]:
    if len(text) < LONG_TEXT:
        return _PRE_TOKEN.findall(text)
    return (found[0] for found in _PRE_TOKEN.finditer(text))


def load_lengths(tokenizer_file: str) -> tuple[str, dict[str, int]]:
    """The tokenizer as JSON, and the token counts of its vocabulary's own strings."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    definition = tokenizer.to_str()
    cut = json.loads(definition).get("pre_tokenizer") or {}
    plain = not json.loads(definition).get("normalizer") and not cut.get("add_prefix_space")
    if cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or not plain:
        raise ValueError(f"{tokenizer_file} isn't a byte-level BPE tokenizer without normalisation")
    strings = [tokenizer.decode([i], skip_special_tokens=True) for i in tokenizer.get_vocab().values()]
    whole = [s for s in dict.fromkeys(strings) if s and _PRE_TOKEN.fullmatch(s)]
    encoded = tokenizer.encode_batch_fast(whole, add_special_tokens=False)
    return definition, {s: len(e.ids) for s, e in zip(whole, encoded)}


_in_this_worker: dict[str, TokenLengths] = {}


def _lengths_here(key: str, definition: str, frequent: dict[str, int]) -> TokenLengths:
    """This worker's lengths for one tokenizer, kept from task to task."""
    if key not in _in_this_worker:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _in_this_worker.clear()
        _in_this_worker[key] = TokenLengths(Tokenizer.from_str(definition), frequent)
    return _in_this_worker[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Counts are those of the ``tokenizers`` library without begin, end or other
    added tokens; a special token's string inside a text counts as that one
    token, which is the library's default. A NULL text is empty and has no
    tokens. Repeated rows stay repeated, further columns are ignored.
    """
    lengths = load_lengths(tokenizer_file)
    key = hashlib.sha256(lengths[0].encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(lengths)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths_here(key, *shared.value)
        for batch in batches:
            tokens = [lengths.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", utf8_bytes(text_or_empty()).alias("n_bytes"), text_or_empty().alias("text"))
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
