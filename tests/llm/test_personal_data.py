"""All names, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from ridelake.llm import personal_data as pd_


def plain_spans(text: str) -> list:
    """The fixed patterns as ordinary regular expressions."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or pd_.luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], pd_.KINDS.index(s[0])))


def test_luhn():
    assert pd_.luhn("4539578763621486") and not pd_.luhn("4539578763621487")


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(1)
    pieces = ["@", ".", "..", "a", "b-c", "_", "%x", "1", "12.", "255", "256", "0001", "+", "+1", " ", "-", "(", ")", "\n",
              "é", "4539578763621486", "4539 5787-6362 1486", "+1 (619) 555-0053", "10.1.2.3", "x@y.z", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pd_.pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "@" * 300_000,
                                  "a@" * 100_000, "1 " * 150_000, "a.b" * 100_000 + "@", "at dot " * 40_000,
                                  "0" * 5000 + ".1.1.1"])
def test_long_runs_take_little_time(text):
    field = pd_.trained_field()
    known = pd_.pattern_spans(text)
    pd_.added_spans(text, known, field)


@pytest.mark.parametrize("kind, written", [
    ("email", "ann.lee (at) mail7 (dot) example (dot) com"), ("phone", "(619) 555-0053"), ("phone", "619.555.0053"),
    ("ip", "152[.]143[.]123[.]131"), ("card", "4539.5787.6362.1486")])
def test_field_finds_unusual_forms(kind, written):
    text = f"Some words: {written} and more."
    assert pd_.pattern_spans(text) == []
    assert pd_.added_spans(text, [], pd_.trained_field()) == [(kind, 12, 12 + len(written))]


@pytest.mark.parametrize("text, added", [
    ("(619) 555-0053, 10.0.0.1", ["(619) 555-0053"]), ("10.0.0.1, (619) 555-0053", ["(619) 555-0053"]),
    ("call 619-555-0053 9am", ["619-555-0053"]), ("room b7 619-555-0053", ["619-555-0053"]),
    ("619-555-0053, 619-555-0054 or later", ["619-555-0053", "619-555-0054"]),
    ("619-555-0053, 7ann (at) mail (dot) com", ["619-555-0053", "7ann (at) mail (dot) com"])])
def test_field_finds_unusual_forms_beside_other_data(text, added):
    found = pd_.added_spans(text, pd_.pattern_spans(text), pd_.trained_field())
    assert [text[start:end] for _, start, end in pd_.in_order(found)] == added


def test_field_on_held_out_sentences():
    field = pd_.trained_field()
    right = [pd_.added_spans(text, [], field) == ([span] if span else []) for text, span in pd_._examples(400, 77)]
    assert sum(right) / len(right) > 0.95


def test_best_labelling_beats_all_others():
    field, text = pd_.trained_field(), "call 619 555 0053 10[.]0[.]7[.]9"
    parts = [m.span() for m in pd_._PART.finditer(text)]
    segments = {(i, n): field.scores(f) for i, n, f in pd_._segments(text, parts)}

    def every(at: int, last: int, score: float, spans: tuple):
        if at == len(parts):
            yield score, spans
            return
        yield from every(at + 1, 0, score + field.follow[last, 0], spans)
        for (i, n), scores in segments.items():
            if i == at:
                for k, own in enumerate(scores, 1):
                    yield from every(at + n, k, score + field.follow[last, k] + own,
                                     (*spans, (pd_.KINDS[k - 1], parts[i][0], parts[i + n - 1][1])))

    best = max(every(0, 0, 0.0, ()), key=lambda x: x[0])
    assert sorted(field.decode(text, parts)) == sorted(best[1])


def test_rows(spark):
    rows = [(1, "mail x@y.org now", 1), (1, "mail x@y.org now", 1), (None, "+1 (619) 555-0053", 2), (3, None, 3), (4, "", 4),
            (5, "\U0001F600 10.0.0.1", 5)]
    found = pd_.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans int")).collect()
    spans = sorted((str(r.doc_id), pd_.joined([tuple(s) for s in r.spans])) for r in found)
    assert spans == [("1", "email:5:12"), ("1", "email:5:12"), ("3", ""), ("4", ""), ("5", "ip:2:10"), ("None", "phone:0:17")]
    assert pd_.find_personal_data(spark.createDataFrame([], "doc_id int, text string")).count() == 0
