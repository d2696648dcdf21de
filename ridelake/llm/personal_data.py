"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. What they miss, such as
``ann (at) mail (dot) com``, ``(619) 555-0053`` or ``10[.]0[.]7[.]9``, a
semi-Markov conditional random field finds: it scores whole candidate segments
by features that single words don't have (how many digits, in which groups,
whether a checksum holds), and dynamic programming over segments of at most
``MAX_PARTS`` parts chooses boundaries and kinds together. Pattern spans stay as
they are; the field works on the text between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridelake.llm.common import text_or_empty

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that card numbers have."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """The leftmost matches of local part, @ and a domain with a dot. Looks back
    from each @, so a long word without one isn't read again and again."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (found := _DOMAIN.match(text, at)):
            yield "email", start, found.end()
            free = found.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then by kind; end exclusive."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text)
                  if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# --- the semi-Markov field ---

MAX_PARTS = 18
# No number of the four kinds is written with more.
MAX_GROUPS, MAX_DIGITS = 7, 20
# Where candidates can lie: seven digits or more with little between them, or an
# address written with "at" and "dot" in brackets or as words.
_NUMBER = re.compile(r"[+(]?[0-9](?:[^\w\n]{0,3}[0-9]){6,}+")
_AT, _DOT = r"(?: ?[(\[{<] ?at ?[)\]}>] ?| at | ?@ ?)", r"(?: ?[(\[{<] ?dot ?[)\]}>] ?| dot |\.)"
_ADDRESS = re.compile(rf"(?<![\w.%+-])[\w%+-]++(?:\.[\w%+-]++)*+{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.I)
_PART = re.compile(r"\w+|[^\w\s]")
_CUES = {"phone": "tel phone call fax mobile ring cell".split(), "card": "card visa credit debit pay".split(),
         "ip": "ip host server address client".split(), "email": "mail email contact write".split()}


def _features(text: str, start: int, end: int) -> list[str]:
    """Names of the features that the whole segment has."""
    piece = text[start:end]
    if re.search("[^\\W\\d]", piece):
        tail = re.split(r"\W+", piece.strip())[-1]
        return ["letters", "letters:at" if _ADDRESS.fullmatch(piece) else "letters:none",
                f"letters:tail{min(len(tail), 7)}", f"letters:open{_open(text, start, end)}"]
    groups, gaps = re.findall("[0-9]+", piece), set(re.findall(r"[^0-9]+", piece.strip("+(")))
    digits = "".join(groups)
    shape = "-".join(str(len(g)) for g in groups)
    before = re.findall(r"[^\W\d]+", text[max(0, start - 24):start].lower())
    names = ["number", f"digits{min(len(digits), 20)}", f"groups{min(len(groups), 7)}", f"gaps{min(len(gaps), 3)}",
             f"open{_open(text, start, end)}", f"first{piece[0] if piece[0] in '+(' else 'digit'}",
             *(f"gap{g.strip()[:1] or 'space'}" for g in sorted(gaps)[:3])]
    if len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups):
        names.append("bytes" if len({g.strip() for g in gaps}) == 1 and "." in piece else "small groups")
    if 12 <= len(digits) <= 19:
        names.append("checksum" if luhn(digits) else "no checksum")
    if shape.endswith("3-4") or shape in ("3-3-2-2", "2-2-2-2-2"):
        names.append("phone groups")
    if re.match(r"(?:19|20)\d\d\D[01]?\d\D[0-3]?\d(?!\d)|[0-3]?\d\D[0-3]?\d\D(?:19|20)\d\d(?!\d)", piece):
        names.append("date")
    names += [f"cue {kind}" for kind, words in _CUES.items() if set(words) & set(before[-2:])]
    return names


def _open(text: str, start: int, end: int) -> int:
    """Sides on which the segment breaks off within a longer number or address. A
    comma and a space part entries of a list."""
    return (bool(re.search(r"[\w+@][ .,:/()\[\]-]{0,2}(?<!, )$", text[max(0, start - 4):start])
                 and re.search(r"[0-9+@][ .,:/()\[\]-]{0,2}(?<!, )$", text[max(0, start - 4):start]))
            + bool(re.match(r"(?!, )[ .,:/()\[\]-]{0,2}[0-9@]", text[end:end + 4])))


def _segments(text: str, parts: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
    """Candidates as (first part, number of parts, features)."""
    found = []
    for i, (start, _) in enumerate(parts):
        if text[start] not in "+(" and not text[start].isalnum():
            continue
        for n in range(1, min(MAX_PARTS, len(parts) - i) + 1):
            end = parts[i + n - 1][1]
            piece = text[start:end]
            if not piece[-1].isalnum():
                continue
            if re.search("[^\\W\\d]", piece):
                fits = _ADDRESS.fullmatch(piece)
            else:
                groups = re.findall("[0-9]+", piece)
                digits = sum(map(len, groups))
                if len(groups) > MAX_GROUPS or digits > MAX_DIGITS:
                    break  # longer segments from here have even more
                fits = digits >= 7 or piece.count(".") == 3
            if fits:
                found.append((i, n, _features(text, start, end)))
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SegmentField:
    """Weights of a semi-Markov field over the kinds and "none" (label 0).

    A labelling's score is the sum of its segments' scores and of the scores
    ``follow`` of each label after the last one. Parts outside entities are
    segments of one part with score zero.
    """

    def __init__(self, names: list[str]):
        self.column = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros((len(names), len(KINDS)))
        self.follow = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, features: list[str]) -> np.ndarray:
        return self.weights[[self.column[f] for f in features if f in self.column]].sum(axis=0)

    def fit(self, examples: list[tuple[str, Span | None]], steps: int = 80, rate: float = 0.4,
            shrink: float = 0.002) -> None:
        """Raise the likelihood of the examples' labellings by AdaGrad. An example
        is a text and its only entity, or None."""
        rows, lengths, golds = [], [], []
        for n, (text, span) in enumerate(examples):
            parts = [m.span() for m in _PART.finditer(text)]
            lengths.append(len(parts))
            for i, count, features in _segments(text, parts):
                gold = span is not None and (parts[i][0], parts[i + count - 1][1]) == span[1:]
                rows.append((n, i, count, features))
                golds.append(KINDS.index(span[0]) + 1 if gold else 0)
        own = np.zeros((len(rows), len(self.column)))
        for r, (*_, features) in enumerate(rows):
            own[r, [self.column[f] for f in features if f in self.column]] = 1
        at = np.array([r[:3] for r in rows])
        gold = np.eye(len(KINDS) + 1)[golds][:, 1:]
        size, most, labels = len(examples), max(lengths), len(KINDS) + 1
        gold_follow = np.zeros_like(self.follow)
        entered = gold.sum(axis=0)
        gold_follow[0, 1:] = entered
        ends = at[:, 1] + at[:, 2]
        gold_follow[1:, 0] = gold[ends < most].sum(axis=0)
        seen = [np.full_like(x, 1e-8) for x in (self.weights, self.follow)]
        for _ in range(steps):
            segment = np.full((most, MAX_PARTS + 1, size, labels - 1), -1e9)
            segment[at[:, 1], at[:, 2], at[:, 0]] = own @ self.weights
            ahead, after = np.full((2, most + 1, size, labels), -1e9)  # sums up to, and from, each part
            ahead[0, :, 0], after[most] = 0, 0
            into = np.empty((most, size, labels))  # sums up to each part, with the label that follows
            for t in range(most + 1):
                if t:
                    ahead[t, :, 0] = into[t - 1, :, 0]
                    n = np.arange(1, min(MAX_PARTS, t) + 1)
                    ahead[t, :, 1:] = _log_sum(into[t - n][:, :, 1:] + segment[t - n, n], 0)
                if t < most:
                    into[t] = _log_sum(ahead[t][:, :, None] + self.follow, 1)
            expected = np.zeros_like(self.follow)
            total = _log_sum(ahead[most], 1)
            for t in range(most - 1, -1, -1):
                n = np.arange(1, min(MAX_PARTS, most - t) + 1)
                start = np.concatenate((after[t + 1][:, :1],
                                        _log_sum(segment[t, n] + after[t + n][:, :, 1:], 0)), axis=1)
                after[t] = _log_sum(self.follow + start[:, None, :], 2)
                expected += np.exp(ahead[t][:, :, None] + self.follow + start[:, None, :]
                                   - total[:, None, None]).sum(axis=0)
            chance = np.exp(into[at[:, 1], at[:, 0], 1:] + segment[at[:, 1], at[:, 2], at[:, 0]]
                            + after[ends, at[:, 0], 1:] - total[at[:, 0], None])
            gain = (own.T @ (gold - chance) / size, (gold_follow - expected) / size)
            gain[1][0, 0] = 0  # the score of staying outside is the fixed point
            for values, change, squares in zip((self.weights, self.follow), gain, seen):
                change -= shrink * values
                squares += change**2
                values += rate * change / np.sqrt(squares)
            self.follow[0, 0] = 0

    def decode(self, text: str, parts: list[tuple[int, int]]) -> list[Span]:
        """The best labelling's entities."""
        ending: dict[int, list] = {}
        for i, n, features in _segments(text, parts):
            ending.setdefault(i + n, []).append((i, self.scores(features)))
        best = np.full((len(parts) + 1, len(KINDS) + 1), -np.inf)
        best[0, 0], back = 0, {}
        for t in range(1, len(parts) + 1):
            before = best[t - 1] + self.follow[:, 0]
            best[t, 0], back[t, 0] = before.max(), (t - 1, int(before.argmax()))
            for i, scores in ending.get(t, []):
                into = best[i][:, None] + self.follow[:, 1:] + scores
                for k, value in enumerate(into.max(axis=0), 1):
                    if value > best[t, k]:
                        best[t, k], back[t, k] = value, (i, int(into[:, k - 1].argmax()))
        spans, t, label = [], len(parts), int(best[-1].argmax())
        while t:
            i, previous = back[t, label]
            if label:
                spans.append((KINDS[label - 1], parts[i][0], parts[t - 1][1]))
            t, label = i, previous
        return spans


def _examples(count: int, seed: int) -> list[tuple[str, Span | None]]:
    """Made-up sentences with one number or address, in the ways people write
    them: personal data in unusual forms, and dates, amounts and other numbers
    that are none."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    number = lambda n, first="123456789": pick(*first) + "".join(map(str, rng.integers(0, 10, n - 1)))
    word = lambda: "".join(pick(*"abcdefghiklmnoprstuvw") for _ in range(rng.integers(2, 9)))

    def card() -> str:
        digits = number(15, "3456")
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return pick(".", "/", "  ", " - ", "").join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"1-{a}-{b}-{c}",
                    f"+1/{a}/{b}/{c}", f"00{number(2)} {a} {b}{c}", f"0{number(3)} {number(3)} {c}", f"({a}){b}-{c}")

    def ip() -> str:
        return pick("[.]", " . ", "(.)", "[dot]".replace("dot", "."), " .").join(
            str(rng.integers(1, 256)) for _ in range(4))

    def email() -> str:
        at, dot = pick((" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), (" [at] ", "."), (" @ ", "."),
                       ("(at)", "."), (" {at} ", " {dot} "))
        return pick(word(), f"{word()}.{number(2)}") + at + word() + dot + pick("com", "org", "net", f"example{dot}com")

    def other() -> str:
        year, month, day = rng.integers(1950, 2030), rng.integers(1, 13), rng.integers(1, 29)
        return pick(f"{year}-{month:02}-{day:02}", f"{day}/{month}/{year}", f"{year}-{month:02}-{day:02} 12:{day:02}:30",
                    f"{number(1)},{number(3)},{number(3)}", f"{number(3)},{number(3)}.{number(2)}", number(8),
                    number(9), number(11), number(13), number(16), number(22), f"{year}-{year + 3}, {year + 9}",
                    " ".join(number(rng.integers(1, 4)) for _ in range(6)), f"{number(4)} {number(4)}",
                    ", ".join(number(2) for _ in range(5)), f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
                    f"{number(2)}:{number(2)}:{number(2)}.{number(3)}", f"{number(1)}.{number(4)}.{number(5)}")

    made = []
    for _ in range(count):
        kind = pick("email", "ip", "card", "phone", "phone", "other", "other", "other")
        entity = {"email": email, "ip": ip, "card": card, "phone": phone, "other": other}[kind]()
        cue = pick(*_CUES[kind]) + pick(" ", ": ") if kind in _CUES and rng.random() < 0.3 else ""
        before = f"{word()} {word()} {cue}"
        span = None if kind == "other" else (kind, len(before), len(before) + len(entity))
        made.append((before + entity + pick(" ", ", ", ". ", "\n") + word(), span))
    return made


@cache
def trained_field(examples: int = 500, seed: int = 5) -> SegmentField:
    """The field, fitted in a few seconds to made-up sentences."""
    made = _examples(examples, seed)
    names = {f for text, _ in made for *_, features in _segments(text, [m.span() for m in _PART.finditer(text)])
             for f in features}
    field = SegmentField(sorted(names))
    field.fit(made)
    return field


def _between(text: str, known: list[Span]) -> str:
    """The text with line feeds for the ``known`` spans, which no candidate crosses,
    and letters for digits that belong to a word, such as 9am."""
    pieces, at = [], 0
    for start, end in sorted((start, end) for _, start, end in known):
        if end > at:
            pieces += text[at:start], "\n" * (end - max(at, start))
            at = end
    text = "".join(pieces) + text[at:]
    in_word = lambda start, end: text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    return re.sub("[0-9]+", lambda m: "x" * len(m[0]) if in_word(*m.span()) else m[0], text)


def added_spans(text: str, known: list[Span], field: SegmentField) -> list[Span]:
    """Entities that the field finds outside ``known`` spans."""
    text = _between(text, known)
    places = [m.span() for m in _NUMBER.finditer(text)] if _DIGIT.search(text) else []
    if "@" in text or " at " in text and " dot " in text or re.search(r"[(\[{<] ?at ?[)\]}>]", text, re.I):
        places += [m.span() for m in _ADDRESS.finditer(text)]
    stretches: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if stretches and start < stretches[-1][1]:
            start, end = stretches[-1][0], max(end, stretches.pop()[1])
        stretches.append((start, end))
    return [span for start, end in stretches
            for span in field.decode(text, [m.span() for m in _PART.finditer(text, start, end)])]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``pattern_spans`` and ``spans``, arrays of (kind, start, end).

    Positions count code points from 0, ends are exclusive. ``spans`` holds the
    pattern spans and what the field adds; both are ordered by start, then kind.
    A NULL or empty text has none; repeated rows stay repeated, further columns
    are ignored.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("pattern_spans", T._parse_datatype_string(span)),
                           T.StructField("spans", T._parse_datatype_string(span))])
    field = trained_field()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda found: [dict(zip(("kind", "start", "end"), s)) for s in found]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns, all_ = [], []
            for value in batch.column(1):
                text = value.as_py()
                known = pattern_spans(text)
                patterns.append(named(known))
                all_.append(named(in_order(known + added_spans(text, known, field))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(patterns, spans), pa.array(all_, spans)],
                                             names=["doc_id", "pattern_spans", "spans"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(find, schema)
