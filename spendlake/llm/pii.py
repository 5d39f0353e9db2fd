"""Personal data in plain and in disguised form, with source offsets.

Identifiers are first searched in the text as it stands. Then transducers
rewrite disguises (look-alike letters, invisible characters, spelled digits,
"name (at) host dot com"), keep for every rewritten character the source span
it came from, and the same searches run over the rewritten text. What they
find there is mapped back to the source. Plain findings always stay; a
disguised one is added unless a plain finding of its kind covers it wholly: a
plain one may be only a fragment of the whole identifier.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is tried from its first digit only: what follows the run is the same for all of its digits.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "АВЕКМНОРСТУХаеорсухіјѕһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
        "ABEKMHOPCTYXaeopcyxijshdqwABEZHIKMNOPTYXoav",
        strict=True,
    )
)
INVISIBLE = "­​‌‍⁠﻿"
# Digits as words, 0 to 9, in English, German, French and Spanish.
SPELLED = {
    word: str(digit)
    for language in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(language.split())
} | {"oh": "0"}

_WORD = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
_NON_ASCII = re.compile(r"[^\x00-\x7fÀ-ÿ]")
_DIGITS = f"(?:{_WORD}|[0-9]++)"
_SPELLED_RUN = re.compile(rf"\b(?:plus[ -]+)?{_DIGITS}(?:[ ,-]+(?:dot[ ]+)?{_DIGITS})+\b")
# A spelled part of a run with the separators around it; those between plain digits stay.
_SPELLED_PART = re.compile(r"([ ,-]*)([^\W\d_]+)([ ,-]*)")
_BRACKETED = re.compile(r"[\[({<][ ]*(at|dot|@|\.)[ ]*[\])}>][ ]*", re.I)
_DOT = r"(?:[ ]+dot[ ]+|\.|[ ]*[\[({<][ ]*(?:dot|\.)[ ]*[\])}>][ ]*)"
_AT = r"(?:[ ]+at[ ]+|@|[ ]*[\[({<][ ]*(?:at|@)[ ]*[\])}>][ ]*)"
_LABEL = f"[a-z0-9{INVISIBLE}-]+"
_NAME = f"[a-z0-9_%+{INVISIBLE}-]+"
# Names joined by dots and, if an "at" follows, that and the domain; the next search begins at the "at".
_SPOKEN = re.compile(rf"(?<![a-z0-9_%+-]){_NAME}(?:{_DOT}{_NAME})*+(?:(?=({_AT})({_LABEL}(?:{_DOT}{_LABEL})++))|)")
_JOIN = re.compile(_DOT)
_ENDING = re.compile(f"[a-z0-9{INVISIBLE}]+")
_SPOKEN_JOIN = re.compile(r"[ ]+(at|dot)[ ]+")
_UNSEEN = dict.fromkeys(map(ord, INVISIBLE))
# "Look at the dot in the middle" names no host.
_PROSE = re.compile(r"(?:an?|the|this|that|each|every|any|one|my|your)[ ]+dot[ ]+(?:am|as|at|be|by|do|here|in|is|like|me|my|no|now|so|to)")


def find_emails(text: str) -> list[Span]:
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            after = domain.end()
            found.append((start, after))
        at = text.find("@", at + 1)
    return found


def find_addresses(text: str) -> list[Span]:
    small = lambda part: len(part := part.lstrip("0")) < 4 and int(part or 0) <= 255
    return [m.span() for m in ADDRESS.finditer(text) if all(map(small, m[0].split(".")))]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_cards(text: str) -> list[Span]:
    runs = ((m.span(), NOT_DIGITS.sub("", m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 14)
    return [span for span, digits in runs if 14 <= len(digits) <= 19 and passes_luhn(digits)]


def find_phones(text: str) -> list[Span]:
    return [m.span() for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]


FINDERS = dict(zip(KINDS, (find_emails, find_addresses, find_cards, find_phones), strict=True))


def _plain_letter(char: str) -> str:
    """The ASCII character that ``char`` looks like, or itself."""
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    folded = unicodedata.normalize("NFKC", char)
    if len(folded) == 1 and not folded.isascii() and folded.isdecimal():
        folded = str(unicodedata.decimal(folded))
    return folded if len(folded) == 1 and folded.isascii() and folded.isprintable() else char


def spoken_addresses(lowered: str) -> Iterator[tuple[int, int, str]]:
    """Rewrites of each "at" and "dot" without brackets in e-mail addresses.

    Both are also plain words: a domain that ends in a spoken dot, or follows a
    spoken "at", has to end in a top-level domain, and "at" alone, as in "find
    us at example.com", makes no address.
    """
    for m in _SPOKEN.finditer(lowered):
        if not m[1]:
            continue
        at_is_spoken = m[1].strip() == "at"
        for join in reversed([*_JOIN.finditer(m[2])]):
            ending = _ENDING.match(m[2], join.end())
            explicit = not at_is_spoken and join[0].strip() != "dot"
            if ending and (explicit or ending[0].translate(_UNSEEN) in TOP_LEVEL):
                domain = m[2][: ending.end()]
                dotted = any(j[0] != "." for part in (m[0], domain) for j in _JOIN.finditer(part))
                if not at_is_spoken or (dotted and not _PROSE.fullmatch(domain)):
                    for j in _SPOKEN_JOIN.finditer(lowered, m.start(), m.start(2) + len(domain)):
                        yield *j.span(), "@" if j[1] == "at" else "."
                break


def disguises(text: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with look-alikes replaced one for one, and the further
    rewrites as (start, end, replacement), in order and apart."""
    edits = []
    if not text.isascii() and (strange := set(_NON_ASCII.findall(text))):
        for char in strange:
            if (plain := _plain_letter(char)) != char:
                edits += [(m.start(), m.end(), plain) for m in re.finditer(re.escape(char), text)]
                text = text.replace(char, plain)
            elif char in INVISIBLE:
                edits += [(m.start(), m.end(), "") for m in re.finditer(char, text)]
    for m in _BRACKETED.finditer(text):
        start = m.start()
        while start and text[start - 1] == " ":
            start -= 1
        edits.append((start, m.end(), "@" if m[1].lower() in ("at", "@") else "."))
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lower-cased, which would move the offsets
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    if " dot " in lowered:
        edits += spoken_addresses(lowered)
    if any(map(SPELLED.__contains__, lowered.replace(",", " ").replace("-", " ").split())):
        for run in _SPELLED_RUN.finditer(lowered):
            for part in _SPELLED_PART.finditer(run[0]):
                new = {"plus": "+", "dot": "."}.get(part[2]) or SPELLED[part[2]]
                places = [run.start() + part.start(), *(run.start() + part.start(i) for i in (2, 3)), run.start() + part.end()]
                edits += [e for e in zip(places, places[1:], ("", new, ""), strict=False) if e[0] < e[1]]
    apart, after = [], 0
    for edit in sorted(edits):
        if edit[0] >= after:
            apart.append(edit)
            after = edit[1]
    return text, apart


def find_disguised(text: str) -> dict[str, list[Span]]:
    """Source spans of the identifiers that only show once disguises are undone."""
    text, edits = disguises(text)
    if not edits:
        return {}
    pieces, sources, after = [], [], 0  # a source is (start, end, whether rewritten)
    for start, end, new in edits:
        pieces += [text[after:start], new]
        sources += [(after, start, False), (start, end, True)]
        after = end
    pieces.append(text[after:])
    sources.append((after, len(text), False))
    begins = [0, *accumulate(map(len, pieces))]
    plain = "".join(pieces)

    def source(start: int, end: int) -> Span | None:
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        if first == last and not sources[first][2]:
            return None
        at, upto = sources[first], sources[last]
        return at[0] if at[2] else at[0] + start - begins[first], upto[1] if upto[2] else upto[0] + end - begins[last]

    return {kind: [s for span in find(plain) if (s := source(*span))] for kind, find in FINDERS.items()}


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by start, then kind, in code points."""
    spans = []
    disguised = find_disguised(text)
    for order, (kind, find) in enumerate(FINDERS.items()):
        plain = find(text)
        spans += [(start, order, end, False) for start, end in plain]
        for start, end in disguised.get(kind, ()):
            before = bisect_left(plain, (start + 1,))  # the last plain span that begins by the start reaches furthest
            if not before or plain[before - 1][1] < end:
                spans.append((start, order, end, True))
    return [(KINDS[order], start, end, hidden) for start, order, end, hidden in sorted(spans)]


SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: what its whole text holds, by start.

    Offsets are code points, ends exclusive. A null or empty text has no
    spans; repeated rows are answered one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in find_spans(t.as_py() or "")]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN))], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id bigint, spans {SPANS}")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets;
    of overlapping findings the first names the whole stretch."""
    pieces, after, spans = [], 0, find_spans(text)
    for i, (kind, start, end, _) in enumerate(spans):
        if start >= after:
            for _, later, stop, _ in spans[i + 1 :]:
                if later >= end:
                    break
                end = max(end, stop)
            pieces += [text[after:start], f"<{kind.upper()}>"]
            after = end
    return "".join([*pieces, text[after:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with masked texts and, if present, ``n_chars`` brought up to
    date. A null text stays null; all rows and columns are kept."""

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(masked, na_action="ignore")

    hidden = docs.withColumn("text", mask.asNondeterministic()("text"))
    return hidden.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else hidden
