"""Byte-pair encoding as a stream, and decoding back to text.

A tokenizer applies its merges to a whole word at once, but what stands far
ahead can't change the tokens at the front: a merge is only ever undone by an
earlier one that overlaps it on the right, which in turn depends on a still
earlier one. The longest such chain in the merge list is the lookahead that is
enough. Tokens that end so far before the end of what has been read are stable
and leave at once, so a word of any length needs the same memory.

Decoding is a state machine as well: a character whose bytes lie in several
tokens stays pending until the last of them has come.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a word that are merged at a time, and characters of a text that are parted at a time.
WINDOW, STRETCH = 256, 1 << 16
NUMBER = (1 << 32) - 1
#: The parts of a lower-case text that are encoded each by itself.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Below this character all Unicode versions agree on letters, numbers and lower case.
SETTLED = "԰"
#: Python parts words here too, the vocabulary's pattern doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def sufficient_lookahead(merges: Iterable[tuple[str, str]], end: str = "") -> int:
    """Bytes after a place that settle whether a token ends there.

    ``merges`` are in their order of priority; ``end`` marks the end of a word
    and has no bytes of its own. For every token the bytes behind it are
    tracked that can still keep it from forming (``forming``) or merge it with
    what follows (``joining``); only earlier merges can interfere with a later
    one, so one pass over the list is enough.
    """
    forming: dict[str, int] = {}
    joining: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        size = len(right.removesuffix(end)) if end else len(right)
        ahead = size + max(forming.get(right, 0), joining.get(right, 0))
        ahead = max(ahead, forming.get(left, 0), joining.get(left, 0))
        joining[left] = ahead
        forming[left + right] = max(0, ahead - size)
        longest = max(longest, ahead)
    return longest + 1  # whether a byte is the last of its word shows one byte later


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class Encoder:
    """Encodes by a byte-level BPE vocabulary with word ends (tokenizer JSON)."""

    def __init__(self, vocabulary: str, remembered: int = 1 << 17):
        settings = json.loads(vocabulary)
        model = settings["model"]
        ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        as_char = byte_characters()
        self.inner = [ids[as_char[b]] for b in range(256)]
        self.last = [ids[as_char[b] + self.end] for b in range(256)]
        # A merge's rank above the number of the token it makes.
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.never = len(merges) << 32
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.sizes = {number: len(token.removesuffix(self.end)) for token, number in ids.items()}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.parts = regex.compile(PARTS)
        # Characters that Unicode versions differ on are lowered and parted by the library that defines the vocabulary.
        exact = tokenizers.Tokenizer.from_str(vocabulary)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.lower, self.split = exact.normalizer, tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", invert=True)
        self.word = lru_cache(maxsize=remembered)(self._word)
        self.run = lru_cache(maxsize=remembered)(self._run)

    def merged(self, tokens: list[int]) -> list[int]:
        """The tokens after all merges, the earliest in the list first and from the left."""
        ranked, never = self.merges.get, self.never
        found = [*map(ranked, zip(tokens, tokens[1:], strict=False), repeat(never))]
        while found and (best := min(found)) != never:
            at = found.index(best)
            tokens[at : at + 2] = [new := best & NUMBER]
            del found[at]
            if at:
                found[at - 1] = ranked((tokens[at - 1], new), never)
            if at < len(found):
                found[at] = ranked((new, tokens[at + 1]), never)
        return tokens

    def stream(self, data: bytes) -> Iterator[int]:
        """Token ids of a word, each as soon as no later byte can change it."""
        start = 0
        while start < len(data):
            seen = data[start : start + WINDOW + self.lookahead]
            tokens = [*map(self.inner.__getitem__, seen)]
            if start + len(seen) == len(data):
                tokens[-1] = self.last[seen[-1]]
                yield from self.merged(tokens)
                return
            stable = start + len(seen) - self.lookahead
            for token in self.merged(tokens):
                if start + self.sizes[token] > stable:
                    break
                yield token
                start += self.sizes[token]

    def _word(self, word: str) -> bytes:
        return np.array([*self.stream(word.encode())], "<u4").tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of a text without white space (or of any text, but slower)."""
        if max(run) < SETTLED:
            lower = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
            words = [lower] if lower.isalpha() else self.parts.findall(lower)
        else:
            words = [word for word, _ in self.split.pre_tokenize_str(self.lower.normalize_str(run))]
        return b"".join([self.word(w) if len(w) < WINDOW else self._word(w) for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit numbers."""
        found, after = [], 0
        for mark in self.marks.finditer(text):
            found += [*self._stretches(text[after : mark.start()]), np.uint32(self.special[mark[0]]).tobytes()]
            after = mark.end()
        return b"".join([*found, *self._stretches(text[after:] if after else text)])

    def _stretches(self, text: str) -> Iterator[bytes]:
        if SEPARATORS.search(text):
            yield self._run(text)
            return
        start = 0
        while start < len(text):
            space = re.compile(r"\s").search(text, start + STRETCH)
            end = space.start() if space else len(text)
            for run in text[start:end].split():
                yield self.run(run) if len(run) < WINDOW else self._run(run)
            start = end


class Decoder:
    """Decodes token ids. A word's end becomes a space; with ``joined`` the
    tokens are spelled as in the vocabulary, with spaces between them. Unknown
    ids have no text, bytes that form no character become U+FFFD."""

    def __init__(self, vocabulary: str, joined: bool = False):
        settings = json.loads(vocabulary)
        end = settings["model"]["end_of_word_suffix"] or ""
        byte = {char: bytes([b]) for b, char in byte_characters().items()}
        spelled = lambda token: b"".join(byte[c] for c in token.removesuffix(end)) + b" " * (end != "" and token.endswith(end))
        self.between = b" " if joined else b""
        self.table = {number: (str.encode if joined else spelled)(token) for token, number in settings["model"]["vocab"].items()}
        self.table |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids, read in stretches."""
        table, between = self.table, self.between
        machine, text = codecs.getincrementaldecoder("utf-8")("replace"), []
        numbers = np.frombuffer(ids, "<u4")
        for start in range(0, len(numbers), STRETCH):
            spelled = [table[n] for n in numbers[start : start + STRETCH].tolist() if n in table]
            if spelled:
                text.append(machine.decode((between if text else b"") + between.join(spelled)))
        return "".join([*text, machine.decode(b"", True)])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(maxsize=2)
def decoder(vocabulary: str, joined: bool) -> Decoder:
    return Decoder(vocabulary, joined)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row: the token ids of its whole text, as
    little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer JSON whose words end in a mark. A
    null text is an empty one and has no ids; repeated rows are encoded each.
    """
    vocabulary = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            ids = [encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str, joined: bool = False) -> DataFrame:
    """``doc_id, ids, text`` of encoded rows (``doc_id, ids``); null ids have a
    null text. ``joined`` spells the tokens as the vocabulary does."""
    vocabulary = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(vocabulary, joined).decode
        for batch in batches:
            texts = [decode(x.as_py()) if x.is_valid else None for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
