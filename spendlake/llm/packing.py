"""Packing documents into token sequences of a fixed capacity.

Harmonic packing: a piece of length n belongs to class k = capacity // n, and
exactly k pieces of that class fill a sequence. Since documents may be cut, a
piece that would leave a gap in its slot is cut at the next class's slot
length and the rest is classed again. Each worker fills its own sequences and
holds at most k - 1 open pieces per class. At its end it lays those end to end
and cuts them at the capacity; the very last tokens go into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TEXT = 1
#: The split pattern of the byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster encoder's stack doesn't hold a run of white space much longer than this.
LONG_GAP = 100_000
GAP = re.compile(rf"(?<!\s)\s{{{LONG_GAP}}}")

Piece = tuple[int | None, int, np.ndarray, int]  # doc_id, start, ids, tokens of the whole document


@lru_cache(maxsize=2)
def encoders(vocabulary: str) -> tuple[tiktoken.Encoding, tokenizers.Tokenizer]:
    """Two encoders of one byte-level BPE vocabulary (tokenizer JSON) that give
    the same ids; the first is about five times as fast on prose."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_char = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    exact = tokenizers.Tokenizer.from_str(vocabulary)
    exact.encode_special_tokens = True
    special = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}
    ranks = {
        bytes(as_char[c] for c in token): number
        for token, number in exact.get_vocab(with_added_tokens=False).items()
        if token not in special
    }
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), exact


def encode(text: str, vocabulary: str) -> np.ndarray:
    """Token ids of a whole text, then the end-of-text id."""
    fast, exact = encoders(vocabulary)
    if len(text) > LONG_GAP and GAP.search(text):
        ids = exact.encode(text, add_special_tokens=False).ids
    else:
        ids = fast.encode_ordinary(text)
    ids.append(END_OF_TEXT)
    return np.array(ids, "<u4")


def cut(length: int, capacity: int, gap: float) -> Iterator[tuple[int, int]]:
    """(class, length) of the pieces of a document: whole sequences first, then
    pieces that leave at most the share ``gap`` of their slot empty."""
    while length:
        k = max(1, capacity // length)
        slot = capacity // k
        if length > slot:
            piece = slot
        elif length >= (1 - gap) * slot:
            piece = length
        else:
            k = capacity // length + 1
            piece = capacity // k
        yield k, piece
        length -= piece


class Packer:
    """Fills one worker's sequences; yields them as lists of pieces."""

    def __init__(self, capacity: int, gap: float):
        self.capacity, self.gap = capacity, gap
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        start = 0
        for k, length in cut(len(ids), self.capacity, self.gap):
            own = self.open[k]
            own.append((doc_id, start, ids[start : start + length], len(ids)))
            start += length
            if len(own) == k:
                yield self.open.pop(k)

    def close(self) -> Iterator[list[Piece]]:
        rest = [piece for k in sorted(self.open) for piece in self.open[k]]
        left = sum(len(ids) for _, _, ids, _ in rest)
        room = size = 0
        sequence: list[Piece] = []
        for doc_id, start, ids, tokens in rest:
            while len(ids):
                if not room:
                    room = size = min(self.capacity, 1 << (left.bit_length() - 1))
                part, ids = ids[:room], ids[room:]
                sequence.append((doc_id, start, part, tokens))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield sequence
                    sequence = []


PACKED = "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, gap: float = 0.02) -> DataFrame:
    """Pieces of token sequences that hold every token of ``docs`` once.

    ``tokenizer`` is the path of a byte-level BPE tokenizer JSON, read by the
    session's own process and sent to the tasks. Returns a row per piece:
    ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in the
    document, ``length``, ``doc_tokens`` and ``ids``, the token ids as
    little-endian unsigned 32-bit numbers. A null text is an empty one and
    still has its end-of-text token; repeated rows are packed once each.
    ``gap`` is the share of a slot that may stay empty before a piece is cut.
    """
    vocabulary = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, gap)
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        held = 0

        def laid(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number, rows, held
            for sequence in sequences:
                offset = 0
                for doc_id, start, ids, tokens in sequence:
                    rows.append((number, offset, doc_id, start, len(ids), tokens, ids.tobytes()))
                    offset += len(ids)
                number, held = number + 1, held + offset
                if held > 1 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                yield from laid(packer.add(doc_id.as_py(), encode(text.as_py() or "", vocabulary)))
        yield from laid(packer.close())
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [field.split()[0] for field in PACKED.split(", ")]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PACKED)
