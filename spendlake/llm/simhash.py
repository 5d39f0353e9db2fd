"""Near-copies by SimHash: fingerprints, links within a Hamming distance, groups.

A document's fingerprint is a 64-bit majority vote over the hashes of its word
shingles. Fingerprints that differ in few bits are found with vantage-point
trees: a vantage fingerprint splits the space into an inner ball and the rest,
and since a distance to the vantage point can't differ by more than the
distance between two fingerprints (the triangle bound), only those in a narrow
band at the ball's edge must be looked up on both sides.

The upper tree is fitted on a bounded sample and deals every distinct
fingerprint to the shards it must meet. Where the sample is too small to fit
further levels, vantage points drawn from the shard's number go on splitting,
so shards don't grow with the input. Each shard is linked exactly, in one task,
and reports a spanning star per local group instead of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.components import connected_components
from spendlake.operators.skew import lookup
from spendlake.sources.storage import staged

HASH_SEED = 42
#: Shingles whose bits are counted at a time, to bound memory on long texts.
VOTES = 1 << 16
#: Part of all fingerprints within each distance of a random one.
WITHIN = np.cumsum([math.comb(64, distance) / 2**64 for distance in range(65)])


def text_fingerprint(data: bytes, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 for a text with no words.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = data.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    total = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, total, VOTES):
        n = min(VOTES, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED, n)), np.uint64, n)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every whole text; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def split(points: np.ndarray, bits: int, tries: int = 12) -> tuple[int, int] | None:
    """The vantage point and radius that leave the least pairs to compare, or
    None if no ball saves a quarter of them. Points within ``radius`` go
    inside; those beyond ``radius - bits`` go outside."""
    best, cost = None, 0.75
    for vantage in points[:: max(1, len(points) // tries)][:tries]:
        up_to = np.cumsum(np.bincount(_distance(points, vantage), minlength=65)) / len(points)
        for radius in range(bits, 64):
            work = up_to[radius] ** 2 + (1 - up_to[radius - bits]) ** 2
            if work < cost:
                best, cost = (int(vantage), radius), work
    return best


def grow(sample: np.ndarray, total: int, shard: int, bits: int) -> tuple | float:
    """Upper tree over ``total`` fingerprints, as (vantage, radius, inner,
    outer), until a shard would hold about ``shard`` of them. A leaf tells how
    many times that size it is expected to have."""
    if total <= shard or len(sample) < 64:
        return total / shard
    if (at := split(sample, bits)) is None:
        return 1.0
    far = _distance(sample, np.uint64(at[0]))
    sides = sample[far <= at[1]], sample[far > at[1] - bits]
    return *at, *(grow(side, total * len(side) // len(sample), shard, bits) for side in sides)


def route(tree: tuple | float, points: np.ndarray, bits: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard id, points) for every shard the points must meet in."""
    if not len(points):
        return
    if isinstance(tree, float):
        if tree <= 1:
            yield shard, points
            return
        vantage, radius = xxhash.xxh64_intdigest(shard.to_bytes(8, "big"), HASH_SEED), 32 + bits // 2
        tree = vantage, radius, float(tree * WITHIN[radius]), float(tree * (1 - WITHIN[radius - bits]))
    vantage, radius, inner, outer = tree
    far = _distance(points, np.uint64(vantage))
    yield from route(inner, points[far <= radius], bits, 2 * shard)
    yield from route(outer, points[far > radius - bits], bits, 2 * shard + 1)


def link(points: np.ndarray, bits: int, at_once: int = 8192) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """(members, root) stars that connect exactly the distinct points that
    chains of links connect. Large sets are split by further vantage points;
    a set that no ball can split is searched from each point in turn, over the
    points that no search has reached yet."""
    if len(points) > at_once and (at := split(points[:: len(points) // 2048], bits)) is not None:
        far = _distance(points, np.uint64(at[0]))
        for side in (points[far <= at[1]], points[far > at[1] - bits]):
            if len(side) == len(points):
                break
            yield from link(side, bits, at_once)
        else:
            return
    left = points
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = _distance(left, reached.pop()) <= bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield found, root


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, shard: int = 8192, sample: int = 16384) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect every two of
    them within ``max_bits``, directly or over other fingerprints. ``sample``
    bounds what the upper tree is fitted on; all fingerprints are linked."""
    total = distinct.count()
    drawn = distinct.orderBy(F.xxhash64("fingerprint")).limit(sample).toPandas()["fingerprint"].to_numpy("int64")
    tree = grow(drawn.view(np.uint64), total, shard, max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, own in route(tree, points, max_bits):
                columns = [pa.array(np.full(len(own), number)), pa.array(own.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "fingerprint"])

    def join(table: pa.Table) -> pa.Table:
        points = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for members, root in link(points, max_bits):
            a.append(members.view(np.int64))
            b.append(np.full(len(members), root).view(np.int64))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard bigint, fingerprint bigint")
    return dealt.groupBy("shard").applyInArrow(join, "a bigint, b bigint")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer, and ``component_id`` is the smallest doc_id that chains of links
    reach, the document's own included. Exact copies share a fingerprint and
    are compared once. Rows without a doc_id take part in the links but give
    no id: a group of only such rows has a null ``component_id``.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    size = F.count(F.lit(1)).alias("n")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), size), "distinct_fingerprints")
    groups = staged(connected_components(fingerprint_links(distinct, max_bits)), "fingerprint_groups")
    members = distinct.drop("n").join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("lowest"), size)
    linked = lookup(groups, smallest, "component", groups.count()).select(F.col("node").alias("fingerprint"), "lowest")
    ids = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("lowest", "first_id").alias("component_id")
    )
    found = lookup(prints, staged(ids, "fingerprint_ids"), "fingerprint", prints.count())
    return found.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near copies: the one with the smallest
    doc_id. Rows that repeat that doc_id are dropped too; rows without a
    doc_id can't be told apart and are kept."""
    groups = near_copies(docs, shingle=shingle, max_bits=max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where(F.col("doc_id").isNull()))
