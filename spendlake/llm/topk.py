"""Exact top-k search by inner product, one term at a time.

Vectors are rows of (term, weight) pairs. A block of candidates is turned into
postings, the rows and weights of each term. For a query the postings of its
terms are scaled and added into one dense score array, from which the k best
are selected; what the blocks select is merged per query. Queries and
candidates are dealt into blocks of bounded size and every pair of blocks meets
in one task, so neither side is ever held whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.sources.storage import staged


class Postings:
    """Rows and weights by term of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: pa.ListArray):
        order = np.argsort(ids, kind="stable")  # ties then fall to the smaller id
        self.ids = ids[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        row, term, weight = sparse(vectors)
        row = rank[row]
        by_term = np.lexsort((row, term))
        row, term, weight = row[by_term], term[by_term], weight[by_term]
        bounds = np.searchsorted(term, np.arange(int(term.max(initial=-1)) + 2))
        parts = [(row[a:b], weight[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        # A term that every row has needs no row numbers.
        self.terms = [(slice(None) if len(r) == len(ids) else r, w) for r, w in parts]

    def best(self, query_id: int, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms, weights, strict=True):
            if term < len(self.terms):
                rows, posted = self.terms[term]
                scores[rows] += weight * posted
        others = np.nonzero(self.ids != query_id)[0]
        scores = scores[others]
        if len(scores) > k:
            least = np.partition(scores, -k)[-k]
            above = np.nonzero(scores > least)[0]
            chosen = np.concatenate([above, np.nonzero(scores == least)[0][: k - len(above)]])
        else:
            chosen = np.arange(len(scores))
        return self.ids[others[chosen]], scores[chosen]


def sparse(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of every component that isn't zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    weight = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    term = np.arange(len(weight)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = weight != 0
    return row[kept], term[kept], weight[kept]


def quantised(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null if the vector is null or
    has a component that is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("bigint"))
    return F.when(~F.coalesce(unfit, F.lit(True)), whole)


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int = 5, query_block: int = 2048, candidate_block: int = 8192
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner
    products (all, if fewer), ties to the smaller vec_id.

    Both tables hold ``vec_id`` and an integer ``vector``; rows in which either
    is null take no part. A query isn't matched with rows of its own vec_id; of
    queries that share a vec_id the one with the smallest vector counts.
    Vectors may differ in length: missing components are zero. Products and
    their sums must fit 64 bits.
    """
    known = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    # Both sides are written first: read again after a lost executor, a row keeps its position and so its block.
    asked = staged(queries.where(known).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    rows = staged(candidates.where(known).select("vec_id", "vector"), "candidates")
    q_blocks = max(1, math.ceil(asked.count() / query_block))
    c_blocks = max(1, math.ceil(rows.count() / candidate_block))
    # Rows are dealt by their position, which spreads repeated ids and vectors too.
    block = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("q", block(q_blocks)).withColumn("c", each(c_blocks))
    right = rows.withColumn("c", block(c_blocks)).withColumn("q", each(q_blocks))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(rows):
            postings = Postings(rows["vec_id"].to_numpy(), rows["vector"].combine_chunks())
            ids = asked["vec_id"].to_numpy()
            row, term, weight = sparse(asked["vector"].combine_chunks())
            bounds = np.searchsorted(row, np.arange(len(ids) + 1))
            for query_id, a, b in zip(ids, bounds, bounds[1:], strict=False):
                matches, scores = postings.best(query_id, term[a:b], weight[a:b], k)
                found.append((np.full(len(matches), query_id), matches, scores))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
    best = best.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
