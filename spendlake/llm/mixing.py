"""Mixing sources to target weights by repeating documents.

Each source gets a mean repetition rate, its target share of the mix divided
by its present share. Every document then draws its own number of copies from
a Poisson distribution with that mean: a hash of the document is the uniform
variable at which the distribution is inverted, so a rerun draws the same mix
and no task needs to know what others drew.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.sources.storage import staged

#: Up to so many sources (a few MB) their rates are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


@lru_cache(maxsize=4096)
def _cumulative(mean: float) -> tuple[int, np.ndarray]:
    """Lowest count and cumulative probabilities of the counts that a Poisson
    variable takes but for less than one chance in 2**60."""
    reach = 12 * math.sqrt(mean) + 40
    low = max(0, int(mean - reach))
    counts = range(low, int(mean + reach) + 1)
    chances = np.exp([k * math.log(mean) - mean - math.lgamma(k + 1) for k in counts])
    return low, np.cumsum(chances)


def poisson_count(uniform: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Smallest count whose cumulative Poisson probability exceeds ``uniform``
    (in [0, 1)); 0 where the mean is 0 or missing."""
    counts = np.zeros(len(uniform), np.int64)
    for rate in np.unique(mean[mean > 0]):
        at = mean == rate
        low, upto = _cumulative(float(rate))
        counts[at] = low + np.minimum(np.searchsorted(upto, uniform[at], side="right"), len(upto) - 1)
    return counts


def uniform_hash(*values: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends on the values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.7) -> DataFrame:
    """``source, rate``: mean copies of a document of each source.

    Shares are measured in characters over all documents. ``weights`` holds
    ``source, weight`` (any scale; a source that it lacks gets weight 0, as
    does a null or negative weight). Without it, a source's target weight is
    its size to the power ``smoothing``, which thins large sources and repeats
    small ones. The mix is as large as the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.char_length("text")).cast("double").alias("size"))
    sizes = staged(sizes.where("size > 0"), "source_sizes")
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        named = weights.groupBy(F.col("source").alias("named")).agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
        wanted = sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").na.fill(0.0, ["weight"])
    ratio = wanted.select(F.try_divide(F.sum("size"), F.sum("weight"))).scalar()
    return wanted.select("source", F.coalesce(F.col("weight") * ratio / F.col("size"), F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.7, seed: int = 1
) -> DataFrame:
    """The documents, each as often as its draw says, in a random global order.

    Returns the columns of ``docs`` and ``copy`` (from 1; it replaces a column
    of that name). Draws depend on doc_id and text, so equal rows get equal
    counts. Documents of sources without text (null or empty only) have rate 0
    and no copies; a null source is a source of its own. See
    ``repetition_rates`` for ``weights``.
    """

    def drawn(uniform: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(poisson_count(uniform.to_numpy(float), mean.fillna(0).to_numpy(float)))

    # Evaluated once: a filter that Spark derives from the count stays above it.
    draw = F.pandas_udf(drawn, "int").asNondeterministic()
    rates = staged(repetition_rates(docs, weights, smoothing), "repetition_rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.drop("copy").select(F.struct("*").alias("doc"))
    counted = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source")), "left").select(
        "doc", draw(uniform_hash("doc.doc_id", "doc.text", seed=seed), "rate").alias("copies")
    )
    copies = counted.select("doc", F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias("number", "_"))
    shuffled = copies.orderBy(F.xxhash64(F.lit(seed + 1), "doc.doc_id", "number"), "doc.doc_id", "number")
    return shuffled.select("doc.*", (F.col("number") + 1).alias("copy"))
