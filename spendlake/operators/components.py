"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.skew import lookup
from spendlake.sources.storage import staged


def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum of the links."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of a link, with ``component`` the
    smallest node that can be reached.

    Each round replaces the links of a node's larger neighbours by links to
    its smallest neighbour, then does the same for its smaller neighbours, so
    every component turns into a star around its smallest node. The number of
    rounds grows with the logarithm of the longest chain; the loop ends when a
    round changes nothing. The links of a hub stay spread over tasks: its
    smallest neighbour is sent to them. Links with a null end and links from a
    node to itself are ignored.
    """
    links = staged(
        edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u > v")
        .distinct(),
        "components",
    )
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        size = F.count(F.lit(1)).alias("n")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"), size)
        larger = lookup(both.where("v > u"), lowest, "u", 2 * now[0]).select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"), size)
        pairs = F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")), F.struct("u", F.col("low").alias("v")))
        links = staged(lookup(larger, lowest, "u", now[0]).select(F.inline(pairs)).where("u > v").distinct(), "components")
        before, now = now, _state(links)
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
