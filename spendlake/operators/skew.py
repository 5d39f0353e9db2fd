"""Joins that stay spread over tasks when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is common; there are fewer than a thousand of them.
COMMON = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns that ``table`` holds once for each ``key``.

    ``table`` also has ``n``, the number of ``rows`` with that key, and
    ``total`` is the number of all of them. What belongs to common keys is
    broadcast, so their rows stay where they are; only the others are
    shuffled by key. Rows whose key is null or not in ``table`` are left out.
    """
    often = F.col("n") > total // COMMON
    common = table.where(often).drop("n").withColumn("_common", F.lit(True))
    marked = rows.join(F.broadcast(common), key, "left")
    rest = marked.where(F.col("_common").isNull()).select(*rows.columns)
    rest = rest.join(table.where(~often).drop("n"), key)
    return marked.where(F.col("_common").isNotNull()).drop("_common").unionByName(rest)
