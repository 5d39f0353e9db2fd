"""Approximate aggregates for dashboards over the full history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.spend import purchases


def approx_distinct_cardholders(typed: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct cardholders per parent agency and statement year.

    HyperLogLog sketches of 2**precision registers are built map-side and
    merged. Their standard error is below 1% for large groups, and small
    groups are counted from a list of hashes, exactly but for collisions.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("cardholder_id", precision))
    return typed.groupBy("parent_agency_code", "statement_year").agg(
        F.count(F.lit(1)).alias("transactions"), estimate.cast("double").alias("cardholders_estimate")
    )


def approx_amount_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per type.

    Quantile summaries have a rank error of at most ``1 / accuracy``; they
    are bounded in size and merged across tasks, so a type holding most
    rows costs no more memory than a small one.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        typed.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "transaction_type",
            "rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_payees(typed: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Payees receiving at least ``share`` of all purchases, in one pass.

    One aggregate holds both the number of purchases and a frequent-items
    sketch that tracks enough payees to keep its counts within
    ``error * N / 2``. Every payee at or above ``share`` is found and none
    below ``share - error`` is.
    """
    # The sketch's error is about 3.5 / tracked; at most 1 / (share - error) payees can qualify.
    tracked, most = math.ceil(8 / error), math.ceil(1 / (share - error))
    counted = purchases(typed).agg(
        F.expr(f"approx_top_k(payee_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = counted.select("n", F.inline("top"))
    frequent = F.col("count") >= (share - error / 2) * F.col("n")
    return items.where(frequent).select(F.col("item").alias("payee_id"), F.col("count").alias("purchases_estimate"))
