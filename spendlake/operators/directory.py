"""Cardholder and payee dimensions of the transaction table, and name search."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.spend import SUM_TYPE, withdrawal
from spendlake.sources.storage import staged


def _best_pair(detail: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the (tax_id, name) pair with the most rows, ties to the
    smallest tax id, then the smallest name."""
    pairs = detail.groupBy(key, "tax_id", "name").agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("tax_id"), F.col("name"))).alias("best")
    return pairs.groupBy(key).agg(best).select(key, "best.tax_id", "best.name")


def cardholder_directory(typed: DataFrame) -> DataFrame:
    """One row per cardholder id: identity, units reached and spending totals.

    The transactions are aggregated once to (id, tax id, name, unit); the
    identity choice and the totals are both derived from that table, so the
    input is scanned once.
    """
    detail = typed.groupBy(
        "cardholder_id",
        F.col("cardholder_tax_id").alias("tax_id"),
        F.col("cardholder_name").alias("name"),
        "unit_code",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.count_if(withdrawal()).alias("withdrawals"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    detail = staged(detail, "cardholder_detail")
    totals = detail.groupBy("cardholder_id").agg(
        F.count_distinct("unit_code").alias("units"),
        F.sum("n").alias("transactions"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.sum("withdrawals").alias("withdrawals"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return totals.join(_best_pair(detail, "cardholder_id"), "cardholder_id").select(
        "cardholder_id",
        "tax_id",
        "name",
        "units",
        "transactions",
        "amount",
        "withdrawals",
        "first_date",
        "last_date",
    )


def payee_directory(typed: DataFrame) -> DataFrame:
    """One row per payee id (withdrawals included, as OP00 SAQUE): identity,
    agencies and cardholders reached, and totals.

    The transactions are aggregated once to (id, tax id, name, agency,
    cardholder); identity and totals both come from that table. The distinct
    counts of a heavy payee (all withdrawals share one id) then run over its
    distinct cardholders, spread across tasks, not over its rows.
    """
    detail = typed.groupBy(
        "payee_id",
        F.col("payee_tax_id").alias("tax_id"),
        F.col("payee_name").alias("name"),
        "parent_agency_code",
        "cardholder_id",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    detail = staged(detail, "payee_detail")
    totals = detail.groupBy("payee_id").agg(
        F.count_distinct("parent_agency_code").alias("agencies"),
        F.count_distinct("cardholder_id").alias("cardholders"),
        F.sum("n").alias("transactions"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return totals.join(_best_pair(detail, "payee_id"), "payee_id").select(
        "payee_id",
        "tax_id",
        "name",
        "agencies",
        "cardholders",
        "transactions",
        "amount",
        "first_date",
        "last_date",
    )


def fold_text(text: str) -> str:
    """Fold for search: NFKD, combining marks removed, lower-cased, runs of
    white space (U+00A0 included) collapsed to one space, trimmed."""
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


def folded(col: str):
    """Column with ``fold_text`` applied, in Arrow batches."""

    def fold_batch(names: pd.Series) -> pd.Series:
        def fold_one(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFKD", text)
            stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(stripped.lower().split())

        return names.map(fold_one)

    return F.pandas_udf(fold_batch, "string")(F.col(col))


def payee_search(directory: DataFrame, text: str) -> DataFrame:
    """Payees whose folded name contains the folded ``text``; an empty text
    matches every payee. Runs over the payee directory (one row per payee),
    not over the transactions."""
    needle = fold_text(text)
    matches = directory if needle == "" else directory.where(folded("name").contains(needle))
    return matches.select("payee_id", "tax_id", "name", "transactions", "amount")
