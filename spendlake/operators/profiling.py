"""Data-quality profiles of the raw and clean transaction tables.

Each report is one scan and one global aggregation: executors compute
partial aggregates and a single small exchange merges them, however many
columns or rules are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.parse import decimal_text_value

PURCHASE = "transaction_type NOT LIKE '%SAQUE%'"

# Data-quality rules measured on the raw table, by name, as SQL predicates
# (missing amounts, names, cardholders, payee tax ids, key/name mismatches).
QUALITY_RULES = {
    "R1": "amount IS NULL",
    "R2": "amount = ''",
    "R3": "cardholder_name = ''",
    "R4": "payee_name = ''",
    "R5": "cardholder_id = ''",
    "R6": "cardholder_tax_id = ''",
    "R7": f"{PURCHASE} AND payee_tax_id = ''",
    "R8": f"{PURCHASE} AND payee_tax_id = '' AND payee_name = ''",
    "R9": f"{PURCHASE} AND payee_tax_id = '' AND payee_name <> ''",
    "R10": "cardholder_id <> '' AND cardholder_name = ''",
    "R11": "cardholder_id = '' AND cardholder_name <> ''",
    "R12": "payee_id = '' AND payee_name <> ''",
    "R13": "payee_id <> '' AND payee_name = ''",
}


def profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Summary of string columns: one row per column with ``count`` (non-null
    values, empty strings included), ``mean`` and ``stddev`` (sample) over the
    values that read as decimal numbers, and text ``min`` / ``max``.

    All columns are measured in one aggregation and then unpivoted with
    ``inline``, so the table is scanned once.
    """
    columns = columns or df.columns
    aggs: list[Column] = []
    for i, name in enumerate(columns):
        c = F.col(name)
        number = decimal_text_value(c)
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(number).alias(f"a{i}"),
            F.stddev_samp(number).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"c{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").cast("string").alias("min"),
                F.col(f"hi{i}").cast("string").alias("max"),
            )
            for i, name in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def count_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``rule, n``: rows matching each SQL predicate, all in one aggregation.
    Every rule appears, with 0 when nothing matches."""
    wide = df.agg(*[F.count_if(F.expr(pred)).alias(f"n{i}") for i, pred in enumerate(rules.values())])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"n{i}").cast("bigint").alias("n"))
            for i, name in enumerate(rules)
        ]
    )
    return wide.select(F.inline(rows))


def quality_report(raw: DataFrame) -> DataFrame:
    """The rule counts R1-R13 on the raw table."""
    return count_rules(raw, QUALITY_RULES)


def payee_gaps(raw: DataFrame) -> DataFrame:
    """Purchases with no payee tax id, with and without a payee name."""
    return count_rules(raw, {k: QUALITY_RULES[k] for k in ("R7", "R8", "R9")})


def key_consistency(raw: DataFrame) -> DataFrame:
    """Rows with a key but no name, and the reverse."""
    return count_rules(raw, {k: QUALITY_RULES[k] for k in ("R10", "R11", "R12", "R13")})


def matching(df: DataFrame, predicate: str) -> DataFrame:
    """Rows matching a SQL predicate (``=``, ``<>``, ``LIKE``, ``IS NULL``...)."""
    return df.where(predicate)


def first_matches(df: DataFrame, predicate: str, n: int = 1) -> DataFrame:
    """Any ``n`` rows matching ``predicate``: a spot check, not a report.

    ``limit`` after a filter stops each task as soon as it has ``n`` rows.
    """
    return df.where(predicate).limit(n)


def first_withdrawal(raw: DataFrame) -> DataFrame:
    """One raw row whose transaction type starts with SAQUE (not one that
    merely contains it, such as COMPL. SAQUE)."""
    return first_matches(raw, "transaction_type LIKE 'SAQUE%'", 1)
