"""Audit indicators over the typed transaction table: duplicates, late and
split purchases, outliers and identity inconsistencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.spend import SUM_TYPE, purchases, sum_amount, withdrawal
from spendlake.operators.statements import TRANSACTION_COLUMNS
from spendlake.sources.storage import staged


def duplicate_transactions(typed: DataFrame) -> DataFrame:
    """Transactions occurring two or more times with identical values.

    Partial aggregation collapses repeats inside each task before the
    shuffle, so only distinct rows move.
    """
    return (
        typed.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def first_day_of_statement_month():
    """First day of the row's statement month; NULL for an impossible month."""
    y, m = F.col("statement_year"), F.col("statement_month")
    return F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def late_transactions(typed: DataFrame, days: int = 60) -> DataFrame:
    """Rows whose transaction date lies more than ``days`` days before the
    first day of their statement month (a narrow filter, no shuffle)."""
    lag = F.datediff(first_day_of_statement_month(), F.col("transaction_date"))
    return (
        typed.withColumn("lag_days", lag.cast("int"))
        .where(F.col("lag_days") > days)
        .select(
            "cardholder_id",
            "payee_id",
            "unit_code",
            "statement_year",
            "statement_month",
            "transaction_date",
            "amount",
            "lag_days",
        )
    )


def split_purchases(typed: DataFrame, limit: str = "1000.00") -> DataFrame:
    """Two or more purchases by one cardholder from one payee on one day
    that together exceed ``limit`` while each stays at or below it."""
    cap = F.lit(limit).cast("decimal(18,2)")
    return (
        purchases(typed)
        .groupBy("cardholder_id", "payee_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            sum_amount().alias("amount"),
            F.max("amount").alias("largest"),
        )
        .where((F.col("purchases") >= 2) & (F.col("amount") > cap) & (F.col("largest") <= cap))
    )


def amount_outliers(typed: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows whose amount exceeds their unit's mean by more than ``sigmas``
    sample standard deviations.

    Unit statistics are one small aggregate row per unit, joined back to the
    rows; Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles otherwise. No window holds a whole unit in a task.
    """
    rows = typed.select("unit_code", "cardholder_id", "payee_id", "transaction_date", "amount")
    rows = staged(rows, "amounts")
    stats = rows.groupBy("unit_code").agg(
        F.avg(F.col("amount").cast("double")).alias("unit_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("unit_stddev"),
    )
    threshold = F.col("unit_mean") + F.lit(sigmas) * F.col("unit_stddev")
    return (
        rows.join(stats.where(F.col("unit_stddev").isNotNull()), "unit_code")
        .where(F.col("amount").cast("double") > threshold)
    )


def id_collisions(typed: DataFrame) -> DataFrame:
    """Hashed ids shared by two or more distinct (tax id, name) pairs within
    one kind (cardholder or payee), with the rows of each triple.

    Both kinds come out of one scan (each row yields two triples), are
    reduced to distinct triples with their counts, and a window over the
    small aggregated table counts pairs per id.
    """
    triples = typed.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("cardholder").alias("kind"),
                    F.col("cardholder_id").alias("id"),
                    F.col("cardholder_tax_id").alias("tax_id"),
                    F.col("cardholder_name").alias("name"),
                ),
                F.struct(
                    F.lit("payee").alias("kind"),
                    F.col("payee_id").alias("id"),
                    F.col("payee_tax_id").alias("tax_id"),
                    F.col("payee_name").alias("name"),
                ),
            )
        )
    )
    counted = triples.groupBy("kind", "id", "tax_id", "name").agg(F.count(F.lit(1)).alias("rows"))
    pairs = F.count(F.lit(1)).over(Window.partitionBy("kind", "id"))
    return counted.withColumn("pairs", pairs).where(F.col("pairs") >= 2).drop("pairs")


def tax_id_name_conflicts(typed: DataFrame, fillers: tuple[str, ...] = ("FALTANDO", "OP00")) -> DataFrame:
    """Payee tax ids seen with two or more payee names, one row per
    (tax id, name) with its rows and amount."""
    pairs = (
        typed.where(~F.col("payee_tax_id").isin(*fillers))
        .groupBy("payee_tax_id", "payee_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(SUM_TYPE).alias("amount"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("payee_tax_id"))
    return pairs.withColumn("names", names).where(F.col("names") >= 2).drop("names")


def withdrawal_limit_breaches(typed: DataFrame, limit: str = "2000.00") -> DataFrame:
    """Cardholders whose cash withdrawals in one statement month add up to
    more than ``limit``: per (cardholder, year, month), the withdrawal rows
    and their sum, for months over the limit."""
    cap = F.lit(limit).cast("decimal(18,2)")
    withdrawals = typed.where(F.col("transaction_type").contains("SAQUE"))
    return (
        withdrawals.groupBy("cardholder_id", "statement_year", "statement_month")
        .agg(F.count(F.lit(1)).alias("withdrawals"), sum_amount().alias("amount"))
        .where(F.col("amount") > cap)
    )


def audit_worklist(typed: DataFrame, limit: str = "1000.00", sigmas: float = 3.0, days: int = 60) -> DataFrame:
    """Cardholders with transactions that an audit check marks, those marked by
    the most checks first, then by marked amount; equal ones share a place.

    The checks are those of ``split_purchases``, ``amount_outliers`` and
    ``late_transactions``; a transaction with several marks counts once in
    ``marked_rows`` and ``marked_amount``.
    """
    keys = ["cardholder_id", "payee_id", "transaction_date"]
    columns = [*keys, "transaction_type", "unit_code", "statement_year", "statement_month", "amount"]
    rows = staged(typed.select(*columns), "audited")
    amount = F.col("amount").cast("double")
    units = rows.groupBy("unit_code").agg((F.avg(amount) + F.lit(sigmas) * F.stddev_samp(amount)).alias("most"))
    split = split_purchases(rows, limit).select(*keys, F.lit(True).alias("split"))
    lag = F.datediff(first_day_of_statement_month(), F.col("transaction_date"))
    marked = rows.join(split, keys, "left").join(units, "unit_code", "left").select(
        "cardholder_id",
        "amount",
        F.coalesce(F.col("split") & ~withdrawal(), F.lit(False)).alias("split"),
        F.coalesce(amount > F.col("most"), F.lit(False)).alias("outlier"),
        F.coalesce(lag > days, F.lit(False)).alias("late"),
    )
    checks = ["split", "outlier", "late"]
    people = marked.where("split or outlier or late").groupBy("cardholder_id").agg(
        *(F.count_if(check).alias(f"{check}_rows") for check in checks), F.count(F.lit(1)).alias("marked_rows"), sum_amount().alias("marked_amount")
    )
    people = people.withColumn("checks", sum((F.col(f"{check}_rows") > 0).cast("int") for check in checks))
    # Equal places fall into one range, so a rank within each range and the sizes of those before it give the place.
    order = [F.desc("checks"), F.desc("marked_amount")]
    ranged = staged(people.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "worklist")
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranged.join(sizes.select("range", before.alias("before")), "range")
    place = (F.col("before") + F.rank().over(Window.partitionBy("range").orderBy(*order))).cast("bigint")
    return placed.select(
        place.alias("place"), "cardholder_id", "checks", *(f"{check}_rows" for check in checks), "marked_rows", "marked_amount"
    )
