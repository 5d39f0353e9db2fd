"""Spending reports over the typed transaction table.

All reports are group-bys with partial (map-side) aggregation, so the shuffle
carries one row per (task, group) rather than one per transaction. Where a
report needs two levels (a per-payee sum, then a per-agency figure), the
second level runs on the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import is_withdrawal
from spendlake.sources.storage import staged

SUM_TYPE = "decimal(28,2)"


def zero() -> Column:
    return F.lit(0).cast(SUM_TYPE)


def withdrawal() -> Column:
    """True for a cash withdrawal (transaction type contains SAQUE)."""
    return is_withdrawal(F.col("transaction_type"))


def purchases(typed: DataFrame) -> DataFrame:
    """Purchase rows: every transaction that is not a cash withdrawal."""
    return typed.where(~withdrawal())


def sum_amount(where: Column | None = None) -> Column:
    """Sum of amount (over rows matching ``where``), 0 when there are none."""
    amount = F.col("amount") if where is None else F.when(where, F.col("amount"))
    return F.coalesce(F.sum(amount), zero()).cast(SUM_TYPE)


def most_frequent(value: str, count: str = "n") -> Column:
    """Aggregate picking the value with the largest ``count``, ties to the
    smallest value by code point (min over a (-count, value) struct)."""
    return F.min(F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))["v"]


def monthly_agency_spend(typed: DataFrame) -> DataFrame:
    """Spending per agency and statement month, purchases and withdrawals."""
    w = withdrawal()
    return typed.groupBy("parent_agency_code", "agency_code", "statement_year", "statement_month").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_amount().alias("amount"),
        F.count_if(w).alias("withdrawals"),
        sum_amount(w).alias("withdrawal_amount"),
    )


def unit_spend_summary(typed: DataFrame) -> DataFrame:
    """Per managing unit: rows, distinct cardholders and payees, total spend
    and the span of transaction dates.

    The distinct counts are planned as a first aggregation on (unit, id),
    so a unit holding a large share of rows is still spread over many tasks.
    """
    return typed.groupBy("unit_code").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("cardholder_id").alias("cardholders"),
        F.count_distinct("payee_id").alias("payees"),
        sum_amount().alias("amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def cardholder_monthly_spend(typed: DataFrame) -> DataFrame:
    """Spending of each cardholder per statement month, with the withdrawn part."""
    return typed.groupBy("cardholder_id", "statement_year", "statement_month").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_amount().alias("amount"),
        sum_amount(withdrawal()).alias("withdrawal_amount"),
    )


def top_payees_by_agency(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payees with the most purchase spending per parent agency,
    ties at the boundary kept (rank = 1 + payees with a strictly greater sum).

    The rank filter lets Spark insert a per-partition group limit before the
    window's shuffle, so only about ``k`` rows per agency and task move.
    """
    by_name = (
        purchases(typed)
        .groupBy("parent_agency_code", "payee_id", "payee_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    per_payee = by_name.groupBy("parent_agency_code", "payee_id").agg(
        most_frequent("payee_name").alias("payee_name"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
        F.sum("n").alias("transactions"),
    )
    order = Window.partitionBy("parent_agency_code").orderBy(F.col("amount").desc())
    return (
        per_payee.withColumn("rank", F.rank().over(order))
        .where(F.col("rank") <= k)
        .select("parent_agency_code", "payee_id", "payee_name", "amount", "transactions", "rank")
    )


def withdrawal_share_by_unit(typed: DataFrame) -> DataFrame:
    """Share of each unit's card spending taken as cash withdrawals."""
    totals = typed.groupBy("unit_code").agg(
        sum_amount().alias("amount"), sum_amount(withdrawal()).alias("withdrawal_amount")
    )
    share = F.when(
        F.col("amount") != 0, F.col("withdrawal_amount").cast("double") / F.col("amount").cast("double")
    )
    return totals.withColumn("share", share)


def agency_yearly_change(typed: DataFrame) -> DataFrame:
    """Yearly spending per parent agency with the change from the year before
    (NULL when the agency has no rows in the previous year)."""
    yearly = typed.groupBy("parent_agency_code", "statement_year").agg(
        F.count(F.lit(1)).alias("transactions"), sum_amount().alias("amount")
    )
    by_year = Window.partitionBy("parent_agency_code").orderBy("statement_year")
    prev_year = F.lag("statement_year").over(by_year)
    prev_amount = F.lag("amount").over(by_year)
    previous = F.when(prev_year == F.col("statement_year") - 1, prev_amount)
    return (
        yearly.withColumn("previous_amount", previous.cast(SUM_TYPE))
        .withColumn("change", (F.col("amount") - F.col("previous_amount")).cast("decimal(29,2)"))
        .select("parent_agency_code", "statement_year", "transactions", "amount", "previous_amount", "change")
    )


def cardholder_running_spend(typed: DataFrame) -> DataFrame:
    """Day-by-day running total of each cardholder's spending per statement year.

    Rows are first summed per (cardholder, year, date); the window then runs
    over at most a few hundred dates per cardholder and year, however many
    transactions a heavy cardholder has.
    """
    daily = typed.groupBy("cardholder_id", "statement_year", "transaction_date").agg(
        F.count(F.lit(1)).alias("day_transactions"), sum_amount().alias("day_amount")
    )
    upto = (
        Window.partitionBy("cardholder_id", "statement_year")
        .orderBy("transaction_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_amount", F.sum("day_amount").over(upto).cast(SUM_TYPE)).select(
        "cardholder_id", "statement_year", "transaction_date", "day_transactions", "day_amount", "running_amount"
    )


def cardholders_multi_unit(typed: DataFrame) -> DataFrame:
    """Cardholders with transactions under two or more managing units.

    The unit list is a set of unit codes (bounded by the number of units,
    not by the cardholder's row count), deduplicated map-side.
    """
    per = typed.groupBy("cardholder_id").agg(
        F.sort_array(F.collect_set("unit_code")).alias("unit_codes"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return per.select(
        "cardholder_id",
        F.size("unit_codes").cast("bigint").alias("units"),
        "unit_codes",
        "transactions",
    ).where(F.col("units") >= 2)


def cardholder_payee_pairs(typed: DataFrame) -> DataFrame:
    """How often and how much each cardholder paid each payee (purchases)."""
    return purchases(typed).groupBy("cardholder_id", "payee_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        sum_amount().alias("amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("transaction_date").alias("days"),
    )


def payee_concentration(typed: DataFrame) -> DataFrame:
    """Per parent agency and year: payees, purchase amount, the top payee's
    share and the Herfindahl-Hirschman index of payee shares.

    ``hhi = sum(s^2) / amount^2``, computed from per-payee sums ``s``.
    """
    per_payee = (
        purchases(typed)
        .groupBy("parent_agency_code", "statement_year", "payee_id")
        .agg(F.sum("amount").alias("s"))
    )
    s = F.col("s").cast("double")
    grouped = per_payee.groupBy("parent_agency_code", "statement_year").agg(
        F.count(F.lit(1)).alias("payees"),
        F.sum("s").cast(SUM_TYPE).alias("amount"),
        F.max(s).alias("top"),
        F.sum(s * s).alias("squares"),
    )
    total = F.col("amount").cast("double")
    nonzero = F.col("amount") != 0
    return grouped.select(
        "parent_agency_code",
        "statement_year",
        "payees",
        "amount",
        F.when(nonzero, F.col("top") / total).alias("top_share"),
        F.when(nonzero, F.col("squares") / (total * total)).alias("hhi"),
    )


def weekend_purchases(typed: DataFrame) -> DataFrame:
    """Per unit: purchases, and those made on a Saturday or Sunday."""
    weekend = F.dayofweek("transaction_date").isin(1, 7)
    return purchases(typed).groupBy("unit_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(weekend).alias("weekend_purchases"),
        sum_amount(weekend).alias("weekend_amount"),
    )


def statement_month_gaps(typed: DataFrame) -> DataFrame:
    """Months with no transactions inside each unit's first-to-last statement
    month span. The expected months come from ``sequence`` over each unit's
    span (bounded by the calendar, not by row counts) and are anti-joined
    with the months present."""
    month_index = F.col("statement_year").cast("bigint") * 12 + F.col("statement_month") - 1
    present = staged(typed.select("unit_code", month_index.alias("m")).distinct(), "statement_months")
    spans = present.groupBy("unit_code").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    # A mistyped year can stretch a span over millions of years: it is dealt out in stretches.
    stretch = 12_000
    starts = spans.select("unit_code", "hi", F.explode(F.sequence("lo", "hi", F.lit(stretch).cast("bigint"))).alias("at"))
    months = F.sequence("at", F.least("hi", F.col("at") + (stretch - 1)))
    expected = starts.select("unit_code", F.explode(months).alias("m"))
    missing = expected.join(present, ["unit_code", "m"], "left_anti")
    return missing.select(
        "unit_code",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
    )


def org_directory(typed: DataFrame) -> DataFrame:
    """Each (parent agency, agency, unit) seen, with each code's most frequent
    name across all rows and the triple's transaction count.

    One aggregation over the transactions to distinct (codes, names)
    combinations; names and counts are derived from that small table.
    """
    combos = typed.groupBy(
        "parent_agency_code", "parent_agency_name", "agency_code", "agency_name", "unit_code", "unit_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    combos = staged(combos, "organisations")

    def names(code: str, name: str) -> DataFrame:
        per_name = combos.groupBy(code, name).agg(F.sum("n").alias("n"))
        return per_name.groupBy(code).agg(most_frequent(name).alias(name))

    triples = combos.groupBy("parent_agency_code", "agency_code", "unit_code").agg(
        F.sum("n").alias("transactions")
    )
    return (
        triples.join(names("parent_agency_code", "parent_agency_name"), "parent_agency_code")
        .join(names("agency_code", "agency_name"), "agency_code")
        .join(names("unit_code", "unit_name"), "unit_code")
        .select(
            "parent_agency_code",
            "parent_agency_name",
            "agency_code",
            "agency_name",
            "unit_code",
            "unit_name",
            "transactions",
        )
    )
