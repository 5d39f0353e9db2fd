"""Statement lines to transaction tables.

A statement line has 15 tab-separated fields (see ``FIELDS``). Three tables
come out of the same lines:

* ``raw_transactions``   - 17 strings, plain-text keys, for profiling before
  cleaning;
* ``clean_transactions`` - 17 strings, filtered, payee imputed, ids hashed;
* ``typed_transactions`` - the clean rows with codes, dates and amounts typed;
  the table every report reads.

``classify_lines`` computes, for every line, the first reason it is left out
(or NULL) together with the typed columns, in one projection. The typed table
and the quarantine (``rejected_lines``) are two filters of that one plan, so
``typed + rejected = input`` holds by construction.

Everything is a narrow, per-row transformation: no shuffle, no Python.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.keys import (
    MISSING,
    WITHDRAWAL_NAME,
    WITHDRAWAL_TAX_ID,
    cardholder_key,
    hash_key,
    impute_payee,
    is_withdrawal,
    payee_key,
)
from spendlake.functions.parse import (
    amount_text,
    parse_amount,
    parse_code,
    parse_date,
    parse_grouped_amount,
    parse_iso_date,
)
from spendlake.functions.text import (
    SECRECY_PHRASE,
    field,
    fold_case,
    has_phrase,
    is_blank,
    remove_spaces,
    split_fields,
    strip_quotes,
    trim_field,
)

# Zero-based positions of the 15 fields of a statement line.
FIELDS = [
    "parent_agency_code",
    "parent_agency_name",
    "agency_code",
    "agency_name",
    "unit_code",
    "unit_name",
    "statement_year",
    "statement_month",
    "cardholder_tax_id",
    "cardholder_name",
    "transaction_type",
    "transaction_date",
    "payee_tax_id",
    "payee_name",
    "amount",
]
N_FIELDS = len(FIELDS)
POS = {name: i for i, name in enumerate(FIELDS)}

# Output column order of all three transaction tables.
TRANSACTION_COLUMNS = ["cardholder_id", "payee_id"] + FIELDS

CODE_COLUMNS = ["parent_agency_code", "agency_code", "unit_code", "statement_year", "statement_month"]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("cardholder_id", T.StringType()),
        T.StructField("payee_id", T.StringType()),
        T.StructField("parent_agency_code", T.IntegerType()),
        T.StructField("parent_agency_name", T.StringType()),
        T.StructField("agency_code", T.IntegerType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("unit_code", T.IntegerType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("statement_year", T.IntegerType()),
        T.StructField("statement_month", T.IntegerType()),
        T.StructField("cardholder_tax_id", T.StringType()),
        T.StructField("cardholder_name", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("payee_tax_id", T.StringType()),
        T.StructField("payee_name", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)

# Reasons a line is left out of the typed table, tested in this order; the
# first five also define the clean table.
REASONS = [
    "header",
    "blank",
    "confidential",
    "short_row",
    "no_cardholder",
    "bad_code",
    "bad_date",
    "bad_amount",
]
CLEAN_REASONS = REASONS[:5]

HEADER_PREFIX = "C"


def _split_once(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_text`` (the normalised line), ``_raw`` (its tab fields), ``_n``
    (their number) and ``_f0`` .. ``_f14`` (the first 15 fields, trimmed).

    The split and the trimmed fields pass through generators, which the
    optimizer does not see through: each is computed once per line, and
    every later use of a field, in a filter or a projection, reads a column.
    """
    with_text = df.select("*", text.alias("_text"))
    split = with_text.select("*", F.explode(F.array(split_fields(F.col("_text")))).alias("_raw"))
    trimmed = split.select(
        "*",
        F.size("_raw").alias("_n"),
        *[trim_field(field(F.col("_raw"), i)).alias(f"_f{i}") for i in range(N_FIELDS)],
    )
    return _materialise(trimmed)


def _materialise(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator.

    Columns computed in the projection below (with common subexpressions
    evaluated once) are then plain inputs to any filter above, which the
    optimizer cannot push back into the projection and evaluate twice.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _trimmed(name: str) -> Column:
    return F.col(f"_f{POS[name]}")


def _clean_columns(secrecy_phrase: str = SECRECY_PHRASE) -> dict[str, Column]:
    """Reason (first five rules), trimmed fields and imputed, hashed keys,
    over the columns ``_split_once`` adds to a quote-stripped, upper-cased line."""
    text = F.col("_text")
    t = {name: _trimmed(name) for name in FIELDS}
    reason = (
        F.when(text.startswith(HEADER_PREFIX), F.lit("header"))
        .when(is_blank(text), F.lit("blank"))
        .when(text.contains(secrecy_phrase), F.lit("confidential"))
        .when(F.col("_n") < N_FIELDS, F.lit("short_row"))
        .when(t["cardholder_tax_id"] == "", F.lit("no_cardholder"))
    )
    payee_tax_id, payee_name = impute_payee(t["transaction_type"], t["payee_tax_id"], t["payee_name"])
    cols = {
        "_reason": reason,
        "cardholder_id": hash_key(cardholder_key(t["cardholder_tax_id"], t["cardholder_name"])),
        "payee_id": hash_key(payee_key(payee_tax_id, payee_name)),
    }
    for name in FIELDS:
        cols[name] = t[name]
    cols["payee_tax_id"] = payee_tax_id
    cols["payee_name"] = payee_name
    cols["amount"] = amount_text(t["amount"])
    return cols


def classify_lines(
    lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE, more_notations: bool = False
) -> DataFrame:
    """Every input column, plus ``reason`` (NULL for a loaded line) and the 17
    typed transaction columns (meaningful where ``reason`` is NULL).

    The reason and the parsed codes, date and amount it depends on are
    computed in one projection and passed through a generator; a filter on
    the reason then reads a column instead of parsing the line again. The
    remaining columns (names, hashed ids) are computed above it, so a report
    that does not use them does not pay for them.

    With ``more_notations``, dates written ``yyyy-mm-dd`` and amounts with
    thousands points are read too, where the usual notation does not apply.
    """
    base = _split_once(lines, fold_case(strip_quotes(F.col("value"))))
    cols = _clean_columns(secrecy_phrase)
    parsed = {name: parse_code(cols[name]) for name in CODE_COLUMNS}
    parsed["transaction_date"] = parse_date(cols["transaction_date"])
    parsed["amount"] = parse_amount(_trimmed("amount"))
    if more_notations:
        iso_date, grouped = parse_iso_date(cols["transaction_date"]), parse_grouped_amount(_trimmed("amount"))
        parsed["transaction_date"] = F.coalesce(parsed["transaction_date"], iso_date)
        parsed["amount"] = F.coalesce(parsed["amount"], grouped)
    reason = (
        F.when(cols["_reason"].isNotNull(), cols["_reason"])
        .when(reduce(operator.or_, [parsed[c].isNull() for c in CODE_COLUMNS]), F.lit("bad_code"))
        .when(parsed["transaction_date"].isNull(), F.lit("bad_date"))
        .when(parsed["amount"].isNull(), F.lit("bad_amount"))
    )
    checked = _materialise(
        base.select(
            *lines.columns,
            *[f"_f{i}" for i in range(N_FIELDS)],
            reason.alias("reason"),
            *[expr.alias(name) for name, expr in parsed.items()],
        )
    )
    return checked.select(
        *lines.columns,
        "reason",
        *[(F.col(name) if name in parsed else cols[name]).alias(name) for name in TRANSACTION_COLUMNS],
    )


def typed_transactions(lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE) -> DataFrame:
    """The typed transaction table: one row per loaded line, repeats kept."""
    return (
        classify_lines(lines.select("value"), secrecy_phrase)
        .where(F.col("reason").isNull())
        .select(*TRANSACTION_COLUMNS)
    )


def rejected_lines(lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE) -> DataFrame:
    """Every line the typed load leaves out, with the first reason that applies.

    Input columns are kept unchanged (``file, line_no, value`` for extracted
    statement files).
    """
    keep = lines.columns
    return (
        classify_lines(lines, secrecy_phrase)
        .where(F.col("reason").isNotNull())
        .select(*keep, "reason")
    )


def clean_transactions(lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE) -> DataFrame:
    """The clean table: 17 strings after the first five rejections, trimmed,
    payee imputed and ids hashed; codes, dates and amounts stay text."""
    base = _split_once(lines.select("value"), fold_case(strip_quotes(F.col("value"))))
    cols = _clean_columns(secrecy_phrase)
    return base.where(cols["_reason"].isNull()).select(*[cols[name].alias(name) for name in TRANSACTION_COLUMNS])


def raw_transactions(lines: DataFrame) -> DataFrame:
    """The raw table profiled before cleaning.

    Drops lines whose original text starts with ``C`` (so ``c...`` and
    ``"C...`` stay), blank lines and lines with fewer than 15 fields; keeps
    quotes, secrecy lines and blank cardholders. Keys are plain text; the
    payee tax id and name are untrimmed; only withdrawals are imputed.
    """
    original = F.col("value")
    base = _split_once(
        lines.select("value").where(~original.startswith(HEADER_PREFIX) & ~is_blank(original)),
        fold_case(original),
    ).where(F.col("_n") >= N_FIELDS)
    t = {name: _trimmed(name) for name in FIELDS}
    untrimmed_tax_id = field(F.col("_raw"), POS["payee_tax_id"])
    untrimmed_name = field(F.col("_raw"), POS["payee_name"])
    w = is_withdrawal(t["transaction_type"])
    cols = dict(t)
    cols["cardholder_id"] = F.concat(t["cardholder_tax_id"], remove_spaces(t["cardholder_name"]))
    cols["payee_id"] = F.when(w, F.lit(WITHDRAWAL_TAX_ID + WITHDRAWAL_NAME)).otherwise(
        F.concat(untrimmed_tax_id, trim_field(remove_spaces(untrimmed_name)))
    )
    cols["payee_tax_id"] = F.when(w, F.lit(WITHDRAWAL_TAX_ID)).otherwise(untrimmed_tax_id)
    cols["payee_name"] = F.when(w, F.lit(WITHDRAWAL_NAME)).otherwise(untrimmed_name)
    cols["amount"] = amount_text(t["amount"])
    return base.select(*[cols[name].alias(name) for name in TRANSACTION_COLUMNS])


def _normalised(df: DataFrame) -> Column:
    return fold_case(strip_quotes(F.col("value")))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line that starts with ``C`` once quotes are deleted and it
    is upper-cased (header lines, wherever they are in a file)."""
    return lines.where(~_normalised(lines).startswith(HEADER_PREFIX))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and lines of characters U+0000 to U+0020 only."""
    return lines.where(~is_blank(_normalised(lines)))


def drop_confidential(lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE) -> DataFrame:
    """Drop lines carrying the secrecy phrase in any field, in any case."""
    return lines.where(~_normalised(lines).contains(secrecy_phrase))


def require_cardholder(lines: DataFrame) -> DataFrame:
    """Keep lines whose cardholder tax id (field 8) is not blank."""
    tax_id = trim_field(field(split_fields(_normalised(lines)), POS["cardholder_tax_id"]))
    return lines.where(F.coalesce(tax_id, F.lit("")) != "")


def file_reconciliation(
    lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE, keys: tuple[str, ...] = ("file",)
) -> DataFrame:
    """Per file (or other ``keys``): lines read, transactions loaded, lines
    rejected per reason and the loaded amount. ``loaded + sum(reasons) =
    lines`` for every group.

    One scan and one aggregation; partial aggregation runs before the
    shuffle, so only one small row per (task, group) crosses the network.
    """
    classified = classify_lines(lines.select(*keys, "value"), secrecy_phrase)
    reason = F.col("reason")
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("loaded"),
        *[F.count_if(reason == r).alias(r) for r in REASONS],
        F.coalesce(
            F.sum(F.when(reason.isNull(), F.col("amount"))), F.lit(0).cast("decimal(28,2)")
        ).alias("amount"),
    )


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files of which some line numbers landed more than once, with the
    surplus copies and the spending that a load counts too often.

    Surplus rows are the copies beyond the first of rows equal in file, line
    number and value; ``conflicting_lines`` counts line numbers that landed
    with different values. Only the lines of files with a repeated line
    number are shuffled with their text.
    """
    repeated = lines.groupBy("file", "line_no").count().where("count > 1").select("file").distinct()
    chosen = lines.join(repeated, "file", "left_semi")
    copies = chosen.groupBy("file", "line_no", "value").agg((F.count(F.lit(1)) - 1).alias("surplus"))
    loaded = F.col("reason").isNull()
    zero = F.lit(0).cast("decimal(28,2)")
    per_line = classify_lines(copies).groupBy("file", "line_no").agg(
        F.sum("surplus").alias("surplus"),
        F.sum(F.when(loaded, F.col("surplus")).otherwise(0)).alias("transactions"),
        F.sum(F.when(loaded, F.col("surplus") * F.col("amount"))).alias("amount"),
        F.count(F.lit(1)).alias("values"),
    )
    return per_line.groupBy("file").agg(
        F.sum("surplus").alias("surplus_lines"),
        F.sum("transactions").alias("surplus_transactions"),
        F.coalesce(F.sum("amount").cast("decimal(28,2)"), zero).alias("surplus_amount"),
        F.count_if(F.col("values") > 1).alias("conflicting_lines"),
    )


def replay_quarantine(rejected: DataFrame) -> DataFrame:
    """Quarantined lines ``file, line_no, value, reason`` read once more, with
    the typed transaction of each and ``recovered``: whether its only fault was
    a date or an amount in another readable notation. ``reason`` stays the
    first one."""
    again = classify_lines(rejected.withColumnRenamed("reason", "first_reason"), more_notations=True)
    return again.select(
        "file", "line_no", "value", F.col("first_reason").alias("reason"), *TRANSACTION_COLUMNS, F.col("reason").isNull().alias("recovered")
    )


def repair_payees(typed: DataFrame) -> DataFrame:
    """The transactions with missing payee tax ids and names filled in where
    other purchases identify the payee without doubt, and ``repaired``:
    ``tax_id``, ``name`` or ``none``.

    A purchase that lacks one of the two takes the only value seen with the
    other; several candidates leave it as it is. The values to fill in are
    worked out per distinct payee and joined back, one at most for each
    transaction, so a payee that holds many rows can be split over tasks.
    """
    purchase = ~is_withdrawal(F.col("transaction_type"))
    payees = typed.where(purchase).select("payee_tax_id", "payee_name").distinct()
    known = payees.where((F.col("payee_tax_id") != MISSING) & (F.col("payee_name") != MISSING))

    def fills(given: str, wanted: str, repaired: str) -> DataFrame:
        only = known.groupBy(given).agg(F.min(wanted).alias("fill"), F.max(wanted).alias("_most"))
        return only.where(F.col("fill") == F.col("_most")).select(
            F.lit(repaired).alias("_lacks"), F.col(given).alias("_given"), "fill"
        )

    fill = fills("payee_name", "payee_tax_id", "tax_id").unionAll(fills("payee_tax_id", "payee_name", "name"))
    no_tax_id, no_name = F.col("payee_tax_id") == MISSING, F.col("payee_name") == MISSING
    lacks = F.when(purchase & no_tax_id & ~no_name, "tax_id").when(purchase & no_name & ~no_tax_id, "name")
    # Rows that lack nothing match nothing; they are spread by their cardholder.
    given = F.when(F.col("_lacks") == "tax_id", F.col("payee_name")).when(F.col("_lacks") == "name", F.col("payee_tax_id"))
    asked = typed.withColumn("_lacks", lacks).withColumn("_given", given.otherwise(F.col("cardholder_id")))
    found = asked.join(fill, ["_lacks", "_given"], "left").withColumn(
        "repaired", F.when(F.col("fill").isNotNull(), F.col("_lacks")).otherwise("none")
    )
    final = found.withColumns(
        {
            "payee_tax_id": F.when(F.col("repaired") == "tax_id", F.col("fill")).otherwise(F.col("payee_tax_id")),
            "payee_name": F.when(F.col("repaired") == "name", F.col("fill")).otherwise(F.col("payee_name")),
        }
    )
    new_id = hash_key(payee_key(F.col("payee_tax_id"), F.col("payee_name")))
    final = final.withColumn("payee_id", F.when(F.col("repaired") == "none", F.col("payee_id")).otherwise(new_id))
    return final.select(*TRANSACTION_COLUMNS, "repaired")


def undisclosed_spend(lines: DataFrame, secrecy_phrase: str = SECRECY_PHRASE) -> DataFrame:
    """Per agency and statement year: all card spending, and the parts that are
    secret or name no cardholder, which the typed transactions can't show.

    Every line with 15 fields and readable codes and amount counts, whatever
    its date. A secret line counts as secret even if it names no cardholder.
    """
    base = _split_once(lines.select("value"), fold_case(strip_quotes(F.col("value"))))
    text = F.col("_text")
    rows = base.where(~text.startswith(HEADER_PREFIX) & ~is_blank(text) & (F.col("_n") >= N_FIELDS))
    kind = F.when(has_phrase(text, secrecy_phrase), "secret").when(_trimmed("cardholder_tax_id") == "", "unnamed")
    read = _materialise(
        rows.select(
            *[parse_code(_trimmed(name)).alias(name) for name in CODE_COLUMNS],
            parse_amount(_trimmed("amount")).alias("amount"),
            kind.alias("kind"),
        )
    )
    counted = read.dropna(subset=[*CODE_COLUMNS, "amount"])
    zero = F.lit(0).cast("decimal(28,2)")
    parts = []
    for name in ("secret", "unnamed"):
        of_kind = F.col("kind") == name
        parts.append(F.count_if(of_kind).alias(f"{name}_transactions"))
        parts.append(F.coalesce(F.sum(F.when(of_kind, F.col("amount"))), zero).alias(f"{name}_amount"))
    totals = counted.groupBy("parent_agency_code", "agency_code", "statement_year").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"), *parts
    )
    hidden = (F.col("secret_amount") + F.col("unnamed_amount")).cast("double")
    return totals.withColumn("undisclosed_share", F.try_divide(hidden, F.col("amount").cast("double")))
