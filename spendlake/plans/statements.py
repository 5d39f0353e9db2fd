"""Statement-line jobs: the typed load, its quarantine and the profiles.

Every function takes the Spark session and the folder holding the landed
tables (``statement_lines.parquet`` ...) and returns a DataFrame. The load
job also writes its outputs (see ``run_statement_load``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.operators import profiling
from spendlake.operators import statements as st
from spendlake.sources import sinks
from spendlake.sources.storage import exists, run_folder, staged
from spendlake.sources.tables import statement_lines

QUARANTINE_SCHEMA = T.StructType().add("file", "string").add("line_no", "long").add("value", "string").add("reason", "string")
RECOVERED_SCHEMA = T.StructType([*QUARANTINE_SCHEMA, *st.TRANSACTION_SCHEMA])


def typed(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """The typed transactions: read from a stored table written by
    ``statement_load`` when ``transactions`` names one (the lines are then
    not parsed again, and filters on statement_year prune partitions),
    otherwise typed from the landed statement lines."""
    if transactions:
        return sinks.read_transactions(spark, transactions)
    return st.typed_transactions(statement_lines(spark, data_dir))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.raw_transactions(statement_lines(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.clean_transactions(statement_lines(spark, data_dir))


def run_statement_load(lines: DataFrame, output: str, export: bool = True) -> dict[str, str]:
    """Load statement lines into ``output``, replacing what is there:

    * ``transactions/``      Parquet, partitioned by origin and statement year;
    * ``transactions_json/`` JSON lines with the same rows, exported from
      the Parquet table (the lines are not parsed again); a job that goes on to
      change the table leaves out this ``export`` and writes its own at the end;
    * ``rejected_lines/``    Parquet quarantine with the reason of each line.

    The lines are read in two narrow passes, one for the typed rows and one
    for the quarantine, which needs no keys; no copy of them is kept.
    """
    paths = {
        "transactions": f"{output}/transactions",
        "transactions_json": f"{output}/transactions_json",
        "rejected_lines": f"{output}/rejected_lines",
    }
    classified = st.classify_lines(lines)
    loaded = classified.where("reason is null").select(*st.TRANSACTION_COLUMNS, F.lit(sinks.LOADED).alias(sinks.ORIGIN))
    sinks.write_partitioned(loaded, paths["transactions"], sinks.ORIGIN, sinks.PARTITION_COLUMN)
    if exists(lines.sparkSession, recovered := f"{output}/recovered_lines"):
        # Lines recovered from an earlier load's quarantine went with its transactions.
        lines.sparkSession.createDataFrame([], RECOVERED_SCHEMA).write.mode("overwrite").parquet(recovered)
    rejected = classified.where("reason is not null").select(*lines.columns, "reason")
    rejected.write.mode("overwrite").parquet(paths["rejected_lines"])
    if export:
        stored = sinks.read_transactions(lines.sparkSession, paths["transactions"])
        sinks.write_json(stored, paths["transactions_json"])
    return paths


def statement_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flagship job: statement lines to the typed transaction table, written
    as year-partitioned Parquet plus a JSON-lines export and a quarantine;
    returns the stored table. ``output`` defaults to a new run folder under
    the session's checkpoint folder."""
    output = output or run_folder(spark, "statement_load")
    paths = run_statement_load(statement_lines(spark, data_dir), output)
    return sinks.read_transactions(spark, paths["transactions"])


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every line the load leaves out, with its first reason."""
    return st.rejected_lines(statement_lines(spark, data_dir))


def quarantine_recovery(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Recover rejected lines whose only fault is a date or an amount in
    another readable notation; returns them with their file and line number.

    ``output`` is the folder of a ``statement_load`` (without one, the lines are
    loaded to a new run folder first). The recovered rows join its stored
    transactions and their JSON export, in a partition of their own that every
    run replaces; the other lines stay in ``rejected_lines/`` with their reason.
    ``recovered_lines/`` keeps the recovered lines as they landed, so a rerun,
    also one after a run that broke off, adds none twice and loses none.
    """
    output = output or run_folder(spark, "quarantine_recovery")
    if not exists(spark, f"{output}/rejected_lines"):
        run_statement_load(statement_lines(spark, data_dir), output, export=False)
    waiting = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output}/rejected_lines")
    recovered_path, table = f"{output}/recovered_lines", f"{output}/transactions"
    if exists(spark, recovered_path):
        earlier = spark.read.schema(RECOVERED_SCHEMA).parquet(recovered_path).select(*waiting.columns)
        # A run that broke off may have left lines in both places.
        waiting = waiting.unionAll(earlier.join(waiting, ["file", "line_no", "value"], "left_anti").select(*waiting.columns))
    replayed = staged(st.replay_quarantine(waiting), "quarantine_replay")
    recovered = replayed.where("recovered")
    recovered.drop("recovered").write.mode("overwrite").parquet(recovered_path)
    sinks.write_partitioned(recovered.select(*st.TRANSACTION_COLUMNS), f"{table}/{sinks.ORIGIN}={sinks.RECOVERED}")
    replayed.where("not recovered").select(*waiting.columns).write.mode("overwrite").parquet(f"{output}/rejected_lines")
    sinks.write_json(sinks.read_transactions(spark, table), f"{output}/transactions_json")
    stored = spark.read.schema(RECOVERED_SCHEMA).parquet(recovered_path)
    return stored.select("file", "line_no", *st.TRANSACTION_COLUMNS)


def payee_repair(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """The transactions, with missing payee tax ids and names filled in from
    other purchases that identify the payee without doubt."""
    rows = typed(spark, data_dir, transactions)
    return st.repair_payees(rows if transactions else staged(rows, "payee_repair"))


def undisclosed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and year, how much card spending is secret or names no cardholder."""
    return st.undisclosed_spend(statement_lines(spark, data_dir))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 17-string table profiled before cleaning."""
    return raw(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned 17-string table profiled after cleaning."""
    return clean(spark, data_dir)


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extracted file: lines read, loaded and rejected per reason."""
    return st.file_reconciliation(statement_lines(spark, data_dir))


def relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than once, wholly or in part, and the spending
    that the loaded totals therefore count too often."""
    return st.relanded_files(statement_lines(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality rule counts R1-R13 on the raw table."""
    return profiling.quality_report(raw(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column summary of all 17 raw columns in one pass."""
    return profiling.profile(raw(spark, data_dir))


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column summary of all 17 clean columns in one pass."""
    return profiling.profile(clean(spark, data_dir))


def first_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw cash-withdrawal row, the first spot check of a load."""
    return profiling.first_withdrawal(raw(spark, data_dir))


# Reference SQL (DuckDB) for the statement queries, over the landed tables
# registered as views under their names. An independent statement of the
# same rules, used to test the Spark plans above.

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _sql_fields(parts: str) -> str:
    """f0..f14: the trimmed fields of a split line (1-based DuckDB lists)."""
    return ",\n       ".join(_TRIM.format(f"{parts}[{i + 1}]") + f" AS f{i}" for i in range(15))


_SQL_CODE_OK = " AND ".join(
    f"(regexp_full_match(f{i}, '[+-]?[0-9]+') AND TRY_CAST(f{i} AS INTEGER) IS NOT NULL)" for i in (0, 2, 4, 6, 7)
)

CLASSIFIED_LINES_SQL = f"""
SELECT file, line_no, value,
       CASE WHEN starts_with(t, 'C') THEN 'header'
            WHEN regexp_full_match(t, '[\\x00-\\x20]*') THEN 'blank'
            WHEN contains(t, 'INFORMAÇÕES PROTEGIDAS POR SIGILO, NOS TERMOS DA LEGISLAÇÃO') THEN 'confidential'
            WHEN len(p) < 15 THEN 'short_row'
            WHEN f8 = '' THEN 'no_cardholder'
            WHEN NOT ({_SQL_CODE_OK}) THEN 'bad_code'
            WHEN NOT (regexp_full_match(f11, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                      AND try_strptime(f11, '%d/%m/%Y') IS NOT NULL) THEN 'bad_date'
            WHEN NOT (regexp_full_match(amount_text, '[+-]?[0-9]+(\\.[0-9]+)?')
                      AND TRY_CAST(amount_text AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_amount'
       END AS reason,
       ltrim(md5(f8 || replace(f9, ' ', '')), '0') AS cardholder_id,
       ltrim(md5(payee_tax_id || replace(payee_name, ' ', '')), '0') AS payee_id,
       TRY_CAST(f0 AS INTEGER) AS parent_agency_code, f1 AS parent_agency_name,
       TRY_CAST(f2 AS INTEGER) AS agency_code, f3 AS agency_name,
       TRY_CAST(f4 AS INTEGER) AS unit_code, f5 AS unit_name,
       TRY_CAST(f6 AS INTEGER) AS statement_year, TRY_CAST(f7 AS INTEGER) AS statement_month,
       f8 AS cardholder_tax_id, f9 AS cardholder_name, f10 AS transaction_type,
       CAST(try_strptime(f11, '%d/%m/%Y') AS DATE) AS transaction_date,
       payee_tax_id, payee_name,
       TRY_CAST(amount_text AS DECIMAL(18,2)) AS amount,
       f0, f2, f4, f6, f7, f11, f12, f13, f14, amount_text, p
FROM (
  SELECT *,
         CASE WHEN contains(f10, 'SAQUE') THEN 'OP00' WHEN f12 = '' THEN 'FALTANDO' ELSE f12 END AS payee_tax_id,
         CASE WHEN contains(f10, 'SAQUE') THEN 'SAQUE' WHEN f13 = '' THEN 'FALTANDO' ELSE f13 END AS payee_name,
         CASE WHEN f14 = '' THEN '0' ELSE replace(f14, ',', '.') END AS amount_text
  FROM (
    SELECT file, line_no, value, t, p,
       {_sql_fields("p")}
    FROM (
      SELECT file, line_no, value, t, string_split(t, chr(9)) AS p
      FROM (SELECT file, line_no, value, upper(replace(replace(value, '"', ''), '''', '')) AS t
            FROM statement_lines)
    )
  )
)
"""

TRANSACTION_COLUMNS_SQL = ", ".join(st.TRANSACTION_COLUMNS)

# The typed transactions, as a CTE body other reference queries build on.
TYPED_TRANSACTIONS_SQL = (
    f"SELECT {TRANSACTION_COLUMNS_SQL} FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL"
)

REJECTED_LINES_SQL = f"SELECT file, line_no, value, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL"

CLEAN_TRANSACTIONS_SQL = f"""
SELECT cardholder_id, payee_id, f0 AS parent_agency_code, parent_agency_name, f2 AS agency_code, agency_name,
       f4 AS unit_code, unit_name, f6 AS statement_year, f7 AS statement_month, cardholder_tax_id,
       cardholder_name, transaction_type, f11 AS transaction_date, payee_tax_id, payee_name,
       amount_text AS amount
FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IS NULL OR reason IN ('bad_code', 'bad_date', 'bad_amount')
"""

RAW_TRANSACTIONS_SQL = f"""
SELECT f8 || replace(f9, ' ', '') AS cardholder_id,
       CASE WHEN contains(f10, 'SAQUE') THEN 'OP00SAQUE'
            ELSE p[13] || {_TRIM.format("replace(p[14], ' ', '')")} END AS payee_id,
       f0 AS parent_agency_code, f1 AS parent_agency_name, f2 AS agency_code, f3 AS agency_name,
       f4 AS unit_code, f5 AS unit_name, f6 AS statement_year, f7 AS statement_month,
       f8 AS cardholder_tax_id, f9 AS cardholder_name, f10 AS transaction_type, f11 AS transaction_date,
       CASE WHEN contains(f10, 'SAQUE') THEN 'OP00' ELSE p[13] END AS payee_tax_id,
       CASE WHEN contains(f10, 'SAQUE') THEN 'SAQUE' ELSE p[14] END AS payee_name,
       CASE WHEN f14 = '' THEN '0' ELSE replace(f14, ',', '.') END AS amount
FROM (
  SELECT p, {_sql_fields("p")}
  FROM (SELECT string_split(upper(value), chr(9)) AS p FROM statement_lines
        WHERE NOT starts_with(value, 'C') AND NOT regexp_full_match(value, '[\\x00-\\x20]*'))
  WHERE len(p) >= 15
)
"""

FILE_RECONCILIATION_SQL = f"""
SELECT file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(reason IS NULL) AS BIGINT) AS loaded,
       {", ".join(f"CAST(count_if(reason = '{r}') AS BIGINT) AS {r}" for r in st.REASONS)},
       CAST(coalesce(sum(CASE WHEN reason IS NULL THEN amount END), 0) AS DECIMAL(28,2)) AS amount
FROM ({CLASSIFIED_LINES_SQL})
GROUP BY file
"""

RELANDED_FILES_SQL = f"""
WITH copies AS (
  SELECT file, line_no, value, any_value(reason) AS reason, any_value(amount) AS amount, count(*) - 1 AS surplus
  FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file, line_no, value)
SELECT file, CAST(sum(surplus) AS BIGINT) AS surplus_lines,
       CAST(coalesce(sum(surplus) FILTER (reason IS NULL), 0) AS BIGINT) AS surplus_transactions,
       CAST(coalesce(sum(surplus * amount) FILTER (reason IS NULL), 0) AS DECIMAL(28,2)) AS surplus_amount,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS conflicting_lines
FROM copies GROUP BY file
HAVING sum(surplus + 1) > count(DISTINCT line_no)
"""

PAYEE_REPAIR_SQL = f"""
WITH rows AS ({TYPED_TRANSACTIONS_SQL}),
known AS (SELECT DISTINCT payee_tax_id AS tax_id, payee_name AS name FROM rows
          WHERE NOT contains(transaction_type, 'SAQUE') AND payee_tax_id <> 'FALTANDO' AND payee_name <> 'FALTANDO'),
by_name AS (SELECT name, any_value(tax_id) AS new_tax_id FROM known GROUP BY name HAVING count(*) = 1),
by_tax_id AS (SELECT tax_id, any_value(name) AS new_name FROM known GROUP BY tax_id HAVING count(*) = 1),
filled AS (
  SELECT rows.*, NOT contains(transaction_type, 'SAQUE') AS purchase, new_tax_id, new_name,
         CASE WHEN purchase AND payee_tax_id = 'FALTANDO' AND payee_name <> 'FALTANDO' AND new_tax_id IS NOT NULL THEN 'tax_id'
              WHEN purchase AND payee_name = 'FALTANDO' AND payee_tax_id <> 'FALTANDO' AND new_name IS NOT NULL THEN 'name'
              ELSE 'none' END AS repaired,
         CASE repaired WHEN 'tax_id' THEN new_tax_id ELSE payee_tax_id END AS final_tax_id,
         CASE repaired WHEN 'name' THEN new_name ELSE payee_name END AS final_name
  FROM rows LEFT JOIN by_name ON payee_name = by_name.name LEFT JOIN by_tax_id ON payee_tax_id = by_tax_id.tax_id)
SELECT * EXCLUDE (purchase, new_tax_id, new_name, repaired, final_tax_id, final_name)
         REPLACE (ltrim(md5(final_tax_id || replace(final_name, ' ', '')), '0') AS payee_id,
                  final_tax_id AS payee_tax_id, final_name AS payee_name),
       repaired
FROM filled"""

QUARANTINE_RECOVERY_SQL = f"""
SELECT * EXCLUDE (reason, iso_date, grouped_amount, f11, f14, amount_text, codes_ok, strict_date, strict_amount)
         REPLACE (coalesce(strict_date, iso_date) AS transaction_date, coalesce(strict_amount, grouped_amount) AS amount)
FROM (
  SELECT file, line_no, {TRANSACTION_COLUMNS_SQL}, reason, f11, f14, amount_text, {_SQL_CODE_OK} AS codes_ok,
         CASE WHEN regexp_full_match(f11, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN transaction_date END AS strict_date,
         CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN amount END AS strict_amount,
         CASE WHEN regexp_full_match(f11, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(f11, '%Y-%m-%d') AS DATE) END AS iso_date,
         CASE WHEN regexp_full_match(f14, '[+-]?[0-9]{{1,3}}(\\.[0-9]{{3}})+(,[0-9]+)?')
              THEN TRY_CAST(replace(replace(f14, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS grouped_amount
  FROM ({CLASSIFIED_LINES_SQL}))
WHERE reason IN ('bad_date', 'bad_amount')
  AND coalesce(strict_date, iso_date) IS NOT NULL AND coalesce(strict_amount, grouped_amount) IS NOT NULL"""

UNDISCLOSED_SPEND_SQL = f"""
WITH counted AS (
  SELECT parent_agency_code, agency_code, statement_year, amount,
         CASE WHEN contains(nfc_normalize(upper(replace(replace(value, '"', ''), '''', ''))),
                            'INFORMAÇÕES PROTEGIDAS POR SIGILO, NOS TERMOS DA LEGISLAÇÃO') THEN 'secret'
              WHEN cardholder_tax_id = '' THEN 'unnamed' ELSE 'disclosed' END AS kind
  FROM ({CLASSIFIED_LINES_SQL})
  WHERE coalesce(reason, '') NOT IN ('header', 'blank') AND len(p) >= 15 AND {_SQL_CODE_OK}
    AND regexp_full_match(amount_text, '[+-]?[0-9]+(\\.[0-9]+)?') AND amount IS NOT NULL),
totals AS (
  SELECT parent_agency_code, agency_code, statement_year, CAST(count(*) AS BIGINT) AS transactions,
         CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
         CAST(count_if(kind = 'secret') AS BIGINT) AS secret_transactions,
         CAST(coalesce(sum(amount) FILTER (kind = 'secret'), 0) AS DECIMAL(28,2)) AS secret_amount,
         CAST(count_if(kind = 'unnamed') AS BIGINT) AS unnamed_transactions,
         CAST(coalesce(sum(amount) FILTER (kind = 'unnamed'), 0) AS DECIMAL(28,2)) AS unnamed_amount
  FROM counted GROUP BY ALL)
SELECT *, CAST(secret_amount + unnamed_amount AS DOUBLE) / nullif(CAST(amount AS DOUBLE), 0) AS undisclosed_share
FROM totals"""

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, CAST(count_if({pred}) AS BIGINT) AS n FROM ({RAW_TRANSACTIONS_SQL})"
    for rule, pred in profiling.QUALITY_RULES.items()
)


def _profile_sql(table_sql: str) -> str:
    number = (
        "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
        "THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END"
    )
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS count, avg({number.format(c=c)}) AS mean, "
        f"stddev_samp({number.format(c=c)}) AS stddev, min({c}) AS min, max({c}) AS max FROM ({table_sql})"
        for c in st.TRANSACTION_COLUMNS
    )


RAW_PROFILE_SQL = _profile_sql(RAW_TRANSACTIONS_SQL)
CLEAN_PROFILE_SQL = _profile_sql(CLEAN_TRANSACTIONS_SQL)
