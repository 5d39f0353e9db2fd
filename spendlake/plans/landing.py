"""Landing-folder jobs: archive expansion and loads, the load ledger, and
year-partition refreshes of the stored transaction table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.operators import landing
from spendlake.operators.statements import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from spendlake.plans.statements import run_statement_load, typed
from spendlake.sources import archives as arc
from spendlake.sources import sinks
from spendlake.sources.storage import exists, run_folder, staged
from spendlake.sources.tables import LOAD_LEDGER, STATEMENT_ARCHIVES, read_table, statement_lines

ARCHIVE_COLUMNS = ["path", "modification_time", "length", "content"]
LEDGER_COLUMNS = ["run_id", "path", "status", "started_at", "finished_at"]


def landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed archive files."""
    return read_table(spark, data_dir, STATEMENT_ARCHIVES, ARCHIVE_COLUMNS)


def landed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAD_LEDGER, LEDGER_COLUMNS)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired text lines of every landed ZIP archive and member."""
    return arc.archive_lines(landed_archives(spark, data_dir))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file: archive or not, readable, members, lines, bytes."""
    return arc.archive_inventory(landed_archives(spark, data_dir))


def archive_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the archive load: every archive line left out, with its
    archive, member, line number, text and first reason."""
    return landing.archive_rejected_lines(landed_archives(spark, data_dir))


def archive_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive and member: lines read, loaded and rejected per reason,
    and the loaded amount, so every archive load can be audited."""
    from spendlake.operators.statements import file_reconciliation

    return file_reconciliation(arc.archive_lines(landed_archives(spark, data_dir)), keys=("path", "member"))


def archive_download_plan(
    spark: SparkSession, data_dir: str, first_year: int = 2013, last_year: int = 2016, prefix: str = "cpgf_"
) -> DataFrame:
    """Expected monthly archives for a year range against the landing folder."""
    paths = read_table(spark, data_dir, STATEMENT_ARCHIVES, ["path"])
    return landing.archive_download_plan(spark, paths, first_year, last_year, prefix)


def archive_fetch_list(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2013,
    last_year: int = 2016,
    prefix: str = "cpgf_",
    url_template: str = "https://arquivos.example/downloads.asp?a={year}&m={month}&consulta=CPGF",
) -> DataFrame:
    """Monthly archives to download, or to download again because they are damaged."""
    return landing.archive_fetch_list(spark, landed_archives(spark, data_dir), first_year, last_year, prefix, url_template)


def ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state of each landed archive according to the run ledger."""
    paths = read_table(spark, data_dir, STATEMENT_ARCHIVES, ["path", "modification_time"])
    return landing.ledger_status(paths, landed_ledger(spark, data_dir))


def run_archive_load(archives: DataFrame, output: str) -> dict[str, str]:
    """Expand archives and load their lines into ``output``:

    * ``contents/``          staged archive lines and damaged members, written
      once so the ZIP expansion runs once per archive and the plan's lineage
      starts from files, not from Python output;
    * ``transactions/``      typed rows with their archive path, Parquet
      partitioned by statement year;
    * ``transactions_json/`` JSON-lines export of the same rows;
    * ``rejected_lines/``    quarantine with path, member, line_no, reason.
    """
    spark = archives.sparkSession
    paths = {name: f"{output}/{name}" for name in ("contents", "transactions", "transactions_json", "rejected_lines")}
    contents = write_contents(archives, paths["contents"])
    sinks.write_partitioned(loaded_rows(contents), paths["transactions"])
    landing.rejected_contents(contents).write.mode("overwrite").parquet(paths["rejected_lines"])
    sinks.write_json(read_archive_transactions(spark, paths["transactions"]), paths["transactions_json"])
    return paths


def write_contents(archives: DataFrame, path: str) -> DataFrame:
    """Write the archives' lines and damages to ``path`` and read them back."""
    arc.archive_contents(archives).write.mode("overwrite").parquet(path)
    return archives.sparkSession.read.schema(arc.CONTENT_SCHEMA).parquet(path)


def loaded_rows(contents: DataFrame) -> DataFrame:
    """The typed transactions of archive contents, with their archive path."""
    classified = landing.classify_lines(contents.where("damage is null").drop("damage"))
    return classified.where("reason is null").select("path", *TRANSACTION_COLUMNS)


def read_archive_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Stored archive-load rows in published order (path, then the 17 columns)."""
    return spark.read.schema(loaded_schema()).parquet(path).select("path", *TRANSACTION_COLUMNS)


def archive_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """End-to-end load from the landing folder: archives to typed rows,
    written as year-partitioned Parquet and JSON lines; returns the stored rows."""
    output = output or run_folder(spark, "archive_load")
    paths = run_archive_load(landed_archives(spark, data_dir), output)
    return read_archive_transactions(spark, paths["transactions"])


def load_landing_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load every ZIP archive under a landing folder (read with the binary
    file source, a file or more per task) into ``output``; returns the
    stored rows."""
    paths = run_archive_load(arc.read_archive_folder(spark, folder), output)
    return read_archive_transactions(spark, paths["transactions"])


LEDGER_SCHEMA = "run_id bigint, path string, status string, started_at timestamp, finished_at timestamp"


def loaded_schema() -> T.StructType:
    """Schema of archive-load rows: the archive path, then the 17 columns."""
    return T.StructType([T.StructField("path", T.StringType())] + TRANSACTION_SCHEMA.fields)


def run_incremental_archive_load(
    archives: DataFrame, ledger_path: str, output: str, run_id: int | None = None
) -> DataFrame:
    """Load only the archives that are due according to the ledger at
    ``ledger_path`` (a Parquet table of ledger rows, appended to).

    A run appends a ``running`` ledger row per due archive and writes what it
    loads to a partition of its own, ``run_id=<n>``, of
    ``output/transactions`` and ``output/rejected_lines``. It then appends a
    ``done`` row per archive, or ``failed`` for one that is unreadable or has
    a damaged member, and for all if the load raised. Earlier runs are never
    touched: ``current_archive_transactions`` reads, per archive path, the
    rows of its latest ``done`` run. A rerun after a stop finds the
    unfinished and failed archives still due. Returns the rows of the
    archives that this run loaded.
    """
    spark = archives.sparkSession
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    if exists(spark, ledger_path):
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    if run_id is None:
        run_id = (ledger.agg(F.max("run_id")).first()[0] or 0) + 1
    due = staged(landing.due_archives(archives, ledger).select("path", F.current_timestamp().alias("started_at")), "due")
    if due.isEmpty():
        return spark.createDataFrame([], loaded_schema())

    def record(rows: DataFrame, finished_at: Column) -> None:
        columns = ["run_id", "path", "status", "started_at", "finished_at"]
        rows = rows.withColumns({"run_id": F.lit(run_id).cast("bigint"), "finished_at": finished_at.cast("timestamp")})
        sinks.append_parquet(rows.select(*columns), ledger_path)

    record(due.withColumn("status", F.lit("running")), F.lit(None))
    try:
        contents = write_contents(archives.join(due, "path", "left_semi"), f"{output}/contents/run_id={run_id}")
        loaded_rows(contents).write.mode("overwrite").parquet(f"{output}/transactions/run_id={run_id}")
        landing.rejected_contents(contents).write.mode("overwrite").parquet(f"{output}/rejected_lines/run_id={run_id}")
    except Exception:
        record(due.withColumn("status", F.lit("failed")), F.current_timestamp())
        raise
    damaged = contents.where("damage is not null").select("path").distinct().withColumn("damaged", F.lit(True))
    outcome = F.when(F.col("damaged"), "failed").otherwise("done")
    record(due.join(damaged, "path", "left").withColumn("status", outcome), F.current_timestamp())
    loaded = spark.read.schema(loaded_schema()).parquet(f"{output}/transactions/run_id={run_id}")
    return loaded.join(damaged, "path", "left_anti").select("path", *TRANSACTION_COLUMNS)


def current_archive_transactions(spark: SparkSession, ledger_path: str, output: str) -> DataFrame:
    """The rows of incremental loads into ``output`` that are current: those
    of each archive path's latest successful run."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where("status = 'done'")
    latest = ledger.groupBy("path").agg(F.max("run_id").alias("run_id"))
    schema = T.StructType([*loaded_schema().fields, T.StructField("run_id", T.LongType())])
    stored = spark.read.schema(schema).parquet(f"{output}/transactions")
    return stored.join(latest, ["path", "run_id"], "left_semi").select("path", *TRANSACTION_COLUMNS)


def incremental_archive_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Restartable load of the archives that are due according to the run
    ledger (never loaded, only failed or unfinished, or modified after their
    last successful load).

    The landed ledger seeds ``output/ledger`` on the first run; each run
    appends its running and done/failed rows there and replaces the output
    of every archive it re-loads. Returns the rows loaded by this run.
    """
    output = output or run_folder(spark, "incremental_archive_load")
    ledger_path = f"{output}/ledger"
    if not exists(spark, ledger_path):
        landed_ledger(spark, data_dir).write.mode("overwrite").parquet(ledger_path)
    return run_incremental_archive_load(landed_archives(spark, data_dir), ledger_path, output)


def archive_year_merge(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Refresh the stored transaction table (the statement-line load) with the
    archive load, overwriting only the statement years the archives contain.

    Writes the statement-line load to ``output/transactions``, then the
    archive rows with dynamic partition overwrite and the JSON export of the
    merged table, which it returns.
    """
    output = output or run_folder(spark, "archive_year_merge")
    table = f"{output}/transactions"
    run_statement_load(statement_lines(spark, data_dir), output, export=False)
    new_rows = landing.archive_load(landed_archives(spark, data_dir)).select(*TRANSACTION_COLUMNS)
    sinks.overwrite_years(new_rows.withColumn(sinks.ORIGIN, F.lit(sinks.LOADED)), table, sinks.ORIGIN, sinks.PARTITION_COLUMN)
    merged = sinks.read_transactions(spark, table)
    sinks.write_json(merged, f"{output}/transactions_json")
    return merged


def archive_merge_changes(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Preview of ``archive_year_merge``: the transactions that would appear,
    vanish or change their number of copies. ``transactions`` names the stored
    table, which is only read; without it the landed lines are typed."""
    new = staged(landing.archive_load(landed_archives(spark, data_dir)).select(*TRANSACTION_COLUMNS), "archive_merge_changes")
    return landing.merge_changes(typed(spark, data_dir, transactions), new)


# Reference SQL (DuckDB) for the landing bookkeeping queries, with their
# default parameters; used to test the plans above.

ARCHIVE_DOWNLOAD_PLAN_SQL = r"""
WITH plan AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
         'cpgf_' || lpad(CAST(y AS VARCHAR), 4, '0') || lpad(CAST(m AS VARCHAR), 2, '0') || '.zip' AS archive
  FROM range(2013, 2017) t(y), range(1, 13) s(m)),
landed AS (SELECT regexp_extract(path, '/([^/]*)$', 1) AS archive, count(*) AS n FROM statement_archives GROUP BY 1)
SELECT year, month, plan.archive, CAST(coalesce(n, 0) AS BIGINT) AS archives, coalesce(n, 0) > 0 AS present
FROM plan LEFT JOIN landed USING (archive)"""

LEDGER_STATUS_SQL = r"""
WITH per AS (
  SELECT path, CAST(count(*) AS BIGINT) AS attempts,
         arg_max(status, (started_at, CASE status WHEN 'done' THEN 3 WHEN 'failed' THEN 2
                                              WHEN 'running' THEN 1 ELSE 0 END)) AS last_status,
         max(CASE WHEN status = 'done' THEN finished_at END) AS last_done
  FROM load_ledger GROUP BY path)
SELECT a.path, coalesce(attempts, 0) AS attempts, last_status, last_done,
       CASE WHEN attempts IS NULL THEN 'never'
            WHEN last_done >= a.modification_time THEN 'loaded'
            WHEN last_done < a.modification_time THEN 'stale'
            ELSE 'unfinished' END AS state
FROM statement_archives a LEFT JOIN per USING (path)
WHERE ends_with(a.path, '.zip')"""
