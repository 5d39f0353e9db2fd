"""The nightly refresh: every load and report, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import procurement as pr
from spendlake.operators import profiling
from spendlake.operators import statements as st
from spendlake.plans import analytics
from spendlake.plans.landing import landed_archives, landed_ledger, run_incremental_archive_load
from spendlake.plans.procurement import responses, run_tender_upsert
from spendlake.plans.statements import run_statement_load
from spendlake.sources import sinks
from spendlake.sources.storage import exists, run_folder, staged
from spendlake.sources.tables import statement_lines


# Reports refreshed every night from the stored transaction table.
REPORTS = [
    "monthly_agency_spend",
    "unit_spend_summary",
    "top_payees_by_agency",
    "withdrawal_share_by_unit",
    "cardholder_directory",
    "payee_directory",
    "duplicate_transactions",
    "late_transactions",
    "split_purchases",
]


def _append_new(documents: DataFrame, path: str) -> DataFrame:
    """Append the documents that the collection at ``path`` doesn't hold yet; returns them."""
    spark = documents.sparkSession
    if exists(spark, path):
        stored = sinks.read_collection(spark, path)
        keys = ["crawl", "page_offset", "pos", "fetched_at" if "fetched_at" in stored.columns else "doc"]
        same = [documents[key].eqNullSafe(stored[key]) for key in keys]
        documents = documents.join(stored, same, "left_anti")
    added = staged(documents, "new_documents")
    sinks.append_parquet(added, path)
    return added


def run_nightly_refresh(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the whole refresh into ``output`` and return one row per step
    with its output folder and row count.

    1. ``archives``   - incremental archive load against ``ledger/`` (seeded
       from the landed ledger on the first run);
    2. ``statements`` - typed load of the extracted lines, its JSON export
       and quarantine;
    3. ``quality``    - rule counts, raw and clean profiles, per-file
       reconciliation;
    4. ``reports``    - spending and audit reports, read from the stored
       transaction table of step 2;
    5. ``collections``- agency, unit and tender documents that are new, appended;
    6. ``tenders``    - the keyed tender table, into which the new ones are merged.
    """
    steps: list[tuple[str, str, int]] = []

    ledger_path = f"{output}/ledger"
    if not exists(spark, ledger_path):
        landed_ledger(spark, data_dir).write.mode("overwrite").parquet(ledger_path)
    loaded = run_incremental_archive_load(landed_archives(spark, data_dir), ledger_path, f"{output}/archives")
    steps.append(("archive_load", f"{output}/archives/transactions", loaded.count()))

    lines = statement_lines(spark, data_dir)
    paths = run_statement_load(lines, f"{output}/statements")
    steps.append(("statement_load", paths["transactions"], sinks.read_transactions(spark, paths["transactions"]).count()))

    raw = st.raw_transactions(lines)
    clean = st.clean_transactions(lines)
    reports = {
        "quality_report": profiling.quality_report(raw),
        "raw_profile": profiling.profile(raw),
        "clean_profile": profiling.profile(clean),
        "file_reconciliation": st.file_reconciliation(lines),
    }
    for name, df in reports.items():
        path = f"{output}/quality/{name}"
        df.write.mode("overwrite").parquet(path)
        steps.append((name, path, spark.read.parquet(path).count()))

    # Reports read the stored table just written: the lines are parsed once.
    stored = paths["transactions"]
    for name in REPORTS:
        path = f"{output}/reports/{name}"
        getattr(analytics, name)(spark, data_dir, transactions=stored).write.mode("overwrite").parquet(path)
        steps.append((name, path, spark.read.parquet(path).count()))

    r = responses(spark, data_dir)
    collections = {
        "orgaos": pr.agency_load(r),
        "uasgs": pr.unit_load(r, 0),
        "licitacoes": pr.tender_load(r),
    }
    for name, df in collections.items():
        path = f"{output}/collections/{name}"
        added = _append_new(df, path)
        steps.append((f"{name}_append", path, spark.read.parquet(path).count()))

    tenders = run_tender_upsert(spark, added, f"{output}/tenders")  # the last collection is that of the tenders
    steps.append(("tender_upsert", f"{output}/tenders", tenders.count()))

    return spark.createDataFrame(steps, "step string, output string, rows bigint")


def nightly_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the nightly refresh into ``output`` (a new run folder by default)."""
    return run_nightly_refresh(spark, data_dir, output or run_folder(spark, "nightly_refresh"))
