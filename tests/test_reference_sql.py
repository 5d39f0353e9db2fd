"""Each Spark job against its DuckDB reference SQL, on the landed tables."""

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import pytest

from spendlake.plans import analytics, landing, procurement, statements
from spendlake.streaming import bursts
from spendlake.streaming import statements as stream_statements
from spendlake.streaming import tenders as stream_tenders

TABLES = ["statement_lines", "statement_archives", "load_ledger", "api_responses"]

CASES = {
    "statement_load": (statements.statement_load, statements.TYPED_TRANSACTIONS_SQL),
    "rejected_lines": (statements.rejected_lines, statements.REJECTED_LINES_SQL),
    "raw_transactions": (statements.raw_transactions, statements.RAW_TRANSACTIONS_SQL),
    "clean_transactions": (statements.clean_transactions, statements.CLEAN_TRANSACTIONS_SQL),
    "file_reconciliation": (statements.file_reconciliation, statements.FILE_RECONCILIATION_SQL),
    "relanded_files": (statements.relanded_files, statements.RELANDED_FILES_SQL),
    "undisclosed_spend": (statements.undisclosed_spend, statements.UNDISCLOSED_SPEND_SQL),
    "payee_repair": (statements.payee_repair, statements.PAYEE_REPAIR_SQL),
    "quarantine_recovery": (statements.quarantine_recovery, statements.QUARANTINE_RECOVERY_SQL),
    "quality_report": (statements.quality_report, statements.QUALITY_REPORT_SQL),
    "raw_profile": (statements.raw_profile, statements.RAW_PROFILE_SQL),
    "clean_profile": (statements.clean_profile, statements.CLEAN_PROFILE_SQL),
    "statement_stream_load": (stream_statements.statement_stream_load, statements.TYPED_TRANSACTIONS_SQL),
    "streaming_agency_spend": (stream_statements.streaming_agency_spend, analytics.MONTHLY_AGENCY_SPEND_SQL),
    "card_use_bursts": (bursts.card_use_bursts, analytics.CARD_USE_BURSTS_SQL),
    "archive_download_plan": (landing.archive_download_plan, landing.ARCHIVE_DOWNLOAD_PLAN_SQL),
    "ledger_status": (landing.ledger_status, landing.LEDGER_STATUS_SQL),
    "tender_stream_dedup": (stream_tenders.tender_stream_dedup, procurement.TENDER_UPSERT_SQL),
    "tender_pages_compaction": (stream_tenders.tender_pages_compaction, procurement.TENDER_PAGES_COMPACTION_SQL),
}
for _name in [
    "monthly_agency_spend",
    "unit_spend_summary",
    "cardholder_monthly_spend",
    "top_payees_by_agency",
    "withdrawal_share_by_unit",
    "duplicate_transactions",
    "late_transactions",
    "split_purchases",
    "weekend_purchases",
    "amount_outliers",
    "agency_yearly_change",
    "cardholder_running_spend",
    "cardholders_multi_unit",
    "cardholder_payee_pairs",
    "payee_concentration",
    "statement_month_gaps",
    "org_directory",
    "id_collisions",
    "tax_id_name_conflicts",
    "cardholder_directory",
    "payee_directory",
    "spend_network_rank",
    "payee_entity_groups",
    "withdrawal_limit_breaches",
    "audit_worklist",
]:
    CASES[_name] = (getattr(analytics, _name), getattr(analytics, _name.upper() + "_SQL"))
for _name in [
    "agency_load",
    "unit_load",
    "tender_load",
    "tender_upsert",
    "unit_tenders",
    "unit_lookup",
    "tenders_since",
    "crawl_progress",
    "crawl_gaps",
    "failed_responses",
    "units_without_tenders",
    "orphan_tenders",
    "tenders_by_unit_month",
    "agency_tender_rollup",
    "tender_status_changes",
    "agency_cards_and_tenders",
    "tender_agency_as_of",
]:
    CASES[_name] = (getattr(procurement, _name), getattr(procurement, _name.upper() + "_SQL"))


def normalise(value):
    if isinstance(value, str) and value[:1] in "{[":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row):
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=sort_key)


def same(left, right):
    if len(left) != len(right):
        return False
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    got, want = rows(df.collect()), rows(expected.fetchall())
    assert same(got, want), (got[:3], want[:3])
