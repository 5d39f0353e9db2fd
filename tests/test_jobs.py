"""End-to-end jobs over the landed sample tables: writes, merges, reruns."""

import datetime as dt
import io
import zipfile

from spendlake.operators import landing
from spendlake.operators import procurement as pr
from spendlake.plans import landing as landing_jobs
from spendlake.plans import procurement as procurement_jobs
from spendlake.plans import refresh
from spendlake.plans.statements import typed

from conftest import lines_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_archive_year_merge_law(spark, sf001, tmp_path):
    merged = landing_jobs.archive_year_merge(spark, sf001, str(tmp_path / "merge"))
    new = landing.archive_load(landing_jobs.landed_archives(spark, sf001)).drop("path")
    years = {r["statement_year"] for r in new.select("statement_year").distinct().collect()}
    stored = typed(spark, sf001)
    for year in years:
        assert rows(merged.where(f"statement_year = {year}")) == rows(new.where(f"statement_year = {year}"))
    others = " AND ".join(f"statement_year <> {y}" for y in years) or "true"
    assert rows(merged.where(others)) == rows(stored.where(others))


def test_archive_year_merge_exports_only_the_merged_table(spark, tmp_path, monkeypatch):
    def line(year, amount):
        return "\t".join(["1", "P", "2", "A", "3", "U", year, "3", "11", "ANA", "COMPRA", f"5/3/{year}", "22", "LOJA", amount])

    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("201503_CPGF.csv", line("2015", "3,00"))
    landed = [("file:/landing/cpgf_201503.zip", dt.datetime(2020, 1, 1), len(content.getvalue()), content.getvalue())]
    archives = spark.createDataFrame(landed, "path string, modification_time timestamp, length bigint, content binary")
    archives.write.parquet(str(tmp_path / "statement_archives.parquet"))
    lines_df(spark, [line("2014", "1,00"), line("2015", "2,00")]).write.parquet(str(tmp_path / "statement_lines.parquet"))
    exports, write = [], landing_jobs.sinks.write_json
    monkeypatch.setattr(landing_jobs.sinks, "write_json", lambda df, path: (exports.append(path), write(df, path)))
    merged = landing_jobs.archive_year_merge(spark, str(tmp_path), str(tmp_path / "merge"))
    assert [str(r.amount) for r in merged.orderBy("amount").collect()] == ["1.00", "3.00"]
    assert exports == [str(tmp_path / "merge" / "transactions_json")]
    assert rows(landing_jobs.sinks.read_transactions_json(spark, exports[0])) == rows(merged)


def test_tender_upsert_rerun_changes_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "tenders")
    tenders = pr.tender_load(procurement_jobs.responses(spark, sf001))
    first = rows(procurement_jobs.run_tender_upsert(spark, tenders, table))
    second = rows(procurement_jobs.run_tender_upsert(spark, tenders, table))
    assert first == second
    assert len(first) == tenders.where("id IS NOT NULL").select("id").distinct().count()


def test_nightly_refresh_runs_every_step(spark, sf0001, tmp_path):
    steps = {r["step"]: r["rows"] for r in refresh.run_nightly_refresh(spark, sf0001, str(tmp_path / "night")).collect()}
    assert steps["statement_load"] == typed(spark, sf0001).count()
    assert steps["quality_report"] == 13
    assert steps["raw_profile"] == steps["clean_profile"] == 17
    assert steps["tender_upsert"] > 0
    again = {r["step"]: r["rows"] for r in refresh.run_nightly_refresh(spark, sf0001, str(tmp_path / "night")).collect()}
    assert again == steps | {"archive_load": again["archive_load"]}  # the second night adds no document twice
    assert steps["monthly_agency_spend"] > 0


def test_reports_from_stored_table_match_parsed(spark, sf001, tmp_path):
    from spendlake.plans import analytics
    from spendlake.plans.statements import run_statement_load
    from spendlake.sources.tables import statement_lines

    stored = run_statement_load(statement_lines(spark, sf001), str(tmp_path / "load"))["transactions"]
    for name in ["monthly_agency_spend", "cardholder_directory", "top_payees_by_agency"]:
        job = getattr(analytics, name)
        assert rows(job(spark, sf001, transactions=stored)) == rows(job(spark, sf001))
