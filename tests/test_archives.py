"""ZIP archive expansion, inventory, the archive load and the load ledger.

Archives and statement lines here are made up for the tests.
"""

import datetime as dt
import io
import zipfile

import pytest

from spendlake.operators import landing
from spendlake.plans import landing as landing_jobs
from spendlake.sources import archives as arc

TAB = "\t"
BASE = [
    "20000", "Ministério A", "30000", "Agência B", "100000", "Unidade C", "2015", "03",
    "***.111.222-**", "Ana Silva", "Compra a/v", "01/02/2015", "00000000000100", "Loja Azul", "12,50",
]


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def latin1(text):
    return text.encode("iso-8859-1")


HEADER = latin1("Código Órgão Superior" + TAB + "Nome")
LINE = latin1(TAB.join(BASE))
LINE_2016 = latin1(TAB.join(BASE[:6] + ["2016", "01"] + BASE[8:]))
MTIME = dt.datetime(2016, 1, 1, 12, 0)


def archives_df(spark, files):
    rows = [(path, MTIME, len(content), content) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


@pytest.fixture()
def landed(spark):
    first = zip_bytes(
        {
            "201503_CPGF.csv": HEADER + b"\r\n" + LINE + b"\r\n" + b"A\x00B\r\n" + b"x\x85y\r\n" + b"\xe7\xe3o"
        }
    )
    second = zip_bytes({"201601_CPGF.csv": LINE_2016 + b"\n", "201601_CPGF_complemento.csv": LINE_2016 + b"\rlast"})
    files = {
        "file:/landing/b000/cpgf_201503.zip": first,
        "file:/landing/b000/cpgf_201601.zip": second,
        "file:/landing/b000/cpgf_201604.zip": first[:40],
        "file:/landing/b000/checksums.md5": b"abc  cpgf_201503.zip\n",
        "file:/landing/b000/cpgf_201605.zip.part": first[:20],
    }
    return archives_df(spark, files)


def test_archive_lines_repair(spark, landed):
    rows = arc.archive_lines(landed).orderBy("path", "member", "line_no").collect()
    first = [r["value"] for r in rows if r["path"].endswith("201503.zip")]
    assert first[0].startswith("Código")
    assert first[1] == TAB.join(BASE)
    assert first[2] == "A-B"
    assert first[3] == "x\u0085y"
    assert first[4] == "ção"
    assert len(first) == 5
    second = [(r["member"], r["line_no"], r["value"]) for r in rows if r["path"].endswith("201601.zip")]
    assert ("201601_CPGF_complemento.csv", 2, "last") in second
    assert {m for m, _, _ in second} == {"201601_CPGF.csv", "201601_CPGF_complemento.csv"}
    assert not any(r["path"].endswith((".md5", ".part", "201604.zip")) for r in rows)


def test_archive_inventory(spark, landed):
    inv = {r["path"].rsplit("/", 1)[1]: r.asDict() for r in arc.archive_inventory(landed).collect()}
    assert inv["cpgf_201503.zip"]["readable"] and inv["cpgf_201503.zip"]["members"] == 1
    assert inv["cpgf_201503.zip"]["lines"] == 5
    assert inv["cpgf_201601.zip"]["members"] == 2 and inv["cpgf_201601.zip"]["lines"] == 3
    assert inv["cpgf_201604.zip"]["is_archive"] and not inv["cpgf_201604.zip"]["readable"]
    assert inv["cpgf_201604.zip"]["lines"] is None
    assert not inv["checksums.md5"]["is_archive"]
    assert inv["checksums.md5"]["bytes"] == len(b"abc  cpgf_201503.zip\n")


def test_archive_load_reads_every_member(spark, landed):
    rows = landing.archive_load(landed).collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r["path"].rsplit("/", 1)[1], []).append(r)
    assert len(by_path["cpgf_201503.zip"]) == 1
    assert len(by_path["cpgf_201601.zip"]) == 2
    assert all(r["statement_year"] == 2016 for r in by_path["cpgf_201601.zip"])


def test_month_manifest(spark):
    assert landing.month_manifest(spark, 2015, 2016).count() == 24
    assert landing.month_manifest(spark, 2016, 2015).count() == 0
    names = [r["archive"] for r in landing.month_manifest(spark, 2015, 2015).orderBy("month").collect()]
    assert names[0] == "cpgf_201501.zip" and names[-1] == "cpgf_201512.zip"


def test_download_plan_counts_exact_names(spark, landed):
    plan = {(r["year"], r["month"]): r for r in landing.archive_download_plan(spark, landed, 2015, 2016).collect()}
    assert plan[(2015, 3)]["present"] and plan[(2015, 3)]["archives"] == 1
    assert plan[(2016, 4)]["present"]
    assert not plan[(2016, 5)]["present"]
    assert not plan[(2015, 1)]["present"]


def ledger_df(spark, rows):
    return spark.createDataFrame(
        rows, "run_id bigint, path string, status string, started_at timestamp, finished_at timestamp"
    )


def test_ledger_status_and_due(spark, landed):
    p1, p2, p3 = (f"file:/landing/b000/cpgf_{m}.zip" for m in ("201503", "201601", "201604"))
    def t(hour):
        return dt.datetime(2016, 1, 2, hour)

    ledger = ledger_df(
        spark,
        [
            (1, p1, "failed", t(1), t(2)),
            (2, p1, "done", t(3), t(4)),
            (2, p1, "done", t(3), t(4)),
            (3, p2, "done", dt.datetime(2015, 12, 1), dt.datetime(2015, 12, 1, 1)),
            (4, p3, "running", t(5), None),
            (5, "file:/elsewhere/x.zip", "done", t(1), t(2)),
        ],
    )
    status = {r["path"]: r.asDict() for r in landing.ledger_status(landed, ledger).collect()}
    assert status[p1]["state"] == "loaded" and status[p1]["attempts"] == 3 and status[p1]["last_status"] == "done"
    assert status[p2]["state"] == "stale"
    assert status[p3]["state"] == "unfinished" and status[p3]["last_status"] == "running"
    assert len(status) == 3
    due = {r["path"] for r in landing.due_archives(landed, ledger).collect()}
    assert due == {p2, p3}


def test_incremental_load_restarts_without_duplicates(spark, landed, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    output = str(tmp_path / "out")
    first = landing_jobs.run_incremental_archive_load(landed, ledger_path, output)
    assert first.count() == 3
    ledger = spark.read.parquet(ledger_path)
    assert ledger.where("status = 'running'").count() == 3
    assert ledger.where("status = 'done'").count() == 2
    assert [r["path"] for r in ledger.where("status = 'failed'").collect()] == ["file:/landing/b000/cpgf_201604.zip"]
    again = landing_jobs.run_incremental_archive_load(landed, ledger_path, output)
    assert again.count() == 0
    # A modified archive is due again; its output is replaced, not duplicated.
    touched = landed.selectExpr(
        "path", "CASE WHEN path LIKE '%201503.zip' THEN timestamp'2030-01-01' ELSE modification_time END AS modification_time",
        "length", "content",
    )
    reload = landing_jobs.run_incremental_archive_load(touched, ledger_path, output)
    assert reload.count() == 1
    stored = landing_jobs.current_archive_transactions(spark, ledger_path, output)
    assert stored.count() == 3


def test_merge_years_replaces_only_new_years(spark):
    stored = spark.createDataFrame([(2014, "a"), (2015, "b"), (2015, "b")], "statement_year int, v string")
    new = spark.createDataFrame([(2015, "c")], "statement_year int, v string")
    merged = sorted(tuple(r) for r in landing.merge_years(stored, new).collect())
    assert merged == [(2014, "a"), (2015, "c")]


def test_archive_reconciliation_accounts_for_every_line(spark, landed):
    from spendlake.operators.statements import REASONS, file_reconciliation

    lines = arc.archive_lines(landed)
    recon = file_reconciliation(lines, keys=("path", "member")).collect()
    per_member = {(r["path"], r["member"]): r for r in recon}
    counts = {(r["path"], r["member"]): r["count"] for r in lines.groupBy("path", "member").count().collect()}
    assert set(per_member) == set(counts)
    for key, r in per_member.items():
        assert r["loaded"] + sum(r[k] for k in REASONS) == r["lines"] == counts[key]
    rejected = landing.archive_rejected_lines(landed).collect()
    assert sum(r["header"] for r in recon) == sum(1 for r in rejected if r["reason"] == "header")
    assert len(rejected) + landing.archive_load(landed).count() == lines.count()


def test_landing_folder_reader(spark, tmp_path):
    folder = tmp_path / "landing" / "b000"
    folder.mkdir(parents=True)
    (folder / "cpgf_201503.zip").write_bytes(zip_bytes({"201503_CPGF.csv": LINE + b"\r\n"}))
    (folder / "checksums.md5").write_bytes(b"x\n")
    landed = arc.read_archive_folder(spark, str(tmp_path / "landing"))
    assert sorted(landed.columns) == ["content", "length", "modification_time", "path"]
    rows = arc.archive_lines(landed).collect()
    assert [r["value"] for r in rows] == [TAB.join(BASE)]
    assert rows[0]["path"].endswith("/b000/cpgf_201503.zip")
    stored = landing_jobs.load_landing_folder(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert stored.count() == 1 and stored.first()["amount"] == 12.5


def test_incremental_job_seeds_ledger_from_landed(spark, sf001, tmp_path):
    output = str(tmp_path / "inc")
    first = landing_jobs.incremental_archive_load(spark, sf001, output)
    due = landing.due_archives(landing_jobs.landed_archives(spark, sf001), landing_jobs.landed_ledger(spark, sf001))
    assert first.count() == landing.archive_load(due).count()
    assert landing_jobs.incremental_archive_load(spark, sf001, output).count() == 0
