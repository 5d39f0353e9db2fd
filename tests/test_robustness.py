"""Damaged archives, odd API bodies, long chains, deep documents and small groups."""

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from spendlake.operators import approx, graph, landing, procurement, spend, statements
from spendlake.operators.components import connected_components
from spendlake.plans import landing as landing_jobs
from spendlake.sources import archives as arc
from spendlake.sources.pages import parse_responses
from spendlake.streaming import tenders as stream_tenders

# Made-up statement line: 15 fields, one purchase.
LINE = "\t".join(
    ["1", "ORG", "2", "AGENCY", "3", "UNIT", "2015", "3", "***.111.111-**", "ANA", "COMPRA", "02/03/2015", "123", "SHOP", "12,50"]
)
ARCHIVE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def archives(spark, files, when=dt.datetime(2016, 1, 1)):
    rows = [(path, when, len(data), bytearray(data)) for path, data in files.items()]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def damaged_archive():
    """A ZIP whose second member has a wrong checksum and whose third has damaged data."""
    data = bytearray(zipped({"a.csv": LINE, "b.csv": LINE + "\r\nb", "c.csv": "".join(chr(33 + i % 90) * (i % 7) for i in range(9000))}))
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        b, c = archive.getinfo("b.csv"), archive.getinfo("c.csv")
    directory = data.index(b"PK\x01\x02")
    entry = data.index(b"PK\x01\x02", directory + 4)
    data[entry + 16 : entry + 20] = b"\0\0\0\0"
    middle = c.header_offset + 30 + len("c.csv") + c.compress_size // 2
    data[middle : middle + 40] = b"\xff" * 40
    return bytes(data)


def test_damaged_members_are_told_and_stop_nothing(spark, tmp_path):
    files = {"file:/in/x/cpgf_1.zip": damaged_archive(), "file:/in/y/cpgf_1.zip": zipped({"a.csv": LINE + "\r\n" + LINE})}
    landed = archives(spark, files)
    damage = arc.archive_contents(landed).where("damage is not null").collect()
    assert sorted(r.member for r in damage) == ["b.csv", "c.csv"]
    reasons = {(r.member, r.reason) for r in landing.archive_rejected_lines(landed).collect()}
    assert {("b.csv", "damaged_member"), ("c.csv", "damaged_member")} <= reasons
    ledger, output = str(tmp_path / "ledger"), str(tmp_path / "out")
    loaded = landing_jobs.run_incremental_archive_load(landed, ledger, output)
    assert {r.path for r in loaded.collect()} == {"file:/in/y/cpgf_1.zip"} and loaded.count() == 2
    status = {(r.path[9], r.status) for r in spark.read.parquet(ledger).collect()}
    assert status == {("x", "running"), ("y", "running"), ("x", "failed"), ("y", "done")}


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1 << 20])
def test_stream_lines_split_like_the_whole(chunk):
    data = b"a\r\nb\rc\n\nd\r\r\n\x85e\r"
    assert list(arc.stream_lines(io.BytesIO(data), chunk)) == [b"a", b"b", b"c", b"", b"d", b"", b"\x85e"]


def test_reloads_replace_only_their_own_archive(spark, tmp_path):
    ledger, output = str(tmp_path / "ledger"), str(tmp_path / "out")
    one, two = "file:/in/x/cpgf_201503.zip", "file:/in/y/cpgf_201503.zip"
    landing_jobs.run_incremental_archive_load(archives(spark, {one: zipped({"a": LINE}), two: zipped({"a": LINE})}), ledger, output)
    # The first archive now holds only a header; the second is unchanged.
    later = archives(spark, {one: zipped({"a": "Cabecalho"})}, dt.datetime(2100, 1, 1))
    assert landing_jobs.run_incremental_archive_load(later, ledger, output).count() == 0
    current = landing_jobs.current_archive_transactions(spark, ledger, output)
    assert [r.path for r in current.collect()] == [two]


def test_only_unreadable_archives_due(spark, tmp_path):
    landed = archives(spark, {"file:/in/cpgf_1.zip": b"no zip"})
    loaded = landing_jobs.run_incremental_archive_load(landed, str(tmp_path / "ledger"), str(tmp_path / "out"))
    assert loaded.count() == 0
    assert landing_jobs.run_archive_load(landed, str(tmp_path / "all"))
    assert landing_jobs.read_archive_transactions(spark, str(tmp_path / "all" / "transactions")).count() == 0


def test_ledger_times_do_not_depend_on_the_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        landed = archives(spark, {"file:/in/cpgf_1.zip": zipped({"a": LINE})})
        landing_jobs.run_incremental_archive_load(landed, str(tmp_path / "ledger"), str(tmp_path / "out"))
        late = spark.read.parquet(str(tmp_path / "ledger")).where("finished_at > current_timestamp()")
        assert late.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_month_manifest_urls(spark):
    rows = landing.month_manifest(spark, 2015, 2015, "100%_", "https://files.example/{year}/{month}.zip").orderBy("month").collect()
    assert rows[2].archive == "100%_201503.zip" and rows[2].url == "https://files.example/2015/03.zip"


def test_fetch_list_names_missing_and_damaged_months(spark):
    good = zipped({"a.csv": LINE})
    files = {"file:/x/cpgf_201501.zip": good, "file:/x/cpgf_201502.zip": damaged_archive(), "file:/x/cpgf_201503.zip": b"no zip"}
    files |= {"file:/y/cpgf_201503.zip": good, "file:/x/cpgf_201504.zip.part": good}
    plan = landing.archive_fetch_list(spark, archives(spark, files), 2015, 2015, "cpgf_", "https://h/?a={year}&m={month}&x=%20")
    found = {r.month: (r.reason, r.url) for r in plan.collect()}
    assert set(found) == {2, *range(4, 13)} and found[2] == ("damaged", "https://h/?a=2015&m=02&x=%20") and found[4][0] == "missing"


def test_relanded_files_by_hand(spark):
    other = LINE.replace("12,50", "-1,00")
    rows = [("a", 1, LINE)] * 3 + [("a", 2, LINE), ("a", 2, other), ("a", 3, "Cabecalho"), ("a", 3, "Cabecalho")]
    rows += [("b", 1, LINE), ("b", 2, LINE), ("c", 1, ""), ("c", 1, "")]
    found = statements.relanded_files(spark.createDataFrame(rows, "file string, line_no long, value string"))
    assert {tuple(map(str, r)) for r in found.collect()} == {("a", "3", "2", "25.00", "1"), ("c", "1", "0", "0.00", "0")}


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(150)]
    hub = [(1000, i) for i in range(1001, 1400)]
    edges = spark.createDataFrame([*chain, *hub, (5, None), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(151)} | {i: 1000 for i in range(1000, 1400)}


def test_groups_by_shared_key_keep_single_nodes(spark):
    rows = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", None), ("e", "k3")]
    found = graph.shared_key_groups(spark.createDataFrame(rows, "node string, key string"))
    assert {r.node: r.label for r in found.collect()} == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}


def test_field_profile_has_no_depth_limit_and_reads_repeated_keys(spark):
    deep = json.dumps("end")
    for i in range(40):
        deep = f'{{"f{i}": {deep}}}'
    docs = spark.createDataFrame([("c", "1", deep), ("c", "2", '{"a": 1, "a": "x"}')], "collection string, doc_key string, doc string")
    found = {(r.path, r.json_type): r.documents for r in procurement.document_field_profile(docs).collect()}
    assert len(found) == 41 and found[("a", "string")] == 1
    assert found[(".".join(f"f{i}" for i in reversed(range(40))), "string")] == 1
    dotted = docs.limit(1).withColumn("doc", F.lit('{"a.b": 1, "a": {"b": 2}}'))
    assert {(r.path, r.json_type): r.documents for r in procurement.document_field_profile(dotted).collect()}[("a.b", "number")] == 1


def test_api_bodies_are_read_strictly(spark):
    good = '{"count": 7, "_embedded": {"uasgs": [{"id": 1}]}}'
    bodies = {
        good: (True, 7),
        good + " \n": (True, 7),
        good.replace("7", '"7"'): (True, None),
        good.replace("7", "7.5"): (True, None),
        good + "<html></html>": (False, None),
        good + good: (False, None),
        good + "] <b>x</b> }": (False, None),
        good + ", " + good: (False, None),
        good.replace('"', "'"): (False, None),
        good[:-3]: (False, None),
    }
    rows = [("https://h/uasgs.json?offset=0", 200, body, dt.datetime(2020, 1, 1)) for body in bodies]
    responses = spark.createDataFrame(rows, "url string, status int, body string, fetched_at timestamp")
    assert [(r.successful, r.total) for r in parse_responses(responses).collect()] == list(bodies.values())


def test_later_merges_break_ties_like_one_load(spark):
    when = dt.datetime(2020, 1, 1)
    schema = "crawl string, page_offset long, pos int, fetched_at timestamp, id long, uasg long, situacao_aviso string, data_publicacao date, doc string"
    new = spark.createDataFrame([("c", 500, 0, when, 1, 1, "new", None, "a")], schema)
    old = spark.createDataFrame([("c", 0, 3, when, 1, 1, "old", None, "z")], schema)
    for first, second in ((new, old), (old, new)):
        merged = procurement.upsert_tenders(procurement.tender_upsert(first, keep_places=True), second)
        assert [r.situacao_aviso for r in merged.collect()] == ["new"]


def test_month_gaps_survive_an_odd_year(spark):
    typed = spark.createDataFrame([(1, 2015, 11), (1, 2016, 2), (2, 200000000, 1)], "unit_code int, statement_year int, statement_month int")
    gaps = {tuple(r) for r in spend.statement_month_gaps(typed).collect()}
    assert gaps == {(1, 2015, 12), (1, 2016, 1)}


def test_small_groups_are_counted_within_five_percent(spark):
    rows = spark.range(3000 * 15).select(
        (F.col("id") % 3000).cast("int").alias("parent_agency_code"), F.lit(2015).alias("statement_year"), F.md5(F.col("id").cast("string")).alias("cardholder_id")
    )
    off = approx.approx_distinct_cardholders(rows).where("abs(cardholders_estimate - 15) > 0.75")
    assert off.count() == 0


def test_frequent_payees_within_the_error(spark):
    # Payee p<i> has i * 40 purchases; a long tail has one each.
    heavy = spark.range(1, 60).select(F.explode(F.array_repeat(F.concat(F.lit("p"), "id"), (F.col("id") * 40).cast("int"))).alias("payee_id"))
    tail = spark.range(60000).select(F.concat(F.lit("t"), "id").alias("payee_id"))
    rows = heavy.union(tail).withColumn("transaction_type", F.lit("COMPRA")).repartition(7)
    n = rows.count()
    found = {r.payee_id: r.purchases_estimate for r in approx.approx_top_payees(rows).collect()}
    exact = {f"p{i}": i * 40 for i in range(1, 60)}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(found)
    assert all(exact.get(p, 1) >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in found.items())


def test_restarted_tender_stream_drops_what_a_refetch_lacks(spark, tmp_path):
    def land(hour, ids):
        body = json.dumps({"count": 9, "_embedded": {"licitacoes": [{"id": i, "uasg": 1} for i in ids]}})
        row = ("https://h/licitacoes.json?offset=0", 200, body, dt.datetime(2020, 1, 1, hour))
        responses = spark.createDataFrame([row], "url string, status int, body string, fetched_at timestamp")
        responses.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = stream_tenders.read_response_stream(spark, str(tmp_path / "in"))
        stream_tenders.start_tender_stream(stream, str(tmp_path / "out")).awaitTermination()
        return {r.id for r in stream_tenders.tender_table(spark, str(tmp_path / "out")).collect()}

    assert land(1, [1, 2]) == {1, 2}
    assert land(3, [2, 3]) == {2, 3}
    assert land(2, [4]) == {2, 3}  # fetched before the page that counts
    assert land(4, []) == set()
