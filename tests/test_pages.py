"""Landed API responses: envelopes, counted pages, collections and crawl
bookkeeping. Every response here is made up for the tests."""

import datetime as dt
import json

import pytest

from spendlake.operators import procurement as pr
from spendlake.sources import pages
from spendlake.streaming import tenders as stream_tenders

HOST = "https://api.example/licitacoes/v1"


def body(key, records, count):
    return json.dumps({"count": count, "_embedded": {key: records}, "_links": {"self": {"href": "/x"}}})


def ts(minute):
    return dt.datetime(2017, 2, 1, 6, minute)


def tender(i, uasg, status="Publicado", date="2015-03-02"):
    return {"id": i, "uasg": uasg, "situacao_aviso": status, "data_publicacao": date, "extra": {"a": [1, 2]}}


RESPONSES = [
    # Units: one crawl, two pages of 2, complete.
    (f"{HOST}/uasgs.json?offset=0", 200, body("uasgs", [{"id": 10020, "nome": "U1", "id_orgao": 1}, {"id": 10021, "nome": "U2", "id_orgao": 2}], 3), ts(0)),
    (f"{HOST}/uasgs.json?offset=2", 200, body("uasgs", [{"id": 10020, "nome": "U1b", "id_orgao": 1}], 3), ts(1)),
    # Agencies: lower-case key is not the envelope key -> bad body.
    (f"{HOST}/orgaos.json?offset=0", 200, body("orgaos", [{"codigo": 1}], 1), ts(2)),
    (f"{HOST}/orgaos.json?offset=0", 200, body("Orgaos", [{"codigo": 1, "nome": "A"}, {"codigo": 2.5}], 2), ts(3)),
    # Tenders, full crawl: page 0 ok; page 2 first 500, then 200; page 4 missing; total changes.
    (f"{HOST}/licitacoes.json?offset=0", 200, body("licitacoes", [tender(1, 10020), tender(2, 10021)], 8), ts(4)),
    (f"{HOST}/licitacoes.json?offset=2", 500, "<html>error</html>", ts(5)),
    (f"{HOST}/licitacoes.json?offset=2", 200, body("licitacoes", [tender(3, 99999), tender(4, None, date="2015-02-30T00:00:00")], 9), ts(6)),
    (f"{HOST}/licitacoes.json?offset=6", None, None, ts(7)),
    (f"{HOST}/licitacoes.json?offset=6", 200, '{"count": 8, "_embedded": {"licitacoes": [{"id": 7', ts(8)),
    # Per-unit crawl: tender 1 again with a later status; page landed twice.
    (f"{HOST}/licitacoes.json?uasg=10020&offset=0", 200, body("licitacoes", [tender(1, 10020, "Homologado")], 1), ts(9)),
    (f"{HOST}/licitacoes.json?uasg=10020&offset=0", 200, body("licitacoes", [tender(1, 10020, "Homologado")], 1), ts(9)),
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(RESPONSES, "url string, status int, body string, fetched_at timestamp")


def test_url_parts(spark):
    df = spark.createDataFrame(
        [(f"{HOST}/licitacoes.json?uasg=7&offset=50",), (f"{HOST}/uasgs.json?offset=0",), (f"{HOST}/orgaos.json?offset=3&x=1",)],
        "url string",
    )
    from pyspark.sql import functions as F

    got = df.select(pages.resource_of(F.col("url")), pages.crawl_of(F.col("url")), pages.offset_of(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [
        ("licitacoes", f"{HOST}/licitacoes.json?uasg=7", 50),
        ("uasgs", f"{HOST}/uasgs.json", 0),
        ("orgaos", f"{HOST}/orgaos.json?x=1", 3),
    ]


def test_agency_load_uses_capitalised_key_and_latest_success(responses):
    rows = pr.agency_load(responses).orderBy("pos").collect()
    assert [(r["pos"], r["codigo"], r["nome"]) for r in rows] == [(0, 1, "A"), (1, None, None)]
    assert json.loads(rows[0]["doc"]) == {"codigo": 1, "nome": "A"}


def test_unit_load_start_offset(responses):
    assert pr.unit_load(responses, 0).count() == 3
    kept = pr.unit_load(responses, 2).collect()
    assert [(r["page_offset"], r["pos"], r["nome"]) for r in kept] == [(2, 0, "U1b")]


def test_tender_load_and_upsert(responses):
    tenders = pr.tender_load(responses)
    rows = {(r["crawl"].split("?")[-1], r["id"]): r for r in tenders.collect()}
    assert len(rows) == 5
    assert rows[("uasg=10020", 1)]["situacao_aviso"] == "Homologado"
    assert rows[(f"{HOST}/licitacoes.json".split("?")[-1], 4)]["data_publicacao"] is None
    assert json.loads(rows[("uasg=10020", 1)]["doc"])["extra"] == {"a": [1, 2]}
    upserted = {r["id"]: r for r in pr.tender_upsert(tenders).collect()}
    assert set(upserted) == {1, 2, 3, 4}
    assert upserted[1]["situacao_aviso"] == "Homologado"
    twice = pr.upsert_tenders(pr.tender_upsert(tenders), tenders)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, pr.tender_upsert(tenders).collect()))


def test_unit_tenders_each_once(responses):
    units = pr.unit_load(responses, 0)
    rows = pr.unit_tenders(units, pr.tender_load(responses), [10020, 55555]).collect()
    assert sorted((r["crawl"].split("?")[-1], r["id"]) for r in rows) == [
        (f"{HOST}/licitacoes.json".split("?")[-1], 1),
        ("uasg=10020", 1),
    ]


def test_crawl_progress_and_gaps(responses):
    progress = {r["crawl"].rsplit("/", 1)[-1]: r.asDict() for r in pr.crawl_progress(responses).collect()}
    units = progress["uasgs.json"]
    assert (units["first_offset"], units["pages"], units["records"], units["total"], units["next_offset"]) == (0, 2, 3, 3, 3)
    assert units["complete"]
    full = progress["licitacoes.json"]
    assert (full["pages"], full["records"], full["total"], full["next_offset"], full["complete"]) == (2, 4, 8, 4, False)
    assert progress["licitacoes.json?uasg=10020"]["complete"]
    gaps = sorted((r["crawl"].rsplit("/", 1)[-1], r["gap_start"], r["gap_end"]) for r in pr.crawl_gaps(responses).collect())
    assert gaps == [("licitacoes.json", 4, 8)]


def test_failed_responses(responses):
    failed = sorted(
        (r["url"].rsplit("/", 1)[-1], r["reason"], r["recovered"]) for r in pr.failed_responses(responses).collect()
    )
    assert failed == [
        ("licitacoes.json?offset=2", "http_error", True),
        ("licitacoes.json?offset=6", "bad_body", False),
        ("licitacoes.json?offset=6", "transport_error", False),
        ("orgaos.json?offset=0", "bad_body", True),
    ]


def test_rollup_and_orphans(responses):
    tenders = pr.tender_upsert(pr.tender_load(responses))
    units = pr.unit_load(responses, 0)
    orphans = sorted(r["id"] for r in pr.orphan_tenders(tenders, units).collect())
    assert orphans == [3, 4]
    rollup = {(r["level"], r["id_orgao"], r["situacao_aviso"]): r["tenders"] for r in pr.agency_tender_rollup(tenders, units).collect()}
    assert rollup[("all", None, None)] == 4
    assert rollup[("agency", 1, None)] == 1
    assert rollup[("detail", None, "Publicado")] == 2
    assert pr.units_without_tenders(units, pr.tender_load(responses)).count() == 0


def test_streaming_merge_equals_upsert(spark, responses, tmp_path):
    folder = tmp_path / "responses"
    responses.coalesce(1).write.parquet(str(folder))
    output = str(tmp_path / "merge")
    stream = stream_tenders.read_response_stream(spark, str(folder))
    stream_tenders.start_tender_stream(stream, output).awaitTermination()
    merged = sorted(map(tuple, stream_tenders.tender_table(spark, output).collect()))
    assert merged == sorted(map(tuple, pr.tender_upsert(pr.tender_load(responses)).collect()))


def test_document_field_profile(spark):
    docs = spark.createDataFrame(
        [("c", "1", '{"a": 1, "b": {"c": [1, "x", null]}, "d": null}'), ("c", "2", '{"a": "s"}')],
        "collection string, doc_key string, doc string",
    )
    rows = {(r["path"], r["json_type"]): r["documents"] for r in pr.document_field_profile(docs).collect()}
    assert rows == {
        ("a", "number"): 1,
        ("a", "string"): 1,
        ("b", "object"): 1,
        ("b.c", "array"): 1,
        ("b.c[]", "number"): 1,
        ("b.c[]", "string"): 1,
        ("b.c[]", "null"): 1,
        ("d", "null"): 1,
    }


def brute_gaps(pages, total):
    """Uncovered ranges of [first offset, max(next offset, total))."""
    first = min(s for s, _ in pages)
    hi = max(max(e for _, e in pages), total or 0)
    covered = [False] * (hi - first)
    for s, e in pages:
        for i in range(s, e):
            covered[i - first] = True
    gaps, start = [], None
    for i, c in enumerate(covered + [True]):
        if not c and start is None:
            start = i
        if c and start is not None:
            gaps.append((start + first, i + first))
            start = None
    return gaps


def test_crawl_gaps_across_partitions_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows, expected = [], []
    for c in range(3):
        url = f"{HOST}/licitacoes.json?uasg={c}"
        offsets = sorted(rng.sample(range(0, 400, 10), 25))
        total = 420 if c != 1 else None
        pages_ = []
        for k, off in enumerate(offsets):
            size = rng.choice([0, 5, 10, 10, 10, 20])
            pages_.append((off, off + size))
            records = [{"id": c * 1000 + off + i} for i in range(size)]
            payload = {"_embedded": {"licitacoes": records}}
            if k == 0 and total is not None:
                payload["count"] = total
            rows.append((f"{url}&offset={off}", 200, json.dumps(payload), ts(k % 50)))
        expected += [(url, s, e) for s, e in brute_gaps(pages_, total)]
    df = spark.createDataFrame(rows, "url string, status int, body string, fetched_at timestamp")
    got = sorted(tuple(r) for r in pr.crawl_gaps(df, partitions=5).collect())
    assert got == sorted(expected)


def test_find_documents_by_json_path(spark, responses, tmp_path):
    from spendlake.sources import sinks

    path = str(tmp_path / "uasgs")
    sinks.append_parquet(pr.unit_load(responses, 0), path)
    sinks.append_parquet(pr.unit_load(responses, 0), path)
    stored = sinks.read_collection(spark, path)
    assert stored.count() == 6
    found = pr.find_documents(stored, "$.id", 10020).collect()
    assert len(found) == 4 and all(r["id"] == 10020 for r in found)
    assert pr.find_documents(stored, "$.nome", "U2", "string").count() == 2
    assert pr.find_documents(stored, "$.missing", 1).count() == 0
    tenders = pr.tender_load(responses)
    assert pr.published_since(tenders, "2015-03-01").count() == pr.tenders_since(tenders, "2015-03-01").count()
