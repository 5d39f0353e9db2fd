"""Tender histories and daily tables, merge previews, and the jobs that fill
in or recover what a load leaves out, on small inputs worked out by hand."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from spendlake.operators import landing, procurement
from spendlake.operators import statements as st
from spendlake.plans import landing as landing_jobs
from spendlake.plans import statements as jobs
from spendlake.streaming import tenders as stream

from conftest import lines_df

URL = "https://api.example/v1/licitacoes.json?offset={}"
PHRASE = "Informações protegidas por sigilo, nos termos da legislação"


def page(offset, at, *tenders, status=200):
    body = json.dumps({"count": 9, "_embedded": {"licitacoes": list(tenders)}})
    return (URL.format(offset), status, body, dt.datetime.fromisoformat(at))


def responses(spark, *pages):
    return spark.createDataFrame(list(pages), stream.RESPONSE_SCHEMA)


def line(amount="1,00", date="5/3/2015", tax_id="11", name="ANA", kind="COMPRA", payee="22", payee_name="LOJA", year="2015"):
    return "\t".join(["1", "P", "2", "A", "3", "U", year, "3", tax_id, name, kind, date, payee, payee_name, amount])


def test_history_keeps_a_version_until_its_content_changes(spark):
    df = responses(
        spark,
        page(0, "2020-01-01", {"id": 1, "uasg": 5, "n": 1}),
        page(0, "2020-01-01", {"id": 1, "uasg": 5, "n": 1}),  # landed twice
        page(0, "2020-01-02", {"n": 1, "uasg": 5, "id": 1}),  # the same value, keys in another order
        page(0, "2020-01-03", {"id": 1, "uasg": 6, "n": 1}, {"id": None}, {"uasg": 7}),
        page(0, "2020-01-04"),  # absent: the last version still holds
        page(0, "2020-01-05", {"id": 1, "uasg": 5, "n": 1}),  # earlier content returns
        page(0, "2020-01-06", {"id": 1, "uasg": 9}, status=500),
        page(0, "2020-01-07", {"id": 1, "uasg": 8}),
        page(500, "2020-01-07", {"id": 1, "uasg": 5, "n": 1}),  # same time, greater offset: it counts
    )
    found = sorted((r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.uasg) for r in procurement.tender_history(df).collect())
    assert found == [(1, 1, 3, 5), (1, 3, 5, 6), (1, 5, None, 5)]


def test_history_compares_repeated_keys_and_numbers_as_values(spark):
    body = '{"count": 1, "_embedded": {"licitacoes": [{"id": 1, "v": %s}]}}'
    at = lambda day: dt.datetime(2020, 1, day)
    rows = [(URL.format(0), 200, body % v, at(i + 1)) for i, v in enumerate(["1.50", "1.5", '"1.5"', '2, "v": 3', '2, "v": 3'])]
    found = procurement.tender_history(spark.createDataFrame(rows, stream.RESPONSE_SCHEMA))
    assert sorted(r.valid_from.day for r in found.collect()) == [1, 3, 4]


def test_days_are_compacted_while_the_stream_goes_on(spark, tmp_path):
    source, output = str(tmp_path / "responses"), str(tmp_path / "out")

    def land(*pages):
        responses(spark, *pages).coalesce(1).write.mode("append").parquet(source)
        stream.start_tender_stream(stream.read_response_stream(spark, source), output).awaitTermination()

    def days():
        return sorted((r.day.day, r.id, r.uasg) for r in stream.compact_days(spark, output).collect())

    land(page(0, "2020-01-01T10:00", {"id": 1, "uasg": 5}), page(0, "2020-01-02T10:00", {"id": 1, "uasg": 6}))
    assert days() == days() == [(1, 1, 5), (2, 1, 6)]
    # A late response changes its own day only.
    land(page(0, "2020-01-01T11:00", {"id": 2, "uasg": 7}))
    assert days() == [(1, 2, 7), (2, 1, 6)]
    assert [(r.id, r.uasg) for r in stream.tender_table(spark, output).collect()] == [(1, 6)]
    # A day's only page is fetched again and is now empty.
    land(page(0, "2020-01-02T12:00"))
    assert days() == [(1, 2, 7)]
    assert stream.tender_table(spark, output).isEmpty()


def test_merge_changes_list_differing_copies_of_the_new_years(spark):
    typed = lambda *lines: st.typed_transactions(lines_df(spark, list(lines)))
    old = typed(line("1,00"), line("2,00"), line("2,00"), line("3,00"), line("9,00", year="2014"))
    new = typed(line("1,00"), line("2,00"), line("4,00"))
    found = {(r.amount, r.copies_before, r.copies_after) for r in landing.merge_changes(old, new).collect()}
    assert found == {(Decimal("2.00"), 2, 1), (Decimal("3.00"), 1, 0), (Decimal("4.00"), 0, 1)}
    assert landing.merge_changes(old, new.limit(0)).isEmpty()


def test_merge_changes_foretell_the_merge(spark, sf0001):
    before = Counter(map(tuple, jobs.typed(spark, sf0001).collect()))
    after = Counter(map(tuple, landing_jobs.archive_year_merge(spark, sf0001).collect()))
    want = {row: (before[row], after[row]) for row in before | after if before[row] != after[row]}
    found = landing_jobs.archive_merge_changes(spark, sf0001).collect()
    assert {tuple(r)[:-2]: tuple(r)[-2:] for r in found} == want
    assert len(found) == len(want)


def test_payees_are_filled_in_only_without_doubt(spark):
    values = [
        line(payee="22", payee_name="LOJA"),
        line(payee="", payee_name="LOJA"),  # one tax id is known
        line(payee="22", payee_name=""),
        line(payee="", payee_name=""),
        line(payee="31", payee_name="BAR"),
        line(payee="32", payee_name="BAR"),
        line(payee="", payee_name="BAR"),  # two are known
        line(payee="", payee_name="OUTRA"),  # none is known
        line(payee="", payee_name="", kind="SAQUE"),
    ]
    repaired = st.repair_payees(st.typed_transactions(lines_df(spark, values)))
    found = Counter((r.payee_tax_id, r.payee_name, r.repaired) for r in repaired.collect())
    assert found == Counter(
        [
            ("22", "LOJA", "none"),
            ("22", "LOJA", "tax_id"),
            ("22", "LOJA", "name"),
            ("FALTANDO", "FALTANDO", "none"),
            ("31", "BAR", "none"),
            ("32", "BAR", "none"),
            ("FALTANDO", "BAR", "none"),
            ("FALTANDO", "OUTRA", "none"),
            ("OP00", "SAQUE", "none"),
        ]
    )
    assert repaired.where("payee_name = 'LOJA'").select("payee_id").distinct().count() == 1
    again = st.repair_payees(repaired.drop("repaired"))
    assert again.where("repaired <> 'none'").isEmpty()


def test_quarantine_is_replayed_once(spark, tmp_path):
    values = [
        line("1,00"),
        line("1.234,56"),
        line("-1.234.567"),
        line("1.234"),  # loads as 1.23
        line("2,00", date="2015-03-05"),
        line("1.000,00", date="2015-03-06"),
        line("2,00", date="2015-02-30"),
        line("12.34,5"),
        line("1.234,56", tax_id=""),
        "",
    ]
    output = str(tmp_path / "load")
    jobs.run_statement_load(lines_df(spark, values), output)
    for _ in range(2):
        recovered = jobs.quarantine_recovery(spark, "unused", output)
        assert {(r.line_no, r.transaction_date.day, str(r.amount)) for r in recovered.collect()} == {
            (2, 5, "1234.56"),
            (3, 5, "-1234567.00"),
            (5, 5, "2.00"),
            (6, 6, "1000.00"),
        }
        left = spark.read.parquet(f"{output}/rejected_lines").collect()
        assert {(r.line_no, r.reason) for r in left} == {(7, "bad_date"), (8, "bad_amount"), (9, "no_cardholder"), (10, "blank")}
        stored = jobs.typed(spark, "unused", f"{output}/transactions")
        assert stored.count() == 6 == spark.read.json(f"{output}/transactions_json").count()
    # A run that broke off before the quarantine was rewritten.
    recovered = spark.read.parquet(f"{output}/recovered_lines").select("file", "line_no", "value", "reason")
    recovered.write.mode("append").parquet(f"{output}/rejected_lines")
    assert jobs.quarantine_recovery(spark, "unused", output).count() == 4
    stored = jobs.typed(spark, "unused", f"{output}/transactions")
    assert stored.count() == 6 and spark.read.parquet(f"{output}/rejected_lines").count() == 4
    # Corrected lines are loaded anew: each counts once.
    jobs.run_statement_load(lines_df(spark, [line("1,00"), line("1234,56")]), output)
    assert jobs.quarantine_recovery(spark, "unused", output).count() == 0
    assert jobs.typed(spark, "unused", f"{output}/transactions").count() == 2


def test_recovery_after_a_new_load_writes_one_compressed_export(spark, tmp_path, monkeypatch):
    lines_df(spark, [line("1,00"), line("1.234,56"), ""]).write.parquet(str(tmp_path / "statement_lines.parquet"))
    exports, write = [], jobs.sinks.write_json
    monkeypatch.setattr(jobs.sinks, "write_json", lambda df, path: (exports.append(path), write(df, path)))
    output = tmp_path / "load"
    jobs.quarantine_recovery(spark, str(tmp_path), str(output))
    assert exports == [f"{output}/transactions_json"]
    files = [part.name for part in (output / "transactions_json").glob("part-*")]
    assert files and all(name.endswith(".json.gz") for name in files)
    exported = jobs.sinks.read_transactions_json(spark, exports[0])
    assert sorted(str(r.amount) for r in exported.collect()) == ["1.00", "1234.56"]


def test_undisclosed_spend_counts_secret_and_unnamed_lines(spark):
    import unicodedata

    values = [
        line("10,00"),
        line("1,00", tax_id=""),
        line("2,00", payee_name=PHRASE, tax_id="", date="no date"),
        line("3,00", payee_name=unicodedata.normalize("NFD", PHRASE)),
        line("x", payee_name=PHRASE),
        line("-5,00", year="2016"),
        line("5,00", year="2016", tax_id=" "),
        "CABECALHO",
        PHRASE,
    ]
    found = {r.statement_year: tuple(r)[3:] for r in st.undisclosed_spend(lines_df(spark, values)).collect()}
    money = lambda text: Decimal(text)
    assert found == {
        2015: (4, money("16.00"), 2, money("5.00"), 1, money("1.00"), 6 / 16),
        2016: (2, money("0.00"), 0, money("0.00"), 1, money("5.00"), None),
    }
