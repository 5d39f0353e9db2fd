"""Statement line typing: every edge case of the cleaning rules.

All rows here are made up for the tests: invented agencies, masked tax ids
and names.
"""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from conftest import lines_df
from spendlake.operators import profiling
from spendlake.operators import statements as st

TAB = "\t"
BASE = [
    "20000",
    "Ministério A",
    "30000",
    "Agência B",
    "100000",
    "Unidade C",
    "2015",
    "03",
    "***.111.222-**",
    "Ana Silva",
    "Compra a/v",
    "01/02/2015",
    "00000000000100",
    "Loja Azul",
    "12,50",
]


def line(**changes):
    fields = list(BASE)
    for pos, value in changes.items():
        fields[int(pos[1:])] = value
    return TAB.join(fields)


def md5_id(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest().lstrip("0")


H1 = "5a19283f2ae1ebc4419bbf96ba4e5d80"
H2 = "4c15c2a4e600fce340ac6ab88a77c00"
H3 = "24763c75a04ccc3e4679828656aa8178"
H4 = "aadcab0a0b066b84b1bf5f0fb3b042c1"
H5 = "cdd1d364ecb8da4065d81291ec4cd02b"
H6 = "a99a7a066a8b6920e211ab6cf7fc9e39"
H7 = "b3ec848abfceff72279b860768657108"
H8 = "450549e45261a857eb630f234e2a578a"
H9 = "48744fc07d7041783fa23c5935df09d1"


def typed_rows(spark, values):
    return [r.asDict() for r in st.typed_transactions(lines_df(spark, values)).collect()]


def reasons(spark, values):
    return [r["reason"] for r in st.rejected_lines(lines_df(spark, values)).orderBy("line_no").collect()]


def test_ids_match_hashlib():
    assert md5_id("***.111.222-**ANASILVA") == H1
    assert md5_id("***.117.222-**ANASILVA") == H2
    assert md5_id("OP00SAQUE") == H5


def test_base_row(spark):
    [row] = typed_rows(spark, [line()])
    assert row == {
        "cardholder_id": H1,
        "payee_id": H4,
        "parent_agency_code": 20000,
        "parent_agency_name": "MINISTÉRIO A",
        "agency_code": 30000,
        "agency_name": "AGÊNCIA B",
        "unit_code": 100000,
        "unit_name": "UNIDADE C",
        "statement_year": 2015,
        "statement_month": 3,
        "cardholder_tax_id": "***.111.222-**",
        "cardholder_name": "ANA SILVA",
        "transaction_type": "COMPRA A/V",
        "transaction_date": dt.date(2015, 2, 1),
        "payee_tax_id": "00000000000100",
        "payee_name": "LOJA AZUL",
        "amount": Decimal("12.50"),
    }


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"f8": "***.117.222-**"}, {"cardholder_id": H2}),
        ({"f9": "  José d'Ávila "}, {"cardholder_name": "JOSÉ DÁVILA", "cardholder_id": H3}),
        ({"f9": "\u0001Ana Silva"}, {"cardholder_name": "ANA SILVA", "cardholder_id": H1}),
        ({"f10": "Saque cash/ATM"}, {"payee_tax_id": "OP00", "payee_name": "SAQUE", "payee_id": H5}),
        ({"f10": "Compl. saque"}, {"payee_tax_id": "OP00", "payee_name": "SAQUE", "payee_id": H5}),
        ({"f12": ""}, {"payee_tax_id": "FALTANDO", "payee_id": H6}),
        ({"f13": ""}, {"payee_name": "FALTANDO", "payee_id": H7}),
        ({"f12": "", "f13": ""}, {"payee_id": H8}),
        ({"f12": " "}, {"payee_id": H6}),
        ({"f12": "12", "f13": "3A"}, {"payee_id": H9}),
        ({"f12": "123", "f13": "A"}, {"payee_id": H9}),
        ({"f14": " "}, {"amount": Decimal("0.00")}),
        ({"f14": ""}, {"amount": Decimal("0.00")}),
        ({"f14": "-5,00"}, {"amount": Decimal("-5.00")}),
        ({"f14": "1,005"}, {"amount": Decimal("1.01")}),
        ({"f11": "1/2/2015"}, {"transaction_date": dt.date(2015, 2, 1)}),
        ({"f11": "31/12/2014"}, {"transaction_date": dt.date(2014, 12, 31), "statement_year": 2015}),
        ({"f7": "3"}, {"statement_month": 3}),
        ({"f4": " 100000"}, {"unit_code": 100000}),
        ({"f9": ""}, {"cardholder_name": "", "cardholder_id": md5_id("***.111.222-**")}),
    ],
)
def test_edge_cases_loaded(spark, changes, expected):
    [row] = typed_rows(spark, [line(**changes)])
    for key, value in expected.items():
        assert row[key] == value, key


def test_h2_is_31_characters(spark):
    [row] = typed_rows(spark, [line(f8="***.117.222-**")])
    assert len(row["cardholder_id"]) == 31


def test_all_fields_quoted(spark):
    quoted = TAB.join(f'"{f}"' for f in BASE)
    assert typed_rows(spark, [quoted]) == typed_rows(spark, [line()])


def test_sixteenth_field_ignored_and_repeats_kept(spark):
    rows = typed_rows(spark, [line() + TAB + "extra", line(), line()])
    assert len(rows) == 3
    assert rows[0] == rows[1] == rows[2]


@pytest.mark.parametrize(
    "value, reason",
    [
        (line(f0="Código"), "header"),
        (line(f0="código"), "header"),
        (line(f0='"Código"'), "header"),
        ("", "blank"),
        ("  \u0001 ", "blank"),
        (line(f13="Informações protegidas por sigilo, nos termos da legislação"), "confidential"),
        (line(f10="INFORMAÇÕES PROTEGIDAS POR SIGILO, NOS TERMOS DA LEGISLAÇÃO"), "confidential"),
        (TAB.join(BASE[:10]), "short_row"),
        (line(f8=""), "no_cardholder"),
        (line(f0="X1"), "bad_code"),
        (line(f7="1.0"), "bad_code"),
        (line(f2="99999999999"), "bad_code"),
        (line(f11="31/02/2015"), "bad_date"),
        (line(f11=""), "bad_date"),
        (line(f11="2015-02-01"), "bad_date"),
        (line(f14="1.234,56"), "bad_amount"),
        (line(f14="1e5"), "bad_amount"),
        (line(f14="NaN"), "bad_amount"),
    ],
)
def test_rejections(spark, value, reason):
    assert typed_rows(spark, [value]) == []
    assert reasons(spark, [value]) == [reason]


def test_first_reason_wins(spark):
    both = line(f8="", f0="X1", f14="1.234,56")
    assert reasons(spark, [both]) == ["no_cardholder"]


def test_empty_last_field_is_zero_not_rejected(spark):
    value = TAB.join(BASE[:14]) + TAB
    [row] = typed_rows(spark, [value])
    assert row["amount"] == Decimal("0.00")


def test_raw_table_rules(spark):
    values = [
        line(f0="Código"),
        line(f0="código"),
        "",
        line(f8=""),
        line(f13="Informações protegidas por sigilo, nos termos da legislação"),
        TAB.join(BASE[:10]),
        line(f12=" ", f13=" Loja  Azul "),
        line(f10="Saque cash/ATM"),
    ]
    raw = [r.asDict() for r in st.raw_transactions(lines_df(spark, values)).collect()]
    assert len(raw) == 5
    assert raw[0]["parent_agency_code"] == "CÓDIGO"
    assert raw[1]["cardholder_id"] == "ANASILVA"
    assert raw[3]["payee_tax_id"] == " " and raw[3]["payee_name"] == " LOJA  AZUL "
    assert raw[3]["payee_id"] == " LOJAAZUL"
    assert raw[4]["payee_id"] == "OP00SAQUE" and raw[4]["payee_tax_id"] == "OP00"
    assert raw[0]["amount"] == "12.50"


def test_clean_table_keeps_unparsed_rows(spark):
    values = [line(), line(f0="X1"), line(f11="31/02/2015"), line(f14="1.234,56"), line(f8="")]
    clean = st.clean_transactions(lines_df(spark, values)).collect()
    assert [r["parent_agency_code"] for r in clean] == ["20000", "X1", "20000", "20000"]
    assert clean[2]["transaction_date"] == "31/02/2015"
    assert clean[3]["amount"] == "1.234.56"
    assert all(r["cardholder_id"] == H1 for r in clean)


def test_quality_rules_identities(spark, sf001):
    from spendlake.sources.tables import statement_lines

    counts = {r["rule"]: r["n"] for r in profiling.quality_report(st.raw_transactions(statement_lines(spark, sf001))).collect()}
    assert len(counts) == 13
    assert counts["R7"] == counts["R8"] + counts["R9"]
    assert counts["R1"] == counts["R2"] == 0


def test_file_reconciliation_law(spark, sf001):
    from spendlake.sources.tables import statement_lines

    rows = st.file_reconciliation(statement_lines(spark, sf001)).collect()
    for r in rows:
        assert r["loaded"] + sum(r[k] for k in st.REASONS) == r["lines"]


field_text = st_.one_of(
    st_.text(alphabet=st_.sampled_from(list("aB9 ,./-*\"'\u00e7\u00c3\u0001 C")), max_size=12),
    st_.sampled_from(["SAQUE", "12", "31/02/2015", "01/01/2014", "2015", "1,5", ""]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st_.lists(st_.lists(field_text, min_size=8, max_size=17).map(TAB.join), min_size=1, max_size=12))
def test_typed_plus_rejected_equals_input(spark, values):
    lines = lines_df(spark, values)
    typed = st.typed_transactions(lines).collect()
    rejected = st.rejected_lines(lines).collect()
    assert len(typed) + len(rejected) == len(values)
    for row in typed:
        key = row["cardholder_tax_id"] + row["cardholder_name"].replace(" ", "")
        assert row["cardholder_id"] == md5_id(key)
        payee = row["payee_tax_id"] + row["payee_name"].replace(" ", "")
        assert row["payee_id"] == md5_id(payee)


def test_read_extracted_text_files(spark, tmp_path):
    from spendlake.sources.tables import read_lines

    folder = tmp_path / "extract"
    folder.mkdir()
    (folder / "201503_CPGF.csv").write_text("\n".join(["Código Órgão", line(), line(f8="")]) + "\n", encoding="utf-8")
    lines = read_lines(spark, str(folder / "*.csv"))
    assert lines.count() == 3
    assert st.typed_transactions(lines).count() == 1
    assert sorted(r["reason"] for r in st.rejected_lines(lines).collect()) == [
        "header",
        "no_cardholder",
    ]


def test_line_filters_compose(spark):
    values = [line(), line(f0="código"), "", line(f13="informações protegidas por sigilo, nos termos da legislação"), line(f8="")]
    df = lines_df(spark, values)
    kept = df.transform(st.drop_headers).transform(st.drop_blank_lines).transform(st.drop_confidential)
    assert [r["line_no"] for r in kept.collect()] == [1, 5]
    assert [r["line_no"] for r in kept.transform(st.require_cardholder).collect()] == [1]


def test_read_legacy_lines(spark, tmp_path):
    from spendlake.sources.tables import read_legacy_lines

    path = tmp_path / "201503_CPGF.csv"
    path.write_bytes(b"\xe7\xe3o\r\nA\x00B\r\n")
    values = [r["value"] for r in read_legacy_lines(spark, str(path)).collect()]
    assert values == ["ção", "A-B"]
