"""Physical plan shape of the hot paths: no Python and no shuffle in the
line parse, pruned scans, one scan per profile, partition pruning."""

import re

import pytest

from spendlake.functions.parse import decimal_text_value
from spendlake.functions.text import is_blank, trim_field
from spendlake.operators import profiling
from spendlake.operators import statements as st
from spendlake.operators import spend
from spendlake.plans.statements import run_statement_load
from spendlake.sources import sinks


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/statement_lines.parquet")


def test_typed_parse_is_one_narrow_jvm_stage(lines):
    text = plan(st.typed_transactions(lines))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_value(spark, lines):
    qe = st.typed_transactions(lines)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in qe


def test_profile_scans_once(lines):
    text = plan(profiling.profile(st.raw_transactions(lines)))
    assert text.count("FileScan") == 1


def test_monthly_report_aggregates_map_side(lines):
    text = plan(spend.monthly_agency_spend(st.typed_transactions(lines)))
    assert text.count("HashAggregate") >= 2 and text.count("Exchange") == 1


def test_year_filter_prunes_partitions(spark, lines, tmp_path):
    paths = run_statement_load(lines, str(tmp_path / "load"))
    stored = sinks.read_transactions(spark, paths["transactions"]).where("statement_year = 2015")
    text = plan(stored)
    assert "PartitionFilters: [isnotnull(statement_year" in text and "= 2015" in text
    json_rows = sinks.read_transactions_json(spark, paths["transactions_json"])
    assert json_rows.count() == sinks.read_transactions(spark, paths["transactions"]).count()
    rejected = spark.read.parquet(paths["rejected_lines"])
    assert rejected.count() + json_rows.count() == lines.count()


def test_api_bodies_parsed_once_after_url_filter(spark, sf001):
    from spendlake.sources import pages

    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    text = plan(pages.counted_pages(responses, "licitacoes"))
    assert text.count("from_json") == 1
    generate_at = text.index("Generate")
    url_filter_at = text.index("regexp_extract(url", generate_at)
    assert url_filter_at > generate_at


def test_typed_parse_splits_each_line_once(lines):
    text = plan(st.typed_transactions(lines))
    assert text.count("split(") == 1


def test_field_edges_are_told_without_walking_through_the_text(spark):
    values = ["", " ", "a", "é", " é", "é ", "\x01x\x1f", "!", "a b", "\u00a0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    control = "".join(map(chr, range(0x21)))
    trimmed = df.select(trim_field(df["v"]).alias("t"), is_blank(df["v"]).alias("blank"))
    want = [None if v is None else v.strip(control) for v in values]
    assert [tuple(r) for r in trimmed.collect()] == [(v, None if v is None else v == "") for v in want]
    lines = spark.createDataFrame([("",)], "value string").repartition(1)
    text = plan(st.typed_transactions(lines))
    assert "substring(cast(" in text and not re.search(r"substring\((?!cast\()", text)


def test_numbers_in_text_are_told_from_other_text(spark):
    values = {"1": 1.0, " 1.50 ": 1.5, "\t-2": -2.0, "+3": 3.0, "": None, "ANA": None, "***.1": None, "1,5": None, ".5": None, "/1": None, "é1": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(decimal_text_value(df["v"])).collect()] == list(values.values())
