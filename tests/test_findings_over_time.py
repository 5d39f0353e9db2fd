"""Name variants, lasting changes, forecasts and tender search against brute force."""

import itertools
import json
import math
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.operators import names, procurement, series
from spendlake.operators.directory import fold_text
from spendlake.plans import analytics
from spendlake.plans import procurement as procurement_jobs
from spendlake.plans.statements import typed


def similar(all_names):
    """Matching pairs by comparing every name with every other."""
    con = duckdb.connect()
    con.execute("CREATE TABLE n (name VARCHAR)")
    con.executemany("INSERT INTO n VALUES (?)", [(n,) for n in all_names])
    pairs = con.sql("""SELECT a.name, b.name, levenshtein(a.name, b.name) AS d FROM n a JOIN n b
                       ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 3""")
    return {tuple(p) for p in pairs.fetchall() if p[2] <= min(3, max(len(p[0]), len(p[1])) // 8)}


def test_no_similar_name_is_missed(spark):
    order = random.Random(3)
    found = set()
    for _ in range(250):  # made-up suppliers, each with some misspelt copies
        base = "".join(order.choices("abcde ", k=order.randint(5, 20))) + order.choice(["", " comercio ltda", " servicos me"])
        found.add(base)
        for _ in range(4):
            chars = list(base)
            for _ in range(order.randint(1, 4)):
                at = order.randrange(len(chars))
                chars[at : at + order.randint(0, 1)] = order.choice(["", "x", "a"])
                chars = chars or ["a"]
            found.add("".join(chars))
    found |= {"a" * n for n in range(6, 40)}
    table = spark.createDataFrame([(n,) for n in found], "name string")
    assert {tuple(r) for r in names.similar_names(table).collect()} == similar(found)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_payee_name_variants(spark, data_root, name):
    folder = os.path.join(data_root, name)
    bought, ids = {}, {}
    rows = typed(spark, folder).where("not contains(transaction_type, 'SAQUE') and payee_name <> 'FALTANDO'")
    for r in rows.groupBy("payee_name", "payee_tax_id").count().collect():
        key = fold_text(r.payee_name)
        bought[key] = bought.get(key, 0) + r["count"]
        if r.payee_tax_id != "FALTANDO" and "*" not in r.payee_tax_id:
            ids.setdefault(key, set()).add(r.payee_tax_id)
    expected = {(a, b, d, bought[a], bought[b], bool(ids.get(a, set()) & ids.get(b, set()))) for a, b, d in similar(bought)}
    assert {tuple(r) for r in analytics.payee_name_variants(spark, folder).collect()} == expected


def best_division(amounts):
    n, v = len(amounts), np.mean(np.diff(amounts) ** 2) / 2
    best = (math.inf, ())
    for count in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), count):
            parts = np.split(amounts, cuts)
            if min(map(len, parts)) >= 3:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * v * math.log(n) * count
                if cost < best[0] and not math.isclose(cost, best[0], rel_tol=1e-9):
                    best = (cost, cuts)
    return list(best[1])


def test_levels_are_the_cheapest_division():
    order = np.random.default_rng(4)
    for n in range(6, 17):
        for _ in range(15):
            amounts = np.repeat(order.normal(0, 3, n), order.integers(1, 6, n))[:n] + order.normal(0, order.choice([0.1, 1]), n)
            assert series.level_starts(amounts) == best_division(amounts)
    assert series.level_starts(np.full(30, 7.5)) == [] == series.level_starts(np.arange(5.0))


SERIES = "agency_code int, statement_year int, statement_month int, amount decimal(18,2)"


def months(code, amounts, first=2010 * 12):
    return [(code, (first + i) // 12, (first + i) % 12 + 1, round(float(a), 2)) for i, a in enumerate(amounts)]


def test_breaks_and_forecasts(spark):
    order = np.random.default_rng(5)
    rows = months(1, [100.0] * 10 + [500.0] * 14 + [90.0] * 24) + months(2, [5.0] * 48) + months(3, [1.0, 9.0], 2013 * 12 + 10)
    table = spark.createDataFrame(rows, "agency_code int, statement_year int, statement_month int, amount double").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    found = [tuple(r) for r in series.spending_breaks(table).orderBy("statement_year").collect()]
    assert found == [(1, 2010, 11, 100.0, 500.0), (1, 2012, 1, 500.0, 90.0)]
    yearly = order.uniform(0, 1000, 12)
    rows = months(0, np.tile(yearly, 4)) + months(99, [7.0, 8.0], 2013 * 12 + 10)
    for code in range(1, 30):
        rows += months(code, 1000 + order.normal(0, 200, 48))
    table = spark.createDataFrame(rows, "agency_code int, statement_year int, statement_month int, amount double")
    got = series.spending_forecast(table).toPandas().sort_values(["agency_code", "year", "month"])
    assert set(got.year) == {2014} and len(got) == 12 * 31
    assert np.abs(got[got.agency_code == 0].forecast.to_numpy() - yearly).max() < 0.05 * yearly.mean()
    steady = got[got.agency_code.between(1, 29)].drop_duplicates("agency_code")
    assert steady.backtest_error.sum() < 0.85 * steady.naive_error.sum()
    assert got[got.agency_code == 99].backtest_error.isna().all()


def words(text):
    return re.findall(r"[^\W_]+", fold_text(text))


def test_tender_search_scores(spark, sf001):
    tenders = procurement_jobs.tender_upsert(spark, sf001).collect()
    objects = {r.id: o for r in tenders if isinstance(o := json.loads(r.doc).get("objeto"), str) and words(o)}
    told = {i: words(o) for i, o in objects.items()}
    text = "Aquisicao, de MATERIAL de escritório; aquisição"
    mean, expected = sum(map(len, told.values())) / len(told), {}
    for word in set(words(text)):
        having = sum(word in w for w in told.values())
        for i, w in told.items():
            if f := w.count(word):
                weight = math.log(1 + (len(told) - having + 0.5) / (having + 0.5))
                expected[i] = expected.get(i, 0) + weight * 2.2 * f / (f + 0.3 + 0.9 * len(w) / mean)
    found = {r.id: r for r in procurement_jobs.tender_search(spark, sf001, text).collect()}
    assert expected and set(found) == set(expected)
    assert all(math.isclose(found[i].score, s) and found[i].objeto == objects[i] for i, s in expected.items())
    assert procurement_jobs.tender_search(spark, sf001, " -- ").count() == 0


def test_search_ignores_objects_that_are_no_text(spark):
    docs = ['{"objeto": "Papel A4"}', '{"objeto": 5}', '{"objeto": null}', "{}", '{"objeto": ["papel"]}', '{"objeto": "--"}']
    table = spark.createDataFrame([(i, 1, d) for i, d in enumerate(docs)], "id long, uasg long, doc string")
    assert [r.id for r in procurement.tender_search(table, "PÁPEL").collect()] == [0]
