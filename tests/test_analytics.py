"""Reports without a single exact answer, checked against brute force or
their stated bounds. Transactions here are made up for the tests, or typed
from the landed sample tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.operators import approx, directory, graph, models, spend
from spendlake.operators.statements import TRANSACTION_SCHEMA, typed_transactions
from spendlake.sources.tables import statement_lines


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return typed_transactions(statement_lines(spark, sf001)).cache()


def txn(card, payee, tax="T", name="N", kind="COMPRA", amount="10.00", day=1, unit=1, year=2015, month=3):
    return (
        card, payee, 1, "P", 2, "A", unit, "U", year, month, "***", card, kind,
        dt.date(2015, 2, day), tax, name, Decimal(amount),
    )


def test_approx_distinct_within_bound(typed):
    est = approx.approx_distinct_cardholders(typed).collect()
    exact = {
        (r["parent_agency_code"], r["statement_year"]): r["n"]
        for r in typed.groupBy("parent_agency_code", "statement_year").agg(F.count_distinct("cardholder_id").alias("n")).collect()
    }
    assert len(est) == len(exact)
    for r in est:
        n = exact[(r["parent_agency_code"], r["statement_year"])]
        assert abs(r["cardholders_estimate"] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(typed):
    amounts = defaultdict(list)
    for r in typed.select("transaction_type", "amount").collect():
        amounts[r["transaction_type"]].append(float(r["amount"]))
    for r in approx.approx_amount_quantiles(typed).collect():
        values = np.array(amounts[r["transaction_type"]])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_approx_top_payees_heavy_hitters(typed):
    rows = [r["payee_id"] for r in typed.where(~F.col("transaction_type").contains("SAQUE")).select("payee_id").collect()]
    counts, n = Counter(rows), len(rows)
    found = {r["payee_id"]: r["purchases_estimate"] for r in approx.approx_top_payees(typed).collect()}
    for payee, c in counts.items():
        if c >= 0.01 * n:
            assert payee in found
        if c < 0.009 * n:
            assert payee not in found
    for payee, estimate in found.items():
        assert abs(estimate - counts[payee]) <= 0.001 * n


def power_iteration(edges, nodes, d=0.85, rounds=500):
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for (s, _), w in edges.items():
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[index[v]] for v in nodes if out[v] == 0)
        nxt += d * dangling / n
        for (s, t), w in edges.items():
            nxt[index[t]] += d * r[index[s]] * w / out[s]
        r = nxt
    return {v: r[index[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    rows = [
        txn("c1", "p1"), txn("c1", "p1"), txn("c1", "p2"), txn("c2", "p2"),
        txn("c3", "p3"), txn("c3", "p1"), txn("c4", "p9", kind="SAQUE"),
    ]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    got = {(r["kind"], r["id"]): r["rank"] for r in graph.spend_network_rank(df).collect()}
    edges = Counter((("cardholder", c), ("payee", p)) for c, p in [(r[0], r[1]) for r in rows if r[12] != "SAQUE"])
    nodes = sorted({s for s, _ in edges} | {t for _, t in edges})
    expected = power_iteration(edges, nodes)
    assert set(got) == set(expected)
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_entity_groups_match_union_find(spark):
    rows = [
        txn("c", "p1", tax="111", name="ALFA"),
        txn("c", "p2", tax="111", name="BETA"),
        txn("c", "p3", tax="222", name="BETA"),
        txn("c", "p4", tax="333", name="GAMA"),
        txn("c", "p5", tax="***.1", name="FALTANDO"),
        txn("c", "p6", tax="***.1", name="FALTANDO"),
        txn("c", "p7", tax="FALTANDO", name="GAMA"),
        txn("c", "p8", tax="999", name="X", kind="SAQUE"),
    ]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    got = {r["payee_id"]: (r["group_id"], r["group_size"]) for r in graph.payee_entity_groups(df).collect()}
    pairs = [(r[1], r[1]) for r in rows if r[12] != "SAQUE"]
    by_key = defaultdict(list)
    for r in rows:
        if r[12] == "SAQUE":
            continue
        if r[14] != "FALTANDO" and "*" not in r[14]:
            by_key["t" + r[14]].append(r[1])
        if r[15] != "FALTANDO":
            by_key["n" + r[15]].append(r[1])
    for members in by_key.values():
        pairs += [(members[0], m) for m in members[1:]]
    assert got == union_find_groups(pairs)


def test_top_payees_keeps_ties(spark):
    rows = [txn("c", f"p{i}", name=f"N{i}", amount="5.00") for i in range(12)]
    got = spend.top_payees_by_agency(spark.createDataFrame(rows, TRANSACTION_SCHEMA), k=10).collect()
    assert len(got) == 12 and {r["rank"] for r in got} == {1}


def test_payee_search_laws(spark, typed):
    payees = directory.payee_directory(typed).cache()
    plain = {r["payee_id"] for r in directory.payee_search(payees, "uniao").collect()}
    assert plain == {r["payee_id"] for r in directory.payee_search(payees, "  UNIÃO ").collect()}
    assert directory.payee_search(payees, "").count() == payees.count()
    missing = directory.payee_search(payees, "faltando").collect()
    assert all("FALTANDO" in r["name"] for r in missing)
    assert directory.fold_text("  João  DA  Silva ") == "joao da silva"


def test_anomaly_model_scores_every_row(typed):
    scored = models.transaction_anomaly_model(typed)
    assert scored.count() == typed.count()
    flagged = scored.where("anomalous").collect()
    assert all(r["score"] > 3.5 for r in flagged)


def test_clusters_cover_every_cardholder(typed):
    clusters = models.cardholder_spend_clusters(typed, k=4)
    assert clusters.count() == typed.select("cardholder_id").distinct().count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


def test_month_gaps_small_case(spark):
    rows = [txn("c", "p", unit=5, year=2015, month=1), txn("c", "p", unit=5, year=2015, month=4)]
    gaps = sorted(tuple(r) for r in spend.statement_month_gaps(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect())
    assert gaps == [(5, 2015, 2), (5, 2015, 3)]


def test_first_withdrawal_is_a_raw_withdrawal_row(spark, sf001):
    from spendlake.operators import profiling
    from spendlake.operators.statements import raw_transactions

    raw = raw_transactions(statement_lines(spark, sf001))
    [row] = profiling.first_withdrawal(raw).collect()
    assert row["transaction_type"].startswith("SAQUE")
    assert raw.where(" AND ".join(f"{c} = '{row[c]}'" for c in ["cardholder_id", "transaction_type", "amount", "transaction_date"])).count() >= 1
    none = profiling.first_withdrawal(raw.where("transaction_type NOT LIKE 'SAQUE%'"))
    assert none.count() == 0


def test_anomaly_model_flags_injected_outliers(spark):
    # Made-up card use: steady amounts per unit and cardholder, plus two spikes.
    rows = []
    for unit in (1, 2):
        for card in range(6):
            for day in range(1, 21):
                rows.append(txn(f"c{unit}{card}", "p", unit=unit, day=day, amount=f"{50 + (day * 7 + card) % 11}.00"))
    rows.append(txn("c10", "p", unit=1, day=25, amount="9000.00"))
    rows.append(txn("c23", "p", unit=2, day=26, amount="12000.00"))
    scored = models.transaction_anomaly_model(spark.createDataFrame(rows, TRANSACTION_SCHEMA))
    flagged = {(r["cardholder_id"], str(r["amount"])) for r in scored.where("anomalous").collect()}
    assert flagged == {("c10", "9000.00"), ("c23", "12000.00")}


def test_clusters_recover_separated_groups(spark):
    # Made-up cardholders in two clearly different spending patterns.
    rows = []
    for card in range(10):
        for day in range(1, 11):
            rows.append(txn(f"small{card}", f"p{day % 2}", day=day, amount="20.00"))
            rows.append(txn(f"big{card}", f"q{day}", kind="SAQUE CASH", day=day, amount="3000.00"))
    clusters = models.cardholder_spend_clusters(spark.createDataFrame(rows, TRANSACTION_SCHEMA), k=2)
    by_group = defaultdict(set)
    for r in clusters.collect():
        by_group[r["cardholder_id"][:3]].add(r["cluster"])
    assert len(by_group["sma"]) == 1 and len(by_group["big"]) == 1
    assert by_group["sma"] != by_group["big"]
