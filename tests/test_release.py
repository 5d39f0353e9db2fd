"""The anonymous release against its promises."""

from collections import Counter, defaultdict

import pytest

from spendlake.operators import release
from spendlake.plans import analytics
from spendlake.plans.statements import typed


def can_be_cut(rows, k):
    for side in (0, 1):
        for value in {r[side] for r in rows}:
            parts = [{r[2] for r in rows if (r[side] <= value) == before} for before in (True, False)]
            if min(map(len, parts)) >= k:
                return True
    return False


@pytest.mark.parametrize(("k", "at_once"), [(5, 500_000), (3, 40)])
def test_groups_are_the_smallest_that_hide_a_cardholder(spark, sf0001, monkeypatch, k, at_once):
    monkeypatch.setattr(release, "AT_ONCE", at_once)
    rows = [tuple(r) for r in typed(spark, sf0001).select("agency_code", "transaction_date", "cardholder_id", "transaction_type", "amount").collect()]
    released = Counter(tuple(r) for r in analytics.anonymous_release(spark, sf0001, k).collect())
    groups = {r[:4] for r in released}
    members = defaultdict(list)
    for r in rows:
        (own,) = (g for g in groups if g[0] <= r[0] <= g[1] and g[2] <= r[1] <= g[3])
        members[own].append(r)
    assert released == Counter((*g, *r[3:]) for g, own in members.items() for r in own)
    for g, own in members.items():
        agencies, dates, people = zip(*(r[:3] for r in own), strict=True)
        assert g == (min(agencies), max(agencies), min(dates), max(dates))
        assert len(set(people)) >= k and not can_be_cut(own, k)
    assert len(groups) > 5


def test_too_few_cardholders_release_nothing(spark, sf0001):
    few = typed(spark, sf0001)
    one = few.select("cardholder_id").first()[0]
    assert release.anonymous_release(few.where(few["cardholder_id"] == one), 2).count() == 0


def test_large_groups_stay_spread_over_tasks(spark, monkeypatch):
    rows = spark.range(1000).selectExpr(
        "int(id % 7) agency_code",
        "date_add(date'2015-01-01', int(id % 30)) transaction_date",
        "string(id % 90) cardholder_id",
        "'COMPRA' transaction_type",
        "1.00 amount",
    )
    plans, staged = [], release.staged

    def spy(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, job)

    monkeypatch.setattr(release, "AT_ONCE", 200)
    monkeypatch.setattr(release, "staged", spy)
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as with tables too large to be broadcast unasked
    try:
        assert release.anonymous_release(rows).count() == 1000
    finally:
        spark.conf.set(size, before)
    rounds = [plan for plan in plans if "Join" in plan]
    assert rounds and not any("SortMergeJoin" in plan for plan in rounds)
