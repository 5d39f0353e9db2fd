"""Reports on a few transactions, with results worked out by hand."""

from decimal import Decimal

import pytest

from spendlake.operators import audit, spend
from spendlake.operators import statements as st

from conftest import lines_df


def line(amount, date, unit="3", year="2015", month="3", holder=("11", "ANA"), kind="COMPRA", payee=("22", "LOJA"), agency="2", parent="1", unit_name="U"):
    return "\t".join([parent, "P", agency, "A", unit, unit_name, year, month, *holder, kind, date, *payee, amount])


# Ana: two purchases on one Saturday, a withdrawal and a late purchase. Rui: purchases in two units and years.
LINES = [
    line("600,00", "7/3/2015"),
    line("500,00", "7/3/2015"),
    line("2500,00", "9/3/2015", kind="SAQUE CASH", payee=("", "")),
    line("40,00", "1/11/2014", payee=("23", "BAR")),
    line("10,00", "2/3/2015", holder=("12", "RUI"), payee=("23", "BAR")),
    line("10,00", "2/3/2015", holder=("12", "RUI"), payee=("23", "BAR")),
    line("30,00", "4/6/2016", unit="4", year="2016", month="6", holder=("12", "RUI"), payee=("23", "BAR LTDA")),
]


@pytest.fixture(scope="module")
def typed(spark):
    return st.typed_transactions(lines_df(spark, LINES))


def found(df, *columns):
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    return sorted(tuple(plain(r[c]) for c in columns) for r in df.collect())


def test_monthly_agency_spend(typed):
    df = spend.monthly_agency_spend(typed)
    columns = ["statement_year", "statement_month", "transactions", "amount", "withdrawals", "withdrawal_amount"]
    assert found(df, *columns) == [(2015, 3, 6, 3660.0, 1, 2500.0), (2016, 6, 1, 30.0, 0, 0.0)]


def test_unit_spend_summary(typed):
    df = spend.unit_spend_summary(typed)
    assert found(df, "unit_code", "transactions", "cardholders", "payees", "amount") == [(3, 6, 2, 3, 3660.0), (4, 1, 1, 1, 30.0)]
    assert [str(r.first_date) for r in df.where("unit_code = 3").collect()] == ["2014-11-01"]


def test_cardholder_monthly_spend(typed):
    df = spend.cardholder_monthly_spend(typed)
    assert found(df, "statement_year", "transactions", "amount", "withdrawal_amount") == [
        (2015, 2, 20.0, 0.0),
        (2015, 4, 3640.0, 2500.0),
        (2016, 1, 30.0, 0.0),
    ]


def test_withdrawal_share_by_unit(typed):
    assert found(spend.withdrawal_share_by_unit(typed), "unit_code", "share") == [(3, 2500 / 3660), (4, 0.0)]


def test_agency_yearly_change(typed):
    df = spend.agency_yearly_change(typed).orderBy("statement_year")
    assert [tuple(r)[3:] for r in df.collect()] == [
        (Decimal("3660.00"), None, None),
        (Decimal("30.00"), Decimal("3660.00"), Decimal("-3630.00")),
    ]


def test_cardholder_running_spend(typed):
    ana = spend.cardholder_running_spend(typed.where("cardholder_name = 'ANA'"))
    assert found(ana, "running_amount", "day_amount", "day_transactions") == [(40.0, 40.0, 1), (1140.0, 1100.0, 2), (3640.0, 2500.0, 1)]


def test_cardholders_multi_unit(typed):
    assert found(spend.cardholders_multi_unit(typed), "units", "unit_codes", "transactions") == [(2, [3, 4], 3)]


def test_cardholder_payee_pairs(typed):
    # The payee's id follows from its name too, so BAR and BAR LTDA are two payees.
    df = spend.cardholder_payee_pairs(typed)
    assert found(df, "purchases", "amount", "days") == [(1, 30.0, 1), (1, 40.0, 1), (2, 20.0, 1), (2, 1100.0, 1)]


def test_payee_concentration(typed):
    df = spend.payee_concentration(typed).where("statement_year = 2015")
    (row,) = df.collect()
    assert (row.payees, float(row.amount)) == (2, 1160.0)
    assert row.top_share == pytest.approx(1100 / 1160)
    assert row.hhi == pytest.approx((1100**2 + 60**2) / 1160**2)


def test_weekend_purchases(typed):
    df = spend.weekend_purchases(typed)
    assert found(df, "unit_code", "purchases", "weekend_purchases", "weekend_amount") == [(3, 5, 3, 1140.0), (4, 1, 1, 30.0)]


def test_org_directory_takes_the_most_frequent_name(spark):
    names = ["B", "A", "A", "C", "C"]  # A and C are as frequent: the smaller one counts
    df = spend.org_directory(st.typed_transactions(lines_df(spark, [line("1", "1/3/2015", unit_name=n) for n in names])))
    assert found(df, "unit_code", "unit_name", "transactions") == [(3, "A", 5)]


def test_duplicates_late_and_split_purchases(typed):
    assert found(audit.duplicate_transactions(typed), "cardholder_name", "amount", "copies") == [("RUI", 10.0, 2)]
    # 1 November to 1 March is 120 days.
    assert found(audit.late_transactions(typed), "amount", "lag_days") == [(40.0, 120)]
    assert audit.late_transactions(typed, days=120).isEmpty()
    assert found(audit.split_purchases(typed), "purchases", "amount", "largest") == [(2, 1100.0, 600.0)]
    assert audit.split_purchases(typed, limit="1100.00").isEmpty()


def test_withdrawal_limit_is_exceeded_not_reached(typed):
    assert found(audit.withdrawal_limit_breaches(typed), "withdrawals", "amount") == [(1, 2500.0)]
    assert audit.withdrawal_limit_breaches(typed, limit="2500.00").isEmpty()


def test_tax_id_name_conflicts(typed):
    df = audit.tax_id_name_conflicts(typed)
    assert found(df, "payee_tax_id", "payee_name", "rows", "amount") == [("23", "BAR", 3, 60.0), ("23", "BAR LTDA", 1, 30.0)]


def test_id_collisions_of_keys_without_separator(spark):
    rows = [line("1", "1/3/2015", holder=("1", "1 ANA")), line("1", "1/3/2015", holder=("11", "ANA"))]
    df = audit.id_collisions(st.typed_transactions(lines_df(spark, rows)))
    assert found(df, "kind", "tax_id", "name", "rows") == [("cardholder", "1", "1 ANA", 1), ("cardholder", "11", "ANA", 1)]


def test_amount_outliers(spark):
    rows = [line("10,00", "1/3/2015")] * 20 + [line("1000,00", "1/3/2015")] + [line("5000,00", "1/3/2015", unit="4")]
    df = audit.amount_outliers(st.typed_transactions(lines_df(spark, rows)))
    # A unit with a single transaction has no deviation and no outlier.
    assert found(df, "unit_code", "amount") == [(3, 1000.0)]
