"""Reports over the typed transactions of the landed statement lines.

Each job types the lines (a narrow scan) and runs one operator; the result
is a DataFrame. Parameters carry the report's defaults. Given
``transactions``, the path of a table written by ``statement_load``, a job
reads that table instead, so a nightly run parses the lines once and every
report reads only the columns and years it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import approx, audit, directory, graph, models, names, release, series, spend
from spendlake.plans import statements
from spendlake.plans.statements import typed
from spendlake.sources.storage import staged


def monthly_agency_spend(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Spending per agency and statement month, purchases and withdrawals."""
    return spend.monthly_agency_spend(typed(spark, data_dir, transactions))


def unit_spend_summary(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Per managing unit: rows, cardholders, payees, spend, date span."""
    return spend.unit_spend_summary(typed(spark, data_dir, transactions))


def cardholder_monthly_spend(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Each cardholder's spending per statement month, with withdrawals."""
    return spend.cardholder_monthly_spend(typed(spark, data_dir, transactions))


def top_payees_by_agency(spark: SparkSession, data_dir: str, k: int = 10, transactions: str | None = None) -> DataFrame:
    """The top ``k`` payees by purchase spending per parent agency."""
    return spend.top_payees_by_agency(typed(spark, data_dir, transactions), k)


def withdrawal_share_by_unit(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Share of each unit's spending taken as cash withdrawals."""
    return spend.withdrawal_share_by_unit(typed(spark, data_dir, transactions))


def agency_yearly_change(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Yearly spending per parent agency and the change from the year before."""
    return spend.agency_yearly_change(typed(spark, data_dir, transactions))


def cardholder_running_spend(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Day-by-day running spend of each cardholder through the statement year."""
    return spend.cardholder_running_spend(typed(spark, data_dir, transactions))


def cardholders_multi_unit(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Cardholders seen under two or more managing units."""
    return spend.cardholders_multi_unit(typed(spark, data_dir, transactions))


def cardholder_payee_pairs(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Purchase relationships between cardholders and payees."""
    return spend.cardholder_payee_pairs(typed(spark, data_dir, transactions))


def payee_concentration(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Top payee share and concentration index per agency and year."""
    return spend.payee_concentration(typed(spark, data_dir, transactions))


def weekend_purchases(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Purchases on Saturdays and Sundays per managing unit."""
    return spend.weekend_purchases(typed(spark, data_dir, transactions))


def statement_month_gaps(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Months without transactions inside each unit's active span."""
    return spend.statement_month_gaps(typed(spark, data_dir, transactions))


def org_directory(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Agency hierarchy seen in the statements, names chosen by frequency."""
    return spend.org_directory(typed(spark, data_dir, transactions))


def duplicate_transactions(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Transactions loaded two or more times with identical values."""
    return audit.duplicate_transactions(typed(spark, data_dir, transactions))


def late_transactions(spark: SparkSession, data_dir: str, days: int = 60, transactions: str | None = None) -> DataFrame:
    """Transactions dated more than ``days`` before their statement month."""
    return audit.late_transactions(typed(spark, data_dir, transactions), days)


def split_purchases(spark: SparkSession, data_dir: str, limit: str = "1000.00", transactions: str | None = None) -> DataFrame:
    """Same-day purchases from one payee that together exceed ``limit``."""
    return audit.split_purchases(typed(spark, data_dir, transactions), limit)


def amount_outliers(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Amounts more than three deviations above their unit's mean."""
    return audit.amount_outliers(typed(spark, data_dir, transactions))


def id_collisions(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Hashed ids shared by different (tax id, name) pairs."""
    return audit.id_collisions(typed(spark, data_dir, transactions))


def tax_id_name_conflicts(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Payee tax ids seen under more than one payee name."""
    return audit.tax_id_name_conflicts(typed(spark, data_dir, transactions))


def cardholder_directory(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """The cardholder dimension: identity, reach and totals per id."""
    return directory.cardholder_directory(typed(spark, data_dir, transactions))


def payee_directory(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """The payee dimension: identity, reach and totals per id."""
    return directory.payee_directory(typed(spark, data_dir, transactions))


def payee_search(spark: SparkSession, data_dir: str, text: str = "FALTANDO", transactions: str | None = None) -> DataFrame:
    """Payees whose name contains ``text``, ignoring case, accents, spacing."""
    return directory.payee_search(directory.payee_directory(typed(spark, data_dir, transactions)), text)


def payee_entity_groups(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Payee ids linked by a shared tax id or exact name."""
    return graph.payee_entity_groups(typed(spark, data_dir, transactions))


def spend_network_rank(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """PageRank of cardholders and payees in the purchase network."""
    return graph.spend_network_rank(typed(spark, data_dir, transactions))


def approx_distinct_cardholders(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Estimated distinct cardholders per parent agency and year."""
    return approx.approx_distinct_cardholders(typed(spark, data_dir, transactions))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per type."""
    return approx.approx_amount_quantiles(typed(spark, data_dir, transactions))


def approx_top_payees(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Payees with at least one percent of all purchases, in one pass."""
    return approx.approx_top_payees(typed(spark, data_dir, transactions))


def transaction_anomaly_model(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Every transaction scored against its unit's and cardholder's norm."""
    return models.transaction_anomaly_model(typed(spark, data_dir, transactions))


def cardholder_spend_clusters(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Cardholders clustered by spending profile (k-means)."""
    return models.cardholder_spend_clusters(typed(spark, data_dir, transactions))


def withdrawal_limit_breaches(
    spark: SparkSession, data_dir: str, limit: str = "2000.00", transactions: str | None = None
) -> DataFrame:
    """Cardholder months whose cash withdrawals exceed ``limit``."""
    return audit.withdrawal_limit_breaches(typed(spark, data_dir, transactions), limit)


def payee_name_variants(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Pairs of payee names that differ by a few typing errors."""
    return names.payee_name_variants(typed(spark, data_dir, transactions))


def spending_breaks(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Months in which an agency's spending moved to a lasting new level."""
    return series.spending_breaks(typed(spark, data_dir, transactions))


def spending_forecast(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Agencies' spending in the next twelve months, with a backtest."""
    return series.spending_forecast(staged(typed(spark, data_dir, transactions).select("agency_code", "statement_year", "statement_month", "amount"), "forecast"))


def audit_worklist(spark: SparkSession, data_dir: str, transactions: str | None = None) -> DataFrame:
    """Cardholders ranked by how many audit checks mark their transactions."""
    return audit.audit_worklist(typed(spark, data_dir, transactions))


def anonymous_release(
    spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None, transactions: str | None = None
) -> DataFrame:
    """Write the transactions without their cardholders, in groups of at least
    ``k`` of them, to a new table at ``output`` (a run folder by default)."""
    released = release.anonymous_release(typed(spark, data_dir, transactions), k)
    if not output:
        return staged(released, "anonymous_release")
    released.write.parquet(output)
    return spark.read.schema(released.schema).parquet(output)


# Reference SQL (DuckDB) for the reports, built on the typed transactions
# of the statement reference SQL; used to test the Spark plans above.

_TYPED = f"WITH typed AS ({statements.TYPED_TRANSACTIONS_SQL}), purchases AS (SELECT * FROM typed WHERE NOT contains(transaction_type, 'SAQUE'))"
_W = "contains(transaction_type, 'SAQUE')"
_SUM = "CAST(coalesce(sum({}), 0) AS DECIMAL(28,2))"

MONTHLY_AGENCY_SPEND_SQL = f"""{_TYPED}
SELECT parent_agency_code, agency_code, statement_year, statement_month,
       CAST(count(*) AS BIGINT) AS transactions, {_SUM.format("amount")} AS amount,
       CAST(count_if({_W}) AS BIGINT) AS withdrawals,
       {_SUM.format(f"CASE WHEN {_W} THEN amount END")} AS withdrawal_amount
FROM typed GROUP BY ALL"""

UNIT_SPEND_SUMMARY_SQL = f"""{_TYPED}
SELECT unit_code, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT cardholder_id) AS BIGINT) AS cardholders,
       CAST(count(DISTINCT payee_id) AS BIGINT) AS payees,
       {_SUM.format("amount")} AS amount, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM typed GROUP BY ALL"""

CARDHOLDER_MONTHLY_SPEND_SQL = f"""{_TYPED}
SELECT cardholder_id, statement_year, statement_month, CAST(count(*) AS BIGINT) AS transactions,
       {_SUM.format("amount")} AS amount, {_SUM.format(f"CASE WHEN {_W} THEN amount END")} AS withdrawal_amount
FROM typed GROUP BY ALL"""

TOP_PAYEES_BY_AGENCY_SQL = f"""{_TYPED},
by_name AS (SELECT parent_agency_code, payee_id, payee_name, count(*) AS n, sum(amount) AS amount
            FROM purchases GROUP BY ALL),
per_payee AS (
  SELECT parent_agency_code, payee_id,
         arg_min(payee_name, (-n, payee_name)) AS payee_name,
         CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(sum(n) AS BIGINT) AS transactions
  FROM by_name GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY parent_agency_code ORDER BY amount DESC) AS INTEGER) AS rank
  FROM per_payee) WHERE rank <= 10"""

WITHDRAWAL_SHARE_BY_UNIT_SQL = f"""{_TYPED}
SELECT unit_code, amount, withdrawal_amount,
       CASE WHEN amount <> 0 THEN CAST(withdrawal_amount AS DOUBLE) / CAST(amount AS DOUBLE) END AS share
FROM (SELECT unit_code, {_SUM.format("amount")} AS amount,
             {_SUM.format(f"CASE WHEN {_W} THEN amount END")} AS withdrawal_amount
      FROM typed GROUP BY ALL)"""

DUPLICATE_TRANSACTIONS_SQL = f"""{_TYPED}
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM typed GROUP BY ALL HAVING count(*) >= 2"""

LATE_TRANSACTIONS_SQL = f"""{_TYPED}
SELECT cardholder_id, payee_id, unit_code, statement_year, statement_month, transaction_date, amount,
       CAST(make_date(statement_year, statement_month, 1) - transaction_date AS INTEGER) AS lag_days
FROM typed WHERE make_date(statement_year, statement_month, 1) - transaction_date > 60"""

SPLIT_PURCHASES_SQL = f"""{_TYPED}
SELECT cardholder_id, payee_id, transaction_date, CAST(count(*) AS BIGINT) AS purchases,
       {_SUM.format("amount")} AS amount, max(amount) AS largest
FROM purchases GROUP BY ALL
HAVING count(*) >= 2 AND sum(amount) > 1000.00 AND max(amount) <= 1000.00"""

WEEKEND_PURCHASES_SQL = f"""{_TYPED}
SELECT unit_code, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count_if(dayofweek(transaction_date) IN (0, 6)) AS BIGINT) AS weekend_purchases,
       {_SUM.format("CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN amount END")} AS weekend_amount
FROM purchases GROUP BY ALL"""

AMOUNT_OUTLIERS_SQL = f"""{_TYPED},
stats AS (SELECT unit_code, avg(CAST(amount AS DOUBLE)) AS unit_mean,
                 stddev_samp(CAST(amount AS DOUBLE)) AS unit_stddev FROM typed GROUP BY ALL)
SELECT t.unit_code, cardholder_id, payee_id, transaction_date, amount, unit_mean, unit_stddev
FROM typed t JOIN stats s USING (unit_code)
WHERE unit_stddev IS NOT NULL AND CAST(amount AS DOUBLE) > unit_mean + 3 * unit_stddev"""

AGENCY_YEARLY_CHANGE_SQL = f"""{_TYPED},
yearly AS (SELECT parent_agency_code, statement_year, CAST(count(*) AS BIGINT) AS transactions,
                  {_SUM.format("amount")} AS amount FROM typed GROUP BY ALL)
SELECT y.parent_agency_code, y.statement_year, y.transactions, y.amount, p.amount AS previous_amount,
       CAST(y.amount - p.amount AS DECIMAL(29,2)) AS change
FROM yearly y LEFT JOIN yearly p
  ON p.parent_agency_code = y.parent_agency_code AND p.statement_year = y.statement_year - 1"""

CARDHOLDER_RUNNING_SPEND_SQL = f"""{_TYPED},
daily AS (SELECT cardholder_id, statement_year, transaction_date, CAST(count(*) AS BIGINT) AS day_transactions,
                 {_SUM.format("amount")} AS day_amount FROM typed GROUP BY ALL)
SELECT *, CAST(sum(day_amount) OVER (PARTITION BY cardholder_id, statement_year ORDER BY transaction_date
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
          AS running_amount
FROM daily"""

CARDHOLDERS_MULTI_UNIT_SQL = f"""{_TYPED}
SELECT cardholder_id, CAST(count(DISTINCT unit_code) AS BIGINT) AS units,
       list_sort(list_distinct(list(unit_code))) AS unit_codes, CAST(count(*) AS BIGINT) AS transactions
FROM typed GROUP BY ALL HAVING count(DISTINCT unit_code) >= 2"""

CARDHOLDER_PAYEE_PAIRS_SQL = f"""{_TYPED}
SELECT cardholder_id, payee_id, CAST(count(*) AS BIGINT) AS purchases, {_SUM.format("amount")} AS amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(count(DISTINCT transaction_date) AS BIGINT) AS days
FROM purchases GROUP BY ALL"""

PAYEE_CONCENTRATION_SQL = f"""{_TYPED},
s AS (SELECT parent_agency_code, statement_year, payee_id, sum(amount) AS s FROM purchases GROUP BY ALL),
g AS (SELECT parent_agency_code, statement_year, CAST(count(*) AS BIGINT) AS payees,
             CAST(sum(s) AS DECIMAL(28,2)) AS amount FROM s GROUP BY ALL)
SELECT g.parent_agency_code, g.statement_year, g.payees, g.amount,
       CASE WHEN g.amount <> 0 THEN max(CAST(s.s AS DOUBLE)) / CAST(g.amount AS DOUBLE) END AS top_share,
       CASE WHEN g.amount <> 0 THEN sum(power(CAST(s.s AS DOUBLE) / CAST(g.amount AS DOUBLE), 2)) END AS hhi
FROM g JOIN s USING (parent_agency_code, statement_year)
GROUP BY g.parent_agency_code, g.statement_year, g.payees, g.amount"""

STATEMENT_MONTH_GAPS_SQL = f"""{_TYPED},
present AS (SELECT DISTINCT unit_code, statement_year * 12 + statement_month - 1 AS m FROM typed),
spans AS (SELECT unit_code, min(m) AS lo, max(m) AS hi FROM present GROUP BY ALL),
expected AS (SELECT unit_code, unnest(range(lo, hi + 1)) AS m FROM spans)
SELECT unit_code, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
FROM expected ANTI JOIN present USING (unit_code, m)"""

ORG_DIRECTORY_SQL = f"""{_TYPED},
pn AS (SELECT parent_agency_code, arg_min(parent_agency_name, (-n, parent_agency_name)) AS parent_agency_name
       FROM (SELECT parent_agency_code, parent_agency_name, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL),
an AS (SELECT agency_code, arg_min(agency_name, (-n, agency_name)) AS agency_name
       FROM (SELECT agency_code, agency_name, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL),
un AS (SELECT unit_code, arg_min(unit_name, (-n, unit_name)) AS unit_name
       FROM (SELECT unit_code, unit_name, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL),
tr AS (SELECT parent_agency_code, agency_code, unit_code, CAST(count(*) AS BIGINT) AS transactions
       FROM typed GROUP BY ALL)
SELECT tr.parent_agency_code, pn.parent_agency_name, tr.agency_code, an.agency_name, tr.unit_code,
       un.unit_name, tr.transactions
FROM tr JOIN pn USING (parent_agency_code) JOIN an USING (agency_code) JOIN un USING (unit_code)"""

ID_COLLISIONS_SQL = f"""{_TYPED},
triples AS (
  SELECT 'cardholder' AS kind, cardholder_id AS id, cardholder_tax_id AS tax_id, cardholder_name AS name FROM typed
  UNION ALL
  SELECT 'payee', payee_id, payee_tax_id, payee_name FROM typed),
counted AS (SELECT kind, id, tax_id, name, CAST(count(*) AS BIGINT) AS rows FROM triples GROUP BY ALL)
SELECT * FROM counted
WHERE (kind, id) IN (SELECT kind, id FROM counted GROUP BY ALL HAVING count(*) >= 2)"""

TAX_ID_NAME_CONFLICTS_SQL = f"""{_TYPED},
pairs AS (SELECT payee_tax_id, payee_name, CAST(count(*) AS BIGINT) AS rows,
                 CAST(sum(amount) AS DECIMAL(28,2)) AS amount
          FROM typed WHERE payee_tax_id NOT IN ('FALTANDO', 'OP00') GROUP BY ALL)
SELECT * FROM pairs
WHERE payee_tax_id IN (SELECT payee_tax_id FROM pairs GROUP BY ALL HAVING count(*) >= 2)"""

CARDHOLDER_DIRECTORY_SQL = f"""{_TYPED},
best AS (SELECT cardholder_id, arg_min((cardholder_tax_id, cardholder_name), (-n, cardholder_tax_id, cardholder_name)) AS b
         FROM (SELECT cardholder_id, cardholder_tax_id, cardholder_name, count(*) AS n FROM typed GROUP BY ALL)
         GROUP BY ALL),
totals AS (SELECT cardholder_id, CAST(count(DISTINCT unit_code) AS BIGINT) AS units,
                  CAST(count(*) AS BIGINT) AS transactions, {_SUM.format("amount")} AS amount,
                  CAST(count_if({_W}) AS BIGINT) AS withdrawals,
                  min(transaction_date) AS first_date, max(transaction_date) AS last_date
           FROM typed GROUP BY ALL)
SELECT cardholder_id, b[1] AS tax_id, b[2] AS name, units, transactions, amount, withdrawals, first_date, last_date
FROM totals JOIN best USING (cardholder_id)"""

PAYEE_DIRECTORY_SQL = f"""{_TYPED},
best AS (SELECT payee_id, arg_min((payee_tax_id, payee_name), (-n, payee_tax_id, payee_name)) AS b
         FROM (SELECT payee_id, payee_tax_id, payee_name, count(*) AS n FROM typed GROUP BY ALL)
         GROUP BY ALL),
totals AS (SELECT payee_id, CAST(count(DISTINCT parent_agency_code) AS BIGINT) AS agencies,
                  CAST(count(DISTINCT cardholder_id) AS BIGINT) AS cardholders,
                  CAST(count(*) AS BIGINT) AS transactions, {_SUM.format("amount")} AS amount,
                  min(transaction_date) AS first_date, max(transaction_date) AS last_date
           FROM typed GROUP BY ALL)
SELECT payee_id, b[1] AS tax_id, b[2] AS name, agencies, cardholders, transactions, amount, first_date, last_date
FROM totals JOIN best USING (payee_id)"""

SPEND_NETWORK_RANK_SQL = f"""{_TYPED},
edges AS (SELECT cardholder_id, payee_id, count(*) AS w FROM purchases GROUP BY ALL),
out_weight AS (SELECT cardholder_id, sum(w) AS out_w FROM edges GROUP BY ALL),
shares AS (SELECT payee_id, sum(CAST(w AS DOUBLE) / CAST(out_w AS DOUBLE)) AS s
           FROM edges JOIN out_weight USING (cardholder_id) GROUP BY ALL),
sizes AS (SELECT CAST((SELECT count(*) FROM out_weight) AS DOUBLE) AS c,
                 CAST((SELECT count(*) FROM shares) AS DOUBLE) AS p),
base AS (SELECT 0.15 / ((c + p) - 0.85 * (p + 0.85 * c)) AS r FROM sizes)
SELECT 'cardholder' AS kind, cardholder_id AS id, r AS rank FROM out_weight, base
UNION ALL
SELECT 'payee', payee_id, r * (1 + 0.85 * s) FROM shares, base"""

PAYEE_ENTITY_GROUPS_SQL = f"""{_TYPED},
memberships AS (
  SELECT DISTINCT payee_id AS node, 't:' || payee_tax_id AS key FROM purchases
  WHERE payee_tax_id <> 'FALTANDO' AND NOT contains(payee_tax_id, '*')
  UNION
  SELECT DISTINCT payee_id, 'n:' || payee_name FROM purchases WHERE payee_name <> 'FALTANDO'
  UNION
  SELECT DISTINCT payee_id, 'p:' || payee_id FROM purchases),
links AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM memberships a JOIN memberships b USING (key)),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.node, l.dst FROM r JOIN links l ON r.other = l.src)
  SELECT node, min(other) AS group_id FROM r GROUP BY node)
SELECT node AS payee_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size
FROM reach"""

WITHDRAWAL_LIMIT_BREACHES_SQL = f"""{_TYPED}
SELECT cardholder_id, statement_year, statement_month, CAST(count(*) AS BIGINT) AS withdrawals,
       {_SUM.format("amount")} AS amount
FROM typed WHERE {_W} GROUP BY ALL HAVING sum(amount) > 2000.00"""

AUDIT_WORKLIST_SQL = f"""{_TYPED},
split AS (SELECT DISTINCT cardholder_id, payee_id, transaction_date FROM ({SPLIT_PURCHASES_SQL})),
units AS (SELECT unit_code, avg(CAST(amount AS DOUBLE)) + 3 * stddev_samp(CAST(amount AS DOUBLE)) AS most FROM typed GROUP BY ALL),
marked AS (
  SELECT cardholder_id, amount,
         NOT {_W} AND (cardholder_id, payee_id, transaction_date) IN (SELECT * FROM split) AS split,
         coalesce(CAST(amount AS DOUBLE) > most, false) AS outlier,
         coalesce(make_date(statement_year, statement_month, 1) - transaction_date > 60, false) AS late
  FROM typed JOIN units USING (unit_code)),
people AS (
  SELECT cardholder_id, CAST(count_if(split) AS BIGINT) AS split_rows, CAST(count_if(outlier) AS BIGINT) AS outlier_rows,
         CAST(count_if(late) AS BIGINT) AS late_rows, CAST(count(*) AS BIGINT) AS marked_rows, {_SUM.format("amount")} AS marked_amount
  FROM marked WHERE split OR outlier OR late GROUP BY ALL),
counted AS (SELECT *, CAST(sign(split_rows) + sign(outlier_rows) + sign(late_rows) AS INTEGER) AS checks FROM people)
SELECT CAST(rank() OVER (ORDER BY checks DESC, marked_amount DESC) AS BIGINT) AS place, cardholder_id, checks,
       split_rows, outlier_rows, late_rows, marked_rows, marked_amount
FROM counted"""

CARD_USE_BURSTS_SQL = f"""{_TYPED},
days AS (SELECT cardholder_id, transaction_date AS day, count(*) AS n, sum(amount) AS amount FROM typed GROUP BY ALL),
starts AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY cardholder_id ORDER BY day) > 1, true) AS new FROM days),
runs AS (SELECT *, count_if(new) OVER (PARTITION BY cardholder_id ORDER BY day) AS run FROM starts)
SELECT cardholder_id, min(day) AS first_date, max(day) AS last_date, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM runs GROUP BY cardholder_id, run HAVING sum(n) >= 5"""
