"""Models of normal card use: anomaly scores and cardholder clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.spend import withdrawal
from spendlake.sources.storage import staged

# Consistency constant that turns a median absolute deviation into a
# standard-deviation estimate for normally distributed data.
MAD_TO_SIGMA = 1.4826
# Modified z-score above which a transaction is flagged (Iglewicz-Hoaglin).
ANOMALY_THRESHOLD = 3.5


def _log_amount() -> Column:
    """Signed log of the amount: spending is heavy-tailed and reversals are negative."""
    a = F.col("amount").cast("double")
    return F.signum(a) * F.log1p(F.abs(a))


def _robust_profile(df: DataFrame, key: str, prefix: str, accuracy: int) -> DataFrame:
    """Median and scaled MAD of the log amount per ``key``, from quantile
    sketches (bounded memory however many rows a key has)."""
    medians = df.groupBy(key).agg(
        F.percentile_approx("x", 0.5, accuracy).alias(f"{prefix}_median"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
    )
    deviations = df.join(medians, key).select(key, F.abs(F.col("x") - F.col(f"{prefix}_median")).alias("d"))
    mad = deviations.groupBy(key).agg(F.percentile_approx("d", 0.5, accuracy).alias("mad"))
    return medians.join(mad, key).select(
        key,
        f"{prefix}_median",
        (F.col("mad") * MAD_TO_SIGMA).alias(f"{prefix}_scale"),
        f"{prefix}_rows",
    )


def transaction_anomaly_model(typed: DataFrame, accuracy: int = 1000, min_rows: int = 5) -> DataFrame:
    """Score every transaction for how unusual its amount is for its unit
    and for its cardholder.

    The model is the median and median absolute deviation of the signed log
    amount per unit and per cardholder. Each transaction gets a modified
    z-score against both (NULL where the group has fewer than ``min_rows``
    rows or no spread); ``score`` is the larger absolute one, and
    ``anomalous`` flags scores above 3.5. Profiles are small per-key tables
    joined back to the rows; no window holds a whole unit in a task.
    """
    rows = typed.select(
        "cardholder_id", "payee_id", "unit_code", "transaction_type", "transaction_date", "amount"
    ).withColumn("x", _log_amount())
    rows = staged(rows, "scored_amounts")
    units = _robust_profile(rows, "unit_code", "unit", accuracy)
    cardholders = _robust_profile(rows, "cardholder_id", "cardholder", accuracy)

    def z(prefix: str) -> Column:
        ok = (F.col(f"{prefix}_rows") >= min_rows) & (F.col(f"{prefix}_scale") > 0)
        return F.when(ok, (F.col("x") - F.col(f"{prefix}_median")) / F.col(f"{prefix}_scale"))

    scored = (
        rows.join(units, "unit_code", "left")
        .join(cardholders, "cardholder_id", "left")
        .withColumn("unit_z", z("unit"))
        .withColumn("cardholder_z", z("cardholder"))
    )
    score = F.greatest(F.abs("unit_z"), F.abs("cardholder_z"))
    return scored.select(
        "cardholder_id",
        "payee_id",
        "unit_code",
        "transaction_type",
        "transaction_date",
        "amount",
        "unit_z",
        "cardholder_z",
        score.alias("score"),
        F.coalesce(score > ANOMALY_THRESHOLD, F.lit(False)).alias("anomalous"),
    )


FEATURES = [
    "log_amount",
    "log_mean_amount",
    "withdrawal_share",
    "payee_diversity",
    "weekend_share",
    "active_months",
]


def cardholder_features(typed: DataFrame) -> DataFrame:
    """Per cardholder: spending profile features used for clustering."""
    weekend = F.dayofweek("transaction_date").isin(1, 7)
    per = typed.groupBy("cardholder_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount").cast("double")).alias("total"),
        F.count_if(withdrawal()).alias("withdrawals"),
        F.count_distinct("payee_id").alias("payees"),
        F.count_if(weekend).alias("weekend"),
        F.count_distinct("statement_year", "statement_month").alias("months"),
    )
    n = F.col("transactions").cast("double")
    return per.select(
        "cardholder_id",
        "transactions",
        F.log1p(F.greatest(F.col("total"), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.greatest(F.col("total") / n, F.lit(0.0))).alias("log_mean_amount"),
        (F.col("withdrawals") / n).alias("withdrawal_share"),
        (F.col("payees") / n).alias("payee_diversity"),
        (F.col("weekend") / n).alias("weekend_share"),
        F.col("months").cast("double").alias("active_months"),
    )


def cardholder_spend_clusters(typed: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster cardholders by spending profile with k-means (Spark ML).

    Features: log total and log mean amount, withdrawal share, distinct
    payees per transaction, weekend share and active statement months,
    standardised to zero mean and unit variance. Output: one row per
    cardholder with its cluster, its distance to the cluster centre and the
    raw features. Training and assignment run on the executors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    features = staged(cardholder_features(typed), "cardholder_features")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centers = model.clusterCenters()
    centre_cols = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    assigned = model.transform(scaled).withColumn("f", vector_to_array("features"))
    centre = F.element_at(centre_cols, F.col("cluster") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("f"), centre, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return assigned.select(
        "cardholder_id",
        F.col("cluster").cast("int").alias("cluster"),
        distance.alias("distance"),
        "transactions",
        *FEATURES,
    )
