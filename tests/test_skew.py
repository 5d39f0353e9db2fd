"""The lookup join with a key that holds most rows."""

from pyspark.sql import functions as F

from spendlake.operators.skew import lookup


def test_lookup_equals_a_join(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("k"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, 1), (-5, 2)], "k long, id long"))
    table = rows.where("k != -5").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"))
    found = lookup(rows, table, "k", 6002)
    assert found.columns == ["k", "id", "low"]
    expected = rows.join(table.drop("n"), "k")
    assert sorted(found.collect()) == sorted(expected.collect())
    assert lookup(rows.limit(0), table.limit(0), "k", 0).count() == 0
