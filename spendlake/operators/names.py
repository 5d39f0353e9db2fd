"""Supplier names that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import MISSING
from spendlake.operators.directory import folded
from spendlake.operators.spend import purchases
from spendlake.sources.storage import staged

#: Characters of a piece of a name; four still leave one common piece in the shortest names that can match.
PIECE = 4
#: Most errors, and characters of a name that allow for one.
MOST_ERRORS, PER_ERROR = 3, 8


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``name, variant, distance`` of the distinct ``names`` (``name``)
    that at most three insertions, deletions or replacements turn into each
    other, and at most one for every eight characters of the longer name.

    An error spoils at most four of a name's four-letter pieces. So two names
    with k errors share one of the 4k + 1 rarest pieces of each, at nearly the
    same place, and only names that do are compared. Common words (LTDA,
    COMERCIO) are in most names and hardly ever among the rarest pieces, which
    keeps the groups small. No pair is missed.
    """
    size = F.char_length("name")
    named = names.select("name", size.alias("size")).where(size >= PER_ERROR - 1)
    places = F.sequence(F.lit(1), F.col("size") - PIECE + 1)
    pieces = named.select("name", "size", F.posexplode(F.transform(places, lambda i: F.substr("name", i, F.lit(PIECE)))).alias("at", "piece"))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    # The partner may be longer and so allow for one error more.
    errors = F.least(F.lit(MOST_ERRORS), F.floor((F.col("size") + MOST_ERRORS) / PER_ERROR))
    rarest = Window.partitionBy("name").orderBy("names", "piece", "at")
    ranked = pieces.join(common, "piece").withColumn("rank", F.row_number().over(rarest))
    keys = staged(ranked.where(F.col("rank") <= PIECE * errors + 1).select("name", "size", "piece", "at"), "name_pieces")
    longer = keys.select(F.col("name").alias("other"), F.col("size").alias("longer"), "piece", F.col("at").alias("there"))
    asked = keys.withColumn("longer", F.explode(F.sequence(F.col("size"), F.col("size") + MOST_ERRORS)))
    near = asked.join(longer, ["piece", "longer"]).where(
        (F.abs(F.col("at") - F.col("there")) <= MOST_ERRORS) & ((F.col("size") < F.col("longer")) | (F.col("name") < F.col("other")))
    )
    allowed = F.least(F.lit(MOST_ERRORS), F.floor(F.col("longer") / PER_ERROR))
    compared = near.withColumn("distance", F.levenshtein("name", "other", MOST_ERRORS)).where(F.col("distance").between(1, allowed))
    return compared.select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("variant"), "distance").distinct()


def payee_name_variants(typed: DataFrame) -> DataFrame:
    """Pairs of payee names that probably denote one supplier, misspelt: their
    distance, the purchases under each and whether a full tax id occurs with
    both. Names are compared without case, accents and extra spaces."""
    bought = purchases(typed).where(F.col("payee_name") != MISSING).groupBy("payee_name", "payee_tax_id").agg(F.count(F.lit(1)).alias("n"))
    named = staged(bought.withColumn("name", folded("payee_name")).drop("payee_name"), "payee_names")
    counts = named.groupBy("name").agg(F.sum("n").alias("purchases"))
    pairs = staged(similar_names(counts), "name_pairs")
    full = (F.col("payee_tax_id") != MISSING) & ~F.col("payee_tax_id").contains("*")
    known = named.where(full).select("name", "payee_tax_id").distinct()
    shared = pairs.join(known, "name").join(known.withColumnRenamed("name", "variant"), ["variant", "payee_tax_id"])
    shared = shared.select("name", "variant", F.lit(True).alias("shared")).distinct()
    others = counts.select(F.col("name").alias("variant"), F.col("purchases").alias("variant_purchases"))
    return (
        pairs.join(counts, "name")
        .join(others, "variant")
        .join(shared, ["name", "variant"], "left")
        .select("name", "variant", "distance", "purchases", "variant_purchases", F.coalesce("shared", F.lit(False)).alias("same_tax_id"))
    )
