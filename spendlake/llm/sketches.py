"""Document fingerprints: the smallest shingle hashes of a text.

A sketch is the sorted array of a text's ``size`` smallest distinct hashes of
five-word shingles. The sketch of a union is what remains of both sketches
after sorting and cutting, so parts of a document or corpus can be sketched
apart and merged. From two sketches follow the share of shingles they have in
common, how much of one text the other holds, and how many distinct shingles
there are; up to ``size`` shingles these are exact. All of it is built from
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.samples import bounds_passed, id_bounds

SIZE = 128
SHINGLE = 5
#: Documents whose ids lie together are compared with their neighbours in blocks of about so many,
#: of which there are at most MOST_BLOCKS: the table of block heads is broadcast.
BLOCK, MOST_BLOCKS = 500, 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column | str, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """Sorted array of the ``size`` smallest distinct shingle hashes.

    Words are parted by white space and keep their case. A text with fewer words
    than a shingle is one shingle; a null text or one without words has an
    empty sketch.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def hashes(word: Column) -> Column:
        long = F.transform(
            F.sequence(F.lit(0), F.size(word) - shingle), lambda i: F.xxhash64(*(F.get(word, i + j) for j in range(shingle)))
        )
        short = F.when(F.size(word) > 0, F.array(F.xxhash64(word))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(word) >= shingle, long).otherwise(short)

    distinct = _let(F.transform(words, lambda w: F.xxhash64(w)), hashes)
    return F.slice(F.sort_array(F.array_distinct(distinct)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of the two sketched texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the two texts' distinct shingles that both hold; 1
    for two texts without words, 0 if only one has none."""
    shared = lambda both: F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
    return _let(merge(a, b, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(shared(both)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.get(a, F.size(a) - 1).cast("double") + 2.0**63) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second
    holds; 1 for a text without words."""
    held = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(held, F.lit(1.0)))


def merged_sketches(sketches: DataFrame, keys: list[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch per group of rows. Hashes are ranked in each task before the
    shuffle, so a group that holds most rows sends few of them. Groups without
    any shingle have no row."""
    order = Window.partitionBy(*keys).orderBy("hash")
    hashes = sketches.select(*keys, F.explode(column).alias("hash")).distinct()
    smallest = hashes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(column))


def sketch_edits(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """How sketches follow an edit: each document against a half-replaced copy.

    The edited text keeps a document's first half; the rest is replaced by the
    beginning of the next document, by descending doc_id (the last is followed
    by the first). Returns ``doc_id, n_chars, edited_text, sketch,
    edited_sketch, near_edited, near_next``. A null text is empty. Repeated
    doc_ids follow each other in the order of their texts, rows without a
    doc_id come last. A document that is alone is its own next one.

    Texts are shuffled once, in blocks of neighbouring ids; the first document
    of each block is also sent to the block before it.
    """
    count = docs.count()
    blocks = max(1, min(MOST_BLOCKS, count // BLOCK))
    bounds = id_bounds(docs.select(F.col("doc_id").cast("bigint")), "doc_id", blocks, count)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    block = blocks - bounds_passed(F.col("doc_id"), bounds)
    rows = rows.withColumn("block", F.when(F.col("doc_id").isNull(), blocks + 1).otherwise(block))
    every = Window.orderBy("block")
    heads = rows.groupBy("block").agg(F.max("doc_id").alias("head"))
    before = F.coalesce(F.lag("block").over(every), F.max("block").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    heads = heads.select("head", before.alias("also"))
    sent = F.when(F.col("also").isNull(), F.array("block")).otherwise(F.array("block", "also"))
    dealt = (
        rows.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .select("doc_id", "text", F.posexplode(sent).alias("guest", "block"))
        .repartition("block")
        .withColumn("sketch", sketch("text", size))
    )
    order = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)
    )
    return (
        dealt.withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_sketch", F.lead("sketch").over(order))
        .where("guest = 0")
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
        .withColumn("edited_text", edited)
        .withColumn("edited_sketch", sketch("edited_text", size))
        .select(
            "doc_id",
            "n_chars",
            "edited_text",
            "sketch",
            "edited_sketch",
            resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"),
        )
    )
