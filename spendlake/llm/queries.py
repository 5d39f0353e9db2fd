"""The training-data operators, each applied to its whole table of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import bpe, language, mixing, packing, pii, quality, simhash, sketches, topk, warc, whitening
from spendlake.sources.storage import run_folder
from spendlake.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(of: int) -> Column:
    """A document's fold, from 0 to ``of`` - 1: the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer (by default the byte-level one) in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` repeated or thinned to smoothed source weights, shuffled;
    ``copy`` numbers a document's copies."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of packed sequences, their token ids told by a checksum."""
    pieces = packing.pack_documents(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of at most 2048 tokens."""
    return packed_pieces(_table(spark, data_dir, "documents"), tokenizer or tokenizer_path())


def page_archive(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``pages`` written as web archives and read back from them."""
    output = output or run_folder(spark, "page_archive")
    warc.write_archives(_table(spark, data_dir, "pages"), output)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(spark, output).select(*columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts by kind, a digest of what stands
    in plain text (``base_sha256``) and all spans, disguised ones included."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(pii.spans_text(plain), 256).alias("base_sha256"),
        pii.spans_text(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(fold(3) != 1))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every 50th vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.quantised("embedding").alias("vector"))
    return topk.top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    groups = simhash.near_copies(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Trained on four fifths of the documents and their labels."""
    return quality.fit_quality(docs.where(fold(5) != 0), labels.where(fold(5) != 0))


#: Documents with a lower chance of being good are left out.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, and whether that is enough to keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, _table(spark, data_dir, "labels")))
    kept = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", kept)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and of a half-replaced copy, and how
    alike they are. Fingerprints print the upper half of each hash."""
    found = sketches.sketch_edits(_table(spark, data_dir, "documents"))
    upper = lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0")
    printed = lambda hashes: F.array_join(F.transform(hashes, upper), "")
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        printed("sketch").alias("fingerprint"),
        printed("edited_sketch").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def white_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``embeddings`` in their 16 strongest directions, uncorrelated and of equal variance."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whitening.grid("embedding").alias("vector"))
    return whitening.whiten(vectors)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_documents(encoded, tokenizer, joined=True).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
