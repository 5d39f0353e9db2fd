"""Streaming merge of tender pages: one current version per tender id.

Only the latest successful fetch of each page URL counts, so a tender that
disappears from a re-fetched page must stop counting from that URL. One
streaming aggregation over the responses keeps exactly the state needed:

* per (day, tender id, URL): the greatest version of the tender seen on that
  URL on that day, by (fetched_at, crawl, page_offset, pos) - bounded by the
  few crawls a tender appears in and the days on which its page was fetched;
* per day and URL, under a null id: a marker with its latest successful fetch.

A version counts when it comes from its URL's latest fetch; the current
tender is the greatest counted version. A page's marker and its tenders are
written by the same batch, so the table is whole between any two batches.
Responses may arrive in any order: the state only grows by ``max``, so a late
response never replaces a version fetched later.

Since versions are kept by day, the change log can be compacted at any time
into one keyed table per day (``compact_days``) without touching the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.pages import parse_responses
from spendlake.sources.storage import run_folder
from spendlake.sources.tables import API_RESPONSES, table_path
from spendlake.streaming.statements import stream_glob

RESPONSE_SCHEMA = "url string, status int, body string, fetched_at timestamp"
VERSION_FIELDS = ["fetched_at", "crawl", "page_offset", "pos", "uasg", "situacao_aviso", "data_publicacao", "doc"]
TENDER_SCHEMA = "struct<id:bigint,uasg:bigint,situacao_aviso:string,data_publicacao:string>"


def read_response_stream(spark: SparkSession, path: str, files_per_trigger: int = 100) -> DataFrame:
    return (
        spark.readStream.schema(RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_glob(path))
    )


def tender_pages(responses: DataFrame) -> DataFrame:
    """Successful tender responses: ``url, crawl, page_offset, fetched_at, records``."""
    return parse_responses(responses).where(F.col("successful") & (F.col("resource") == "licitacoes"))


def tender_versions(pages: DataFrame) -> DataFrame:
    """One row per tender record of the pages, with the fields that order
    versions, and one with a null id for the page itself."""
    marker = F.array(F.lit(None).cast("string"))
    records = pages.select(
        "url", "crawl", "page_offset", "fetched_at", F.posexplode(F.concat("records", marker)).alias("pos", "doc")
    )
    fields = F.from_json("doc", TENDER_SCHEMA)
    head = F.substring(fields["data_publicacao"], 1, 10)
    published = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return records.select(
        fields["id"].alias("id"),
        "url",
        "fetched_at",
        "crawl",
        "page_offset",
        "pos",
        fields["uasg"].alias("uasg"),
        fields["situacao_aviso"].alias("situacao_aviso"),
        published.alias("data_publicacao"),
        "doc",
    )


def _log_writer(folder: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write_batch


def start_tender_stream(responses: DataFrame, output: str, trigger: dict | None = None):
    """Start the stateful stream of the tender merge.

    State lives in ``output/checkpoints/changes``; each micro-batch writes the
    keys it changed to ``output/changes/batch=<id>`` (overwritten when a batch
    is replayed after a stop), so a restart neither loses nor duplicates
    tenders. Returns the streaming query.
    """
    versions = tender_versions(tender_pages(responses)).groupBy(utc_day(F.col("fetched_at")).alias("day"), "id", "url")
    return (
        versions.agg(F.max(F.struct(*VERSION_FIELDS)).alias("v"))
        .writeStream.outputMode("update")
        .foreachBatch(_log_writer(f"{output}/changes"))
        .option("checkpointLocation", f"{output}/checkpoints/changes")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _current(changes: DataFrame, period: list[str]) -> DataFrame:
    """Per period and tender id, the greatest version that comes from its URL's
    latest successful fetch in the period."""
    latest = changes.groupBy(*period, "id", "url").agg(F.max("v").alias("v"))
    pages = latest.where("id is null").select(*period, "url", F.col("v.fetched_at").alias("latest"))
    counted = latest.where("id is not null").join(pages, [*period, "url"]).where(F.col("v.fetched_at") == F.col("latest"))
    fields = ["uasg", "situacao_aviso", "data_publicacao", "fetched_at", "crawl", "doc"]
    versions = counted.groupBy(*period, "id").agg(F.max("v").alias("v"))
    return versions.select(*period, "id", *(f"v.{field}" for field in fields))


def tender_table(spark: SparkSession, output: str) -> DataFrame:
    """The merged tender table from the change log: per id, the greatest
    version that comes from its URL's latest successful fetch."""
    return _current(spark.read.parquet(f"{output}/changes"), [])


def compact_days(spark: SparkSession, output: str) -> DataFrame:
    """Compact the change log into one table per UTC day of fetching, keyed by
    tender id, under ``output/days``; returns all of them with their ``day``.

    A rerun replaces the tables. The log and the stream's state stay as they
    are, so the stream can go on.
    """
    days = _current(spark.read.parquet(f"{output}/changes"), ["day"])
    days.repartition("day", "id").write.mode("overwrite").partitionBy("day").parquet(f"{output}/days")
    return spark.read.schema(days.schema).parquet(f"{output}/days").select(*days.columns)


def tender_stream_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge landed tender pages as a stream; return the current table once
    all available responses are processed."""
    output = output or run_folder(spark, "tender_stream_dedup")
    responses = read_response_stream(spark, table_path(data_dir, API_RESPONSES))
    start_tender_stream(responses, output).awaitTermination()
    return tender_table(spark, output)


def tender_pages_compaction(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the streaming merge in ``output`` up to date and compact its log;
    returns the tables of all days."""
    output = output or run_folder(spark, "tender_pages_compaction")
    responses = read_response_stream(spark, table_path(data_dir, API_RESPONSES))
    start_tender_stream(responses, output).awaitTermination()
    return compact_days(spark, output)
