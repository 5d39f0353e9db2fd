"""Landing-folder bookkeeping: expected archives, load ledger state, and the
archive-to-transaction load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.statements import TRANSACTION_COLUMNS, classify_lines
from spendlake.sources.archives import archive_contents, archive_lines, intact_archives, is_archive

STATUS_ORDER = {"done": 0, "failed": 1, "running": 2}


def month_manifest(
    spark: SparkSession, first_year: int, last_year: int, prefix: str = "cpgf_", url_template: str | None = None
) -> DataFrame:
    """Twelve rows per year from ``first_year`` to ``last_year`` (none when
    reversed), each with its archive name ``<prefix>YYYYMM.zip``.

    With ``url_template`` they also have the ``url`` to download it from: the
    template with ``{year}`` and ``{month}`` (both digits of it) filled in."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    months = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    year, month = F.format_string("%04d", "year"), F.format_string("%02d", "month")
    name = F.concat(F.lit(prefix), year, month, F.lit(".zip"))
    named = months.select("year", "month", name.alias("archive"))
    if url_template is None:
        return named
    url = F.replace(F.replace(F.lit(url_template), F.lit("{year}"), year), F.lit("{month}"), month)
    return named.withColumn("url", url)


def archive_download_plan(
    spark: SparkSession, archives: DataFrame, first_year: int = 2013, last_year: int = 2016, prefix: str = "cpgf_"
) -> DataFrame:
    """Expected monthly archives matched against the landed files: how many
    landed paths end with ``/<archive>`` and whether any does."""
    landed = (
        archives.select(F.regexp_extract("path", r"/([^/]*)$", 1).alias("archive"))
        .groupBy("archive")
        .agg(F.count(F.lit(1)).alias("archives"))
    )
    plan = month_manifest(spark, first_year, last_year, prefix)
    joined = plan.join(landed, "archive", "left")
    archives_n = F.coalesce(F.col("archives"), F.lit(0)).cast("bigint")
    return joined.select(
        "year", "month", "archive", archives_n.alias("archives"), (archives_n > 0).alias("present")
    )


def archive_fetch_list(
    spark: SparkSession, archives: DataFrame, first_year: int, last_year: int, prefix: str, url_template: str
) -> DataFrame:
    """Expected months without an intact archive in any folder: its name, the
    address to download it from and whether it is missing or damaged."""
    landed = intact_archives(archives).select(F.regexp_extract("path", r"/([^/]*)$", 1).alias("archive"), "intact")
    known = landed.groupBy("archive").agg(F.max("intact").alias("intact"))
    plan = month_manifest(spark, first_year, last_year, prefix, url_template).join(known, "archive", "left")
    reason = F.when(F.col("intact").isNull(), "missing").otherwise("damaged")
    return plan.where(~F.coalesce("intact", F.lit(False))).select("year", "month", "archive", "url", reason.alias("reason"))


def ledger_status(archives: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed ``*.zip``: ledger attempts, the status of the latest
    attempt (ties: done, failed, running), the latest successful finish and
    the state: never, loaded, stale or unfinished."""
    rank = F.lit(None).cast("int")
    for status, order in STATUS_ORDER.items():
        rank = F.when(F.col("status") == status, F.lit(order)).otherwise(rank)
    per_path = ledger.groupBy("path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(F.col("started_at"), (-F.coalesce(rank, F.lit(3))).alias("r"), F.col("status")))[
            "status"
        ].alias("last_status"),
        F.max(F.when(F.col("status") == "done", F.col("finished_at"))).alias("last_done"),
    )
    joined = archives.where(is_archive()).select("path", "modification_time").join(per_path, "path", "left")
    state = (
        F.when(F.col("attempts").isNull(), "never")
        .when(F.col("last_done") >= F.col("modification_time"), "loaded")
        .when(F.col("last_done") < F.col("modification_time"), "stale")
        .otherwise("unfinished")
    )
    return joined.select(
        "path",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
        "last_done",
        state.alias("state"),
    )


def due_archives(archives: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed ``*.zip`` rows with no successful load finished at or after
    their modification time (failed and running attempts never count)."""
    done = ledger.where(F.col("status") == "done").select(
        F.col("path").alias("done_path"), "finished_at"
    )
    candidates = archives.where(is_archive())
    loaded = (candidates["path"] == done["done_path"]) & (done["finished_at"] >= candidates["modification_time"])
    return candidates.join(done, loaded, "left_anti")


DAMAGED_MEMBER = "damaged_member"


def classify_archive_lines(archives: DataFrame) -> DataFrame:
    """Archive lines (``path, member, line_no, value``) with the statement
    load's reason and typed columns."""
    return classify_lines(archive_lines(archives))


def rejected_contents(contents: DataFrame) -> DataFrame:
    """``path, member, line_no, value, reason`` of what a load leaves out of
    archive contents: rejected lines, and a row without a line for each
    damaged member."""
    columns = ["path", "member", "line_no", "value", "reason"]
    lines = classify_lines(contents.where("damage is null").drop("damage")).where("reason is not null").select(*columns)
    damaged = contents.where("damage is not null and member is not null").withColumn("reason", F.lit(DAMAGED_MEMBER))
    return lines.unionByName(damaged.select(*columns))


def archive_load(archives: DataFrame) -> DataFrame:
    """Typed transactions of every readable archive, with the archive path."""
    classified = classify_archive_lines(archives)
    return classified.where(F.col("reason").isNull()).select("path", *TRANSACTION_COLUMNS)


def archive_rejected_lines(archives: DataFrame) -> DataFrame:
    """Quarantine of the archive load: ``path, member, line_no, value, reason``."""
    return rejected_contents(archive_contents(archives))


def merge_years(stored: DataFrame, new: DataFrame, year: str = "statement_year") -> DataFrame:
    """Stored rows of years absent from ``new``, plus every new row: the
    result of overwriting only the year partitions present in the new load.
    The set of new years is bounded by the calendar, so it is broadcast."""
    years = new.select(year).distinct()
    kept = stored.join(F.broadcast(years), year, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def merge_changes(stored: DataFrame, new: DataFrame, year: str = "statement_year") -> DataFrame:
    """What replacing the years of ``new`` would change in ``stored``: each
    distinct row whose number of copies differs, with ``copies_before`` and
    ``copies_after``.

    Only the years that ``new`` contains are read from a stored table. Copies
    are counted in each task before rows are shuffled.
    """
    years = new.select(year).distinct()
    before = stored.join(F.broadcast(years), year, "left_semi").select(*TRANSACTION_COLUMNS, F.lit(1).alias("b"), F.lit(0).alias("a"))
    after = new.select(*TRANSACTION_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("a"))
    copies = before.unionAll(after).groupBy(*TRANSACTION_COLUMNS)
    counted = copies.agg(F.sum("b").alias("copies_before"), F.sum("a").alias("copies_after"))
    return counted.where("copies_before <> copies_after")
