"""Streaming statement loads: typed rows appended as files arrive, and live
agency spending totals."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import spend
from spendlake.operators import statements as st
from spendlake.sources import sinks
from spendlake.sources.storage import exists, list_children, run_folder
from spendlake.sources.tables import STATEMENT_LINES, table_path

LINE_SCHEMA = "file string, line_no bigint, value string"


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path`` (a table folder or a single file), as
    the file stream source lists the files that match its path."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}"


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int = 100) -> DataFrame:
    """Statement lines as a stream of arriving Parquet files."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_glob(path))
    )


def start_statement_stream(lines: DataFrame, output: str, trigger: dict | None = None):
    """Start the streaming load of ``lines`` into ``output``.

    Each micro-batch is classified once and written twice: typed rows to
    ``output/transactions/batch=<id>/`` (Parquet partitioned by statement
    year) and rejected lines to ``output/rejected_lines/batch=<id>/``. Both
    writes overwrite their batch folder, so a batch replayed after a stop
    replaces its own output; with the source offsets in
    ``output/checkpoints/statements`` a restart neither loses nor repeats
    lines. No state spans lines.
    """
    trigger = trigger or {"availableNow": True}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = st.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            loaded = classified.where(F.col("reason").isNull()).select(*st.TRANSACTION_COLUMNS)
            sinks.write_partitioned(loaded, f"{output}/transactions/batch={batch_id}")
            rejected = classified.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
            rejected.write.mode("overwrite").parquet(f"{output}/rejected_lines/batch={batch_id}")
        finally:
            classified.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/checkpoints/statements")
        .trigger(**trigger)
        .start()
    )


def read_stream_output(spark: SparkSession, output: str, table: str = "transactions") -> DataFrame:
    """Rows written by the statement stream: ``transactions`` (in the load's
    column order) or ``rejected_lines``."""
    df = spark.read.parquet(f"{output}/{table}")
    if table == "transactions":
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.TRANSACTION_SCHEMA.fields]
        )
    return df.select("file", "line_no", "value", "reason")


def statement_stream_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the landed statement lines through the typed load until all
    available files are processed; return the appended table."""
    output = output or run_folder(spark, "statement_stream_load")
    lines = read_line_stream(spark, table_path(data_dir, STATEMENT_LINES))
    start_statement_stream(lines, output).awaitTermination()
    return read_stream_output(spark, output)


def start_agency_spend_stream(lines: DataFrame, output: str, trigger: dict | None = None):
    """Start live agency spending totals over a stream of statement lines.

    The running totals are streaming aggregation state kept in
    ``output/checkpoints/agency_spend``; no watermark is set, so a line of
    any statement month, however late, updates its group. Each micro-batch
    writes all totals, a small table, to ``output/totals/batch=<id>``
    (overwritten if the batch is replayed after a stop), so totals are never
    counted twice and ``agency_spend_table`` reads the latest batch only.
    """
    trigger = trigger or {"availableNow": True}
    typed = st.classify_lines(lines).where(F.col("reason").isNull()).select(*st.TRANSACTION_COLUMNS)
    totals = spend.monthly_agency_spend(typed)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/totals/batch={batch_id}")

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/checkpoints/agency_spend")
        .trigger(**trigger)
        .start()
    )


def agency_spend_table(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: those of the latest batch that was written to its end."""
    batches = sorted((int(name.removeprefix("batch=")) for name in list_children(spark, f"{output}/totals")), reverse=True)
    folders = (f"{output}/totals/batch={batch}" for batch in batches)
    return spark.read.parquet(next(folder for folder in folders if exists(spark, f"{folder}/_SUCCESS")))


def streaming_agency_spend(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Maintain agency spending totals while statement lines stream in;
    return the totals once all available lines are processed."""
    output = output or run_folder(spark, "streaming_agency_spend")
    lines = read_line_stream(spark, table_path(data_dir, STATEMENT_LINES))
    start_agency_spend_stream(lines, output).awaitTermination()
    return agency_spend_table(spark, output)
