"""Live watch for bursts of card use: many transactions on successive days."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendlake.operators import statements as st
from spendlake.sources.storage import list_children, run_folder
from spendlake.sources.tables import STATEMENT_LINES, table_path
from spendlake.streaming.statements import read_line_stream

#: A run of days: its first and last day (days since 1970), transactions and cents.
Run = tuple[int, int, int, int]
RUNS = "first array<int>, last array<int>, transactions array<bigint>, cents array<bigint>"
FOUND = "cardholder_id string, first int, last int, transactions bigint, cents bigint"


def joined_runs(runs: Iterable[Run], gap: int) -> list[Run]:
    """The runs in order, with those at most ``gap`` days apart made one."""
    found: list[Run] = []
    for first, last, transactions, cents in sorted(runs):
        if found and first - found[-1][1] <= gap:
            before = found.pop()
            first, last = before[0], max(before[1], last)
            transactions, cents = before[2] + transactions, before[3] + cents
        found.append((first, last, transactions, cents))
    return found


def start_burst_stream(lines: DataFrame, output: str, gap: int = 1, min_rows: int = 5, trigger: dict | None = None):
    """Start the watch over a stream of statement lines.

    Each cardholder's runs so far are state in ``output/checkpoints/bursts``.
    New transactions lengthen, join or begin runs, whatever their date, so the
    result doesn't depend on the order of arrival. A cardholder's state is as
    long as their runs, not their transactions. Every micro-batch writes all
    bursts of the cardholders it touched to ``output/bursts/batch=<id>``
    (overwritten if it is replayed after a stop); they replace earlier ones.
    """

    def watch(key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs: list[Run] = list(zip(*state.get, strict=True)) if state.exists else []
        for chunk in chunks:
            days = chunk.groupby("day")["cents"].agg(["size", "sum"])
            runs = joined_runs([*runs, *((int(day), int(day), int(n), int(cents)) for day, n, cents in days.itertuples())], gap)
        state.update(tuple(list(column) for column in zip(*runs, strict=True)))
        bursts = [(key[0], *run) for run in runs if run[2] >= min_rows]
        yield pd.DataFrame(bursts, columns=["cardholder_id", "first", "last", "transactions", "cents"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/bursts/batch={batch_id}")

    typed = st.classify_lines(lines).where(F.col("reason").isNull())
    used = typed.select("cardholder_id", F.unix_date("transaction_date").alias("day"), (F.col("amount") * 100).cast("bigint").alias("cents"))
    found = used.groupBy("cardholder_id").applyInPandasWithState(watch, FOUND, RUNS, "update", GroupStateTimeout.NoTimeout)
    return (
        found.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/checkpoints/bursts")
        .trigger(**trigger or {"availableNow": True})
        .start()
    )


def burst_table(spark: SparkSession, output: str) -> DataFrame:
    """Current bursts: those that the latest batch with the cardholder wrote."""
    if not list_children(spark, f"{output}/bursts"):
        written = spark.createDataFrame([], f"{FOUND}, batch bigint")
    else:
        written = spark.read.schema(f"{FOUND}, batch bigint").parquet(f"{output}/bursts")
    latest = written.groupBy("cardholder_id").agg(F.max("batch").alias("batch"))
    return written.join(latest, ["cardholder_id", "batch"]).select(
        "cardholder_id",
        F.date_from_unix_date("first").alias("first_date"),
        F.date_from_unix_date("last").alias("last_date"),
        "transactions",
        (F.col("cents").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("amount"),
    )


def card_use_bursts(spark: SparkSession, data_dir: str, output: str | None = None, gap: int = 1, min_rows: int = 5) -> DataFrame:
    """Watch the landed statement lines as a stream until all available ones
    are read; return every run of days with ``min_rows`` transactions or more."""
    output = output or run_folder(spark, "card_use_bursts")
    lines = read_line_stream(spark, table_path(data_dir, STATEMENT_LINES))
    start_burst_stream(lines, output, gap, min_rows).awaitTermination()
    return burst_table(spark, output)
