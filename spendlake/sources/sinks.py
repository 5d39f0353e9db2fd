"""Writers for the transaction table, its exports and document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators.statements import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

PARTITION_COLUMN = "statement_year"
#: Partitions of the statement load's table: rows read by the load and rows recovered from its quarantine.
ORIGIN, LOADED, RECOVERED = "origin", "lines", "quarantine"


def write_partitioned(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Replace the whole table with Parquet partitioned by statement year (or
    other columns).

    No shuffle is added: statement files are monthly, so the lines of one
    task fall in one or two statement years, and the writer sorts each task's
    rows by year locally, giving about one file per task and year.
    """
    df.write.mode("overwrite").partitionBy(*partition_columns or [PARTITION_COLUMN]).parquet(path)


def overwrite_years(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Replace only the year partitions present in ``df``; keep the others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns or [PARTITION_COLUMN])
        .parquet(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned JSON-lines export, compressed with gzip: as plain
    text it would take about twenty times the space of the Parquet table."""
    df.write.mode("overwrite").json(path, compression="gzip")


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows with no key check (a document collection, a ledger)."""
    df.write.mode("append").parquet(path)


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored document collection (every appended batch)."""
    return spark.read.parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored transaction table back in the load's column order.

    The partition column comes back last from a partitioned folder; the
    select restores the published order and types.
    """
    df = spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
    return df.select(*TRANSACTION_COLUMNS)


def read_transactions_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON-lines export with the table's schema (JSON has no types)."""
    return spark.read.schema(TRANSACTION_SCHEMA).json(path).select(*TRANSACTION_COLUMNS)
