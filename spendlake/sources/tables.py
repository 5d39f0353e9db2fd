"""Readers for the landed tables and for extracted statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATEMENT_LINES = "statement_lines"
STATEMENT_ARCHIVES = "statement_archives"
LOAD_LEDGER = "load_ledger"
API_RESPONSES = "api_responses"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed Parquet table, projecting only ``columns`` so that the
    scan reads no other column chunks."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted statement lines: ``file, line_no, value``."""
    return read_table(spark, data_dir, STATEMENT_LINES, ["file", "line_no", "value"])


def read_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """Scan extracted statement text files as one set of lines.

    ``file`` is the path of each file and ``value`` the line without its
    ending. Large files split across tasks, so no line number is attached;
    the typed load does not need one.
    """
    df = spark.read.text(path_glob)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value"))


def read_legacy_lines(spark: SparkSession, path_glob: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Scan extracted text files written in a legacy encoding (Latin-1 by
    default) with CRLF endings: the text reader passes the raw bytes
    through, which are then decoded, NULs replaced and the CR dropped."""
    from spendlake.functions.text import repair_text

    raw = read_lines(spark, path_glob)
    return raw.select("file", repair_text(F.col("value").cast("binary"), encoding).alias("value"))
