"""Monthly ZIP archives of statement files, expanded on the executors.

Archives are rows of a binary table (``path, content``: the landing folder as
landed, or ``spark.read.format("binaryFile")`` over it). Each archive is
opened with :mod:`zipfile` inside a ``mapInArrow`` task; every member is read
as a stream and split into lines at CRLF, LF or a lone CR on the raw bytes (so
byte 0x85 never breaks a line), NUL bytes become ``-`` and the bytes decode as
ISO-8859-1. Output is produced in bounded Arrow batches.

What can't be read is told and never stops the others: a damaged member gives
the lines before the damage and one row that describes it.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".zip"
CONTENT_SCHEMA = "path string, member string, line_no bigint, value string, damage string"
INVENTORY_SCHEMA = "path string, is_archive boolean, readable boolean, members int, lines bigint, bytes bigint"
UNREADABLE = "unreadable archive"
#: What zipfile raises on damaged, encrypted or unsupported members.
DAMAGE = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError, NotImplementedError)
LINE_END = re.compile(rb"\r\n|\r|\n")


def stream_lines(stream: io.BufferedIOBase, chunk: int = 1 << 20) -> Iterator[bytes]:
    """Lines of a byte stream without their endings; at most a chunk and a line are held."""
    rest = b""
    while data := stream.read(chunk):
        data = rest + data
        held = b"\r" if data.endswith(b"\r") else b""  # its LF may follow in the next chunk
        *lines, rest = LINE_END.split(data[: len(data) - len(held)])
        rest += held
        yield from lines
    if rest:
        yield rest.removesuffix(b"\r")


def member_lines(path: str, content: bytes | None) -> Iterator[tuple[str | None, int | None, bytes | None, str | None]]:
    """(member, line number, line, damage) of an archive: every line, then a
    row without a line for each member or archive that is damaged."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = [info for info in archive.infolist() if not info.is_dir()]
    except DAMAGE:
        yield None, None, None, UNREADABLE
        return
    for info in members:
        try:
            with archive.open(info) as stream:
                for number, line in enumerate(stream_lines(stream), start=1):
                    yield info.filename, number, line, None
        except DAMAGE as error:
            yield info.filename, None, None, f"{type(error).__name__}: {error}"


def is_archive(path_col: str = "path"):
    """True for a file named ``*.zip`` (case-sensitive)."""
    return F.col(path_col).endswith(ARCHIVE_SUFFIX)


def archive_contents(
    archives: DataFrame,
    encoding: str = "ISO-8859-1",
    nul_replacement: str = "-",
    batch_lines: int = 10000,
) -> DataFrame:
    """``path, member, line_no, value, damage``: the repaired text lines of
    every ``*.zip``, and a row with ``damage`` and no line for each damaged
    member (member set) or unreadable archive (member null)."""
    nul = nul_replacement.encode(encoding)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CONTENT_SCHEMA.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        rows: list[tuple] = []

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                path = path.as_py()
                for member, number, line, damage in member_lines(path, content.as_py()):
                    value = None if line is None else line.replace(b"\x00", nul).decode(encoding)
                    rows.append((path, member, number, value, damage))
                    if len(rows) >= batch_lines:
                        yield flushed()
        if rows:
            yield flushed()

    return archives.where(is_archive()).select("path", "content").mapInArrow(expand, CONTENT_SCHEMA)


def archive_lines(archives: DataFrame, encoding: str = "ISO-8859-1", nul_replacement: str = "-") -> DataFrame:
    """Repaired text lines of every member of every readable ``*.zip``:
    ``path, member, line_no, value``. Unreadable archives yield no lines;
    other files are skipped."""
    return archive_contents(archives, encoding, nul_replacement).where("damage is null").drop("damage")


def archive_inventory(archives: DataFrame) -> DataFrame:
    """One row per landed file: whether it is named ``*.zip``, whether its ZIP
    directory reads, its member and line counts (as ``archive_lines`` would
    produce them; NULL unless readable) and its size in bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, size, content in zip(*(batch.column(c) for c in ("path", "length", "content")), strict=True):
                row = {"path": path.as_py(), "is_archive": path.as_py().endswith(ARCHIVE_SUFFIX), "bytes": size.as_py()}
                row["readable"] = False
                if row["is_archive"]:
                    members, lines = 0, 0
                    try:
                        with zipfile.ZipFile(io.BytesIO(content.as_py() or b"")) as archive:
                            members = sum(not info.is_dir() for info in archive.infolist())
                        row["readable"] = True
                    except DAMAGE:
                        pass
                    if row["readable"]:
                        lines = sum(number is not None for _, number, _, _ in member_lines(path.as_py(), content.as_py()))
                        row |= {"members": members, "lines": lines}
                rows.append(row)
            kinds = {"string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64()}
            fields = [(name, kinds[kind]) for name, kind in map(str.split, INVENTORY_SCHEMA.split(", "))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return archives.select("path", "length", "content").mapInArrow(count, INVENTORY_SCHEMA)


def intact_archives(archives: DataFrame) -> DataFrame:
    """``path, intact``: whether each ``*.zip`` opens and every member unpacks
    completely with the right checksum."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intact = []
            for content in batch.column("content"):
                try:
                    with zipfile.ZipFile(io.BytesIO(content.as_py() or b"")) as archive:
                        intact.append(archive.testzip() is None)
                except DAMAGE:
                    intact.append(False)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(intact, pa.bool_())], ["path", "intact"])

    return archives.where(is_archive()).select("path", "content").mapInArrow(test, "path string, intact boolean")


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder as ``path, modification_time, length, content``,
    every file under it (archives and others), one row per file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
