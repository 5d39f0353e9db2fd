"""Web archives: pages written as WARC files and read back.

The writer gives the same files for the same pages on any cluster. Pages are
dealt to shards by ranges of their id that hold
about as many pages each, sorted, and written one gzip member per
record; a file is closed when its compressed size reaches a limit. Record ids,
headers and digests follow from the page alone. Payloads that occur more than
once are stored once, and later pages refer to the first.

Tasks write under temporary names and report what they wrote. Only reported
files are then renamed, and the manifest that names them is written last:
files of failed or repeated attempts never show up. Archive folders can be on
any store that pyarrow opens by its URI.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.samples import bounds_passed, id_bounds
from spendlake.sources.storage import staged

RECORDS = uuid.uuid5(uuid.NAMESPACE_URL, "warc-record")
LINE = b"\r\n"
FILES = "file string, temporary string, bytes bigint, records bigint"


def _record_id(page_id: int | None, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORDS, f'{page_id} {digest} {copy}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str, first_id: int | None, copy: int) -> bytes:
    """One WARC record: a response, or a revisit if ``first_id`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first_id is not None else http + payload
    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first_id is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _record_id(first_id, digest, 0)
        headers["X-Refers-To-Page-Id"] = first_id
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + 2 * LINE


class ShardWriter:
    """Writes the sorted records of one shard after another to rolled files."""

    def __init__(self, folder: str, temporary: str, roll: int):
        self.store, self.folder = FileSystem.from_uri(folder)
        self.temporary, self.roll = temporary, roll
        self.shard, self.number, self.out = None, 0, None
        self.done: list[tuple[str, str, int, int]] = []

    def add(self, shard: int, data: bytes) -> None:
        if self.out and shard != self.shard:
            self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.out:
            self.name = f"pages-{shard:08d}-{self.number:05d}.warc.gz"
            self.part = f"{self.temporary}/{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.store.open_output_stream(f"{self.folder}/{self.part}"), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.size, self.records = self.size + len(member), self.records + 1
        if self.size >= self.roll:
            self.close()

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.done.append((self.name, self.part, self.size, self.records))
            self.number, self.out = self.number + 1, None


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    shared_from: int = 100,
    roll: int = 256 << 20,
    shard_bytes: int = 256 << 20,
) -> str:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the
    manifest's path.

    Of equal payloads of at least ``shared_from`` bytes the page with the
    smallest page_id is stored, the others are revisits of it. A null html is
    an empty payload; a null url has no header. Pages without an id come first
    and are revisits only of pages that have one; a repeated page is a revisit
    of its first copy. ``roll`` is the compressed size that closes a file,
    ``shard_bytes`` the payload that a shard should hold; ``date`` is written
    in every record, since the table has no time of its own.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = staged(
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")), "page_digests"
    )
    ids, size, unnamed = known.agg(
        F.count("page_id"), F.sum("bytes"), F.sum(F.when(F.col("page_id").isNull(), F.col("bytes")))
    ).first()
    # A small table is dealt to some shards too, of a MB or more.
    shards = lambda bytes: max(1, (bytes or 0) // shard_bytes, min(32, (bytes or 0) >> 20))
    bounds = id_bounds(known, "page_id", shards(size), ids)
    # Pages without an id come first, in shards of their own by digest.
    apart = F.pmod(F.xxhash64("digest"), F.lit(shards(unnamed)))
    shard = F.when(F.col("page_id").isNull(), apart).otherwise(shards(unnamed) + bounds_passed(F.col("page_id"), bounds))
    equal = known.where(F.col("bytes") >= shared_from).groupBy("digest")
    shared = equal.agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    shared = shared.where("copies > 1 and first_id is not null").select("digest", "first_id")
    # A row of findings goes ahead of the page it concerns, so pages are shuffled once.
    findings = known.join(shared, "digest").select(
        "page_id", F.lit(0).alias("kind"), "digest", "first_id", F.lit(None).cast("string").alias("url"), F.lit(b"").alias("payload")
    )
    contents = pages.select(
        "page_id", F.lit(1).alias("kind"), F.sha2(payload, 256).alias("digest"), F.lit(None).cast("bigint").alias("first_id"), "url", payload.alias("payload")
    )
    rows = findings.distinct().unionByName(contents)
    rows = rows.withColumn("shard", shard.cast("bigint"))
    ordered = rows.repartition("shard").sortWithinPartitions("shard", "page_id", "kind", "digest", "url")
    temporary = f"_temporary-{uuid.uuid4().hex}"
    store, root = FileSystem.from_uri(folder)
    store.create_dir(f"{root}/{temporary}", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(folder, temporary, roll)
        page, first, copies = None, {}, {}
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                shard, page_id, kind, digest, first_id, url, data = (x.as_py() for x in row)
                if page_id != page:
                    page, first, copies = page_id, {}, {}
                if kind == 0:
                    first[digest] = first_id
                    continue
                copy = copies.get(digest, 0)
                copies[digest] = copy + 1
                refers = first.get(digest) if copy or first.get(digest) != page_id else None
                writer.add(shard, record(page_id, url, data, digest, date, refers, copy))
        writer.close()
        names = [field.split()[0] for field in FILES.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in writer.done], _schema(FILES))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, part in zip(batch["file"].to_pylist(), batch["temporary"].to_pylist(), strict=True):
                if store.get_file_info(f"{root}/{part}").type != FileType.NotFound:  # else an earlier attempt renamed it
                    store.move(f"{root}/{part}", f"{root}/{name}")
            yield batch

    columns = ["shard", "page_id", "kind", "digest", "first_id", "url", "payload"]
    written = staged(ordered.select(*columns).mapInArrow(write, FILES), "archive_files")
    manifest = f"{folder}/manifest"
    written.mapInArrow(publish, FILES).drop("temporary").write.parquet(manifest)
    store.delete_dir(f"{root}/{temporary}")
    return manifest


def _schema(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, fields.split(", "))])


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of a compressed archive, read member by member."""
    pending, packer, text = b"", zlib.decompressobj(31), []
    while chunk := pending or stream.read(1 << 20):
        text.append(packer.decompress(chunk))
        pending = packer.unused_data
        if packer.eof:
            head, _, rest = b"".join(text).partition(2 * LINE)
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            packer, text = zlib.decompressobj(31), []
    if any(text):
        raise EOFError("the archive ends within a record")


ARCHIVED = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` names:
    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``. Size and digest are those of the full payload; a revisit has no
    payload of its own (null). A response whose payload doesn't match its
    digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in records(stream):
                        http, _, payload = block.partition(2 * LINE)
                        response = headers["WARC-Type"] == "response"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if response and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                        number = lambda field: int(headers[field]) if field in headers else None
                        rows.append(
                            {
                                "page_id": number("X-Page-Id"),
                                "url": headers.get("WARC-Target-URI"),
                                "record_type": headers["WARC-Type"],
                                "refers_to": number("X-Refers-To-Page-Id"),
                                "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                                "payload_digest": digest,
                                "payload": payload if response else None,
                            }
                        )
                        held += len(block)
                        if held > 8 << 20 or len(rows) >= 10000:
                            yield pa.RecordBatch.from_pylist(rows, _schema(ARCHIVED))
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _schema(ARCHIVED))

    files = spark.read.schema("file string, bytes bigint, records bigint").parquet(f"{folder}/manifest")
    return files.select("file").repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, ARCHIVED)
