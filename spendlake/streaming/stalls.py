"""Live watch for crawls that stopped getting new pages before they were complete."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendlake.sources.pages import parse_responses
from spendlake.sources.storage import list_children, run_folder
from spendlake.sources.tables import API_RESPONSES, table_path
from spendlake.streaming.tenders import read_response_stream

#: A successful fetch: microseconds since 1970, the URL's hash, the page's offset, announced total and records.
Fetch = tuple[int, int, int | None, int | None, int]
FETCHES = "at array<bigint>, page array<bigint>, page_offset array<bigint>, total array<bigint>, records array<bigint>"
#: Stands for a missing number on the way to Python, where nulls would turn a column into inexact floats.
MISSING = -(1 << 63)
FOUND = "crawl string, stalled bigint, resumed bigint, failures bigint"


def is_complete(pages: Iterable[tuple[int | None, int | None, int]]) -> bool:
    """Whether a crawl's pages (offset, announced total, records) reach the
    total that the first page announces, without a gap."""
    pages = list(pages)
    if any(offset is None for offset, _, _ in pages):
        return False
    first = min(offset for offset, _, _ in pages)
    totals = [total for offset, total, _ in pages if offset == first]
    end = max(offset + records for offset, _, records in pages)
    return None not in totals and end >= min(totals) and first + sum(records for _, _, records in pages) == end


def find_stalls(fetches: Iterable[Fetch], failed: list[int], gap: int) -> Iterator[tuple[int, int | None, int]]:
    """(start, end, failures between) of each time longer than ``gap`` from one
    new page to the next while the crawl was incomplete. The time after the
    last new page has no end and is given whatever its length."""
    fetches = sorted(fetches, key=lambda f: (f[0], f[3] is not None, f[3] or 0, f[4]))
    failed = sorted(failed)
    first_seen: dict[int, int] = {}
    for at, page, _, _, records in fetches:
        if records:
            first_seen.setdefault(page, at)
    times = sorted(set(first_seen.values()))
    known: dict[int, tuple[int | None, int | None, int]] = {}
    done = 0
    for start, end in zip(times, [*times[1:], None], strict=False):
        if end is not None and end - start <= gap:
            continue
        while done < len(fetches) and fetches[done][0] <= start:
            known[fetches[done][1]] = fetches[done][2:]
            done += 1
        if not is_complete(known.values()):
            until = len(failed) if end is None else bisect_left(failed, end)
            yield start, end, until - bisect_right(failed, start)


def start_stall_stream(responses: DataFrame, output: str, minutes: int = 120, trigger: dict | None = None) -> list:
    """Start the watch over a stream of API responses; returns its two queries.

    Each crawl's fetches so far, without their bodies, are state in
    ``output/checkpoints/stalls``, so late responses correct earlier findings.
    Every micro-batch writes all stalls of the crawls it touched to
    ``output/stalls/batch=<id>`` (overwritten if it is replayed after a stop);
    they replace earlier ones. The second query keeps the time of the latest
    response of any crawl in ``output/clock``: a crawl that falls silent is
    found by what the others still receive.
    """

    def watch(key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, failed = state.get if state.exists else ([], [], [], [], [], [])
        fetches, failed = set(zip(*columns, strict=True)), list(failed)
        for chunk in chunks:
            good = chunk[chunk["successful"]]
            numbers = (good[name].tolist() for name in ("at", "page", "page_offset", "total", "records"))
            fetches.update(tuple(None if x == MISSING else x for x in fetch) for fetch in zip(*numbers, strict=True))
            failed += chunk["at"][~chunk["successful"]].tolist()
        state.update((*(list(column) for column in zip(*fetches, strict=True)), failed) if fetches else ([], [], [], [], [], failed))
        # The row without a start stands for a crawl that has no stall any more.
        rows = [(None, None, 0), *find_stalls(fetches, failed, minutes * 60_000_000)]
        found = pd.DataFrame(rows, columns=["stalled", "resumed", "failures"], dtype="Int64")
        found.insert(0, "crawl", key[0])
        yield found

    def writer(name: str):
        return lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{output}/{name}/batch={batch_id}")

    def start(rows: DataFrame, mode: str, name: str):
        stream = rows.writeStream.outputMode(mode).foreachBatch(writer(name)).trigger(**trigger or {"availableNow": True})
        return stream.option("checkpointLocation", f"{output}/checkpoints/{name}").start()

    at = F.unix_micros("fetched_at")
    known = lambda name: F.coalesce(name, F.lit(MISSING)).alias(name)
    events = parse_responses(responses).select(
        "crawl",
        "successful",
        at.alias("at"),
        F.xxhash64("url").alias("page"),
        known("page_offset"),
        known("total"),
        F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records"),
    )
    found = events.groupBy("crawl").applyInPandasWithState(
        watch, FOUND, f"{FETCHES}, failed array<bigint>", "update", GroupStateTimeout.NoTimeout
    )
    latest = responses.agg(F.max(at).alias("latest"))
    return [start(found, "update", "stalls"), start(latest, "complete", "clock")]


def stall_table(spark: SparkSession, output: str, minutes: int = 120) -> DataFrame:
    """Current stalls: those that the latest batch with the crawl wrote. One
    that hasn't ended counts once it is longer than ``minutes``."""

    def written(name: str, schema: str) -> DataFrame:
        schema += ", batch bigint"
        if not list_children(spark, f"{output}/{name}"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{output}/{name}")

    found = written("stalls", FOUND)
    current = found.join(found.groupBy("crawl").agg(F.max("batch").alias("batch")), ["crawl", "batch"])
    now = written("clock", "latest bigint").agg(F.max("latest")).scalar()
    long = F.coalesce("resumed", now) - F.col("stalled") > minutes * 60_000_000
    return current.where(long).select(
        "crawl",
        F.timestamp_micros("stalled").alias("stalled_at"),
        F.timestamp_micros("resumed").alias("resumed_at"),
        "failures",
    )


def crawl_stalls(spark: SparkSession, data_dir: str, output: str | None = None, minutes: int = 120) -> DataFrame:
    """Watch the landed API responses as a stream until all available ones are
    read; return every time longer than ``minutes`` in which an incomplete
    crawl got no new page, with the failed responses in it."""
    output = output or run_folder(spark, "crawl_stalls")
    for query in start_stall_stream(read_response_stream(spark, table_path(data_dir, API_RESPONSES)), output, minutes):
        query.awaitTermination()
    return stall_table(spark, output, minutes)
