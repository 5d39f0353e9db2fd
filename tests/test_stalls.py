"""Stalled crawls against a search that reads every response again for each gap."""

import datetime as dt
import json
import random

from spendlake.operators.procurement import crawl_progress
from spendlake.streaming import stalls
from spendlake.streaming.tenders import RESPONSE_SCHEMA, read_response_stream

START = dt.datetime(2020, 1, 1)


def response(crawl, offset, minute, records=2, total=6, status=200):
    """A made-up API response."""
    body = json.dumps({"count": total, "_embedded": {"uasgs": [{"id": offset + i} for i in range(records)]}})
    return f"https://h/{crawl}/uasgs.json?offset={offset}", status, body, START + dt.timedelta(minutes=minute)


def crawl_name(url):
    return url.split("?offset=")[0]


def by_hand(spark, rows, minutes):
    found, now = set(), max(r[3] for r in rows)
    for crawl in {crawl_name(r[0]) for r in rows}:
        own = [r for r in rows if crawl_name(r[0]) == crawl]
        good = [r for r in own if r[1] == 200 and json.loads(r[2])["_embedded"]["uasgs"]]
        new = sorted({min(r[3] for r in good if r[0] == url) for url in {r[0] for r in good}})
        for start, end in zip(new, [*new[1:], None], strict=False) if new else []:
            if (end or now) - start > dt.timedelta(minutes=minutes):
                before = spark.createDataFrame([r for r in own if r[3] <= start], RESPONSE_SCHEMA)
                if not crawl_progress(before).first().complete:
                    failures = sum(r[1] != 200 and start < r[3] and (end is None or r[3] < end) for r in own)
                    found.add((crawl, start, end, failures))
    return found


def test_stalls_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rows = [response("done", o, 10 * o) for o in (0, 2, 4)]  # complete, then silent
    rows += [response("silent", 0, 0), response("silent", 2, 5), response("silent", 4, 50, status=500)]
    rows += [response("late", 0, 0), response("late", 2, 300), response("late", 0, 100), response("late", 4, 301)]
    rows += [response("late", 2, 200, status=503)] * 2 + [response("never", 0, 1, status=500), response("empty", 0, 1, 0, 0)]
    rows.append(("https://h/whole/uasgs.json?size=9", 200, response("", 0, 0)[2], START))  # its place is unknown
    order = random.Random(1)
    for _ in range(25):
        rows.append(response("mixed", order.choice([0, 2, 4, 6, 8]), order.randrange(1500), order.choice([0, 2, 2]), 10, order.choice([200, 200, 500])))
    expected = by_hand(spark, rows, 120)
    assert {crawl.split("/")[3] for crawl, *_ in expected} == {"silent", "late", "mixed", "whole"}
    order.shuffle(rows)
    landing, output = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in (rows[::2], rows[1::2]):  # the second run goes on from the checkpoint
        spark.createDataFrame(part, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for query in stalls.start_stall_stream(read_response_stream(spark, landing), output):
            query.awaitTermination()
    assert {tuple(r) for r in stalls.stall_table(spark, output).collect()} == expected
