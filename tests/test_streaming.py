"""Streaming loads: same rows as the batch jobs, and a restart from the
checkpoint neither loses nor repeats input."""

import pyarrow.parquet as pq
import pytest

from spendlake.operators import spend
from spendlake.operators import statements as st
from spendlake.sources.tables import table_path
from spendlake.streaming import bursts
from spendlake.streaming import statements as stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_lines(sf001, tmp_path_factory):
    """The sample statement lines as three Parquet files in one folder."""
    folder = tmp_path_factory.mktemp("lines")
    table = pq.read_table(table_path(sf001, "statement_lines"))
    step = table.num_rows // 3 + 1
    paths = []
    for i in range(3):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def test_stream_load_resumes_without_loss_or_repeat(spark, split_lines, tmp_path):
    folder, paths = split_lines
    landing = tmp_path / "landing"
    landing.mkdir()
    output = str(tmp_path / "out")
    # First run sees one file, the restart sees all three.
    (landing / paths[0].name).write_bytes(paths[0].read_bytes())
    stream.start_statement_stream(stream.read_line_stream(spark, str(landing), 1), output).awaitTermination()
    for p in paths[1:]:
        (landing / p.name).write_bytes(p.read_bytes())
    stream.start_statement_stream(stream.read_line_stream(spark, str(landing), 1), output).awaitTermination()
    lines = spark.read.parquet(str(folder))
    assert rows(stream.read_stream_output(spark, output)) == rows(st.typed_transactions(lines))
    rejected = stream.read_stream_output(spark, output, "rejected_lines")
    assert rows(rejected) == rows(st.rejected_lines(lines))


def test_streaming_agency_spend_resumes(spark, split_lines, tmp_path):
    folder, paths = split_lines
    landing = tmp_path / "landing"
    landing.mkdir()
    output = str(tmp_path / "out")
    (landing / paths[0].name).write_bytes(paths[0].read_bytes())
    stream.start_agency_spend_stream(stream.read_line_stream(spark, str(landing), 1), output).awaitTermination()
    for p in paths[1:]:
        (landing / p.name).write_bytes(p.read_bytes())
    stream.start_agency_spend_stream(stream.read_line_stream(spark, str(landing), 1), output).awaitTermination()
    expected = spend.monthly_agency_spend(st.typed_transactions(spark.read.parquet(str(folder))))
    assert rows(stream.agency_spend_table(spark, output)) == rows(expected)


def test_bursts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    # Made-up card use: days of March on which one person pays, by arriving file.
    text = "1\tP\t2\tA\t3\tU\t2015\t3\t***.1\tANA\tCOMPRA\t{:02d}/03/2015\t9\tLOJA\t1,50"
    files = [[1, 2, 2, 8, 20], [4, 9, 9, 9], [3, 10, 21, 21]]
    folder, output = str(tmp_path / "lines"), str(tmp_path / "watch")
    found = []
    for days in files:  # the stream stops after every file and resumes
        rows = [("f", i, text.format(day)) for i, day in enumerate(days)]
        spark.createDataFrame(rows, stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        bursts.start_burst_stream(stream.read_line_stream(spark, folder), output).awaitTermination()
        table = bursts.burst_table(spark, output).orderBy("first_date").collect()
        found.append([(r.first_date.day, r.last_date.day, r.transactions, str(r.amount)) for r in table])
    assert found == [[], [], [(1, 4, 5, "7.50"), (8, 10, 5, "7.50")]]
