"""A consumer group reads, commits and resumes without reading a record twice."""

from __future__ import annotations

import datetime as dt
import json

from tidelog.plans import consumers
from tidelog.schemas import OFFSET_COMMIT_SCHEMA, RECORD_SCHEMA
from tidelog.sources import read_offset_commits, read_records
from tidelog.sources.kafka import starting_offsets


def test_committed_records_are_not_read_again(spark, small_root, scratch):
    records, table, group = read_records(spark, small_root), f"{scratch}/commits", "reader"
    read_offset_commits(spark, small_root).write.parquet(table)
    identity = ["topic", "partition", "offset"]
    early = records.where("offset < 50")
    seen = []
    for arrived in (early, records, records):
        read = consumers.resume_view(arrived, spark.read.parquet(table), group)
        seen.append({tuple(r) for r in read.select(*identity).collect()})
        consumers.commit_read(read, group, table)
    assert seen[0] and seen[1] and not seen[2]
    assert not seen[0] & seen[1]
    assert seen[0] | seen[1] == {tuple(r) for r in records.select(*identity).collect()}


def scanned_rows(df) -> int:
    """Rows that the scans of an executed plan gave out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


AT = dt.datetime(2025, 3, 1)


def test_a_resumed_read_skips_what_was_committed(spark, scratch):
    rows = [(None, b"{}", "a.b", n // 20_000, n % 20_000, AT, 0) for n in range(60_000)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).sortWithinPartitions("partition", "offset").write.option("parquet.page.row.count.limit", 1000).parquet(f"{scratch}/topic_records.parquet")
    commits = [("g", "a.b", 0, 19_500, AT, None), ("g", "a.b", 1, 20_000, AT, None), ("other", "a.b", 2, 5, AT, None), ("g", "c.d", 0, 7, AT, None)]
    log = spark.read.schema(RECORD_SCHEMA).parquet(f"{scratch}/topic_records.parquet")
    resumed = consumers.resume_view(log, spark.createDataFrame(commits, OFFSET_COMMIT_SCHEMA), "g")
    assert resumed.count() == 500 + 20_000  # partition 2 was never committed by this group
    assert scanned_rows(resumed) < 25_000


def test_broker_reads_start_at_the_commits():
    assert json.loads(starting_offsets("a.b", 3, {1: 7})) == {"a.b": {"0": -2, "1": 7, "2": -2}}


def test_a_commit_far_beyond_the_log(spark):
    rows = [(None, b"{}", "a.b", 0, n, AT, 0) for n in (3, 4, 2_500)]
    commits = [("g", "a.b", 0, 4, AT + dt.timedelta(seconds=1), None), ("g", "a.b", 0, 3 * 10**12, AT + dt.timedelta(seconds=5), None)]
    found = consumers.delivery_delay_view(spark.createDataFrame(rows, RECORD_SCHEMA), spark.createDataFrame(commits, OFFSET_COMMIT_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("g", "a.b", AT.date(), 3, 3, 11_000 / 3, 5_000)]
