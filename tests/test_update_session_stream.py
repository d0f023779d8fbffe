"""The update-session stream: equal to the batch job, also after a stop, with state that ends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidelog.plans import documents
from tidelog.schemas import RECORD_SCHEMA
from tidelog.sources import read_records
from tidelog.streaming import live

from .compare import assert_same, rows_of
from .test_replay import record

DAY = 86_400


def drain(spark, scratch):
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch}/records")
    query = live.start_update_sessions(stream, f"{scratch}/sink", f"{scratch}/checkpoint", once=True)
    query.awaitTermination()
    assert query.exception() is None
    return live.read_update_sessions(spark, f"{scratch}/sink", f"{scratch}/checkpoint")


def test_equals_the_batch_job_after_every_stop(spark, small_root, scratch):
    records = read_records(spark, small_root)
    cuts = [None, "2025-02-20", "2025-04-01", "2025-04-03", None]
    os.mkdir(f"{scratch}/records")
    for first, end in zip(cuts, cuts[1:]):
        part = records.where((F.lit(first is None) | (F.col("timestamp") >= first)) & (F.lit(end is None) | (F.col("timestamp") < end)))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/records")
        seen = spark.read.schema(RECORD_SCHEMA).parquet(f"{scratch}/records")
        assert_same(rows_of(drain(spark, scratch)), rows_of(documents.update_sessions_view(seen)), f"up to {end}")
    assert_same(rows_of(drain(spark, scratch)), rows_of(documents.update_sessions_view(records)), "without new records")


def test_query_over_the_tables(spark, root):
    assert_same(rows_of(live.document_update_sessions_live(spark, root)), rows_of(documents.document_update_sessions(spark, root)), "one run")


@pytest.mark.parametrize("gap,sessions", [(1800, 1), (1801, 2)])
def test_late_and_neighbouring_events(spark, scratch, gap, sessions):
    def event(offset, t, **more):
        # documentKey and the collection are what a session needs
        key, value, *rest = record(offset, "d", t, **more)
        return (key, value.replace(b'"more"', b'"ns": {"coll": "c"}, "more"'), *rest)

    def add(*rows):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/records")
        return [tuple(r)[2:] for r in drain(spark, scratch).orderBy("session_start").collect()]

    start = 100 * DAY
    assert len(add(event(1, start), event(2, start, token="t1"))) == 1
    # the watermark now lies exactly where an event can still join the session
    add(event(3, start + gap + 4 * DAY))
    found = add(event(4, start + gap), event(5, start + gap, token="t4"))
    assert [n for _, _, n in found] == ([2, 1] if sessions == 1 else [1, 1, 1])
    add(event(6, start + 40 * DAY))
    assert len(add(event(7, start + 10))) == len(found) + 1  # older than the watermark: left out
    for operator in (0, 1):
        state = spark.read.format("statestore").option("operatorId", operator).load(f"{scratch}/checkpoint")
        assert state.count() == 1  # only the newest event and its session
