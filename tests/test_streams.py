"""Each streaming view, drained over several out-of-order files, equals its
batch counterpart; running it again from its checkpoint changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidelog.plans import activity, climate, dashboard, endpoints, sales
from tidelog.schemas import CLIMATE_TOPIC, LIVE_MESSAGE_SCHEMA, RECORD_SCHEMA, SALES_TOPIC
from tidelog.sources import read_live_messages, read_records
from tidelog.streaming import live

from .compare import assert_same, rows_of


@pytest.fixture(scope="module")
def split_tables(spark, small_root, tmp_path_factory):
    """The small tables rewritten as several files in shuffled order."""
    base = str(tmp_path_factory.mktemp("stream-src"))
    read_records(spark, small_root).orderBy(F.rand(5)).repartition(4).write.parquet(f"{base}/records")
    read_live_messages(spark, small_root).orderBy(F.rand(6)).repartition(3).write.parquet(f"{base}/messages")
    return base


def record_stream(spark, base, topic=None):
    df = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/records")
    return df if topic is None else df.where(F.col("topic") == topic)


def drain(start, source, folder, **kw):
    q = start(source, f"{folder}/sink", f"{folder}/checkpoint", once=True, **kw)
    q.awaitTermination()
    assert q.exception() is None


CASES = [
    ("climate_records", live.start_climate_records, CLIMATE_TOPIC, lambda s, r: endpoints.climate_readings(s, r), lambda s, sink: s.read.parquet(sink)),
    ("order_total", live.start_order_total, SALES_TOPIC,
     lambda s, r: sales.total_order_count(s, r).select(F.lit("success").alias("status"), "total_order_count"), live.read_newest),
    ("order_count_by_day", live.start_order_count_by_day, SALES_TOPIC,
     lambda s, r: sales.order_count_series(s, r).where("order_count > 0").select("day", "order_count"), live.read_newest),
    ("anomaly_grid", live.start_anomaly_grid, CLIMATE_TOPIC, lambda s, r: climate.anomaly_heat_grid(s, r), live.read_newest),
]


@pytest.mark.parametrize("name,start,topic,batch,read", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_and_survives_restart(spark, small_root, split_tables, scratch, name, start, topic, batch, read):
    drain(start, record_stream(spark, split_tables, topic), scratch)
    first = rows_of(read(spark, f"{scratch}/sink"))
    assert_same(first, rows_of(batch(spark, small_root)), name)
    drain(start, record_stream(spark, split_tables, topic), scratch)
    assert_same(rows_of(read(spark, f"{scratch}/sink")), first, name + " after restart")


def test_sales_records_carry_source_position(spark, small_root, split_tables, scratch):
    drain(live.start_sales_records, record_stream(spark, split_tables, SALES_TOPIC), scratch)
    out = spark.read.parquet(f"{scratch}/sink")
    assert out.count() == read_records(spark, small_root, SALES_TOPIC).count()
    batch = endpoints.flatten_sales(
        __import__("tidelog.operators.events", fromlist=["x"]).read_events(
            read_records(spark, small_root, SALES_TOPIC), read="scrub", members=("fullDocument",)),
        keep=("partition", "offset"))
    assert_same(rows_of(out), rows_of(batch), "sales records")


def test_latest_sales_snapshots(spark, small_root, split_tables, scratch):
    drain(live.start_latest_sales, record_stream(spark, split_tables, SALES_TOPIC), scratch)
    got = rows_of(live.read_latest_sales(spark, f"{scratch}/sink"))
    want = rows_of(endpoints.latest_sales(spark, small_root))
    assert_same([g[1:] for g in got], [w[1:] for w in want], "latest sales")
    assert len(os.listdir(f"{scratch}/sink")) >= 2


def test_dedup_stream_passes_each_event_once(spark, small_root, split_tables, scratch):
    drain(live.start_dedup_events, record_stream(spark, split_tables), scratch)
    out = spark.read.parquet(f"{scratch}/sink")
    batch = activity.dedup_redelivered_events(spark, small_root)
    assert out.count() == batch.count() == out.select("topic", "token").distinct().count()
    drain(live.start_dedup_events, record_stream(spark, split_tables), scratch)
    assert spark.read.parquet(f"{scratch}/sink").count() == batch.count()


def test_connection_totals_match_batch(spark, small_root, split_tables, scratch):
    src = spark.readStream.schema(LIVE_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{split_tables}/messages")
    drain(live.start_connection_totals, src, scratch)
    batch = dashboard.connection_totals_view(read_live_messages(spark, small_root))
    assert_same(rows_of(live.read_newest(spark, f"{scratch}/sink")), rows_of(batch), "connection totals")


def test_change_rate_counts_distinct_events(spark, small_root, split_tables, scratch):
    drain(live.start_change_rate, record_stream(spark, split_tables), scratch)
    out = live.read_newest(spark, f"{scratch}/sink")
    assert out.where("window_end <= window_start").count() == 0
    total = out.agg(F.sum("event_count")).first()[0]
    assert total and total > 0


def test_reading_starts_midway_and_goes_on_with_new_files(spark, small_root, scratch):
    records = read_records(spark, small_root, SALES_TOPIC)
    late = F.col("offset") % 2 == 1
    os.mkdir(f"{scratch}/records")
    for part in (~late, late):
        records.where(part).write.mode("append").parquet(f"{scratch}/records")
        drain(live.start_order_total, spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch}/records"), scratch)
        seen = spark.read.schema(RECORD_SCHEMA).parquet(f"{scratch}/records")
        assert live.read_newest(spark, f"{scratch}/sink").first().total_order_count == sales.total_order_count_view(seen).first()[0]
