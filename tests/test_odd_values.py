"""Values that are rare in a log, each with the result that the rules of the clean read give it."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidelog.functions.framing import with_unframed
from tidelog.operators import events as E
from tidelog.plans import documents, endpoints, sales
from tidelog.schemas import CLIMATE_TOPIC, RECORD_SCHEMA, SALES_TOPIC, SNAPSHOT_SCHEMA
from tidelog.sources import read_records

from . import model
from .compare import assert_same, rows_of


def records(spark, *values, topic=CLIMATE_TOPIC):
    return spark.createDataFrame([(None, v, topic, 0, n, None, 0) for n, v in enumerate(values)], RECORD_SCHEMA)


def fields(spark, read, *values):
    rows = E.read_events(records(spark, *values), read=read, members=("fullDocument",)).orderBy("offset")
    return [r[0] for r in rows.select(E.doc_text("z")).collect()]


def test_control_bytes_are_deleted_before_text_is_read(spark):
    values = [b'{"fullDocument": {"z": "caf\xc3\x01\xa9"}}', b'{"fullDocu\x7fment": {"z": "a\x00b\tc"}}', b'{"fullDocument": {"z": "\xc3(\x02"}}', 'x{"fullDocument"}'.encode()]
    assert fields(spark, "clean", *values) == ["café", "abc", "�(", None]


def test_whole_numbers_keep_their_digits(spark):
    values = [f'{{"fullDocument": {{"z": {n}}}}}'.encode() for n in ("100000000000000000001", "-9223372036854775809", "12", "1.50", "1.0")]
    for read in ("clean", "scrub"):
        assert fields(spark, read, *values) == ["100000000000000000001", "-9223372036854775809", "12", "1.5", "1.0"]


def test_objects_that_repeat_a_name_keep_the_last_value(spark):
    assert fields(spark, "clean", b'{"fullDocument": {"z": "a", "z": "b"}}') == ["b"]


@pytest.mark.parametrize("groups", [2, 5, 6, 9, 300])
def test_padded_lengths_are_read(spark, groups):
    body = b"{}" * 100
    length = bytes([len(body) * 2 & 0x7F | 0x80, len(body) * 2 >> 7 | (0x80 if groups > 2 else 0)]) + (b"\x80" * (groups - 3) + b"\x00" if groups > 2 else b"")
    assert len(length) == groups
    framed, cut = b"\x00\x00\x00\x00\x07" + length + body, b"\x00\x00\x00\x00\x07" + length + body[:-1]
    found = with_unframed(records(spark, framed, cut)).orderBy("offset").collect()
    assert [(r.framed, r.schema_id, bytes(r.body)) for r in found] == [(True, 7, body), (False, None, cut)] == [model.unframe(framed), model.unframe(cut)]


def test_preview_shows_records_as_they_are(spark, root):
    stored = [r for r in model.load(root, "topic_records") if r["topic"] == CLIMATE_TOPIC]
    shown = [tuple(r) for r in endpoints.topic_preview(spark, root).collect()]
    assert len(shown) == min(5, len(stored))
    assert set(shown) <= {(model.utf8(r["key"]), model.utf8(r["value"])) for r in stored}


def test_clean_topic_keeps_every_column(spark, root):
    want = [(r["key"], model.utf8(r["value"]), r["topic"], r["partition"], r["offset"], r["timestamp"], r["timestampType"], model.scrub(model.utf8(r["value"])))
            for r in model.load(root, "topic_records") if r["topic"] == SALES_TOPIC]
    assert_same(rows_of(endpoints.clean_topic(spark, root)), want, "clean_topic")


def test_rejected_exports_are_set_aside(spark, scratch):
    docs = ['{"_id": 1}', '{"_id": 1', "[]", "", '{"a": 1} x']
    rows = [(f"{n:024x}", "a", "b", None, d) for n, d in enumerate(docs)]
    order = [f.name for f in SNAPSHOT_SCHEMA.fields]
    snapshot = spark.createDataFrame(rows, "doc_oid string, db string, coll string, exported_at timestamp, doc_json string").select(*order)
    documents.publish_export(snapshot.withColumn("exported_at", F.lit("2025-02-01").cast("timestamp")), f"{scratch}/out")
    assert [json.loads(r.value)["fullDocument"] for r in spark.read.parquet(f"{scratch}/out").collect()] == [{"_id": 1}]
    assert sorted(r.doc_json for r in spark.read.parquet(f"{scratch}/out-rejected").collect()) == sorted(docs[1:])


def test_heavy_hitters_among_a_million_products(spark):
    """Made-up lines: three frequent products, one near the limit, and a million that occur once."""
    lines = spark.range(2_000_000).select(
        F.when(F.col("id") < 1_000_000, F.concat(F.lit("p"), F.col("id"))).when(F.col("id") < 1_600_000, "first").when(F.col("id") < 1_900_000, "second")
        .when(F.col("id") < 1_940_000, "third").when(F.col("id") < 1_959_000, "small").alias("product")).repartition(8)
    found = {r.product: r.estimate for r in sales.heavy_hitters(lines, "product", 0.015).collect()}
    assert set(found) == {"first", "second", "third"}
    for product, count in (("first", 600_000), ("second", 300_000), ("third", 40_000)):
        assert count <= found[product] <= count + 0.005 * 2_000_000
