"""Output steps: JSON lines, quarantine folder, landing tables and published records."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tidelog.plans import documents, endpoints, ingest, record_audits
from tidelog.schemas import CLIMATE_TOPIC, RECORD_SCHEMA, SALES_TOPIC
from tidelog.sinks import write_json_lines
from tidelog.sources import read_records, read_snapshot

from .compare import assert_same, rows_of


def read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as f:
                out += [json.loads(line) for line in f if line.strip()]
    return out


def test_json_lines_keep_nulls_and_order(spark, small_root, scratch):
    df = endpoints.latest_sales(spark, small_root).orderBy("position")
    write_json_lines(df, f"{scratch}/latest", single_file=True)
    rows = read_lines(f"{scratch}/latest")
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(set(r) == {"position", "document_id", "product", "sales"} for r in rows)


def test_quarantine_folder_holds_bad_records_with_raw_bytes(spark, small_root, scratch):
    tagged = record_audits.quarantine_records(spark, small_root)
    counts = record_audits.write_quarantine(tagged, f"{scratch}/q")
    stored = spark.read.parquet(f"{scratch}/q")
    bad = tagged.where(F.col("record_status").isin("tombstone", "empty", "malformed"))
    assert stored.count() == bad.count()
    assert counts.agg(F.sum("records")).first()[0] == tagged.count()
    raw = read_records(spark, small_root).select("topic", "partition", "offset", F.col("value").alias("raw"))
    joined = stored.join(raw, ["topic", "partition", "offset"])
    assert joined.where(~F.col("value").eqNullSafe(F.col("raw"))).count() == 0


def test_landing_twice_leaves_the_same_table(spark, small_root, scratch):
    records = read_records(spark, small_root, CLIMATE_TOPIC)
    ingest.land(records, f"{scratch}/t", f"{scratch}/q", CLIMATE_TOPIC)
    first = sorted(spark.read.parquet(f"{scratch}/t").collect())
    ingest.land(records, f"{scratch}/t", f"{scratch}/q", CLIMATE_TOPIC)
    assert sorted(spark.read.parquet(f"{scratch}/t").collect()) == first
    assert len(first) == ingest.ingest_climate_table(spark, small_root).count()


@pytest.mark.parametrize("topic", [CLIMATE_TOPIC, SALES_TOPIC])
def test_landing_in_parts_equals_one_load(spark, small_root, scratch, topic):
    records = read_records(spark, small_root, topic)
    for name, parts in (("whole", [F.lit(True)]), ("parts", [F.col("offset") % 3 == n for n in (1, 0, 2)])):
        for part in parts:
            ingest.land(records.where(part), f"{scratch}/{name}", f"{scratch}/{name}-bad", topic)
    for kind in ("", "-bad"):
        whole, parts = (rows_of(spark.read.parquet(f"{scratch}/{name}{kind}")) for name in ("whole", "parts"))
        assert whole
        assert_same(parts, whole, f"three loads{kind}")


def test_published_export_reads_back_exactly(spark, small_root, scratch):
    encoded = documents.encode_change_events(spark, small_root)
    snap = {r.doc_oid: r for r in read_snapshot(spark, small_root).collect()}
    seen_i = {}
    for r in encoded.collect():
        v = json.loads(bytes(r.value))
        src = snap[r.doc_oid]
        assert v["operationType"] == "insert"
        assert v["fullDocument"] == json.loads(src.doc_json)
        assert v["ns"] == {"db": src.db, "coll": src.coll}
        assert v["documentKey"] == {"_id": {"$oid": r.doc_oid}}
        assert json.loads(bytes(r.key)) == {"_id": {"$oid": r.doc_oid}}
        t, i = v["clusterTime"]["$timestamp"]["t"], v["clusterTime"]["$timestamp"]["i"]
        assert i > 0 and (t, i) not in seen_i
        seen_i[(t, i)] = r.doc_oid
    documents.publish_records(encoded, f"{scratch}/pub")
    back = spark.read.schema(RECORD_SCHEMA).parquet(f"{scratch}/pub")
    assert back.count() == encoded.count()
    assert back.select("topic").distinct().count() == encoded.select("topic").distinct().count()
