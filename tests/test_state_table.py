"""The maintained state table equals the state job and is unchanged by a rerun."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.plans import documents
from tidelog.sources import read_records, read_snapshot

from .compare import assert_same, rows_of


def test_refresh_is_idempotent(spark, small_root, scratch):
    records, snapshot = read_records(spark, small_root), read_snapshot(spark, small_root)
    path = f"{scratch}/state"
    assert documents.refresh_state_table(records, snapshot, path) == 1
    first = documents.read_state_table(spark, path)
    expected = rows_of(documents.current_document_state(spark, small_root), json_columns=("doc_json",))
    assert_same(rows_of(first, json_columns=("doc_json",)), expected, "first run")
    assert documents.refresh_state_table(records, snapshot, path) == 2
    second = documents.read_state_table(spark, path)
    assert_same(rows_of(second, json_columns=("doc_json",)),
                rows_of(first, json_columns=("doc_json",)), "rerun")


def test_parts_in_any_order_give_the_state_of_one_run(spark, root, scratch):
    records, snapshot = read_records(spark, root), read_snapshot(spark, root)
    path, part = f"{scratch}/state", F.pmod(F.xxhash64("offset"), F.lit(3))
    for n in (2, 0, 1):  # only new records each time, many of them late
        documents.refresh_state_table(records.where(part == n), snapshot, path)
    got = rows_of(documents.read_state_table(spark, path), json_columns=("doc_json",))
    assert_same(got, rows_of(documents.current_document_state(spark, root), json_columns=("doc_json",)), "three parts")


def test_a_busy_document_is_reduced_before_the_shuffle(spark, small_root):
    plan = documents.latest_writes(read_records(spark, small_root))._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max_by" in plan and "Join" not in plan
