"""The maintained history table: the first run equals the history job, a rerun
changes nothing, and loading in two parts gives the same table as one run."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidelog.plans import documents
from tidelog.sources import read_records

from .compare import assert_same, rows_of


def table_rows(spark, path):
    return rows_of(documents.read_state_table(spark, path).select(*documents.HISTORY_COLUMNS),
                   json_columns=("full_document",))


def test_history_refresh(spark, small_root, scratch):
    records = read_records(spark, small_root)
    path = f"{scratch}/history"
    documents.refresh_history_table(records, path)
    once = table_rows(spark, path)
    assert_same(once, rows_of(documents.document_version_history(spark, small_root), json_columns=("full_document",)), "first")
    documents.refresh_history_table(records, path)
    assert_same(table_rows(spark, path), once, "rerun")

    split = f"{scratch}/history-split"
    cut = records.agg(F.expr("percentile_approx(offset, 0.5)")).first()[0]
    documents.refresh_history_table(records.where(F.col("offset") < cut), split)
    documents.refresh_history_table(records, split)
    assert_same(table_rows(spark, split), once, "two parts")
