"""The SQL statements kept beside some jobs state the same result as the
DataFrame plans; both are run over the same tables and compared."""

from __future__ import annotations

import duckdb
import pytest

from tidelog.plans import consumers, dashboard, record_audits

from .compare import assert_same, rows_of

TABLES = ("topic_records", "consumer_offsets", "live_messages", "collection_snapshot", "registry_schemas", "registry_log")

CASES = [
    ("offset_audit", record_audits.OFFSET_AUDIT_SQL, record_audits.offset_audit),
    ("exact_duplicate_records", record_audits.EXACT_DUPLICATE_RECORDS_SQL, record_audits.exact_duplicate_records),
    ("record_size_histogram", record_audits.RECORD_SIZE_HISTOGRAM_SQL, record_audits.record_size_histogram),
    ("topic_throughput_hourly", record_audits.TOPIC_THROUGHPUT_HOURLY_SQL, record_audits.topic_throughput_hourly),
    ("compacted_topic_view", record_audits.COMPACTED_TOPIC_VIEW_SQL, record_audits.compacted_topic_view),
    ("consumer_lag", consumers.CONSUMER_LAG_SQL, consumers.consumer_lag),
    ("commit_rewinds", consumers.COMMIT_REWINDS_SQL, consumers.commit_rewinds),
    ("incremental_read_from_commits", consumers.RESUME_FROM_ARCHIVE_SINK_SQL, consumers.incremental_read_from_commits),
    ("busy_key_report", record_audits.BUSY_KEY_REPORT_SQL, record_audits.busy_key_report),
    ("registry_schema_changes", record_audits.REGISTRY_SCHEMA_CHANGES_SQL, record_audits.registry_schema_changes),
    ("consumer_delivery_delay", consumers.CONSUMER_DELIVERY_DELAY_SQL, consumers.consumer_delivery_delay),
    ("live_message_quality", dashboard.LIVE_MESSAGE_QUALITY_SQL, dashboard.live_message_quality),
    ("latest_valid_total", dashboard.LATEST_VALID_TOTAL_SQL, dashboard.latest_valid_total),
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_sql_matches_plan(spark, root, name, sql, job):
    expected = duck(root).execute(sql).fetchall()
    assert_same(rows_of(job(spark, root)), expected, name)
