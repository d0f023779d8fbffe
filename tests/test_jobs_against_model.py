"""Every batch job against the row-by-row model, on the small and the odd table sets."""

from __future__ import annotations

import json

import pytest

from tidelog.plans import activity, climate, conflicts, consumers, dashboard, documents, endpoints, ingest, reconciliation, record_audits, restatements, sales

from . import model
from .compare import assert_same, json_norm, rows_of

EXACT_JOBS = [
    ("climate_readings", endpoints.climate_readings, model.climate_readings),
    ("latest_sales", endpoints.latest_sales, model.latest_sales),
    ("sales_summary", sales.sales_summary, model.sales_summary),
    ("sales_grand_total", sales.sales_grand_total, lambda r: model.sales_summary(r, grand=True)),
    ("total_order_count", sales.total_order_count, model.total_order_count),
    ("order_count_series", sales.order_count_series, model.order_count_series),
    ("events_by_cluster_time", activity.events_by_cluster_time, model.events_by_cluster_time),
    ("unframe_records", record_audits.unframe_records, model.unframe_records),
    ("quarantine_records", record_audits.quarantine_records, model.quarantine_records),
    ("offset_audit", record_audits.offset_audit, model.offset_audit),
    ("exact_duplicate_records", record_audits.exact_duplicate_records, model.exact_duplicate_records),
    ("record_size_histogram", record_audits.record_size_histogram, model.record_size_histogram),
    ("topic_throughput_hourly", record_audits.topic_throughput_hourly, model.topic_throughput_hourly),
    ("compacted_topic_view", record_audits.compacted_topic_view, model.compacted_topic_view),
    ("key_mismatch_records", record_audits.key_mismatch_records, model.key_mismatch_records),
    ("scrub_parse_losses", record_audits.scrub_parse_losses, model.scrub_parse_losses),
    ("schema_usage_report", record_audits.schema_usage_report, model.schema_usage_report),
    ("consumer_lag", consumers.consumer_lag, model.consumer_lag),
    ("commit_rewinds", consumers.commit_rewinds, model.commit_rewinds),
    ("incremental_read_from_commits", consumers.incremental_read_from_commits, model.incremental_read_from_commits),
    ("operation_mix", activity.operation_mix, model.operation_mix),
    ("field_null_profile", activity.field_null_profile, model.field_null_profile),
    ("late_arrival_report", activity.late_arrival_report, model.late_arrival_report),
    ("dedup_redelivered_events", activity.dedup_redelivered_events, model.dedup_redelivered_events),
    ("daily_active_documents", activity.daily_active_documents, model.daily_active_documents),
    ("top_changed_documents", activity.top_changed_documents, model.top_changed_documents),
    ("update_field_frequency", activity.update_field_frequency, model.update_field_frequency),
    ("product_sales_daily", sales.product_sales_daily, model.product_sales_daily),
    ("product_revenue_rank", sales.product_revenue_rank, model.product_revenue_rank),
    ("sales_running_total", sales.sales_running_total, model.sales_running_total),
    ("sales_moving_average_7d", sales.sales_moving_average_7d, model.sales_moving_average_7d),
    ("sales_by_hour_of_day", sales.sales_by_hour_of_day, model.sales_by_hour_of_day),
    ("product_name_variants", sales.product_name_variants, model.product_name_variants),
    ("anomaly_heat_grid", climate.anomaly_heat_grid, model.anomaly_heat_grid),
    ("climate_daily_anomaly_stats", climate.climate_daily_anomaly_stats, model.climate_daily_anomaly_stats),
    ("climate_cell_trend", climate.climate_cell_trend, model.climate_cell_trend),
    ("anomaly_outliers", climate.anomaly_outliers, model.anomaly_outliers),
    ("station_latest_reading", climate.station_latest_reading, model.station_latest_reading),
    ("anomaly_region_components", climate.anomaly_region_components, model.anomaly_region_components),
    ("cell_daily_anomaly_change", climate.cell_daily_anomaly_change, model.cell_daily_anomaly_change),
    ("hottest_cells_monthly", climate.hottest_cells_monthly, model.hottest_cells_monthly),
    ("zonal_monthly_anomaly", climate.zonal_monthly_anomaly, model.zonal_monthly_anomaly),
    ("document_lifetimes", documents.document_lifetimes, model.document_lifetimes),
    ("orphan_change_events", documents.orphan_change_events, model.orphan_change_events),
    ("net_sales_by_product", documents.net_sales_by_product, model.net_sales_by_product),
    ("snapshot_profile", documents.snapshot_profile, model.snapshot_profile),
    ("document_update_sessions", documents.document_update_sessions, model.document_update_sessions),
    ("latest_valid_total", dashboard.latest_valid_total, model.latest_valid_total),
    ("live_message_quality", dashboard.live_message_quality, model.live_message_quality),
    ("live_total_accuracy", dashboard.live_total_accuracy, model.live_total_accuracy),
    ("revenue_restatements", restatements.revenue_restatements, model.revenue_restatements),
    ("arrival_order_conflicts", conflicts.arrival_order_conflicts, model.arrival_order_conflicts),
    ("sales_total_reconciliation", reconciliation.sales_total_reconciliation, model.sales_total_reconciliation),
    ("product_discounts_monthly", sales.product_discounts_monthly, model.product_discounts_monthly),
    ("warm_spells", climate.warm_spells, model.warm_spells),
]


@pytest.mark.parametrize("name,job,expected", EXACT_JOBS, ids=[j[0] for j in EXACT_JOBS])
def test_job_matches_model(spark, root, name, job, expected):
    assert_same(rows_of(job(spark, root)), expected(root), name)


def test_version_history_matches_model(spark, root):
    actual = rows_of(documents.document_version_history(spark, root), json_columns=("full_document",))
    expected = [r[:-1] + (json_norm(r[-1]),) for r in model.document_version_history(root)]
    assert_same(actual, expected, "document_version_history")


def test_current_state_matches_model(spark, root):
    actual = rows_of(documents.current_document_state(spark, root), json_columns=("doc_json",))
    expected = [(db, coll, doc, json_norm(json.dumps(state)), last_t)
                for db, coll, doc, state, last_t in model.current_document_state(root)]
    assert_same(actual, expected, "current_document_state")


def test_ingest_tables_keep_one_row_per_event(spark, root):
    for view in (ingest.ingest_climate_table, ingest.ingest_sales_table):
        df = view(spark, root)
        assert df.count() == df.select("event_token").distinct().count()
