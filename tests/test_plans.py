"""Shape of the physical plans: what is (not) shuffled, parsed, or run in Python."""

from __future__ import annotations

from tidelog.plans import activity, documents, endpoints, restatements, sales


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_climate_readings_needs_no_keyed_shuffle(spark, small_root):
    p = plan(endpoints.climate_readings(spark, small_root))
    assert "hashpartitioning" not in p and "rangepartitioning" not in p


def test_latest_sales_is_a_top_n(spark, small_root):
    p = plan(endpoints.latest_sales(spark, small_root))
    assert "TakeOrderedAndProject" in p


def test_topic_filter_reaches_the_scan(spark, small_root):
    p = plan(sales.total_order_count(spark, small_root))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,csv_data.adv_works)]" in p


def test_each_record_is_parsed_once(spark, small_root):
    for df in (sales.total_order_count(spark, small_root), activity.daily_active_documents(spark, small_root)):
        assert plan(df).count("from_json") == 1


def test_no_row_at_a_time_python(spark, small_root):
    for df in (endpoints.latest_sales(spark, small_root), sales.product_sales_daily(spark, small_root),
               activity.operation_mix(spark, small_root)):
        assert "BatchEvalPython" not in plan(df)


def test_version_history_sends_no_events_through_the_driver(spark, small_root):
    history = documents.document_version_history(spark, small_root)
    history.collect()
    assert "BroadcastExchange" not in plan(history)


def test_orphans_broadcast_the_small_export_at_most(spark, small_root):
    orphans = documents.orphan_change_events(spark, small_root)
    assert plan(orphans).count("BroadcastExchange") <= 1


def test_restatements_send_no_versions_through_the_driver(spark, small_root):
    assert "BroadcastExchange" not in plan(restatements.revenue_restatements(spark, small_root))
