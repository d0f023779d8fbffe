"""Approximate jobs stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math
from collections import defaultdict

from tidelog.plans import activity, climate, sales

from . import model


def rank_ok(values, got, q, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    target = q * n
    return got in values and (lo - slack * n - 1 <= target <= hi + slack * n + 1)


def test_latency_percentiles(spark, root):
    groups = model.latency_groups(root)
    out = activity.ingest_latency_percentiles_approx(spark, root).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.topic, r.day)]
        assert r.records == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert rank_ok(vals, got, q)


def test_anomaly_quantiles(spark, root):
    groups = model.quantile_groups(root)
    out = climate.anomaly_quantiles_approx(spark, root).collect()
    assert {r.band for r in out} == set(groups)
    for r in out:
        assert r.value_count == len(groups[r.band])
        assert rank_ok(groups[r.band], r.p50, 0.5)
        assert rank_ok(groups[r.band], r.p90, 0.9)


def test_distinct_documents(spark, root):
    exact = defaultdict(set)
    for r, state, obj in model.events(model.load(root, "topic_records")):
        if obj is None:
            continue
        coll = model.text(model.get(obj, "ns", "coll"))
        doc = model.text(model.get(obj, "documentKey", "_id", "$oid"))
        t = model.integer_or_text(model.get(obj, "clusterTime", "$timestamp", "t"))
        if coll is not None and doc is not None and t is not None:
            exact[(coll, model.day_of(t))].add(doc)
    out = activity.distinct_documents_approx(spark, root).collect()
    assert {(r.coll, r.day) for r in out} == set(exact)
    for r in out:
        n = len(exact[(r.coll, r.day)])
        assert r.approx_documents >= 1
        assert abs(r.approx_documents - n) <= max(0.05 * n, 0)


def test_heavy_hitters(spark, root):
    n, counts = model.heavy_hitter_counts(root)
    out = {r.product: r.estimated_lines for r in sales.sales_heavy_hitters_approx(spark, root).collect()}
    for p, c in counts.items():
        if c >= 0.02 * n:
            assert p in out
        if c < 0.01 * n:
            assert p not in out
    for p, est in out.items():
        assert abs(est - counts[p]) <= math.ceil(0.005 * n)


def test_forecast_covers_fourteen_days(spark, small_root):
    out = sales.order_count_forecast(spark, small_root).orderBy("day").collect()
    assert len(out) == 14
    assert all(r.forecast_count >= 0 for r in out)


def test_forecast_follows_trend_and_weekday_over_the_whole_series(spark):
    import datetime as dt

    start = dt.date(2024, 1, 1)
    week = [9, 0, 0, 0, 0, 0, -9]
    counts = [(start + dt.timedelta(days=d), 100 + d + week[d % 7]) for d in range(364)]
    out = sales.forecast_counts(spark.createDataFrame(counts, "day date, order_count long")).orderBy("day").collect()
    assert [r.day for r in out] == [start + dt.timedelta(days=364 + n) for n in range(14)]
    assert all(abs(r.forecast_count - (464 + n + week[n % 7])) < 1 and r.history_days == 52 for n, r in enumerate(out))
    assert sales.forecast_counts(spark.createDataFrame([], "day date, order_count long")).count() == 0
