"""Hand-written records for the parsing, ordering and dashboard rules."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidelog.plans import dashboard, endpoints, record_audits
from tidelog.schemas import RECORD_SCHEMA, SALES_TOPIC

# A made-up sales change event; each case below changes one thing about it.
BASE = {
    "operationType": "insert",
    "clusterTime": {"$timestamp": {"t": 1704067200, "i": 1}},
    "documentKey": {"_id": {"$oid": "000000000000000000000001"}},
    "fullDocument": {"_id": {"$oid": "000000000000000000000001"}, "product": "bolt", "sales": 12.5},
}


def variant(**changes):
    doc = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is None:
            doc["fullDocument"].pop(k, None)
        else:
            doc["fullDocument"][k] = v
    return doc


def raw(doc) -> bytes:
    return json.dumps(doc).encode()


CASES = [
    # (label, value bytes, expected (product, sales), expected status)
    ("unchanged", raw(BASE), ("bolt", 12.5), "ok"),
    ("extra field", raw(variant(extra=1)), ("bolt", 12.5), "ok"),
    ("sales missing", raw(variant(sales=None)), ("bolt", None), "ok"),
    ("sales quoted", raw(variant(sales="12.5")), ("bolt", None), "malformed"),
    ("Product key", raw({**BASE, "fullDocument": {"_id": {"$oid": "1"}, "Product": "bolt", "sales": 12.5}}), (None, 12.5), "ok"),
    ("raw utf-8", json.dumps(variant(product="Café"), ensure_ascii=False).encode(), ("Caf", 12.5), "ok"),
    ("escaped", json.dumps(variant(product="Café"), ensure_ascii=True).encode(), ("Café", 12.5), "ok"),
    ("control bytes first", b"\x01\x02" + raw(BASE), ("bolt", 12.5), "ok"),
    ("junk after", raw(BASE) + b"xx", ("bolt", 12.5), "ok"),
    ("x before", b"x" + raw(BASE), (None, None), "malformed"),
    ("cut off", raw(BASE)[: raw(BASE).index(b",") + 1], (None, None), "malformed"),
    ("array", b"[" + raw(BASE) + b"]", (None, None), "malformed"),
    ("encoded twice", json.dumps(json.dumps(BASE)).encode(), (None, None), "malformed"),
    ("empty", b"", (None, None), "empty"),
    ("tombstone", None, (None, None), "tombstone"),
]


def records(spark, cases):
    rows = [(None, v, SALES_TOPIC, 0, k, None, 0) for k, (_, v, _, _) in enumerate(cases)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_sales_fields_and_statuses(spark):
    df = records(spark, CASES)
    flat = endpoints.latest_sales_view(df, n=1000).collect()
    assert len(flat) == len(CASES)
    got = {(r.product, r.sales) for r in flat}
    for label, _, expected, _ in CASES:
        assert expected in got, label
    statuses = {r.offset: r.record_status for r in record_audits.quarantine_view(df).collect()}
    for k, (label, _, _, status) in enumerate(CASES):
        assert statuses[k] == status, label


def test_delete_keeps_its_place_by_time(spark):
    delete = {"operationType": "delete", "clusterTime": {"$timestamp": {"t": 1704067300, "i": 1}}}
    cases = [("base", raw(BASE), None, None), ("delete", raw(delete), None, None), ("bad", b"x", None, None)]
    out = endpoints.latest_sales_view(records(spark, cases)).orderBy("position").collect()
    assert [(r.document_id, r.product) for r in out] == [(None, None), ("000000000000000000000001", "bolt"), (None, None)]


def test_newest_first_sorts_seconds_as_numbers_and_breaks_ties(spark):
    docs = []
    for t, i, name in [(999993600, 1, "a"), (1004832000, 1, "b"), (1004832000, 10, "c"), (1004832000, 2, "d")]:
        d = variant(product=name)
        d["clusterTime"] = {"$timestamp": {"t": t, "i": i}}
        docs.append((name, raw(d), None, None))
    out = endpoints.latest_sales_view(records(spark, docs)).orderBy("position").collect()
    assert [r.product for r in out] == ["c", "d", "b", "a"]


def test_limit_boundaries(spark):
    for count, expected in [(0, 0), (99, 99), (100, 100), (101, 100)]:
        cases = [("r", raw(BASE), None, None)] * count
        assert endpoints.latest_sales_view(records(spark, cases)).count() == expected


def test_feed_messages(spark):
    # Made-up feed messages in receipt order.
    payloads = [
        '{"status": "success", "total_order_count": 5}',
        '{"status": "success", "total_order_count": 3}',
        '{"status": "success", "total_order_count": "9"}',
        '{"status": "error", "total_order_count": 11}',
        '{"status": "success", "total_order_count": 4',
    ]
    import datetime as dt

    rows = [(k, "c", dt.datetime(2025, 1, 1, 0, 0, k), p) for k, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id bigint, conn_id string, received_at timestamp, payload string")
    assert dashboard.latest_valid_total_view(df).first().total_order_count == 3
    classes = [r.msg_class for r in dashboard.classified(df).orderBy("msg_id").collect()]
    assert classes == ["valid", "valid", "bad_total", "error_status", "not_json"]
    none_valid = df.where("msg_id >= 2")
    assert dashboard.latest_valid_total_view(none_valid).first().total_order_count is None


def test_whole_number_totals_and_white_space(spark):
    import datetime as dt

    payloads = ['  {"total_order_count": 12.0, "status": "success"}  ', '{"status": "success", "total_order_count": 7} x']
    rows = [(k, "c", dt.datetime(2025, 1, 1, 0, 0, k), p) for k, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id bigint, conn_id string, received_at timestamp, payload string")
    assert [r.msg_class for r in dashboard.classified(df).orderBy("msg_id").collect()] == ["valid", "not_json"]
    assert dashboard.latest_valid_total_view(df).first().total_order_count == 12


def test_one_value_out_of_range_leaves_the_others(spark):
    from tidelog.plans import climate, sales

    far = json.loads(json.dumps(BASE))
    far["clusterTime"]["$timestamp"]["t"] = 9 * 10**18
    sent = records(spark, [("", raw(BASE), None, None), ("", raw(far), None, None)])
    assert [r.order_count for r in sales.order_count_series_view(sent).collect()] == [1]
    cells = spark.createDataFrame([(1e300,), (-7.5,), (None,)], "v double").select(climate.cell(F.col("v"))).collect()
    assert [c[0] for c in cells] == [None, -10, None]
    totals = ["9007199254740993", "12.0", "1e30"]
    payloads = spark.createDataFrame([(f'{{"total_order_count": {t}}}',) for t in totals], "p string")
    assert [r[0] for r in payloads.select(dashboard.message_total(F.col("p"))).collect()] == [9007199254740993, 12, None]
