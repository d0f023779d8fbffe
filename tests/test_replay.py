"""Rebuilt topics: complete, keyed by document, in order and without gaps."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from tidelog.plans import replay
from tidelog.schemas import RECORD_SCHEMA
from tidelog.sources import read_records

from . import model
from .compare import json_norm


def check(rows, events):
    """Every law of the rebuilt topics, given the events by topic and token."""
    assert len(rows) == len(events) and {(r.topic, r.token) for r in rows} == set(events)
    places, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        document, order, obj = events[r.topic, r.token]
        assert r.key == '{"_id": {"$oid": ' + json.dumps(document, ensure_ascii=False) + "}}"
        assert json_norm(r.value) == json_norm(json.dumps(obj))
        places[r.topic, r.partition].append((r.offset, order))
        homes[r.topic, document].add(r.partition)
    assert all(len(p) == 1 for p in homes.values())
    for place in places.values():
        place.sort(key=lambda p: p[0])
        assert [offset for offset, _ in place] == list(range(len(place)))
        assert [order for _, order in place] == sorted(order for _, order in place)


def test_rebuilt_topics_keep_their_laws(spark, root):
    check(replay.rebuild_topics(spark, root).collect(), model.replayable_events(root))


def record(offset, document, t, i=None, token=None, topic="a.b"):
    # a made-up change event; the members beside the known ones must survive
    event = {"_id": {"_data": token or f"t{offset}"}, "clusterTime": {"$timestamp": {"t": t} | ({} if i is None else {"i": i})}, "documentKey": {"_id": {"$oid": document}}, "more": [1, {"Ä": 0.5}]}
    return (None, (json.dumps(event, ensure_ascii=False) + " tail").encode(), topic, offset % 3, offset, None, 0)


def test_one_very_busy_document(spark, scratch):
    rows = [record(n, "busy" if n % 10 else f'q"{n}', n * 7919 % 1000, n % 4 or None) for n in range(3000)]
    rows += [record(5000 + n, "busy", 5, 1, token=f"t{n}") for n in range(1, 40) if n % 10]  # redelivered
    rows += [record(1, "other", 3, topic="c.d"), (b"k", None, "a.b", 0, 9000, None, 0), (b"k", b"{cut", "a.b", 0, 9001, None, 0), (b"k", b" ", "a.b", 0, 9002, None, 0)]
    frame = spark.createDataFrame(rows, RECORD_SCHEMA)
    frame.write.parquet(f"{scratch}/topic_records.parquet")
    found = replay.rebuilt_view(frame, partitions=5)
    check(found.collect(), model.replayable_events(scratch))
    again = replay.rebuilt_view(frame.where("offset < 1000"), partitions=5).select("topic", "token", F.col("partition").alias("earlier"))
    assert found.join(again, ["topic", "token"]).where("partition <> earlier").count() == 0  # a longer log moves no document
    replay.write_rebuilt(read_records(spark, scratch), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == found.count()
    assert {r.offset for r in spark.read.parquet(f"{scratch}/out-unreadable").collect()} == {9001, 9002}
