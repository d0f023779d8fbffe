"""Numbering within very large groups, checked against sorting in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidelog.operators.ordering import last_before, positions


def test_positions_split_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 500), k) for k in range(3000)]
    rows += [(f"g{k % 13}", rnd.randint(0, 50), 10_000 + k) for k in range(400)]
    rows += [("hot", 42, 99_999)] * 3  # exact ties
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(6)
    out = positions(df, ["g"], [F.col("t").asc(), F.col("id").asc()], num_partitions=16).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.position, r.t, r.id))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1)), g
        assert [(t, i) for _, t, i in items] == sorted((t, i) for _, t, i in items), g


def test_last_before_crosses_blocks(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        for p in range(1, 800):
            rows.append((g, p, rnd.choice([None, None, None, p * 10])))
    df = spark.createDataFrame(rows, "g string, position long, v long")
    out = last_before(df, ["g"], "position", "v", "prev", block=37).collect()
    got = {(r.g, r.position): r.prev for r in out}
    for g in ("a", "b"):
        last = None
        for p in range(1, 800):
            assert got[(g, p)] == last, (g, p)
            v = next(v for gg, pp, v in rows if gg == g and pp == p)
            if v is not None:
                last = v
    incl = last_before(df, ["g"], "position", "v", "cur", inclusive=True, block=37).collect()
    for r in incl:
        if r.v is not None:
            assert r.cur == r.v
