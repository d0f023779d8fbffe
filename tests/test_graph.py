"""Connected components against union-find on a long path and a random graph."""

from __future__ import annotations

import random

from tidelog.operators.graph import connected_components


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in range(n)}


def check(spark, n, edges):
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    e = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, e).collect()}
    assert got == union_find(n, edges)


def test_long_path_with_shuffled_ids(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    check(spark, 300, list(zip(order, order[1:])))


def test_random_graph_with_isolated_vertices(spark):
    rnd = random.Random(2)
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(250)]
    check(spark, 450, edges)
