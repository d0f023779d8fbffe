"""Connected components of an undirected graph held as DataFrames.

Uses the alternating large-star / small-star rewriting of the edge set
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):

* large-star: every vertex u links each larger neighbour to the smallest
  vertex among u and its neighbours;
* small-star: every vertex u links itself and each smaller neighbour to the
  smallest of them.

Both steps keep the components and shrink their diameter, so after a
logarithmic number of rounds each component is a star around its smallest
vertex. Every step is a group-by and a join over the edge list; its result is
written as a table below the session's checkpoint folder and read back, which
cuts lineage (a lost executor recomputes one step) and lets the next step be
planned with the measured size of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select("src", "dst").union(flipped).where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    out = edges.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return _both_ways(out)


def _small_star(edges: DataFrame) -> DataFrame:
    lower = edges.where(F.col("dst") < F.col("src"))
    low = lower.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = lower.join(low, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    centre = low.select("src", F.col("_m").alias("dst"))
    upper = edges.where(F.col("dst") > F.col("src")).join(low, "src", "left_anti")
    return _both_ways(linked.union(centre).union(upper.select("src", "dst")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component)`` where ``component``
    is the smallest id in the vertex's component. Ids must be orderable (a struct
    works); edges are used in both directions."""
    spark = vertices.sparkSession
    folder = work_dir(spark, "connected_components")
    step = 0

    def materialize(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        path = f"{folder}/edges-{step}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    current = materialize(_both_ways(edges))
    while True:
        after = materialize(_small_star(materialize(_large_star(current))))
        unchanged = after.exceptAll(current).limit(1).count() == 0 and current.exceptAll(after).limit(1).count() == 0
        current = after
        if unchanged:
            break
    centre = current.groupBy("src").agg(F.min("dst").alias("_m")).select(
        F.col("src").alias("id"), F.least("src", "_m").alias("component")
    )
    ids = vertices.select("id").distinct()
    return ids.join(centre, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
