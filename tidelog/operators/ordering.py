"""Numbering rows in order within groups that may be very large.

``Window.partitionBy(group)`` sends every row of a group to one task. When one
group (a busy document, or a whole topic) holds a large share of the data that
task becomes the job. :func:`positions` numbers rows without that constraint:

1. rows are range-partitioned on ``(group, order)``, so a large group is split
   over many consecutive partitions by its order columns, and sorted within
   each partition;
2. each row gets ``monotonically_increasing_id()``, which increases with the
   sorted order inside a partition; the result is checkpointed so the ids are
   fixed (and lineage is cut);
3. per (partition, group) the row count and smallest id are aggregated - a
   table with one row per group fragment - and a running sum over the
   fragments of a group, ordered by partition, gives each fragment its start;
4. the fragment table is joined back on (partition, group), a join whose keys
   spread a large group over as many tasks as it has fragments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "position",
              num_partitions: int | None = None, many_groups: bool = False) -> DataFrame:
    """Adds ``out`` = 1, 2, ... within each ``group`` in ``order`` (a dense row number).

    Rows that tie on every order column receive consecutive numbers in any order. Set
    ``many_groups`` if the groups grow with the rows, as documents do: the fragment table
    is then joined by a shuffle. Spark estimates checkpointed rows far too small when wide
    columns were left out before, and would broadcast the table through the driver.
    """
    group = list(group)
    order = list(order)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + order
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    frags = tagged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    frags = frags.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    joined = tagged.join(frags.hint("merge") if many_groups else frags, ["_pid", *group], "inner")
    pos = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    return joined.withColumn(out, pos.cast("bigint")).drop("_pid", "_mid", "_cnt", "_first", "_before")



def last_before(df: DataFrame, group: Sequence[str], pos: str, value: str, out: str,
                inclusive: bool = False, block: int = 100_000) -> DataFrame:
    """Adds ``out`` = the last non-null ``value`` among rows of the same group with a
    smaller ``pos`` (or equal, when ``inclusive``); ``pos`` must be the dense
    1..n numbering from :func:`positions`.

    The group's sequence is cut into blocks of ``block`` positions: a window runs
    per (group, block), so no window partition exceeds ``block`` rows, and the
    value carried into each block comes from a running ``last`` over a per-block
    summary that has one row per block. The summary has a row for each group at least, so
    it is joined by a shuffle and never broadcast.
    """
    group = list(group)
    blocked = df.withColumn("_blk", F.floor((F.col(pos) - 1) / block))
    upper = 0 if inclusive else -1
    w_in = Window.partitionBy(*group, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, upper)
    local = blocked.withColumn("_local", F.last(value, ignorenulls=True).over(w_in))
    summary = blocked.groupBy(*group, "_blk").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(pos))).alias("_blk_last")
    )
    w_blk = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, "_blk", F.last("_blk_last", ignorenulls=True).over(w_blk).alias("_carry"))
    joined = local.join(carry.hint("merge"), [*group, "_blk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_blk", "_local", "_carry")
