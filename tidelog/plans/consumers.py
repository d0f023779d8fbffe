"""Consumer-group progress: lag, rewinds and resuming from commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import timeconv as TC
from ..sources import from_offsets, read_offset_commits, read_records

PARTITION_ID = ["topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group, topic and partition: the commit with the largest commit time
    (ties: the larger offset). Repeated commit rows change nothing."""
    order = F.struct("commit_ts", "committed_offset")
    return commits.groupBy("group_id", *PARTITION_ID).agg(
        F.max(order).alias("_last")
    ).select(
        "group_id", *PARTITION_ID,
        F.col("_last.committed_offset").alias("committed_offset"),
        F.col("_last.commit_ts").alias("last_commit_ts"),
    )


def partition_ends(records: DataFrame) -> DataFrame:
    """1 + the largest stored offset per topic partition."""
    return records.groupBy(*PARTITION_ID).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag_view(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition with a commit: records not yet committed."""
    last = latest_commits(commits)
    ends = partition_ends(records)
    joined = last.join(ends, PARTITION_ID, "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint"))
    return joined.select(
        "group_id", *PARTITION_ID, "committed_offset", "last_commit_ts",
        end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag"),
    )


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and partition, how many records the group has not committed."""
    return consumer_lag_view(read_records(spark, root), read_offset_commits(spark, root))


def commit_rewinds_view(commits: DataFrame) -> DataFrame:
    """Commits that move a group backwards in a partition (records get replayed).

    The window runs per group and partition over distinct commits, which are few
    per partition compared with the records they describe.
    """
    distinct = commits.select("group_id", *PARTITION_ID, "commit_ts", "committed_offset").distinct()
    w = Window.partitionBy("group_id", *PARTITION_ID).orderBy("commit_ts", "committed_offset")
    prev = distinct.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id", *PARTITION_ID, "commit_ts", "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("records_replayed"),
    )


def commit_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Offset commits that move a consumer group backwards in a partition."""
    return commit_rewinds_view(read_offset_commits(spark, root))


def start_offsets(commits: DataFrame, group: str) -> dict[str, dict[int, int]]:
    """By topic and partition, where ``group`` goes on: one number for each partition that it has committed."""
    starts: dict[str, dict[int, int]] = {}
    for r in latest_commits(commits.where(F.col("group_id") == group)).collect():
        starts.setdefault(r["topic"], {})[r["partition"]] = r["committed_offset"]
    return starts


def resume_view(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or beyond ``group``'s latest committed offset, per partition;
    partitions the group never committed are read from their start.

    The start offsets become filters of the scan, so what was committed is skipped
    where it is stored. A log read through the broker takes them as
    :func:`tidelog.sources.kafka.starting_offsets` instead.
    """
    kept = from_offsets(records, start_offsets(commits, group))
    return kept.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def incremental_read_from_commits(spark: SparkSession, root: str, group: str = "archive-sink") -> DataFrame:
    """Resume a consumer group: the records each partition holds beyond its last commit."""
    return resume_view(read_records(spark, root), read_offset_commits(spark, root), group)


def next_commits(read: DataFrame, group: str) -> DataFrame:
    """Commit rows after processing ``read``: per partition, one past the largest offset read."""
    return read.groupBy(*PARTITION_ID).agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), *PARTITION_ID, "committed_offset",
        F.current_timestamp().alias("commit_ts"), F.lit(None).cast("string").alias("metadata"),
    )


#: Neighbouring offsets that are matched with a group's commits together.
OFFSET_RUN = 1000


def delivery_delay_view(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and UTC day of arrival: how long records waited for the group's first commit past them.

    Only commits beyond all earlier ones deliver anything, and each delivers one range
    of offsets. Ranges are cut at multiples of ``OFFSET_RUN`` and joined to the records
    of that run, so a busy partition spreads over its runs and each record meets few ranges.
    """
    rows = records.select(*PARTITION_ID, "offset", "timestamp").dropDuplicates([*PARTITION_ID, "offset"]).withColumn("day", TC.utc_day(F.col("timestamp")))
    own = ["group_id", *PARTITION_ID]
    earlier = Window.partitionBy(*own).orderBy("commit_ts").rowsBetween(Window.unboundedPreceding, -1)
    ranges = commits.groupBy(*own, "commit_ts").agg(F.max("committed_offset").alias("_end")).withColumn(
        "_begin", F.coalesce(F.max("_end").over(earlier), F.lit(0))
    )
    # a commit may lie far beyond the stored log, which has no runs there
    stored = rows.groupBy(*PARTITION_ID).agg(F.min("offset").alias("_least"), F.max("offset").alias("_most"))
    ranges = ranges.join(stored, PARTITION_ID).withColumn("_begin", F.greatest("_begin", "_least")).withColumn("_end", F.least("_end", F.col("_most") + 1)).where("_end > _begin")
    run = lambda offset: F.floor(offset / OFFSET_RUN)
    ranges = ranges.withColumn("_run", F.explode(F.sequence(run(F.col("_begin")), run(F.col("_end") - 1))))
    met = rows.withColumn("_run", run(F.col("offset"))).join(ranges, [*PARTITION_ID, "_run"]).where("offset >= _begin and offset < _end")
    wait = (F.unix_micros("commit_ts") - F.unix_micros("timestamp")).alias("_us")
    waits = met.select("group_id", "topic", "day", wait).withColumn("_ms", F.expr("_us div 1000")).groupBy("group_id", "topic", "day").agg(
        F.count(F.lit(1)).alias("delivered"), F.avg("_ms").alias("avg_wait_ms"), F.max("_ms").alias("max_wait_ms")
    )
    arrived = rows.groupBy(*PARTITION_ID, "day").agg(F.count(F.lit(1)).alias("_n"))
    total = arrived.join(commits.select(*own).distinct(), PARTITION_ID).groupBy("group_id", "topic", "day").agg(F.sum("_n").alias("records"))
    return total.join(waits, ["group_id", "topic", "day"], "left").select(
        "group_id", "topic", "day", "records", F.coalesce("delivered", F.lit(0)).alias("delivered"), "avg_wait_ms", "max_wait_ms"
    )


def consumer_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long records wait until a consumer group has committed past them."""
    return delivery_delay_view(read_records(spark, root), read_offset_commits(spark, root))


def commit_read(read: DataFrame, group: str, path: str) -> None:
    """Appends ``group``'s commits for the processed records ``read`` to the commit table at ``path``.

    Call it once they are processed: the next :func:`resume_view` then starts after them.
    """
    next_commits(read, group).write.mode("append").parquet(path)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the plain tables (DuckDB dialect).

CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
), ends AS (
    SELECT topic, "partition", max("offset") + 1 AS end_offset
    FROM topic_records
    GROUP BY topic, "partition"
)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.commit_ts AS last_commit_ts,
       coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
WHERE l.rn = 1
"""

COMMIT_REWINDS_SQL = """
WITH d AS (
    SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset
    FROM consumer_offsets
), prev AS (
    SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                          ORDER BY commit_ts, committed_offset) AS previous_offset
    FROM d
)
SELECT group_id, topic, "partition", commit_ts, committed_offset, previous_offset,
       previous_offset - committed_offset AS records_replayed
FROM prev
WHERE committed_offset < previous_offset
"""

RESUME_FROM_ARCHIVE_SINK_SQL = """
WITH latest AS (
    SELECT topic, "partition", committed_offset,
           row_number() OVER (PARTITION BY topic, "partition"
                              ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
    WHERE group_id = 'archive-sink'
)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM topic_records r
LEFT JOIN latest l ON r.topic = l.topic AND r."partition" = l."partition" AND l.rn = 1
WHERE l.committed_offset IS NULL OR r."offset" >= l.committed_offset
"""

CONSUMER_DELIVERY_DELAY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
g AS (SELECT DISTINCT group_id, topic, "partition" FROM consumer_offsets),
d AS (
    SELECT g.group_id, r.topic, r."partition", r."offset", any_value(r."timestamp") AS arrived, min(c.commit_ts) AS delivered_at
    FROM r JOIN g USING (topic, "partition")
    LEFT JOIN consumer_offsets c ON c.group_id = g.group_id AND c.topic = r.topic
         AND c."partition" = r."partition" AND c.committed_offset > r."offset"
    GROUP BY g.group_id, r.topic, r."partition", r."offset"
), w AS (SELECT *, trunc((epoch_us(delivered_at) - epoch_us(arrived)) / 1000)::BIGINT AS wait FROM d)
SELECT group_id, topic, (arrived AT TIME ZONE 'UTC')::DATE AS day, count(*), count(delivered_at), avg(wait), max(wait)
FROM w GROUP BY ALL
"""
