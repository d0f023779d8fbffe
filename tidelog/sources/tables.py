"""Batch and streaming readers.

Every reader applies an explicit schema, so no inference pass runs over the
data, and filters on plain columns (``topic``) are pushed into the Parquet scan.
Tables live under one root folder as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import (
    LIVE_MESSAGE_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    RECORD_SCHEMA,
    REGISTRY_LOG_SCHEMA,
    REGISTRY_SCHEMA,
    SNAPSHOT_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: Session setting: partitions to deal scanned rows over before they are parsed. Unset,
#: a scan keeps its own splits, which suits tables of many files; a table stored as one
#: small file scans in one task, and a few partitions let it use all cores.
SCAN_PARTITIONS = "spark.tidelog.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deals the rows over as many partitions as the session asks for, if it does."""
    n = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(n)) if n else df


def read_records(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Bounded read of the record log, optionally of one topic."""
    df = spark.read.schema(RECORD_SCHEMA).parquet(table_path(root, "topic_records"))
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return spread(df)


def from_offsets(records: DataFrame, starts: dict[str, dict[int, int]]) -> DataFrame:
    """Records from the given offset on, by topic and partition; topics and partitions without one are kept whole.

    The condition only compares columns with values, so a Parquet scan skips row groups and
    pages before the start.
    """
    keep = ~F.col("topic").isin(*starts)
    for topic, offsets in starts.items():
        of_topic = F.col("topic") == topic
        keep = keep | (of_topic & ~F.col("partition").isin(*offsets))
        for partition, start in offsets.items():
            keep = keep | (of_topic & (F.col("partition") == partition) & (F.col("offset") >= start))
    return records.where(keep) if starts else records


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _stream_table(spark: SparkSession, root: str, name: str, schema, files_per_trigger: int | None) -> DataFrame:
    """A table as a file stream: its folder of part files, or (for a table stored
    as one file) the root folder filtered to that file name."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_records(spark: SparkSession, root: str, topic: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The record log read as a stream of Parquet files; a micro-batch takes all new ones unless limited."""
    df = _stream_table(spark, root, "topic_records", RECORD_SCHEMA, files_per_trigger)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return spread(spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path(root, "collection_snapshot")))


def read_live_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LIVE_MESSAGE_SCHEMA).parquet(table_path(root, "live_messages"))


def stream_live_messages(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream_table(spark, root, "live_messages", LIVE_MESSAGE_SCHEMA, files_per_trigger)


def read_offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(OFFSET_COMMIT_SCHEMA).parquet(table_path(root, "consumer_offsets"))


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(root, "registry_schemas"))


def read_registry_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REGISTRY_LOG_SCHEMA).parquet(table_path(root, "registry_log"))
