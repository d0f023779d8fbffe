"""Rebuilding the topics for replay into a new broker.

Every change event is written once, without its frame, keyed by its document. All events
of a document go to one partition, in cluster-time order, so a consumer that reads the
rebuilt topic applies each document's changes as they happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as E
from ..operators.ordering import positions
from ..session import work_dir
from ..sources import read_records

#: Partitions of each rebuilt topic.
PARTITIONS = 12

_EVENT = ["topic", "token"]


def replayable_events(records: DataFrame) -> DataFrame:
    """One row per event (topic and token) that has a document and a cluster time, from its copy with the smallest partition, then offset."""
    events = E.read_events(records, members=("_id", "clusterTime", "documentKey"))
    rows = events.select(
        "topic", "partition", "offset", E.token().alias("token"), E.document_key().alias("document_id"),
        E.cluster_seconds().alias("t"), E.cluster_ordinal().alias("i"), "text",
    ).where("token is not null and document_id is not null and t is not null")
    return E.first_copies(rows.withColumn("_event", F.concat_ws(" ", *_EVENT)), "_event").drop("_event")


def rebuilt_view(records: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """The rebuilt topics: ``topic``, ``token``, ``partition``, ``offset``, ``key`` and ``value``.

    A document's partition follows from its id alone, so it stays the same when the log
    grows. Offsets count from 0 in each partition by cluster time, then ordinal (none
    first), then token. Events are numbered by their keys; the values wait in a table, so
    that they are shuffled once.
    """
    spark, folder = records.sparkSession, work_dir(records.sparkSession, "rebuilt_topics")
    replayable_events(records).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")
    target = F.pmod(F.xxhash64("document_id"), F.lit(partitions)).cast("int").alias("partition")
    numbered = positions(events.select(*_EVENT, target, "t", "i"), ["topic", "partition"], [F.col("t"), F.col("i").asc_nulls_first(), F.col("token")])
    quoted = F.to_json(F.array("document_id"))
    key = F.concat(F.lit('{"_id": {"$oid": '), F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit("}}"))
    values = events.select(*_EVENT, key.alias("key"), F.get_json_object("text", "$").alias("value"))
    return numbered.select(*_EVENT, "partition", (F.col("position") - 1).alias("offset")).join(values, _EVENT)


def write_rebuilt(records: DataFrame, path: str, partitions: int = PARTITIONS) -> None:
    """Writes the rebuilt topics below ``path``, and the records without a readable event, raw, below ``<path>-unreadable``.

    Tombstones are no events and need no replay; they are in neither.
    """
    out = rebuilt_view(records, partitions).select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic", "partition", "offset")
    out.write.partitionBy("topic").parquet(path)
    unreadable = E.read_events(records, members=("_id",)).where(F.col("parse_state").isin(E.EMPTY, E.MALFORMED))
    unreadable.select(*records.columns).write.parquet(f"{path}-unreadable")


def rebuild_topics(spark: SparkSession, root: str) -> DataFrame:
    """Both topics rebuilt for replay: every event once, keyed by its document, in cluster-time order."""
    return rebuilt_view(read_records(spark, root))
