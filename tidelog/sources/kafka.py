"""Reading and writing the record log through Spark's Kafka connector.

These functions only build reader and writer options; the connector jar must be
on the session's classpath. The resulting DataFrames have the same columns as
:data:`tidelog.schemas.RECORD_SCHEMA`, so every operator in the library runs on
them unchanged.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

EARLIEST = -2  # the connector's number for a partition's first offset



def kafka_read_options(bootstrap: str, topic: str, starting: str = "earliest", ending: str = "latest",
                       min_partitions: int | None = None) -> dict:
    """Options for a bounded read of one topic from ``starting`` to ``ending`` offsets."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "endingOffsets": ending,
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def starting_offsets(topic: str, partitions: int, starts: dict[int, int]) -> str:
    """The ``starting`` offsets of a read that goes on at ``starts``; other partitions begin at their first offset."""
    return json.dumps({topic: {str(p): starts.get(p, EARLIEST) for p in range(partitions)}})


def read_topic(spark: SparkSession, bootstrap: str, topic: str, **kwargs) -> DataFrame:
    return spark.read.format("kafka").options(**kafka_read_options(bootstrap, topic, **kwargs)).load()


def stream_topic(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic, "startingOffsets": starting}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def write_topic(records: DataFrame, bootstrap: str) -> None:
    """Publish ``key``, ``value`` and ``topic`` columns to the log."""
    (records.select("key", "value", "topic").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).save())
