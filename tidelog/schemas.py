"""Schemas of the record log and the companion tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# The message-log record layout (the same columns a Kafka source delivers).
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("doc_oid", StringType()),
        StructField("db", StringType()),
        StructField("coll", StringType()),
        StructField("exported_at", TimestampType()),
        StructField("doc_json", StringType()),
    ]
)

LIVE_MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("conn_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

OFFSET_COMMIT_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_ts", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

REGISTRY_SCHEMA = StructType(
    [
        StructField("schema_id", IntegerType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema_type", StringType()),
        StructField("schema_text", StringType()),
        StructField("registered_at", TimestampType()),
        StructField("is_deleted", BooleanType()),
    ]
)

REGISTRY_LOG_SCHEMA = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("logged_at", TimestampType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema_id", IntegerType()),
        StructField("schema_text", StringType()),
        StructField("is_deleted", BooleanType()),
    ]
)

# Top-level members of a change event. Each is parsed as VARIANT so that its JSON
# type stays visible (a quoted number is not a number, an object is not text).
ENVELOPE_MEMBERS = (
    "_id",
    "operationType",
    "clusterTime",
    "wallTime",
    "updateDescription",
    "fullDocument",
    "ns",
    "documentKey",
)

# Column that receives the text of a value that is not one JSON object.
UNPARSED_COLUMN = "__unparsed_text"


def envelope_schema(members=ENVELOPE_MEMBERS) -> StructType:
    fields = [StructField(m, VariantType()) for m in members]
    fields.append(StructField(UNPARSED_COLUMN, StringType()))
    return StructType(fields)


# Topic names of the two change streams.
CLIMATE_TOPIC = "climate_data.temperature_data"
SALES_TOPIC = "csv_data.adv_works"
