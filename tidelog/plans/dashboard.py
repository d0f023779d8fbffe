"""The dashboard's live order-total feed: validity of messages and the total
each card would show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..operators import events as E
from ..operators.ordering import positions
from ..schemas import SALES_TOPIC
from ..sources import read_live_messages, read_records
from .sales import order_events


def message_class(payload: Column) -> Column:
    """Why a feed message is accepted or rejected, first rule that applies:
    not_json, not_object, error_status, other_status, bad_total, valid."""
    v = J.strict_json(payload)
    status = J.as_string(J.member(v, "$.status"))
    total = J.as_number(J.member(v, "$.total_order_count"))
    return (
        F.when(v.isNull(), "not_json")
        .when(~J.is_object(v), "not_object")
        .when(status == "error", "error_status")
        .when(F.coalesce(status != "success", F.lit(True)), "other_status")
        .when(total.isNull(), "bad_total")
        .otherwise("valid")
    )


def message_total(payload: Column) -> Column:
    """The message's total as a whole number (12.0 gives 12); null beyond 64 bits."""
    total = J.member(J.strict_json(payload), "$.total_order_count")
    return F.coalesce(J.as_integer(total), J.as_number(total).try_cast("bigint"))


def classified(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates().withColumn("msg_class", message_class(F.col("payload")))


def latest_valid_total_view(messages: DataFrame) -> DataFrame:
    """The total of the last valid message in receipt order (received_at, msg_id);
    one row, null when no message is valid."""
    valid = classified(messages).where(F.col("msg_class") == "valid").withColumn("total", message_total(F.col("payload")))
    return valid.agg(F.max_by("total", F.struct("received_at", "msg_id")).alias("total_order_count"))


def latest_valid_total(spark: SparkSession, root: str) -> DataFrame:
    """The live order total the dashboard card shows after all messages."""
    return latest_valid_total_view(read_live_messages(spark, root))


def message_quality_view(messages: DataFrame) -> DataFrame:
    """Messages per connection and class, with first and last receipt time."""
    return classified(messages).groupBy("conn_id", "msg_class").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def live_message_quality(spark: SparkSession, root: str) -> DataFrame:
    """Classify every live feed message by why the dashboard accepts or rejects it."""
    return message_quality_view(read_live_messages(spark, root))


def connection_totals_view(messages: DataFrame) -> DataFrame:
    """Per connection: the total of its last valid message, when, and how many valid messages."""
    valid = classified(messages).where(F.col("msg_class") == "valid").withColumn("total", message_total(F.col("payload")))
    last = F.max_by(F.struct("total", "received_at"), F.struct("received_at", "msg_id"))
    agg = valid.groupBy("conn_id").agg(last.alias("_last"), F.count(F.lit(1)).alias("valid_messages"))
    return agg.select(
        "conn_id", F.col("_last.total").alias("total_order_count"),
        F.col("_last.received_at").alias("last_received_at"), "valid_messages",
    )


def total_accuracy_view(messages: DataFrame, records: DataFrame) -> DataFrame:
    """For every valid message, the total it showed and the log's order count at that moment.

    Orders and messages are put on one time line, cut into ranges. A message's place on it
    less its place among the messages is the number of orders before it, so neither a join
    of the two tables nor a single task is needed. Orders that arrive in the same
    microsecond as a message come before it.
    """
    valid = messages.dropDuplicates(["msg_id"]).where(message_class(F.col("payload")) == "valid")
    shown = valid.select("msg_id", "conn_id", "received_at", message_total(F.col("payload")).alias("shown_total"))
    shown = positions(shown, [], [F.col("received_at"), F.col("msg_id")], out="nth")
    arrived = order_events(records).groupBy(E.copy_key().alias("order")).agg(F.min("timestamp").alias("received_at"))
    merged = shown.unionByName(arrived.select("received_at", F.xxhash64("order").alias("spread")), allowMissingColumns=True)
    placed = positions(merged, [], [F.col("received_at"), F.col("nth").asc_nulls_first(), F.col("spread")])
    total = F.col("position") - F.col("nth")
    return placed.where("nth is not null").select("msg_id", "conn_id", "received_at", "shown_total", total.alias("log_total"), (F.col("shown_total") - total).alias("difference"))


def live_total_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far each total shown on the dashboard card was from the log's order count at that moment."""
    return total_accuracy_view(read_live_messages(spark, root), read_records(spark, root, SALES_TOPIC))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the plain table (DuckDB dialect; its JSON
# reader accepts exactly one JSON value with white space around).

_MESSAGE_CLASS_SQL = """
CASE WHEN NOT coalesce(json_valid(payload), false) OR trim(payload) = '' THEN 'not_json'
     WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
     WHEN json_type(payload, '$.status') = 'VARCHAR' AND payload->>'$.status' = 'error' THEN 'error_status'
     WHEN coalesce(json_type(payload, '$.status') <> 'VARCHAR' OR payload->>'$.status' <> 'success', true)
          THEN 'other_status'
     WHEN coalesce(json_type(payload, '$.total_order_count') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), true)
          THEN 'bad_total'
     ELSE 'valid' END
"""

LIVE_MESSAGE_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM live_messages)
SELECT conn_id, {_MESSAGE_CLASS_SQL} AS msg_class,
       count(*) AS messages, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM d
GROUP BY ALL
"""

LATEST_VALID_TOTAL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM live_messages),
valid AS (SELECT * FROM d WHERE {_MESSAGE_CLASS_SQL} = 'valid')
SELECT CAST(arg_max(CAST(json_extract(payload, '$.total_order_count') AS DOUBLE), (received_at, msg_id)) AS BIGINT)
       AS total_order_count
FROM valid
"""
