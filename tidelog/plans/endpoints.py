"""The views served by the dashboard's HTTP endpoints, as lazy DataFrames.

All four keep the endpoints' semantics: values are scrubbed to printable ASCII
before parsing (the scrub read), nothing is filtered, and each record gives one
row. Results stay distributed; :func:`tidelog.sinks.write_json_lines` writes them
out as JSON lines instead of collecting rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import text as T
from ..operators import events as E
from ..schemas import CLIMATE_TOPIC, SALES_TOPIC
from ..sources import read_records

# fullDocument member -> output column of a climate reading, in output order.
CLIMATE_FIELDS = {
    "_id": "document_id",
    "lat": "latitude",
    "lon": "longitude",
    "z": "altitude",
    "time": "timestamp",
    "anom": "anomaly",
}


def flatten_climate(events: DataFrame) -> DataFrame:
    """The six text fields of each event's full document (null when absent)."""
    cols = [E.doc_id().alias("document_id")]
    cols += [E.doc_text(member).alias(name) for member, name in CLIMATE_FIELDS.items() if member != "_id"]
    return events.select(*cols)


def flatten_sales(events: DataFrame, keep=()) -> DataFrame:
    """Document id, product text and numeric sales amount of each event."""
    return events.select(
        *keep,
        E.doc_id().alias("document_id"),
        E.doc_text("product").alias("product"),
        J.as_number(E.doc_member("sales")).alias("sales"),
    )


def climate_records_view(records: DataFrame) -> DataFrame:
    """Every climate record flattened, one row per record, in no order."""
    return flatten_climate(E.read_events(records, read="scrub", members=("fullDocument",)))


def climate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every climate-topic record flattened to the six text fields of its document."""
    return climate_records_view(read_records(spark, root, CLIMATE_TOPIC))


def newest_first():
    """Newest first: cluster seconds, then ordinal, then partition and offset as tie breaks."""
    return [F.col(c).desc_nulls_last() for c in ("t", "i", "partition", "offset")]


def sales_order_keys(records: DataFrame) -> DataFrame:
    """Sales events by the scrub read with their sort keys and flattened fields."""
    ev = E.read_events(records, read="scrub", members=("clusterTime", "fullDocument"))
    return flatten_sales(
        ev.withColumn("t", E.cluster_seconds()).withColumn("i", E.cluster_ordinal()),
        keep=("t", "i", "partition", "offset"),
    )


def latest_sales_view(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest sales events with ``position`` 1..n.

    ``orderBy(...).limit(n)`` is planned as a per-partition top-n merged once
    (``TakeOrderedAndProject``), so only n rows per task travel.
    """
    top = sales_order_keys(records).orderBy(*newest_first()).limit(n)
    w = Window.orderBy(*newest_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "document_id", "product", "sales"
    )


def latest_sales(spark: SparkSession, root: str) -> DataFrame:
    """The 100 newest sales-topic events by cluster time."""
    return latest_sales_view(read_records(spark, root, SALES_TOPIC))


def topic_preview_view(records: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` records with key and value shown as UTF-8 text, unscrubbed."""
    return records.limit(n).select(
        T.utf8_text(F.col("key")).alias("key"), T.utf8_text(F.col("value")).alias("value")
    )


def topic_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five records of the climate topic, key and value as text."""
    return topic_preview_view(read_records(spark, root, CLIMATE_TOPIC))


def clean_topic_view(records: DataFrame) -> DataFrame:
    """All record columns with ``value`` as text and its printable-ASCII copy."""
    text = records.withColumn("value", T.utf8_text(F.col("value")))
    return text.select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType",
        T.scrub(F.col("value")).alias("clean_value"),
    )


def clean_topic(spark: SparkSession, root: str) -> DataFrame:
    """All records of the sales topic, with the value as text and scrubbed."""
    return clean_topic_view(read_records(spark, root, SALES_TOPIC))
