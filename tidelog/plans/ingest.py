"""Landing a topic as a typed event table.

Kept events: parsed, with a token, an operation type and an integral cluster
time; redelivered copies give one row (smallest partition, then offset). The
table is written partitioned by the UTC day of the event; records that do not
parse go to a quarantine folder with their raw bytes. A load adds the events that
the table does not hold yet, so running it again leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import timeconv as TC
from ..operators import events as E
from ..schemas import CLIMATE_TOPIC, SALES_TOPIC
from ..sinks import append_new
from ..sources import read_records
from .record_audits import quarantine_view, write_quarantine

ENVELOPE = ("_id", "operationType", "clusterTime", "documentKey", "fullDocument")
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _kept(records: DataFrame, extra) -> DataFrame:
    ev = E.read_events(records, members=ENVELOPE)
    rows = ev.select(
        "topic", "partition", "offset",
        E.token().alias("event_token"), E.operation().alias("operation_type"),
        E.cluster_seconds_strict().alias("t"), *extra,
    ).where(F.col("event_token").isNotNull() & F.col("operation_type").isNotNull() & F.col("t").isNotNull())
    return E.first_copies(rows, token_col="event_token").withColumn("day", TC.epoch_day(F.col("t")))


def climate_table_view(records: DataFrame) -> DataFrame:
    """Typed climate events, one row per event."""
    rows = _kept(records, [
        E.cluster_ordinal().alias("i"),
        E.document_key().alias("document_id"),
        J.as_numeric(E.doc_member("lat")).alias("latitude"),
        J.as_numeric(E.doc_member("lon")).alias("longitude"),
        J.as_numeric(E.doc_member("z")).alias("altitude"),
        J.usable_anomaly(J.as_numeric(E.doc_member("anom"))).alias("anomaly"),
        E.doc_text("time").alias("obs_time"),
    ])
    return rows.select(
        "event_token", "operation_type", "t", "i", "document_id", "latitude", "longitude", "altitude",
        "anomaly", "obs_time", "day",
    )


def ingest_climate_table(spark: SparkSession, root: str) -> DataFrame:
    """The climate topic as a typed, deduplicated event table."""
    return climate_table_view(read_records(spark, root, CLIMATE_TOPIC))


def sales_table_view(records: DataFrame) -> DataFrame:
    """Typed sales events, one row per event."""
    order_date = E.doc_text("order_date")
    rows = _kept(records, [
        E.document_key().alias("document_id"),
        J.as_text(E.doc_member("product")).alias("product"),
        J.as_integer(E.doc_member("qty")).alias("qty"),
        J.as_money(E.doc_member("sales"), 18, 2).alias("sales"),
        F.when(order_date.rlike(ISO_DATE), F.try_to_date(order_date, "yyyy-MM-dd")).alias("order_date"),
    ])
    return rows.select(
        "event_token", "operation_type", "t", "document_id", "product", "qty", "sales", "order_date", "day",
    )


def ingest_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """The sales topic as a typed, deduplicated event table."""
    return sales_table_view(read_records(spark, root, SALES_TOPIC))


def land(records: DataFrame, table_path: str, quarantine_path: str, topic: str) -> DataFrame:
    """Adds the events of ``records`` to the typed table of ``topic`` (partitioned by day)
    and its bad records to the quarantine; returns the counts per topic and status.

    Events and records that are stored already are left as they are, so the input may be
    only what arrived since the last load, or repeat earlier records.
    """
    view = climate_table_view if topic == CLIMATE_TOPIC else sales_table_view
    append_new(view(records), table_path, ["event_token"], "day")
    return write_quarantine(quarantine_view(records), quarantine_path)
