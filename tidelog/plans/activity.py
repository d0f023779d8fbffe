"""Change activity over both topics: operation mix, field types, delays,
redeliveries, active documents and update fields.

All jobs use the clean read (frames removed, control characters deleted,
Unicode kept). Where a job counts events, redelivered copies of one event
(same token) count once: the copy with the smallest partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import timeconv as TC
from ..operators import events as E
from ..operators.ordering import positions
from ..schemas import CLIMATE_TOPIC, SALES_TOPIC
from ..sources import read_records

RECORD_ID = ["topic", "partition", "offset"]


def cluster_order_view(records: DataFrame) -> DataFrame:
    """Every event of each topic, newest first by cluster time, with ``position``.

    A topic is one group, so numbering uses the range-partitioned
    :func:`~tidelog.operators.ordering.positions` instead of a per-topic window.
    """
    ev = E.read_events(records, members=("clusterTime",))
    keyed = ev.select("topic", "partition", "offset", E.cluster_seconds().alias("t"), E.cluster_ordinal().alias("i"))
    order = [F.col(c).desc_nulls_last() for c in ("t", "i", "partition", "offset")]
    numbered = positions(keyed, ["topic"], order)
    return numbered.select("topic", "position", "partition", "offset", "t", "i")


def events_by_cluster_time(spark: SparkSession, root: str) -> DataFrame:
    """All change events of each topic, newest first by cluster time, with an explicit position."""
    return cluster_order_view(read_records(spark, root))


def operation_mix_view(records: DataFrame) -> DataFrame:
    """Daily records and distinct events per topic and operation type; values that
    do not parse count as ``unparsed``, parsed ones without an operation as ``missing``."""
    ev = E.read_events(records, members=("_id", "operationType"))
    op = E.operation()
    kind = (
        F.when(F.col("parse_state") != E.PARSED, "unparsed")
        .when(op.isNull(), "missing")
        .otherwise(op)
    )
    rows = ev.select(
        "topic", "partition", "offset", TC.utc_day(F.col("timestamp")).alias("day"),
        kind.alias("operation_type"), E.token().alias("token"),
    ).withColumn("_event", E.copy_key()).dropDuplicates(RECORD_ID)
    return rows.groupBy("topic", "day", "operation_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("_event").alias("events")
    )


def operation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of change events per collection and operation type."""
    return operation_mix_view(read_records(spark, root))


# Document members profiled per topic.
PROFILED_FIELDS = {
    CLIMATE_TOPIC: ("_id", "lat", "lon", "z", "time", "anom"),
    SALES_TOPIC: ("_id", "product", "qty", "sales", "order_date", "notes"),
}


def field_profile_view(records: DataFrame, fields: dict = PROFILED_FIELDS) -> DataFrame:
    """Per topic and document member: how often it is text, a number, another type or missing."""
    ev = E.read_events(records, members=("fullDocument",))
    docs = ev.where(F.col("parse_state") == E.PARSED).where(E.has_full_document())
    kinds = None
    for topic, names in fields.items():
        per_topic = F.array(*[
            F.struct(F.lit(n).alias("field"), J.kind(E.doc_member(n)).alias("kind")) for n in names
        ])
        kinds = F.when(F.col("topic") == topic, per_topic) if kinds is None else kinds.when(F.col("topic") == topic, per_topic)
    per_record = docs.where(F.col("topic").isin(*fields)).select(*RECORD_ID, kinds.alias("kinds")).dropDuplicates(RECORD_ID)
    rows = per_record.select("topic", F.explode("kinds").alias("f"))
    k = F.col("f.kind")
    return rows.groupBy("topic", F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(k.isNull() | (k == "null")).alias("missing"),
        F.count_if(k == "string").alias("text_values"),
        F.count_if(k.isin("integer", "number")).alias("number_values"),
        F.count_if(k.isin("boolean", "object", "array", "other")).alias("other_values"),
    )


def field_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and document field, how often events carry it as text, number, other or not at all."""
    return field_profile_view(read_records(spark, root))


def _delays(records: DataFrame) -> DataFrame:
    ev = E.read_events(records, members=("_id", "wallTime"))
    return ev.select(
        "topic", "partition", "offset", "timestamp", E.token().alias("token"), E.wall_ms().alias("wall_ms"),
    ).dropDuplicates(RECORD_ID).withColumn("delay_ms", F.unix_millis(F.col("timestamp")) - F.col("wall_ms"))


def late_arrival_view(records: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per topic and UTC day of wall time: records, late records, worst delay, redeliveries."""
    d = _delays(records)
    # Records without a token get a key of their own, so they never form one large window partition.
    d = d.withColumn("_tk", F.coalesce(F.col("token"), F.concat(F.lit("r:"), F.col("offset").cast("string"))))
    first = Window.partitionBy("topic", "partition", "_tk")
    d = d.withColumn("_first_offset", F.when(F.col("token").isNotNull(), F.min("offset").over(first)))
    with_wall = d.where(F.col("wall_ms").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("wall_ms") / TC.SECONDS_PER_DAY / 1000).cast("int"))
    return with_wall.groupBy("topic", day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_ms") > late_ms).alias("late_records"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("offset") > F.col("_first_offset")).alias("redelivered"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day, records that reached the log more than an hour after their wall time."""
    return late_arrival_view(read_records(spark, root))


def latency_percentiles_view(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per topic and broker day.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group (merged
    across tasks); its rank error is at most ``1 / accuracy`` of the group size,
    0.01 % by default, well inside a 1 % allowance.
    """
    d = _delays(records).where(F.col("wall_ms").isNotNull())
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    agg = d.groupBy("topic", TC.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    )
    return agg.select(
        "topic", "day", "records",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"),
    )


def ingest_latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile ingest delay per topic and day."""
    return latency_percentiles_view(read_records(spark, root))


def redelivery_view(records: DataFrame) -> DataFrame:
    """One row per topic and token: the first delivery and how many copies exist."""
    ev = E.read_events(records, members=("_id",))
    rows = ev.select("topic", "partition", "offset", "timestamp", E.token().alias("token")).where(
        F.col("token").isNotNull()
    ).dropDuplicates(RECORD_ID)
    first = F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset"))
    agg = rows.groupBy("topic", "token").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_timestamp")
    )
    return agg.select(
        "topic", "token", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("timestamp"), "copies", "last_timestamp",
    )


def dedup_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Remove events delivered more than once, keeping the first delivery and counting copies."""
    return redelivery_view(read_records(spark, root))


def document_events(records: DataFrame, need_time: bool = True, need_op: bool = False) -> DataFrame:
    """First copies of events with a collection, a document id and (optionally) an
    integral cluster time and an operation type."""
    ev = E.read_events(records, members=("_id", "operationType", "clusterTime", "ns", "documentKey"))
    rows = ev.select(
        "topic", "partition", "offset",
        E.token().alias("token"), E.operation().alias("op"), E.cluster_seconds().alias("t"),
        E.cluster_ordinal().alias("i"), E.namespace_db().alias("db"), E.namespace_coll().alias("coll"),
        E.document_key().alias("document_id"),
    ).where(F.col("coll").isNotNull() & F.col("document_id").isNotNull())
    if need_time:
        rows = rows.where(F.col("t").isNotNull())
    if need_op:
        rows = rows.where(F.col("op").isNotNull())
    return E.first_copies(rows)


def daily_active_view(records: DataFrame) -> DataFrame:
    """Per collection and UTC day: distinct changed documents and distinct events."""
    ev = document_events(records)
    return ev.groupBy("coll", TC.epoch_day(F.col("t")).alias("day")).agg(
        F.count_distinct("document_id").alias("active_documents"), F.count(F.lit(1)).alias("events")
    )


def daily_active_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and day, distinct documents changed and change events."""
    return daily_active_view(read_records(spark, root))


def distinct_documents_approx_view(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct changed documents per collection and day.

    Each group keeps a fixed-size sketch (merged across tasks); with ``rsd=0.01``
    the relative standard error is 1 %, so a 5 % bound holds with wide margin.
    Copies of one event name the same document, so no deduplication is needed.
    """
    ev = E.read_events(records, members=("clusterTime", "ns", "documentKey"))
    rows = ev.select(
        E.namespace_coll().alias("coll"), E.document_key().alias("document_id"), E.cluster_seconds().alias("t")
    ).where(F.col("coll").isNotNull() & F.col("document_id").isNotNull() & F.col("t").isNotNull())
    agg = rows.groupBy("coll", TC.epoch_day(F.col("t")).alias("day")).agg(
        F.approx_count_distinct("document_id", rsd).alias("approx_documents")
    )
    return agg.withColumn("approx_documents", F.greatest(F.col("approx_documents"), F.lit(1)).cast("bigint"))


def distinct_documents_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct changed documents per collection and day."""
    return distinct_documents_approx_view(read_records(spark, root))


def top_changed_view(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most changed documents of each collection with their share of its events.

    Counting is a partial aggregate (a busy document is summed per task before
    the shuffle); the per-collection top-n uses a partial ``WindowGroupLimit``.
    """
    ev = document_events(records, need_time=False)
    counts = ev.groupBy("coll", "document_id").agg(F.count(F.lit(1)).alias("events"))
    totals = counts.groupBy("coll").agg(F.sum("events").alias("_total"))
    w = Window.partitionBy("coll").orderBy(F.col("events").desc(), F.col("document_id").asc())
    top = counts.withColumn("doc_rank", F.row_number().over(w).cast("int")).where(F.col("doc_rank") <= n)
    return top.join(totals, "coll").select(
        "coll", "doc_rank", "document_id", "events", (F.col("events") / F.col("_total")).alias("share")
    )


def top_changed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequently changed documents of each collection."""
    return top_changed_view(read_records(spark, root))


def update_fields_view(records: DataFrame) -> DataFrame:
    """How often each member is set or removed by update events, per collection."""
    ev = E.read_events(records, members=("_id", "operationType", "ns", "updateDescription"))
    upd = ev.select(
        "topic", "partition", "offset", E.token().alias("token"), E.operation().alias("op"),
        E.namespace_coll().alias("coll"), F.col("ev.updateDescription").alias("ud"),
    ).where((F.col("op") == "update") & F.col("coll").isNotNull())
    upd = E.first_copies(upd)
    updated = F.map_keys(F.try_variant_get(J.member(F.col("ud"), "$.updatedFields"), "$", "map<string,variant>"))
    removed_items = F.try_variant_get(J.member(F.col("ud"), "$.removedFields"), "$", "array<variant>")
    removed = F.filter(F.transform(removed_items, lambda x: J.as_string(x)), lambda x: x.isNotNull())
    named = upd.select(
        "coll",
        F.array_union(
            F.transform(F.coalesce(updated, F.array().cast("array<string>")), lambda x: F.struct(x.alias("field"), F.lit("updated").alias("change"))),
            F.transform(F.coalesce(removed, F.array().cast("array<string>")), lambda x: F.struct(x.alias("field"), F.lit("removed").alias("change"))),
        ).alias("names"),
    )
    totals = upd.groupBy("coll").agg(F.count(F.lit(1)).alias("_updates"))
    counts = named.select("coll", F.explode(F.array_distinct("names")).alias("n")).groupBy(
        "coll", F.col("n.field").alias("field"), F.col("n.change").alias("change")
    ).agg(F.count(F.lit(1)).alias("update_events"))
    return counts.join(totals, "coll").select(
        "coll", "field", "change", "update_events", (F.col("update_events") / F.col("_updates")).alias("share")
    )


def update_field_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each document field is set or removed by update events, per collection."""
    return update_fields_view(read_records(spark, root))
