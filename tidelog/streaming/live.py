"""Live views as streaming queries.

Every ``start_*`` function takes a streaming DataFrame of records (or feed
messages), a sink folder and a checkpoint folder and returns the started
``StreamingQuery``. The ``(spark, root)`` functions at the end drain the given
tables once (``trigger(availableNow=True)``) into a fresh folder below the
session's checkpoint directory and return the sink read back as a table.

Deduplication of redelivered events keeps every token seen in the state store
(no watermark), because none of these views may drop a late event; for very
long-running feeds use the RocksDB state store provider, as the recommended session
settings do, so that state lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import timeconv as TC
from ..operators import events as E
from ..plans import climate as C
from ..plans import dashboard as D
from ..plans import documents as DOCS
from ..plans.endpoints import climate_records_view, flatten_sales, sales_order_keys
from ..schemas import CLIMATE_TOPIC, SALES_TOPIC
from ..session import work_dir
from ..sources import stream_live_messages, stream_records


def _append(df: DataFrame, sink: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _completed_snapshots(spark: SparkSession, root: str) -> list[int]:
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


def _write_snapshot(result: DataFrame, sink: str, batch_id: int, written: list[int]) -> None:
    """Writes a batch's whole result to its own folder. Of the folders that this query has
    written (``written``), it keeps the newest two, as readers may still be at the earlier one."""
    result.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    written.append(batch_id)
    while len(written) > 2:
        fs, old = _hadoop_fs(result.sparkSession, f"{sink}/batch={written.pop(0)}")
        fs.delete(old, True)


def read_newest(spark: SparkSession, sink: str) -> DataFrame:
    """The result after the newest complete micro-batch."""
    return spark.read.parquet(f"{sink}/batch={_completed_snapshots(spark, sink)[-1]}")


def _replace_each_batch(df: DataFrame, sink: str, checkpoint: str, once: bool, mode: str = "complete",
                        finish=None) -> StreamingQuery:
    """Writes the full aggregate result after every micro-batch; :func:`read_newest` reads it."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(finish(batch) if finish is not None else batch, sink, batch_id, written)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------
# Stateless feeds.

def start_climate_records(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Appends each arriving climate record as its six text fields."""
    return _append(climate_records_view(records), sink, checkpoint, once)


def start_sales_records(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Appends each arriving sales record as partition, offset, document id, product, sales."""
    ev = E.read_events(records, read="scrub", members=("fullDocument",))
    return _append(flatten_sales(ev, keep=("partition", "offset")), sink, checkpoint, once)


# ---------------------------------------------------------------------------
# Counts.

def stream_orders(records: DataFrame) -> DataFrame:
    """Insert events with an integral cluster time, each event once."""
    ev = E.read_events(records, members=("_id", "operationType", "clusterTime"))
    rows = ev.select(
        "topic", "partition", "offset", E.token().alias("token"), E.operation().alias("op"),
        E.cluster_seconds_strict().alias("t"),
    ).where((F.col("op") == "insert") & F.col("t").isNotNull())
    return rows.withColumn("_event", E.copy_key()).dropDuplicates(["_event"])


def start_order_total(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keeps a one-row table ``(status, total_order_count)`` current after every micro-batch."""
    counts = stream_orders(records).groupBy().agg(F.count(F.lit(1)).alias("n"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("total_order_count")).select(
            F.lit("success").alias("status"), "total_order_count"
        )

    return _replace_each_batch(counts, sink, checkpoint, once, finish=finish)


def start_order_count_by_day(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Per-day order counts; no event is dropped as late (no watermark)."""
    daily = stream_orders(records).groupBy(TC.epoch_day(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return _replace_each_batch(daily, sink, checkpoint, once)


def start_change_rate(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Distinct change events per collection per UTC hour of wall time."""
    ev = E.read_events(records, members=("_id", "wallTime", "ns"))
    rows = ev.select(
        "topic", "partition", "offset", E.token().alias("token"), E.wall_ms().alias("wall_ms"),
        E.namespace_db().alias("db"), E.namespace_coll().alias("coll"),
    ).where(F.col("wall_ms").isNotNull() & F.col("db").isNotNull() & F.col("coll").isNotNull())
    rows = rows.withColumn("_event", E.copy_key()).dropDuplicates(["_event"])
    rows = rows.withColumn("wall_time", F.timestamp_millis("wall_ms"))
    counts = rows.groupBy("db", "coll", F.window("wall_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("event_count")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "db", "coll", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_count"
        )

    return _replace_each_batch(counts, sink, checkpoint, once, finish=finish)


def start_dedup_events(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Passes each (topic, token) once, however often it was redelivered."""
    ev = E.read_events(records, members=("_id", "operationType", "clusterTime", "documentKey"))
    rows = ev.select(
        "topic", E.token().alias("token"), E.operation().alias("operation_type"), E.cluster_seconds().alias("t"),
        E.document_key().alias("document_id"), "partition", "offset",
    ).where(F.col("token").isNotNull())
    return _append(rows.dropDuplicates(["topic", "token"]), sink, checkpoint, once)


def start_connection_totals(messages: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Per connection: the total of its last valid feed message and its valid-message count."""
    valid = messages.dropDuplicates(["msg_id", "conn_id", "received_at", "payload"]).withColumn(
        "msg_class", D.message_class(F.col("payload"))
    ).where(F.col("msg_class") == "valid").withColumn("total", D.message_total(F.col("payload")))
    last = F.max_by(F.struct("total", "received_at"), F.struct("received_at", "msg_id"))
    agg = valid.groupBy("conn_id").agg(last.alias("_last"), F.count(F.lit(1)).alias("valid_messages"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "conn_id", F.col("_last.total").alias("total_order_count"),
            F.col("_last.received_at").alias("last_received_at"), "valid_messages",
        )

    return _replace_each_batch(agg, sink, checkpoint, once, finish=finish)


def start_anomaly_grid(records: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Per 10-degree cell: readings and mean, min and max anomaly, each event once."""
    rows = C.readings(records, first_copy=False)
    rows = rows.withColumn("_event", E.copy_key()).dropDuplicates(["_event"])
    grid = C.heat_grid_rows(rows).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("anom").alias("_sum"),
        F.min("anom").alias("min_anomaly"), F.max("anom").alias("max_anomaly"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "cell_lat", "cell_lon", "readings", (F.col("_sum") / F.col("readings")).alias("avg_anomaly"),
            "min_anomaly", "max_anomaly",
        )

    return _replace_each_batch(grid, sink, checkpoint, once, finish=finish)


# ---------------------------------------------------------------------------
# Update sessions: state that ends with the watermark.

SESSION_SCHEMA = "coll string, document_id string, session_start timestamp, session_end timestamp, event_count long"


def start_update_sessions(records: DataFrame, sink: str, checkpoint: str, once: bool = False,
                          gap_seconds: int = DOCS.SESSION_GAP_SECONDS, delay_seconds: int = 4 * TC.SECONDS_PER_DAY) -> StreamingQuery:
    """Appends each document's bursts of change once the watermark has passed them.

    The watermark stays ``delay_seconds`` behind the largest cluster time so far. Both the sessions
    that may still grow and the events seen, which tell copies apart, leave the state when it
    passes them; an event that is older still is left out. :func:`read_update_sessions` adds
    the sessions that are still open.
    """
    rows = DOCS.document_changes(records).select("coll", "document_id", E.copy_key().alias("event"), TC.epoch_timestamp(F.col("t")).alias("at")).where("at is not null")
    # times are whole seconds; the fractions keep events that lie just on a bound, which Spark would count as too old
    once_each = rows.withWatermark("at", f"{delay_seconds * 1000 + 1} milliseconds").dropDuplicates(["event", "at"])
    window = F.session_window("at", f"{gap_seconds * 1000 + 500} milliseconds")
    sessions = once_each.groupBy("coll", "document_id", window.alias("session")).agg(F.max("at").alias("session_end"), F.count(F.lit(1)).alias("event_count"))
    return _append(sessions.select("coll", "document_id", F.col("session.start").alias("session_start"), "session_end", "event_count"), sink, checkpoint, once)


def read_update_sessions(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """All sessions after the newest micro-batch: ended ones from the sink, open ones from the query's state."""
    ended = spark.read.schema(SESSION_SCHEMA).parquet(sink)
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName like 'sessionWindow%'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint)
    return ended.union(state.select("value.coll", "value.document_id", "value.session_window.start", "value.max", "value.count"))


# ---------------------------------------------------------------------------
# Newest n, maintained across micro-batches.

def start_latest_sales(records: DataFrame, sink: str, checkpoint: str, n: int = 100, once: bool = False) -> StreamingQuery:
    """Keeps the ``n`` newest sales events. After each micro-batch, the batch's rows
    are merged with the newest completed snapshot of an earlier batch and the top
    ``n`` (sort keys included) is written as the snapshot of this batch id, so a
    replayed batch recomputes the same snapshot."""
    keyed = sales_order_keys(records)
    cols = ["t", "i", "partition", "offset", "document_id", "product", "sales"]
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in _completed_snapshots(spark, sink) if b < batch_id]
        pool = batch.select(*cols)
        if earlier:
            pool = pool.unionByName(spark.read.parquet(f"{sink}/batch={earlier[-1]}").select(*cols))
        from ..plans.endpoints import newest_first

        top = pool.orderBy(*newest_first()).limit(n)
        _write_snapshot(top.coalesce(1), sink, batch_id, written)

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The newest snapshot with ``position`` 1..n."""
    from pyspark.sql import Window

    from ..plans.endpoints import newest_first

    done = _completed_snapshots(spark, sink)
    if not done:
        return spark.createDataFrame([], "position int, document_id string, product string, sales double")
    snap = spark.read.parquet(f"{sink}/batch={done[-1]}")
    return snap.select(
        F.row_number().over(Window.orderBy(*newest_first())).cast("int").alias("position"),
        "document_id", "product", "sales",
    )


# ---------------------------------------------------------------------------
# Drained once over the tables under ``root``.

def _run(spark: SparkSession, name: str, start, source: DataFrame, **kwargs) -> str:
    folder = work_dir(spark, name)
    sink, checkpoint = f"{folder}/sink", f"{folder}/checkpoint"
    query = start(source, sink, checkpoint, once=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink


def live_climate_records(spark: SparkSession, root: str) -> DataFrame:
    """Streaming feed of flattened climate readings."""
    return spark.read.parquet(_run(spark, "live_climate_records", start_climate_records, stream_records(spark, root, CLIMATE_TOPIC)))


def live_sales_records(spark: SparkSession, root: str) -> DataFrame:
    """Streaming feed of flattened sales events with partition and offset."""
    return spark.read.parquet(_run(spark, "live_sales_records", start_sales_records, stream_records(spark, root, SALES_TOPIC)))


def live_order_total(spark: SparkSession, root: str) -> DataFrame:
    """Streaming total order count as the feed message the dashboard card accepts."""
    return read_newest(spark, _run(spark, "live_order_total", start_order_total, stream_records(spark, root, SALES_TOPIC)))


def live_order_count_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-day order counts."""
    return read_newest(spark, _run(spark, "live_order_count_by_day", start_order_count_by_day, stream_records(spark, root, SALES_TOPIC)))


def change_rate_per_collection(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change events per collection per hour of wall time, computed as a stream."""
    return read_newest(spark, _run(spark, "change_rate_per_collection", start_change_rate, stream_records(spark, root)))


def dedup_redelivered_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming removal of redelivered change events."""
    return spark.read.parquet(_run(spark, "dedup_redelivered_stream", start_dedup_events, stream_records(spark, root)))


def live_connection_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per dashboard connection, the total of its last valid feed message, as a stream."""
    return read_newest(spark, _run(spark, "live_connection_totals", start_connection_totals, stream_live_messages(spark, root)))


def live_anomaly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Streaming heat grid of the climate anomaly per 10-degree cell."""
    return read_newest(spark, _run(spark, "live_anomaly_grid", start_anomaly_grid, stream_records(spark, root, CLIMATE_TOPIC)))


def live_latest_sales(spark: SparkSession, root: str) -> DataFrame:
    """Streaming view of the 100 newest sales events."""
    sink = _run(spark, "live_latest_sales", start_latest_sales, stream_records(spark, root, SALES_TOPIC))
    return read_latest_sales(spark, sink)


def document_update_sessions_live(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of changes per document, kept as a stream whose state a watermark bounds."""
    sink = _run(spark, "document_update_sessions_live", start_update_sessions, stream_records(spark, root))
    return read_update_sessions(spark, sink, f"{sink.removesuffix('/sink')}/checkpoint")
