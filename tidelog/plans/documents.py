"""Document-level views of the change log: version history, lifetimes,
consistency with the collection export, current state, update sessions, and
publishing the export as change records.

A busy document can carry a large share of all events, so nothing here runs a
window per document over raw events: ordering within a document uses the
range-partitioned numbering of :mod:`tidelog.operators.ordering`, neighbouring
versions are matched by a join on (document, position +- 1), and per-document
summaries are partial (map-side) aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import timeconv as TC
from ..operators import events as E
from ..operators.ordering import last_before, positions
from ..sources import read_records, read_snapshot

DOC = ["coll", "document_id"]
OPERATIONS = ("insert", "update", "replace", "delete")


def change_events(records: DataFrame, members=("_id", "operationType", "clusterTime", "ns", "documentKey")) -> DataFrame:
    """First copies of events with a collection, document id, operation and integral cluster time."""
    ev = E.read_events(records, members=members)
    cols = [
        "topic", "partition", "offset",
        E.token().alias("token"), E.operation().alias("op"), E.cluster_seconds().alias("t"),
        E.cluster_ordinal().alias("i"), E.namespace_db().alias("db"), E.namespace_coll().alias("coll"),
        E.document_key().alias("document_id"),
    ]
    if "fullDocument" in members:
        cols.append(F.col("ev.fullDocument").alias("doc"))
    if "updateDescription" in members:
        cols.append(F.col("ev.updateDescription").alias("ud"))
    rows = ev.select(*cols).where(
        F.col("coll").isNotNull() & F.col("document_id").isNotNull() & F.col("op").isNotNull() & F.col("t").isNotNull()
    )
    return E.first_copies(rows)


def event_order() -> list[Column]:
    """Order of a document's events: cluster seconds, ordinal (missing first), offset, partition."""
    return [F.col("t").asc(), F.col("i").asc_nulls_first(), F.col("offset").asc(), F.col("partition").asc()]


HISTORY_COLUMNS = ["coll", "document_id", "version", "valid_from", "valid_to", "operation_type", "is_current",
                   "full_document"]


def history_events(records: DataFrame) -> DataFrame:
    """Change events with what a history row needs, including their order keys and token."""
    ev = change_events(records, members=("_id", "operationType", "clusterTime", "ns", "documentKey", "fullDocument"))
    return ev.select(
        *DOC, "t", "i", "offset", "partition", "op", E.copy_key().alias("event_key"),
        F.to_json(F.when(J.is_object(F.col("doc")), F.col("doc"))).alias("full_document"),
    )


def history_from_events(ev: DataFrame) -> DataFrame:
    """Numbers each document's events and pairs each version with the next one's start."""
    numbered = positions(ev, DOC, event_order(), out="version", many_groups=True)
    nxt = numbered.select(*DOC, (F.col("version") - 1).alias("version"), F.col("t").alias("_next_t"))
    # as many rows as events, whatever their estimated size: never broadcast
    joined = numbered.join(nxt.hint("merge"), [*DOC, "version"], "left")
    return joined.select(
        *DOC, "version",
        TC.epoch_timestamp(F.col("t")).alias("valid_from"),
        TC.epoch_timestamp(F.col("_next_t")).alias("valid_to"),
        F.col("op").alias("operation_type"),
        (F.col("_next_t").isNull() & (F.col("op") != "delete")).alias("is_current"),
        "full_document", "t", "i", "offset", "partition", "event_key",
    )


def version_history_view(records: DataFrame) -> DataFrame:
    """One row per change of every document, with its validity interval."""
    return history_from_events(history_events(records)).select(*HISTORY_COLUMNS)


def refresh_history_table(records: DataFrame, path: str) -> int:
    """Adds the events of ``records`` not yet in the history table at ``path``;
    returns the version written.

    Only documents that received new events are renumbered (their stored rows
    are turned back into events and merged with the new ones), which closes
    their previously open version; all other documents are carried over. Events
    already stored (same token, or same record for events without one) are
    skipped, so a rerun over the same records writes the same rows. Versions are
    written as ``version=<n>`` folders, like the state table.
    """
    spark = records.sparkSession
    versions = _complete_versions(spark, path)
    incoming = history_events(records)
    if versions:
        stored = spark.read.parquet(f"{path}/version={versions[-1]}")
        stored_events = stored.select(
            *DOC, "t", "i", "offset", "partition", F.col("operation_type").alias("op"), "event_key", "full_document"
        )
        fresh = incoming.join(stored_events.select("event_key"), "event_key", "left_anti")
        touched = fresh.select(*DOC).distinct()
        carried = stored.join(touched, DOC, "left_anti")
        redone = history_from_events(stored_events.join(touched, DOC, "left_semi").unionByName(fresh))
        table = carried.unionByName(redone)
    else:
        table = history_from_events(incoming)
    version = (versions[-1] + 1) if versions else 1
    table.write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def document_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of every changed document, one row per change with validity interval."""
    return version_history_view(read_records(spark, root))


def lifetimes_view(records: DataFrame) -> DataFrame:
    """For documents inserted and later deleted in the log: how long each lived."""
    ev = change_events(records).select(*DOC, "t", "i", "offset", "partition", "op")
    numbered = positions(ev, DOC, event_order())
    first_insert = numbered.where(F.col("op") == "insert").groupBy(*DOC).agg(
        F.min_by(F.struct("position", "t"), F.col("position")).alias("_ins")
    )
    deletes = numbered.where(F.col("op") == "delete").select(*DOC, "position", "t")
    after = deletes.join(first_insert, DOC).where(F.col("position") > F.col("_ins.position"))
    first_delete = after.groupBy(*DOC).agg(
        F.min_by(F.struct("position", "t"), F.col("position")).alias("_del"), F.first("_ins").alias("_ins")
    )
    return first_delete.select(
        *DOC,
        TC.epoch_timestamp(F.col("_ins.t")).alias("inserted_at"),
        TC.epoch_timestamp(F.col("_del.t")).alias("deleted_at"),
        (F.col("_del.t") - F.col("_ins.t")).alias("lifetime_seconds"),
        (F.col("_del.position") - F.col("_ins.position") - 1).alias("changes_between"),
    )


def document_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """For documents created and later deleted within the change log, how long each lived."""
    return lifetimes_view(read_records(spark, root))


def exported_documents(snapshot: DataFrame) -> DataFrame:
    """Export rows, one per (db, coll, document id); stored copies are equal."""
    return snapshot.dropDuplicates(["db", "coll", "doc_oid"]).withColumnRenamed("doc_oid", "document_id")


def orphans_view(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events inconsistent with the export and earlier log: changes to documents
    that do not exist and inserts of documents that already exist.

    Existence before an event is decided by the last insert or delete before it
    (a "last value before" over the document's numbered events), or by the
    export when there is none.
    """
    key = ["db", "coll", "document_id"]
    ev = change_events(records).where(F.col("db").isNotNull() & F.col("op").isin(*OPERATIONS))
    ev = ev.select(*key, "token", "t", "i", "offset", "partition", "op")
    numbered = positions(ev, key, event_order(), many_groups=True)
    marked = numbered.withColumn(
        "_exists_after", F.when(F.col("op") == "insert", F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    )
    walked = last_before(marked, key, "position", "_exists_after", "_exists_before")
    exported = exported_documents(snapshot).select(*key).withColumn("_exported", F.lit(True))
    withexp = walked.join(exported, key, "left")
    exists = F.coalesce(F.col("_exists_before"), F.col("_exported"), F.lit(False))
    problem = (
        F.when((F.col("op") == "insert") & exists, "duplicate_insert")
        .when((F.col("op") != "insert") & ~exists, "missing_document")
    )
    flagged = withexp.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return flagged.select("token", *key, F.col("op").alias("operation_type"), "t", "problem")


def orphan_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Change events inconsistent with the export and the earlier log."""
    return orphans_view(read_records(spark, root), read_snapshot(spark, root))


def snapshot_profile_view(snapshot: DataFrame, long_bytes: int = 2048) -> DataFrame:
    """Per collection: exported documents, unparseable exports, id mismatches,
    oversized documents and the export time range."""
    rows = snapshot.dropDuplicates()
    v = J.strict_json(F.col("doc_json"))
    is_obj = J.is_object(v)
    oid = J.as_text(J.member(v, '$._id["$oid"]'))
    return rows.groupBy("db", "coll").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(~is_obj).alias("bad_json"),
        F.count_if(is_obj & (oid.isNull() | (oid != F.col("doc_oid")))).alias("id_mismatch"),
        F.count_if(F.octet_length("doc_json") > long_bytes).alias("long_documents"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the collection export."""
    return snapshot_profile_view(read_snapshot(spark, root))


# ---------------------------------------------------------------------------
# Current state.

STATE_MEMBERS = ("_id", "operationType", "clusterTime", "ns", "documentKey", "fullDocument", "updateDescription")


def _as_object_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


KEY = ["db", "coll", "document_id"]


def _latest_writes(writes: DataFrame) -> DataFrame:
    """Per document and member, the last write; per document (null member), the last
    event and the last one that replaces the whole document.

    Taking the latest is associative, so writes may be reduced in any split: within a
    task before the shuffle, and between runs.
    """
    return writes.groupBy(*KEY, "member").agg(
        F.max("order").alias("order"),
        F.max_by("removed", "order").alias("removed"),
        F.max_by("value", "order").alias("value"),
        F.max("whole_order").alias("whole_order"),
        F.max_by("whole", "whole_order").alias("whole"),
    )


def latest_writes(records: DataFrame, collection: tuple[str, str] | None = None) -> DataFrame:
    """The change log reduced to its latest writes: one row per document and one per
    member that updates have set or removed. ``collection`` (db, coll) limits it to one."""
    ev = change_events(records, members=STATE_MEMBERS).where(F.col("db").isNotNull())
    if collection is not None:
        ev = ev.where((F.col("db") == collection[0]) & (F.col("coll") == collection[1]))
    has_doc = J.is_object(F.col("doc"))
    is_whole = F.col("op").isin("insert", "replace", "update") & has_doc | (F.col("op") == "delete")
    order = F.struct("t", F.coalesce("i", F.lit(-(2**62))).alias("i"), "offset", "partition")
    ev = ev.select(
        *KEY, order.alias("order"), F.when(is_whole, order).alias("whole_order"),
        F.when(is_whole & (F.col("op") != "delete"), _as_object_map(F.col("doc"))).alias("whole"),
        F.when((F.col("op") == "update") & ~F.coalesce(has_doc, F.lit(False)), F.col("ud")).alias("ud"),
    )
    nothing = F.lit(None).cast("variant")
    updated = F.map_entries(F.coalesce(_as_object_map(J.member(F.col("ud"), "$.updatedFields")), F.create_map().cast("map<string,variant>")))
    removed = F.coalesce(F.try_variant_get(J.member(F.col("ud"), "$.removedFields"), "$", "array<variant>"), F.array().cast("array<variant>"))
    writes = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(False).alias("removed"), nothing.alias("value"))),
        F.transform(updated, lambda e: F.struct(e["key"].alias("member"), F.lit(False).alias("removed"), e["value"].alias("value"))),
        F.transform(
            F.filter(F.transform(removed, lambda x: J.as_string(x)), lambda x: x.isNotNull()),
            lambda m: F.struct(m.alias("member"), F.lit(True).alias("removed"), nothing.alias("value")),
        ),
    )
    rows = ev.withColumn("w", F.explode(writes)).select(
        *KEY, "w.member", "order", "w.removed", "w.value",
        *(F.when(F.col("w.member").isNull(), F.col(c)).alias(c) for c in ("whole_order", "whole")),
    )
    return _latest_writes(rows)


def state_of(writes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every document's state from its export row, if any, and its latest writes.

    Only writes since the export count. A latest write from before it has no later one
    behind it, so the comparison may follow the reduction, and the export joins one row
    per document instead of all events.
    """
    export = exported_documents(snapshot).select(
        *KEY, F.unix_micros("exported_at").alias("exported_us"),
        _as_object_map(J.strict_json(F.col("doc_json"))).alias("exported"),
    )
    is_doc = F.col("member").isNull()
    docs = writes.groupBy(*KEY).agg(
        F.max(F.when(is_doc, F.col("order"))).alias("order"),
        F.max("whole_order").alias("whole_order"),
        F.max_by("whole", "whole_order").alias("whole"),
        F.collect_list(F.when(~is_doc, F.struct("member", "order", "removed", "value"))).alias("members"),
    ).join(export, KEY, "full")

    def since_export(order: Column) -> Column:
        return F.col("exported_us").isNull() | (order["t"] >= F.col("exported_us") / 1_000_000)

    replaced = F.col("whole_order").isNotNull() & since_export(F.col("whole_order"))
    members = F.filter(
        F.coalesce("members", F.array().cast(docs.schema["members"].dataType)),
        lambda m: since_export(m["order"]) & (F.col("whole_order").isNull() | (m["order"] > F.col("whole_order"))),
    )
    docs = docs.select(
        *KEY, F.when(replaced, F.col("whole")).otherwise(F.col("exported")).alias("base"), members.alias("members"),
        F.when(since_export(F.col("order")), F.col("order.t")).alias("last_t"),
    ).where(F.col("base").isNotNull())
    written = F.transform("members", lambda m: m["member"])
    kept = F.map_filter("base", lambda k, v: ~F.array_contains(written, k))
    added = F.map_from_entries(F.transform(F.filter("members", lambda m: ~m["removed"]), lambda m: F.struct(m["member"], m["value"])))
    return docs.select(*KEY, F.to_json(F.map_concat(kept, added)).alias("doc_json"), "last_t")


def current_state_view(records: DataFrame, snapshot: DataFrame, collection: tuple[str, str] | None = None) -> DataFrame:
    """Every document's current state: its export row brought forward by the log."""
    if collection is not None:
        snapshot = snapshot.where((F.col("db") == collection[0]) & (F.col("coll") == collection[1]))
    return state_of(latest_writes(records, collection), snapshot)


def current_document_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every document: the export brought forward by the change log."""
    return current_state_view(read_records(spark, root), read_snapshot(spark, root))


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            found.append(int(name[len("version="):]))
    return sorted(found)


def read_state_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a state table written by :func:`refresh_state_table`."""
    return spark.read.parquet(f"{path}/version={_complete_versions(spark, path)[-1]}")


def refresh_state_table(records: DataFrame, snapshot: DataFrame, path: str) -> int:
    """Brings the state table at ``path`` up to date with ``records``; returns the version written.

    Beside the state lies each document's and member's latest write with its place in
    the event order, deletes included. New records are merged into those, so they may
    come late, repeat earlier ones, or be only what arrived since the last run: the
    table equals that of one run over all of them. ``snapshot`` is the export, in every run.
    Each run writes new ``version=<n>`` folders and readers take the newest state with a
    ``_SUCCESS`` marker; a run that stopped midway is done anew.
    """
    spark = records.sparkSession
    versions = _complete_versions(spark, path)
    version = (versions[-1] + 1) if versions else 1
    writes = latest_writes(records)
    if versions:
        writes = _latest_writes(writes.unionByName(spark.read.parquet(f"{path}/writes/version={versions[-1]}")))
    writes.write.mode("overwrite").parquet(f"{path}/writes/version={version}")
    state_of(spark.read.parquet(f"{path}/writes/version={version}"), snapshot).write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


SALES_COLLECTION = ("csv_data", "adv_works")


def net_sales_view(state: DataFrame) -> DataFrame:
    """Revenue per product over the given documents' current state."""
    docs = state.select(F.parse_json("doc_json").alias("d"))
    rows = docs.select(
        J.as_string(J.member(F.col("d"), "$.product")).alias("product"),
        J.as_money(J.member(F.col("d"), "$.sales")).alias("amount"),
    )
    return rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def net_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product over the current sales documents, after updates and deletes."""
    return net_sales_view(current_state_view(read_records(spark, root), read_snapshot(spark, root), SALES_COLLECTION))


# ---------------------------------------------------------------------------
# Update sessions.

SESSION_GAP_SECONDS = 1800


def document_changes(records: DataFrame) -> DataFrame:
    """Events with a collection, a document id and a cluster time ``t``; copies are still in."""
    ev = E.read_events(records, members=("_id", "clusterTime", "ns", "documentKey"))
    return ev.select(
        "topic", "partition", "offset", E.token().alias("token"), E.cluster_seconds().alias("t"),
        E.namespace_coll().alias("coll"), E.document_key().alias("document_id"),
    ).where(F.col("coll").isNotNull() & F.col("document_id").isNotNull() & F.col("t").isNotNull())


def update_sessions_view(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of change per document: maximal runs of events whose consecutive
    cluster times differ by at most ``gap_seconds``.

    Events of one document in the same stretch of ``gap_seconds`` always share a session,
    so they are first added up per stretch (partly before the shuffle). A busy document
    then has at most one row for each stretch of the log's time span.
    """
    return sessions_of(E.first_copies(document_changes(records)), gap_seconds)


def sessions_of(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of events with a cluster time ``t``; times outside the calendar are left out."""
    timed = rows.where(TC.epoch_timestamp(F.col("t")).isNotNull())
    stretches = timed.groupBy(*DOC, F.floor(F.col("t") / gap_seconds).alias("_stretch")).agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    in_order = Window.partitionBy(*DOC).orderBy("_stretch")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > gap_seconds, F.lit(True))
    numbered = stretches.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy(*DOC, "_session").agg(
        TC.epoch_timestamp(F.min("_first")).alias("session_start"), TC.epoch_timestamp(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("event_count"),
    ).drop("_session")


def document_update_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session windows of each document's events separated by gaps over 30 minutes."""
    return update_sessions_view(read_records(spark, root))


# ---------------------------------------------------------------------------
# Publishing the export as change records.

def encode_export_view(snapshot: DataFrame) -> DataFrame:
    """The export as insert change records in the log's record format.

    ``fullDocument`` is spliced in as the export's own JSON text, so every member
    keeps its name, type and exact number text. ``_id._data`` is the hex of the
    JSON array [db, coll, doc_oid], distinct per document. The ordinal ``i`` is
    ``monotonically_increasing_id() + 1``: distinct across all rows (so also
    among rows sharing a second) without grouping rows by second.
    """
    rows = snapshot.dropDuplicates(["db", "coll", "doc_oid"])
    parsed = rows.withColumn("_v", J.strict_json(F.col("doc_json")))
    ok = parsed.where(J.is_object(F.col("_v")))
    secs = F.floor(F.unix_micros("exported_at") / 1_000_000).cast("bigint")
    millis = F.floor(F.unix_micros("exported_at") / 1_000).cast("bigint")
    head = F.to_json(F.struct(
        F.struct(F.hex(F.encode(F.to_json(F.array("db", "coll", "doc_oid")), "UTF-8")).alias("_data")).alias("_id"),
        F.lit("insert").alias("operationType"),
        F.struct(F.struct(secs.alias("t"), (F.monotonically_increasing_id() + 1).alias("i")).alias("$timestamp")).alias("clusterTime"),
        F.struct(millis.alias("$date")).alias("wallTime"),
        F.struct(F.col("db").alias("db"), F.col("coll").alias("coll")).alias("ns"),
        F.struct(F.struct(F.col("doc_oid").alias("$oid")).alias("_id")).alias("documentKey"),
    ))
    value = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(', "fullDocument": '), F.trim(F.col("doc_json")), F.lit("}"))
    key = F.to_json(F.struct(F.struct(F.col("doc_oid").alias("$oid")).alias("_id")))
    out = ok.withColumn("_head", head)
    return out.select(
        F.concat_ws(".", "db", "coll").alias("topic"), "doc_oid",
        F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
    )


def rejected_exports(snapshot: DataFrame) -> DataFrame:
    """Export rows whose ``doc_json`` is not one JSON object."""
    return snapshot.where(~J.is_object(J.strict_json(F.col("doc_json"))))


def encode_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish the collection export as insert change records in the topics' record format."""
    return encode_export_view(read_snapshot(spark, root))


def publish_records(encoded: DataFrame, path: str) -> None:
    """Writes encoded records with the log's record schema, partitioned by topic."""
    out = encoded.select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("overwrite").partitionBy("topic").parquet(path)


def publish_export(snapshot: DataFrame, path: str) -> None:
    """Publishes the export below ``path`` and its rejected rows, as they were exported, below ``<path>-rejected``."""
    publish_records(encode_export_view(snapshot), path)
    rejected_exports(snapshot).write.mode("overwrite").parquet(f"{path}-rejected")
