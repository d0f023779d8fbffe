"""Audits of the stored record log: framing, completeness, sizes, throughput,
compaction, key consistency and bad records.

Exact repeated rows (same topic, partition and offset) are copies of one record;
where a job counts records once, it removes them on the few columns it needs
(``dropDuplicates`` keyed on the record id), after projecting away the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import text as T
from ..functions import timeconv as TC
from ..functions.framing import with_unframed
from ..operators import events as E
from ..schemas import SALES_TOPIC
from ..sinks import append_new
from ..sources import read_records, read_registry, read_registry_log

RECORD_ID = ["topic", "partition", "offset"]


def unframe_view(records: DataFrame) -> DataFrame:
    """Per record: schema id and body of a framed value; unframed values pass unchanged."""
    return with_unframed(records.select(*RECORD_ID, "value")).select(*RECORD_ID, "schema_id", "body")


def unframe_records(spark: SparkSession, root: str) -> DataFrame:
    """Strip the registry frame from every framed record value and report its schema id."""
    return unframe_view(read_records(spark, root))


def schema_usage_view(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per topic and frame schema id, matched against the registry listing.

    Records are reduced to (topic, schema_id) counts first, so the registry join
    runs on a handful of rows.
    """
    counts = (
        with_unframed(records.select("topic", "value"))
        .groupBy("topic", "schema_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    reg = registry.select(
        F.col("schema_id").alias("_rid"), "subject", "version", "is_deleted"
    )
    joined = counts.join(reg, counts.schema_id == reg._rid, "left")
    return joined.select(
        "topic",
        "schema_id",
        "record_count",
        F.col("_rid").isNotNull().alias("registered"),
        "subject",
        "version",
        "is_deleted",
        F.when(F.col("_rid").isNotNull(), F.col("subject") == F.concat(F.col("topic"), F.lit("-value"))).alias("subject_ok"),
    )


def schema_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Count records per topic and frame schema id, flagging unknown, deleted or mismatched schemas."""
    return schema_usage_view(read_records(spark, root), read_registry(spark, root))


def offset_audit_view(records: DataFrame) -> DataFrame:
    """Per topic partition: row and offset counts, offset range, gaps and stored copies.

    The distinct-offset count is planned as a two-level aggregate (offsets per
    partition first), so a large partition is still counted in parallel.
    """
    per_offset = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("null_rows").alias("null_values"),
        F.min("first_ts").alias("first_timestamp"),
        F.max("last_ts").alias("last_timestamp"),
    )
    return agg.select(
        "topic",
        "partition",
        F.col("row_count").cast("bigint").alias("row_count"),
        "distinct_offsets",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("row_count") - F.col("distinct_offsets")).cast("bigint").alias("repeated_rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        "first_timestamp",
        "last_timestamp",
    )


def offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition, completeness of the stored log."""
    return offset_audit_view(read_records(spark, root))


def exact_duplicates_view(records: DataFrame) -> DataFrame:
    """Record ids stored more than once, with whether all their copies agree.

    Ids are counted first on the three id columns only; the full rows are then
    fetched for the repeated ids alone (a semi join), so values are shuffled
    only for the few duplicated records.
    """
    repeated = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    dup_rows = records.join(repeated.select(*RECORD_ID), RECORD_ID, "left_semi")
    content = dup_rows.groupBy(*RECORD_ID).agg(
        F.count_distinct(F.struct(
            F.coalesce(F.hex("key"), F.lit("<null>")).alias("k"),
            F.coalesce(F.hex("value"), F.lit("<null>")).alias("v"),
            F.coalesce(F.col("timestamp").cast("string"), F.lit("<null>")).alias("ts"),
            F.coalesce(F.col("timestampType").cast("string"), F.lit("<null>")).alias("tt"),
        )).alias("_variants")
    )
    return repeated.join(content, RECORD_ID).select(
        *RECORD_ID, "copies", (F.col("_variants") == 1).alias("same_content")
    )


def exact_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records stored more than once under the same topic, partition and offset."""
    return exact_duplicates_view(read_records(spark, root))


def _power_of_two_floor(size):
    """Largest power of two not above ``size`` (size >= 1), by exact integer steps."""
    approx = F.pow(F.lit(2.0), F.floor(F.log2(size))).cast("bigint")  # exact for powers of two
    return (
        F.when(approx * 2 <= size, approx * 2)
        .when(approx > size, F.shiftright(approx, 1))
        .otherwise(approx)
    )


def record_size_histogram_view(records: DataFrame) -> DataFrame:
    """Value sizes per topic in power-of-two buckets, counting each record once."""
    sized = records.select(*RECORD_ID, F.length("value").cast("bigint").alias("size")).dropDuplicates(RECORD_ID)
    bucket = F.when(F.col("size") == 0, F.lit(0).cast("bigint")).when(F.col("size") > 0, _power_of_two_floor(F.col("size")))
    return (
        sized.withColumn("bucket_low", bucket)
        .groupBy("topic", "bucket_low")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
        )
    )


def record_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of record value sizes per topic in power-of-two buckets."""
    return record_size_histogram_view(read_records(spark, root))


def throughput_hourly_view(records: DataFrame) -> DataFrame:
    """Records, bytes, distinct keys, tombstones and partitions per topic and broker hour."""
    rows = records.select(
        *RECORD_ID,
        "key",
        F.length("value").alias("size"),
        F.col("value").isNull().alias("tombstone"),
        TC.utc_hour_start(F.col("timestamp")).alias("hour_start"),
    ).dropDuplicates(RECORD_ID)
    return rows.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if("tombstone").alias("tombstones"),
        F.count_distinct("partition").alias("partitions"),
    )


def topic_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Records and bytes arriving per topic per hour of broker time."""
    return throughput_hourly_view(records=read_records(spark, root))


def compacted_view(records: DataFrame) -> DataFrame:
    """What log compaction keeps: the latest record per key in each partition,
    without keys whose latest record is a tombstone.

    The per-key top-1 is planned with a partial ``WindowGroupLimit`` before the
    shuffle, so a key with very many records sends one row per input task.
    """
    w = Window.partitionBy("topic", "partition", "key").orderBy(F.col("offset").desc())
    latest = (
        records.where(F.col("key").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
    )
    return latest.where(F.col("value").isNotNull()).select("topic", "partition", "key", "offset", "value", "timestamp")


def compacted_topic_view(spark: SparkSession, root: str) -> DataFrame:
    """What each topic partition would retain after log compaction."""
    return compacted_view(read_records(spark, root))


def busy_keys_view(records: DataFrame) -> DataFrame:
    """Records per message key and their share of the partition; null keys are one group.

    Counts are partial aggregates, and partition totals are summed from them, so a
    busy key or partition never gathers in one task.
    """
    counts = records.select(*RECORD_ID, "key").dropDuplicates(RECORD_ID).groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic", "partition").agg(F.sum("records").alias("_all"))
    return counts.join(totals, ["topic", "partition"]).select("topic", "partition", "key", "records", (F.col("records") / F.col("_all")).alias("share"))


def busy_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of records per message key and partition, to find keys that dominate a partition."""
    return busy_keys_view(read_records(spark, root))


def schema_changes_view(records: DataFrame, log: DataFrame) -> DataFrame:
    """Each time a schema version was registered, deleted or restored, with the records
    written under its schema until the version's next change."""
    version = Window.partitionBy("subject", "version")
    in_order = version.orderBy("logged_at", "log_offset")
    before = F.lag("is_deleted").over(in_order)
    changes = log.withColumn("_new", before.isNull() | (before != F.col("is_deleted"))).where("_new").select(
        "log_offset", "subject", "version", "schema_id", F.when(F.col("is_deleted"), "deleted").otherwise("registered").alias("change"),
        F.col("logged_at").alias("changed_at"), F.lead("logged_at").over(in_order).alias("next_change_at"),
    )
    framed = with_unframed(records.select(*RECORD_ID, "timestamp", "value")).where("schema_id is not null").select(
        *RECORD_ID, "timestamp", "schema_id", F.concat("topic", F.lit("-value")).alias("subject")
    ).dropDuplicates(RECORD_ID)
    during = (F.col("timestamp") >= F.col("changed_at")) & (F.col("next_change_at").isNull() | (F.col("timestamp") < F.col("next_change_at")))
    written = framed.join(changes, ["subject", "schema_id"]).where(during).groupBy("log_offset").agg(
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_record_at")
    )
    return changes.join(written, "log_offset", "left").withColumn("records", F.coalesce("records", F.lit(0)))


def registry_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each schema version was registered, deleted and restored, with the records written after each change."""
    return schema_changes_view(read_records(spark, root), read_registry_log(spark, root))


KEY_SCHEMA = "_id variant"


def key_mismatch_view(records: DataFrame) -> DataFrame:
    """Records whose message key names a different document than the event inside."""
    ev = E.read_events(records, members=("documentKey",))
    keyed = ev.select(
        *RECORD_ID,
        E.document_key().alias("value_id"),
        J.as_text(J.member(F.from_json(T.utf8_text(F.col("key")), KEY_SCHEMA, E.JSON_OPTIONS)["_id"], '$["$oid"]')).alias("key_id"),
    )
    return keyed.where(
        F.col("value_id").isNotNull() & (F.col("key_id").isNull() | (F.col("key_id") != F.col("value_id")))
    ).select(*RECORD_ID, "key_id", "value_id").dropDuplicates(RECORD_ID)


def key_mismatch_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose message key does not name the same document as the change event."""
    return key_mismatch_view(read_records(spark, root))


OBJECT_MEMBERS = ("_id", "clusterTime", "wallTime", "fullDocument", "ns", "documentKey")


def quarantine_view(records: DataFrame, sales_topic: str = SALES_TOPIC) -> DataFrame:
    """Tags every record ``tombstone``, ``empty``, ``malformed``, ``no_document`` or ``ok``.

    Malformed also covers envelope members of the wrong JSON type and, on the
    sales topic, a sales amount that is not a JSON number. ``value`` keeps the
    raw bytes so that bad records can be inspected and replayed.
    """
    ev = E.read_events(records)
    wrong_type = F.lit(False)
    for m in OBJECT_MEMBERS:
        v = F.col(f"ev.{m}")
        wrong_type = wrong_type | (J.is_present(v) & ~J.is_object(v))
    sales = E.doc_member("sales")
    bad_sales = (F.col("topic") == sales_topic) & J.is_present(sales) & (J.as_number(sales).isNull())
    status = (
        F.when(F.col("parse_state") != E.PARSED, F.col("parse_state"))
        .when(wrong_type | bad_sales, E.MALFORMED)
        .when(~J.is_present(F.col("ev.fullDocument")), "no_document")
        .otherwise("ok")
    )
    return ev.select(*RECORD_ID, status.alias("record_status"), "value")


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Tag every record with a parse status, keeping its raw bytes."""
    return quarantine_view(read_records(spark, root))


BAD_STATUSES = (E.TOMBSTONE, E.EMPTY, E.MALFORMED)


def write_quarantine(tagged: DataFrame, path: str) -> DataFrame:
    """Adds records tagged tombstone, empty or malformed to ``path`` (Parquet, partitioned
    by status, raw bytes kept), each once, and returns counts per topic and status."""
    bad = tagged.where(F.col("record_status").isin(*BAD_STATUSES))
    append_new(bad, path, ["topic", "partition", "offset"], "record_status")
    return tagged.groupBy("topic", "record_status").agg(F.count(F.lit(1)).alias("records"))


def scrub_losses_view(records: DataFrame) -> DataFrame:
    """Records whose event the scrub read loses but the clean (frame-aware) read recovers."""
    clean = E.read_events(records, read="clean", members=("operationType",)).select(
        *RECORD_ID, "value", "framed", "schema_id", J.is_present(F.col("ev.operationType")).alias("clean_ok")
    )
    both = E.parse_text(clean.withColumn("text", T.scrub(T.utf8_text(F.col("value")))), members=("operationType",))
    lost = both.where(F.col("clean_ok") & ~F.coalesce(J.is_present(F.col("ev.operationType")), F.lit(False)))
    return lost.select(
        *RECORD_ID,
        F.col("framed").alias("framed"),
        "schema_id",
        F.length("value").cast("bigint").alias("value_bytes"),
    ).dropDuplicates(RECORD_ID)


def scrub_parse_losses(spark: SparkSession, root: str) -> DataFrame:
    """Records the scrub-then-parse path loses but a frame-aware read recovers."""
    return scrub_losses_view(read_records(spark, root))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the plain tables (DuckDB dialect), used to
# cross-check the DataFrame plans.

OFFSET_AUDIT_SQL = """
SELECT topic, "partition",
       count(*) AS row_count,
       count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM topic_records
GROUP BY topic, "partition"
"""

EXACT_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset",
       count(*) AS copies,
       count(DISTINCT coalesce(hex(key), '~') || '|' || coalesce(hex(value), '~') || '|' ||
             coalesce(CAST(epoch_us("timestamp") AS VARCHAR), '~') || '|' ||
             coalesce(CAST("timestampType" AS VARCHAR), '~')) = 1 AS same_content
FROM topic_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

RECORD_SIZE_HISTOGRAM_SQL = """
WITH sized AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, octet_length(value) AS size
    FROM topic_records
), pow AS (
    SELECT topic, size,
           CASE WHEN size > 0 THEN CAST(pow(2, floor(log2(size))) AS BIGINT) END AS p
    FROM sized
), bucketed AS (
    SELECT topic, size,
           CASE WHEN size IS NULL THEN NULL
                WHEN size = 0 THEN 0
                WHEN p * 2 <= size THEN p * 2
                WHEN p > size THEN p // 2
                ELSE p END AS bucket_low
    FROM pow
)
SELECT topic, bucket_low,
       count(*) AS records,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
       max(size) AS max_bytes
FROM bucketed
GROUP BY topic, bucket_low
"""

TOPIC_THROUGHPUT_HOURLY_SQL = """
WITH d AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM topic_records
)
SELECT topic,
       make_timestamp(CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(DISTINCT "partition") AS partitions
FROM d
GROUP BY ALL
"""

COMPACTED_TOPIC_VIEW_SQL = """
WITH d AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM topic_records
    WHERE key IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM d
)
SELECT topic, "partition", key, "offset", value, "timestamp"
FROM ranked
WHERE rn = 1 AND value IS NOT NULL
"""

BUSY_KEY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records)
SELECT topic, "partition", key, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, "partition") AS share
FROM r GROUP BY topic, "partition", key
"""

REGISTRY_SCHEMA_CHANGES_SQL = """
WITH marked AS (
    SELECT *, lag(is_deleted) OVER (PARTITION BY subject, version ORDER BY logged_at, log_offset) AS before
    FROM registry_log
), changes AS (
    SELECT *, lead(logged_at) OVER (PARTITION BY subject, version ORDER BY logged_at, log_offset) AS next_change_at
    FROM marked WHERE before IS DISTINCT FROM is_deleted
), framed AS (
    -- a, b, c: the bytes of the body's length, of which those up to the first below 128 count
    SELECT DISTINCT topic, "partition", "offset", "timestamp",
           ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id
    FROM (SELECT *, ('0x' || substr(hex(value), 11, 2))::INT AS a, ('0x0' || substr(hex(value), 13, 2))::INT AS b,
                 ('0x0' || substr(hex(value), 15, 2))::INT AS c
          FROM topic_records WHERE hex(value) LIKE '00%' AND octet_length(value) >= 6)
    WHERE CASE WHEN a < 128 THEN a = 2 * (octet_length(value) - 6)
               WHEN b < 128 THEN a - 128 + 128 * b = 2 * (octet_length(value) - 7)
               WHEN c < 128 THEN a - 128 + 128 * (b - 128) + 16384 * c = 2 * (octet_length(value) - 8) END
)
SELECT log_offset, any_value(c.subject), any_value(version), any_value(c.schema_id),
       CASE WHEN any_value(is_deleted) THEN 'deleted' ELSE 'registered' END AS change,
       any_value(logged_at) AS changed_at, any_value(next_change_at),
       count(f."offset") AS records, max(f."timestamp") AS last_record_at
FROM changes c LEFT JOIN framed f
  ON f.schema_id = c.schema_id AND f.topic || '-value' = c.subject
 AND f."timestamp" >= logged_at AND (next_change_at IS NULL OR f."timestamp" < next_change_at)
GROUP BY log_offset
"""
