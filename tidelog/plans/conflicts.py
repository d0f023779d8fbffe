"""Documents that a consumer holds wrongly if it applies changes as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeconv as TC
from ..operators import events as E
from ..sources import read_records
from .documents import DOC


def arrival_conflicts_view(records: DataFrame) -> DataFrame:
    """Documents whose last record to arrive is older than their newest change.

    Both records are maxima, which tasks take before the shuffle, so a document with very
    many changes costs no more than another. ``problem`` is ``resurrected`` if the document
    was deleted in truth, ``lost`` if only the consumer deleted it, else ``outdated``.
    """
    ev = E.read_events(records, members=("operationType", "clusterTime", "ns", "documentKey"))
    rows = ev.select(
        E.namespace_coll().alias("coll"), E.document_key().alias("document_id"), E.operation().alias("op"),
        E.cluster_seconds().alias("t"), E.cluster_ordinal().alias("i"), "timestamp", "partition", "offset",
    ).where("coll is not null and document_id is not null and op is not null and t is not null")
    change = F.struct("t", F.col("i").isNotNull().alias("has_i"), F.coalesce("i", F.lit(0)).alias("i"))
    arrival = F.struct("timestamp", "partition", "offset")
    last = rows.select(*DOC, "op", change.alias("change"), arrival.alias("arrival")).groupBy(*DOC).agg(
        F.max(F.struct("change", "arrival", "op")).alias("newest"), F.max(F.struct("arrival", "change", "op")).alias("kept"))
    gone, dropped = F.col("newest.op") == "delete", F.col("kept.op") == "delete"
    return last.where("kept.change < newest.change").select(
        *DOC, F.col("newest.op").alias("newest_operation"), TC.epoch_timestamp(F.col("newest.change.t")).alias("newest_at"),
        F.col("kept.op").alias("kept_operation"), TC.epoch_timestamp(F.col("kept.change.t")).alias("kept_at"),
        F.when(gone & ~dropped, "resurrected").when(dropped & ~gone, "lost").otherwise("outdated").alias("problem"),
    )


def arrival_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Documents that changes applied in arrival order leave in a wrong state."""
    return arrival_conflicts_view(read_records(spark, root))
