"""How daily revenue changes after the day, as orders are updated, replaced and deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import timeconv as TC
from ..operators.ordering import last_before, positions
from ..sources import read_records
from .documents import DOC, change_events, event_order

MONEY = "decimal(38,2)"
_MEMBERS = ("_id", "operationType", "clusterTime", "ns", "documentKey", "fullDocument", "updateDescription")


def amount_written(member: str = "sales") -> Column:
    """What a change does to a document's amount: a struct with the new ``amount`` (null if
    it is gone or no number), or null where the change leaves it as it was."""
    updated = J.member(F.col("ud"), f'$.updatedFields["{member}"]')
    removed = F.try_variant_get(J.member(F.col("ud"), "$.removedFields"), "$", "array<variant>")
    names = F.coalesce(F.exists(removed, lambda x: F.coalesce(J.as_string(x) == member, F.lit(False))), F.lit(False))
    nothing = F.struct(F.lit(None).cast(MONEY).alias("amount"))
    return (
        F.when(F.col("op") == "delete", nothing)
        .when(J.is_object(F.col("doc")), F.struct(J.as_money(J.member(F.col("doc"), f'$["{member}"]')).alias("amount")))
        .when(updated.isNotNull(), F.struct(J.as_money(updated).alias("amount")))
        .when(names, nothing)
    )


def restatements_view(records: DataFrame, collection: str = "adv_works") -> DataFrame:
    """Per day of orders and age in days: the versions written at that age, the change in
    revenue that they made, and the day's revenue up to then.

    A document belongs to the day of its insert; documents whose first version is no insert
    are left out. Amounts are carried from version to version in bounded blocks, so a
    document with very many versions is no single task's work.
    """
    events = change_events(records, members=_MEMBERS).where(F.col("coll") == collection)
    versions = positions(events.select(*DOC, "t", "i", "offset", "partition", "op", amount_written().alias("written")), DOC, event_order(), out="version", many_groups=True)
    first = F.when(F.col("version") == 1, F.struct("op", "t"))
    versions = last_before(versions.withColumn("first", first), DOC, "version", "first", "began", inclusive=True)
    versions = last_before(versions, DOC, "version", "written", "before").where("began.op = 'insert'")
    nil = F.lit(0).cast(MONEY)
    before = F.coalesce("before.amount", nil)
    after = F.when(F.col("written").isNull(), before).otherwise(F.coalesce("written.amount", nil))
    day = TC.epoch_day(F.col("began.t"))
    daily = versions.select(day.alias("order_day"), F.date_diff(TC.epoch_day(F.col("t")), day).alias("age_days"), (after - before).alias("change")).groupBy("order_day", "age_days").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("change").cast(MONEY).alias("revenue_change"))
    so_far = Window.partitionBy("order_day").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("revenue_to_date", F.sum("revenue_change").over(so_far).cast(MONEY))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each day's sales revenue changed afterwards, by age in days."""
    return restatements_view(read_records(spark, root))
