"""Why two sales totals differ: one step for each rule that separates them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..operators import events as E
from ..schemas import SALES_TOPIC
from ..sources import read_records, read_snapshot
from .documents import SALES_COLLECTION, current_state_view
from .sales import MONEY, summary_rows


def _step(step: int, stage: str, amount) -> list:
    return [F.lit(step).alias("step"), F.lit(stage).alias("stage"), F.count(amount).alias("amounts"), F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("total")]


def reconciliation_view(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Five rows from the summary's total to that of the current documents: ``reported``,
    ``readable`` (clean instead of scrubbed text), ``distinct`` (redelivered copies once),
    ``changed`` (current documents that the log touched) and ``current`` (all of them)."""
    reported = summary_rows(records).agg(*_step(1, "reported", F.col("amount")))
    # records without a token can't be told to be copies, so each counts
    copy = F.row_number().over(Window.partitionBy(E.copy_key()).orderBy("partition", "offset", "topic"))
    readable = summary_rows(records, "clean").withColumn("counts", F.col("token").isNull() | (copy == 1))
    state = current_state_view(records, snapshot, SALES_COLLECTION)
    amounts = state.select("last_t", J.as_money(J.member(F.parse_json("doc_json"), "$.sales")).alias("amount"))

    def two(rows: DataFrame, first: list, second: list) -> DataFrame:
        """Two steps from one pass over their rows."""
        return rows.agg(F.array(F.struct(*first), F.struct(*second)).alias("_steps")).select(F.inline("_steps"))

    amount = F.col("amount")
    steps = reported.union(two(readable, _step(2, "readable", amount), _step(3, "distinct", F.when(F.col("counts"), amount))))
    steps = steps.union(two(amounts, _step(4, "changed", F.when(F.col("last_t").isNotNull(), amount)), _step(5, "current", amount)))
    return steps.withColumn("change", (F.col("total") - F.lag("total").over(Window.orderBy("step"))).cast(MONEY))


def sales_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Step by step from the reported sales total to the revenue of the current documents."""
    return reconciliation_view(read_records(spark, root, SALES_TOPIC), read_snapshot(spark, root))
