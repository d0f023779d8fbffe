"""Sales analytics over the sales topic: summaries, order counts, revenue
series, rankings, spelling variants and heavy hitters.

Order lines are insert events with an integral cluster time and a document,
one per event (redelivered copies count once). Money is summed exactly as
``decimal`` amounts taken to cents; averages are computed from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import text as T
from ..functions import timeconv as TC
from ..operators import events as E
from ..operators.ordering import positions
from ..schemas import SALES_TOPIC
from ..sources import read_records
from .ingest import ingest_sales_table

MONEY = "decimal(38,2)"


def _summary_aggs():
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.sum("amount").cast(MONEY).alias("total_sales"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_sales"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    ]


def summary_rows(records: DataFrame, read: str = "scrub") -> DataFrame:
    """Sales events that have a document id, by default by the scrub read (as the summary endpoint reads them)."""
    ev = E.read_events(records, read=read, members=("_id", "fullDocument"))
    rows = ev.select(
        "topic", "partition", "offset", E.token().alias("token"),
        E.doc_id().alias("document_id"), E.doc_text("product").alias("product"),
        J.as_number(E.doc_member("sales")).alias("sales"), J.as_money(E.doc_member("sales")).alias("amount"),
    )
    return rows.where(F.col("document_id").isNotNull())


def sales_summary_view(records: DataFrame, by=("product",)) -> DataFrame:
    """Per group: events with a document, and total, average, min and max sales."""
    rows = summary_rows(records)
    if by:
        return rows.groupBy(*by).agg(*_summary_aggs())
    return rows.agg(*_summary_aggs())


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: sales events with a document and their total, average, minimum and maximum."""
    return sales_summary_view(read_records(spark, root, SALES_TOPIC))


def sales_grand_total(spark: SparkSession, root: str) -> DataFrame:
    """One row over all sales events with a document (also for empty input)."""
    return sales_summary_view(read_records(spark, root, SALES_TOPIC), by=())


# ---------------------------------------------------------------------------
# Orders and order lines (clean read).

def order_events(records: DataFrame) -> DataFrame:
    """Insert events with an integral cluster time; copies are still in."""
    ev = E.read_events(records, members=("_id", "operationType", "clusterTime"))
    return ev.select(
        "topic", "partition", "offset", "timestamp", E.token().alias("token"), E.operation().alias("op"),
        E.cluster_seconds_strict().alias("t"),
    ).where((F.col("op") == "insert") & F.col("t").isNotNull())


def orders(records: DataFrame) -> DataFrame:
    """Insert events with an integral cluster time, one per event."""
    return E.first_copies(order_events(records).drop("timestamp"))


def total_order_count_view(records: DataFrame) -> DataFrame:
    return orders(records).agg(F.count(F.lit(1)).alias("total_order_count"))


def total_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Total sales orders in the topic, as one row (0 for an empty topic)."""
    return total_order_count_view(read_records(spark, root, SALES_TOPIC))


def daily_counts_filled(daily: DataFrame, day: str = "day", count: str = "order_count") -> DataFrame:
    """Adds zero rows for the days between the first and last day that have none.

    The calendar is generated from the min and max day with ``sequence`` (one
    row per day of the span, independent of data volume) and left-joined.
    """
    bounds = daily.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    calendar = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias(day))
    filled = calendar.join(daily, day, "left")
    return filled.select(day, F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count))


def label_series(df: DataFrame, order_by: str) -> DataFrame:
    """Adds ``position`` 1..n and ``label`` = 'Label <position>' in ``order_by`` order.

    Runs in one task, so apply it to an already aggregated series.
    """
    w = Window.orderBy(order_by)
    pos = F.row_number().over(w).cast("bigint")
    return df.withColumn("position", pos).withColumn("label", F.concat(F.lit("Label "), F.col("position").cast("string")))


def order_count_series_view(records: DataFrame) -> DataFrame:
    daily = orders(records).groupBy(TC.epoch_day(F.col("t")).alias("day")).agg(F.count(F.lit(1)).alias("order_count"))
    series = label_series(daily_counts_filled(daily), "day")
    return series.select("position", "label", "day", "order_count")


def order_count_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of sales orders, empty days as zero, labelled by position."""
    return order_count_series_view(read_records(spark, root, SALES_TOPIC))


def order_lines(records: DataFrame) -> DataFrame:
    """Order lines: first copies of insert events with an integral cluster time and
    a document object; ``product`` as sent and ``amount`` (decimal, cents) if a number."""
    ev = E.read_events(records, members=("_id", "operationType", "clusterTime", "fullDocument"))
    rows = ev.select(
        "topic", "partition", "offset", E.token().alias("token"), E.operation().alias("op"),
        E.cluster_seconds_strict().alias("t"), E.has_full_document().alias("has_doc"),
        E.doc_text("product").alias("product"), J.as_money(E.doc_member("sales")).alias("amount"),
    ).where((F.col("op") == "insert") & F.col("t").isNotNull() & F.col("has_doc"))
    return E.first_copies(rows).withColumn("day", TC.epoch_day(F.col("t")))


def product_sales_daily_view(records: DataFrame) -> DataFrame:
    lines = order_lines(records)
    return lines.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def product_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily order lines and revenue per product."""
    return product_sales_daily_view(read_records(spark, root, SALES_TOPIC))


def refund_lines_view(records: DataFrame) -> DataFrame:
    """Days and products with refunds (order lines of a negative amount), netted against the other lines."""
    refund = F.coalesce(F.col("amount") < 0, F.lit(False))
    daily = order_lines(records).groupBy("day", "product").agg(
        F.count_if(refund).alias("refund_lines"),
        F.sum(F.when(refund, F.col("amount"))).cast(MONEY).alias("refund_amount"),
        F.count_if(~refund).alias("other_lines"),
        F.coalesce(F.sum(F.when(~refund, F.col("amount"))), F.lit(0)).cast(MONEY).alias("other_amount"),
    ).where("refund_lines > 0")
    return daily.withColumn("net_amount", (F.col("other_amount") + F.col("refund_amount")).cast(MONEY))


def refund_lines_daily(spark: SparkSession, root: str) -> DataFrame:
    """Refunds per product and day, netted against the other order lines."""
    return refund_lines_view(read_records(spark, root, SALES_TOPIC))


def product_revenue_rank_view(records: DataFrame) -> DataFrame:
    lines = order_lines(records).where(F.col("product").isNotNull())
    per = lines.groupBy("product").agg(
        F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("order_lines")
    ).where(F.col("revenue").isNotNull())
    # a revenue's rank is the first place that any product with it takes
    places = positions(per.select("revenue"), [], [F.col("revenue").desc()])
    ranks = places.groupBy("revenue").agg(F.min("position").cast("int").alias("revenue_rank"))
    return per.join(ranks, "revenue").select("product", "revenue", "order_lines", "revenue_rank")


def product_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by total revenue, highest first, ties sharing a rank; ranges of revenue are ranked in parallel."""
    return product_revenue_rank_view(read_records(spark, root, SALES_TOPIC))


def sales_running_total_view(records: DataFrame) -> DataFrame:
    lines = order_lines(records).where(F.col("product").isNotNull())
    daily = lines.groupBy("product", "day").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("daily_revenue")
    )
    w = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("daily_revenue").over(w).cast(MONEY))


def sales_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Per product, cumulative revenue through each day with order lines.

    The window runs per product over its daily totals (at most one row per day).
    """
    return sales_running_total_view(read_records(spark, root, SALES_TOPIC))


def sales_moving_average_view(records: DataFrame, days: int = 7) -> DataFrame:
    lines = order_lines(records)
    daily = lines.groupBy("day").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    filled = daily_counts_filled(daily.withColumnRenamed("revenue", "_r"), count="_r")
    filled = filled.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return filled.withColumn("avg_7d", F.sum("revenue").over(w).cast("double") / days)


def sales_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Total daily revenue with its trailing seven-day average, empty days as zero."""
    return sales_moving_average_view(read_records(spark, root, SALES_TOPIC))


def sales_by_hour_view(records: DataFrame) -> DataFrame:
    lines = order_lines(records)
    return lines.groupBy(TC.utc_hour_of_day(F.col("t")).alias("hour")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
    )


def sales_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and revenue by UTC hour of day."""
    return sales_by_hour_view(read_records(spark, root, SALES_TOPIC))


#: Products that the heavy-hitter summary tracks; its counts are off by at most 3.5 lines in this many.
TRACKED = 10_000


def heavy_hitters_view(records: DataFrame, report_share: float = 0.015, tracked: int = TRACKED) -> DataFrame:
    """Products whose order lines reach ``report_share`` of all lines."""
    return heavy_hitters(order_lines(records), "product", report_share, tracked).select("product", F.col("estimate").alias("estimated_lines"))


def heavy_hitters(rows: DataFrame, column: str, report_share: float, tracked: int = TRACKED) -> DataFrame:
    """Values of ``column`` in at least about ``report_share`` of all rows, with the ``estimate`` of their count.

    Each task keeps a summary of the most frequent values that never holds more than
    ``tracked`` counters, and the summaries merge, so memory does not grow with the number
    of distinct values. An estimate is never below the true count and at most 3.5 / ``tracked``
    of all rows above it. Null counts towards the rows but is never reported.
    """
    most = min(tracked, int(1 / report_share) + 2)  # no more values can reach the share, and null may be one
    found = rows.agg(F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("_top"))
    each = found.select("_n", F.explode("_top").alias("_top")).select("_n", F.col("_top.item").alias(column), F.col("_top.count").alias("estimate"))
    return each.where(F.col(column).isNotNull() & (F.col("estimate") >= F.col("_n") * report_share)).drop("_n")


def sales_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling products by order lines, with a stated error bound."""
    return heavy_hitters_view(read_records(spark, root, SALES_TOPIC))


def name_variants_view(records: DataFrame) -> DataFrame:
    """Product names written in several spellings that differ only in case,
    surrounding white space or Unicode normal form."""
    ev = E.read_events(records, members=("_id", "fullDocument"))
    rows = ev.select(
        "topic", "partition", "offset", E.token().alias("token"),
        J.as_string(E.doc_member("product")).alias("product"),
    ).where(F.col("product").isNotNull())
    rows = E.first_copies(rows)
    spellings = rows.groupBy("product").agg(F.count(F.lit(1)).alias("_events"))
    per = spellings.withColumn("norm_name", T.fold_name(F.col("product"))).groupBy("norm_name").agg(
        F.array_sort(F.collect_list("product")).alias("variants"), F.sum("_events").cast("bigint").alias("events")
    )
    return per.where(F.size("variants") >= 2)


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Product names occurring in several spellings, with their line counts."""
    return name_variants_view(read_records(spark, root, SALES_TOPIC))


def forecast_counts(series: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast for the ``horizon`` days after a gapless series ``(day, order_count)``.

    A straight line is fitted to the whole series; each future day gets the line's value
    plus the mean distance from it on that weekday, and at least 0.
    """
    x = F.unix_date("day")
    line = series.agg(
        F.max("day").alias("last"), F.coalesce(F.regr_slope("order_count", x), F.lit(0.0)).alias("slope"),
        F.avg(x).alias("mid"), F.avg("order_count").alias("mean"),
    ).where(F.col("last").isNotNull())
    on_line = F.col("mean") + F.col("slope") * (x - F.col("mid"))
    by_weekday = series.crossJoin(F.broadcast(line)).groupBy(F.dayofweek("day").alias("weekday")).agg(
        F.avg(F.col("order_count") - on_line).alias("distance"), F.count(F.lit(1)).alias("history_days")
    )
    future = line.withColumn("day", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))))
    return future.join(by_weekday, F.dayofweek("day") == F.col("weekday"), "left").select(
        "day", F.greatest(on_line + F.coalesce("distance", F.lit(0.0)), F.lit(0.0)).alias("forecast_count"), "history_days"
    )


def order_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast daily sales order counts for the next 14 days."""
    return forecast_counts(order_count_series(spark, root).select("day", "order_count"))


def discounts_view(lines: DataFrame) -> DataFrame:
    """Per product and month: the usual unit price, and lines sold below it with the revenue given up.

    ``lines`` are rows of the typed sales table. The most frequent unit price is the usual
    one, the highest of several. Lines are added up per price first, so names are folded and
    prices compared on few rows.
    """
    sold = lines.where("operation_type = 'insert' and product is not null and qty >= 1 and sales > 0")
    price = F.round(F.col("sales").cast(MONEY) / F.col("qty").cast("decimal(20,0)"), 2).cast("decimal(18,2)").alias("price")
    added = [F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty").cast("decimal(20,0)")).cast("decimal(38,0)").alias("qty"), F.sum("sales").cast(MONEY).alias("sales")]
    spelled = sold.groupBy(TC.month_start(F.col("day")).alias("month"), F.col("product").alias("name"), price).agg(*added)
    prices = spelled.groupBy("month", T.fold_name(F.col("name")).alias("product"), "price").agg(
        F.sum("lines").alias("lines"), F.sum("qty").cast("decimal(20,0)").alias("qty"), F.sum("sales").cast(MONEY).alias("sales"))
    usual = F.max(F.struct("lines", "price")).over(Window.partitionBy("month", "product"))["price"]
    below = F.col("price") < F.col("list_price")
    return prices.withColumn("list_price", usual).groupBy("month", "product").agg(
        F.first("list_price").alias("list_price"), F.sum("lines").alias("order_lines"),
        F.coalesce(F.sum(F.when(below, F.col("lines"))), F.lit(0)).alias("discounted_lines"), F.sum("sales").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(below, F.col("list_price") * F.col("qty") - F.col("sales"))), F.lit(0)).cast(MONEY).alias("discount_amount"),
    )


def product_discounts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Order lines sold below a product's usual unit price in a month, and the revenue given up."""
    return discounts_view(ingest_sales_table(spark, root))
