"""Climate analytics over the climate topic: heat grids, daily statistics,
trends, outliers, station latest readings, warm regions, quantiles and zonal
means.

A reading is a parsed event whose ``fullDocument`` is an object. ``lat``,
``lon`` and ``anom`` are numbers, or text that reads wholly as a decimal
number; ``anom`` is missing when NaN or at most -999 (missing-value markers).
Unless a job says otherwise, redelivered copies of one event count once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import timeconv as TC
from ..operators import events as E
from ..operators.graph import connected_components
from ..schemas import CLIMATE_TOPIC
from ..sources import read_records

RECORD_ID = ["topic", "partition", "offset"]


def readings(records: DataFrame, first_copy: bool = True, need_time: bool = False) -> DataFrame:
    """Climate readings with numeric ``lat``, ``lon``, ``anom`` and event fields."""
    ev = E.read_events(records, members=("_id", "clusterTime", "fullDocument"))
    rows = ev.where(F.col("parse_state") == E.PARSED).where(E.has_full_document()).select(
        "topic", "partition", "offset", "timestamp",
        E.token().alias("token"), E.cluster_seconds().alias("t"), E.cluster_ordinal().alias("i"),
        E.doc_id().alias("document_id"),
        J.as_numeric(E.doc_member("lat")).alias("lat"),
        J.as_numeric(E.doc_member("lon")).alias("lon"),
        J.usable_anomaly(J.as_numeric(E.doc_member("anom"))).alias("anom"),
    )
    if need_time:
        rows = rows.where(F.col("t").isNotNull())
    return E.first_copies(rows) if first_copy else rows


def complete(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("anom").isNotNull())


def cell(value: Column, size: int = 10) -> Column:
    """Lower edge of the ``size``-degree cell holding ``value``; null if an int can't hold it."""
    return F.when(F.abs(value) < 2**31 - size, (F.floor(value / size) * size).cast("int"))


def latitude_band(lat: Column) -> Column:
    """30-degree band: floor(lat / 30) * 30 on [-90, 90), and 60 for the pole at 90."""
    return (
        F.when((lat >= -90) & (lat < 90), cell(lat, 30))
        .when(lat == 90, F.lit(60))
    )


def _grid_aggs():
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg("anom").alias("avg_anomaly"),
        F.min("anom").alias("min_anomaly"),
        F.max("anom").alias("max_anomaly"),
    ]


def heat_grid_rows(rows: DataFrame) -> DataFrame:
    """Complete readings inside the coordinate ranges with their 10-degree cell."""
    inside = complete(rows).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return inside.withColumn("cell_lat", cell(F.col("lat"))).withColumn("cell_lon", cell(F.col("lon")))


def heat_grid_view(records: DataFrame) -> DataFrame:
    """Mean, minimum and maximum anomaly per 10-degree cell."""
    return heat_grid_rows(readings(records)).groupBy("cell_lat", "cell_lon").agg(*_grid_aggs())


def anomaly_heat_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum temperature anomaly per 10-degree cell."""
    return heat_grid_view(read_records(spark, root, CLIMATE_TOPIC))


def daily_stats_view(records: DataFrame) -> DataFrame:
    rows = readings(records, need_time=True)
    return rows.groupBy(TC.epoch_day(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("anom").alias("with_anomaly"),
        F.avg("anom").alias("avg_anomaly"),
        F.stddev_samp("anom").alias("stddev_anomaly"),
        F.min("anom").alias("min_anomaly"),
        F.max("anom").alias("max_anomaly"),
        F.count_distinct(F.when(F.col("anom").isNotNull(), F.col("document_id"))).alias("reporting_documents"),
    )


def climate_daily_anomaly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day: readings, readings with a usable anomaly, and the anomaly's mean, spread and extremes."""
    return daily_stats_view(read_records(spark, root, CLIMATE_TOPIC))


def cell_trend_view(records: DataFrame) -> DataFrame:
    """Least-squares slope of anomaly on time (days) per 10-degree cell."""
    rows = complete(readings(records, need_time=True)).select(
        cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon"),
        (F.col("t") / TC.SECONDS_PER_DAY).alias("x"), F.col("anom").alias("y"),
    )
    agg = rows.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("readings"),
        F.regr_slope("y", "x").alias("_slope"),
        F.var_pop("x").alias("_varx"),
        F.avg("y").alias("mean_anomaly"),
    )
    slope = F.when((F.col("readings") >= 2) & (F.col("_varx") > 0), F.col("_slope"))
    return agg.select("cell_lat", "cell_lon", "readings", slope.alias("slope_per_day"), "mean_anomaly")


def climate_cell_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of the anomaly over time in each 10-degree cell (slope per day)."""
    return cell_trend_view(read_records(spark, root, CLIMATE_TOPIC))


def outliers_view(records: DataFrame, min_readings: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their cell's mean.

    Cell statistics are a small aggregate (one row per cell) joined back to the
    readings; the planner broadcasts it when its measured size allows.
    """
    rows = complete(readings(records)).where(F.col("token").isNotNull()).select(
        "token", "document_id", "anom", cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon")
    )
    stats = rows.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("anom").alias("_mean"), F.stddev_pop("anom").alias("_sd")
    ).where((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
    scored = rows.join(stats, ["cell_lat", "cell_lon"]).withColumn("z_score", (F.col("anom") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z_score") > z_limit).select(
        "token", "document_id", "cell_lat", "cell_lon", F.col("anom").alias("anomaly"), "z_score"
    )


def anomaly_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from the mean of their 10-degree cell."""
    return outliers_view(read_records(spark, root, CLIMATE_TOPIC))


def station_latest_view(records: DataFrame) -> DataFrame:
    """Per reporting location, its latest reading by cluster time (then ordinal,
    partition, offset). ``max_by`` is a partial aggregate, so a location with
    very many readings is reduced in every task before the shuffle."""
    rows = readings(records, first_copy=False, need_time=True)
    rows = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).dropDuplicates(RECORD_ID)
    latest = F.max_by(F.struct("document_id", "anom", "t"), F.struct("t", "i", "partition", "offset"))
    agg = rows.groupBy("lat", "lon").agg(latest.alias("_last"), F.count(F.lit(1)).alias("readings"))
    return agg.select(
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.col("_last.document_id").alias("document_id"), F.col("_last.anom").alias("anomaly"),
        TC.epoch_timestamp(F.col("_last.t")).alias("observed_at"), "readings",
    )


def station_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """For every reporting location, its most recent climate reading."""
    return station_latest_view(read_records(spark, root, CLIMATE_TOPIC))


GRID_STEP = 2.5


def _lon_bucket(lon: Column) -> Column:
    return F.floor(F.pmod(lon, F.lit(360.0)) / GRID_STEP).cast("int")


def warm_regions_view(records: DataFrame, threshold: float = 1.0, step: float = GRID_STEP) -> DataFrame:
    """Connected regions of warm cells (mean anomaly above ``threshold``) on the
    ``step``-degree grid; adjacency wraps around the date line.

    Candidate neighbours come from a join on grid buckets (each cell is matched
    against the 3 x 3 buckets around it, so no pair outside that neighbourhood
    is formed) and the exact distance rule filters them.
    """
    cells = complete(readings(records)).groupBy("lat", "lon").agg(F.avg("anom").alias("mean_anomaly"))
    warm = cells.where(F.col("mean_anomaly") > threshold).withColumn("id", F.struct("lat", "lon"))
    n_lon = int(round(360 / step))
    keyed = warm.select(
        "id", "lat", "lon",
        F.floor(F.col("lat") / step).cast("int").alias("bl"), _lon_bucket(F.col("lon")).alias("bo"),
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("dl"), F.lit(b).alias("do")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = keyed.select(
        F.col("id").alias("src"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
        F.explode(offsets).alias("o"), "bl", "bo",
    ).select(
        "src", "lat1", "lon1", (F.col("bl") + F.col("o.dl")).alias("bl"),
        F.pmod(F.col("bo") + F.col("o.do"), F.lit(n_lon)).alias("bo"),
    )
    targets = keyed.select(F.col("id").alias("dst"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "bl", "bo")
    dlon = F.pmod(F.abs(F.col("lon1") - F.col("lon2")), F.lit(360.0))
    near = (F.abs(F.col("lat1") - F.col("lat2")) <= step) & (F.least(dlon, 360.0 - dlon) <= step)
    edges = probes.join(targets, ["bl", "bo"]).where(near & (F.col("src") < F.col("dst"))).select("src", "dst").distinct()
    labels = connected_components(warm.select("id"), edges)
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("region_cells"))
    out = warm.join(labels, "id").join(sized, "component")
    return out.select(
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "mean_anomaly",
        F.col("component.lat").alias("region_lat"), F.col("component.lon").alias("region_lon"), "region_cells",
    )


def anomaly_region_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected regions of warm grid cells, grouped by adjacency on the 2.5-degree grid."""
    return warm_regions_view(read_records(spark, root, CLIMATE_TOPIC))


def quantiles_view(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the anomaly per 30-degree band.

    Every row counts (stored copies and redeliveries included). The summary's
    rank error is at most ``1 / accuracy`` of the band's value count.
    """
    rows = readings(records, first_copy=False).where(F.col("anom").isNotNull())
    banded = rows.withColumn("band", latitude_band(F.col("lat"))).where(F.col("band").isNotNull())
    agg = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("value_count"), F.percentile_approx("anom", [0.5, 0.9], accuracy).alias("q")
    )
    return agg.select("band", "value_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def anomaly_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the anomaly per 30-degree latitude band."""
    return quantiles_view(read_records(spark, root, CLIMATE_TOPIC))


def daily_change_view(records: DataFrame) -> DataFrame:
    """Per location and day, the mean anomaly and its change since the location's
    previous reporting day. The window runs over one row per location and day."""
    rows = complete(readings(records, need_time=True))
    daily = rows.groupBy(
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), TC.epoch_day(F.col("t")).alias("day")
    ).agg(F.avg("anom").alias("mean_anomaly"))
    w = Window.partitionBy("latitude", "longitude").orderBy("day")
    return daily.withColumn("prev_day", F.lag("day").over(w)).withColumn(
        "change", F.col("mean_anomaly") - F.lag("mean_anomaly").over(w)
    )


def cell_daily_anomaly_change(spark: SparkSession, root: str) -> DataFrame:
    """Per 2.5-degree location and day, the mean anomaly and its change since the previous reporting day."""
    return daily_change_view(read_records(spark, root, CLIMATE_TOPIC))


def hottest_cells_view(records: DataFrame, top: int = 5, min_readings: int = 5) -> DataFrame:
    rows = complete(readings(records, need_time=True))
    monthly = rows.groupBy(
        TC.month_start(TC.epoch_day(F.col("t"))).alias("month"),
        cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("anom").alias("mean_anomaly")).where(
        F.col("readings") >= min_readings
    )
    w = Window.partitionBy("month").orderBy(F.col("mean_anomaly").desc(), "cell_lat", "cell_lon")
    ranked = monthly.withColumn("cell_rank", F.row_number().over(w).cast("int")).where(F.col("cell_rank") <= top)
    return ranked.select("month", "cell_rank", "cell_lat", "cell_lon", "readings", "mean_anomaly")


def hottest_cells_monthly(spark: SparkSession, root: str) -> DataFrame:
    """For each month, the five 10-degree cells with the highest mean anomaly."""
    return hottest_cells_view(read_records(spark, root, CLIMATE_TOPIC))


def zonal_monthly_view(records: DataFrame) -> DataFrame:
    rows = readings(records, need_time=True).where(F.col("lat").isNotNull() & F.col("anom").isNotNull())
    banded = rows.withColumn("band", latitude_band(F.col("lat"))).where(F.col("band").isNotNull())
    return banded.groupBy(TC.month_start(TC.epoch_day(F.col("t"))).alias("month"), "band").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("anom").alias("mean_anomaly"),
        F.count_distinct("document_id").alias("documents"),
    )


def zonal_monthly_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean anomaly per 30-degree latitude band."""
    return zonal_monthly_view(read_records(spark, root, CLIMATE_TOPIC))


EARTH_RADIUS_KM = 6371.0
GRID_ROWS, GRID_COLUMNS = 72, 144


def _near_cells(spark: SparkSession, reach_km: float) -> DataFrame:
    """``(row, to_row, shift, weight)``: cells less than ``reach_km`` from a cell of ``row``, ``shift`` columns east.

    Its size depends on the grid and the reach alone.
    """
    centre = lambda row: F.radians((row + 0.5) * GRID_STEP - 90)
    rows = int(reach_km / (EARTH_RADIUS_KM * math.radians(GRID_STEP))) + 1
    pairs = spark.range(GRID_ROWS).select(F.col("id").alias("row"), F.explode(F.sequence(F.greatest(F.col("id") - rows, F.lit(0)), F.least(F.col("id") + rows, F.lit(GRID_ROWS - 1)))).alias("to_row"))
    pairs = pairs.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(GRID_COLUMNS - 1))))
    a, b = centre(F.col("row")), centre(F.col("to_row"))
    chord = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col("shift") * GRID_STEP) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return pairs.withColumn("weight", 1 - distance / reach_km).where("weight > 0")


def filled_map_view(records: DataFrame, reach_km: float = 1200.0) -> DataFrame:
    """Per month and 2.5-degree cell: the mean anomaly of the reporting cells within reach, nearer ones counting more."""
    rows = heat_grid_rows(readings(records, need_time=True))
    reports = rows.groupBy(
        TC.month_start(TC.epoch_day(F.col("t"))).alias("month"),
        F.least(F.floor((F.col("lat") + 90) / GRID_STEP), F.lit(GRID_ROWS - 1)).alias("row"),
        F.pmod(F.floor((F.col("lon") + 180) / GRID_STEP), F.lit(GRID_COLUMNS)).alias("column"),
    ).agg(F.avg("anom").alias("value"))
    near = F.broadcast(_near_cells(records.sparkSession, reach_km))
    filled = reports.join(near, "row").groupBy("month", "to_row", F.pmod(F.col("column") + F.col("shift"), F.lit(GRID_COLUMNS)).alias("to_column")).agg(
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("anomaly"),
        F.count(F.lit(1)).alias("source_cells"),
        F.bool_or((F.col("row") == F.col("to_row")) & (F.col("shift") == 0)).alias("reported"),
    )
    return filled.select(
        "month", ((F.col("to_row") + 0.5) * GRID_STEP - 90).cast("double").alias("latitude"),
        ((F.col("to_column") + 0.5) * GRID_STEP - 180).cast("double").alias("longitude"), "anomaly", "source_cells", "reported",
    )


def filled_anomaly_map(spark: SparkSession, root: str) -> DataFrame:
    """Monthly world map of temperature anomaly, with unreported cells filled from reports within 1200 km."""
    return filled_map_view(read_records(spark, root, CLIMATE_TOPIC))


def temperature_index_view(filled: DataFrame) -> DataFrame:
    """Monthly anomaly of the globe and each hemisphere from a filled map, weighted by cell area,
    with the shares of the area that have a value and that have reports."""
    edge = lambda side: F.sin(F.radians(F.col("latitude") + side * GRID_STEP / 2))
    regions = F.array(F.lit("global"), F.when(F.col("latitude") > 0, "north").otherwise("south"))
    cells = filled.withColumn("area", edge(1) - edge(-1)).withColumn("region", F.explode(regions))
    # the sines of a hemisphere's edges add up to 1 in each column of the grid
    whole = F.when(F.col("region") == "global", 2.0 * GRID_COLUMNS).otherwise(1.0 * GRID_COLUMNS)
    share = lambda area: F.least(area / whole, F.lit(1.0))
    return cells.groupBy("month", "region").agg(
        (F.sum(F.col("anomaly") * F.col("area")) / F.sum("area")).alias("anomaly"), F.sum("area").alias("area"),
        F.coalesce(F.sum(F.when(F.col("reported"), F.col("area"))), F.lit(0.0)).alias("reported"),
    ).select("month", "region", "anomaly", share(F.col("area")).alias("coverage"), share(F.col("reported")).alias("reported_coverage"))


def global_temperature_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature anomaly of the globe and each hemisphere, weighted by area."""
    return temperature_index_view(filled_anomaly_map(spark, root))


def warm_spells_view(records: DataFrame, threshold: float = 1.0, least_days: int = 5) -> DataFrame:
    """Maximal runs of at least ``least_days`` consecutive days whose mean is above ``threshold`` in a 10-degree cell.

    Consecutive warm days share the difference between their date and their rank, which is
    taken over a cell's days and so over few rows.
    """
    place = ["cell_lat", "cell_lon"]
    daily = complete(readings(records, need_time=True)).groupBy(
        cell(F.col("lat")).alias("cell_lat"), cell(F.col("lon")).alias("cell_lon"), TC.epoch_day(F.col("t")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("anom").alias("mean"))
    warm = daily.where((F.col("mean") > threshold + 1e-9) & F.col("day").isNotNull())
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("day"))
    return warm.withColumn("_run", F.date_sub("day", rank)).groupBy(*place, "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("readings").alias("readings"), F.avg("mean").alias("mean_anomaly"), F.max("mean").alias("peak_anomaly"),
    ).where(F.col("days") >= least_days).drop("_run")


def warm_spells(spark: SparkSession, root: str) -> DataFrame:
    """Periods of at least five consecutive warm days per 10-degree cell."""
    return warm_spells_view(read_records(spark, root, CLIMATE_TOPIC))
