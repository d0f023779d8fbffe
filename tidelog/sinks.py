"""Writing results out without collecting them on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .session import work_dir


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row (column name to value), null fields kept."""
    return df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes the rows as JSON lines. ``single_file`` keeps row order in one file
    (use it for small ordered results such as a top-n or a labelled series)."""
    out = to_json_records(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def append_new(rows: DataFrame, path: str, key: list[str], partition: str) -> None:
    """Adds the rows whose ``key`` the table at ``path`` does not hold yet, one for each key.

    Stored rows are never rewritten, so nothing is lost if a run stops midway, and
    running it again adds only what is missing. Equal keys must have equal ``partition``
    values: of the stored rows, only the keys of partitions in the new rows' range are read.
    """
    spark = rows.sparkSession
    staged = f"{work_dir(spark, 'append')}/rows"
    rows.write.parquet(staged)
    new = spark.read.schema(rows.schema).parquet(staged).dropDuplicates(key)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        low, high = new.agg(F.min(partition), F.max(partition)).first()
        stored = spark.read.schema(rows.schema).parquet(path)
        stored = stored.where(F.col(partition).between(F.lit(low), F.lit(high)) | F.col(partition).isNull())
        new = new.join(stored.select(*key), key, "left_anti")
    new.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)
