"""Finds exact copies with keyed streaming state.

Every text arrives as its digest, its key and the file that holds it. A streaming
aggregation keeps, for each digest ever seen, the row that stays and the number of
copies; its state lies on disk (RocksDB) and never expires, so later arrivals are
matched against all earlier ones. Copies of a frequent text are added up before
they are sent. Digests with several rows are then checked byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def remember(spark: SparkSession, arrivals: str, memory: str) -> DataFrame:
    """Adds the arrivals not seen yet to the state in ``memory`` and returns the state.

    ``arrivals`` is a Parquet folder of ``(digest, key, row, file)`` that may grow
    between calls. The state has one row for each digest: ``kept_key``, ``kept_row``
    and ``kept_file`` of the row with the largest key, and ``group_size``.
    """
    own = spark.newSession()  # the state store is chosen for this query alone
    own.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # each partition's store would reserve megabytes
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    stream = own.readStream.schema(own.read.parquet(arrivals).schema).parquet(arrivals)
    seen = stream.groupBy("digest").agg(F.max(F.struct("key", "row", "file")).alias("last"), F.count(F.lit(1)).alias("n"))
    seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", memory).trigger(availableNow=True).start().awaitTermination()
    state = spark.read.format("statestore").load(memory)
    last, n = (F.col("value")[c] for c in state.schema["value"].dataType.names)
    return state.select(F.col("key.digest").alias("digest"), last["key"].alias("kept_key"), last["row"].alias("kept_row"), last["file"].alias("kept_file"), n.alias("group_size"))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_copies(texts: DataFrame, key: str, text: str = "text", normalise: Callable[[Column], Column] = lambda c: c,
                digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """For every row its key, ``keep_id`` (the largest key among equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if their bytes are after ``normalise``; null counts as empty. Of
    rows that share key and text, one is kept. A null key comes before all others.
    """
    spark = texts.sparkSession
    folder = work_dir(spark, "exact_copies")
    content = normalise(F.coalesce(F.col(text), F.lit("")))
    whole = texts.select(F.col(key).alias("key"), content.alias("content")).withColumn("digest", digest(F.col("content")))
    arrivals = whole.select("digest", "key", F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file"), _sha256(F.col("content")).alias("text_sha256"))
    arrivals.write.parquet(f"{folder}/arrivals")
    remember(spark, f"{folder}/arrivals", f"{folder}/memory").write.parquet(f"{folder}/seen")
    arrivals, seen = (spark.read.parquet(f"{folder}/{x}") for x in ("arrivals", "seen"))

    distinct = whole.select("digest", "content").distinct()  # compares whole texts where digests meet
    distinct.groupBy("digest").count().where("count > 1").select("digest").write.parquet(f"{folder}/differ")
    differ = spark.read.parquet(f"{folder}/differ")
    found = arrivals.join(seen, "digest").withColumn("kept", F.col("row") == F.col("kept_row"))
    if not differ.isEmpty():  # one digest for different bytes: the bytes themselves tell these groups apart
        mixed = whole.join(differ, "digest", "left_semi").withColumn("row", F.monotonically_increasing_id()).withColumn("text_sha256", _sha256(F.col("content")))
        mixed.write.parquet(f"{folder}/mixed")
        mixed = spark.read.parquet(f"{folder}/mixed")
        groups = mixed.groupBy("content").agg(F.max(F.struct("key", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
        apart = mixed.join(groups, "content").withColumns({"kept_key": F.col("last.key"), "kept": F.col("row") == F.col("last.row")})
        found = found.join(differ, "digest", "left_anti").unionByName(apart, allowMissingColumns=True)
    return found.select(F.col("key").alias(key), F.col("kept_key").alias("keep_id"), "group_size", "kept", "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays of those with its text."""
    return find_copies(spark.read.parquet(table_path(root, "documents")), "doc_id")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without exact copies, with their own columns."""
    stay = find_copies(docs, "doc_id").where("kept").select(F.col("doc_id").alias("_key"), F.col("text_sha256").alias("_digest"))
    marked = docs.withColumn("_digest", _sha256(F.coalesce("text", F.lit(""))))
    same = marked["doc_id"].eqNullSafe(stay["_key"]) & (marked["_digest"] == stay["_digest"])
    return marked.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)
