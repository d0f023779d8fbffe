"""Packs tokenised texts into sequences of a fixed capacity by best fit.

The plan is made from the histogram of lengths alone: best fit, longest first, over
counts of equal lengths. It has a few rows for each length, however many texts there
are. Texts then take the planned places by their rank among those of their length,
which comes from counts by task, so no group of equal lengths meets in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path
from .tokenizing import encoded, tokenizer_path
from .worker_memory import small_batches

CAPACITY = 2048


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` texts of each length: ``(length, first rank, first sequence, texts in each, offset)``.

    The texts from the first rank on (up to the next row of that length) fill the
    sequences from the first one on, each with so many neighbours from the offset on.
    """
    places, room, gaps, sequences = [], {}, [], 0  # room: gap -> ranges of sequences with it; gaps: sorted

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in room:
                insort(gaps, gap)
            room.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = gap // length
            full, rest = divmod(min(left, n * each), each)
            places.append((length, rank, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, bool(rest))
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return places


def cut_into_pieces(texts: DataFrame, key: str, tokenizer: str, text: str = "text", capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """``(key, piece, start, length, ids_crc32)`` of the ids of each text and its end id; only longer texts have several pieces.

    Null counts as empty, which leaves the end id.
    """
    def cut(batches):
        for batch in batches:
            for first, texts in encoded(batch.column(1), tokenizer, end):
                rows = [(first + i, n, at, len(part := ids[at:at + capacity]), crc32(part.astype("<u4").tobytes()))
                        for i, ids in enumerate(texts) for n, at in enumerate(range(0, len(ids), capacity))]
                row, piece, start, length, crc = (np.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                                                 names=["key", "piece", "start", "length", "ids_crc32"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``; offsets leave no gaps."""
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")
    pieces = pieces.drop("sequence_id", "offset", "_task", "_rank")
    columns = pieces.columns

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(length), dtype=np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task, dtype=np.int32)), pa.array(rank)], names=[*batch.schema.names, "_task", "_rank"])

    schema = spark.createDataFrame([], pieces.schema).schema.add("_task", "integer").add("_rank", "long")
    with small_batches(spark):
        pieces.mapInArrow(number, schema).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    counts = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row for each length up to the capacity
    length, rank, sequence, each, offset = np.array(plan_places(histogram, capacity), dtype=np.int64).reshape(-1, 5).T
    order = np.lexsort((rank, length))
    keys = (length << 48 | rank)[order]

    def place(batches):
        for batch in batches:
            own, at = batch.column("length").to_numpy(), batch.column("_rank").to_numpy() + batch.column("_before").to_numpy()
            row = order[np.searchsorted(keys, own << 48 | at, side="right") - 1]
            turn = at - rank[row]
            found = {"sequence_id": pa.array(sequence[row] + turn // each[row]), "offset": pa.array(offset[row] + turn % each[row] * own)}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *found.values()], names=[*columns, *found])

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = numbered.join(counts.select("length", "_task", before.alias("_before")), ["length", "_task"])
    return ranked.mapInArrow(place, spark.createDataFrame([], pieces.schema).schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places every document in sequences of 2048 tokens."""
    return pack_texts(spark, spark.read.parquet(table_path(root, "documents")), root)


def pack_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places the given documents in sequences of 2048 tokens."""
    return pack(cut_into_pieces(docs, "doc_id", tokenizer_path("word_bpe_49k.json")))
