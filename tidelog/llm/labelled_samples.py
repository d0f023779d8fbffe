"""Bounded samples of texts as sparse features, for models that are fitted in one place."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .logistic import Sparse
from .textbytes import Block, text_blocks


def pick_keys(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` distinct keys, chosen by their digest; null is none."""
    keys = rows.select(F.col(key).alias("_key")).where("_key is not null").distinct()
    return keys.orderBy(F.xxhash64(F.col("_key").cast("string")), "_key").limit(most)


def gather(texts: DataFrame, keys: DataFrame, features: Callable[[Block], Sparse], size: int, key: str = "doc_id", text: str = "text") -> tuple[np.ndarray, Sparse]:
    """Labels and features (over ``size`` columns) of the texts that ``keys(_key, label)`` names.

    The keys are few by contract and go to the texts, which stay where they are stored; only
    features leave the tasks. Rows come in the order of their label and key.
    """
    def read(batches):
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                x = features(block)
                cell, back = np.unique(x.row * size + x.column, return_inverse=True)
                value = np.bincount(back, weights=x.value, minlength=len(cell)).astype(np.float32)
                cuts = np.searchsorted(cell, np.arange(1, block.rows) * size)
                parts = [pa.array([p.tobytes() for p in np.split(v, cuts)], pa.binary()) for v in ((cell % size).astype(np.int32), value)]
                yield pa.RecordBatch.from_arrays([*(c.slice(block.first, block.rows) for c in batch.columns[:2]), *parts], names=["label", "name", "columns", "shares"])

    chosen = texts.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(keys), "_key")
    rows = chosen.select("label", F.col("_key").cast("string"), "_text").mapInArrow(read, "label int, name string, columns binary, shares binary").collect()
    rows.sort()
    columns, shares = ([np.frombuffer(r[c], dtype=kind) for r in rows] for c, kind in (("columns", np.int32), ("shares", np.float32)))
    flat = [np.concatenate(v) if v else np.zeros(0, dtype=np.int64) for v in (columns, shares)]
    return np.array([r["label"] for r in rows], dtype=np.int64), Sparse(np.repeat(np.arange(len(rows)), [len(c) for c in columns]), *flat)
