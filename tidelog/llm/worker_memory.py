"""Bounds what Python workers and the batches sent to them hold in memory.

Spark uses its Python workers again, stage after stage. What a task keeps for the next
one of its stage, such as a tokenizer, would stay with later stages that don't need it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from typing import TypeVar

from pyspark import TaskContext
from pyspark.sql import SparkSession

Kept = TypeVar("Kept")

#: Bytes of a batch of rows on its way to a worker. Texts vary in length, so a number of rows bounds nothing.
BATCH_BYTES = 4 << 20

_kept: dict[tuple, object] = {}


def _stage() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None


def let_go() -> None:
    """Drops what earlier stages kept in this worker."""
    stage = _stage()
    for old in [k for k in _kept if k[0] != stage]:
        del _kept[old]


def kept(make: Callable[..., Kept], *args) -> Kept:
    """``make(*args)``, made once for each worker and stage."""
    key = (_stage(), make, *args)
    if key not in _kept:
        let_go()
        _kept[key] = make(*args)
    return _kept[key]


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries made and run inside have the setting; it is as before afterwards."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Queries made and run inside send rows to Python in batches of about ``BATCH_BYTES``.

    An executor holds each batch several times: as it is sent, in the worker and as it comes back.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
