"""Tables of sums by 64-bit code, kept as sorted arrays that workers memory-map.

Each task adds up what it finds and sends sorted blocks, one for each range of
codes; :func:`store` merges the blocks of a range and writes its arrays to the
session's shared folder. Workers map those files, so a lookup reads only the
pages it touches and no table travels through the driver. A code that fills a
large share of the input is one entry of each block.
"""

from __future__ import annotations

import contextlib
import functools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from .worker_memory import kept, setting

BLOCKS = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("width", pa.int64()), ("codes", pa.binary()), ("sums", pa.binary())])
BLOCKS_DDL = "part int, n long, width long, codes binary, sums binary"


def pack(values: np.ndarray) -> bytes:
    """The bytes of an array, compressed; equal places of its values stand together, as they are often alike."""
    return pa.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` values of a packed array."""
    width = np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(packed, n * width, codec="zstd"), dtype=np.uint8).reshape(width, n)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def edges(parts: int) -> np.ndarray:
    """The first code of each range but the first."""
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)


def add_up(codes: np.ndarray, values: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct codes in order with the sum of each value."""
    if not len(codes):
        return codes, [np.asarray(v, dtype=np.float64) for v in values]
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[first], [np.add.reduceat(np.asarray(v, dtype=np.float64)[order], first) for v in values]


def blocks(found: Iterable[tuple[np.ndarray, list[np.ndarray]]], parts: int, hold: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Adds up ``(codes, values)`` in pieces of at least ``hold`` codes and yields them as rows of ``BLOCKS``."""
    def flush():
        codes, values = add_up(np.concatenate([c for c, _ in held]), [np.concatenate(v) for v in zip(*(v for _, v in held))])
        cuts = [0, *np.searchsorted(codes, edges(parts)), len(codes)]
        sums = np.array(values, dtype=np.float32)
        rows = [(i, b - a, len(sums), pack(np.diff(codes[a:b], prepend=np.uint64(0))), pack(np.ascontiguousarray(sums[:, a:b]))) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), BLOCKS.types)], schema=BLOCKS)

    held, size = [], 0
    for codes, values in found:
        if len(codes):
            held.append((codes, values))
            size += len(codes)
        if size >= hold:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Writes one array; whoever reads sees a whole file, also when a task runs twice."""
    files, path = file_system(folder)
    files.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(values))
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if values.size else b"")
    files.move(part, f"{path}/{name}.npy")


@functools.lru_cache(maxsize=16)
def _local(folder: str) -> str:
    """The folder itself if this machine mounts it, else a copy for this worker."""
    if "://" not in folder:
        return folder
    copy = tempfile.mkdtemp(prefix="arrays-")
    fs.copy_files(folder, copy)
    return copy


def shuffles_freed(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Queries made and run inside delete their shuffle files when they end, not when the session's memory is next cleaned."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def smallest(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def store(parts_of: DataFrame, folder: str, parts: int,
          finish: Callable[[np.ndarray, np.ndarray], tuple[dict[str, np.ndarray], dict[str, float]]], least: float = 0) -> dict[str, float]:
    """Merges rows of ``BLOCKS`` into the table in ``folder``.

    ``finish`` gets the sorted codes of a range and their sums (one row for each
    value) and returns the arrays to keep and figures to total over all ranges,
    which are returned. Codes whose first sum is under ``least`` are left out.
    """
    def merge(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        sizes, width = group["n"].to_pylist(), group["width"][0].as_py()
        codes = [np.cumsum(unpack(x, n, np.uint64), dtype=np.uint64) for x, n in zip(group["codes"].to_pylist(), sizes)]
        sums = [unpack(x, n * width, np.float32).reshape(width, n) for x, n in zip(group["sums"].to_pylist(), sizes)]
        codes, sums = add_up(np.concatenate(codes), np.concatenate(sums, axis=1))
        sums = np.array(sums)
        if least:
            codes, sums = codes[sums[0] >= least], sums[:, sums[0] >= least]
        kept, figures = finish(codes, sums)
        for name, values in {"codes": codes, **kept}.items():
            save_array(folder, f"{part:05d}-{name}", values)
        return pa.table({"name": pa.array(list(figures), pa.string()), "value": pa.array([float(x) for x in figures.values()], pa.float64())})

    with shuffles_freed(parts_of.sparkSession):
        merged = parts_of.groupBy("part").applyInArrow(merge, "name string, value double")
        return {r["name"]: r["total"] for r in merged.groupBy("name").agg({"value": "sum"}).withColumnRenamed("sum(value)", "total").collect()}


class Table:
    """Looks codes up in a stored table; arrays are mapped when first asked for."""

    def __init__(self, folder: str, parts: int):
        self.folder, self.parts, self.edges = _local(folder), parts, edges(parts)
        self.arrays: dict[tuple[int, str], np.ndarray | None] = {}

    def array(self, part: int, name: str) -> np.ndarray | None:
        if (part, name) not in self.arrays:
            path = f"{self.folder}/{part:05d}-{name}.npy"
            self.arrays[part, name] = np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None
        return self.arrays[part, name]

    def find_sorted(self, codes: np.ndarray, *names: str) -> list[np.ndarray]:
        """The values of sorted codes; 0 for a code that the table lacks."""
        out = [np.zeros(len(codes), dtype=np.float64) for _ in names]
        cuts = [0, *np.searchsorted(codes, self.edges), len(codes)]
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            known = self.array(part, "codes") if b > a else None
            if known is None or not len(known):
                continue
            at = np.minimum(np.searchsorted(known, codes[a:b]), len(known) - 1)
            hit = known[at] == codes[a:b]
            for values, name in zip(out, names):
                values[a:b][hit] = self.array(part, name)[at[hit]]
        return out

    def find(self, codes: np.ndarray, *names: str) -> list[np.ndarray]:
        distinct, back = np.unique(codes, return_inverse=True)
        return [v[back] for v in self.find_sorted(distinct, *names)]


def table(folder: str, parts: int) -> Table:
    """One open table for each worker; those of earlier stages are let go, as mapped pages count as its memory."""
    return kept(Table, folder, parts)
