"""Token ids as files of length-delimited records with an offset index.

A record is its payload's length (8 bytes), the masked CRC-32 of that length (4),
the payload, and the payload's masked CRC-32 (4), all little-endian. The payload is
the text's key (8 bytes; the smallest number stands for null) and its ids, in 2 or 4
bytes each. Beside ``<file>.records`` lies ``<file>.index`` with each record's offset
(8 bytes each), so records can be read in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path
from .hash_tables import file_system
from .tokenizing import encoded, tokenizer_path

_NO_KEY = -(1 << 63)


def masked(crc: int) -> int:
    """A checksum changed so that checksums of data that holds checksums stay strong."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = len(payload).to_bytes(8, "little")
    return b"".join((size, masked(crc32(size)).to_bytes(4, "little"), payload, masked(crc32(payload)).to_bytes(4, "little")))


def unframe(record: memoryview) -> memoryview:
    """The payload of a record; an error if a checksum doesn't fit."""
    size = int.from_bytes(record[:8], "little")
    payload = record[12:12 + size]
    if masked(crc32(record[:8])) != int.from_bytes(record[8:12], "little") or masked(crc32(payload)) != int.from_bytes(record[12 + size:16 + size], "little"):
        raise ValueError("damaged record")
    return payload


def write_records(texts: DataFrame, key: str, folder: str, tokenizer: str, text: str = "text", end: int = 0, id_bytes: int = 2) -> DataFrame:
    """Encodes the texts and writes them in ascending order of the key; returns ``(file, records, ids)`` in that order.

    Null texts count as empty and leave the ``end`` id. Files are named by their
    place in the order; a task that runs twice replaces its file by an equal one.
    """
    def write(batches):
        files, path = file_system(folder)
        files.create_dir(path)
        name, part = f"{TaskContext.get().partitionId():06d}", uuid.uuid4().hex
        offsets, at, total = [], 0, 0
        with files.open_output_stream(f"{path}/.{name}-{part}") as out:
            for batch in batches:
                keys = batch.column(0).fill_null(_NO_KEY).to_numpy()
                for first, found in encoded(batch.column(1), tokenizer, end):
                    records = [frame(int(keys[first + i]).to_bytes(8, "little", signed=True) + ids.astype(f"<u{id_bytes}").tobytes()) for i, ids in enumerate(found)]
                    sizes = np.array([len(r) for r in records])
                    offsets.append(at + np.cumsum(sizes) - sizes)
                    at, total = at + int(sizes.sum()), total + sum(map(len, found))
                    out.write(b"".join(records))
        offsets = np.concatenate(offsets) if offsets else np.zeros(0, dtype=np.int64)
        with files.open_output_stream(f"{path}/.{name}-{part}-index") as out:
            out.write(offsets.astype("<u8").tobytes())
        files.move(f"{path}/.{name}-{part}-index", f"{path}/{name}.index")
        files.move(f"{path}/.{name}-{part}", f"{path}/{name}.records")
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(offsets)], "ids": [total]})

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = texts.select(F.col(key).cast("long").alias("key"), text).repartitionByRange(parts, "key").sortWithinPartitions("key")
    return in_order.mapInArrow(write, "file string, records long, ids long")


def read_file(folder: str, name: str, id_bytes: int = 2, block: int = 1 << 24) -> Iterator[tuple[int | None, np.ndarray]]:
    """The keys and ids of one file, in order."""
    files, path = file_system(folder)
    with files.open_input_file(f"{path}/{name}.index") as index:
        offsets = np.frombuffer(index.read(), dtype="<u8").astype(np.int64)
    with files.open_input_file(f"{path}/{name}.records") as records:
        ends, first = np.append(offsets[1:], records.size()), 0
        while first < len(offsets):
            stop = max(first + 1, int(np.searchsorted(ends, offsets[first] + block, side="right")))
            records.seek(int(offsets[first]))
            data = memoryview(records.read(int(ends[stop - 1] - offsets[first])))
            for at in offsets[first:stop] - offsets[first]:
                yield _parsed(unframe(data[at:]), id_bytes)
            first = stop


def read_record(folder: str, name: str, number: int, id_bytes: int = 2) -> tuple[int | None, np.ndarray]:
    """One record of a file by its number, for reads in shuffled order."""
    files, path = file_system(folder)
    with files.open_input_file(f"{path}/{name}.index") as index:
        index.seek(8 * number)
        at = int.from_bytes(index.read(8), "little")
    with files.open_input_file(f"{path}/{name}.records") as records:
        records.seek(at)
        size = int.from_bytes(records.read(8), "little")
        records.seek(at)
        return _parsed(unframe(memoryview(records.read(size + 16))), id_bytes)


def _parsed(payload: memoryview, id_bytes: int) -> tuple[int | None, np.ndarray]:
    key = int.from_bytes(payload[:8], "little", signed=True)
    return None if key == _NO_KEY else key, np.frombuffer(payload[8:], dtype=f"<u{id_bytes}")


def read_back(written: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every record; ``start`` counts the ids before it in all files."""
    spark = written.sparkSession
    files = sorted(written.collect())  # one row for each file
    before = np.cumsum([0] + [f["ids"] for f in files]).tolist()
    listed = spark.createDataFrame([(f["file"], b) for f, b in zip(files, before)], "file string, before long")

    def read(batches):
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for key, ids in read_file(folder, name, id_bytes):
                    rows.append((key, start, len(ids), crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["key", "start", "n_tokens", "ids_crc32"])

    return listed.repartition(max(len(files), 1)).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def document_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token records and describes what the files then hold."""
    folder = work_dir(spark, "token_records")
    written = write_records(spark.read.parquet(table_path(root, "documents")), "doc_id", folder, tokenizer_path("byte_bpe_50k.json"))
    return read_back(written, folder).withColumnRenamed("key", "doc_id")
