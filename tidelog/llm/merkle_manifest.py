"""A Merkle manifest of a table: digests that prove each row belongs to a dataset.

Every row is a leaf. The leaves of a tree (say, one source) lie in key order, and every
three consecutive nodes are hashed into one until one is left. Builders take aligned
stretches of 3 ** HEIGHT leaves, so each completes a subtree on its own. A builder
appends nodes to a log in the order in which they are completed, children before
parents. Where a node stands in that log follows from the sizes of the subtrees before
it, so proofs address siblings directly and the log needs no pointers. The roots of the
stretches are the leaves of the next round, until each tree has one.

Nodes are SHA-256 digests in lower-case hexadecimal; a parent hashes its children's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import positions
from ..session import work_dir
from ..sources.tables import table_path

FANOUT = 3
#: Levels above the leaves that one builder completes.
HEIGHT = 5
STRETCH = FANOUT ** HEIGHT

_LOG = "tree string, block long, size int, nodes binary, root string, lone string"
_PATHS = "tree string, place long, path array<string>, alone boolean, subroot string, root string"
_BYTES = 32


def row_digest(*fields: Column) -> Column:
    """SHA-256 of fields in order: ``-`` for null, else the value's length in UTF-8 bytes, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_name(column: Column) -> Column:
    """A name for each value of ``column``, never null, that sorts null first and then bytewise."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def append_log(leaves: list[str]) -> list[str]:
    """All nodes over at most ``STRETCH`` leaves, up to one node of level ``HEIGHT``, as they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(HEIGHT + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < HEIGHT and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, _digest("".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(HEIGHT):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, index: int, size: int) -> int:
    """Where node ``index`` of a level stands in the log over ``size`` leaves.

    Before a complete subtree ends, the log holds every subtree that the leaves so far
    complete. Subtrees that the last leaf cuts short are closed at the end, level by level.
    """
    def completed(leaves: int) -> int:
        return sum(leaves // FANOUT ** i for i in range(HEIGHT + 1))

    last = (index + 1) * FANOUT ** level - 1
    if last < size:
        return completed(last) + level
    whole = next(i for i in range(HEIGHT + 1) if size % FANOUT ** (i + 1))
    return completed(size) + level - whole - 1


def height(size: int) -> int:
    """The first level on which ``size`` leaves have a single node."""
    return next(i for i in range(HEIGHT + 1) if FANOUT ** i >= size)


def _build_block(group: pa.Table) -> pa.Table:
    group = group.sort_by("place")
    tree, block, size = group["tree"][0].as_py(), group["block"][0].as_py(), len(group)
    # the only block of its tree was finished in an earlier round
    log = append_log(group["lone" if size == 1 and block == 0 else "node"].to_pylist())
    return pa.table({"tree": [tree], "block": [block], "size": pa.array([size], pa.int32()), "nodes": [bytes.fromhex("".join(log))],
                     "root": [log[-1]], "lone": [log[log_position(height(size), 0, size)]]})


def build(leaves: DataFrame, folder: str) -> int:
    """Writes the logs over ``leaves(tree, place, node)``, where ``place`` counts from 0 in each tree; returns the rounds.

    The last round has one row for each tree, whose ``lone`` is the tree's root. A tree of
    one leaf is that leaf.
    """
    rounds, level = 0, leaves.select("tree", "place", "node", F.col("node").alias("lone"))
    while True:
        grouped = level.withColumn("block", F.floor(F.col("place") / STRETCH)).groupBy("tree", "block")
        grouped.applyInArrow(_build_block, _LOG).write.parquet(f"{folder}/{rounds}")
        stored = leaves.sparkSession.read.parquet(f"{folder}/{rounds}")
        rounds += 1
        if not stored.agg(F.max("block")).first()[0]:
            return rounds
        level = stored.select("tree", F.col("block").alias("place"), F.col("root").alias("node"), "lone")


def _sibling_steps(nodes: bytes, size: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each level and node, what its run holds before and after it."""
    steps, count = [], size
    for level in range(levels):
        at = [log_position(level, i, size) * _BYTES for i in range(count)]
        texts = [nodes[a:a + _BYTES].hex() for a in at]
        runs = [texts[i:i + FANOUT] for i in range(0, count, FANOUT)]
        steps.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        count = len(runs)
    return steps


def _block_paths(row: dict) -> Iterator[list[str]]:
    """The path of each leaf of a block to the root of all: what stands before and after the node on every level."""
    steps = _sibling_steps(row["nodes"], row["size"], height(row["size"]) if row["alone"] else HEIGHT)
    for i in range(row["size"]):
        yield [side for level, known in enumerate(steps) for side in known[i // FANOUT ** level]] + row["path"]


def _descend(batches):
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string())), ("alone", pa.bool_()), ("subroot", pa.string()), ("root", pa.string())])
    for batch in batches:
        for row in batch.to_pylist():
            alone = row["size"] == 1 and row["block"] == 0
            rows = [{"tree": row["tree"], "place": row["block"] * STRETCH + i, "path": path, "alone": alone, "subroot": row["subroot"], "root": row["root"]}
                    for i, path in enumerate(_block_paths(row))]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _with_paths(log: DataFrame, above: DataFrame) -> DataFrame:
    return log.drop("root", "lone").join(above.withColumnRenamed("place", "block"), ["tree", "block"])


def _fold(leaves: pa.Table, log: pa.Table) -> pa.Table:
    leaves, row = leaves.sort_by("place"), log.to_pylist()[0]
    proofs, folded = [], []
    for node, path in zip(leaves["claimed"].to_pylist(), _block_paths(row)):
        proofs.append(_digest("".join(path)))
        for before, after in zip(path[::2], path[1::2]):
            node = _digest(before + node + after)
        folded.append(node)
    same = lambda value: pa.array([value] * len(leaves), pa.string())
    return pa.table({"key": leaves["key"], "leaf": leaves["node"], "subroot": same(row["subroot"]), "root": same(row["root"]),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def prove_rows(rows: DataFrame) -> DataFrame:
    """Builds the manifest of ``rows(tree, key, node, claimed)`` and checks every claimed digest against it.

    ``node`` is the digest that the manifest was made from and ``claimed`` the one that the
    row has now. Trees are ordered by name and their roots form one more tree. Returns
    ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings on the way up,
    from left to right on each level), ``folded_root`` (from ``claimed`` and those siblings)
    and ``verified``. Rows with equal keys follow each other by digest, null keys come first,
    and an empty table gives no rows.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "manifest")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    placed = positions(rows, ["tree"], [F.col("key").asc_nulls_first(), F.col("node")], out="place")
    placed = placed.withColumn("place", F.col("place") - 1)
    rounds = build(placed, f"{folder}/trees")
    logs = [spark.read.parquet(f"{folder}/trees/{i}") for i in range(rounds)]

    subroots = logs[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("lone").alias("node"))
    subroots = positions(subroots, ["tree"], [F.col("name")], out="place").withColumn("place", F.col("place") - 1)
    tops = build(subroots, f"{folder}/top")
    top = [spark.read.parquet(f"{folder}/top/{i}") for i in range(tops)]
    none = F.array().cast("array<string>")
    above = top[-1].select("tree", F.lit(0).cast("long").alias("place"), none.alias("path"), F.lit(True).alias("alone"), F.lit("").alias("subroot"), F.col("lone").alias("root"))
    for log in reversed(top):
        above = _with_paths(log, above).mapInArrow(_descend, _PATHS)
    above = subroots.join(above.drop("tree", "subroot", "alone"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.lit(True).alias("alone"), F.col("node").alias("subroot"), "root")
    for log in reversed(logs[1:]):
        above = _with_paths(log, above).mapInArrow(_descend, _PATHS)

    key_type = rows.schema["key"].dataType.simpleString()
    leaves = placed.withColumn("block", F.floor(F.col("place") / STRETCH)).groupBy("tree", "block")
    proved = leaves.cogroup(_with_paths(logs[0], above).groupBy("tree", "block")).applyInArrow(
        _fold, f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document, with one tree for each source.

    Half of the documents (by checksum of their id) are checked as a copy that lost its
    line breaks, which the proofs of texts with line breaks must reveal.
    """
    documents = spark.read.parquet(table_path(root, "documents"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(changed, F.translate("text", "\n", "")).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select(tree_name(F.col("source")).alias("tree"), F.col("doc_id").alias("key"),
                            row_digest(*fields, F.col("text")).alias("node"), row_digest(*fields, text).alias("claimed"))
    return prove_rows(rows).withColumnRenamed("key", "doc_id")
