"""Groups near copies: texts whose sets of word shingles overlap enough.

1. Texts with the same set of shingles become one node; its MinHash signature is
   cut into bands, and nodes that share a band are candidates.
2. Candidates are compared by signature, one batch of hashes after another; a pair
   is dropped as soon as the posterior chance that its similarity reaches the
   threshold falls below the chosen miss probability.
3. Survivors are verified on their whole sets, so every link is exact.
4. Linked nodes are united. First each node is compared with one node of every band
   it shares, which unites most copies of a large group. Bands whose nodes are then
   still apart are compared in blocks; a pair that is already united, or that an
   earlier band covers, is passed over, and only links that unite something leave
   the task. So no step lists all pairs of a group.

The sets and signatures of candidates are kept as arrays in the session's shared
folder, where the comparing tasks map them; only names of nodes are shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import work_dir
from ..sources.tables import table_path
from .hash_tables import BLOCKS_DDL, blocks, save_array, store, table
from .textbytes import Block, chain, mix, text_blocks, words
from .worker_memory import let_go, small_batches

BANDS, BAND_HASHES = 24, 5
HASHES = BANDS * BAND_HASHES
BATCH = 20
#: The chance to drop a pair that reaches the threshold, at each look at its signatures.
MISS = 1e-6
#: Nodes of a band that are compared in one task, and pairs that are read at once.
BLOCK, PIECE = 1000, 1000

_factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_shifts = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes of the ``size``-word shingles of each text, and where each text's begin.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    found = words(block)
    counts = np.bincount(found.row, minlength=block.rows)
    ends = np.cumsum(counts)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(windows)))
    at = np.arange(begins[-1]) + np.repeat(ends - counts - begins[:-1], windows)
    codes = found.code[at]
    length = np.repeat(np.minimum(counts, size), windows)
    for i in range(1, size):
        more = length > i
        codes[more] = chain(codes[more], found.code[at[more] + i])
    for a, b in zip(begins, begins[1:]):
        codes[a:b].sort()
    first = np.ones(len(codes), dtype=bool)
    first[1:] = codes[1:] != codes[:-1]
    first[begins[:-1][windows > 0]] = True
    return codes[first], np.concatenate(([0], np.cumsum(first)))[begins]


def _per_text(values: np.ndarray, begins: np.ndarray, add: np.ufunc) -> np.ndarray:
    """``add`` over each text's values; 0 for a text without any."""
    out = np.zeros(len(begins) - 1, dtype=values.dtype)
    full = begins[1:] > begins[:-1]
    if full.any():
        out[full] = add.reduceat(values, begins[:-1][full])
    return out


def _names(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """16 bytes that name each set, whatever the order of its members."""
    return np.stack([_per_text(mix(codes ^ np.uint64(x)), begins, np.add) for x in (0x9216D5D98979FB1B, 0xD1310BA698DFB5AC)], axis=1)


def _signatures(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    out = np.empty((len(begins) - 1, HASHES), dtype=np.uint32)
    for i in range(HASHES):
        out[:, i] = _per_text(((codes * _factors[i] + _shifts[i]) >> np.uint64(32)).astype(np.uint32), begins, np.minimum)
    return out


def _rows(values: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    width = values.shape[1] * values.itemsize
    flat = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(width), len(values), [None, flat]).cast(pa.binary())


def fewest_matches(similarity: Fraction, miss: float) -> list[int]:
    """After each batch of hashes, the matches a pair needs to stay.

    With every similarity equally likely beforehand, the chance that a pair with
    ``m`` matches in ``n`` hashes reaches ``s`` is that of at most ``m`` successes in
    ``n + 1`` draws with probability ``s``.
    """
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * float(similarity) ** m * float(1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


class _Shelf:
    """The stored signatures and sets of the candidates, by name."""

    def __init__(self, folder: str, parts: int):
        self.stored = table(folder, parts)

    def get(self, names: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        signatures, sets = np.empty((len(names), HASHES), dtype=np.uint32), [np.zeros(0, dtype=np.uint64)] * len(names)
        codes = np.frombuffer(b"".join(names), dtype=np.uint64)[::2]
        part = np.searchsorted(self.stored.edges, codes, side="right")
        for p in np.unique(part):
            known, begins, members, signed = (self.stored.array(int(p), x) for x in ("codes", "begins", "members", "signatures"))
            own = np.flatnonzero(part == p)
            at = np.searchsorted(known, codes[own])
            signatures[own] = signed[at]
            for i, k in zip(own, at):
                sets[i] = members[begins[k]:begins[k + 1]]
        return signatures, sets


def _shelve(texts: DataFrame, nodes: DataFrame, size: int, folder: str, parts: int) -> str:
    """Stores the sets and signatures of the nodes; texts of other nodes never leave their task."""
    def mark(batches):
        codes = (np.frombuffer(b"".join(b.column(0).to_pylist()), dtype=np.uint64)[::2] for b in batches)
        yield from blocks(((c, [np.ones(len(c))]) for c in codes), parts)

    store(nodes.mapInArrow(mark, BLOCKS_DDL), f"{folder}/wanted", parts, lambda codes, sums: ({"wanted": np.ones(len(codes), dtype=np.uint8)}, {}))

    def read(batches):
        wanted = table(f"{folder}/wanted", parts)
        for block in (x for b in batches for x in text_blocks(b.column(0))):
            codes, begins = shingle_sets(block, size)
            names = _names(codes, begins)
            _, one = np.unique(names[:, 0], return_index=True)
            one = one[(wanted.find(names[one, 0], "wanted")[0] > 0) & (begins[one + 1] > begins[one])]
            part = np.searchsorted(wanted.edges, names[one, 0], side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(names[one, 0].view(np.int64)), pa.array([codes[begins[i]:begins[i + 1]].tobytes() for i in one], pa.binary())], names=["part", "code", "members"])

    def save(group: pa.Table) -> pa.Table:
        codes, first = np.unique(group["code"].to_numpy().view(np.uint64), return_index=True)
        sets = [np.frombuffer(x, dtype=np.uint64) for x in group["members"].take(pa.array(first)).to_pylist()]
        begins, members = np.concatenate(([0], np.cumsum([len(x) for x in sets]))), np.concatenate(sets)
        for name, values in (("codes", codes), ("begins", begins), ("members", members), ("signatures", _signatures(members, begins))):
            save_array(f"{folder}/shelf", f"{group['part'][0].as_py():05d}-{name}", values)
        return pa.table({"stored": [len(codes)]})

    texts.mapInArrow(read, "part int, code long, members binary").groupBy("part").applyInArrow(save, "stored long").agg(F.sum("stored")).collect()
    return f"{folder}/shelf"


def _reaching(signature: np.ndarray, others: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which of the other signatures leave the threshold possible."""
    left, matches = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
    for i, least in enumerate(needed):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + np.count_nonzero(others[left, part] == signature[part], axis=1)
        left, matches = left[matches >= least], matches[matches >= least]
    return left


def _similar(members: np.ndarray, others: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Which of the other sets are similar enough, by their whole members."""
    if not others:
        return np.zeros(0, dtype=bool)
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    hit = members[np.minimum(np.searchsorted(members, every), len(members) - 1)] == every
    common = np.add.reduceat(hit.astype(np.int64), np.concatenate(([0], np.cumsum(sizes)[:-1])))
    return common * similarity.denominator >= similarity.numerator * (len(members) + sizes - common)


def group_near_copies(texts: DataFrame, key: str, text: str = "text", size: int = 5, similarity: Fraction = Fraction(4, 5), miss: float = MISS) -> DataFrame:
    """For every row its key, ``n_shingles``, ``component_id`` (the smallest key of its group) and ``kept``.

    Texts are linked if the common shingles are at least ``similarity`` of all they
    have; groups are what links connect. Texts without words, null among them, are
    groups of their own. Rows with a null key take part, but give no group its name
    unless it has no other, and are kept only then.
    """
    spark = texts.sparkSession
    folder, parts = work_dir(spark, "near_copies"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def written(df: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sign(batches):
        let_go()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                codes, begins = shingle_sets(block, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), _rows(_names(codes, begins)), pa.array(np.diff(begins)), _rows(_signatures(codes, begins))],
                                                 names=["key", "node", "n_shingles", "value"])

    kind = texts.schema[key].dataType.simpleString()
    signed = written(texts.select(F.col(key).alias("key"), text).mapInArrow(sign, f"key {kind}, node binary, n_shingles long, value binary"), "signed")
    filled = signed.where("n_shingles > 0")
    signatures = filled.groupBy("node").agg(F.first("value").alias("value"))
    width = 4 * BAND_HASHES
    bands = signatures.select("node", "value", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("slot"))
    bands = bands.select("slot", F.xxhash64("slot", F.substring("value", F.col("slot") * width + 1, F.lit(width))).alias("band"), "node")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lead")).where("n > 1")
    members = written(bands.join(shared, "band"), "members")
    with small_batches(spark):
        shelf = _shelve(texts.select(text), members.select("node").distinct(), size, folder, parts)
    needed = fewest_matches(similarity, miss)

    def with_lead(batches):
        stored = _Shelf(shelf, parts)
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                piece = batch.slice(start, PIECE)
                (x, x_sets), (y, y_sets) = (stored.get(piece.column(i).to_pylist()) for i in (0, 1))
                good = [bool(len(_reaching(x[i], y[i:i + 1], needed)) and _similar(x_sets[i], y_sets[i:i + 1], similarity)[0]) for i in range(len(x))]
                yield piece.filter(pa.array(good, pa.bool_()))

    def within(group: pa.Table) -> pa.Table:
        names, slot = group["node"].to_pylist(), group["slot"][0].as_py()
        signatures, sets = _Shelf(shelf, parts).get(names)
        _, label = np.unique(np.array([x.hex() for x in group["component"].to_pylist()]), return_inverse=True)
        block, (one, other) = group["block"].to_numpy(), (group[x][0].as_py() for x in ("one", "other"))
        banded = signatures.reshape(len(names), BANDS, BAND_HASHES)
        links = []
        for i in np.flatnonzero(block == one):
            apart = np.flatnonzero((block == other) & (label != label[i]) & ((block != one) | (np.arange(len(names)) > i)))
            apart = apart[_reaching(signatures[i], signatures[apart], needed)]
            apart = apart[~(banded[apart, :slot] == banded[i, :slot]).all(axis=2).any(axis=1)]
            for j in apart[_similar(sets[i], [sets[j] for j in apart], similarity)]:
                if label[j] != label[i]:
                    links.append((names[i], names[j]))
                    label[label == label[j]] = label[i]
        return pa.table({x: pa.array([link[k] for link in links], pa.binary()) for k, x in enumerate("ab")})

    def united(links: DataFrame, name: str) -> DataFrame:
        edges = written(links, f"{name}-links").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        vertices = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
        return written(connected_components(vertices, edges), name).withColumnRenamed("id", "node")

    stars = members.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).repartition(parts, "a", "b").distinct()  # names are small but comparing takes time: as many tasks as asked for
    links = stars.mapInArrow(with_lead, "a binary, b binary")
    groups = united(links, "first")
    named = members.where("n > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = named.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("band")
    count = F.ceil(F.col("n") / BLOCK)
    blocked = named.join(apart, "band").withColumn("block", F.pmod(F.xxhash64("node"), count))
    met = blocked.withColumn("met", F.explode(F.sequence(F.lit(0), count - 1))).withColumns({"one": F.least("block", "met"), "other": F.greatest("block", "met")})
    met = met.select("band", "slot", "node", "component", "block", "one", "other").repartition(parts, "band", "one", "other")
    more = met.groupBy("band", "one", "other").applyInArrow(within, "a binary, b binary")
    known = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = united(more.union(known), "second")

    nodes = filled.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("key").alias("component_id"))
    grouped = nodes.join(first, "component").select("key", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return grouped.union(alone).select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document, by shingles of four words."""
    return group_near_copies(spark.read.parquet(table_path(root, "documents")), "doc_id", size=4)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, with its own columns."""
    stay = group_near_copies(docs, "doc_id").where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_key"]), "left_semi")
