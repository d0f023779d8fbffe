"""Encodes and decodes texts with the pieces of a SentencePiece model, relationally.

A text is cut wherever no piece can reach over the cut, mostly before spaces, and every
distinct part is encoded once: its substrings up to the longest piece join the piece
table, the matches are the edges of the part's lattice, and a fold over the edges by their
end finds the path with the best total score (Viterbi). Characters without a piece
become the pieces of their bytes. The parts' ids are stored in the session's shared
folder, where the tasks that encode the texts map them.

Models that merge pairs (BPE) score pieces by rank; their paths are the best by total
score too, and so may differ from the merges of the SentencePiece library. Decoding
gives back the exact text either way.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ..session import work_dir
from ..sources.tables import table_path
from .hash_tables import edges, save_array, table
from .textbytes import Block, span_codes, text_blocks
from .tokenizing import pick, tokenizer_path

_UNKNOWN = -1e6


@functools.lru_cache(maxsize=2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_table(spark: SparkSession, path: str) -> DataFrame:
    """``(piece, id, score)`` of the model's ordinary pieces, with plain spaces."""
    model = _processor(path)
    rows = [(model.id_to_piece(i).replace("▁", " "), i, model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double")


@functools.lru_cache(maxsize=2)
def _joined(path: str) -> np.ndarray:
    """True for each pair of neighbouring bytes that some piece holds."""
    model, pairs = _processor(path), np.zeros(1 << 16, dtype=bool)
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            spelled = np.frombuffer(model.id_to_piece(i).replace("▁", " ").encode(), dtype=np.uint8).astype(np.uint16)
            pairs[spelled[:-1] << 8 | spelled[1:]] = True
    return pairs


def _part_spans(block: Block, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a block's texts: cut between characters that stand together in no piece."""
    data, offsets = block.data, block.offsets
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = ~_joined(path)[data[:-1].astype(np.uint16) << 8 | data[1:]] & ((data[1:] & 0xC0) != 0x80)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(cut)
    return start, np.append(start[1:], len(data))


def candidates(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(word, begin, size, piece)``: the substrings of ``words(word)`` that may be pieces.

    From each character on they are as long as the longest piece with the same first
    three characters, so that most that are no piece are never made.
    """
    reach = pieces.groupBy(F.substring("piece", 1, 3).alias("head")).agg(F.max(F.length("piece")).alias("reach"))
    begins = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("begin")).withColumn("head", F.substring("word", F.col("begin"), 3))
    longest = F.least(F.coalesce("reach", F.lit(2)), F.length("word") - F.col("begin") + 1)
    spans = begins.join(F.broadcast(reach), "head", "left").select("word", "begin", F.explode(F.sequence(F.lit(1), longest)).alias("size"))
    return spans.withColumn("piece", F.substring("word", F.col("begin"), F.col("size")))


def best_paths(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """Adds ``ids`` to ``words(word)``: the pieces of the path with the largest total score.

    ``first_byte`` is the id of the piece for byte 0; those of the other bytes follow.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    # the vocabulary bounds the piece table, so it goes to the words, whose substrings stay together
    matched = candidates(words, pieces).join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1")
    digits = F.hex(F.encode("piece", "UTF-8"))
    spelled = F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda i: F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("int") + first_byte)
    edge = F.struct((F.col("begin") + F.col("size") - 1).alias("end"), "size", F.coalesce("score", F.lit(_UNKNOWN)).alias("score"),
                    F.when(F.col("id").isNotNull(), F.array("id")).otherwise(spelled).alias("ids"))
    lattice = matched.groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    # the best ways to the last few ends, as far back as a piece reaches; edges come by end, so those before are settled
    start = F.struct(F.lit(0).alias("end"), F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids"))).alias("ways"))

    def step(state, e):
        ways, same = state["ways"], state["end"] == e["end"]
        before = F.element_at(ways, -e["size"] - same.cast("int"))
        score = before["score"] + e["score"]
        now = F.array(F.struct(score.alias("score"), F.concat(before["ids"], e["ids"]).alias("ids")))
        recent = F.when(F.size(ways) > longest, F.slice(ways, 2, longest)).otherwise(ways)
        ways = F.when(~same, F.concat(recent, now)).when(score > F.element_at(ways, -1)["score"], F.concat(F.slice(ways, 1, F.size(ways) - 1), now)).otherwise(ways)
        return F.struct(e["end"].alias("end"), ways.alias("ways"))

    return lattice.select("word", F.element_at(F.aggregate("edges", start, step)["ways"], -1)["ids"].alias("ids"))


def encode(texts: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``ids`` (an array) and ``n_tokens``. Null counts as empty, which has no ids."""
    spark = texts.sparkSession
    folder, parts = work_dir(spark, "pieces"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in texts.columns if c not in (text, "ids", "n_tokens")]

    def distinct(batches):
        seen: set[int] = set()
        for block in (x for b in batches for x in text_blocks(b.column(0))):
            if len(block.data):
                start, end = _part_spans(block, model)
                codes, first = np.unique(span_codes(block.data, start, end, fold=False), return_index=True)
                raw, new = block.data.tobytes(), [i for i, c in zip(first, codes.tolist()) if c not in seen]
                seen = (seen if len(seen) < 500_000 else set()) | set(codes.tolist())
                yield pa.RecordBatch.from_pydict({"word": pa.array([raw[start[i]:end[i]].decode("utf-8", "replace") for i in new], pa.string())})

    words = texts.select(text).mapInArrow(distinct, "word string").distinct()
    first_byte = _processor(model).piece_to_id("<0x00>")

    def place(batches):
        for batch in batches:
            codes = np.concatenate([span_codes(b.data, b.offsets[:-1], b.offsets[1:], fold=False) for b in text_blocks(batch.column(0))] or [np.zeros(0, dtype=np.uint64)])
            part = np.searchsorted(edges(parts), codes, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(codes.view(np.int64)), batch.column(1)], names=["part", "code", "ids"])

    def save(group: pa.Table) -> pa.Table:
        codes = group["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        ids = group["ids"].take(pa.array(order)).combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        begins = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))
        for name, values in (("codes", codes[order]), ("begins", begins), ("ids", ids.flatten().to_numpy().astype(np.int32))):
            save_array(folder, f"{group['part'][0].as_py():05d}-{name}", values)
        return pa.table({"stored": [len(codes)]})

    placed = best_paths(words, piece_table(spark, model), first_byte).mapInArrow(place, "part int, code long, ids array<int>")
    placed.groupBy("part").applyInArrow(save, "stored long").agg(F.sum("stored")).collect()

    def look_up(batches):
        stored = table(folder, parts)
        for batch in batches:
            found, counts = [], []
            for block in text_blocks(batch.column(len(others))):
                if not len(block.data):
                    counts.append(np.zeros(block.rows, dtype=np.int64))
                    continue
                start, end = _part_spans(block, model)
                codes, back = np.unique(span_codes(block.data, start, end, fold=False), return_inverse=True)
                cuts, flat, sizes = [0, *np.searchsorted(codes, stored.edges), len(codes)], [], []
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        begins = stored.array(p, "begins")
                        at = np.searchsorted(stored.array(p, "codes"), codes[a:b])
                        sizes.append(begins[at + 1] - begins[at])
                        flat.append(pick(stored.array(p, "ids"), begins[at], sizes[-1]))
                flat, size = np.concatenate(flat), np.concatenate(sizes)
                found.append(pick(flat, (np.cumsum(size) - size)[back], size[back]))
                row = np.searchsorted(block.offsets, start, side="right") - 1
                counts.append(np.bincount(row, weights=size[back], minlength=block.rows).astype(np.int64))
            counts = np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(np.concatenate(found) if found else np.zeros(0, dtype=np.int32), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], ids, pa.array(counts)], names=[*others, "ids", "n_tokens"])

    return texts.select(*others, text).mapInArrow(look_up, texts.select(*others).schema.add("ids", ArrayType(IntegerType())).add("n_tokens", "long"))


def decode(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replaces ``ids`` by the ``text`` they stand for. A null array gives an empty text."""
    others = [c for c in encoded.columns if c not in (ids, text)]

    def read(batches):
        m = _processor(model)
        spelled = [bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else m.id_to_piece(i).replace("▁", " ").encode() for i in range(m.get_piece_size())]
        for batch in batches:
            texts = [b"".join(spelled[i] for i in row or ()).decode("utf-8", "replace") for row in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], pa.array(texts, pa.string())], names=[*others, text])

    return encoded.select(*others, ids).mapInArrow(read, encoded.select(*others).schema.add(text, "string"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document."""
    return encode(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"), tokenizer_path("piece_bpe_32k.model"))
