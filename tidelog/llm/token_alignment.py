"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Offsets where tokens of both end cut the
text into groups; most groups hold one token of each. The aligner compares the two arrays
of end offsets at the current shift between their indexes: while they agree it doubles the
stretch that it compares, so one-to-one stretches are jumped over. Where they differ, it
walks to the next common end, which closes an irregular group and gives the new shift.

Tokens whose bytes overlap are linked. How often each pair of ids is linked in the whole
corpus tells the usual counterpart of an id; the counts are stored as sorted arrays in the
session's shared folder, where the tasks that judge each text's links map them.
"""

from __future__ import annotations

import functools
from hashlib import sha256
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path
from .hash_tables import edges, save_array, table
from .textbytes import mix, text_blocks
from .tokenizing import Encoder, pick, tokenizer_path


class Alignment(NamedTuple):
    """The group of each token, and the linked tokens of both sides by index."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Aligns two rising arrays of end offsets that have the same last value."""
    a, b = ends_a.astype(np.int64), ends_b.astype(np.int64)
    raw_a, raw_b, list_a, list_b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    inner_a, inner_b, link_a, link_b = [], [], [], []
    i, j, n = 0, 0, len(list_a)
    while i < n:
        size = 1
        while size:  # doubles while the stretches agree, then halves down to the first difference
            if raw_a[8 * i:8 * (i + size)] == raw_b[8 * j:8 * (j + size)]:
                i, j = i + size, j + size
                if i >= n:
                    break
                size *= 2
            else:
                size //= 2
                while size:
                    if raw_a[8 * i:8 * (i + size)] == raw_b[8 * j:8 * (j + size)]:
                        i, j = i + size, j + size
                    size //= 2
        if i >= n:
            break
        end_a, end_b = list_a[i], list_b[j]
        link_a.append(i)
        link_b.append(j)
        while end_a != end_b:  # each end inside the group begins a new link
            if end_a < end_b:
                i += 1
                end_a = list_a[i]
                inner_a.append(i)
            else:
                j += 1
                end_b = list_b[j]
                inner_b.append(j)
            link_a.append(i)
            link_b.append(j)
        i, j = i + 1, j + 1
    first_a, first_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
    first_a[inner_a] = False
    first_b[inner_b] = False
    group_a, group_b = np.cumsum(first_a) - 1, np.cumsum(first_b) - 1
    irregular = np.zeros(int(first_a.sum()), dtype=bool)
    irregular[group_a[link_a]] = True
    plain = ~irregular
    return Alignment(group_a, group_b, np.concatenate((np.flatnonzero(first_a)[plain], np.array(link_a, dtype=np.int64))),
                     np.concatenate((np.flatnonzero(first_b)[plain], np.array(link_b, dtype=np.int64))))


def _join_bytes(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, with where each begins and its length."""
    size = np.array([len(x) for x in spelled], dtype=np.int64)
    return np.frombuffer(b"".join(spelled), dtype=np.uint8), np.cumsum(size) - size, size


class _Pieces:
    """A SentencePiece model behind the call that :class:`Encoder` makes, for parts of a text that begin with a space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError(f"{path} has pieces that reach over the beginning of a word")
        self.spelled = [bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]

    def encode_batch(self, runs: list[list[str]], is_pretokenized: bool, add_special_tokens: bool) -> list[SimpleNamespace]:
        space, out = [self.model.piece_to_id("▁")], []
        for run in runs:
            # the model puts a space before what it gets, which stands for the part's first; it leaves nothing as it is
            found = [ids or space for ids in self.model.encode([x[1:] for x in run], num_threads=1)]
            out.append(SimpleNamespace(ids=[i for ids in found for i in ids], word_ids=np.repeat(np.arange(len(run)), [len(ids) for ids in found])))
        return out


class _PieceEncoder(Encoder):
    """Cuts texts only before spaces, as pieces may hold a word and the white space after it."""

    def __init__(self, path: str):
        self.tokenizer = _Pieces(path)
        self.forget()

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space = data == ord(" ")
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & ~space[:-1]
        cut[offsets[:-1]] = True
        return np.flatnonzero(cut)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(0x100 + i): b for i, b in enumerate(others)}}


@functools.lru_cache(maxsize=2)
def _both(byte_level: str, pieces: str):
    """Encoders of both files for this worker, each with its tokens' bytes."""
    a, b, letters = Encoder(byte_level, plain_names=True), _PieceEncoder(pieces), _byte_letters()
    names = [a.tokenizer.id_to_token(i) for i in range(a.tokenizer.get_vocab_size())]
    return (a, _join_bytes([bytes(letters[c] for c in x) for x in names])), (b, _join_bytes(b.tokenizer.spelled))


def _spell_groups(a: np.ndarray, b: np.ndarray, groups: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;`` and so on for all groups as bytes, and where each token of A begins in them."""
    count_a, count_b = (np.bincount(g, minlength=len(a) and groups.group_a[-1] + 1) for g in (groups.group_a, groups.group_b))
    at_a = np.arange(len(a)) + (np.cumsum(count_b) - count_b)[groups.group_a]
    at_b = np.arange(len(b)) + np.cumsum(count_a)[groups.group_b]
    ids, marks = np.zeros(len(a) + len(b), dtype=np.int64), np.full(len(a) + len(b), ord(","), dtype=np.uint8)
    ids[at_a], ids[at_b] = a, b
    ends = np.cumsum(count_a + count_b)
    marks[ends - 1], marks[ends - count_b - 1] = ord(";"), ord("|")
    width = len(str(int(ids.max(initial=0))))
    digits = np.empty((len(ids), width + 1), dtype=np.uint8)
    rest = ids.copy()
    for column in range(width - 1, -1, -1):
        digits[:, column] = rest % 10 + ord("0")
        rest //= 10
    digits[:, width] = marks
    length = 2 + sum((ids >= 10 ** i).astype(np.int64) for i in range(1, width))
    shown = np.arange(width + 1) >= (width + 1 - length)[:, None]
    return digits[shown], (np.cumsum(length) - length)[at_a]


_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def align_texts(texts: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Replaces ``text`` by how its tokens align.

    Each text is encoded with a space before it. Adds ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3`` with the ids of each group), and
    the distinct linked pairs as ``pairs`` (id of B times 2 ** 32 plus id of A, ascending
    64-bit numbers) with ``times`` (32-bit). Texts that are null, empty, or not
    spelled exactly by the tokens of both have no tokens: zeros and empty values. Other
    columns stay, but for columns of these names, which are replaced.
    """
    new = [*_FIGURES, "groups_sha256", "pairs", "times"]
    others = [c for c in texts.columns if c not in (text, *new)]
    schema = texts.select(*others).schema
    for name in new:
        schema = schema.add(name, "long" if name in _FIGURES else "string" if name == "groups_sha256" else "binary")

    def run(batches):
        (encoder_a, bytes_a), (encoder_b, bytes_b) = _both(byte_level, pieces)
        for batch in batches:
            column = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(batch.column(len(others)), "").cast(pa.large_string()), pa.scalar("", pa.large_string()))
            for block in text_blocks(column):
                kept, ids, counts = np.diff(block.offsets) > 1, [], []
                whole, cuts = block.data.tobytes(), block.offsets.tolist()
                for encoder, (flat, start, size) in ((encoder_a, bytes_a), (encoder_b, bytes_b)):
                    found, count = encoder.encode(block)
                    joined = pick(flat, start[found], size[found]).tobytes()
                    length = np.concatenate(([0], np.cumsum(size[found])))[np.concatenate(([0], np.cumsum(count)))].tolist()
                    kept &= [joined[c:d] == whole[e:f] for c, d, e, f in zip(length, length[1:], cuts, cuts[1:])]
                    ids.append(found)
                    counts.append(count)
                ids = [x[np.repeat(kept, n)].astype(np.int64) for x, n in zip(ids, counts)]
                counts = [np.where(kept, n, 0) for n in counts]
                groups = align(np.cumsum(bytes_a[2][ids[0]]), np.cumsum(bytes_b[2][ids[1]]))
                yield pa.RecordBatch.from_arrays([*(c.slice(block.first, block.rows) for c in batch.columns[:len(others)]), *_describe(ids, counts, groups)], names=[*others, *new])

    return texts.select(*others, text).mapInArrow(run, schema)


def _describe(ids: list[np.ndarray], counts: list[np.ndarray], groups: Alignment) -> list[pa.Array]:
    """The new columns of a block of texts."""
    rows = len(counts[0])
    row_of = np.repeat(np.arange(rows), counts[0])
    first = np.ones(len(row_of), dtype=bool)
    first[1:] = groups.group_a[1:] != groups.group_a[:-1]
    n_groups = np.bincount(row_of[first], minlength=rows)
    spelled, begins = _spell_groups(*ids, groups)
    cuts = np.append(begins, len(spelled))[np.concatenate(([0], np.cumsum(counts[0])))].tolist()
    raw = spelled.tobytes()
    digests = [sha256(raw[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:])]
    row = row_of[groups.link_a]
    code = ids[1][groups.link_b] << 32 | ids[0][groups.link_a]
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    start = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])))) if len(row) else row
    times = np.diff(np.append(start, len(row))).astype(np.int32)
    ends = np.searchsorted(row[start], np.arange(1, rows))
    pairs, often = ([x.tobytes() for x in np.split(values, ends)] for values in (code[start], times))
    figures = (*counts, n_groups, np.bincount(row, minlength=rows))
    return [*(pa.array(np.asarray(x, dtype=np.int64)) for x in figures), pa.array(digests, pa.string()), pa.array(pairs, pa.binary()), pa.array(often, pa.binary())]


def _links(pairs: pa.Array, times: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of all rows, how often each is linked there, and its row."""
    code, often = (np.frombuffer(b"".join(x.to_pylist()), dtype=kind) for x, kind in ((pairs, np.int64), (times, np.int32)))
    return code, often.astype(np.int64), np.repeat(np.arange(len(pairs)), pc.binary_length(pairs).to_numpy(zero_copy_only=False) // 8)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``a``, ``b``, ``links`` and ``best``, true where no other A is linked more often with that B."""
    def add_up(batches):
        known, total = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            code, often, _ = _links(batch.column(0), batch.column(1))
            known, back = np.unique(np.concatenate((known, code)), return_inverse=True)
            sums = np.zeros(len(known), dtype=np.int64)
            np.add.at(sums, back, np.concatenate((total, often)))
            total = sums
            if len(known) > 1 << 20:  # bounds a task's memory
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], names=["pair", "links"])
                known, total = known[:0], total[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], names=["pair", "links"])

    summed = aligned.select("pairs", "times").mapInArrow(add_up, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    split = summed.select((F.col("pair") % (1 << 32)).alias("a"), F.shiftright("pair", 32).alias("b"), "links")
    return split.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def judge_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replaces ``pairs`` and ``times`` by ``n_best`` (links that are the usual one for their B) and ``count_sum`` (corpus counts over all links)."""
    spark = aligned.sparkSession
    folder, parts = work_dir(spark, "pair_counts"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def place(batches):
        for batch in batches:
            a, b = (batch.column(i).to_numpy().astype(np.uint64) for i in (0, 1))
            code = mix(b << np.uint64(32) | a)
            part = np.searchsorted(edges(parts), code, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(code.view(np.int64)), batch.column(2), batch.column(3)], names=["part", "code", "links", "best"])

    def save(group: pa.Table) -> pa.Table:
        codes = group["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        for name, values in (("codes", codes), ("links", group["links"].to_numpy()), ("best", group["best"].to_numpy())):
            save_array(folder, f"{group['part'][0].as_py():05d}-{name}", values[order])
        return pa.table({"stored": [len(codes)]})

    counts.select("a", "b", "links", "best").mapInArrow(place, "part int, code long, links long, best boolean").groupBy("part").applyInArrow(save, "stored long").agg(F.sum("stored")).collect()
    others = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]

    def look_up(batches):
        stored = table(folder, parts)
        for batch in batches:
            pair, often, row = _links(batch.column(len(others)), batch.column(len(others) + 1))
            code, back = np.unique(mix(pair.astype(np.uint64)), return_inverse=True)
            links, best = np.zeros(len(code), dtype=np.int64), np.zeros(len(code), dtype=bool)
            cuts = [0, *np.searchsorted(code, stored.edges), len(code)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    at = np.searchsorted(stored.array(part, "codes"), code[a:b])
                    links[a:b], best[a:b] = stored.array(part, "links")[at], stored.array(part, "best")[at]
            n_best, total = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(n_best, row, often * best[back])
            np.add.at(total, row, often * links[back])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], pa.array(n_best), pa.array(total)], names=[*others, "n_best", "count_sum"])

    return aligned.select(*others, "pairs", "times").mapInArrow(look_up, aligned.select(*others).schema.add("n_best", "long").add("count_sum", "long"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in every document."""
    folder = work_dir(spark, "alignments")
    texts = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    align_texts(texts, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    return judge_links(aligned, pair_counts(aligned)).select("doc_id", *_FIGURES, "n_best", "count_sum", "groups_sha256")
