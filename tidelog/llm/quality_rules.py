"""Keeps prose and rejects junk by counted rules and by perplexity.

The rules reject texts that are very short or repeat themselves. The rest is
judged by a Kneser-Ney model of the characters of each language
(:mod:`kneser_ney`): a text whose perplexity lies far below its language's usual
range is boilerplate, one far above is noise. The model learns from texts that
look like plain prose. Each half of a language's texts, dealt by their content, has
a model of its own that judges the other half, so that no text makes itself likely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from ..sources.tables import table_path
from .hash_tables import BLOCKS_DDL, blocks, store, table
from .kneser_ney import Sequences, train
from .textbytes import Block, byte_set, chain, mix, span_codes, text_blocks, words
from .worker_memory import let_go, small_batches

SYMBOLS = byte_set(b"[#*$%&|<>]")
ORDER = 5
#: Half the width of the range that is kept, in robust standard deviations of a language's texts.
WIDTH = 12.0
#: The least half width, in log10 of the perplexity, for languages whose texts hardly differ.
LEAST_WIDTH = 0.04
#: Counts that a task holds before it adds them up, and sends them if over half are left.
HELD = 1 << 20

_NEWLINE = byte_set(b"\n")
_CAPITALS = byte_set(bytes(range(ord("A"), ord("Z") + 1)))
_CONTINUES = byte_set(bytes(range(0x80, 0xC0)))

_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ADDED = (*_STATS, "log_perplexity", "base_failed", "perplexity_low", "perplexity_high", "kept")


def _within(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many flags are set from each start to its end."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[end] - total[start]


def _rule_counts(block: Block) -> list[np.ndarray]:
    """The figures of ``_STATS`` for each text."""
    data, offsets, rows = block.data, block.offsets, block.rows
    count = lambda row: np.bincount(row, minlength=rows)
    found = words(block, fold=False)
    chars = np.bincount(found.row, weights=_within(~_CONTINUES[data], found.start, found.end), minlength=rows)

    line = words(block, _NEWLINE, fold=False)
    starts = np.searchsorted(line.start, found.start, side="right") - 1
    line_row, line_code = (x[np.unique(starts)] for x in (line.row, line.code))
    _, first = np.unique(chain(line_code, line_row.astype(np.uint64)), return_index=True)
    repeated_lines = count(line_row) - count(line_row[first])

    repeats = np.zeros(len(found.row), dtype=bool)
    if len(found.row) > 2:
        inside = np.flatnonzero(found.row[2:] == found.row[:-2])
        window = chain(chain(found.code[inside], found.code[inside + 1]), found.code[inside + 2])
        _, back, times = np.unique(chain(window, found.row[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
        twice = inside[times[back] > 1]
        for i in range(3):
            repeats[twice + i] = True
    symbols = _within(SYMBOLS[data], offsets[:-1], offsets[1:])
    return [count(found.row), chars.astype(np.int64), symbols, repeated_lines, count(found.row[repeats])]


def _windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes inside a text as a number, and the text it lies in."""
    data, offsets = block.data, block.offsets
    if len(data) < ORDER:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    packed = np.zeros(len(data) - ORDER + 1, dtype=np.uint64)
    for i in range(ORDER):
        packed <<= np.uint64(8)
        packed |= data[i:len(packed) + i]
    row = np.repeat(np.arange(block.rows), np.diff(offsets))
    inside = row[ORDER - 1:] == row[:len(packed)]
    return packed[inside], row[:len(packed)][inside]


def _is_prose(block: Block) -> np.ndarray:
    """Texts with few symbols and few capitals."""
    each = lambda flags: _within(flags[block.data], block.offsets[:-1], block.offsets[1:])
    size = np.diff(block.offsets)
    return (each(SYMBOLS) * 200 <= size) & (each(_CAPITALS) * 10 <= size)


def _count_windows(texts: DataFrame, text: str) -> DataFrame:
    """``(tongue, packed, prose_0, prose_1)``: each run of bytes in a language, and how often the prose of either half has it."""
    def added(parts):
        packed, back = np.unique(np.concatenate([p for p, _, _ in parts]), return_inverse=True)
        return packed, *(np.bincount(back, weights=np.concatenate(x), minlength=len(packed)) for x in list(zip(*parts))[1:])

    def sent(held):
        for tongue, parts in held.items():
            packed, *prose = added(parts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(packed), tongue)), pa.array(packed.view(np.int64)), *(pa.array(x.astype(np.int64)) for x in prose)],
                                             names=["tongue", "packed", "prose_0", "prose_1"])

    def count(batches):
        let_go()
        held, size = {}, 0
        for batch in batches:
            tongues, halves = (batch.column(i).to_numpy() for i in (0, 1))
            for block in text_blocks(batch.column(2)):
                packed, row = _windows(block)
                own_rows = slice(block.first, block.first + block.rows)
                spoken, learner = tongues[own_rows][row], np.where(_is_prose(block), halves[own_rows], -1)[row]
                for tongue in np.unique(spoken):
                    own = spoken == tongue
                    for half in (-1, 0, 1):  # -1: not prose, so no model learns from it
                        p, n = np.unique(packed[own & (learner == half)], return_counts=True)
                        held.setdefault(int(tongue), []).append((p, n * (half == 0), n * (half == 1)))
                        size += len(p)
                if size > HELD:
                    held = {tongue: [added(parts)] for tongue, parts in held.items()}
                    size = sum(len(parts[0][0]) for parts in held.values())
                    if size > HELD // 2:
                        yield from sent(held)
                        held, size = {}, 0
        yield from sent(held)

    counted = texts.select("_tongue", "_half", text).mapInArrow(count, "tongue long, packed long, prose_0 long, prose_1 long")
    return counted.groupBy("tongue", "packed").agg(F.sum("prose_0").alias("prose_0"), F.sum("prose_1").alias("prose_1"))


def _spelled(batch: pa.RecordBatch, half: int) -> Sequences:
    """Each counted run of bytes as one sequence whose last byte is scored, in the language as one half has it."""
    tongue, packed = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
    shifts = np.arange(8 * (ORDER - 1), -1, -8, dtype=np.uint64)
    codes = mix((packed[:, None] >> shifts & np.uint64(0xFF)) + np.uint64(1)) ^ mix(tongue + np.uint64(half))[:, None]
    return Sequences(codes.ravel(), np.arange(ORDER - 1, codes.size, ORDER), batch.column(2 + half).to_numpy().astype(np.float64))


def _likely(texts: DataFrame, text: str, folder: str, parts: int) -> str:
    """Trains the character models and stores log10 of the probability of each run's last byte by either; returns the table's folder."""
    counted = f"{folder}/windows"
    with small_batches(texts.sparkSession):
        _count_windows(texts, text).write.parquet(counted)
    runs = texts.sparkSession.read.parquet(counted)

    def read(batch):
        for half in (0, 1):
            yield _spelled(batch.filter(pc.greater(batch.column(2 + half), 0)), half)

    model = train(runs.where("prose_0 > 0 or prose_1 > 0"), read, ORDER, f"{folder}/model", parts)

    def score(batches):
        yield from blocks(((chain(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().view(np.uint64)), [model.score(_spelled(b, half))[0] for half in (0, 1)]) for b in batches), parts)

    store(runs.mapInArrow(score, BLOCKS_DDL), f"{folder}/likely", parts, lambda codes, sums: ({f"log_p_{half}": sums[half].astype(np.float32) for half in (0, 1)}, {}))
    return f"{folder}/likely"


def judge_quality(texts: DataFrame, text: str = "text", language: str = "lang", keep_text: bool = True) -> DataFrame:
    """Adds the rules' counts, the perplexity and the verdict ``kept`` to every row.

    ``base_failed`` marks texts of under 50 words and texts of which more than half
    the words lie in three-word runs that occur again. ``kept`` is false for these
    and for texts outside ``perplexity_low`` to ``perplexity_high``, the range in log10
    of those texts of their language that the same model judges. Null texts count as empty, so they fail; null is a language of
    its own. A column named like an added one is replaced. Without ``keep_text`` the
    result lacks the text, which then need not be written again.
    """
    spark = texts.sparkSession
    folder, parts = work_dir(spark, "quality"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in texts.columns if c not in _ADDED]
    tongue = F.xxhash64(F.col(language).cast("string"))
    spoken = texts.select(*others).withColumns({"_tongue": tongue, "_half": F.xxhash64(text).bitwiseAND(1)})
    likely = _likely(spoken, text, folder, parts)
    at = others.index(text)

    def measure(batches):
        known = table(likely, parts)
        for batch in batches:
            tongues, halves, found = batch.column(len(others)).to_numpy().view(np.uint64), batch.column(len(others) + 1).to_numpy(), []
            for block in text_blocks(batch.column(at)):
                packed, row = _windows(block)
                own_rows = slice(block.first, block.first + block.rows)
                by_first, by_second = known.find(chain(tongues[own_rows][row], packed), "log_p_0", "log_p_1")
                log_p = np.where(halves[own_rows][row] == 0, by_second, by_first)
                total = np.bincount(row, weights=log_p, minlength=block.rows)
                found.append([*_rule_counts(block), -total / np.maximum(np.bincount(row, minlength=block.rows), 1)])
            figures = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0)] * (len(_STATS) + 1)
            columns = [pa.array(x, pa.int64()) for x in figures[:-1]] + [pa.array(figures[-1], pa.float64())]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(others)] + columns + [batch.column(len(others) + 1)], names=others + list(_ADDED[:len(columns)]) + ["_half"])

    fields = list(texts.select(*others).schema) + [T.StructField(c, T.LongType()) for c in _STATS] + [T.StructField("log_perplexity", T.DoubleType()), T.StructField("_half", T.LongType())]
    carried = [c for c in others if keep_text or c != text]
    with small_batches(spark):
        spoken.mapInArrow(measure, T.StructType(fields)).select(*carried, *_STATS, "log_perplexity", "_half").write.parquet(f"{folder}/measured")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = spark.read.parquet(f"{folder}/measured").withColumns({"base_failed": failed, "_tongue": tongue})

    sound = measured.where(~F.col("base_failed"))
    middle = sound.groupBy("_tongue", "_half").agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("_q"))
    spread = F.greatest(F.lit(WIDTH) * (F.col("_q")[2] - F.col("_q")[0]) / 1.349, F.lit(LEAST_WIDTH))
    middle.select("_tongue", "_half", (F.col("_q")[1] - spread).alias("perplexity_low"), (F.col("_q")[1] + spread).alias("perplexity_high")).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")  # two rows for each language: the planner sees its size and need not shuffle the texts
    usual = F.col("log_perplexity").between(F.col("perplexity_low"), F.col("perplexity_high"))
    return measured.join(ranges, ["_tongue", "_half"], "left").withColumn("kept", F.coalesce(~F.col("base_failed") & usual, F.lit(False))).drop("_tongue", "_half")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality figures and verdict of every document."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "lang", "text")
    return judge_quality(documents, keep_text=False).drop("lang")


def keep_sound(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge_quality(docs).where("kept").select(*docs.columns)
