"""Scores texts for toxicity without holding group names against them.

A logistic regression on the words of a text and on how they begin learns from labelled
texts. Beginnings carry what a language builds its insults from, also in words that no
labelled text has. For each labelled text that names a group, the fit also sees the text
with another group's name in its place, and pays for every difference between the two
scores. So the names themselves can't carry the score, even where insults surround them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .labelled_samples import gather, pick_keys
from .lm_scoring import held_out
from .logistic import Sparse, fit, sigmoid
from .textbytes import NOT_LETTERS, Block, span_codes, text_blocks, words

#: Names within a group may stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
SIZE = 1 << 20
#: Labelled texts of each class that the fit uses at most; the digest of their key picks them.
SAMPLE = 4000
#: Lengths in bytes of the beginnings that count beside whole words.
STARTS = (3, 4, 5, 6, 7, 8)
#: Standard errors by which a feature's share of toxic texts must differ from that of others.
TELLING = 4.5


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The text and the column of each word and of each word's beginnings, repeats included."""
    found = words(block, NOT_LETTERS)
    rows, codes = [found.row], [found.code]
    for size in STARTS:
        longer = np.flatnonzero(found.end - found.start > size)
        rows.append(found.row[longer])
        codes.append(span_codes(block.data, found.start[longer], found.start[longer] + size))
    return np.concatenate(rows), (np.concatenate(codes) >> np.uint64(44)).astype(np.int64)


def _present(row: np.ndarray, column: np.ndarray) -> Sparse:
    """1 for each column that a text has, however often: long texts don't thin it out."""
    cell = np.unique(row * SIZE + column)
    return Sparse(cell // SIZE, cell % SIZE, np.ones(len(cell)))


def _telling(x: Sparse, label: np.ndarray) -> Sparse:
    """Only the columns whose share differs between the classes by more than chance explains."""
    toxic = label == 1
    counts = [np.bincount(x.column[of[x.row]], minlength=SIZE) for of in (toxic, ~toxic)]
    sizes = [max(int(of.sum()), 1) for of in (toxic, ~toxic)]
    share = sum(counts) / max(len(label), 1)
    chance = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / sizes[0] + 1 / sizes[1]))
    kept = (np.abs(counts[0] / sizes[0] - counts[1] / sizes[1]) > TELLING * chance)[x.column]
    return Sparse(x.row[kept], x.column[kept], x.value[kept])


def _swaps(x: Sparse, terms: tuple[tuple[str, ...], ...]) -> Sparse:
    """For every mention of a group in a text, the change that each other name would make."""
    rows, columns, values, pairs = [], [], [], 0
    for names in terms:
        block = next(text_blocks(pa.array(names)))
        row, column = _features(block)
        own = [column[row == i] for i in range(len(names))]  # the whole name comes first
        for i, features in enumerate(own):
            mentions = int((x.column == features[0]).sum())
            for other in own[:i] + own[i + 1:]:
                pair = pairs + np.arange(mentions)
                change = np.concatenate((features, other))
                rows.append(np.repeat(pair, len(change)))
                columns.append(np.tile(change, mentions))
                values.append(np.tile(np.repeat([1.0, -1.0], [len(features), len(other)]), mentions))
                pairs += mentions
    return Sparse(*(np.concatenate(v) for v in (rows, columns, values)))


def train(texts: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE,
          terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> tuple[np.ndarray, float]:
    """Weights and intercept from at most ``sample`` texts of each class.

    ``labels`` has the label of each key, by default ``texts`` itself; keys without a label
    of 0 or 1 are passed over.
    """
    labels = texts if labels is None else labels
    picked = [pick_keys(labels.where(F.col(label) == i), key, sample).withColumn("label", F.lit(i)) for i in (0, 1)]
    found, x = gather(texts, picked[0].union(picked[1]), lambda block: _present(*_features(block)), SIZE, key, text)
    return fit(_telling(x, found), found, SIZE, _swaps(x, terms), sparing=0.5)


def score(texts: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). Null counts as empty, which scores by the intercept."""
    weights, intercept = model[0].astype(np.float32), model[1]
    others = [c for c in texts.columns if c not in (text, "score", "predicted")]

    def judge(batches):
        for batch in batches:
            z = []
            for block in text_blocks(batch.column(len(others))):
                row, column = _features(block)
                weighty = weights[column] != 0
                z.append(_present(row[weighty], column[weighty]).times(weights, block.rows))
            p = sigmoid(np.concatenate(z) + intercept) if z else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names=[*others, "score", "predicted"])

    return texts.select(*others, text).mapInArrow(judge, texts.select(*others).schema.add("score", "double").add("predicted", "integer"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document; a fifth of the labels is held out."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", held_out("doc_id", 5).alias("held_out"), "text")
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out("doc_id", 5))
    return score(documents, train(documents, labels))
