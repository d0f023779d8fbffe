"""Scores texts with a word n-gram model of the corpus they belong to.

Words are what white space separates, ``A``-``Z`` counting as ``a``-``z``; each
text ends with one end token. The model is an interpolated modified Kneser-Ney
model (:mod:`kneser_ney`); an add-0.1 unigram score stands beside it for
comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path
from .kneser_ney import Model, Sequences, train
from .textbytes import Block, text_blocks, words

#: Text that is looked up at once: each lookup visits every range of the model's codes.
LOOKUP_BYTES = 1 << 20

_BEGIN, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _sequences(block: Block, order: int) -> tuple[Sequences, np.ndarray]:
    """Each text as ``order - 1`` begin marks, its words and an end token; and the text of each scored position."""
    found = words(block)
    counts = np.bincount(found.row, minlength=block.rows)
    codes = np.full(len(found.row) + order * block.rows, _BEGIN)
    codes[np.arange(len(found.row)) + found.row * order + order - 1] = found.code
    ends = np.cumsum(counts) + np.arange(1, block.rows + 1) * order - 1
    codes[ends] = _END
    scored = np.ones(len(codes), dtype=bool)
    for i in range(1, order):
        scored[ends - counts - i] = False
    at = np.flatnonzero(scored)
    return Sequences(codes, at, np.ones(len(at))), np.repeat(np.arange(block.rows), counts + 1)


def train_word_model(texts: DataFrame, order: int = 2, text: str = "text") -> Model:
    """A word model of all texts. Null counts as empty; an empty text is one end token."""
    def read(batch: pa.RecordBatch):
        for block in text_blocks(batch.column(0), LOOKUP_BYTES):
            yield _sequences(block, order)[0]

    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return train(texts.select(text), read, order, work_dir(spark, "word_model"), parts)


def score_texts(texts: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replaces ``text`` by what the model says of it.

    ``n_tokens`` counts the end token, ``n_known`` the tokens that the training
    text has; ``score`` is log10 of the text's probability, ``base_score`` that of
    the unigram model, ``perplexity`` the model's for each token. Rows and other
    columns stay as they are, but for columns of these names, which are replaced.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    others = [c for c in texts.columns if c not in (text, *new)]
    rest = model.tokens + 0.1 * (model.types + 1)

    def score(batches):
        for batch in batches:
            parts = []
            for block in text_blocks(batch.column(len(others)), LOOKUP_BYTES):
                sequences, row = _sequences(block, model.order)
                log_p, seen = model.score(sequences)
                add = lambda values: np.bincount(row, weights=values, minlength=block.rows)
                parts.append((add(np.ones(len(row))), add(seen > 0), add(np.log10((seen + 0.1) / rest)), add(log_p)))
            n, known, base, log_p = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0))
            columns = [n.astype(np.int64), known.astype(np.int64), np.full(len(n), int(model.tokens)), base, log_p, 10 ** np.minimum(-log_p / np.maximum(n, 1), 300)]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(others)] + [pa.array(c) for c in columns], names=others + new)

    schema = texts.select(*others).schema
    for name, kind in zip(new, ("long", "long", "long", "double", "double", "double")):
        schema = schema.add(name, kind)
    return texts.select(*others, text).mapInArrow(score, schema)


def held_out(key: str, folds: int) -> Column:
    """True for the fold of rows that no model learns from; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document with a model of three-word runs in the nine tenths that are not held out."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", held_out("doc_id", 10).alias("held_out"), "text")
    return score_texts(documents, train_word_model(documents.where(~F.col("held_out")), order=3))
