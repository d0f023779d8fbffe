"""Judges text quality from trusted good texts and unlabelled ones.

Bad texts need no labels. The corpus is a mixture of good and bad texts, and its share of
good ones (the class prior) is estimated from the whole corpus: where texts look most like
trusted ones, the corpus is thinner by just that share. With it, the loss over bad texts is
the loss over unlabelled texts less the part that good ones cause. On a sample that
difference can fall below zero, which no real loss does, so the fit steps back from there
(non-negative unbiased risk).

The model sees the shapes of words, not the words: runs of small letters, capitals, digits
and the symbols between them, whether a word was there a moment before, and what follows
what. So it works alike in all languages that use these letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .labelled_samples import gather, pick_keys
from .logistic import Sparse, fit, sigmoid
from .textbytes import Block, chain, span_codes, text_blocks, words

SIZE = 1 << 16
#: Texts of each kind (trusted and unlabelled) that the fit uses at most; the digest of their key picks them.
SAMPLE = 4000
#: A word counts as repeated if it is one of so many words before it.
NEAR = 4
#: Steps of the score, from 0 to 1, at which the class prior compares trusted and unlabelled texts.
STEPS = 1000

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1], _SHAPE[ord("A"):ord("Z") + 1], _SHAPE[ord("0"):ord("9") + 1] = ord("a"), ord("A"), ord("0")


def word_shapes(block: Block) -> Sparse:
    """For each word and each pair of neighbours, the share of its shape in the text. Bytes of other scripts continue the run they stand in."""
    found = words(block)
    plain = np.flatnonzero(block.data < 0x80)
    kind = _SHAPE[block.data[plain]]
    new = np.ones(len(plain), dtype=bool)
    new[1:] = kind[1:] != kind[:-1]
    new[np.searchsorted(plain, block.offsets[:-1][block.offsets[:-1] < (plain[-1] + 1 if len(plain) else 0)])] = True
    at, kind = plain[new], kind[new]
    shape = span_codes(kind, np.searchsorted(at, found.start), np.searchsorted(at, found.end), fold=False)
    again = np.zeros(len(shape), dtype=np.uint64)
    for i in range(1, NEAR + 1):
        again[i:] |= (found.code[i:] == found.code[:-i]) & (found.row[i:] == found.row[:-i])
    shape = chain(shape, again)
    total = np.bincount(found.row, minlength=block.rows)
    same = np.flatnonzero(found.row[1:] == found.row[:-1])
    row = np.concatenate((found.row, found.row[same]))
    code = np.concatenate((shape, chain(shape[same], shape[same + 1])))
    return Sparse(row, (code >> np.uint64(48)).astype(np.int64), 1 / total[row])


def fit_unlabelled(x: Sparse, trusted: np.ndarray, prior: float, size: int = SIZE, steps: int = 400, pace: float = 0.05, calm: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative unbiased risk.

    ``trusted`` is 1 for trusted texts and 0 for unlabelled ones, of which a share ``prior``
    is good. Columns are brought to one scale; ``calm`` keeps weights small.
    """
    n, good = len(trusted), trusted == 1
    if not good.any() or good.all():
        return np.zeros(size), 0.0
    used, column = np.unique(x.column, return_inverse=True)
    share = np.where(good, 1 / good.sum(), 1 / (~good).sum())
    scale = np.sqrt(np.bincount(column, weights=share[x.row] * np.square(x.value, dtype=np.float64)))
    x = Sparse(x.row, column, x.value / scale[column])
    weights = np.zeros(len(used) + 1)  # the last one is the intercept
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = x.times(weights[:-1], n) + weights[-1]
        p = sigmoid(z)
        as_bad = np.logaddexp(0, z) * share  # the loss if the text were bad
        bad_risk = as_bad[~good].sum() - prior * as_bad[good].sum()
        bad_slope = np.where(good, -prior, 1) * p * share
        slope = np.where(good, -prior * (1 - p) * share, 0) + bad_slope if bad_risk >= 0 else -bad_slope
        down = np.append(np.bincount(x.column, weights=slope[x.row] * x.value, minlength=len(used)) + calm * weights[:-1], slope.sum())
        mean, spread = 0.9 * mean + 0.1 * down, 0.999 * spread + 0.001 * down ** 2
        weights -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    out = np.zeros(size)
    out[used] = weights[:-1] / scale
    return out, float(weights[-1])


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from counts of both by rising score.

    Above any score, the unlabelled hold at least the good texts among them, so the smallest
    ratio of the two shares is closest. Trusted shares are lowered by their standard error.
    """
    if not trusted.sum() or not unlabelled.sum():
        return 0.5
    above = [np.cumsum(x[::-1])[::-1] / x.sum() for x in (trusted, unlabelled)]
    sure = above[0] - np.sqrt(above[0] * (1 - above[0]) / trusted.sum())
    return float(np.clip(np.min(above[1][sure > 0.1] / sure[sure > 0.1], initial=1.0), 0.01, 0.99))


def score(texts: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). Null counts as empty; texts without words score by the intercept."""
    weights, intercept = model
    others = [c for c in texts.columns if c not in (text, "score", "predicted")]

    def judge(batches):
        for batch in batches:
            z = [word_shapes(block).times(weights, block.rows) for block in text_blocks(batch.column(len(others)))]
            p = sigmoid(np.concatenate(z) + intercept) if z else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names=[*others, "score", "predicted"])

    return texts.select(*others, text).mapInArrow(judge, texts.select(*others).schema.add("score", "double").add("predicted", "integer"))


def train(texts: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights and intercept from at most ``sample`` texts named in ``trusted`` and as many of all ``texts``; the class prior comes from all of them."""
    keys = pick_keys(trusted, key, sample).withColumn("label", F.lit(1)).union(pick_keys(texts, key, sample).withColumn("label", F.lit(0)))
    label, x = gather(texts, keys, word_shapes, SIZE, key, text)
    # one half tells trusted from unlabelled texts, the other half's trusted texts are compared with the corpus
    half = np.arange(len(label)) % 2 == 0
    place, inside = np.cumsum(half) - 1, half[x.row]
    first = fit(Sparse(place[x.row[inside]], x.column[inside], x.value[inside]), label[half], SIZE)
    step = lambda p: np.minimum((p * STEPS).astype(np.int64), STEPS - 1)
    apart = ~half & (label == 1)
    seen = np.bincount(step(sigmoid(x.times(first[0], len(label)) + first[1])[apart]), minlength=STEPS)
    everywhere = np.zeros(STEPS)
    bucket = F.least(F.floor(F.col("score") * STEPS), F.lit(STEPS - 1)).alias("step")
    for r in score(texts.select(text), first, text).groupBy(bucket).count().collect():
        everywhere[r["step"]] = r["count"]
    return fit_unlabelled(x, label, class_prior(seen, everywhere))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document; a third of the documents and their labels is held out."""
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", third.alias("held_out"), "text")
    good = spark.read.parquet(table_path(root, "labels")).where(~third & (F.col("quality") == 1))
    return score(documents, train(documents.where("not held_out"), good))
