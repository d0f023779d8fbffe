"""The quality classifier on texts made up for the tests: prose, and the same with marks, capitals or repeats."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm import quality_classifier as Q

from .rows import prose

GOOD = 0.7


def corpus():
    """Documents, of which seven in ten are good, and their quality."""
    r, rows = random.Random(8), []
    for i in range(1500):
        text, good = prose(i, r.randrange(40, 200)), r.random() < GOOD
        if not good:
            kind = i % 3
            words = text.split()
            text = text.upper() if kind == 0 else " ".join(w + "%%#"[: i % 3 + 1] for w in words) if kind == 1 else " ".join(words[:2] * (len(words) // 2))
        rows.append((i, text, int(good)))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def write(name, labels, more=()):
        folder = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame([(i, t, "x") for i, t, _ in corpus()] + list(more), "doc_id long, text string, score string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return write


def held_out(i):
    return crc32(str(i).encode()) % 3 == 1


def test_held_out_texts_are_told_apart_and_their_labels_unused(spark, tables):
    rows = corpus()
    odd = [(9001, None, "x"), (9002, "", "x"), (9003, " \n ", "x"), (9004, "über" * 50_000, "x"), (9005, "日本", "x"), (9005, "日本", "x"), (None, "a b", "x")]
    plain = Q.document_quality_scores(spark, tables("plain", [(i, q) for i, _, q in rows], odd))
    assert plain.columns == ["doc_id", "held_out", "score", "predicted"]
    found = [tuple(r) for r in plain.collect()]
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= s <= 1 and p == (s >= 0.5) and h == (i is not None and held_out(i)) for i, h, s, p in found)
    quality = {i: q for i, _, q in rows}
    judged = [(p, quality[i]) for i, h, _, p in found if h and i in quality]
    assert np.mean([p == q for p, q in judged]) > 0.97
    turned = Q.document_quality_scores(spark, tables("turned", [(i, 1 - q if held_out(i) else q) for i, _, q in rows], odd))
    assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in turned.collect())


def test_without_labels_or_documents(spark, tables, scratch):
    assert {r["score"] for r in Q.document_quality_scores(spark, tables("none", [])).collect()} == {0.5}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert Q.document_quality_scores(spark, scratch).count() == 0


def test_class_prior_of_a_mixture():
    r = np.random.default_rng(3)
    good, bad = r.normal(700, 80, 20_000), r.normal(300, 80, 20_000)
    count = lambda x: np.bincount(np.clip(x, 0, 999).astype(int), minlength=1000)
    for share in (0.2, 0.5, 0.9):
        mixed = np.concatenate((good[:int(10_000 * share)], bad[:int(10_000 * (1 - share))]))
        assert abs(Q.class_prior(count(good[10_000:]), count(mixed)) - share) < 0.05


def test_risk_is_minimal_where_a_plain_search_finds_it():
    """With one feature, the best weights are those of a grid over the same risk."""
    r = np.random.default_rng(5)
    trusted = np.repeat([1, 0], 400)
    value = np.concatenate((r.random(400) < 0.8, r.random(400) < 0.8 * 0.6 + 0.1 * 0.4)).astype(float)
    at = np.flatnonzero(value)
    (w, *_), b = Q.fit_unlabelled(Q.Sparse(at, np.zeros(len(at), dtype=np.int64), value[at]), trusted, 0.6, size=1, steps=3000, calm=0)

    def risk(w, b):
        z = w * value + b
        bad = np.logaddexp(0, z)
        return 0.6 * np.logaddexp(0, -z)[:400].mean() + max(0, bad[400:].mean() - 0.6 * bad[:400].mean())

    assert risk(w, b) < min(risk(w, b) for w in np.arange(-2, 8, 0.1) for b in np.arange(-5, 3, 0.1)) + 1e-3


def test_shapes_do_not_depend_on_the_texts_around(spark):
    import pyarrow as pa

    from tidelog.llm.textbytes import text_blocks

    texts = ["Äa bc", "über", "", "X1", "1x ÜÜ", "日本", "a a b a"]

    def shapes(column):
        block = next(text_blocks(pa.array(column)))
        x = Q.word_shapes(block)
        return [sorted(zip(x.column[x.row == i].tolist(), x.value[x.row == i].tolist())) for i in range(block.rows)]

    assert shapes(texts) == [shapes([t])[0] for t in texts]
