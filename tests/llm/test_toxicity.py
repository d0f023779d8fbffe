"""Toxicity scores on held-out texts made up for the test."""

from __future__ import annotations

from zlib import crc32

from tidelog.llm import toxicity

from .rows import prose


def corpus(n=1200):
    """Half of the texts hold one of many words that begin alike; the test's made-up insults."""
    for i in range(n):
        text = prose(i, 20 + i % 300)
        middle = len(text) // 2
        yield i, text[:middle] + (f" zorba{'abcdefghij'[i // 2 % 10]}{'xyz'[i % 3]} " if i % 2 else " ") + text[middle:], i % 2


def held_out(i):
    return crc32(str(i).encode()) % 5 == 0


def scores(spark, folder, labels, more=()):
    spark.createDataFrame([r[:2] for r in corpus()] + list(more), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return [tuple(r) for r in toxicity.document_toxicity(spark, folder).collect()]


def test_held_out_texts(spark, tmp_path):
    labels = [(i, t) for i, _, t in corpus()]
    odd = [(5000, None), (5001, ""), (5001, ""), (None, "stone"), (5002, "zorbaq " + "river " * 100_000)]
    found = scores(spark, str(tmp_path / "a"), labels + [(7000, None), (None, 1)], odd)
    assert len(found) == 1200 + len(odd)
    judged = [(p, dict(labels)[i]) for i, h, _, p in found if i in dict(labels) and h]
    assert len(judged) > 150 and sum(p == t for p, t in judged) > 0.97 * len(judged)
    assert {i: p for i, _, _, p in found}[5002] == 1 and {i: p for i, _, _, p in found}[5000] == 0
    assert all(h == (i is not None and held_out(i)) for i, h, _, _ in found)
    turned = scores(spark, str(tmp_path / "b"), [(i, 1 - t if held_out(i) else t) for i, t in labels], odd)
    assert sorted(map(str, found)) == sorted(map(str, turned))  # held-out labels change nothing


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert toxicity.document_toxicity(spark, str(tmp_path)).count() == 0
