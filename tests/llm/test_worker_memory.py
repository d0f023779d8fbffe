"""What workers and the batches on their way to them hold."""

from __future__ import annotations

import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from tidelog.llm import worker_memory
from tidelog.llm.tokenizing import encoder, tokenizer_path


def test_a_tokenizer_stays_for_its_stage_only(monkeypatch):
    path = tokenizer_path("word_bpe_49k.json")
    monkeypatch.setattr(worker_memory, "_stage", lambda: 1)
    held = weakref.ref(encoder(path))
    worker_memory.let_go()
    assert held() is not None and encoder(path) is held()
    monkeypatch.setattr(worker_memory, "_stage", lambda: 2)
    worker_memory.let_go()
    assert held() is None


def test_batches_of_long_texts_are_small(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, texts = spark.conf.get(name), spark.range(0, 200, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    with worker_memory.small_batches(spark):
        found = texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 200
    assert max(r["bytes"] for r in found) < 1.1 * worker_memory.BATCH_BYTES
    assert spark.conf.get(name) == before
