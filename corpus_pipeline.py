"""Prepares a corpus for training: keeps sound prose once and packs it into sequences.

Each stage takes the documents its predecessor kept, as written to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.llm.exact_dedup import drop_copies
from tidelog.llm.near_dedup import drop_near_copies
from tidelog.llm.packing import pack_texts
from tidelog.llm.passage_dedup import drop_repeats
from tidelog.llm.quality_rules import keep_sound
from tidelog.session import work_dir
from tidelog.sources.tables import table_path

STAGES = [
    ("quality rules", keep_sound),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("passage deduplication", drop_repeats),
    ("packing", pack_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root`` and returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
