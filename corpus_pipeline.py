"""Prepares a corpus for training: each stage works on what the one before it kept.

``run(spark, folder)`` reads the folder's ``documents`` and returns their
shards.  Between stages the rows are written to the shared checkpoint folder,
so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import queries
from ticklake.session import materialize

STAGES = [
    ("toxicity", queries.reject_toxic),
    ("near_duplicates", queries.drop_near_copies),
    ("decontamination", queries.drop_benchmark),
    ("mixing", queries.reach_weights),
    ("sharding", queries.deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
