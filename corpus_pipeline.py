"""From raw documents to training shards.

The stages run in order: drop toxic documents, keep one document of each
near-duplicate group, drop documents that hold benchmark passages, mix the sources
to their target weights and deal the result to shards. Each stage is a function of
``(spark, docs, tables)``, where ``tables`` is the folder of the input tables; its
result is written and read again before the next one starts, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carepulse import settings
from carepulse.llm import decontamination, mixing, sharding, shingle_join, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return shingle_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixing.mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded corpus."""
    folder = f"{settings.checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
