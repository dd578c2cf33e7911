"""Build a training corpus from ``documents``: filter, deduplicate, decontaminate, mix and shard.

    from corpus_pipeline import run
    shards = run(spark, "<folder with documents, labels and benchmark>")

Every stage reads what the stage before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seatplan.llm.decontamination import drop_leaks, index_blocks
from seatplan.llm.mixing import mix_rows, word_count
from seatplan.llm.near_duplicates import drop_duplicates
from seatplan.llm.queries import MAX_EPOCHS, MIX_SHARE, SHARDS, TOXIC_FROM, source_weights, toxicity_model
from seatplan.llm.rows import free_name
from seatplan.llm.sharding import shard_rows
from seatplan.llm.toxicity import drop_toxic
from seatplan.session import work_dir
from seatplan.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, toxicity_model(spark, tables), TOXIC_FROM)


def remove_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_leaks(docs, index_blocks(read_table(spark, tables, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights."""
    size = free_name(docs, "_words")
    sized = docs.withColumn(size, word_count("text"))
    return mix_rows(sized, source_weights(docs), size, share=MIX_SHARE, max_epochs=MAX_EPOCHS).drop(size)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Shuffle the documents and deal them to shards."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_duplicates),
    ("benchmark decontamination", remove_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is a table of its own in the shared work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
