"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that
it keeps; the last returns the pieces of the packed sequences.  What a stage
returns is written as Parquet and read again by the next, so a stage is never
computed twice and survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.decontamination import without_leaks
from basketry.llm.packing import packed_documents
from basketry.llm.quality_classifier import without_poor
from basketry.llm.simhash_index import without_near_duplicates
from basketry.llm.storage import stored
from basketry.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of sufficient quality."""
    return without_poor(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packed_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    result = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stored(stage(spark, result, data_dir), name.replace(" ", "-"))
    return result
