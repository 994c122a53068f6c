"""From raw documents to training tokens: the corpus stages in their fixed order.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one returns the written token sequences. ``run`` stores
the result of every stage as Parquet in the shared checkpoint folder before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import remove_overlaps
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import keep_one_per_group
from starmart.llm.quality import keep_good
from starmart.sources.storage import stored
from starmart.llm.tokens import token_sequences


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the structural rules or read unlike trusted text."""
    return keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return remove_overlaps(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents of each source up to its share, repeating some where it is larger."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the documents as compressed token ids and describe what the files hold."""
    return token_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
