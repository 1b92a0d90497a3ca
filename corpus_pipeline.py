"""From raw documents to token files, in five stages.

Each stage takes what the one before it kept.  The first four return documents,
the last one a digest of the token files it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast.llm.decontaminate import decontaminate
from revcast.llm.mixing import mix_documents
from revcast.llm.quality_rules import keep_good
from revcast.llm.simhash import drop_near_copies
from revcast.llm.store import stored
from revcast.llm.token_files import digest_tokens


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs).select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return digest_tokens(docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source mixture", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
