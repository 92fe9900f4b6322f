"""From raw documents to token shards: the corpus operators in sequence.

Each stage takes the session, the documents that the stage before it kept and the
folder of the other tables, and returns the documents it keeps.  Its result is
written to the shared folder and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.contamination import without_benchmark_passages
from shoplake.llm.jobs import default_vocabulary
from shoplake.llm.mixing import mixed_documents
from shoplake.llm.near_duplicates import without_near_duplicates
from shoplake.llm.storage import stored
from shoplake.llm.token_shards import token_report
from shoplake.llm.toxicity import toxicity_model, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return without_toxic(docs, toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the mix takes from each document, repeats included."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; returns where each document begins."""
    return token_report(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
