"""Named corpus queries: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import near_duplicates as near
from shoplake.llm.clustering import cluster_vectors
from shoplake.llm.contamination import contamination_report
from shoplake.llm.licenses import license_report
from shoplake.llm.mixing import mix_report
from shoplake.llm.pages import extract_pages
from shoplake.llm.repeated_passages import remove_repeated_passages
from shoplake.llm.search import search_top_k
from shoplake.llm.shards import assign_shards, balanced_map, load_map, save_map, slot_sizes
from shoplake.llm.token_counts import token_counts as count_tokens
from shoplake.llm.token_shards import read_vocabulary, token_report
from shoplake.llm.toxicity import toxicity_report
from shoplake.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over sets of four-word shingles."""
    return near.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def virtual_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes.  ``grown_shard`` is
    null: where a document goes when shards are added depends on the slot sizes."""
    docs = _table(spark, folder, "documents")
    maps = scratch_path(spark, "slot-maps")
    save_map(balanced_map(spark, slot_sizes(docs), shards=24), maps)
    return assign_shards(docs, load_map(spark, maps, version=1)).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document to bring the sources to their target weights."""
    return mix_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document names."""
    return license_report(_table(spark, folder, "documents"))


def default_vocabulary() -> bytes:
    """The multilingual byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; where each one begins."""
    return token_report(_table(spark, folder, "documents"), default_vocabulary())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches in the corpus for every hundredth document."""
    docs = _table(spark, folder, "documents")
    queries = docs.filter("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search_top_k(docs, queries, k=10)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in the folder that
    TOKENIZER_DIR names."""
    model = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(_table(spark, folder, "documents"), model)
