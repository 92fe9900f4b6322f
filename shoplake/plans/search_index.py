"""An index of the words on product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import slugify


def page_words(pages: DataFrame) -> DataFrame:
    """``word``, ``product_id``, ``hits`` on its page and ``pages`` that have the word.
    ``pages`` are catalogue pages with their ``description``."""
    texts = F.concat(F.array("name", "description", "category_name"), F.col("features"),
                     F.map_keys("specifications"), F.map_values("specifications"))
    text = pages.select(F.col("id").alias("product_id"), F.explode(texts).alias("text")).filter("text is not null")
    words = text.select("product_id", F.explode(F.split(slugify(F.col("text")), "-")).alias("word")).filter("word != ''")
    hits = words.groupBy("word", "product_id").agg(F.count("*").alias("hits"))
    return hits.join(hits.groupBy("word").agg(F.count("*").alias("pages")), "word").select("word", "product_id", "hits", "pages")


def write_index(index: DataFrame, path: str) -> str:
    """Write the index in the order of its words, each file with a range of them, so that
    a lookup reads only the parts of files whose range holds its word."""
    index.repartitionByRange("word", "product_id").sortWithinPartitions("word", "product_id").write.parquet(path)
    return path


def find_products(index: DataFrame, words: str) -> DataFrame:
    """Products whose pages have all of ``words``, best first: words on few pages weigh more."""
    wanted = [w for w in index.sparkSession.range(1).select(F.split(slugify(F.lit(words)), "-")).first()[0] if w]
    score = F.sum(F.col("hits") / F.col("pages")).alias("score")
    found = index.filter(F.col("word").isin(wanted)).groupBy("product_id").agg(F.count("*").alias("found"), score)
    return found.filter(F.col("found") == len(set(wanted))).select("product_id", "score").orderBy(F.desc("score"), "product_id")
