"""Running review counts and mean ratings from the stream of review requests.

Two streams follow each other, and both keep what they need as state:

* The first decides the requests.  Per user and product it remembers the first valid
  request, so a later one is refused without reading any review again.  What it
  accepts is appended as review rows, in a folder per micro-batch.
* The second reads these rows as they come and keeps each product's number and sum of
  new ratings.  Added to the sums of the stored reviews, which are taken once at
  the start, they give the product's figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import strip
from shoplake.functions.values import as_int
from shoplake.operators.ids import next_id
from shoplake.plans.changes.common import bool_or_false, with_actor
from shoplake.plans.changes.products import mean_rating
from shoplake.sources.commands import PAYLOADS
from shoplake.sources.tables import Store, path_exists
from shoplake.streaming.common import latest_per_key, log_stream, overlay, run_available, write_batch

REVIEW = ("id bigint, product_id bigint, user_id bigint, rating int, review_text string, status string, "
          "created_at timestamp_ntz, updated_at timestamp_ntz, batch bigint")


def valid_reviews(store: Store, log: DataFrame) -> DataFrame:
    """Review requests that pass every check against the stored tables: an active account
    and product, a rating of 1 to 5 and no stored review of the same pair."""
    r = log.filter((F.col("kind") == "products.review") & F.json_object_keys("payload").isNotNull())
    r = with_actor(r.withColumn("p", F.from_json("payload", PAYLOADS["products.review"])), store)
    r = r.select("seq", "ts", "actor_ok", F.col("actor_id").alias("user_id"), as_int(F.col("p.productId")).alias("product_id"),
                 as_int(F.col("p.rating"), "int").alias("rating"), strip(F.col("p.review_text")).alias("review_text"))
    r = r.filter(F.col("actor_ok") & bool_or_false(F.col("rating").between(1, 5))).drop("actor_ok")
    active = store.products.filter(F.col("status") == "active").select(F.col("id").alias("product_id"))
    stored = store.product_reviews.select("user_id", "product_id").distinct()
    return r.join(active, "product_id", "left_semi").join(stored, ["user_id", "product_id"], "left_anti")


def _accept(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str, max_files: int | None) -> None:
    """Append the first valid request of every user and product to ``out/reviews``."""
    # All rows of a micro-batch carry its time, also when it is repeated after a failure.
    r = valid_reviews(store, log_stream(spark, source, max_files)).withColumn("arrived", F.current_timestamp())
    first = F.min(F.struct("seq", "arrived", "ts", "rating", "review_text")).alias("first")
    pairs = r.groupBy("user_id", "product_id").agg(first, F.max("arrived").alias("last"))
    new = pairs.filter("first.arrived = last").select("user_id", "product_id", "first.*")
    highest = next_id(store.product_reviews).first()["_base"]

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(
            (F.lit(highest) + F.col("seq")).alias("id"), "product_id", "user_id", "rating", "review_text",
            F.lit("pending").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")), f"{out}/reviews", batch_id)

    run_available(new.writeStream.outputMode("update").foreachBatch(each), f"{checkpoint}/reviews")


def _rate(spark: SparkSession, store: Store, out: str, checkpoint: str, max_files: int | None) -> None:
    """Write the figures of products with new reviews to ``out/ratings``."""
    opening = f"{out}/opening"
    if not path_exists(spark, f"{opening}/_SUCCESS"):
        store.product_reviews.groupBy("product_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total")).write.mode("overwrite").parquet(opening)
    stored = spark.read.parquet(opening)
    reader = spark.readStream.schema(REVIEW)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    new = reader.parquet(f"{out}/reviews").groupBy("product_id").agg(F.count("*").alias("new"), F.sum("rating").alias("new_total"))

    def each(batch: DataFrame, batch_id: int) -> None:
        both = batch.join(stored, "product_id", "left").select(
            F.col("product_id").alias("id"), (F.col("new") + F.coalesce("n", F.lit(0))).alias("n"),
            (F.col("new_total") + F.coalesce("total", F.lit(0))).alias("total"))
        write_batch(both.select("id", F.col("n").cast("int").alias("reviews_count"), mean_rating(F.col("total"), F.col("n")).alias("rating")),
                    f"{out}/ratings", batch_id)

    run_available(new.writeStream.outputMode("update").foreachBatch(each), f"{checkpoint}/ratings")


def start_ratings_stream(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Process the log files under ``source`` up to now; call again to pick up where the
    checkpoint left off.  A request with a lower arrival number than one already
    decided must not come in a later file."""
    _accept(spark, source, store, out, checkpoint, max_files)
    if path_exists(spark, f"{out}/reviews"):
        _rate(spark, store, out, checkpoint, max_files)


def stream_ratings(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str) -> DataFrame:
    start_ratings_stream(spark, source, store, out, checkpoint)
    return current_ratings(spark, store, out)


def accepted_reviews(spark: SparkSession, out: str) -> DataFrame:
    """The review rows appended by the stream so far."""
    return spark.read.schema(REVIEW).parquet(f"{out}/reviews").drop("batch")


def current_ratings(spark: SparkSession, store: Store, out: str) -> DataFrame:
    """Stored figures, replaced for every product with a new review."""
    opening = store.products.select("id", "reviews_count", "rating")
    if not path_exists(spark, f"{out}/ratings"):
        return opening
    changed = latest_per_key(spark, f"{out}/ratings", ["id"], ["reviews_count", "rating"])
    return overlay(opening, changed, "id", ["reviews_count", "rating"])
