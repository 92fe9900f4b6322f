"""Running product stock from the stream of stock movements.

Every ``stock.move`` event counts once by its event id, however often it is
delivered and however late it arrives; the stream keeps the ids it has seen
in its state (no watermark, since late events must still count).  Per
micro-batch the running sums are added to the opening stock and written as a
new version of the stock table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.values import as_int
from shoplake.sources.commands import PAYLOADS
from shoplake.streaming.common import latest_per_key, log_stream, overlay, run_available, write_batch


def stock_moves(log: DataFrame) -> DataFrame:
    """Parsed stock movements: event_id, product_id, delta."""
    p = F.from_json("payload", PAYLOADS["stock.move"])
    return (log.filter(F.col("kind") == "stock.move").select(p.alias("p"))
            .select(F.col("p.eventId").alias("event_id"), as_int(F.col("p.productId")).alias("product_id"),
                    as_int(F.col("p.delta")).alias("delta"))
            .filter(F.col("event_id").isNotNull() & F.col("product_id").isNotNull() & F.col("delta").isNotNull()))


def stock_after(products: DataFrame, sums: DataFrame) -> DataFrame:
    """Opening stock plus the summed deltas; products without events keep
    their stock, events of unknown products are ignored."""
    return products.select("id", "stock").join(sums, products["id"] == sums["product_id"], "left").select(
        "id", (F.col("stock").cast("bigint") + F.coalesce(F.col("moved"), F.lit(0))).alias("stock"))


def moved_stock(log: DataFrame) -> DataFrame:
    """The summed deltas of each product, every event counted once."""
    return (stock_moves(log).dropDuplicates(["event_id"]).groupBy("product_id")
            .agg(F.sum("delta").alias("moved")))


def batch_stock(products: DataFrame, log: DataFrame) -> DataFrame:
    """The batch twin: the same result computed over the whole log at once."""
    return stock_after(products, moved_stock(log))


def start_stock_stream(spark: SparkSession, source: str, products: DataFrame, out: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Process the log files under ``source`` up to now; call again to pick up
    where the checkpoint left off."""
    moves = stock_moves(log_stream(spark, source, max_files)).dropDuplicates(["event_id"])
    sums = moves.groupBy("product_id").agg(F.sum("delta").alias("moved"))
    opening = products.select("id", "stock")

    def each(batch: DataFrame, batch_id: int) -> None:
        changed = opening.join(batch, opening["id"] == batch["product_id"]).select(
            "id", (F.col("stock").cast("bigint") + F.col("moved")).alias("stock"))
        write_batch(changed, out, batch_id)

    run_available(sums.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def current_stock(spark: SparkSession, products: DataFrame, out: str) -> DataFrame:
    opening = products.select("id", F.col("stock").cast("bigint").alias("stock"))
    return overlay(opening, latest_per_key(spark, out, ["id"], ["stock"]), "id", ["stock"])


def stream_stock(spark: SparkSession, source: str, products: DataFrame, out: str, checkpoint: str) -> DataFrame:
    start_stock_stream(spark, source, products, out, checkpoint)
    return current_stock(spark, products, out)
