"""Charged prices against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.plans.changes.orders import placed_orders
from shoplake.plans.changes.products import accepted_product_patches
from shoplake.sources.tables import Store


def price_periods(store: Store) -> DataFrame:
    """Every price that a product request set: it holds for requests that arrive after
    ``since`` and up to ``until`` (null: to the end)."""
    set_to = accepted_product_patches(store).filter("accepted and price is not null")
    following = Window.partitionBy("pid").orderBy("seq")
    return set_to.select(F.col("pid").alias("product_id"), F.col("seq").alias("since"), F.lead("seq").over(following).alias("until"),
                         F.col("price").cast("decimal(10,2)").alias("set_price"))


def audit_checkout_prices(store: Store) -> DataFrame:
    """Every line of the accepted checkouts: the price that was charged, the catalogue's at
    that moment and the difference for the whole line."""
    _, lines = placed_orders(store)
    lines = lines.select("seq", F.col("pos").alias("position"), "order_id", "product_id", "quantity",
                         F.col("product_price").try_cast("decimal(10,2)").alias("charged"))
    lines = lines.join(store.products.select(F.col("id").alias("product_id"), "price"), "product_id")
    periods = price_periods(store).withColumnRenamed("product_id", "_product")
    in_force = (F.col("product_id") == F.col("_product")) & (F.col("seq") > F.col("since")) & (F.col("until").isNull() | (F.col("seq") <= F.col("until")))
    priced = lines.join(periods, in_force, "left").withColumn("list_price", F.coalesce("set_price", "price"))
    loss = (F.col("list_price") - F.col("charged")) * F.col("quantity")
    return priced.select("seq", "position", "order_id", "product_id", "quantity", "charged", "list_price", loss.cast("decimal(20,2)").alias("loss"))
