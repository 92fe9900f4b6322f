"""Messages to buyers about their orders, from the stream of requests.

Placing an order gives one message and every change of its status another, each with the
order's lines.  The stream keeps the arrival numbers it has seen, so a request counts
once however often it is delivered.  A status request may concern an order placed earlier in
the log: every micro-batch writes the orders it places to a folder of its own, and
later ones look up there just the orders that their requests name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ids import next_id
from shoplake.operators.materialize import release_shared, share, shared_mark
from shoplake.operators.nesting import ordered_children
from shoplake.plans.changes.orders import placed_orders, status_requests
from shoplake.sources.tables import Store, path_exists
from shoplake.streaming.common import batch_folder, log_stream, run_available, write_batch

KINDS = ("orders.create", "orders.status")
LINES = "array<struct<product_name:string,quantity:int,product_price:decimal(10,2),total_price:decimal(20,2)>>"
PLACED = f"order_id bigint, seq bigint, sent_email string, user_id bigint, lines {LINES}, total_amount decimal(20,2), batch bigint"
MESSAGE = f"seq bigint, order_id bigint, status string, subject_word string, to_email string, lines {LINES}, total_amount decimal(20,2)"


def _placed_in(store: Store, after: int) -> DataFrame:
    """The orders that the requests of ``store`` place, numbered ``after`` earlier ones."""
    orders, lines = placed_orders(store, after)
    line = F.struct("product_name", "quantity", F.col("product_price").try_cast("decimal(10,2)").alias("product_price"),
                    F.col("total_price").try_cast("decimal(20,2)").alias("total_price"))
    lines = ordered_children(lines, "seq", [F.col("pos")], line, "lines").withColumnRenamed("seq", "_seq")
    return orders.join(lines, F.col("seq") == F.col("_seq")).select(
        "order_id", "seq", F.col("p.shippingAddress.email").alias("sent_email"), F.col("actor_id").alias("user_id"),
        F.col("lines").cast(LINES).alias("lines"), F.col("subtotal").try_cast("decimal(20,2)").alias("total_amount"))


def _named_orders(store: Store, placed: DataFrame, asked: DataFrame) -> DataFrame:
    """The orders that ``asked`` names, stored or placed by requests, as ``PLACED`` has them."""
    orders = store.shop_orders.select(F.col("id").alias("order_id"), "user_id", "total_amount").join(asked, "order_id", "left_semi")
    items = store.order_items.join(asked, "order_id", "left_semi")
    line = F.struct("product_name", "quantity", "product_price", F.col("total_price").cast("decimal(20,2)").alias("total_price"))
    stored = orders.join(ordered_children(items, "order_id", [F.col("id")], line, "lines"), "order_id", "left").select(
        "order_id", F.lit(-1).cast("bigint").alias("placed_at"), "user_id",
        F.coalesce("lines", F.array().cast(LINES)).alias("lines"), F.col("total_amount").cast("decimal(20,2)").alias("total_amount"))
    new = placed.join(asked, "order_id", "left_semi").select("order_id", F.col("seq").alias("placed_at"), "user_id", "lines", "total_amount")
    return stored.unionByName(new)


def _messages(store: Store, new: DataFrame, placed: DataFrame) -> DataFrame:
    first = new.select("seq", "order_id", F.lit("pending").alias("status"), F.col("sent_email").alias("to_email"), "lines", "total_amount")
    changes = share(status_requests(store).filter("valid").select("seq", "order_id", "status"))
    orders = _named_orders(store, placed, changes.select("order_id").distinct())
    emails = store.users.select(F.col("id").alias("user_id"), F.col("email").alias("to_email"))
    changed = changes.join(orders, "order_id").filter("placed_at < seq").join(emails, "user_id", "left")
    word = F.when(F.col("status") == "pending", "Received").otherwise("Updated")
    return first.unionByName(changed.select(first.columns)).withColumn("subject_word", word)


def outbox(messages: DataFrame, admin_email: str) -> DataFrame:
    """One mail for the shop and one for the buyer per message, its lines spelled out."""
    line = F.transform("lines", lambda x: F.concat_ws(" ", x["quantity"].cast("string"), F.lit("x"), x["product_name"], x["total_price"].cast("string")))
    body = F.concat_ws("\n", F.concat(F.lit("Status: "), F.col("status")), F.array_join(line, "\n"), F.concat(F.lit("Total: "), F.col("total_amount").cast("string")))
    to = F.array(F.struct(F.lit("admin").alias("role"), F.lit(admin_email).alias("address")),
                 F.struct(F.lit("buyer").alias("role"), F.col("to_email").alias("address")))
    return messages.select("seq", "order_id", F.concat_ws(" ", F.lit("Order"), F.col("order_id").cast("string"), "subject_word").alias("subject"),
                           body.alias("body"), F.explode(to).alias("to")).filter("to.address is not null").select(
        "seq", "order_id", F.col("to.role").alias("recipient_role"), F.col("to.address").alias("recipient"), "subject", "body")


def start_messages_stream(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str, admin_email: str,
                          max_files: int | None = None) -> None:
    """Process the log files under ``source`` up to now; call again to pick up where the
    checkpoint left off.  Files must come in arrival order."""
    highest = next_id(store.shop_orders).first()["_base"]

    def each(batch: DataFrame, batch_id: int) -> None:
        mark = shared_mark()
        now = store.with_tables(command_log=batch)
        earlier = spark.createDataFrame([], PLACED)
        if path_exists(spark, f"{out}/placed"):
            earlier = spark.read.schema(PLACED).parquet(f"{out}/placed").filter(F.col("batch") < batch_id)
        after = max(highest, earlier.agg(F.max("order_id")).first()[0] or 0)
        write_batch(_placed_in(now, after), f"{out}/placed", batch_id)
        new = spark.read.parquet(batch_folder(f"{out}/placed", batch_id))
        write_batch(_messages(now, new, earlier.drop("batch").unionByName(new)), f"{out}/messages", batch_id)
        write_batch(outbox(spark.read.parquet(batch_folder(f"{out}/messages", batch_id)), admin_email), f"{out}/outbox", batch_id)
        release_shared(mark)

    requests = log_stream(spark, source, max_files).filter(F.col("kind").isin(*KINDS)).dropDuplicates(["seq"])
    run_available(requests.writeStream.foreachBatch(each), checkpoint)


def current_messages(spark: SparkSession, out: str) -> DataFrame:
    """Every message so far."""
    return spark.read.schema(MESSAGE).parquet(f"{out}/messages")


def stream_order_messages(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str, admin_email: str) -> DataFrame:
    start_messages_stream(spark, source, store, out, checkpoint, admin_email)
    return current_messages(spark, out)
