"""Checkout, order status and cancellation changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplake.functions.text import is_blank, strip
from shoplake.functions.values import as_int, as_number, since_epoch
from shoplake.operators.ids import assign_ids, next_id
from shoplake.operators.materialize import share
from shoplake.plans.changes.common import Changes, last_values, lookup, mark_first, with_actor
from shoplake.plans.orders import order_confirmations
from shoplake.sources.commands import requests
from shoplake.sources.tables import Store

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
ADDRESS_FIELDS = ("firstName", "lastName", "address", "city", "state", "zipCode", "phone")


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 of a wall-clock UTC timestamp, whatever the
    session time zone."""
    return since_epoch(ts, "MILLISECOND")


def _order_requests(store: Store) -> tuple[DataFrame, DataFrame]:
    """orders.create requests with ``accepted`` and their typed lines.

    A request is accepted when its actor is active, every address field and
    the delivery method are non-empty after trimming, it has at least one item,
    and every item names an existing product with a name, price and quantity;
    otherwise the whole request is rejected (no partial orders)."""
    r = requests(store.command_log, "orders.create")
    r = with_actor(r, store)
    lines = r.select("seq", F.posexplode("p.items").alias("pos", "it")).select(
        "seq", "pos",
        as_int(F.col("it.product")).alias("product_id"),
        F.col("it.name").alias("product_name"),
        as_number(F.col("it.price"), DecimalType(24, 8)).alias("product_price"),
        as_int(F.col("it.quantity"), "int").alias("quantity"),
    )
    lines = lookup(lines, store.products, "product_id", "id", [], "prod_")
    lines = lines.withColumn(
        "line_ok", F.col("prod_found") & F.col("product_name").isNotNull() & F.col("product_price").isNotNull()
        & F.col("quantity").isNotNull())
    # Kept, as both the totals of the requests and the lines of the new orders come from them.
    lines = share(lines.withColumn("total_price", F.col("product_price") * F.col("quantity")))
    per_req = lines.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_lines"), F.bool_and("line_ok").alias("lines_ok"),
        F.sum("total_price").alias("subtotal"))
    r = r.join(per_req, "seq", "left")
    addr_ok = F.lit(True)
    for f in ADDRESS_FIELDS:
        addr_ok = addr_ok & ~is_blank(F.col(f"p.shippingAddress.{f}"))
    valid = (F.col("ok") & F.col("actor_ok") & addr_ok & ~is_blank(F.col("p.deliveryMethod"))
             & F.coalesce(F.col("n_lines") > 0, F.lit(False)) & F.coalesce(F.col("lines_ok"), F.lit(False)))
    return r.withColumn("accepted", valid), lines


def placed_orders(store: Store, after: DataFrame | int | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted orders.create requests with their new ``order_id``, numbered in arrival
    order ``after`` the highest order id, and their lines with ``pos``."""
    r, lines = _order_requests(store)
    orders = assign_ids(r.filter("accepted"), "seq", next_id(store.shop_orders) if after is None else after, "order_id")
    return orders, lines.join(orders.select("seq", "order_id"), "seq")


def checkout(store: Store) -> Changes:
    """Turn checkout requests into orders and lines, cut stock and build the
    confirmation records, as one batch.  Prices keep all their digits until a line's
    total is rounded; an amount that its column can't hold is stored as null."""
    r, lines = _order_requests(store)
    to = F.col("p.shippingAddress")
    r = share(r.select(
        "seq", "ts", "actor_id", "accepted", "n_lines", "subtotal", F.col("p.deliveryMethod").alias("shipping_method"),
        to["address"].alias("shipping_address"), to["city"].alias("shipping_city"),
        to["state"].alias("shipping_state"), to["zipCode"].alias("shipping_zip_code")))
    # Numbered once for the order table, the lines, the messages and the outcomes.
    acc = share(assign_ids(r.filter("accepted"), "seq", next_id(store.shop_orders), "order_id"))
    subtotal = F.col("subtotal").try_cast("decimal(20,2)")
    outcomes = acc.select(
        "seq", "accepted", "order_id", F.col("n_lines").cast("int").alias("line_count"),
        subtotal.alias("subtotal"), subtotal.alias("total_amount"),
    ).unionByName(r.filter(~F.col("accepted")).select("seq", "accepted"), allowMissingColumns=True)
    headers = acc.select(
        "seq", "order_id", F.col("actor_id").alias("user_id"),
        F.concat(F.lit("ORD-"), epoch_millis(F.col("ts")).cast("string"), F.lit("-"),
                 F.format_string("%03d", F.col("order_id"))).alias("order_number"),
        F.lit("pending").alias("status"), subtotal.alias("subtotal"),
        F.lit(0).cast("decimal(10,2)").alias("shipping_cost"), F.lit(0).cast("decimal(10,2)").alias("tax_amount"),
        subtotal.alias("total_amount"), "shipping_method", "shipping_address", "shipping_city", "shipping_state",
        "shipping_zip_code", F.col("ts").alias("created_at"))
    new_lines = lines.join(acc.select("seq", "order_id", "ts"), "seq")
    new_lines = share(assign_ids(new_lines, "seq", next_id(store.order_items), "id", then=("pos",)).select(
        "id", "order_id", "product_id", "product_name", F.col("product_price").try_cast("decimal(10,2)").alias("product_price"),
        "quantity", F.col("total_price").try_cast("decimal(10,2)").alias("total_price"),
        F.col("ts").alias("created_at")))
    orders_new = headers.select(
        F.col("order_id").alias("id"), "order_number", "user_id", "status", F.col("subtotal").try_cast("decimal(10,2)").alias("subtotal"),
        "shipping_cost", "tax_amount", F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"), "shipping_address",
        "shipping_city", "shipping_state", "shipping_zip_code", "shipping_method",
        F.lit(None).cast("string").alias("delivery_notes"), "created_at", F.col("created_at").alias("updated_at"))
    shop_orders = store.shop_orders.unionByName(orders_new)
    order_items = store.order_items.unionByName(new_lines)
    stock = decrement(store.products, new_lines)
    confirmations = order_confirmations(store, orders=orders_new, order_items=new_lines)
    return Changes(outcomes, {
        "shop_orders": shop_orders, "order_items": order_items, "products": apply_stock(store.products, stock),
        "headers": headers, "new_lines": new_lines, "stock": stock, "confirmations": confirmations,
    })


def decrement(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Per product named by a new line: stock minus the new lines' units (no
    floor at zero)."""
    units = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    return products.join(units, products["id"] == units["product_id"]).select(
        "id", (F.col("stock").cast("bigint") - F.col("_units")).alias("stock"))


def apply_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    s = stock.select(F.col("id").alias("_sid"), F.col("stock").alias("_new"))
    out = products.join(s, products["id"] == s["_sid"], "left")
    return out.select(*[F.coalesce(F.col("_new").cast("int"), products["stock"]).alias("stock")
                        if c == "stock" else products[c] for c in products.columns])


def status_requests(store: Store) -> DataFrame:
    """orders.status requests; ``valid`` ones are an admin's and name a known status."""
    r = with_actor(requests(store.command_log, "orders.status"), store, admin=True)
    r = r.withColumn("order_id", as_int(F.col("p.id"))).withColumn("status", F.col("p.status"))
    return r.withColumn("valid", F.col("ok") & F.col("actor_ok") & F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)))


def set_order_status(store: Store) -> Changes:
    r = lookup(status_requests(store), store.shop_orders, "order_id", "id", [], "ord_")
    r = r.withColumn("accepted", F.col("valid") & F.col("ord_found"))
    last = r.filter("accepted").groupBy(F.col("order_id").alias("id")).agg(
        F.max_by(F.struct("status", "ts"), "seq").alias("l")).select(
        "id", F.col("l.status").alias("status"), F.col("l.ts").alias("updated_at"))
    old = store.shop_orders
    out = old.join(last.withColumnRenamed("status", "_s").withColumnRenamed("updated_at", "_u"), "id", "left")
    shop_orders = out.select(*[F.coalesce(F.col("_s"), old["status"]).alias("status") if c == "status" else
                               F.coalesce(F.col("_u"), old["updated_at"]).alias("updated_at") if c == "updated_at"
                               else old[c] for c in old.columns])
    return Changes(last, {"shop_orders": shop_orders})


def cancel_orders(store: Store) -> Changes:
    """Owners cancel orders that are neither cancelled nor delivered; only the
    first such request per order succeeds (the order is cancelled after it).
    Each cancellation returns the order's line quantities to stock."""
    r = requests(store.command_log, "orders.cancel")
    r = with_actor(r, store).withColumn("order_id", as_int(F.col("p.id")))
    r = lookup(r, store.shop_orders, "order_id", "id", ["user_id", "status"], "ord_")
    r = r.withColumn("valid", F.col("ok") & F.col("actor_ok") & F.col("ord_found")
                     & F.coalesce(F.col("ord_user_id") == F.col("actor_id"), F.lit(False))
                     & ~F.coalesce(F.col("ord_status").isin("cancelled", "delivered"), F.lit(False)))
    r = mark_first(r, "valid", ["order_id"])
    units = store.order_items.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("_units"))
    r = r.join(units, "order_id", "left")
    outcomes = r.select("seq", "order_id", "accepted",
                        F.when(F.col("accepted"), F.coalesce("_units", F.lit(0))).otherwise(0).cast("bigint")
                        .alias("units_returned"))
    acc = r.filter("accepted").select(F.col("order_id").alias("_oid"), F.col("ts").alias("_ts"))
    old = store.shop_orders
    o = old.join(acc, old["id"] == acc["_oid"], "left")
    shop_orders = o.select(*[F.when(F.col("_oid").isNotNull(), F.lit("cancelled")).otherwise(old["status"]).alias(c)
                             if c == "status" else F.coalesce(F.col("_ts"), old["updated_at"]).alias(c)
                             if c == "updated_at" else old[c] for c in old.columns])
    returned = store.order_items.join(acc, store.order_items["order_id"] == acc["_oid"], "left_semi")
    back = returned.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    p = store.products
    restored = p.join(back, p["id"] == back["product_id"], "left").select(
        *[(p["stock"] + F.coalesce(F.col("_units"), F.lit(0))).cast("int").alias("stock") if c == "stock" else p[c]
          for c in p.columns])
    return Changes(outcomes, {"shop_orders": shop_orders, "products": restored})
