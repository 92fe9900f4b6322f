"""Order and customer queries: order lists, order documents, admin searches,
customer pages, profiles and confirmation messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import contains_ci
from shoplake.operators.images import primary_images
from shoplake.operators.nesting import attach, children_of, newest_first_key, ordered_children
from shoplake.operators.ranking import page, rank_within
from shoplake.sources.tables import Store

PROFILE_COLUMNS = ("id", "name", "email", "role", "phone", "address", "city", "state",
                   "zip_code", "birthdate")


def line_counts(order_items: DataFrame) -> DataFrame:
    """Lines per order (quantities do not matter)."""
    return order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))


def with_line_counts(orders: DataFrame, order_items: DataFrame, key: str = "id") -> DataFrame:
    lc = line_counts(order_items).withColumnRenamed("order_id", "_lc_oid")
    return orders.join(lc, orders[key] == lc["_lc_oid"], "left").drop("_lc_oid").withColumn(
        "item_count", F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint"))


def _newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def user_orders(store: Store, status: str = "all", page_no: int = 1, limit: int = 10) -> DataFrame:
    """Each user's page of own orders, newest first, with line counts.  The
    per-user limit runs before the shuffle, so a reseller with a huge order
    history ships only a page's worth of rows."""
    o = store.shop_orders
    if status != "all":
        o = o.filter(F.col("status") == status)
    first = (page_no - 1) * limit + 1
    ranked = rank_within(o, ["user_id"], _newest_first(), page_no * limit, first=first)
    ranked = with_line_counts(ranked, store.order_items)
    return ranked.select("user_id", F.col("rank").cast("int"), "id", "order_number", "status",
                         "total_amount", "created_at", "item_count")


ITEM_STRUCT = ("struct<line_id:bigint,product_id:bigint,product_name:string,sold_name:string,"
               "product_price:decimal(10,2),quantity:int,total_price:decimal(10,2),image:string>")


def order_detail(store: Store, viewer_id: int | None = None, viewer_is_admin: bool = False,
                 orders: DataFrame | None = None) -> DataFrame:
    """Each order with its lines as ``items`` (ordered by line id), showing the
    product's current name and primary image beside the name it sold under.
    A non-admin viewer sees only their own orders; no viewer means unscoped."""
    o = orders if orders is not None else store.shop_orders
    if viewer_id is not None and not viewer_is_admin:
        o = o.filter(F.col("user_id") == viewer_id)
    o = o.select("id", "order_number", "user_id", "status", "total_amount", "created_at")
    lines = store.order_items
    if orders is not None or viewer_id is not None:
        lines = children_of(lines, "order_id", o)
    names = store.products.select(F.col("id").alias("_pid"), F.col("name").alias("_pname"))
    imgs = primary_images(store.product_images).withColumnRenamed("product_id", "_ipid")
    lines = (lines.join(names, lines["product_id"] == names["_pid"], "left")
             .join(imgs, lines["product_id"] == imgs["_ipid"], "left"))
    item = F.struct(
        F.col("id").alias("line_id"), F.col("product_id"), F.col("_pname").alias("product_name"),
        F.col("product_name").alias("sold_name"), F.col("product_price"), F.col("quantity"),
        F.col("total_price"), F.col("image"),
    )
    items = ordered_children(lines, "order_id", [F.col("id")], item, "items")
    return attach(o, items, "id", "order_id", "items", F.array().cast(f"array<{ITEM_STRUCT}>"))


def search_orders(store: Store, status: str = "all", search: str | None = None,
                  page_no: int = 1, limit: int = 20) -> DataFrame:
    o = store.shop_orders
    if status != "all":
        o = o.filter(F.col("status") == status)
    u = store.users.select(F.col("id").alias("_uid"), F.col("name").alias("customer_name"),
                           F.col("email").alias("customer_email"))
    o = o.join(u, o["user_id"] == u["_uid"], "left")
    if search:
        o = o.filter(contains_ci([F.col("order_number"), F.col("customer_name"),
                                  F.col("customer_email")], search))
    top = page(o, _newest_first(), page_no, limit)
    top = with_line_counts(top, children_of(store.order_items, "order_id", top))
    return top.select(F.col("rank").cast("int"), "id", "order_number", "status", "total_amount",
                      "created_at", "customer_name", "customer_email", "item_count")


def customer_spend(store: Store, search: str | None = None, role: str = "all",
                   status: str = "all", page_no: int = 1, limit: int = 20) -> DataFrame:
    u = store.users
    if role != "all":
        u = u.filter(F.col("role") == role)
    if status != "all":
        u = u.filter(F.col("status") == status)
    if search:
        u = u.filter(contains_ci([F.col("name"), F.col("email"), F.col("phone")], search))
    top = page(u, _newest_first(), page_no, limit)
    spend = children_of(store.shop_orders, "user_id", top).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_spent"))
    top = top.join(spend, top["id"] == spend["user_id"], "left")
    return top.select(F.col("rank").cast("int"), "id", "name", "email", "role", "status", "created_at",
                      F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                      F.col("total_spent").cast("decimal(20,2)").alias("total_spent"))


RECENT_STRUCT = "struct<order_id:bigint,status:string,total_amount:decimal(10,2),item_count:bigint>"


def customer_detail(store: Store, users: DataFrame | None = None, recent: int = 10) -> DataFrame:
    u = users if users is not None else store.users
    u = u.select("id", "name", "email", "status")
    newest = rank_within(store.shop_orders, ["user_id"], _newest_first(), recent)
    newest = with_line_counts(newest, store.order_items)
    recent_orders = ordered_children(
        newest, "user_id", [F.col("rank")],
        F.struct(F.col("id").alias("order_id"), "status", "total_amount", "item_count"),
        "recent_orders")
    wish = ordered_children(
        store.wishlist, "user_id",
        [newest_first_key(F.col("created_at")), F.col("id")],
        F.col("product_id"), "wishlist")
    out = attach(u, recent_orders, "id", "user_id", "recent_orders",
                 F.array().cast(f"array<{RECENT_STRUCT}>"))
    return attach(out, wish, "id", "user_id", "wishlist", F.array().cast("array<bigint>"))


def user_profiles(store: Store, ids: DataFrame | None = None, emails: DataFrame | None = None) -> DataFrame:
    u = store.users
    if ids is not None:
        u = u.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    if emails is not None:
        e = emails.select(F.lower(F.col(emails.columns[0])).alias("_e"))
        u = u.join(e, F.lower(u["email"]) == e["_e"], "left_semi")
    return u.select(*PROFILE_COLUMNS)


# Label colours of order statuses in confirmation messages, with the fallback.
STATUS_COLORS = {
    "pending": "#FFA500",
    "processing": "#0088FF",
    "shipped": "#00AA88",
    "delivered": "#00CC00",
    "cancelled": "#FF0000",
}
FALLBACK_COLOR = "#808080"


def order_confirmations(store: Store, orders: DataFrame | None = None,
                        order_items: DataFrame | None = None) -> DataFrame:
    """One confirmation record per order: recipient, subject word, status label
    and colour, address line, line count, total and date.  Nothing is sent."""
    o = orders if orders is not None else store.shop_orders
    items = order_items if order_items is not None else store.order_items
    u = store.users.select(F.col("id").alias("_uid"), F.col("email").alias("to_email"))
    o = o.join(u, o["user_id"] == u["_uid"], "left")
    o = with_line_counts(o, items)
    status = F.lower(F.col("status"))
    color = F.lit(FALLBACK_COLOR)
    for word, hexcode in reversed(list(STATUS_COLORS.items())):
        color = F.when(status == word, hexcode).otherwise(color)
    return o.select(
        F.col("id").alias("order_id"), "order_number", "to_email",
        F.when(F.col("status") == "pending", "Received").otherwise("Updated").alias("subject_word"),
        F.upper(F.col("status")).alias("status_label"),
        color.alias("status_color"),
        F.concat_ws("", F.col("shipping_address"), F.lit(", "), F.col("shipping_city"), F.lit(", "),
                    F.col("shipping_state"), F.lit(" "), F.col("shipping_zip_code")).alias("address_line"),
        F.col("item_count").alias("line_count"),
        F.col("total_amount").cast("string").alias("total_text"),
        F.date_format("created_at", "dd/MM/yyyy").alias("order_date"),
    )


def outbox_messages(confirmations: DataFrame, admin_email: str) -> DataFrame:
    """Turn confirmation records into outbox rows, one per recipient (the
    shop's admin address and the buyer)."""
    subject = F.concat(F.lit("Order "), F.col("order_number"), F.lit(" "), F.col("subject_word"))
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Order "), F.col("order_number"), F.lit(" is "), F.col("status_label"), F.lit(".")),
        F.concat(F.lit("Ship to: "), F.col("address_line")),
        F.concat(F.lit("Lines: "), F.col("line_count").cast("string"), F.lit(", total "), F.col("total_text")),
        F.concat(F.lit("Placed on "), F.col("order_date")),
    )
    recipients = F.array(
        F.struct(F.lit("admin").alias("role"), F.lit(admin_email).alias("address")),
        F.struct(F.lit("buyer").alias("role"), F.col("to_email").alias("address")),
    )
    return (confirmations.select("order_id", subject.alias("subject"), body.alias("body"),
                                 F.col("status_color"), F.explode(recipients).alias("r"))
            .filter(F.col("r.address").isNotNull())
            .select("order_id", F.col("r.role").alias("recipient_role"),
                    F.col("r.address").alias("recipient"), "subject", "body", "status_color"))


def write_outbox(messages: DataFrame, path: str) -> str:
    """Append outbox rows to a Parquet table; sending is another system's job."""
    messages.write.mode("append").parquet(path)
    return path


USER_ORDERS_SQL = """
WITH lc AS (SELECT order_id, count(*) AS c FROM order_items GROUP BY order_id)
SELECT o.user_id, CAST(o.rk AS INTEGER) AS rank, o.id, o.order_number, o.status, o.total_amount, o.created_at,
       CAST(coalesce(lc.c, 0) AS BIGINT) AS item_count
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS rk
      FROM shop_orders) o
LEFT JOIN lc ON lc.order_id = o.id
WHERE o.rk <= 10
"""

SEARCH_ORDERS_SQL = """
WITH lc AS (SELECT order_id, count(*) AS c FROM order_items GROUP BY order_id),
     m AS (SELECT o.*, u.name AS customer_name, u.email AS customer_email
           FROM shop_orders o LEFT JOIN users u ON u.id = o.user_id
           WHERE o.status = 'shipped' AND (o.order_number ILIKE '%example.net%'
                 OR coalesce(u.name ILIKE '%example.net%', false) OR coalesce(u.email ILIKE '%example.net%', false))),
     r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS rk FROM m)
SELECT CAST(rk AS INTEGER) AS rank, r.id, order_number, status, total_amount, created_at, customer_name,
       customer_email, CAST(coalesce(lc.c, 0) AS BIGINT) AS item_count
FROM r LEFT JOIN lc ON lc.order_id = r.id WHERE rk <= 20
"""

CUSTOMER_SPEND_SQL = """
WITH s AS (SELECT user_id, count(*) AS c, sum(total_amount) AS t FROM shop_orders GROUP BY user_id),
     m AS (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS rk FROM users
           WHERE role = 'customer' AND (name ILIKE '%ka%' OR email ILIKE '%ka%' OR coalesce(phone ILIKE '%ka%', false)))
SELECT CAST(rk AS INTEGER) AS rank, m.id, m.name, m.email, m.role, m.status, m.created_at,
       CAST(coalesce(s.c, 0) AS BIGINT) AS total_orders, CAST(s.t AS DECIMAL(20,2)) AS total_spent
FROM m LEFT JOIN s ON s.user_id = m.id WHERE rk <= 20
"""

USER_PROFILES_SQL = """
SELECT id, name, email, role, phone, address, city, state, zip_code, birthdate FROM users
"""

ORDER_CONFIRMATIONS_SQL = """
WITH lc AS (SELECT order_id, count(*) AS c FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, o.order_number, u.email AS to_email,
       CASE WHEN o.status = 'pending' THEN 'Received' ELSE 'Updated' END AS subject_word,
       upper(o.status) AS status_label,
       CASE lower(o.status) WHEN 'pending' THEN '#FFA500' WHEN 'processing' THEN '#0088FF'
            WHEN 'shipped' THEN '#00AA88' WHEN 'delivered' THEN '#00CC00' WHEN 'cancelled' THEN '#FF0000'
            ELSE '#808080' END AS status_color,
       o.shipping_address || ', ' || o.shipping_city || ', ' || o.shipping_state || ' ' || o.shipping_zip_code AS address_line,
       CAST(coalesce(lc.c, 0) AS BIGINT) AS line_count,
       CAST(o.total_amount AS VARCHAR) AS total_text,
       strftime(o.created_at, '%d/%m/%Y') AS order_date
FROM shop_orders o LEFT JOIN users u ON u.id = o.user_id LEFT JOIN lc ON lc.order_id = o.id
"""

ORDER_DETAIL_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, id) AS image FROM product_images WHERE is_primary GROUP BY product_id),
     it AS (SELECT oi.order_id,
                   list({'line_id': oi.id, 'product_id': oi.product_id, 'product_name': p.name,
                         'sold_name': oi.product_name, 'product_price': oi.product_price, 'quantity': oi.quantity,
                         'total_price': oi.total_price, 'image': img.image} ORDER BY oi.id) AS items
            FROM order_items oi LEFT JOIN products p ON p.id = oi.product_id
            LEFT JOIN img ON img.product_id = oi.product_id GROUP BY oi.order_id)
SELECT o.id, o.order_number, o.user_id, o.status, o.total_amount, o.created_at, coalesce(it.items, []) AS items
FROM shop_orders o LEFT JOIN it ON it.order_id = o.id
"""

CUSTOMER_DETAIL_SQL = """
WITH lc AS (SELECT order_id, count(*) AS c FROM order_items GROUP BY order_id),
     ro AS (SELECT user_id, list({'order_id': id, 'status': status, 'total_amount': total_amount,
                                  'item_count': CAST(coalesce(c, 0) AS BIGINT)} ORDER BY rk) AS recent
            FROM (SELECT o.*, lc.c, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS rk
                  FROM shop_orders o LEFT JOIN lc ON lc.order_id = o.id)
            WHERE rk <= 10 GROUP BY user_id),
     wl AS (SELECT user_id, list(product_id ORDER BY created_at DESC NULLS LAST, id) AS w FROM wishlist GROUP BY user_id)
SELECT u.id, u.name, u.email, u.status, coalesce(ro.recent, []) AS recent_orders, coalesce(wl.w, []) AS wishlist
FROM users u LEFT JOIN ro ON ro.user_id = u.id LEFT JOIN wl ON wl.user_id = u.id
"""
