"""Sales, stock and dashboard reports.

Each report aggregates the big tables (orders, order lines) down to one row
per product, category or status before joining anything, so joins run
against already-small inputs; one-row totals are combined with cross joins
of one-row frames, never of the tables themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.values import percent_change, wall_clock
from shoplake.operators.images import with_primary_image
from shoplake.operators.ranking import top_k
from shoplake.sources.tables import Store

STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
DEFAULT_AS_OF = dt.datetime(2024, 12, 15, 12, 0, 0)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side; each input has exactly one row,
    so the cross join is of constant size."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


def _active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "active")


def line_totals(order_items: DataFrame) -> DataFrame:
    """Per product: number of order lines and units sold (pre-aggregated, so the
    hot best-seller is combined map-side before the shuffle)."""
    return order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def dashboard_totals(store: Store) -> DataFrame:
    users = _active(store.users).agg(F.count(F.lit(1)).alias("total_users"))
    products = _active(store.products).agg(F.count(F.lit(1)).alias("total_products"))
    orders = store.shop_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
    )
    out = _one_row(users, products, orders)
    fanout = F.when(
        (F.col("total_users") > 0) & (F.col("total_products") > 0) & (F.col("total_orders") > 0),
        (F.col("total_revenue").cast("decimal(38,2)")
         * F.col("total_users").cast("decimal(20,0)")).cast("decimal(38,2)")
        * F.col("total_products").cast("decimal(20,0)"),
    )
    return out.select(
        "total_users", "total_products", "total_orders",
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        fanout.cast("decimal(38,2)").alias("total_revenue_fanout"),
    )


def orders_by_status(store: Store) -> DataFrame:
    return store.shop_orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
    )


def recent_orders(store: Store, n: int = 10) -> DataFrame:
    o = store.shop_orders
    newest = top_k(o.select("id", "order_number", "total_amount", "status", "created_at", "user_id"),
                   [F.col("created_at").desc_nulls_last(), F.col("id").asc()], n)
    u = store.users.select(F.col("id").alias("_uid"), F.col("name").alias("customer_name"),
                           F.col("email").alias("customer_email"))
    return newest.join(u, newest["user_id"] == u["_uid"], "left").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("id")).select(
        "id", "order_number", "total_amount", "status", "created_at", "customer_name", "customer_email"
    )


def top_products_by_quantity(store: Store, n: int = 5) -> DataFrame:
    p = _active(store.products).select("id", "name", "price")
    lines = line_totals(store.order_items)
    joined = p.join(lines, p["id"] == lines["product_id"], "left")
    ranked = top_k(joined, [F.col("units").desc_nulls_last(), F.col("id").asc()], n)
    return ranked.select(
        "id", "name", "price",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.col("units").cast("bigint").alias("total_quantity"),
    )


def _active_counts_by_category(store: Store) -> DataFrame:
    return _active(store.products).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"), F.avg("price").alias("avg_price")
    )


def category_activity(store: Store) -> DataFrame:
    cats = _active(store.categories).select("id", "name")
    lines = line_totals(store.order_items)
    per_product = _active(store.products).select("id", "category_id").join(
        lines, F.col("id") == lines["product_id"], "left"
    )
    per_cat = per_product.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum(F.greatest(F.coalesce("line_count", F.lit(0)), F.lit(1))).alias("product_count_fanout"),
        F.sum(F.coalesce("line_count", F.lit(0))).alias("order_count"),
    )
    out = cats.join(per_cat, cats["id"] == per_cat["category_id"], "left")
    return out.select(
        "id", "name",
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
        F.coalesce("product_count_fanout", F.lit(0)).cast("bigint").alias("product_count_fanout"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
    )


def category_share(store: Store) -> DataFrame:
    cats = _active(store.categories).select("id", "name")
    counts = _active_counts_by_category(store)
    per_cat = cats.join(counts, cats["id"] == counts["category_id"], "left").select(
        "id", "name", F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count")
    )
    total = per_cat.agg(F.sum("product_count").alias("_total"))
    pct = F.try_divide(F.col("product_count").cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"),
                       F.col("_total").cast("decimal(20,0)"))
    return per_cat.crossJoin(F.broadcast(total)).select(
        "id", "name", "product_count",
        F.coalesce(F.round(pct, 2), F.lit(0)).cast("decimal(5,2)").alias("percentage"),
    )


def top_products_by_revenue(store: Store, n: int = 5) -> DataFrame:
    p = _active(store.products).select("id", "name", "price")
    units = store.order_items.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    joined = p.join(units, p["id"] == units["product_id"], "left").withColumn(
        "revenue", F.col("units").cast("decimal(20,0)") * F.col("price")
    )
    ranked = top_k(joined, [F.col("revenue").desc_nulls_last(), F.col("id").asc()], n)
    ranked = with_primary_image(ranked, store.product_images, few=True)
    # The join after the top-k may reorder its n rows; restore the ranking.
    return ranked.orderBy(F.col("revenue").desc_nulls_last(), F.col("id")).select(
        "id", "name",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        "image",
    )


def monthly_sales(store: Store, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12,
                  descending: bool = False) -> DataFrame:
    start = wall_clock(as_of) - F.expr(f"INTERVAL {int(months)} MONTHS")
    o = store.shop_orders.filter(F.col("created_at") >= start)
    out = o.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("sales"),
        F.count(F.lit(1)).alias("orders"),
    )
    return out.orderBy(F.col("month").desc() if descending else F.col("month").asc())


def period_overview(store: Store, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m0 = F.trunc(F.lit(as_of.date()), "month").cast("timestamp_ntz")
    m1 = F.add_months(F.trunc(F.lit(as_of.date()), "month"), -1).cast("timestamp_ntz")
    o = store.shop_orders
    cur = F.col("created_at") >= m0
    prev = (F.col("created_at") >= m1) & (F.col("created_at") < m0)
    orders = o.agg(
        F.coalesce(F.sum(F.when(cur, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("rev"),
        F.coalesce(F.sum(F.when(prev, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("rev_prev"),
        F.count_if(cur).alias("ord"),
        F.count_if(prev).alias("ord_prev"),
    )
    users = store.users.filter((F.col("role") == "customer") & (F.col("status") == "active")).agg(
        F.count(F.lit(1)).alias("usr"), F.count_if(F.col("created_at") < m0).alias("usr_prev")
    )
    products = _active(store.products).agg(
        F.count(F.lit(1)).alias("prd"), F.count_if(F.col("created_at") < m0).alias("prd_prev")
    )
    row = _one_row(orders, users, products)
    return row.select(
        F.col("rev").alias("total_revenue"),
        percent_change(F.col("rev"), F.col("rev_prev")).alias("revenue_change"),
        F.col("ord").cast("bigint").alias("total_orders"),
        percent_change(F.col("ord").cast("decimal(20,0)"), F.col("ord_prev").cast("decimal(20,0)")).alias("order_change"),
        F.col("usr").cast("bigint").alias("total_users"),
        percent_change(F.col("usr").cast("decimal(20,0)"), F.col("usr_prev").cast("decimal(20,0)")).alias("user_change"),
        F.col("prd").cast("bigint").alias("total_products"),
        percent_change(F.col("prd").cast("decimal(20,0)"), F.col("prd_prev").cast("decimal(20,0)")).alias("product_change"),
    )


def _status_counts(zero_when_empty: bool) -> list[Column]:
    cols = []
    for s in STATUSES:
        hit = F.col("status") == s
        if zero_when_empty:
            cols.append(F.count_if(hit).cast("bigint").alias(f"{s}_orders"))
        else:
            cols.append(F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias(f"{s}_orders"))
    return cols


def order_status_summary(store: Store) -> DataFrame:
    return store.shop_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        *_status_counts(zero_when_empty=False),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
    )


def order_value_summary(store: Store) -> DataFrame:
    return store.shop_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        *_status_counts(zero_when_empty=True),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.avg("total_amount").cast("decimal(14,6)").alias("avg_order_value"),
    )


def inventory_summary(store: Store) -> DataFrame:
    p = store.products
    return p.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("status") == "active").cast("bigint").alias("active_products"),
        F.count_if(F.col("status") == "inactive").cast("bigint").alias("inactive_products"),
        F.count_if(F.col("stock") == 0).cast("bigint").alias("out_of_stock"),
        F.count_if(F.col("stock").between(1, 9)).cast("bigint").alias("low_stock"),
        F.avg("price").cast("decimal(14,6)").alias("avg_price"),
        F.sum("stock").cast("bigint").alias("total_stock"),
    )


def category_avg_price(store: Store) -> DataFrame:
    cats = _active(store.categories).select("id", "name")
    counts = _active_counts_by_category(store)
    out = cats.join(counts, cats["id"] == counts["category_id"], "left")
    return out.select(
        "id", "name",
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
        F.col("avg_price").cast("decimal(14,6)").alias("avg_price"),
    ).orderBy(F.col("product_count").desc(), F.col("id"))


def top_rated_products(store: Store, n: int = 10) -> DataFrame:
    p = _active(store.products).filter(F.col("rating") > 0)
    return top_k(p, [F.col("rating").desc(), F.col("reviews_count").desc_nulls_last(), F.col("id")], n).select(
        "id", "name", "price", "rating", "reviews_count"
    )


def top_customers(store: Store, n: int = 10) -> DataFrame:
    users = store.users.filter(F.col("role") == "customer").select("id", "name", "email")
    spend = store.shop_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_spent")
    )
    joined = users.join(spend, users["id"] == spend["user_id"], "left")
    return top_k(joined, [F.col("total_spent").desc_nulls_last(), F.col("id")], n).select(
        "id", "name", "email",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
    )


def quick_stats(store: Store, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    since = wall_clock(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    customers = store.users.filter((F.col("role") == "customer") & (F.col("status") == "active")).agg(
        F.count(F.lit(1)).alias("total_customers"))
    products = _active(store.products).agg(F.count(F.lit(1)).alias("total_products"))
    orders = store.shop_orders.agg(
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending_orders"),
        F.sum(F.when(F.col("created_at") >= since, F.col("total_amount"))).cast("decimal(20,2)").alias("monthly_revenue"),
    )
    return _one_row(customers, products, orders)


def recent_activity(store: Store, each: int = 5, n: int = 10) -> DataFrame:
    orders = top_k(store.shop_orders, [F.col("created_at").desc_nulls_last(), F.col("id")], each).select(
        F.lit("order").alias("type"), F.col("id").alias("source_id"),
        F.col("order_number").alias("identifier"), "created_at",
        F.col("total_amount").alias("value"), F.lit(0).alias("_kind"),
    )
    users = top_k(store.users.filter(F.col("role") == "customer"),
                  [F.col("created_at").desc_nulls_last(), F.col("id")], each).select(
        F.lit("user").alias("type"), F.col("id").alias("source_id"),
        F.col("email").alias("identifier"), "created_at",
        F.lit(None).cast("decimal(10,2)").alias("value"), F.lit(1).alias("_kind"),
    )
    feed = orders.unionByName(users)
    return top_k(feed, [F.col("created_at").desc_nulls_last(), F.col("_kind"), F.col("source_id")], n).drop("_kind")


def low_stock(store: Store, threshold: int = 10, n: int = 10) -> DataFrame:
    p = _active(store.products).filter(F.col("stock") < threshold)
    return top_k(p, [F.col("stock"), F.col("id")], n).select("id", "name", "stock", "price")


# Expected results as DuckDB SQL, one statement per report, used by the tests.
DASHBOARD_TOTALS_SQL = """
WITH u AS (SELECT count(*) AS n FROM users WHERE status = 'active'),
     p AS (SELECT count(*) AS n FROM products WHERE status = 'active'),
     o AS (SELECT count(*) AS n, sum(total_amount) AS rev FROM shop_orders)
SELECT CAST(u.n AS BIGINT) AS total_users, CAST(p.n AS BIGINT) AS total_products,
       CAST(o.n AS BIGINT) AS total_orders, CAST(o.rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN u.n > 0 AND p.n > 0 AND o.n > 0 THEN o.rev * u.n * p.n END AS DECIMAL(38,2)) AS total_revenue_fanout
FROM u, p, o
"""

ORDERS_BY_STATUS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM shop_orders GROUP BY status
"""

RECENT_ORDERS_SQL = """
SELECT o.id, o.order_number, o.total_amount, o.status, o.created_at,
       u.name AS customer_name, u.email AS customer_email
FROM (SELECT * FROM shop_orders ORDER BY created_at DESC NULLS LAST, id LIMIT 10) o
LEFT JOIN users u ON u.id = o.user_id
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = """
WITH l AS (SELECT product_id, count(*) AS c, sum(quantity) AS q FROM order_items GROUP BY product_id)
SELECT p.id, p.name, p.price, CAST(coalesce(l.c, 0) AS BIGINT) AS order_count,
       CAST(l.q AS BIGINT) AS total_quantity
FROM products p LEFT JOIN l ON l.product_id = p.id
WHERE p.status = 'active'
ORDER BY l.q DESC NULLS LAST, p.id LIMIT 5
"""

CATEGORY_ACTIVITY_SQL = """
WITH l AS (SELECT product_id, count(*) AS c FROM order_items GROUP BY product_id),
     pc AS (SELECT p.category_id, count(*) AS pc, sum(greatest(coalesce(l.c, 0), 1)) AS fan,
                   sum(coalesce(l.c, 0)) AS oc
            FROM products p LEFT JOIN l ON l.product_id = p.id
            WHERE p.status = 'active' GROUP BY p.category_id)
SELECT c.id, c.name, CAST(coalesce(pc.pc, 0) AS BIGINT) AS product_count,
       CAST(coalesce(pc.fan, 0) AS BIGINT) AS product_count_fanout,
       CAST(coalesce(pc.oc, 0) AS BIGINT) AS order_count
FROM categories c LEFT JOIN pc ON pc.category_id = c.id
WHERE c.status = 'active'
"""

CATEGORY_SHARE_SQL = """
WITH pc AS (SELECT c.id, c.name, (SELECT count(*) FROM products p WHERE p.category_id = c.id AND p.status = 'active') AS n
            FROM categories c WHERE c.status = 'active'),
     t AS (SELECT sum(n) AS total FROM pc)
SELECT id, name, CAST(n AS BIGINT) AS product_count,
       CAST(CASE WHEN total = 0 THEN 0
                 ELSE (n * 10000 * 2 + total) // (total * 2) / 100.0 END AS DECIMAL(5,2)) AS percentage
FROM pc, t
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH u AS (SELECT product_id, sum(quantity) AS q FROM order_items GROUP BY product_id),
     img AS (SELECT product_id, arg_min(image_url, id) AS image FROM product_images WHERE is_primary GROUP BY product_id),
     r AS (SELECT p.id, p.name, u.q, u.q * p.price AS rev FROM products p LEFT JOIN u ON u.product_id = p.id
           WHERE p.status = 'active' ORDER BY rev DESC NULLS LAST, p.id LIMIT 5)
SELECT r.id, r.name, CAST(coalesce(r.q, 0) AS BIGINT) AS sales,
       CAST(coalesce(r.rev, 0) AS DECIMAL(31,2)) AS revenue, img.image
FROM r LEFT JOIN img ON img.product_id = r.id
"""

MONTHLY_SALES_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales,
       CAST(count(*) AS BIGINT) AS orders
FROM shop_orders WHERE created_at >= TIMESTAMP '2023-12-15 12:00:00'
GROUP BY 1
"""

PERIOD_OVERVIEW_SQL = """
WITH o AS (SELECT coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMP '2024-12-01'), 0) AS rev,
                  coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMP '2024-11-01' AND created_at < TIMESTAMP '2024-12-01'), 0) AS rev_prev,
                  count(*) FILTER (WHERE created_at >= TIMESTAMP '2024-12-01') AS ord,
                  count(*) FILTER (WHERE created_at >= TIMESTAMP '2024-11-01' AND created_at < TIMESTAMP '2024-12-01') AS ord_prev
           FROM shop_orders),
     u AS (SELECT count(*) AS usr, count(*) FILTER (WHERE created_at < TIMESTAMP '2024-12-01') AS usr_prev
           FROM users WHERE role = 'customer' AND status = 'active'),
     p AS (SELECT count(*) AS prd, count(*) FILTER (WHERE created_at < TIMESTAMP '2024-12-01') AS prd_prev
           FROM products WHERE status = 'active')
SELECT CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN rev_prev = 0 THEN 0 ELSE round((rev - rev_prev) * 100 / rev_prev, 2) END AS DECIMAL(20,2)) AS revenue_change,
       CAST(ord AS BIGINT) AS total_orders,
       CAST(CASE WHEN ord_prev = 0 THEN 0 ELSE round(CAST(ord - ord_prev AS DECIMAL(38,10)) * 100 / ord_prev, 2) END AS DECIMAL(20,2)) AS order_change,
       CAST(usr AS BIGINT) AS total_users,
       CAST(CASE WHEN usr_prev = 0 THEN 0 ELSE round(CAST(usr - usr_prev AS DECIMAL(38,10)) * 100 / usr_prev, 2) END AS DECIMAL(20,2)) AS user_change,
       CAST(prd AS BIGINT) AS total_products,
       CAST(CASE WHEN prd_prev = 0 THEN 0 ELSE round(CAST(prd - prd_prev AS DECIMAL(38,10)) * 100 / prd_prev, 2) END AS DECIMAL(20,2)) AS product_change
FROM o, u, p
"""

ORDER_STATUS_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending_orders,
       CAST(sum(CASE WHEN status = 'processing' THEN 1 ELSE 0 END) AS BIGINT) AS processing_orders,
       CAST(sum(CASE WHEN status = 'shipped' THEN 1 ELSE 0 END) AS BIGINT) AS shipped_orders,
       CAST(sum(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(sum(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders
"""

ORDER_VALUE_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending_orders,
       CAST(count(*) FILTER (WHERE status = 'processing') AS BIGINT) AS processing_orders,
       CAST(count(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped_orders,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(avg(total_amount) AS DECIMAL(14,6)) AS avg_order_value
FROM shop_orders
"""

INVENTORY_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_products,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_products,
       CAST(count(*) FILTER (WHERE status = 'inactive') AS BIGINT) AS inactive_products,
       CAST(count(*) FILTER (WHERE stock = 0) AS BIGINT) AS out_of_stock,
       CAST(count(*) FILTER (WHERE stock BETWEEN 1 AND 9) AS BIGINT) AS low_stock,
       CAST(avg(price) AS DECIMAL(14,6)) AS avg_price,
       CAST(sum(stock) AS BIGINT) AS total_stock
FROM products
"""

CATEGORY_AVG_PRICE_SQL = """
SELECT c.id, c.name, CAST(count(p.id) AS BIGINT) AS product_count, CAST(avg(p.price) AS DECIMAL(14,6)) AS avg_price
FROM categories c LEFT JOIN products p ON p.category_id = c.id AND p.status = 'active'
WHERE c.status = 'active' GROUP BY c.id, c.name
"""

TOP_RATED_PRODUCTS_SQL = """
SELECT id, name, price, rating, reviews_count FROM products
WHERE status = 'active' AND rating > 0
ORDER BY rating DESC, reviews_count DESC NULLS LAST, id LIMIT 10
"""

TOP_CUSTOMERS_SQL = """
WITH s AS (SELECT user_id, count(*) AS c, sum(total_amount) AS t FROM shop_orders GROUP BY user_id)
SELECT u.id, u.name, u.email, CAST(coalesce(s.c, 0) AS BIGINT) AS order_count, CAST(s.t AS DECIMAL(20,2)) AS total_spent
FROM users u LEFT JOIN s ON s.user_id = u.id WHERE u.role = 'customer'
ORDER BY s.t DESC NULLS LAST, u.id LIMIT 10
"""

QUICK_STATS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM users WHERE role = 'customer' AND status = 'active') AS total_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM products WHERE status = 'active') AS total_products,
       (SELECT CAST(count(*) AS BIGINT) FROM shop_orders WHERE status = 'pending') AS pending_orders,
       (SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) FROM shop_orders
         WHERE created_at >= TIMESTAMP '2024-11-15 12:00:00') AS monthly_revenue
"""

RECENT_ACTIVITY_SQL = """
WITH o AS (SELECT 'order' AS type, id AS source_id, order_number AS identifier, created_at,
                  total_amount AS value, 0 AS k
           FROM shop_orders ORDER BY created_at DESC NULLS LAST, id LIMIT 5),
     u AS (SELECT 'user' AS type, id AS source_id, email AS identifier, created_at,
                  CAST(NULL AS DECIMAL(10,2)) AS value, 1 AS k
           FROM users WHERE role = 'customer' ORDER BY created_at DESC NULLS LAST, id LIMIT 5)
SELECT type, source_id, identifier, created_at, value
FROM (SELECT * FROM o UNION ALL SELECT * FROM u)
ORDER BY created_at DESC NULLS LAST, k, source_id LIMIT 10
"""

LOW_STOCK_SQL = """
SELECT id, name, stock, price FROM products
WHERE status = 'active' AND stock < 10 ORDER BY stock, id LIMIT 10
"""
