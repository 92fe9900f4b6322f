"""What customers come back for: repeat orders by cohort and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.plans.carts import first_sessions
from shoplake.sources.tables import Store


def customer_cohorts(store: Store) -> DataFrame:
    """Customers grouped by the month of their first order: how many order in each later
    month, and what they spend.  Orders are first summed per customer and month, so
    a customer with very many orders weighs no more than any other."""
    month = F.trunc("created_at", "month")
    monthly = store.shop_orders.filter("created_at is not null").groupBy("user_id", month.alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    monthly = monthly.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "first").cast("int")
    cells = monthly.groupBy("first", later.alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    # One row per cohort and month: every customer of a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return cells.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort"), "months_later", "customers", "orders", "revenue", "cohort_size")


def cart_reminders(store: Store) -> DataFrame:
    """For every active customer, the products in their cart that they have not ordered
    since they put them there, at today's prices."""
    users = store.users.filter("status = 'active'").select(F.col("id").alias("user_id"), "email")
    products = store.products.filter("status = 'active'").select(F.col("id").alias("product_id"), "price")
    lines = store.cart_items.select("session_id", "product_id", "quantity", F.col("created_at").alias("added"))
    lines = lines.join(first_sessions(store), "session_id").join(users, "user_id").join(products, "product_id")

    # Only orders of these customers since their oldest line can matter.
    since = lines.groupBy("user_id").agg(F.min("added").alias("since"))
    orders = store.shop_orders.select(F.col("id").alias("order_id"), "user_id", F.col("created_at").alias("ordered"))
    orders = orders.join(since, "user_id").filter("ordered >= since").select("order_id", "user_id", "ordered")
    bought = store.order_items.select("order_id", "product_id").join(orders, "order_id").groupBy("user_id", "product_id").agg(F.max("ordered").alias("ordered"))

    left = lines.join(bought, ["user_id", "product_id"], "left").filter("ordered is null or added is null or ordered < added")
    return left.groupBy("user_id", "email").agg(
        F.sort_array(F.collect_set("product_id")).alias("product_ids"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(20,2)").alias("total"), F.max("added").alias("last_added"))


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT user_id, date_trunc('month', created_at) AS m, total_amount,
                  min(date_trunc('month', created_at)) OVER (PARTITION BY user_id) AS f
           FROM shop_orders WHERE created_at IS NOT NULL)
SELECT strftime(f, '%Y-%m') AS cohort, CAST(date_diff('month', f, m) AS INTEGER) AS months_later,
       count(DISTINCT user_id) AS customers, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       (SELECT count(DISTINCT user_id) FROM o c WHERE c.f = o.f) AS cohort_size
FROM o GROUP BY f, m
"""

CART_REMINDERS_SQL = """
WITH s AS (SELECT user_id, arg_min(session_id, id) AS session_id FROM cart_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
     l AS (SELECT u.id AS user_id, u.email, c.product_id, c.quantity, c.created_at, p.price
           FROM cart_items c JOIN s ON s.session_id = c.session_id JOIN users u ON u.id = s.user_id AND u.status = 'active'
           JOIN products p ON p.id = c.product_id AND p.status = 'active')
SELECT user_id, email, list_sort(list(DISTINCT product_id)) AS product_ids,
       CAST(sum(price * quantity) AS DECIMAL(20,2)) AS total, max(created_at) AS last_added
FROM l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN order_items i ON i.order_id = o.id
                         WHERE o.user_id = l.user_id AND i.product_id = l.product_id AND o.created_at >= l.created_at)
GROUP BY user_id, email
"""
