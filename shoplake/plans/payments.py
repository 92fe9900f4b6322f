"""What orders cost and how they were paid: receipts and the money check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.nesting import attach, ordered_children
from shoplake.plans.changes.checkout import settlements
from shoplake.sources.tables import Store

LINE_STRUCT = "struct<product_name:string,quantity:int,product_price:decimal(10,2),total_price:decimal(10,2)>"


def order_receipts(store: Store) -> DataFrame:
    """Every order with its lines as sold, by line id, and its first payment."""
    lines = ordered_children(store.order_items, "order_id", [F.col("id")],
                             F.struct("product_name", "quantity", "product_price", "total_price"), "lines")
    first = settlements(store).groupBy("order_id").agg(
        F.min_by(F.struct("payment_method", "amount", "status"), "seq").alias("_pay"))
    orders = store.shop_orders.select(F.col("id").alias("order_id")).join(first, "order_id", "left")
    orders = attach(orders, lines, "order_id", "order_id", "lines", F.array().cast(f"array<{LINE_STRUCT}>"))
    return orders.select("order_id", "lines", F.col("_pay.payment_method"),
                         F.col("_pay.amount").alias("payment_amount"), F.col("_pay.status").alias("payment_status"))


def reconcile_orders(store: Store) -> DataFrame:
    """Gaps between each order's header, lines and payments.  Lines are summed before
    the join, and orders known only from their lines are listed too."""
    money = "decimal(20,2)"
    wrong = ~F.col("total_price").eqNullSafe((F.col("product_price") * F.col("quantity")))
    lines = store.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(wrong).alias("_wrong"), F.sum("total_price").alias("_sum"))
    paid = settlements(store).groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    headers = store.shop_orders.select(
        F.col("id").alias("order_id"), F.lit(True).alias("_header"), "subtotal", "total_amount",
        (F.col("subtotal") + F.coalesce("shipping_cost", F.lit(0)) + F.coalesce("tax_amount", F.lit(0))).alias("_parts"))
    both = headers.join(paid, "order_id", "left").join(lines, "order_id", "full")
    total = F.coalesce("_sum", F.lit(0))
    return both.select(
        "order_id", F.col("_header").isNotNull().alias("has_header"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("_wrong", F.lit(0)).cast("bigint").alias("wrong_lines"),
        total.cast(money).alias("lines_total"),
        (F.col("subtotal") - total).cast(money).alias("subtotal_gap"),
        (F.col("total_amount") - F.col("_parts")).cast(money).alias("total_gap"),
        (F.col("total_amount") - F.coalesce("_paid", F.lit(0))).cast(money).alias("balance"))


_SETTLED = """
WITH s AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(payload) THEN payload END AS body
           FROM command_log WHERE kind = 'checkout.settle'),
     pay AS (SELECT s.seq, o.id AS order_id, json_extract_string(body, '$.paymentMethod') AS method, o.total_amount AS amount
             FROM s JOIN shop_orders o ON o.id = TRY_CAST(json_extract_string(body, '$.orderId') AS BIGINT)
             WHERE json_type(body, '$.paymentMethod') = 'VARCHAR')
"""

ORDER_RECEIPTS_SQL = f"""{_SETTLED},
     first AS (SELECT order_id, arg_min(method, seq) AS method, arg_min(amount, seq) AS amount FROM pay GROUP BY order_id),
     l AS (SELECT order_id, list({{'product_name': product_name, 'quantity': quantity, 'product_price': product_price,
                                  'total_price': total_price}} ORDER BY id) AS lines FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, coalesce(l.lines, []) AS lines, f.method AS payment_method, f.amount AS payment_amount,
       CASE WHEN f.order_id IS NOT NULL THEN 'pending' END AS payment_status
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id LEFT JOIN first f ON f.order_id = o.id
"""

RECONCILE_ORDERS_SQL = f"""{_SETTLED},
     paid AS (SELECT order_id, sum(amount) AS paid FROM pay GROUP BY order_id),
     l AS (SELECT order_id, count(*) AS n, count(*) FILTER (total_price <> product_price * quantity) AS wrong,
                  sum(total_price) AS total FROM order_items GROUP BY order_id)
SELECT coalesce(o.id, l.order_id) AS order_id, o.id IS NOT NULL AS has_header, coalesce(l.n, 0) AS line_count,
       coalesce(l.wrong, 0) AS wrong_lines, CAST(coalesce(l.total, 0) AS DECIMAL(20,2)) AS lines_total,
       CAST(o.subtotal - coalesce(l.total, 0) AS DECIMAL(20,2)) AS subtotal_gap,
       CAST(o.total_amount - (o.subtotal + coalesce(o.shipping_cost, 0) + coalesce(o.tax_amount, 0)) AS DECIMAL(20,2)) AS total_gap,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(20,2)) AS balance
FROM shop_orders o FULL JOIN l ON l.order_id = o.id LEFT JOIN paid p ON p.order_id = o.id
"""
