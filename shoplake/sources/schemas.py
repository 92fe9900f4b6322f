"""Declared schemas of the shop tables.

Every table is read under one of these schemas; nothing is inferred.  Money
is ``decimal(10,2)``, times are ``timestamp_ntz`` (UTC wall clock) and keys
are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(
    ("id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("email", T.StringType(), False),
    ("role", T.StringType(), True),
    ("phone", T.StringType(), True),
    ("address", T.StringType(), True),
    ("city", T.StringType(), True),
    ("state", T.StringType(), True),
    ("zip_code", T.StringType(), True),
    ("birthdate", T.DateType(), True),
    ("status", T.StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

CATEGORIES = _struct(
    ("id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("description", T.StringType(), True),
    ("status", T.StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

PRODUCTS = _struct(
    ("id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("description", T.StringType(), True),
    ("price", MONEY, False),
    ("original_price", MONEY, True),
    ("category_id", T.LongType(), False),
    ("stock", T.IntegerType(), True),
    ("rating", T.DecimalType(3, 2), True),
    ("reviews_count", T.IntegerType(), True),
    ("badge", T.StringType(), True),
    ("status", T.StringType(), True),
    ("slug", T.StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

PRODUCT_IMAGES = _struct(
    ("id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("image_url", T.StringType(), False),
    ("is_primary", T.BooleanType(), True),
    ("display_order", T.IntegerType(), True),
    ("created_at", TS, True),
)

PRODUCT_SPECIFICATIONS = _struct(
    ("id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("spec_key", T.StringType(), False),
    ("spec_value", T.StringType(), False),
    ("created_at", TS, True),
)

PRODUCT_FEATURES = _struct(
    ("id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("feature_text", T.StringType(), False),
    ("display_order", T.IntegerType(), True),
    ("created_at", TS, True),
)

SHOP_ORDERS = _struct(
    ("id", T.LongType(), False),
    ("order_number", T.StringType(), False),
    ("user_id", T.LongType(), False),
    ("status", T.StringType(), True),
    ("subtotal", MONEY, False),
    ("shipping_cost", MONEY, True),
    ("tax_amount", MONEY, True),
    ("total_amount", MONEY, False),
    ("shipping_address", T.StringType(), False),
    ("shipping_city", T.StringType(), False),
    ("shipping_state", T.StringType(), False),
    ("shipping_zip_code", T.StringType(), False),
    ("shipping_method", T.StringType(), True),
    ("delivery_notes", T.StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

ORDER_ITEMS = _struct(
    ("id", T.LongType(), False),
    ("order_id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("product_name", T.StringType(), False),
    ("product_price", MONEY, False),
    ("quantity", T.IntegerType(), False),
    ("total_price", MONEY, False),
    ("created_at", TS, True),
)

PRODUCT_REVIEWS = _struct(
    ("id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("user_id", T.LongType(), False),
    ("rating", T.IntegerType(), False),
    ("review_text", T.StringType(), True),
    ("status", T.StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

WISHLIST = _struct(
    ("id", T.LongType(), False),
    ("user_id", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("created_at", TS, True),
)

CART_SESSIONS = _struct(
    ("id", T.LongType(), False),
    ("session_id", T.StringType(), False),
    ("user_id", T.LongType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

CART_ITEMS = _struct(
    ("id", T.LongType(), False),
    ("session_id", T.StringType(), False),
    ("product_id", T.LongType(), False),
    ("quantity", T.IntegerType(), False),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

COMMAND_LOG = _struct(
    ("seq", T.LongType(), False),
    ("ts", TS, False),
    ("actor_id", T.LongType(), True),
    ("kind", T.StringType(), False),
    ("payload", T.StringType(), False),
)

PAYMENTS = _struct(
    ("id", T.LongType(), False),
    ("order_id", T.LongType(), False),
    ("payment_method", T.StringType(), False),
    ("transaction_id", T.StringType(), True),
    ("amount", MONEY, False),
    ("status", T.StringType(), True),
    ("payment_details", T.StringType(), True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
)

# The twelve tables a shop snapshot holds, in load order.
SHOP_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "product_images": PRODUCT_IMAGES,
    "product_specifications": PRODUCT_SPECIFICATIONS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "product_reviews": PRODUCT_REVIEWS,
    "wishlist": WISHLIST,
    "cart_sessions": CART_SESSIONS,
    "cart_items": CART_ITEMS,
    "command_log": COMMAND_LOG,
}

# Tables a snapshot may carry beyond the twelve; absent ones load empty.
EXTRA_TABLES: dict[str, T.StructType] = {
    "product_features": PRODUCT_FEATURES,
    "payments": PAYMENTS,
}

ALL_TABLES: dict[str, T.StructType] = {**SHOP_TABLES, **EXTRA_TABLES}
