"""The request log as typed commands.

The log holds one row per write request: arrival number ``seq``, client time
``ts``, the signed-in ``actor_id``, the request ``kind`` and its JSON
``payload``.  Retried deliveries repeat a row, so every reader keeps one row
per ``seq``.  Payload fields are read as text first and typed afterwards, so a
number sent as a string (``"5"``) and one sent as a number (``5``) read alike,
and a wrong type becomes a failed check rather than a failed job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.materialize import share
from shoplake.session import scratch_path

S = T.StringType()

# Every request kind the shop accepts.
KNOWN_KINDS = (
    "cart.add", "cart.update", "cart.remove", "cart.clear", "cart.merge",
    "orders.create", "orders.status", "orders.cancel", "stock.move", "products.review",
    "wishlist.add", "wishlist.remove", "users.register", "users.profile", "users.status",
    "products.create", "products.update", "products.delete", "categories.create",
    "categories.update", "categories.delete", "blogs.create", "blogs.update", "blogs.delete",
    "newsletter.subscribe", "contact.submit", "upload.image", "checkout.quote", "checkout.settle",
)

# Kinds only an active admin may send.
ADMIN_KINDS = (
    "products.create", "products.update", "products.delete", "categories.create",
    "categories.update", "categories.delete", "orders.status", "users.status",
    "blogs.create", "blogs.update", "blogs.delete",
)


def _fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


ADDRESS = _fields("firstName", "lastName", "address", "city", "state", "zipCode", "phone", "email")
ORDER_ITEM = _fields("product", "name", "price", "quantity")
PRODUCT_BODY = T.StructType(
    [T.StructField(n, S) for n in ("id", "name", "description", "price", "original_price",
                                   "category_id", "stock", "badge", "status")]
    + [T.StructField("images", T.ArrayType(S)), T.StructField("features", T.ArrayType(S)),
       T.StructField("specifications", T.MapType(S, S))]
)
BLOG_BODY = T.StructType(
    [T.StructField(n, S) for n in ("id", "title", "content", "excerpt", "imageUrl", "author")]
    + [T.StructField("tags", T.ArrayType(S))]
)

# Payload schema per kind; scalars are text and typed by the jobs.
PAYLOADS: dict[str, T.StructType] = {
    "cart.add": _fields("productId", "quantity", "sessionId"),
    "cart.update": _fields("itemId", "quantity", "sessionId"),
    "cart.remove": _fields("itemId", "sessionId"),
    "cart.clear": _fields("sessionId"),
    "cart.merge": _fields("sessionId"),
    "orders.create": T.StructType([
        T.StructField("shippingAddress", ADDRESS),
        T.StructField("items", T.ArrayType(ORDER_ITEM)),
        T.StructField("deliveryMethod", S),
    ]),
    "orders.status": _fields("id", "status"),
    "orders.cancel": _fields("id"),
    "stock.move": _fields("eventId", "productId", "delta"),
    "products.review": _fields("productId", "rating", "review_text"),
    "wishlist.add": _fields("productId"),
    "wishlist.remove": _fields("productId", "clearAll"),
    "users.register": _fields("name", "email", "phone"),
    "users.profile": _fields("name", "phone", "address", "city", "state", "zip_code", "birthdate"),
    "users.status": _fields("id", "status"),
    "products.create": PRODUCT_BODY,
    "products.update": PRODUCT_BODY,
    "products.delete": _fields("id"),
    "categories.create": _fields("name", "description"),
    "categories.update": _fields("id", "name", "description"),
    "categories.delete": _fields("id"),
    "blogs.create": BLOG_BODY,
    "blogs.update": BLOG_BODY,
    "blogs.delete": _fields("id"),
    "newsletter.subscribe": _fields("email"),
    "contact.submit": _fields("name", "email", "subject", "message"),
    "upload.image": _fields("filename", "mimeType", "size"),
    "checkout.quote": _fields("sessionId", "shippingMethod"),
    "checkout.settle": _fields("orderId", "paymentMethod", "sessionId"),
}


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``seq``: retried deliveries are whole-row copies."""
    return log.dropDuplicates(["seq"])


def parses(payload) -> F.Column:
    """True when the payload is a complete JSON object."""
    return F.json_object_keys(payload).isNotNull()


def requests(log: DataFrame, kind: str | tuple[str, ...], schema: T.StructType | None = None) -> DataFrame:
    """Requests of exactly ``kind`` (or any of several kinds read with one
    ``schema``), one per seq, with ``ok`` (the payload is a
    JSON object), ``keys`` (its top-level keys) and ``p`` (the typed payload,
    all-null fields when it does not parse).  The result is materialized, so
    the log is scanned and parsed once however many branches read it."""
    kinds = (kind,) if isinstance(kind, str) else tuple(kind)
    schema = schema or PAYLOADS[kinds[0]]
    r = distinct_requests(log.filter(F.col("kind").isin(*kinds)))
    keys = F.json_object_keys("payload")
    parsed = r.select(
        "seq", "ts", "actor_id", "kind", "payload",
        keys.isNotNull().alias("ok"),
        F.coalesce(keys, F.array().cast("array<string>")).alias("keys"),
        F.from_json("payload", schema).alias("p"),
    )
    # Jobs read their requests in several branches; parse the log once.  The run's
    # own mark keeps Spark from answering a later job, which may find new log
    # files, from this one's cache.
    return share(parsed.withColumn("_run", F.lit(uuid.uuid4().hex))).drop("_run")


def has_key(name: str) -> F.Column:
    return F.array_contains(F.col("keys"), name)


def sorted_requests(log: DataFrame) -> DataFrame:
    """One row per distinct seq with ``state``: ``malformed`` when the payload
    is not a complete JSON object, ``unknown`` when the kind is not one the
    shop accepts (case matters), else ``ok``.  ``target`` names the table that the row
    belongs to, its kind or ``quarantine``.  The rows are written once to a new shared folder,
    apart by target, so that each table is read from its own files without another shuffle."""
    state = (F.when(~parses(F.col("payload")), "malformed")
             .when(~F.col("kind").isin(*KNOWN_KINDS), "unknown")
             .otherwise("ok"))
    rows = distinct_requests(log).withColumn("state", state)
    rows = rows.withColumn("target", F.when(F.col("state") == "ok", F.col("kind")).otherwise("quarantine"))
    path = scratch_path(log.sparkSession, "sorted-requests")
    rows.write.partitionBy("target").parquet(path)
    return log.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_states(rows: DataFrame) -> DataFrame:
    """What became of each of the ``sorted_requests``."""
    return rows.select("seq", "ts", "actor_id", "kind", "state")


def typed_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """One typed command table per known kind (payload fields as nested
    columns) of the ``sorted_requests``, plus ``quarantine`` holding malformed and unknown
    rows with their raw payload."""
    out = {}
    for kind, schema in PAYLOADS.items():
        out[kind] = rows.filter(F.col("target") == kind).select(
            "seq", "ts", "actor_id", F.from_json("payload", schema).alias("p")).select("seq", "ts", "actor_id", "p.*")
    out["quarantine"] = rows.filter("target = 'quarantine'").select("seq", "ts", "actor_id", "kind", "state", "payload")
    return out


def typed_commands(log: DataFrame) -> dict[str, DataFrame]:
    """The ``typed_tables`` of a request log."""
    return typed_tables(sorted_requests(log))


def write_commands(tables: dict[str, DataFrame], path: str) -> str:
    """Write each typed command table to ``path/<kind>``."""
    for kind, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{kind.replace('.', '_')}")
    return path
