"""Data-quality jobs: request validation and authorization, table constraint
and reference audits, slugs, canonical emails, upload screening and cascade
deletes.  Each is a whole-table job; per-row checks are built-in column
expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.text import (is_blank, normalize_email, slugify, strip, valid_email,
                                     valid_iso_date, valid_phone, valid_url)
from shoplake.functions.values import INT_TEXT, NUMBER_TEXT
from shoplake.plans.changes.orders import epoch_millis
from shoplake.sources.commands import ADMIN_KINDS, KNOWN_KINDS, PAYLOADS, distinct_requests
from shoplake.sources.tables import Store


# -- request validation -------------------------------------------------------

def _union_payload_schema() -> T.StructType:
    fields: dict[str, T.DataType] = {}
    for schema in PAYLOADS.values():
        for f in schema.fields:
            fields.setdefault(f.name, f.dataType)
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


def _p(name: str) -> Column:
    return F.col("p")[name]


def _present(name: str) -> Column:
    return _p(name).isNotNull()


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(INT_TEXT), F.lit(False))


def _is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER_TEXT), F.lit(False))


def _num(c: Column) -> Column:
    return F.when(_is_number(c), c.try_cast("decimal(38,10)"))


def not_blank(field: str) -> tuple[str, str, Column]:
    return (field, "required", is_blank(_p(field)))


def integer(field: str) -> tuple[str, str, Column]:
    return (field, "integer", ~_is_int(_p(field)))


def qty(minimum: int) -> tuple[str, str, Column]:
    return ("quantity", f"integer >= {minimum}",
            ~(_is_int(_p("quantity")) & F.coalesce(_num(_p("quantity")) >= minimum, F.lit(False))))


def _rules() -> dict[str, list[tuple[str, str, Column]]]:
    """Field rules per request kind as (field, rule, failed).  ``?`` fields are
    checked only when present."""
    name_ok = F.coalesce(F.length(strip(_p("name"))) >= 2, F.lit(False))
    product_create = [
        not_blank("name"), not_blank("description"),
        ("price", "number >= 0", ~F.coalesce(_num(_p("price")) >= 0, F.lit(False))),
        ("category_id", "integer >= 1", ~(_is_int(_p("category_id")) & F.coalesce(_num(_p("category_id")) >= 1, F.lit(False)))),
        ("stock", "integer >= 0", ~(_is_int(_p("stock")) & F.coalesce(_num(_p("stock")) >= 0, F.lit(False)))),
    ]
    product_patch = [
        ("name", "not empty", _present("name") & is_blank(_p("name"))),
        ("price", "number >= 0", _present("price") & ~F.coalesce(_num(_p("price")) >= 0, F.lit(False))),
        ("stock", "integer >= 0", _present("stock") & ~(_is_int(_p("stock")) & F.coalesce(_num(_p("stock")) >= 0, F.lit(False)))),
        ("status", "active or inactive", _present("status") & ~_p("status").isin("active", "inactive")),
    ]
    blog = [not_blank("title"), not_blank("content"),
            ("imageUrl", "url", _present("imageUrl") & ~valid_url(_p("imageUrl")))]
    blog_patch = [("title", "not empty", _present("title") & is_blank(_p("title"))),
                  ("content", "not empty", _present("content") & is_blank(_p("content"))),
                  ("imageUrl", "url", _present("imageUrl") & ~valid_url(_p("imageUrl")))]
    addr = F.col("p.shippingAddress")
    order = [(f, "required", is_blank(addr[f])) for f in
             ("firstName", "lastName", "address", "city", "state", "zipCode", "phone")]
    order += [not_blank("deliveryMethod"),
              ("items", "at least one", F.coalesce(F.size(_p("items")) < 1, F.lit(True)))]
    return {
        "users.register": [("name", "2+ characters", ~name_ok), ("email", "email", ~valid_email(_p("email"))),
                           ("phone", "mobile phone", _present("phone") & ~valid_phone(_p("phone")))],
        "users.profile": [("name", "2+ characters", _present("name") & ~name_ok),
                          ("phone", "mobile phone", _present("phone") & ~valid_phone(_p("phone"))),
                          ("birthdate", "ISO date", _present("birthdate") & ~valid_iso_date(_p("birthdate")))],
        "products.create": product_create,
        "products.update": product_patch,
        "products.review": [("rating", "integer 1 to 5", ~(_is_int(_p("rating")) & F.coalesce(_num(_p("rating")).between(1, 5), F.lit(False))))],
        "categories.create": [not_blank("name")],
        "categories.update": [("name", "not empty", _present("name") & is_blank(_p("name")))],
        "orders.create": order,
        "orders.status": [("status", "order status", ~F.coalesce(_p("status").isin(
            "pending", "processing", "shipped", "delivered", "cancelled"), F.lit(False)))],
        "users.status": [("status", "active or inactive", ~F.coalesce(_p("status").isin("active", "inactive"), F.lit(False)))],
        "cart.add": [("productId", "integer", ~_is_int(_p("productId"))), qty(1)],
        "cart.update": [qty(0)],
        "cart.merge": [("sessionId", "required", is_blank(_p("sessionId")))],
        "wishlist.add": [("productId", "required", ~F.coalesce(_p("productId") != "0", F.lit(False)))],
        "blogs.create": blog,
        "blogs.update": blog_patch,
        "newsletter.subscribe": [("email", "email pattern", ~F.coalesce(_p("email").rlike(r"\S+@\S+\.\S+"), F.lit(False)))],
        "contact.submit": [not_blank(f) for f in ("name", "email", "subject", "message")],
        "cart.remove": [integer("itemId")],
        "cart.clear": [],
        "orders.cancel": [integer("id")],
        "products.delete": [integer("id")],
        "categories.delete": [integer("id")],
        "blogs.delete": [integer("id")],
        "stock.move": [not_blank("eventId"), integer("productId"), integer("delta")],
        "wishlist.remove": [("productId", "integer unless clearAll",
                             ~F.coalesce(_p("clearAll") == "true", F.lit(False)) & ~_is_int(_p("productId")))],
        "upload.image": [not_blank("filename"), not_blank("mimeType"),
                         ("size", "number", ~_is_number(_p("size")))],
        "checkout.quote": [not_blank("sessionId")],
        "checkout.settle": [integer("orderId"), not_blank("paymentMethod")],
    }


FAILURE = "array<struct<field:string,rule:string>>"


def validate_commands(store: Store) -> DataFrame:
    """One row per distinct request of a known kind: ``failures`` lists every
    failed rule (field, rule); ``valid`` is true when none failed.  A payload
    that is not a JSON object fails the ``payload`` rule."""
    r = distinct_requests(store.command_log.filter(F.col("kind").isin(*KNOWN_KINDS)))
    r = r.withColumn("p", F.from_json("payload", _union_payload_schema())).withColumn(
        "ok", F.json_object_keys("payload").isNotNull())
    failures = F.array().cast(FAILURE)
    for kind, rules in _rules().items():
        arr = F.filter(F.array(*[F.when(failed, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
                                 for field, rule, failed in rules]), lambda x: x.isNotNull())
        failures = F.when(F.col("kind") == kind, arr).otherwise(failures)
    failures = F.when(F.col("ok"), failures).otherwise(
        F.array(F.struct(F.lit("payload").alias("field"), F.lit("json object").alias("rule"))))
    return r.select("seq", "kind", failures.cast(FAILURE).alias("failures")).withColumn(
        "valid", F.size("failures") == 0)


def authorize_commands(store: Store) -> DataFrame:
    """Admin-only requests and whether an active admin sent them."""
    r = distinct_requests(store.command_log.filter(F.col("kind").isin(*ADMIN_KINDS)))
    admins = store.users.filter((F.col("status") == "active") & (F.col("role") == "admin")).select(
        F.col("id").alias("_aid"), F.lit(True).alias("_ok"))
    return r.join(admins, r["actor_id"] == admins["_aid"], "left").select(
        "seq", "kind", "actor_id", F.coalesce(F.col("_ok"), F.lit(False)).alias("authorized"))


# Image uploads: accepted extensions and MIME words, and the size limit.
IMAGE_WORDS = ("jpeg", "jpg", "png", "gif")
MAX_UPLOAD_BYTES = 10_000_000


def screen_image_uploads(store: Store) -> DataFrame:
    r = distinct_requests(store.command_log.filter(F.col("kind") == "upload.image"))
    r = r.withColumn("p", F.from_json("payload", PAYLOADS["upload.image"])).withColumn(
        "ok", F.json_object_keys("payload").isNotNull())
    filename = F.col("p.filename")
    ext = F.lower(F.when(filename.contains("."), F.substring_index(filename, ".", -1)))
    words = "|".join(IMAGE_WORDS)
    size = F.when(F.col("p.size").rlike(NUMBER_TEXT), F.col("p.size").try_cast("decimal(38,6)"))
    accepted = (F.col("ok") & filename.isNotNull() & F.coalesce(ext.rlike(words), F.lit(False))
                & F.coalesce(F.col("p.mimeType").rlike(words), F.lit(False))
                & F.coalesce(size <= MAX_UPLOAD_BYTES, F.lit(False)))
    return r.select("seq", accepted.alias("accepted"),
                    F.when(accepted, F.concat(epoch_millis(F.col("ts")).cast("string"), F.lit("-"), filename))
                    .alias("stored_name"))


# -- table audits --------------------------------------------------------------

# Allowed values of the enumerated columns.
DOMAINS = {
    ("users", "role"): ("customer", "admin"),
    ("users", "status"): ("active", "inactive"),
    ("categories", "status"): ("active", "inactive"),
    ("products", "status"): ("active", "inactive"),
    ("shop_orders", "status"): ("pending", "processing", "shipped", "delivered", "cancelled"),
    ("product_reviews", "status"): ("pending", "approved", "rejected"),
}

# Declared maximum lengths of text columns.
LENGTHS = {
    ("users", "name"): 255, ("users", "email"): 255, ("users", "phone"): 20, ("users", "city"): 100,
    ("users", "state"): 100, ("users", "zip_code"): 20, ("categories", "name"): 100,
    ("products", "name"): 255, ("products", "badge"): 50, ("product_images", "image_url"): 500,
    ("product_specifications", "spec_key"): 100, ("shop_orders", "order_number"): 50,
    ("shop_orders", "shipping_city"): 100, ("shop_orders", "shipping_state"): 100,
    ("shop_orders", "shipping_zip_code"): 20, ("shop_orders", "shipping_method"): 50,
    ("order_items", "product_name"): 255, ("cart_sessions", "session_id"): 255,
    ("cart_items", "session_id"): 255,
}

# Declared NOT NULL columns.
REQUIRED = {
    "users": ("id", "name", "email"), "categories": ("id", "name"),
    "products": ("id", "name", "price", "category_id"),
    "product_images": ("id", "product_id", "image_url"),
    "product_specifications": ("id", "product_id", "spec_key", "spec_value"),
    "shop_orders": ("id", "order_number", "user_id", "subtotal", "total_amount", "shipping_address",
                    "shipping_city", "shipping_state", "shipping_zip_code"),
    "order_items": ("id", "order_id", "product_id", "product_name", "product_price", "quantity", "total_price"),
    "product_reviews": ("id", "product_id", "user_id", "rating"),
    "wishlist": ("id", "user_id", "product_id"), "cart_sessions": ("id", "session_id"),
    "cart_items": ("id", "session_id", "product_id", "quantity"),
    "command_log": ("seq", "ts", "kind", "payload"),
}

# Unique keys (the primary key first).  Email and category names are unique
# ignoring case.
UNIQUE = {
    "users": (("id",), ("lower(email)",)), "categories": (("id",), ("lower(name)",)),
    "products": (("id",),), "product_images": (("id",),), "product_specifications": (("id",),),
    "shop_orders": (("id",), ("order_number",)), "order_items": (("id",),),
    "product_reviews": (("id",), ("user_id", "product_id")), "wishlist": (("id",), ("user_id", "product_id")),
    "cart_sessions": (("id",), ("session_id",)), "cart_items": (("id",), ("session_id", "product_id")),
}

# Range checks as SQL conditions that must hold (null passes).
RANGES = {
    ("product_reviews", "rating"): "rating BETWEEN 1 AND 5",
    ("products", "price"): "price >= 0",
    ("products", "rating"): "rating BETWEEN 0 AND 5",
    ("order_items", "quantity"): "quantity >= 1",
    ("cart_items", "quantity"): "quantity >= 1",
}


def _findings(store: Store, table: str) -> DataFrame:
    """One scan of ``table``: a row for every key value that must be unique and for every
    value that breaks a rule."""
    df = store[table]
    keys = [("primary_key" if key == ("id",) else "unique", key) for key in UNIQUE.get(table, ())]
    checks = [("not_null", c, F.col(c).isNull()) for c in REQUIRED[table]]
    checks += [("domain", c, ~F.col(c).isin(*values)) for (t, c), values in DOMAINS.items() if t == table]
    checks += [("length", c, F.length(c) > n) for (t, c), n in LENGTHS.items() if t == table]
    checks += [("range", c, ~F.expr(condition)) for (t, c), condition in RANGES.items() if t == table]

    def finding(rule: str, column: str, parts: Sequence[Column] = (), version: Column | None = None) -> Column:
        # Whole numbers and texts of a key in columns of their own, so that keys stay small.
        types = [df.select(part).schema[0].dataType for part in parts]
        numbers = [part.cast("bigint") for part, kind in zip(parts, types) if isinstance(kind, T.IntegralType)]
        texts = [part.cast("string") for part, kind in zip(parts, types) if not isinstance(kind, T.IntegralType)]
        fields = dict(zip(("n1", "n2", "t1", "t2"), [*numbers, None, None][:2] + [*texts, None, None][:2]))
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        *[(F.lit(None).cast("bigint" if name[0] == "n" else "string") if value is None else value).alias(name)
                          for name, value in fields.items()],
                        (F.lit(None).cast("int") if version is None else version).alias("version"))

    found = [finding(rule, ",".join(key), [F.expr(part) for part in key]) for rule, key in keys]
    if table == "command_log":  # rows that share an arrival number must be whole copies
        found.append(finding("copies_differ", "seq", [F.col("seq")], F.hash(*df.columns)))
    found += [F.when(broken, finding(rule, column)) for rule, column, broken in checks]
    rows = df.select(F.explode(F.filter(F.array(*found), lambda x: x.isNotNull())).alias("f"))
    return rows.select(F.lit(table).alias("table_name"), "f.*")


def audit_constraints(store: Store, tables=None) -> DataFrame:
    """Violation counts per table and rule: duplicate keys (rows beyond the
    first per key), nulls in required columns, values outside a domain, text
    over its length and numbers out of range.  Every table is read once, and all rules
    are counted by one grouping, in which broken values are summed before the shuffle."""
    tables = list(tables or REQUIRED)
    found = reduce(DataFrame.unionByName, [_findings(store, table) for table in tables])
    groups = found.groupBy("table_name", "rule", "column_name", "n1", "n2", "t1", "t2").agg(
        F.count("*").alias("rows"), F.min("version").alias("low"), F.max("version").alias("high"))
    broken = (F.when(F.col("rule").isin("primary_key", "unique"), F.col("rows") - 1)
              .when(F.col("rule") == "copies_differ", (F.col("low") != F.col("high")).cast("bigint")).otherwise(F.col("rows")))
    counts = groups.groupBy("table_name", "rule", "column_name").agg(F.sum(broken).alias("violations"))
    rules = store.spark.createDataFrame([(t, *rule) for t in tables for rule in _rules_of(t)], "table_name string, rule string, column_name string")
    return rules.join(counts, ["table_name", "rule", "column_name"], "left").fillna(0, ["violations"])


def _rules_of(table: str) -> list[tuple[str, str]]:
    """Every rule of a table, so that those without violations are reported too."""
    rules = [("not_null", c) for c in REQUIRED[table]]
    rules += [(rule, c) for rule, columns in (("domain", DOMAINS), ("length", LENGTHS), ("range", RANGES)) for t, c in columns if t == table]
    rules += [("copies_differ", "seq")] * (table == "command_log")
    return rules + [("primary_key" if key == ("id",) else "unique", ",".join(key)) for key in UNIQUE.get(table, ())]


# Declared references: (child table, column, parent table).
FOREIGN_KEYS = (
    ("products", "category_id", "categories"),
    ("product_images", "product_id", "products"),
    ("product_specifications", "product_id", "products"),
    ("order_items", "product_id", "products"),
    ("product_reviews", "product_id", "products"),
    ("wishlist", "product_id", "products"),
    ("cart_items", "product_id", "products"),
    ("shop_orders", "user_id", "users"),
    ("product_reviews", "user_id", "users"),
    ("wishlist", "user_id", "users"),
    ("cart_sessions", "user_id", "users"),
    ("order_items", "order_id", "shop_orders"),
)


def audit_foreign_keys(store: Store) -> DataFrame:
    """Every child row whose reference names a missing parent (null passes)."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        c = store[child].filter(F.col(col).isNotNull())
        keys = store[parent].select(F.col("id").alias("_pk"))
        orphans = c.join(keys, c[col] == keys["_pk"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
                                    F.col("id").alias("child_id"), F.col(col).cast("bigint").alias("missing_value")))
    return reduce(DataFrame.unionByName, parts)


def cascade_delete(store: Store, keys: DataFrame | None = None):
    """Delete accounts (by default every inactive one) with their reviews,
    wishlist rows and cart sessions; accounts that still have orders are
    refused, since orders restrict deletion."""
    from shoplake.plans.changes.common import Changes

    if keys is None:
        keys = store.users.filter(F.col("status") == "inactive").select(F.col("id").alias("user_id"))
    keys = keys.select(F.col(keys.columns[0]).alias("user_id")).distinct()
    blockers = store.shop_orders.select("user_id").distinct().withColumn("_blocked", F.lit(True))
    k = keys.join(blockers, "user_id", "left").withColumn("deleted", F.col("_blocked").isNull())

    def counts(table: str, alias: str) -> DataFrame:
        return store[table].groupBy("user_id").agg(F.count(F.lit(1)).alias(alias))

    out = (k.join(counts("product_reviews", "_r"), "user_id", "left")
           .join(counts("wishlist", "_w"), "user_id", "left")
           .join(counts("cart_sessions", "_s"), "user_id", "left"))
    outcomes = out.select(
        "user_id", "deleted",
        *[F.when(F.col("deleted"), F.coalesce(F.col(a), F.lit(0))).otherwise(0).cast("bigint").alias(n)
          for a, n in (("_r", "reviews_removed"), ("_w", "wishlist_removed"), ("_s", "sessions_removed"))])
    gone = k.filter("deleted").select("user_id")
    tables = {
        "users": store.users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "product_reviews": store.product_reviews.join(gone, "user_id", "left_anti"),
        "wishlist": store.wishlist.join(gone, "user_id", "left_anti"),
        "cart_sessions": store.cart_sessions.join(gone, "user_id", "left_anti"),
    }
    return Changes(outcomes, tables)


def product_slugs(store: Store) -> DataFrame:
    p = store.products.select("id", slugify(F.col("name")).alias("slug"))
    counts = p.groupBy("slug").agg(F.count(F.lit(1)).alias("collisions"))
    return p.join(counts, "slug").select("id", "slug", "collisions")


def normalize_emails(store: Store) -> DataFrame:
    u = store.users.select("id", "email", normalize_email(F.col("email")).alias("normalized"))
    groups = u.groupBy("normalized").agg(F.min("id").alias("group_first_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    return u.join(groups, "normalized").select("id", "email", "normalized", "group_first_id", "group_size")


def data_quality_report(store: Store) -> DataFrame:
    """One report of violation counts: constraint rules, orphaned references,
    slug collisions and accounts sharing a canonical email."""
    constraints = audit_constraints(store).select(
        F.concat(F.lit("constraint:"), F.col("rule")).alias("check"), "table_name", "column_name", "violations")
    fks = (audit_foreign_keys(store).groupBy("child_table", "fk_column").agg(F.count(F.lit(1)).alias("violations"))
           .select(F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
                   F.col("fk_column").alias("column_name"), "violations"))
    expected = reduce(DataFrame.unionByName, [
        store.spark.createDataFrame([(c, col)], "table_name string, column_name string")
        for c, col, _ in FOREIGN_KEYS])
    fks = expected.join(fks.drop("check"), ["table_name", "column_name"], "left").select(
        F.lit("foreign_key").alias("check"), "table_name", "column_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
    slugs = product_slugs(store).agg(F.count_if(F.col("collisions") > 1).alias("violations")).select(
        F.lit("slug_collision").alias("check"), F.lit("products").alias("table_name"),
        F.lit("slug").alias("column_name"), F.col("violations").cast("bigint"))
    emails = normalize_emails(store).agg(F.count_if(F.col("group_size") > 1).alias("violations")).select(
        F.lit("email_duplicate").alias("check"), F.lit("users").alias("table_name"),
        F.lit("email").alias("column_name"), F.col("violations").cast("bigint"))
    return constraints.unionByName(fks).unionByName(slugs).unionByName(emails)


AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS fk_column, x.id AS child_id, CAST(x.{col} AS BIGINT) AS missing_value "
    f"FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{col})"
    for c, col, p in FOREIGN_KEYS)

AUTHORIZE_COMMANDS_SQL = f"""
SELECT DISTINCT ON (seq) seq, kind, actor_id,
       coalesce(actor_id IN (SELECT id FROM users WHERE status = 'active' AND role = 'admin'), false) AS authorized
FROM command_log WHERE kind IN ({", ".join(f"'{k}'" for k in ADMIN_KINDS)})
"""

