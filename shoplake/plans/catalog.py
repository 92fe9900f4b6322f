"""Catalog queries: search, paging facts, nested product documents, featured
products, product pages, reviews and category listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import contains_ci
from shoplake.operators.images import primary_images, with_primary_image
from shoplake.operators.nesting import attach, latest_value_map, ordered_children
from shoplake.operators.ranking import page, rank_by_text, rank_within, top_k
from shoplake.sources.tables import Store

SORT_FIELDS = ("name", "price", "rating", "created_at")


def _category_names(store: Store) -> DataFrame:
    return store.categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))


def with_category_name(df: DataFrame, store: Store, key: str = "category_id") -> DataFrame:
    c = _category_names(store)
    return df.join(c, df[key] == c["_cid"], "left").drop("_cid")


def filtered_products(store: Store, category: str | None = None, search: str | None = None,
                      min_price=None, max_price=None, include_inactive: bool = False) -> DataFrame:
    """Products passing the search filters, with their category name.

    ``category`` compares with the category name ignoring case (``All`` or
    None disables it; the category's own status is ignored); ``search`` is a
    case-insensitive substring of name or description; price bounds are
    inclusive."""
    p = store.products
    if not include_inactive:
        p = p.filter(F.col("status") == "active")
    if search:
        p = p.filter(contains_ci([F.col("name"), F.col("description")], search))
    if min_price is not None:
        p = p.filter(F.col("price") >= F.lit(min_price).cast("decimal(10,2)"))
    if max_price is not None:
        p = p.filter(F.col("price") <= F.lit(max_price).cast("decimal(10,2)"))
    p = with_category_name(p, store)
    if category and category != "All":
        p = p.filter(F.lower(F.col("category_name")) == category.lower())
    return p


def sort_order(sort_by: str | None, sort_order: str | None) -> list[Column]:
    """The listing order: a known field (name by default), ascending unless the
    direction is ``desc`` in any case, ties broken by id."""
    field = sort_by if sort_by in SORT_FIELDS else "name"
    desc = (sort_order or "").lower() == "desc"
    key = F.lower(F.col("name")) if field == "name" else F.col(field)
    return [key.desc_nulls_last() if desc else key.asc_nulls_first(), F.col("id").asc()]


def search_products(store: Store, category: str | None = None, search: str | None = None,
                    min_price=None, max_price=None, sort_by: str = "name",
                    sort_dir: str = "ASC", page_no: int = 1, limit: int = 12,
                    include_inactive: bool = False, with_image: bool = False) -> DataFrame:
    p = filtered_products(store, category, search, min_price, max_price, include_inactive)
    out = page(p, sort_order(sort_by, sort_dir), page_no, limit)
    cols = [F.col("rank").cast("int"), "id", "name", "price", "rating", "category_name"]
    if with_image:
        out = with_primary_image(out, store.product_images)
        cols.append("image")
    return out.select(*cols)


def page_info(filtered: DataFrame, page_no: int = 1, limit: int = 12) -> DataFrame:
    """Paging facts for any filtered list."""
    total = filtered.agg(F.count(F.lit(1)).alias("total_items"))
    pages = F.ceil(F.col("total_items") / F.lit(limit)).cast("bigint")
    return total.select(
        F.lit(page_no).cast("int").alias("current_page"),
        F.lit(limit).cast("int").alias("page_size"),
        F.col("total_items"),
        pages.alias("total_pages"),
        (F.lit(page_no) < pages).alias("has_next"),
        (F.lit(page_no) > 1).alias("has_previous"),
    )


IMAGE_STRUCT = "struct<id:bigint,image_url:string,is_primary:boolean,display_order:int>"


def _image_sort_keys() -> list[Column]:
    return [
        F.when(F.col("is_primary"), 0).otherwise(1),
        F.coalesce(F.col("display_order"), F.lit(2147483647)),
        F.col("id"),
    ]


def product_images_nested(store: Store) -> DataFrame:
    imgs = store.product_images
    return ordered_children(
        imgs, "product_id", _image_sort_keys(),
        F.struct("id", "image_url", "is_primary", "display_order"), "images",
    )


def product_image_urls(store: Store) -> DataFrame:
    return ordered_children(store.product_images, "product_id", _image_sort_keys(),
                            F.col("image_url"), "image_urls")


def product_spec_maps(store: Store) -> DataFrame:
    s = store.product_specifications
    return latest_value_map(s, "product_id", F.col("spec_key"), F.col("spec_value"), F.col("id"),
                            "specifications")


def product_documents(store: Store, products: DataFrame | None = None) -> DataFrame:
    """Each product with ``images`` (primary first, then display order, then
    id) and ``specifications`` (exact keys; the highest id wins on a repeat).
    Children are aggregated per table before joining, so they never multiply."""
    p = products if products is not None else store.products
    p = p.select("id", "name", "price", "status", "category_id")
    out = attach(p, product_images_nested(store), "id", "product_id", "images",
                 F.array().cast(f"array<{IMAGE_STRUCT}>"))
    out = attach(out, product_spec_maps(store), "id", "product_id", "specifications",
                 F.create_map().cast("map<string,string>"))
    return out


def featured_products(store: Store, n: int = 3) -> DataFrame:
    p = store.products.filter(
        (F.col("status") == "active") & (F.col("badge").isNotNull() | (F.col("rating") >= 4.5))
    )
    best = top_k(p, [F.col("rating").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
                     F.col("id")], n)
    best = with_category_name(best, store)
    best = with_primary_image(best, store.product_images, few=True)
    return best.orderBy(F.col("rating").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
                        F.col("id")).select("id", "name", "price", "rating", "badge", "category_name", "image")


def latest_reviews(store: Store, n: int = 10) -> DataFrame:
    r = rank_within(store.product_reviews, ["product_id"],
                    [F.col("created_at").desc_nulls_last(), F.col("id")], n)
    u = store.users.select(F.col("id").alias("_uid"), F.col("name").alias("user_name"))
    return r.join(u, r["user_id"] == u["_uid"], "left").select(
        "product_id", "id", F.col("rank").cast("int"), "rating", "review_text", "status",
        "created_at", "user_name",
    )


def product_detail(store: Store, viewer_id: int | None = None, slugs: DataFrame | None = None,
                   reviews: int = 10) -> DataFrame:
    """Product pages keyed by slug.  ``slugs`` (a one-column DataFrame) limits
    the pages built; None builds every slug.  A slug shared by several active
    products resolves to the lowest id."""
    p = store.products.filter((F.col("status") == "active") & F.col("slug").isNotNull())
    if slugs is not None:
        p = p.join(slugs.select(F.col(slugs.columns[0]).alias("slug")), "slug", "left_semi")
    owners = p.groupBy("slug").agg(F.min("id").alias("id"))
    pages = owners.join(p.select("id", "name", "price", "category_id"), "id")
    pages = with_category_name(pages, store)
    pages = attach(pages, product_image_urls(store), "id", "product_id", "image_urls",
                   F.array().cast("array<string>"))
    pages = attach(pages, product_spec_maps(store), "id", "product_id", "specifications",
                   F.create_map().cast("map<string,string>"))
    newest = rank_within(store.product_reviews, ["product_id"],
                         [F.col("created_at").desc_nulls_last(), F.col("id")], reviews)
    review_ids = ordered_children(newest, "product_id", [F.col("rank")], F.col("id"), "review_ids")
    pages = attach(pages, review_ids, "id", "product_id", "review_ids", F.array().cast("array<bigint>"))
    if viewer_id is None:
        pages = pages.withColumn("wishlisted", F.lit(False))
    else:
        saved = store.wishlist.filter(F.col("user_id") == viewer_id).select(
            F.col("product_id").alias("_wp")).distinct().withColumn("_w", F.lit(True))
        pages = pages.join(saved, pages["id"] == saved["_wp"], "left").withColumn(
            "wishlisted", F.coalesce(F.col("_w"), F.lit(False))).drop("_wp", "_w")
    return pages.select("slug", "id", "name", "price", "category_name", "image_urls",
                        "specifications", "review_ids", "wishlisted")


def catalog_pages(store: Store) -> DataFrame:
    """The page of every active product: category, images, features and specifications."""
    p = with_category_name(store.products.filter(F.col("status") == "active").select("id", "name", "price", "category_id"), store)
    p = attach(p, product_image_urls(store), "id", "product_id", "image_urls", F.array().cast("array<string>"))
    features = ordered_children(store.product_features, "product_id", [F.col("display_order"), F.col("id")],
                                F.col("feature_text"), "features")
    p = attach(p, features, "id", "product_id", "features", F.array().cast("array<string>"))
    p = attach(p, product_spec_maps(store), "id", "product_id", "specifications", F.create_map().cast("map<string,string>"))
    return p.select("id", "name", "price", "category_name", "image_urls", "features", "specifications")


def bought_together(store: Store, n: int = 5) -> DataFrame:
    """For each active product, the ``n`` active products that share most orders with it.

    Each pair is counted once per order, with the lower id first, and only then listed
    for both of its products."""
    active = store.products.filter(F.col("status") == "active").select(F.col("id").alias("product_id"))
    bought = store.order_items.select("order_id", "product_id").join(active, "product_id", "left_semi").distinct()
    pairs = bought.withColumnRenamed("product_id", "a").join(bought.withColumnRenamed("product_id", "b"), "order_id") \
        .filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))).alias("x"), "orders").select("x.*", "orders")
    best = rank_within(both, ["product_id"], [F.col("orders").desc(), F.col("partner_id")], n, rank_col="place")
    return best.select("product_id", F.col("place").cast("int"), "partner_id", "orders")


def _active_count_by_category(store: Store) -> DataFrame:
    return (store.products.filter(F.col("status") == "active")
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count")))


def category_counts(store: Store) -> DataFrame:
    cats = store.categories.filter(F.col("status") == "active").select("id", "name")
    counts = _active_count_by_category(store)
    return cats.join(counts, cats["id"] == counts["category_id"], "left").select(
        "id", "name", F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count")
    ).orderBy(F.lower(F.col("name")), F.col("id"))


def category_products(store: Store) -> DataFrame:
    """Every active category's active products by name, as flat ranked rows (a
    category may be large, so products are not nested into one array)."""
    cats = store.categories.filter(F.col("status") == "active").select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    p = store.products.filter(F.col("status") == "active").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price", "category_id")
    rows = p.join(cats, "category_id")
    rows = rank_by_text(rows, ["category_id"], F.lower(F.col("product_name")), [F.col("product_id")], rank_col="position")
    rows = with_primary_image(rows, store.product_images, key="product_id")
    return rows.select("category_id", "category_name", F.col("position").cast("int"), "product_id",
                       "product_name", "price", "image")


# Expected results as DuckDB SQL for the catalog queries, used by the tests.
_SEARCH_FILTER = """
  FROM products p LEFT JOIN categories c ON c.id = p.category_id
  WHERE p.status = 'active' AND lower(c.name) = 'teas'
    AND (p.name ILIKE '%ka%' OR coalesce(p.description ILIKE '%ka%', false))
    AND p.price BETWEEN 2.00 AND 40.00
"""

SEARCH_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.price DESC, p.id) AS INTEGER) AS rank,
         p.id, p.name, p.price, p.rating, c.name AS category_name
  {_SEARCH_FILTER}
) WHERE rank BETWEEN 13 AND 24
"""

PAGE_INFO_SQL = f"""
SELECT CAST(2 AS INTEGER) AS current_page, CAST(12 AS INTEGER) AS page_size,
       CAST(count(*) AS BIGINT) AS total_items, CAST(ceil(count(*) / 12.0) AS BIGINT) AS total_pages,
       2 < ceil(count(*) / 12.0) AS has_next, true AS has_previous
{_SEARCH_FILTER}
"""

FEATURED_PRODUCTS_SQL = """
WITH best AS (SELECT * FROM products WHERE status = 'active' AND (badge IS NOT NULL OR rating >= 4.5)
              ORDER BY rating DESC NULLS LAST, created_at DESC NULLS LAST, id LIMIT 3),
     img AS (SELECT product_id, arg_min(image_url, id) AS image FROM product_images WHERE is_primary GROUP BY product_id)
SELECT b.id, b.name, b.price, b.rating, b.badge, c.name AS category_name, img.image
FROM best b LEFT JOIN categories c ON c.id = b.category_id LEFT JOIN img ON img.product_id = b.id
"""

LATEST_REVIEWS_SQL = """
SELECT r.product_id, r.id, CAST(r.rk AS INTEGER) AS rank, r.rating, r.review_text, r.status, r.created_at,
       u.name AS user_name
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id) AS rk
      FROM product_reviews) r
LEFT JOIN users u ON u.id = r.user_id
WHERE r.rk <= 10
"""

CATEGORY_COUNTS_SQL = """
SELECT c.id, c.name, CAST(count(p.id) AS BIGINT) AS product_count
FROM categories c LEFT JOIN products p ON p.category_id = c.id AND p.status = 'active'
WHERE c.status = 'active' GROUP BY c.id, c.name
"""

CATEGORY_PRODUCTS_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, id) AS image FROM product_images WHERE is_primary GROUP BY product_id)
SELECT c.id AS category_id, c.name AS category_name,
       CAST(row_number() OVER (PARTITION BY c.id ORDER BY lower(p.name), p.id) AS INTEGER) AS position,
       p.id AS product_id, p.name AS product_name, p.price, img.image
FROM products p JOIN categories c ON c.id = p.category_id
LEFT JOIN img ON img.product_id = p.id
WHERE p.status = 'active' AND c.status = 'active'
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN products p ON p.id = i.product_id AND p.status = 'active'),
     c AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, partner_id) AS INTEGER) AS place,
       partner_id, orders FROM c QUALIFY place <= 5
"""

PRODUCT_DOCUMENTS_SQL = """
WITH im AS (SELECT product_id,
                   list({'id': id, 'image_url': image_url, 'is_primary': is_primary, 'display_order': display_order}
                        ORDER BY CASE WHEN is_primary THEN 0 ELSE 1 END, display_order NULLS LAST, id) AS images
            FROM product_images GROUP BY product_id),
     sp AS (SELECT product_id, map_from_entries(list((spec_key, spec_value))) AS specifications
            FROM (SELECT product_id, spec_key, arg_max(spec_value, id) AS spec_value
                  FROM product_specifications GROUP BY product_id, spec_key)
            GROUP BY product_id)
SELECT p.id, p.name, p.price, p.status, p.category_id,
       coalesce(im.images, []) AS images, coalesce(sp.specifications, MAP {}) AS specifications
FROM products p LEFT JOIN im ON im.product_id = p.id LEFT JOIN sp ON sp.product_id = p.id
"""

PRODUCT_DETAIL_SQL = """
WITH own AS (SELECT slug, min(id) AS id FROM products WHERE status = 'active' AND slug IS NOT NULL GROUP BY slug),
     im AS (SELECT product_id, list(image_url ORDER BY CASE WHEN is_primary THEN 0 ELSE 1 END, display_order NULLS LAST, id) AS urls
            FROM product_images GROUP BY product_id),
     sp AS (SELECT product_id, map_from_entries(list((spec_key, spec_value))) AS specs
            FROM (SELECT product_id, spec_key, arg_max(spec_value, id) AS spec_value
                  FROM product_specifications GROUP BY product_id, spec_key)
            GROUP BY product_id),
     rv AS (SELECT product_id, list(id ORDER BY rk) AS ids
            FROM (SELECT product_id, id, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id) AS rk
                  FROM product_reviews) WHERE rk <= 10 GROUP BY product_id)
SELECT own.slug, p.id, p.name, p.price, c.name AS category_name, coalesce(im.urls, []) AS image_urls,
       coalesce(sp.specs, MAP {}) AS specifications, coalesce(rv.ids, []) AS review_ids,
       EXISTS (SELECT 1 FROM wishlist w WHERE w.user_id = 3 AND w.product_id = p.id) AS wishlisted
FROM own JOIN products p ON p.id = own.id LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN im ON im.product_id = p.id LEFT JOIN sp ON sp.product_id = p.id LEFT JOIN rv ON rv.product_id = p.id
"""
