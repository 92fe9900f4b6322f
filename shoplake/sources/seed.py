"""The shop's sample catalogue, loaded only into an empty shop.

The sample is small and fixed: it exists so that a fresh installation has
something to browse.  It is written all at once or not at all, and only when
``categories`` has no row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.schemas import ALL_TABLES
from shoplake.sources.tables import Store, write_tables

SEED_TIME = dt.datetime(2024, 1, 1)

# Sample categories: (id, name, description).
SEED_CATEGORIES = [
    (1, "Pantry", "Flours, grains and baking staples"),
    (2, "Teas", "Loose-leaf teas and infusions"),
    (3, "Spices", "Whole and ground spices"),
    (4, "Preserves", "Jams, honeys and spreads"),
    (5, "Kitchen", "Tools for the home cook"),
]

# Sample products: (id, name, description, price, original price, category, stock, badge).
SEED_PRODUCTS = [
    (1, "Stone-Ground Rye Flour", "Whole rye flour milled on stone", "6.50", None, 1, 40, "New Product"),
    (2, "Smoky Lapsang Tea", "Pine-smoked black tea leaves", "11.00", "13.00", 2, 25, "Sale"),
    (3, "Sweet Paprika", "Mild ground paprika", "4.20", None, 3, 60, None),
    (4, "Sour Cherry Jam", "Small-batch cherry preserve", "7.80", None, 4, 18, "Bestseller"),
    (5, "Wooden Spoon Set", "Three beech spoons", "15.00", None, 5, 12, None),
    (6, "Chamomile Blossoms", "Whole dried chamomile flowers", "8.40", None, 2, 30, None),
]

# Sample images: (id, product, url, primary, display order).
SEED_IMAGES = [
    (1, 1, "/uploads/seed-rye-flour.jpg", True, 0),
    (2, 2, "/uploads/seed-lapsang.jpg", True, 0),
    (3, 2, "/uploads/seed-lapsang-cup.jpg", False, 1),
    (4, 3, "/uploads/seed-paprika.jpg", True, 0),
    (5, 4, "/uploads/seed-cherry-jam.jpg", True, 0),
    (6, 5, "/uploads/seed-spoons.jpg", True, 0),
    (7, 5, "/uploads/seed-spoons-detail.jpg", False, 1),
    (8, 6, "/uploads/seed-chamomile.jpg", True, 0),
]

# Sample specifications: (id, product, key, value).
SEED_SPECIFICATIONS = [
    (1, 1, "Weight", "1 kg"), (2, 1, "Origin", "Local mill"),
    (3, 2, "Weight", "100 g"), (4, 2, "Caffeine", "Medium"),
    (5, 3, "Weight", "80 g"), (6, 3, "Heat", "Mild"),
    (7, 4, "Weight", "340 g"), (8, 4, "Fruit", "70%"),
    (9, 5, "Material", "Beech"), (10, 5, "Pieces", "3"),
    (11, 6, "Weight", "50 g"), (12, 6, "Caffeine", "None"), (13, 6, "Origin", "Valley farms"),
]

# Sample feature bullets: (id, product, text, display order).
SEED_FEATURES = [
    (1, 1, "Stone milled", 0), (2, 1, "Whole grain", 1),
    (3, 2, "Smoked over pine", 0), (4, 2, "Loose leaf", 1),
    (5, 3, "Sun dried", 0),
    (6, 4, "No added pectin", 0), (7, 4, "Small batch", 1),
    (8, 5, "Oiled finish", 0), (9, 5, "Hand carved", 1),
    (10, 6, "Whole flowers", 0), (11, 6, "Caffeine free", 1),
]

# Sample accounts: (id, name, email, role); the addresses use a reserved
# example domain.
SEED_USERS = [
    (1, "Shop Admin", "admin@shop.example", "admin"),
    (2, "Sample Customer", "customer@shop.example", "customer"),
]

SEED_TABLES = ("categories", "products", "product_images", "product_specifications", "product_features", "users")


def seed_frames(spark: SparkSession) -> dict[str, DataFrame]:
    t = SEED_TIME
    rows = {
        "categories": [(i, n, d, "active", t, t) for i, n, d in SEED_CATEGORIES],
        "products": [(i, n, d, Decimal(p), Decimal(o) if o else None, c, s, Decimal("0.00"), 0, b, "active",
                      None, t, t) for i, n, d, p, o, c, s, b in SEED_PRODUCTS],
        "product_images": [(i, p, u, pr, o, t) for i, p, u, pr, o in SEED_IMAGES],
        "product_specifications": [(i, p, k, v, t) for i, p, k, v in SEED_SPECIFICATIONS],
        "product_features": [(i, p, x, o, t) for i, p, x, o in SEED_FEATURES],
        "users": [(i, n, e, r, None, None, None, None, None, None, "active", t, t) for i, n, e, r in SEED_USERS],
    }
    return {name: spark.createDataFrame(rows[name], ALL_TABLES[name]) for name in SEED_TABLES}


def seed_report(store: Store) -> DataFrame:
    """Rows the seed would add per table: its sample sizes when ``categories``
    is empty, else 0 everywhere.  Decided by one bounded probe of the table."""
    empty = store.categories.limit(1).agg(F.count(F.lit(1)).alias("_n")).select((F.col("_n") == 0).alias("_empty"))
    sizes = {"categories": len(SEED_CATEGORIES), "products": len(SEED_PRODUCTS), "product_images": len(SEED_IMAGES),
             "product_specifications": len(SEED_SPECIFICATIONS), "product_features": len(SEED_FEATURES),
             "users": len(SEED_USERS)}
    plan = store.spark.createDataFrame(list(sizes.items()), "table_name string, n bigint")
    return plan.crossJoin(F.broadcast(empty)).select(
        "table_name", F.when(F.col("_empty"), F.col("n")).otherwise(0).cast("bigint").alias("rows_added"))


def seed_if_empty(store: Store, path: str) -> bool:
    """Write the sample tables to ``path`` when the store has no category;
    returns whether anything was written.  All six are written or none."""
    if not store.categories.isEmpty():
        return False
    frames = seed_frames(store.spark)
    write_tables(frames, path)
    return True
