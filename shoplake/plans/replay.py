"""Replaying the whole request log onto a shop snapshot.

Requests are applied kind by kind in an order that respects their
dependencies (accounts, then catalog, then orders, stock movements, reviews, wishlists,
carts, payments and content); within a kind every request is decided in arrival
order by its change job.  Requests that change the same rows are applied together in
arrival order: all product requests, and cart adds, updates and removals.  The tables a step changes are written to a fresh
folder after it, which keeps query plans short and lets a lost executor
recompute from the last written state rather than from the start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.materialize import release_shared, shared_mark
from shoplake.plans.changes import carts, catalog, checkout, content, orders, products, users
from shoplake.plans.changes.common import Changes
from shoplake.sources.commands import distinct_requests
from shoplake.sources.schemas import SHOP_TABLES
from shoplake.sources.tables import Store, load_table, table_path, write_tables
from shoplake.streaming.carts import change_carts
from shoplake.streaming.stock import moved_stock


def move_stock(store: Store) -> Changes:
    """Add every stock movement, counted once per event, to its product's stock."""
    products, moved = store.products, moved_stock(store.command_log)
    after = (F.col("stock") + F.coalesce(F.col("moved"), F.lit(0))).cast("int")
    changed = products.join(moved, products["id"] == moved["product_id"], "left").withColumn("stock", after)
    return Changes(moved, {"products": changed.select(*products.columns)})


STEPS: list[list[tuple[str, Callable[[Store], Changes]]]] = [
    [("users.register", users.register_users), ("users.status", users.set_user_status),
     ("users.profile", users.patch_profiles)],
    [("categories.create", catalog.create_categories), ("categories.update", catalog.patch_categories),
     ("products.create, products.update and products.delete", products.update_catalog), ("categories.delete", catalog.deactivate_categories)],
    [("orders.create", orders.checkout), ("orders.status", orders.set_order_status),
     ("orders.cancel", orders.cancel_orders), ("stock.move", move_stock),
     ("products.review", products.refresh_ratings)],
    [("wishlist.add", carts.add_to_wishlist), ("wishlist.remove", carts.remove_from_wishlist),
     ("cart.add, cart.update and cart.remove", change_carts), ("cart.clear", carts.clear_carts),
     ("cart.merge", carts.merge_carts), ("checkout.settle", checkout.settle_checkout)],
]

PERSISTED = tuple(SHOP_TABLES) + ("product_features", "payments")


def partition_log(store: Store, path: str) -> Store:
    """Write the request log once, one row per arrival number, partitioned by
    kind, and return the store reading it from there: every change job filters
    on one kind, which then prunes to that kind's files."""
    log = distinct_requests(store.command_log)
    log.sortWithinPartitions("kind", "seq").write.mode("errorifexists").partitionBy("kind").parquet(path)
    return store.with_tables(command_log=load_table(store.spark, "command_log", path))


def replay(store: Store, folder: str) -> Store:
    """Apply the log and return the final store.  After every step the tables
    it changed are written to a new folder under ``folder`` and read back, so
    each step starts from short plans."""
    store = partition_log(store, f"{folder.rstrip('/')}/log")
    n = 0
    for group in STEPS:
        for _, step in group:
            mark = shared_mark()
            changes = step(store)
            kept = {k: v for k, v in changes.tables.items() if k in PERSISTED}
            path = f"{folder.rstrip('/')}/step-{n:02d}"
            write_tables(kept, path, concurrent=False)
            store = store.with_tables(**{k: load_table(store.spark, k, table_path(path, k)) for k in kept})
            release_shared(mark)
            n += 1
    return store


def write_content(store: Store, folder: str) -> dict[str, DataFrame]:
    """Write the posts, tags, sign-ups and contact messages that the log creates, and
    return them as written."""
    tables = {**content.blog_state(store), **content.subscribe_emails(store).tables, **content.submit_contacts(store).tables}
    write_tables(tables, folder)
    return {name: store.spark.read.parquet(table_path(folder, name)) for name in tables}


def replay_report(store: Store, folder: str) -> DataFrame:
    """Replay the log into ``folder`` and report the rows of every table of the
    final state, with the content tables the log creates."""
    final = replay(store, folder)
    parts = [final[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in PERSISTED]
    extra = write_content(final, f"{folder.rstrip('/')}/content")
    parts += [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, df in extra.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
