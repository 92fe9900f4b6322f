"""Named jobs: each opens the shop snapshot at ``path`` and runs one query
with its standard parameters, returning a DataFrame (nothing is collected).

These are the entry points a scheduler or a notebook calls; the underlying
plan functions take a ``Store`` and parameters for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.materialize import release_shared
from shoplake.plans import carts, catalog, customers, orders, payments, pricing, quality, replay, reports, search_index
from shoplake.plans.changes import carts as cart_changes
from shoplake.plans.changes import catalog as catalog_changes
from shoplake.plans.changes import checkout
from shoplake.plans.changes import content
from shoplake.plans.changes import orders as order_changes
from shoplake.plans.changes import products as product_changes
from shoplake.plans.changes import users as user_changes
from shoplake.plans.changes.common import Changes
from shoplake.session import scratch_path
from shoplake.sources import commands, export, seed
from shoplake.sources.tables import Store, load_shop_tables as table_report, load_table, snapshot, table_path, write_tables
from shoplake.streaming import carts as cart_stream
from shoplake.streaming import messages as message_stream
from shoplake.streaming import ratings as ratings_stream
from shoplake.streaming import stock as stock_stream

# Where the shop's own copy of order messages goes; a reserved example address.
ADMIN_EMAIL = "admin@shop.example"


def _store(spark: SparkSession, path: str) -> Store:
    return Store.open(spark, path)


def _applied(spark: SparkSession, changes: Changes) -> DataFrame:
    """Write what was decided and the new versions of the changed tables to a folder of
    their own, free what the job kept in memory, and return the decisions as written.
    Decisions that are themselves one of the tables are written once, as that table."""
    name = next((name for name, table in changes.tables.items() if table is changes.outcomes), "outcomes")
    folder = write_tables({**changes.tables, name: changes.outcomes}, scratch_path(spark, "changes"))
    release_shared()
    return spark.read.schema(changes.outcomes.schema).parquet(table_path(folder, name))


# Reports -------------------------------------------------------------------

def dashboard_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_totals(_store(spark, path))


def orders_by_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.orders_by_status(_store(spark, path))


def recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return reports.recent_orders(_store(spark, path))


def top_products_by_quantity(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_products_by_quantity(_store(spark, path))


def category_activity(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_activity(_store(spark, path))


def category_share(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_share(_store(spark, path))


def top_products_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_products_by_revenue(_store(spark, path))


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_sales(_store(spark, path))


def period_overview(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_overview(_store(spark, path))


def order_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.order_status_summary(_store(spark, path))


def inventory_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.inventory_summary(_store(spark, path))


def category_avg_price(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_avg_price(_store(spark, path))


def top_rated_products(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_rated_products(_store(spark, path))


def order_value_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.order_value_summary(_store(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_customers(_store(spark, path))


def quick_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.quick_stats(_store(spark, path))


def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    return reports.recent_activity(_store(spark, path))


def low_stock(spark: SparkSession, path: str) -> DataFrame:
    return reports.low_stock(_store(spark, path))


# Catalog -------------------------------------------------------------------

# The storefront search the catalog jobs reproduce: tea products mentioning
# "ka", priced 2 to 40, most expensive first, second page of twelve.
SEARCH = dict(category="teas", search="ka", min_price="2.00", max_price="40.00")


def search_products(spark: SparkSession, path: str) -> DataFrame:
    return catalog.search_products(_store(spark, path), **SEARCH, sort_by="price",
                                   sort_dir="desc", page_no=2, limit=12)


def page_info(spark: SparkSession, path: str) -> DataFrame:
    store = _store(spark, path)
    return catalog.page_info(catalog.filtered_products(store, **SEARCH), page_no=2, limit=12)


def product_documents(spark: SparkSession, path: str) -> DataFrame:
    documents = catalog.product_documents(_store(spark, path))
    export.export_json(documents, scratch_path(spark, "documents"))
    return documents


def publish_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Apply the product requests, write the tables they change and, from those, every
    active product's page as JSON."""
    pages = catalog.catalog_pages(_updated_catalog(spark, path))
    export.export_json(pages, scratch_path(spark, "catalog-pages"))
    return pages


def _updated_catalog(spark: SparkSession, path: str) -> Store:
    """The shop's tables after all product requests, the changed ones written anew."""
    store = _store(spark, path)
    changes = product_changes.update_catalog(store)
    folder = write_tables(changes.tables, scratch_path(spark, "catalog"))
    release_shared()
    return store.with_tables(**{name: load_table(spark, name, table_path(folder, name)) for name in changes.tables})


def build_search_index(spark: SparkSession, path: str) -> DataFrame:
    """Write the index of all words on the pages that ``publish_catalog`` publishes."""
    store = _updated_catalog(spark, path)
    pages = catalog.catalog_pages(store).join(store.products.select("id", "description"), "id")
    return spark.read.parquet(search_index.write_index(search_index.page_words(pages), scratch_path(spark, "search-index")))


def bought_together(spark: SparkSession, path: str) -> DataFrame:
    return catalog.bought_together(_store(spark, path))


def featured_products(spark: SparkSession, path: str) -> DataFrame:
    return catalog.featured_products(_store(spark, path))


def product_detail(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_detail(_store(spark, path), viewer_id=3)


def latest_reviews(spark: SparkSession, path: str) -> DataFrame:
    return catalog.latest_reviews(_store(spark, path))


def category_counts(spark: SparkSession, path: str) -> DataFrame:
    return catalog.category_counts(_store(spark, path))


def category_products(spark: SparkSession, path: str) -> DataFrame:
    return catalog.category_products(_store(spark, path))


# Orders and customers ------------------------------------------------------

def user_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.user_orders(_store(spark, path))


def order_detail(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_detail(_store(spark, path))


def search_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.search_orders(_store(spark, path), status="shipped", search="example.net")


def customer_spend(spark: SparkSession, path: str) -> DataFrame:
    return orders.customer_spend(_store(spark, path), search="ka", role="customer")


def customer_detail(spark: SparkSession, path: str) -> DataFrame:
    return orders.customer_detail(_store(spark, path))


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return orders.user_profiles(_store(spark, path))


def order_confirmations(spark: SparkSession, path: str) -> DataFrame:
    confirmations = orders.order_confirmations(_store(spark, path))
    _queue(spark, confirmations)
    return confirmations


def _queue(spark: SparkSession, confirmations: DataFrame) -> None:
    """Write the messages to the admin and the buyers to an outbox table."""
    orders.write_outbox(orders.outbox_messages(confirmations, ADMIN_EMAIL), scratch_path(spark, "outbox"))


def order_receipts(spark: SparkSession, path: str) -> DataFrame:
    return payments.order_receipts(_store(spark, path))


def reconcile_orders(spark: SparkSession, path: str) -> DataFrame:
    return payments.reconcile_orders(_store(spark, path))


def audit_checkout_prices(spark: SparkSession, path: str) -> DataFrame:
    return pricing.audit_checkout_prices(_store(spark, path))


def customer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_cohorts(_store(spark, path))


# Carts and wishlists -------------------------------------------------------

def cart_lines(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_lines(_store(spark, path))


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_totals(_store(spark, path))


def cart_reminders(spark: SparkSession, path: str) -> DataFrame:
    return customers.cart_reminders(_store(spark, path))


def wishlist_items(spark: SparkSession, path: str) -> DataFrame:
    return carts.wishlist_items(_store(spark, path))


def wishlist_flags(spark: SparkSession, path: str) -> DataFrame:
    return carts.wishlist_flags(_store(spark, path))



# Changes driven by the request log -------------------------------------------

def create_products(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, product_changes.create_products(_store(spark, path)))


def explode_product_children(spark: SparkSession, path: str) -> DataFrame:
    return product_changes.explode_product_children(_store(spark, path))


def patch_products(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, product_changes.patch_products(_store(spark, path)))


def replace_product_children(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, product_changes.replace_product_children(_store(spark, path)))


def deactivate_products(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, product_changes.deactivate_products(_store(spark, path)))


def add_reviews(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, product_changes.add_reviews(_store(spark, path)))


def refresh_ratings(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, product_changes.refresh_ratings(_store(spark, path)))


def create_categories(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, catalog_changes.create_categories(_store(spark, path)))


def patch_categories(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, catalog_changes.patch_categories(_store(spark, path)))


def deactivate_categories(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, catalog_changes.deactivate_categories(_store(spark, path)))


def _checked_out(spark: SparkSession, path: str) -> Changes:
    """Place the orders and write the new orders, lines and stock."""
    changes = order_changes.checkout(_store(spark, path))
    write_tables({name: changes.tables[name] for name in ("shop_orders", "order_items", "products")}, scratch_path(spark, "changes"))
    return changes


def checkout_orders(spark: SparkSession, path: str) -> DataFrame:
    changes = _checked_out(spark, path)
    _queue(spark, changes.tables["confirmations"])
    return changes.outcomes


def place_orders(spark: SparkSession, path: str) -> DataFrame:
    return _checked_out(spark, path).tables["headers"]


def decrement_stock(spark: SparkSession, path: str) -> DataFrame:
    return _checked_out(spark, path).tables["stock"]


def set_order_status(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, order_changes.set_order_status(_store(spark, path)))


def cancel_orders(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, order_changes.cancel_orders(_store(spark, path)))


def resolve_cart_sessions(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.resolve_cart_sessions(_store(spark, path)))


def add_to_cart(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.add_to_cart(_store(spark, path)))


def set_cart_quantity(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.set_cart_quantity(_store(spark, path)))


def remove_cart_items(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.remove_cart_items(_store(spark, path)))


def clear_carts(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.clear_carts(_store(spark, path)))


def merge_carts(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.merge_carts(_store(spark, path)))


def add_to_wishlist(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.add_to_wishlist(_store(spark, path)))


def remove_from_wishlist(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, cart_changes.remove_from_wishlist(_store(spark, path)))


def register_users(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, user_changes.register_users(_store(spark, path)))


def patch_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, user_changes.patch_profiles(_store(spark, path)))


def set_user_status(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, user_changes.set_user_status(_store(spark, path)))


def create_blogs(spark: SparkSession, path: str) -> DataFrame:
    return content.create_blogs(_store(spark, path))


def sync_blog_tags(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, content.sync_blog_tags(_store(spark, path)))


def patch_blogs(spark: SparkSession, path: str) -> DataFrame:
    return content.patch_blogs(_store(spark, path))


def delete_blogs(spark: SparkSession, path: str) -> DataFrame:
    return content.delete_blogs(_store(spark, path))


def subscribe_emails(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, content.subscribe_emails(_store(spark, path)))


def submit_contacts(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, content.submit_contacts(_store(spark, path)))


def blog_feed(spark: SparkSession, path: str) -> DataFrame:
    return content.blog_feed(_store(spark, path))


def blogs_with_tags(spark: SparkSession, path: str) -> DataFrame:
    return content.blogs_with_tags(_store(spark, path))


def subscriber_list(spark: SparkSession, path: str) -> DataFrame:
    return content.subscriber_list(_store(spark, path))


def contact_inbox(spark: SparkSession, path: str) -> DataFrame:
    return content.contact_inbox(_store(spark, path))



# Checkout --------------------------------------------------------------------

def price_checkout(spark: SparkSession, path: str) -> DataFrame:
    return checkout.price_checkout(_store(spark, path))


def settle_checkout(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, checkout.settle_checkout(_store(spark, path)))


# Data quality ------------------------------------------------------------------

def validate_commands(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_commands(_store(spark, path))


def apply_insert_defaults(spark: SparkSession, path: str) -> DataFrame:
    return user_changes.registrations(_store(spark, path))


def audit_constraints(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_constraints(_store(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.audit_foreign_keys(_store(spark, path))


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    return _applied(spark, quality.cascade_delete(_store(spark, path)))


def product_slugs(spark: SparkSession, path: str) -> DataFrame:
    return quality.product_slugs(_store(spark, path))


def normalize_emails(spark: SparkSession, path: str) -> DataFrame:
    return quality.normalize_emails(_store(spark, path))


def screen_image_uploads(spark: SparkSession, path: str) -> DataFrame:
    return quality.screen_image_uploads(_store(spark, path))


def authorize_commands(spark: SparkSession, path: str) -> DataFrame:
    return quality.authorize_commands(_store(spark, path))


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.data_quality_report(_store(spark, path))


# Sources and sinks -----------------------------------------------------------

def load_shop_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read every table under its schema, write a typed snapshot to a new
    folder, and report the rows read back from it."""
    copy = snapshot(_store(spark, path), scratch_path(spark, "snapshot"))
    return table_report(copy)


def ingest_commands(spark: SparkSession, path: str) -> DataFrame:
    """Write one typed table per request kind and the set-aside rows; report each request."""
    rows = commands.sorted_requests(_store(spark, path).command_log)
    commands.write_commands(commands.typed_tables(rows), scratch_path(spark, "commands"))
    return commands.ingest_states(rows)


def export_product_documents(spark: SparkSession, path: str) -> DataFrame:
    folder = export.export_json(catalog.product_documents(_store(spark, path)), scratch_path(spark, "documents"))
    return export.read_documents(spark, folder)


def seed_catalog_if_empty(spark: SparkSession, path: str) -> DataFrame:
    store = _store(spark, path)
    seed.seed_if_empty(store, scratch_path(spark, "seed"))
    return seed.seed_report(store)


def replay_command_log(spark: SparkSession, path: str) -> DataFrame:
    return replay.replay_report(_store(spark, path), scratch_path(spark, "replay"))


# Streams ---------------------------------------------------------------------

def _log(path: str) -> str:
    return f"{path.rstrip('/')}/command_log.parquet"


def stream_stock(spark: SparkSession, path: str) -> DataFrame:
    return stock_stream.stream_stock(spark, _log(path), _store(spark, path).products,
                                     scratch_path(spark, "stock"), scratch_path(spark, "stock-checkpoint"))


def stream_ratings(spark: SparkSession, path: str) -> DataFrame:
    return ratings_stream.stream_ratings(spark, _log(path), _store(spark, path),
                                         scratch_path(spark, "ratings"), scratch_path(spark, "ratings-checkpoint"))


def stream_carts(spark: SparkSession, path: str) -> DataFrame:
    return cart_stream.stream_carts(spark, _log(path), _store(spark, path),
                                    scratch_path(spark, "carts"), scratch_path(spark, "carts-checkpoint"))


def stream_order_messages(spark: SparkSession, path: str) -> DataFrame:
    return message_stream.stream_order_messages(spark, _log(path), _store(spark, path), scratch_path(spark, "messages"),
                                                scratch_path(spark, "messages-checkpoint"), ADMIN_EMAIL)
