"""The change jobs against plain sequential models of the same rules."""

import pytest

import models
from oracle import _norm
from shoplake import jobs


@pytest.fixture(scope="module", params=["sf", "odd"])
def case(request, spark):
    path = request.getfixturevalue(request.param)
    return path, models.load(path)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def model_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def check(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"


SIMPLE = [
    "create_products", "explode_product_children", "patch_products", "replace_product_children",
    "deactivate_products", "add_reviews", "refresh_ratings", "create_categories", "patch_categories",
    "deactivate_categories", "decrement_stock", "set_order_status", "cancel_orders", "add_to_cart",
    "set_cart_quantity", "remove_cart_items", "clear_carts", "add_to_wishlist", "remove_from_wishlist",
    "register_users", "patch_profiles", "set_user_status", "price_checkout", "screen_image_uploads",
    "product_slugs", "normalize_emails", "publish_catalog", "build_search_index", "audit_checkout_prices",
]


@pytest.mark.parametrize("name", SIMPLE)
def test_change_matches_sequential_model(spark, case, name):
    path, tables = case
    check(spark_rows(getattr(jobs, name)(spark, path)), model_rows(getattr(models, name)(tables)))


def test_checkout_orders(spark, case):
    path, tables = case
    outcomes, headers, _ = models.checkout_orders(tables)
    check(spark_rows(jobs.checkout_orders(spark, path)), model_rows(outcomes))
    cols = ["seq", "order_id", "user_id", "order_number", "status", "subtotal", "shipping_cost", "tax_amount",
            "total_amount", "shipping_method", "created_at"]
    check(spark_rows(jobs.place_orders(spark, path), cols), model_rows(headers))


def test_resolve_cart_sessions(spark, case):
    path, tables = case
    got = {r.seq: (r.created, r.session_id) for r in jobs.resolve_cart_sessions(spark, path).collect()}
    want = {seq: (created, key) for seq, created, key in models.resolve_cart_sessions(tables)}
    assert got.keys() == want.keys()
    assert {s: c for s, (c, _) in got.items()} == {s: c for s, (c, _) in want.items()}
    # The same session is named alike on both sides, and different ones differently.
    pairs = {(got[s][1], want[s][1]) for s in got}
    assert len({g for g, _ in pairs}) == len(pairs) == len({w for _, w in pairs})


def test_merge_carts(spark, case):
    path, tables = case
    check(spark_rows(jobs.merge_carts(spark, path)), model_rows(models.merge_carts(tables)))


def test_blogs(spark, case):
    path, tables = case
    posts, created, deletes, links = models.blogs(tables)
    check(spark_rows(jobs.create_blogs(spark, path)), model_rows(created))
    check(spark_rows(jobs.delete_blogs(spark, path)), model_rows(deletes))
    check(spark_rows(jobs.sync_blog_tags(spark, path)), model_rows(links))
    cols = ("blog_id", "title", "excerpt", "image_url", "author", "created_at", "updated_at")
    check(spark_rows(jobs.patch_blogs(spark, path)), model_rows([tuple(p[c] for c in cols) for p in posts.values()]))
    tags = [(b, p["title"], sorted({x for (bb, x) in links if bb == b}, key=lambda s: (s.lower(), s)))
            for b, p in posts.items()]
    check(spark_rows(jobs.blogs_with_tags(spark, path)), model_rows(tags))
    feed = sorted(posts.values(), key=lambda p: (-p["created_at"].timestamp(), p["blog_id"]))
    check(spark_rows(jobs.blog_feed(spark, path)),
          model_rows([(i + 1, p["blog_id"], p["title"], p["excerpt"], p["image_url"], p["created_at"])
                      for i, p in enumerate(feed)]))


def test_newsletter_and_contacts(spark, case):
    path, tables = case
    subs = models.subscriptions(tables)
    check(spark_rows(jobs.subscribe_emails(spark, path)), model_rows(subs))
    top = sorted(subs, key=lambda s: (-s[3].timestamp(), s[1]))[:20]
    check(spark_rows(jobs.subscriber_list(spark, path)),
          model_rows([(i + 1, s[1], s[2], s[3]) for i, s in enumerate(top)]))
    msgs = models.contacts(tables)
    check(spark_rows(jobs.submit_contacts(spark, path)), model_rows(msgs))
    top = sorted(msgs, key=lambda m: (-m[7].timestamp(), m[1]))[:20]
    check(spark_rows(jobs.contact_inbox(spark, path)),
          model_rows([(i + 1, m[1], m[2], m[3], m[4], m[6], m[7]) for i, m in enumerate(top)]))
