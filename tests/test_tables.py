"""The new table versions written by change jobs, against sequential models."""

import pytest

import models
from shoplake.plans import replay
from shoplake.plans.changes import orders
from shoplake.sources.tables import Store


@pytest.fixture(scope="module", params=["sf", "odd"])
def case(request, spark):
    path = request.getfixturevalue(request.param)
    return Store.open(spark, path), models.load(path)


def test_cancellations_restock(case):
    store, t = case
    got = {r.id: r.stock for r in orders.cancel_orders(store).tables["products"].collect()}
    assert got == models.stock_after_cancels(t)


def test_cancellations_mark_orders(case):
    store, t = case
    accepted = {oid for _, oid, ok, _ in models.cancel_orders(t) if ok}
    got = {r.id: r.status for r in orders.cancel_orders(store).tables["shop_orders"].collect()}
    want = {o["id"]: ("cancelled" if o["id"] in accepted else o["status"]) for o in t["shop_orders"]}
    assert got == want


def test_checkout_writes_orders_lines_and_stock(case):
    store, t = case
    changes = orders.checkout(store)
    _, headers, lines = models.checkout_orders(t)
    new_orders = changes.tables["shop_orders"].filter(f"id > {max(o['id'] for o in t['shop_orders'])}")
    assert new_orders.count() == len(headers)
    got_lines = sorted((r.product_id, r.product_name, r.product_price, r.quantity)
                       for r in changes.tables["new_lines"].collect())
    assert got_lines == sorted(lines)
    stock = {r.id: r.stock for r in changes.tables["products"].collect()}
    want = {p["id"]: p["stock"] for p in t["products"]}
    for pid, s in models.decrement_stock(t):
        want[pid] = s
    assert stock == want
    ids = [r.id for r in changes.tables["order_items"].select("id").collect()]
    assert len(ids) == len(set(ids))


def test_stock_moves_count_each_event_once(case):
    store, t = case
    want = {p["id"]: p["stock"] for p in t["products"]}
    seen = set()
    for r in models.reqs(t, "stock.move"):
        p = r["p"] or {}
        product, delta = models.to_int(p.get("productId")), models.to_int(p.get("delta"))
        if None in (p.get("eventId"), product, delta) or p["eventId"] in seen:
            continue
        seen.add(p["eventId"])
        if want.get(product) is not None:
            want[product] += delta
    assert seen
    assert {r.id: r.stock for r in replay.move_stock(store).tables["products"].collect()} == want
