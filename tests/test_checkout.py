"""Checkout of a few requests made up for these tests."""

from decimal import Decimal

import pytest

from shoplake.plans.changes import orders
from small_store import small_store

ADDRESS = {f: f for f in orders.ADDRESS_FIELDS}
BUYER, FORMER = 1, 2


def body(*items, **changed):
    return {"shippingAddress": ADDRESS, "deliveryMethod": "Standard",
            "items": [dict(zip(("product", "name", "price", "quantity"), item)) for item in items], **changed}


def store_of(spark, requests):
    return small_store(
        spark, [(seq, actor, "orders.create", payload) for seq, actor, payload in requests],
        users=[{"id": BUYER, "email": "b@example.net", "status": "active"}, {"id": FORMER, "status": "inactive"}],
        products=[{"id": 1, "stock": 5}, {"id": 2, "stock": None}, {"id": 3, "stock": 1}],
        shop_orders=[{"id": 7}], order_items=[{"id": 30, "order_id": 7, "product_id": 1, "quantity": 1}])


@pytest.fixture
def changes(spark):
    tea = (1, "Tea", 2.5, 4)
    twice = (5, BUYER, body(tea, ("2", "Cup", "3", "2")))
    return orders.checkout(store_of(spark, [
        twice, twice,  # delivered twice
        (1, FORMER, body(tea)),
        (2, None, body(tea)),
        (3, BUYER, body(tea, (9, "No such product", 1, 1))),
        (4, BUYER, body(tea, (1, None, 1, 1))),
        (6, BUYER, body()),
        (7, BUYER, body(tea, shippingAddress={**ADDRESS, "city": " "})),
        (8, BUYER, None),
        (9, BUYER, '{"items": [{"product'),
        (10, BUYER, body((1, "Tea", 0.005, 1), tea, tea)),
        (11, BUYER, body((3, "Palace", "9999999999999999", 1000))),
        (None, BUYER, body(tea)),
    ]))


def test_outcomes_of_odd_requests(changes):
    accepted = {5: (8, 2, Decimal("16.00")), 10: (9, 3, Decimal("20.01")), 11: (10, 1, None)}
    got = [(r.seq, r.accepted, r.order_id, r.line_count, r.subtotal, r.total_amount) for r in changes.outcomes.collect()]
    want = [(seq, True, *accepted[seq], accepted[seq][-1]) if seq in accepted else (seq, False, None, None, None, None)
            for seq in (*range(1, 12), None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_orders_lines_and_stock_of_odd_requests(changes):
    headers = sorted((r.order_id, r.seq, r.user_id, r.order_number, r.shipping_city) for r in changes.tables["headers"].collect())
    assert headers == [(8, 5, BUYER, "ORD-1704067500000-008", "city"), (9, 10, BUYER, "ORD-1704067800000-009", "city"),
                       (10, 11, BUYER, "ORD-1704067860000-010", "city")]
    lines = sorted((r.id, r.order_id, r.product_id, r.quantity) for r in changes.tables["order_items"].collect())
    assert lines == [(30, 7, 1, 1), (31, 8, 1, 4), (32, 8, 2, 2), (33, 9, 1, 1), (34, 9, 1, 4), (35, 9, 1, 4), (36, 10, 3, 1000)]
    assert {r.id: r.stock for r in changes.tables["products"].collect()} == {1: -8, 2: None, 3: -999}
    assert {(r.order_id, r.to_email, r.line_count) for r in changes.tables["confirmations"].collect()} == {
        (8, "b@example.net", 2), (9, "b@example.net", 3), (10, "b@example.net", 1)}


def test_no_requests_change_nothing(spark):
    changes = orders.checkout(store_of(spark, []))
    assert changes.outcomes.isEmpty() and changes.tables["headers"].isEmpty()
    assert [r.id for r in changes.tables["shop_orders"].collect()] == [7]


def sources(df):
    """What a query reads: the name and the columns of each source, kept intermediate results included."""
    found = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [(found.apply(i).nodeName(), found.apply(i).output().mkString(" ")) for i in range(found.size())]


def test_orders_are_numbered_once(changes):
    """Outcomes and order headers come from the kept numbered orders alone."""
    assert {name for df in (changes.outcomes, changes.tables["headers"]) for name, _ in sources(df)} == {"InMemoryRelation"}


def test_lines_are_checked_against_products_once(spark):
    """The lines of new orders come from the kept checked lines, not from the products again."""
    _, lines = orders.placed_orders(store_of(spark, [(1, BUYER, body((1, "Tea", 2.5, 4)))]), 0)
    assert not any("stock#" in columns for _, columns in sources(lines))
    assert [(r.seq, r.order_id, r.product_id) for r in lines.collect()] == [(1, 1, 1)]
