"""Each stream ends where its batch twin ends, across several micro-batches
and a restart from the checkpoint."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import models
from oracle import _norm
from shoplake.sources.tables import Store
from shoplake.streaming import carts, messages, stock


@pytest.fixture(scope="module")
def log_parts(sf, tmp_path_factory):
    """The request log cut into six files by arrival order."""
    table = pq.read_table(os.path.join(sf, "command_log.parquet")).sort_by("seq")
    n = table.num_rows
    parts = []
    for i in range(6):
        lo, hi = i * n // 6, (i + 1) * n // 6
        parts.append(table.slice(lo, hi - lo))
    return parts


def _feed(folder, parts, names):
    os.makedirs(folder, exist_ok=True)
    for i in names:
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stock_stream_restart(spark, sf, log_parts, tmp_path):
    store = Store.open(spark, sf)
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(src, log_parts, [0, 1, 2])
    stock.start_stock_stream(spark, src, store.products, out, ck, max_files=1)
    _feed(src, log_parts, [3, 4, 5])
    stock.start_stock_stream(spark, src, store.products, out, ck, max_files=1)
    assert len(os.listdir(out)) >= 6
    _same(stock.current_stock(spark, store.products, out), stock.batch_stock(store.products, store.command_log))


CART_KINDS = ("cart.add", "cart.update", "cart.remove")


def _carts_match(got, want):
    for name in ("cart_items", "cart_sessions"):
        _same(got.tables[name], want.tables[name])


def test_carts_stream_restart(spark, sf, log_parts, tmp_path):
    store = Store.open(spark, sf)
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(src, log_parts, [0, 1])
    carts.start_carts_stream(spark, src, store, out, ck, max_files=1)
    _feed(src, log_parts, [2, 3, 4, 5])
    carts.start_carts_stream(spark, src, store, out, ck, max_files=2)
    _carts_match(carts.current_carts(spark, store, out), carts.change_carts(store))


def test_lines_made_by_adds_can_be_changed(spark, tmp_path):
    """Invented requests on two carts: one account's and one guest's."""
    highest = 50
    log = [(1, 7, "cart.add", '{"productId": 1, "quantity": 2}'),
           (2, 7, "cart.add", '{"productId": 1, "quantity": "3"}'),
           (3, 7, "cart.add", '{"productId": 1, "quantity": 1}'),                      # 6 exceed the stock of 5
           (4, 7, "cart.update", f'{{"itemId": {highest + 1}, "quantity": 4}}'),
           (5, 8, "cart.update", f'{{"itemId": {highest + 1}, "quantity": 1}}'),       # another account's line
           (6, None, "cart.add", '{"productId": 2, "quantity": 1}'),
           (7, 7, "cart.update", '{"itemId": 50, "quantity": 0}'),                     # the stored line goes
           (8, 7, "cart.update", '{"itemId": 50, "quantity": 3}'),                     # and stays gone
           (9, 7, "cart.add", '{"productId": 2, "quantity": 9}'),                      # as a new line
           (10, 7, "cart.remove", f'{{"itemId": {highest + 1}}}'),
           (11, 7, "cart.add", '{"productId": 1, "quantity": 5}'),
           (12, 8, "cart.add", '{"productId": 3, "quantity": 1}'),                     # not for sale, but makes the cart
           (13, 8, "cart.add", 'broken'), (14, None, "cart.add", "[]")]
    rows = spark.createDataFrame([(s, a, k, p) for s, a, k, p in log], "seq bigint, actor_id bigint, kind string, payload string")
    rows = rows.selectExpr("seq", "timestamp_ntz'2024-05-01' + make_dt_interval(0, 0, 0, seq) ts", "actor_id", "kind", "payload")
    store = Store(spark, {
        "command_log": rows.unionByName(rows.filter("seq in (2, 9)")),
        "users": spark.createDataFrame([(7, "active"), (8, "active")], "id bigint, status string"),
        "products": spark.createDataFrame([(1, 5, "active"), (2, 9, "active"), (3, 9, "inactive")], "id bigint, stock int, status string"),
        "cart_sessions": spark.sql("select 4L id, 'first' session_id, 7L user_id, timestamp_ntz'2024-01-01' created_at, timestamp_ntz'2024-01-01' updated_at"),
        "cart_items": spark.sql("select 50L id, 'first' session_id, 2L product_id, 1 quantity, timestamp_ntz'2024-01-01' created_at, timestamp_ntz'2024-01-01' updated_at")})
    for n in range(3):
        store.command_log.filter(f"seq div 5 = {n}").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    carts.start_carts_stream(spark, str(tmp_path / "in"), store, str(tmp_path / "out"), str(tmp_path / "ck"), max_files=1)
    for tables in (carts.current_carts(spark, store, str(tmp_path / "out")).tables, carts.change_carts(store).tables):
        lines = {(r.id, r.product_id, r.quantity) for r in tables["cart_items"].collect()}
        assert lines == {(56, 2, 1), (59, 2, 9), (61, 1, 5)}
        assert {(r.id, r.user_id) for r in tables["cart_sessions"].collect()} == {(4, 7), (10, None), (16, 8)}


def test_order_messages_restart(spark, sf, tmp_path):
    """Requests about orders that the log places are added: the given ones name stored orders."""
    t = models.load(sf)
    store = Store.open(spark, sf)
    placed = [(seq, order) for seq, ok, order, *_ in models.checkout_orders(t)[0] if ok]
    log = pq.read_table(os.path.join(sf, "command_log.parquet")).sort_by("seq")
    last, admin = max(r["seq"] for r in t["command_log"]), next(u["id"] for u in t["users"] if u["role"] == "admin" and u["status"] == "active")
    extra = [{"seq": last + i + 1, "ts": t["command_log"][0]["ts"], "actor_id": admin, "kind": "orders.status",
              "payload": f'{{"id": {order}, "status": "shipped"}}'} for i, (_, order) in enumerate(placed[:5] + placed[-5:])]
    # One names an order before it is placed.
    extra.append({**extra[0], "seq": 0, "payload": extra[-1]["payload"]})
    log = pa.concat_tables([pa.Table.from_pylist(extra[-1:], log.schema), log, pa.Table.from_pylist(extra[:-1], log.schema)])
    n = log.num_rows
    parts = [log.slice(i * n // 6, (i + 1) * n // 6 - i * n // 6) for i in range(6)]
    parts[4] = pa.concat_tables([parts[4], parts[1]])                        # delivered again
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for names, files in (([0, 1, 2], 2), ([3, 4, 5], 1)):
        _feed(src, parts, names)
        messages.start_messages_stream(spark, src, store, out, ck, "shop@x.example", max_files=files)
    columns = ["seq", "order_id", "status", "subject_word", "to_email", "lines", "total_amount"]
    got = sorted(tuple(_norm([tuple(x) for x in r[c]] if c == "lines" else r[c]) for c in columns) for r in messages.current_messages(spark, out).collect())
    want = models.order_messages({**t, "command_log": log.to_pylist()})
    assert got == sorted(tuple(_norm(v) for v in row) for row in want)
    assert {extra[i]["seq"] for i in range(10)} <= {row[0] for row in got} and 0 not in {row[0] for row in got}
    assert spark.read.parquet(f"{out}/outbox").groupBy("seq", "recipient_role").count().filter("count > 1").isEmpty()
