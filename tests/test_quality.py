"""Quality, source and checkout jobs: models, expected-result SQL and planted faults."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import models
from oracle import assert_same
from shoplake import jobs
from shoplake.plans import quality
from shoplake.session import scratch_path
from shoplake.sources import seed
from shoplake.sources.schemas import SHOP_TABLES
from shoplake.sources.tables import SchemaMismatch, Store, load_table
from test_changes import check, model_rows, spark_rows


@pytest.fixture(scope="module", params=["sf", "odd"])
def case(request, spark):
    path = request.getfixturevalue(request.param)
    return path, models.load(path)


@pytest.mark.parametrize("name", ["ingest_commands", "apply_insert_defaults", "cascade_delete"])
def test_matches_model(spark, case, name):
    path, tables = case
    check(spark_rows(getattr(jobs, name)(spark, path)), model_rows(getattr(models, name)(tables)))


def test_settle_checkout(spark, case):
    path, tables = case
    got = [(r.seq, r.order_id, r.payment_method, r.amount, r.status, json.loads(r.payment_details))
           for r in jobs.settle_checkout(spark, path).collect()]
    want = [(s, o, m, a, st, json.loads(d)) for s, o, m, a, st, d in models.settle_checkout(tables)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("name,sql", [("audit_foreign_keys", quality.AUDIT_FOREIGN_KEYS_SQL),
                                      ("authorize_commands", quality.AUTHORIZE_COMMANDS_SQL)])
def test_matches_sql(spark, case, name, sql):
    path, _ = case
    assert_same(getattr(jobs, name)(spark, path), path, sql)


def test_load_shop_tables_counts_rows(spark, sf):
    got = {r.table_name: r.rows for r in jobs.load_shop_tables(spark, sf).collect()}
    want = {n: pq.ParquetFile(os.path.join(sf, f"{n}.parquet")).metadata.num_rows for n in SHOP_TABLES}
    assert got == want


def test_load_table_refuses_a_missing_column(spark, tmp_path):
    path = str(tmp_path / "users.parquet")
    spark.createDataFrame([(1, "a")], "id bigint, name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, "users", path)


def test_export_round_trip(spark, sf):
    docs = {r.id: json.loads(r.document) for r in jobs.export_product_documents(spark, sf).collect()}
    want = jobs.product_documents(spark, sf).collect()
    assert len(docs) == len(want)
    for row in want:
        d = docs[row.id]
        assert d["name"] == row.name and d["status"] == row.status
        assert [i["id"] for i in d["images"]] == [i.id for i in row.images]
        assert d["specifications"] == dict(row.specifications)
        assert "status" in d and "images" in d and "specifications" in d  # nulls and empties kept


def test_seed_only_into_an_empty_shop(spark, sf, tmp_path):
    full = Store.open(spark, sf)
    assert {r.rows_added for r in seed.seed_report(full).collect()} == {0}
    empty = full.with_tables(categories=full.categories.limit(0))
    added = {r.table_name: r.rows_added for r in seed.seed_report(empty).collect()}
    assert added == {"categories": 5, "products": 6, "product_images": 8, "product_specifications": 13,
                     "product_features": 11, "users": 2}
    out = str(tmp_path / "seeded")
    assert seed.seed_if_empty(empty, out) is True
    assert sorted(os.listdir(out)) == sorted(f"{n}.parquet" for n in seed.SEED_TABLES)
    assert seed.seed_if_empty(full, str(tmp_path / "untouched")) is False
    assert not os.path.exists(str(tmp_path / "untouched"))


def _planted(spark):
    """A tiny shop with one planted fault of each kind (rows made up for the test)."""
    t = dt.datetime(2024, 1, 1)
    s = Store(spark)
    tables = {}
    for name, schema in list(SHOP_TABLES.items()):
        tables[name] = spark.createDataFrame([], schema)
    tables["users"] = spark.createDataFrame([
        (1, "Ann", "ann@x.example", "customer", "+1 555 0100 0000", None, None, None, None, None, "active", t, t),
        (1, "Bob", "ANN@x.example", "boss", "0" * 25, None, None, None, None, None, "gone", t, t),
    ], SHOP_TABLES["users"])
    tables["categories"] = spark.createDataFrame([(1, "Teas", None, "active", t, t)], SHOP_TABLES["categories"])
    tables["products"] = spark.createDataFrame([
        (1, "Tea", None, Decimal("-1.00"), None, 9, 5, Decimal("6.00"), 0, None, "active", None, t, t),
    ], SHOP_TABLES["products"])
    tables["product_reviews"] = spark.createDataFrame([(1, 1, 1, 7, None, "pending", t, t)],
                                                      SHOP_TABLES["product_reviews"])
    return Store(spark, tables)


def test_audits_find_planted_faults(spark):
    store = _planted(spark)
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in quality.audit_constraints(store).collect() if r.violations}
    assert got == {
        ("users", "primary_key", "id"): 1, ("users", "unique", "lower(email)"): 1,
        ("users", "domain", "role"): 1, ("users", "domain", "status"): 1, ("users", "length", "phone"): 1,
        ("products", "range", "price"): 1, ("products", "range", "rating"): 1,
        ("product_reviews", "range", "rating"): 1,
    }
    fks = {(r.child_table, r.fk_column, r.missing_value) for r in quality.audit_foreign_keys(store).collect()}
    assert fks == {("products", "category_id", 9)}
    report = {(r.check, r.table_name, r.column_name): r.violations for r in quality.data_quality_report(store).collect()}
    assert report[("foreign_key", "products", "category_id")] == 1
    assert report[("email_duplicate", "users", "email")] == 2


def test_validate_commands_lists_every_failure(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    # Requests made up for the test: one clean, one with two faults, one truncated.
    log = spark.createDataFrame([
        (1, t, 5, "users.register", '{"name": "Ann Lee", "email": "ann@x.example"}'),
        (2, t, 5, "users.register", '{"name": " A ", "email": "not-an-email"}'),
        (3, t, 5, "products.review", '{"productId": 1, "rat'),
    ], SHOP_TABLES["command_log"])
    store = Store(spark, {"command_log": log})
    got = {r.seq: (r.valid, {(f.field, f.rule) for f in r.failures}) for r in quality.validate_commands(store).collect()}
    assert got[1] == (True, set())
    assert got[2] == (False, {("name", "2+ characters"), ("email", "email")})
    assert got[3] == (False, {("payload", "json object")})


def test_typed_commands_and_quarantine(spark, sf, tmp_path):
    from shoplake.sources.commands import KNOWN_KINDS, typed_commands, write_commands

    store = Store.open(spark, sf)
    tables = typed_commands(store.command_log)
    states = {r.state: r.n for r in jobs.ingest_commands(spark, sf).groupBy("state").count()
              .withColumnRenamed("count", "n").collect()}
    assert tables["quarantine"].count() == states.get("malformed", 0) + states.get("unknown", 0)
    assert sum(tables[k].count() for k in KNOWN_KINDS) == states["ok"]
    orders = tables["orders.create"]
    assert orders.schema["shippingAddress"].dataType.fieldNames()[0] == "firstName"
    out = write_commands(tables, str(tmp_path / "commands"))
    assert len(os.listdir(out)) == len(KNOWN_KINDS) + 1


def test_typed_commands_shuffle_the_log_once(spark):
    from shoplake.sources.commands import typed_commands

    t = dt.datetime(2024, 1, 1)
    # A made-up log with a repeated delivery, a cut-off payload and a kind in the wrong case.
    log = spark.createDataFrame([
        (1, t, 5, "cart.add", '{"productId": 7, "quantity": "2"}'), (1, t, 5, "cart.add", '{"productId": 7, "quantity": "2"}'),
        (2, t, None, "cart.add", '{"productId": 7'), (3, t, 5, "Cart.Add", "{}"), (4, t, 5, "cart.clear", "{}"),
    ], SHOP_TABLES["command_log"])
    tables = typed_commands(log)
    assert [tuple(r) for r in tables["cart.add"].collect()] == [(1, t, 5, "7", "2", None)]
    assert {(r.seq, r.state, r.payload) for r in tables["quarantine"].collect()} == {
        (2, "malformed", '{"productId": 7'), (3, "unknown", "{}")}
    assert [r.seq for r in tables["cart.clear"].collect()] == [4]
    assert not any("Exchange" in df._jdf.queryExecution().executedPlan().toString() for df in tables.values())


def test_log_copies_are_checked(spark):
    t = dt.datetime(2024, 1, 1)
    # A made-up log: seq 1 is delivered twice identically, seq 2 twice with different bodies.
    log = spark.createDataFrame([
        (1, t, 5, "cart.clear", "{}"), (1, t, 5, "cart.clear", "{}"),
        (2, t, 5, "cart.clear", "{}"), (2, t, 5, "cart.clear", '{"sessionId": "x"}'),
    ], SHOP_TABLES["command_log"])
    got = {r.rule: r.violations for r in quality.audit_constraints(Store(spark, {"command_log": log}),
                                                                   ["command_log"]).collect()}
    assert got["copies_differ"] == 1


def test_validation_covers_every_kind(spark, sf):
    from shoplake.sources.commands import KNOWN_KINDS

    kinds = {r.kind for r in quality.validate_commands(Store.open(spark, sf)).select("kind").distinct().collect()}
    assert kinds <= set(KNOWN_KINDS)
    assert set(quality._rules()) == set(KNOWN_KINDS)
