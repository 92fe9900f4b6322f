"""Running carts from the stream of cart requests.

Adds, quantity changes and removals are applied to each cart in arrival order, with the
stock check.  Only a cart's owner can change its lines, so every request belongs to one
cart (session), and a keyed operator keeps that cart's touched lines as state.
Lines that requests made are part of it, under the ids that clients were told, so
they can be changed and removed like stored ones.  Stock is taken as given; it is not
reserved.

The same update, run over a whole log at once, is the batch job; fed with requests of
one kind, both end where ``add_to_cart``, ``set_cart_quantity`` and ``remove_cart_items``
end.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplake.functions.values import as_int
from shoplake.operators.ids import next_id
from shoplake.operators.materialize import share
from shoplake.plans.carts import first_sessions
from shoplake.plans.changes.carts import made_session
from shoplake.plans.changes.common import Changes, with_actor
from shoplake.sources.commands import distinct_requests
from shoplake.sources.tables import Store
from shoplake.streaming.common import latest_per_key, log_stream, run_available, write_batch

# The keyed update below runs in Python on executors; its functions are
# shipped with the tasks, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CART_KINDS = ("cart.add", "cart.update", "cart.remove")
LINE_REQUEST = "productId string, itemId string, quantity string, sessionId string"
# A changed line, its quantity null when it is gone; or, without ``item_id``, a new session.
OUT_SCHEMA = "session_id string, item_id bigint, product_id bigint, quantity int, created string, user_id bigint, seq bigint"


def cart_events(store: Store, log: DataFrame) -> DataFrame:
    """Cart requests with the session they work on and the stored line they concern
    (``stored_id``, ``stored_quantity``), if any, as ``session_id``, ``seq`` and a JSON ``event``:
    pandas would turn integers into floats where some are null.  ``quantity`` is null where
    a request fails a check that does not depend on earlier ones."""
    r = log.filter(F.col("kind").isin(*CART_KINDS) & F.json_object_keys("payload").isNotNull())
    r = with_actor(r.withColumn("p", F.from_json("payload", LINE_REQUEST)), store, alias="signed_in")
    first = first_sessions(store).select(F.col("user_id").alias("actor_id"), F.col("session_id").alias("first_session"))
    r = r.join(first, "actor_id", "left")
    is_add = F.col("kind") == "cart.add"
    own = F.when(F.col("signed_in"), F.col("first_session"))
    named = F.when(is_add | F.col("signed_in"), made_session(F.col("signed_in"))).otherwise(F.col("p.sessionId"))
    r = r.select("seq", F.col("ts").cast("string").alias("ts"), F.regexp_replace("kind", "^cart[.]", "").alias("op"),
                 F.coalesce(own, named).alias("session_id"), (is_add & own.isNull()).alias("new_session"),
                 F.when(F.col("signed_in"), F.col("actor_id")).alias("user_id"),
                 F.when(is_add, as_int(F.col("p.productId"))).alias("asked_product"),
                 F.when(~is_add, as_int(F.col("p.itemId"))).alias("item_id"),
                 as_int(F.col("p.quantity"), "int").alias("asked")).filter("session_id is not null")
    lines = store.cart_items.select("session_id", F.col("id").alias("stored_id"), F.col("product_id").alias("_product"), F.col("quantity").alias("stored_quantity"))
    same = F.when(F.col("op") == "add", F.col("asked_product") == F.col("_product")).otherwise(F.col("item_id") == F.col("stored_id"))
    r = r.join(lines.withColumnRenamed("session_id", "_session"), (F.col("session_id") == F.col("_session")) & same, "left")
    r = r.withColumn("product_id", F.coalesce("asked_product", "_product"))
    products = store.products.select(F.col("id").alias("product_id"), F.col("stock").cast("int").alias("stock"), "status")
    r = r.join(products, "product_id", "left")
    ok = (F.when(F.col("op") == "add", (F.col("status") == "active") & (F.col("asked") >= 1))
          .when(F.col("op") == "update", F.col("asked") >= 0).otherwise(F.lit(True)))
    event = F.struct("seq", "ts", "op", "new_session", "user_id", "product_id", "item_id", "stored_id", "stored_quantity",
                     "stock", F.when(ok, F.coalesce("asked", F.lit(0))).alias("quantity"))
    return r.select("session_id", "seq", F.to_json(event, {"ignoreNullFields": "false"}).alias("event"))


class Cart:
    """The touched lines of one cart: ``id -> [product, quantity, stock, created]``, the
    quantity None once the line is gone."""

    def __init__(self, saved: str | None = None):
        self.lines, self.made = json.loads(saved) if saved else ({}, None)
        self.changed: set[str] = set()

    def saved(self) -> str:
        return json.dumps((self.lines, self.made))

    def apply(self, event: dict, highest: int) -> None:
        """Apply one request; a new line's id is its arrival number after the ``highest`` id."""
        stored = event["stored_id"]
        if stored is not None:
            self.lines.setdefault(str(stored), [event["product_id"], event["stored_quantity"], event["stock"], None])
        if event["op"] == "add" and event["new_session"] and self.made is None:
            self.made = [event["seq"], event["ts"], event["user_id"]]
            self.changed.add("")
        asked = event["quantity"]
        if asked is None:
            return
        if event["op"] == "add":
            here = [i for i, line in self.lines.items() if line[0] == event["product_id"] and line[1] is not None]
            at = here[0] if here else str(highest + event["seq"])
            total = asked + (self.lines[at][1] if here else 0)
            if event["stock"] is None or total > event["stock"]:
                return
            self.lines.setdefault(at, [event["product_id"], 0, event["stock"], event["ts"]])[1] = total
        else:
            at = str(event["item_id"])
            line = self.lines.get(at)
            if line is None or line[1] is None or event["op"] == "update" and (line[2] is None or asked > line[2]):
                return
            line[1] = asked or None if event["op"] == "update" else None
        self.changed.add(at)

    def rows(self, session: str) -> list[tuple]:
        """What changed since the last call, as rows of ``OUT_SCHEMA``."""
        out = [(session, int(i), *self.lines[i][:2], self.lines[i][3], None, None) for i in sorted(self.changed - {""})]
        if "" in self.changed:
            out.append((session, None, None, None, self.made[1], self.made[2], self.made[0]))
        self.changed = set()
        return out


def _table(rows: list[tuple]) -> pd.DataFrame:
    columns = [part.split()[0] for part in OUT_SCHEMA.split(", ")]
    kinds = {"item_id": "Int64", "product_id": "Int64", "quantity": "Int32", "user_id": "Int64", "seq": "Int64"}
    return pd.DataFrame(rows, columns=columns).astype(kinds)


def _updater(highest: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cart = Cart(state.get[0] if state.exists else None)
        for event in sorted((json.loads(e) for batch in batches for e in batch["event"]), key=lambda e: e["seq"]):
            cart.apply(event, highest)
        state.update((cart.saved(),))
        # Most carts change a line or two: one text costs far less than a typed table of each.
        columns = [part.split()[0] for part in OUT_SCHEMA.split(", ")]
        yield pd.DataFrame({"rows": [json.dumps([dict(zip(columns, row)) for row in cart.rows(key[0])])]})

    return update


def _folder(highest: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Events come sorted by session and arrival; only one cart is held at a time."""
        session, cart = None, Cart()
        for batch in batches:
            done = []
            for owner, event in zip(batch["session_id"], batch["event"]):
                if owner != session:
                    done += cart.rows(session)
                    session, cart = owner, Cart()
                cart.apply(json.loads(event), highest)
            yield _table(done)
        yield _table(cart.rows(session))

    return fold


def _carts_after(store: Store, lines: DataFrame, made: DataFrame) -> Changes:
    """New versions of the cart tables from changed ``lines`` and ``made`` sessions."""
    items, sessions = store.cart_items, store.cart_sessions
    touched = lines.select(F.col("item_id").alias("_id"), F.col("quantity").alias("_quantity"))
    kept = items.join(touched, items["id"] == touched["_id"], "left").filter("_id is null or _quantity is not null")
    kept = kept.withColumn("quantity", F.coalesce("_quantity", "quantity")).select(*items.columns)
    created = F.col("created").cast("timestamp_ntz")
    new = lines.filter("created is not null and quantity is not null").select(
        F.col("item_id").alias("id"), "session_id", "product_id", "quantity", created.alias("created_at"), created.alias("updated_at"))
    fresh = made.crossJoin(F.broadcast(next_id(sessions))).select(
        (F.col("_base") + F.col("seq")).alias("id"), "session_id", "user_id", created.alias("created_at"), created.alias("updated_at"))
    return Changes(lines, {"cart_items": kept.unionByName(new), "cart_sessions": sessions.unionByName(fresh)})


def start_carts_stream(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Process the log files under ``source`` up to now; call again to pick up where the
    checkpoint left off."""
    events = cart_events(store, log_stream(spark, source, max_files).dropDuplicates(["seq"]))
    highest = next_id(store.cart_items).first()["_base"]
    changes = events.groupBy("session_id").applyInPandasWithState(
        _updater(highest), "rows string", "cart string", "update", GroupStateTimeout.NoTimeout)
    fields = ", ".join(column.replace(" ", ": ", 1) for column in OUT_SCHEMA.split(", "))
    changes = changes.select(F.inline(F.from_json("rows", f"array<struct<{fields}>>")))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_available(changes.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def current_carts(spark: SparkSession, store: Store, out: str) -> Changes:
    """The cart tables as left by every batch so far."""
    lines = latest_per_key(spark, out, ["item_id"], ["session_id", "product_id", "quantity", "created"], "item_id is not null")
    return _carts_after(store, lines, spark.read.parquet(out).filter("item_id is null"))


def stream_carts(spark: SparkSession, source: str, store: Store, out: str, checkpoint: str) -> DataFrame:
    """Run the stream over the log available now and return every cart line after it."""
    start_carts_stream(spark, source, store, out, checkpoint)
    return current_carts(spark, store, out).tables["cart_items"]


def change_carts(store: Store) -> Changes:
    """Apply all adds, quantity changes and removals of the log in arrival order, at once."""
    events = cart_events(store, distinct_requests(store.command_log.filter(F.col("kind").isin(*CART_KINDS))))
    highest = next_id(store.cart_items).first()["_base"]
    changes = events.repartition("session_id").sortWithinPartitions("session_id", "seq").mapInPandas(_folder(highest), OUT_SCHEMA)
    # Both cart tables read the changes, lines twice; the carts are folded once.
    changes = share(changes.withColumn("_run", F.lit(uuid.uuid4().hex))).drop("_run")
    return _carts_after(store, changes.filter("item_id is not null"), changes.filter("item_id is null"))
