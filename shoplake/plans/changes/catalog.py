"""Category changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.text import is_blank, strip
from shoplake.functions.values import as_int
from shoplake.operators.ids import assign_ids, next_id
from shoplake.operators.materialize import materialize
from shoplake.plans.changes.common import Changes, last_values, lookup, mark_first, with_actor
from shoplake.sources.commands import requests
from shoplake.sources.tables import Store


def create_categories(store: Store) -> Changes:
    """Insert categories unless the name (ignoring case) is held by any
    category, inactive ones included, or by an earlier accepted request."""
    r = requests(store.command_log, "categories.create")
    r = with_actor(r, store, admin=True)
    r = r.withColumn("name", strip(F.col("p.name"))).withColumn("_lname", F.lower(F.col("name")))
    held = store.categories.select(F.lower(F.col("name")).alias("_lname")).distinct()
    r = r.join(held.withColumn("_held", F.lit(True)), "_lname", "left")
    r = r.withColumn("valid", F.col("ok") & F.col("actor_ok") & ~is_blank(F.col("name")) & F.col("_held").isNull())
    r = mark_first(r, "valid", ["_lname"])
    acc = assign_ids(r.filter("accepted"), "seq", next_id(store.categories), "category_id")
    outcomes = r.join(acc.select("seq", "category_id"), "seq", "left").select(
        "seq", "accepted", "category_id", "name")
    new = acc.select(F.col("category_id").alias("id"), "name", strip(F.col("p.description")).alias("description"),
                     F.lit("active").alias("status"), F.col("ts").alias("created_at"),
                     F.col("ts").alias("updated_at"))
    return Changes(outcomes, {"categories": store.categories.unionByName(new)})


def _free_names(renames: DataFrame, categories: DataFrame) -> DataFrame:
    """``seq`` and ``free``: whether no other category holds the name when the request
    arrives.

    That depends on which earlier renames were accepted, so all are decided again
    until nothing changes.  The first k decisions are final after k passes at most; a
    few passes do unless long chains of categories wait for each other's names."""
    start = categories.select(F.lit(-1).cast("bigint").alias("seq"), F.col("id").alias("category_id"),
                              F.lower(strip(F.col("name"))).alias("name"))
    decided = materialize(renames.withColumn("free", F.lit(True)))
    before = (Window.unboundedPreceding, -1)
    while True:
        names = start.unionByName(decided.filter("free").drop("free"))
        given_up = names.withColumn("name", F.lag("name").over(Window.partitionBy("category_id").orderBy("seq"))).filter("name is not null")
        steps = (names.withColumn("held", F.lit(1)).unionByName(given_up.withColumn("held", F.lit(-1)))
                 .withColumn("was", F.lit(None).cast("boolean"))
                 .unionByName(decided.withColumnRenamed("free", "was").withColumn("held", F.lit(0))))
        everyone = F.sum("held").over(Window.partitionBy("name").orderBy("seq").rangeBetween(*before))
        itself = F.sum("held").over(Window.partitionBy("name", "category_id").orderBy("seq").rangeBetween(*before))
        again = steps.withColumn("free", F.coalesce(everyone, F.lit(0)) == F.coalesce(itself, F.lit(0))).filter("was is not null")
        again = materialize(again.select("seq", "category_id", "name", "free", "was"))
        decided = again.drop("was")
        if again.filter("free != was").isEmpty():
            return decided.select("seq", "free")


def patch_categories(store: Store) -> Changes:
    """Rename or redescribe categories.  A name is refused while another category
    holds it; names given up by earlier requests are free again."""
    r = requests(store.command_log, "categories.update")
    r = with_actor(r, store, admin=True)
    r = r.withColumn("category_id", as_int(F.col("p.id"))).withColumn("name", strip(F.col("p.name")))
    r = lookup(r, store.categories, "category_id", "id", [], "cat_")
    named = F.col("p.name").isNotNull()
    r = r.withColumn("valid", F.col("ok") & F.col("actor_ok") & F.col("cat_found") & (~named | ~is_blank(F.col("name"))))
    free = _free_names(r.filter(F.col("valid") & named).select("seq", "category_id", F.lower("name").alias("name")),
                       store.categories)
    r = r.join(free, "seq", "left").withColumn("accepted", F.col("valid") & (~named | F.coalesce("free", F.lit(False))))
    outcomes = r.select("seq", "category_id", "accepted")
    acc = r.filter("accepted").withColumn("description", strip(F.col("p.description"))).withColumn(
        "id", F.col("category_id"))
    latest = last_values(acc, "id", ("name", "description"))
    old = store.categories
    patched = old.join(latest, "id").select(
        "id", F.coalesce(latest["name"], old["name"]).alias("name"),
        F.coalesce(latest["description"], old["description"]).alias("description"),
        old["status"], old["created_at"], F.col("last_ts").alias("updated_at"))
    categories = old.join(latest.select("id"), "id", "left_anti").unionByName(patched)
    return Changes(outcomes, {"categories": categories})


def deactivate_categories(store: Store) -> Changes:
    r = requests(store.command_log, "categories.delete")
    r = with_actor(r, store, admin=True).withColumn("category_id", as_int(F.col("p.id")))
    r = lookup(r, store.categories, "category_id", "id", [], "cat_")
    busy = store.products.filter(F.col("status") == "active").select(
        F.col("category_id").alias("_busy")).distinct()
    r = r.join(busy, r["category_id"] == busy["_busy"], "left")
    r = r.withColumn("accepted", F.col("ok") & F.col("actor_ok") & F.col("cat_found") & F.col("_busy").isNull())
    outcomes = r.select("seq", "category_id", "accepted")
    done = r.filter("accepted").groupBy(F.col("category_id").alias("id")).agg(F.max_by("ts", "seq").alias("_ts"))
    old = store.categories
    categories = old.join(done, "id", "left").select(
        *[F.when(F.col("_ts").isNotNull(), F.lit("inactive")).otherwise(old["status"]).alias("status")
          if c == "status" else
          (F.coalesce(F.col("_ts"), old["updated_at"]).alias("updated_at") if c == "updated_at" else old[c])
          for c in old.columns])
    return Changes(outcomes, {"categories": categories})
