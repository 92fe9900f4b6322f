"""Account changes: registration, profile edits and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import normalize_email, strip, valid_email, valid_iso_date, valid_phone
from shoplake.functions.values import as_int
from shoplake.operators.ids import assign_ids, next_id
from shoplake.plans.changes.common import Changes, last_values, lookup, mark_first, with_actor
from shoplake.sources.commands import requests
from shoplake.sources.tables import Store

USER_STATUSES = ("active", "inactive")
PROFILE_FIELDS = ("name", "phone", "address", "city", "state", "zip_code", "birthdate")


def registrations(store: Store) -> DataFrame:
    """Parsed registration requests with the defaults a new account takes:
    ids after the highest user id in arrival order, role customer, status
    active, both times set to the request time.  No checks happen here."""
    r = requests(store.command_log, "users.register").filter("ok")
    rows = assign_ids(r, "seq", next_id(store.users), "id")
    return rows.select(
        "seq", "id", F.col("p.name").alias("name"), F.col("p.email").alias("email"),
        F.col("p.phone").alias("phone"), F.lit("customer").alias("role"), F.lit("active").alias("status"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def register_users(store: Store) -> Changes:
    """Register customers unless the canonical email already belongs to an
    account or an earlier accepted request."""
    r = requests(store.command_log, "users.register")
    r = r.withColumn("name", strip(F.col("p.name"))).withColumn("canon", normalize_email(F.col("p.email")))
    taken = store.users.select(normalize_email(F.col("email")).alias("canon")).distinct().withColumn(
        "_taken", F.lit(True))
    r = r.join(taken, "canon", "left")
    valid = (F.col("ok") & F.coalesce(F.length("name") >= 2, F.lit(False)) & valid_email(F.col("p.email"))
             & (F.col("p.phone").isNull() | valid_phone(F.col("p.phone"))) & F.col("_taken").isNull())
    r = mark_first(r.withColumn("valid", valid), "valid", ["canon"])
    acc = assign_ids(r.filter("accepted"), "seq", next_id(store.users), "user_id")
    outcomes = r.join(acc.select("seq", "user_id"), "seq", "left").select("seq", "accepted", "user_id")
    new = acc.select(
        F.col("user_id").alias("id"), "name", F.col("p.email").alias("email"), F.lit("customer").alias("role"),
        F.col("p.phone").alias("phone"), F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("zip_code"), F.lit(None).cast("date").alias("birthdate"),
        F.lit("active").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return Changes(outcomes, {"users": store.users.unionByName(new)})


def patch_profiles(store: Store) -> Changes:
    r = requests(store.command_log, "users.profile")
    r = with_actor(r, store)
    p = F.col("p")
    field_ok = ((p["name"].isNull() | F.coalesce(F.length(strip(p["name"])) >= 2, F.lit(False)))
                & (p["phone"].isNull() | valid_phone(p["phone"]))
                & (p["birthdate"].isNull() | valid_iso_date(p["birthdate"])))
    r = r.withColumn("accepted", F.col("ok") & F.col("actor_ok") & field_ok)
    acc = r.filter("accepted").select(
        F.col("actor_id").alias("id"), "seq", "ts",
        *[strip(p[f]).alias(f) for f in PROFILE_FIELDS if f != "birthdate"],
        F.to_date(p["birthdate"], "yyyy-MM-dd").alias("birthdate"))
    latest = last_values(acc, "id", PROFILE_FIELDS)
    old = store.users
    patched = old.join(latest, "id").select(
        *[F.coalesce(latest[c], old[c]).alias(c) if c in PROFILE_FIELDS else
          F.col("last_ts").alias(c) if c == "updated_at" else old[c] for c in old.columns])
    outcomes = patched.select("id", *PROFILE_FIELDS, "updated_at")
    users = old.join(latest.select("id"), "id", "left_anti").unionByName(patched)
    return Changes(outcomes, {"users": users})


def set_user_status(store: Store) -> Changes:
    r = requests(store.command_log, "users.status")
    r = with_actor(r, store, admin=True).withColumn("user_id", as_int(F.col("p.id")))
    r = lookup(r, store.users, "user_id", "id", [], "usr_")
    r = r.withColumn("accepted", F.col("ok") & F.col("actor_ok") & F.col("usr_found")
                     & F.coalesce(F.col("p.status").isin(*USER_STATUSES), F.lit(False)))
    last = r.filter("accepted").groupBy(F.col("user_id").alias("id")).agg(
        F.max_by(F.struct(F.col("p.status").alias("status"), "ts"), "seq").alias("l")).select(
        "id", F.col("l.status").alias("status"), F.col("l.ts").alias("updated_at"))
    old = store.users
    o = old.join(last.withColumnRenamed("status", "_s").withColumnRenamed("updated_at", "_u"), "id", "left")
    users = o.select(*[F.coalesce(F.col("_s"), old["status"]).alias(c) if c == "status" else
                       F.coalesce(F.col("_u"), old["updated_at"]).alias(c) if c == "updated_at" else old[c]
                       for c in old.columns])
    return Changes(last, {"users": users})
