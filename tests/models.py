"""Plain sequential models of the change jobs: each request is applied one at
a time in arrival order to Python dictionaries, exactly as the rules read.
They are slow and simple on purpose, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

# White space as JavaScript's trim() sees it.
JS_WS = " \t\n\x0b\x0c\r\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def trim(s):
    return None if s is None else s.strip(JS_WS)


def load(path):
    out = {}
    for name in ("users", "categories", "products", "product_images", "product_specifications", "shop_orders",
                 "order_items", "product_reviews", "wishlist", "cart_sessions", "cart_items", "command_log"):
        out[name] = pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()
    return out


def reqs(t, kind):
    """Distinct requests of a kind in seq order, with parsed payload (None
    when it is not a JSON object)."""
    seen = {}
    for r in t["command_log"]:
        if r["kind"] == kind and r["seq"] not in seen:
            seen[r["seq"]] = r
    out = []
    for seq in sorted(seen):
        r = dict(seen[seq])
        try:
            p = json.loads(r["payload"], parse_float=Decimal)
            r["p"] = p if isinstance(p, dict) else None
        except ValueError:
            r["p"] = None
        out.append(r)
    return out


def to_int(v):
    """A JSON integer, or a string of digits."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        return int(v)
    return None


def to_num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", v):
        return Decimal(v)
    return None


def text(v):
    """A payload value as text, as a JSON reader typed to strings gives it."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def users_by_id(t):
    return {u["id"]: u for u in t["users"]}


def active(t, uid):
    u = users_by_id(t).get(uid)
    return u is not None and u["status"] == "active"


def admin(t, uid):
    u = users_by_id(t).get(uid)
    return u is not None and u["status"] == "active" and u["role"] == "admin"


def blank(v):
    return v is None or trim(text(v)) == ""


def first_sessions(t):
    best = {}
    for s in t["cart_sessions"]:
        if s["user_id"] is not None and (s["user_id"] not in best or s["id"] < best[s["user_id"]]["id"]):
            best[s["user_id"]] = s
    return {u: s["session_id"] for u, s in best.items()}


# -- products ---------------------------------------------------------------------

def create_products(t):
    cats = {c["id"] for c in t["categories"] if c["status"] == "active"}
    next_id = max([p["id"] for p in t["products"]], default=0)
    out = []
    for r in reqs(t, "products.create"):
        p = r["p"]
        ok = p is not None and admin(t, r["actor_id"])
        if ok:
            price, cat = to_num(p.get("price")), to_int(p.get("category_id"))
            stock = to_int(p.get("stock"))
            ok = (not blank(p.get("name")) and not blank(p.get("description")) and price is not None
                  and price >= 0 and cat is not None and cat >= 1 and cat in cats
                  and stock is not None and stock >= 0)
        badge = (text(p["badge"]) if "badge" in p else "New Product") if p is not None else "New Product"
        pid = None
        if ok:
            next_id += 1
            pid = next_id
        out.append((r["seq"], ok, pid, badge if ok else None, "active" if ok else None))
    return out


def explode_product_children(t):
    out = []
    for r in reqs(t, "products.create"):
        p = r["p"]
        if p is None:
            continue
        for i, v in enumerate(p.get("images") or []):
            out.append((r["seq"], "image", str(i), text(v), i == 0))
        for i, v in enumerate(p.get("features") or []):
            out.append((r["seq"], "feature", str(i), text(v), False))
        for k, v in (p.get("specifications") or {}).items():
            out.append((r["seq"], "spec", k, text(v), False))
    return out


def _patch_ok(t, r):
    p = r["p"]
    if p is None or not admin(t, r["actor_id"]):
        return False
    prods = {x["id"] for x in t["products"]}
    cats = {c["id"] for c in t["categories"]}
    if to_int(p.get("id")) not in prods:
        return False
    if p.get("name") is not None and blank(p.get("name")):
        return False
    if p.get("price") is not None and not (to_num(p["price"]) is not None and to_num(p["price"]) >= 0):
        return False
    if p.get("stock") is not None and not (to_int(p["stock"]) is not None and to_int(p["stock"]) >= 0):
        return False
    if p.get("category_id") is not None and to_int(p["category_id"]) not in cats:
        return False
    if p.get("status") is not None and text(p["status"]) not in ("active", "inactive"):
        return False
    return True


def patch_products(t):
    rows = {p["id"]: dict(p) for p in t["products"]}
    touched = set()
    for r in reqs(t, "products.update"):
        if not _patch_ok(t, r):
            continue
        p = r["p"]
        row = rows[to_int(p["id"])]
        for f in ("name", "description"):
            if p.get(f) is not None:
                row[f] = trim(text(p[f]))
        for f in ("price", "original_price"):
            if p.get(f) is not None:
                row[f] = money(to_num(p[f]))
        for f in ("category_id", "stock"):
            if p.get(f) is not None:
                row[f] = to_int(p[f])
        for f in ("badge", "status"):
            if p.get(f) is not None:
                row[f] = text(p[f])
        row["updated_at"] = r["ts"]
        touched.add(row["id"])
    cols = ("id", "name", "description", "price", "original_price", "category_id", "stock", "badge", "status",
            "slug", "updated_at")
    return [tuple(rows[i][c] for c in cols) for i in touched]


def replace_product_children(t):
    last = {}
    for r in reqs(t, "products.update"):
        if _patch_ok(t, r):
            last[to_int(r["p"]["id"])] = r["p"]
    return [(i, [text(x) for x in (p.get("images") or [])],
             {k: text(v) for k, v in (p.get("specifications") or {}).items()}) for i, p in last.items()]


def deactivate_products(t):
    prods = {p["id"] for p in t["products"]}
    out = []
    for r in reqs(t, "products.delete"):
        p = r["p"]
        pid = to_int(p.get("id")) if p is not None else None
        out.append((r["seq"], pid, p is not None and admin(t, r["actor_id"]) and pid in prods))
    return out


def _published(t):
    """Creates, updates and deletes one at a time on a copy of the products."""
    ids = {seq: pid for seq, ok, pid, _, _ in create_products(t) if ok}
    now = dict(t, products=[dict(p) for p in t["products"]])
    rows = {p["id"]: p for p in now["products"]}
    bodies = {}
    events = [(r["seq"], kind, r) for kind in ("create", "update", "delete") for r in reqs(t, f"products.{kind}")]
    for seq, kind, r in sorted(events, key=lambda e: e[0]):
        p = r["p"]
        if kind == "create" and seq in ids:
            pid = ids[seq]
            rows[pid] = {"id": pid, "name": trim(text(p["name"])), "description": trim(text(p["description"])), "price": money(to_num(p["price"])),
                         "category_id": to_int(p["category_id"]), "status": "active"}
            now["products"].append(rows[pid])
            bodies[pid] = p
        elif kind == "update" and _patch_ok(now, r):
            row = rows[to_int(p["id"])]
            for field, read in (("name", lambda v: trim(text(v))), ("description", lambda v: trim(text(v))), ("price", lambda v: money(to_num(v))),
                                ("category_id", to_int), ("status", text)):
                if p.get(field) is not None:
                    row[field] = read(p[field])
            bodies[row["id"]] = p
        elif kind == "delete" and p is not None and admin(t, r["actor_id"]) and to_int(p.get("id")) in rows:
            rows[to_int(p["id"])]["status"] = "inactive"
    cats = {c["id"]: c["name"] for c in t["categories"]}
    images, specs = {}, {}
    for i in sorted(t["product_images"], key=lambda i: (not i["is_primary"], i["display_order"] is None, i["display_order"] or 0, i["id"])):
        images.setdefault(i["product_id"], []).append(i["image_url"])
    for x in sorted(t["product_specifications"], key=lambda x: x["id"]):
        specs.setdefault(x["product_id"], {})[x["spec_key"]] = x["spec_value"]
    out = []
    for pid, row in rows.items():
        if row["status"] != "active":
            continue
        if pid in bodies:
            b = bodies[pid]
            own = ([text(x) for x in b.get("images") or []], [text(x) for x in b.get("features") or []],
                   {k: text(v) for k, v in (b.get("specifications") or {}).items()})
        else:
            own = (images.get(pid, []), [], specs.get(pid, {}))
        out.append((pid, row["name"], row["price"], cats.get(row["category_id"]), *own, row["description"]))
    return out


def publish_catalog(t):
    return [page[:-1] for page in _published(t)]


def build_search_index(t):
    hits = {}
    for pid, name, _, category, _, features, specs, description in _published(t):
        for value in (name, description, category, *features, *specs, *specs.values()):
            for word in slug(value).split("-") if value is not None else ():
                if word:
                    hits[word, pid] = hits.get((word, pid), 0) + 1
    pages = {}
    for word, _ in hits:
        pages[word] = pages.get(word, 0) + 1
    return [(word, pid, n, pages[word]) for (word, pid), n in hits.items()]


def audit_checkout_prices(t):
    placed = {seq: order for seq, ok, order, *_ in checkout_orders(t)[0] if ok}
    prices = {p["id"]: p["price"] for p in t["products"]}
    out = []
    for seq, kind, r in sorted([(r["seq"], "pay", r) for r in reqs(t, "orders.create")] + [(r["seq"], "set", r) for r in reqs(t, "products.update")],
                               key=lambda e: e[0]):
        if kind == "set" and _patch_ok(t, r) and r["p"].get("price") is not None:
            prices[to_int(r["p"]["id"])] = money(to_num(r["p"]["price"]))
        elif kind == "pay" and seq in placed:
            for i, (pid, _, price, quantity) in enumerate(_order_lines(t, r["p"])):
                out.append((seq, i, placed[seq], pid, quantity, money(price), prices[pid], (prices[pid] - money(price)) * quantity))
    return out


def add_reviews(t):
    prods = {p["id"] for p in t["products"] if p["status"] == "active"}
    pairs = {(x["user_id"], x["product_id"]) for x in t["product_reviews"]}
    next_id = max([x["id"] for x in t["product_reviews"]], default=0)
    out = []
    for r in reqs(t, "products.review"):
        p = r["p"]
        if p is None or not active(t, r["actor_id"]):
            continue
        pid, rating = to_int(p.get("productId")), to_int(p.get("rating"))
        if pid not in prods or rating is None or not 1 <= rating <= 5 or (r["actor_id"], pid) in pairs:
            continue
        pairs.add((r["actor_id"], pid))
        next_id += 1
        out.append((r["seq"], next_id, pid, r["actor_id"], rating, trim(text(p.get("review_text"))), "pending",
                    r["ts"]))
    return out


def refresh_ratings(t):
    new = add_reviews(t)
    touched = {x[2] for x in new}
    ratings = {}
    for x in t["product_reviews"]:
        ratings.setdefault(x["product_id"], []).append(x["rating"])
    for x in new:
        ratings.setdefault(x[2], []).append(x[4])
    out = []
    for pid in touched:
        rs = ratings[pid]
        mean = Decimal(sum(rs)) / Decimal(len(rs))
        r4 = mean.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        out.append((pid, len(rs), r4.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    return out


# -- categories -------------------------------------------------------------------

def create_categories(t):
    names = {c["name"].lower() for c in t["categories"]}
    next_id = max(c["id"] for c in t["categories"])
    out = []
    for r in reqs(t, "categories.create"):
        p = r["p"]
        name = trim(text(p.get("name"))) if p is not None else None
        ok = p is not None and admin(t, r["actor_id"]) and not blank(name) and name.lower() not in names
        cid = None
        if ok:
            names.add(name.lower())
            next_id += 1
            cid = next_id
        out.append((r["seq"], ok, cid, name))
    return out


def patch_categories(t):
    names = {c["id"]: trim(c["name"]).lower() for c in t["categories"]}
    out = []
    for r in reqs(t, "categories.update"):
        p = r["p"]
        cid = to_int(p.get("id")) if p is not None else None
        ok = p is not None and admin(t, r["actor_id"]) and cid in names
        if ok and p.get("name") is not None:
            name = trim(text(p["name"])).lower()
            ok = name != "" and all(held != name for c, held in names.items() if c != cid)
            if ok:
                names[cid] = name
        out.append((r["seq"], cid, ok))
    return out


def deactivate_categories(t):
    cats = {c["id"] for c in t["categories"]}
    busy = {p["category_id"] for p in t["products"] if p["status"] == "active"}
    out = []
    for r in reqs(t, "categories.delete"):
        p = r["p"]
        cid = to_int(p.get("id")) if p is not None else None
        out.append((r["seq"], cid, p is not None and admin(t, r["actor_id"]) and cid in cats and cid not in busy))
    return out


# -- orders -----------------------------------------------------------------------

def _order_lines(t, p):
    prods = {x["id"] for x in t["products"]}
    items = p.get("items")
    if not isinstance(items, list) or not items:
        return None
    lines = []
    for it in items:
        if not isinstance(it, dict):
            return None
        pid, name = to_int(it.get("product")), it.get("name")
        price, qty = to_num(it.get("price")), to_int(it.get("quantity"))
        if pid not in prods or name is None or price is None or qty is None:
            return None
        lines.append((pid, text(name), price, qty))
    return lines


def checkout_orders(t):
    next_id = max(o["id"] for o in t["shop_orders"])
    out, headers, new_lines = [], [], []
    for r in reqs(t, "orders.create"):
        p = r["p"]
        ok = p is not None and active(t, r["actor_id"])
        lines = None
        if ok:
            a = p.get("shippingAddress") if isinstance(p.get("shippingAddress"), dict) else {}
            ok = all(not blank(a.get(f)) for f in ("firstName", "lastName", "address", "city", "state", "zipCode",
                                                  "phone")) and not blank(p.get("deliveryMethod"))
            lines = _order_lines(t, p) if ok else None
            ok = ok and lines is not None
        if not ok:
            out.append((r["seq"], False, None, None, None, None))
            continue
        next_id += 1
        sub = money(sum(price * q for _, _, price, q in lines))
        out.append((r["seq"], True, next_id, len(lines), sub, sub))
        ms = int((r["ts"] - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))
        headers.append((r["seq"], next_id, r["actor_id"], f"ORD-{ms}-{next_id:03d}", "pending", sub,
                        Decimal("0.00"), Decimal("0.00"), sub, text(p.get("deliveryMethod")), r["ts"]))
        new_lines += lines
    return out, headers, new_lines


def order_messages(t):
    """One message per placed order and per accepted change of a status, in arrival order."""
    emails = {u["id"]: u["email"] for u in t["users"]}
    ids = {seq: order for seq, ok, order, *_ in checkout_orders(t)[0] if ok}
    orders = {o["id"]: (o["user_id"], [], o["total_amount"]) for o in t["shop_orders"]}
    for i in sorted(t["order_items"], key=lambda i: i["id"]):
        if i["order_id"] in orders:
            orders[i["order_id"]][1].append((i["product_name"], i["quantity"], i["product_price"], i["total_price"]))
    out = []
    for r in sorted(reqs(t, "orders.create") + reqs(t, "orders.status"), key=lambda r: r["seq"]):
        p = r["p"]
        if r["seq"] in ids:
            lines = [(name, q, money(price), money(price * q)) for _, name, price, q in _order_lines(t, p)]
            total = money(sum(price * q for _, _, price, q in _order_lines(t, p)))
            orders[ids[r["seq"]]] = (r["actor_id"], lines, total)
            out.append((r["seq"], ids[r["seq"]], "pending", "Received", text(p["shippingAddress"].get("email")), lines, total))
        elif r["kind"] == "orders.status" and p is not None and admin(t, r["actor_id"]):
            order, status = to_int(p.get("id")), p.get("status")
            if order in orders and status in ("pending", "processing", "shipped", "delivered", "cancelled"):
                user, lines, total = orders[order]
                word = "Received" if status == "pending" else "Updated"
                out.append((r["seq"], order, status, word, emails.get(user), lines, total))
    return out


def decrement_stock(t):
    _, _, lines = checkout_orders(t)
    stock = {p["id"]: p["stock"] for p in t["products"]}
    moved = {}
    for pid, _, _, q in lines:
        moved[pid] = moved.get(pid, 0) + q
    return [(pid, None if stock[pid] is None else stock[pid] - q) for pid, q in moved.items()]


def set_order_status(t):
    orders = {o["id"] for o in t["shop_orders"]}
    last = {}
    for r in reqs(t, "orders.status"):
        p = r["p"]
        if p is None or not admin(t, r["actor_id"]):
            continue
        oid, st = to_int(p.get("id")), p.get("status")
        if oid in orders and st in ("pending", "processing", "shipped", "delivered", "cancelled"):
            last[oid] = (oid, st, r["ts"])
    return list(last.values())


def cancel_orders(t):
    orders = {o["id"]: dict(o) for o in t["shop_orders"]}
    units = {}
    for li in t["order_items"]:
        units[li["order_id"]] = units.get(li["order_id"], 0) + li["quantity"]
    out = []
    for r in reqs(t, "orders.cancel"):
        p = r["p"]
        oid = to_int(p.get("id")) if p is not None else None
        o = orders.get(oid)
        ok = (p is not None and active(t, r["actor_id"]) and o is not None and o["user_id"] == r["actor_id"]
              and o["status"] not in ("cancelled", "delivered"))
        if ok:
            o["status"] = "cancelled"
        out.append((r["seq"], oid, ok, units.get(oid, 0) if ok else 0))
    return out


# -- carts ------------------------------------------------------------------------

def _session_of(t, actor, fs):
    return fs.get(actor) if active(t, actor) else None


def resolve_cart_sessions(t):
    """(seq, created, session key) where the key names which session it is."""
    fs = first_sessions(t)
    made = {}
    out = []
    for r in reqs(t, "cart.add"):
        if r["p"] is None:
            continue
        a = r["actor_id"]
        if active(t, a):
            if a in fs:
                out.append((r["seq"], False, fs[a]))
            elif a in made:
                out.append((r["seq"], False, made[a]))
            else:
                made[a] = f"new-user-{a}"
                out.append((r["seq"], True, made[a]))
        else:
            out.append((r["seq"], True, f"new-guest-{r['seq']}"))
    return out


def add_to_cart(t):
    sessions = {seq: key for seq, _, key in resolve_cart_sessions(t)}
    prods = {p["id"]: p for p in t["products"] if p["status"] == "active"}
    qty = {(c["session_id"], c["product_id"]): c["quantity"] for c in t["cart_items"]}
    out = []
    for r in reqs(t, "cart.add"):
        p = r["p"]
        if p is None:
            out.append((r["seq"], False, 0))
            continue
        s = sessions[r["seq"]]
        pid, q = to_int(p.get("productId")), to_int(p.get("quantity"))
        cur = qty.get((s, pid), 0)
        stock = prods[pid]["stock"] if pid in prods else None
        ok = stock is not None and q is not None and q >= 1 and cur + q <= stock
        if ok:
            qty[(s, pid)] = cur + q
        out.append((r["seq"], ok, qty.get((s, pid), 0)))
    return out


def _owns(t, r, line, fs):
    a = r["actor_id"]
    if active(t, a):
        return fs.get(a) is not None and line["session_id"] == fs.get(a)
    return line["session_id"] == (r["p"] or {}).get("sessionId")


def set_cart_quantity(t):
    fs = first_sessions(t)
    lines = {c["id"]: dict(c) for c in t["cart_items"]}
    stock = {p["id"]: p["stock"] for p in t["products"]}
    result = {}
    for r in reqs(t, "cart.update"):
        p = r["p"]
        if p is None:
            continue
        iid, q = to_int(p.get("itemId")), to_int(p.get("quantity"))
        line = lines.get(iid)
        if line is None or not _owns(t, r, line, fs) or q is None or q < 0:
            continue
        st = stock.get(line["product_id"])
        if st is None or q > st:
            continue
        if q == 0:
            del lines[iid]
            result[iid] = (iid, True, None)
        else:
            line["quantity"] = q
            result[iid] = (iid, False, q)
    return list(result.values())


def remove_cart_items(t):
    fs = first_sessions(t)
    lines = {c["id"]: dict(c) for c in t["cart_items"]}
    out = []
    for r in reqs(t, "cart.remove"):
        p = r["p"]
        iid = to_int(p.get("itemId")) if p is not None else None
        line = lines.get(iid)
        ok = p is not None and line is not None and _owns(t, r, line, fs)
        if ok:
            del lines[iid]
        out.append((r["seq"], iid, ok))
    return out


def clear_carts(t):
    fs = first_sessions(t)
    count = {}
    for c in t["cart_items"]:
        count[c["session_id"]] = count.get(c["session_id"], 0) + 1
    out = []
    for r in reqs(t, "cart.clear"):
        a = r["actor_id"]
        target = fs.get(a) if active(t, a) else (r["p"] or {}).get("sessionId")
        n = count.pop(target, 0) if target is not None else 0
        out.append((r["seq"], target, n))
    return out


def merge_carts(t):
    fs = dict(first_sessions(t))
    guests = {s["session_id"] for s in t["cart_sessions"] if s["user_id"] is None}
    items = {}
    for c in t["cart_items"]:
        items.setdefault(c["session_id"], {})
        items[c["session_id"]][c["product_id"]] = items[c["session_id"]].get(c["product_id"], 0) + c["quantity"]
    merged_users = set()
    for r in reqs(t, "cart.merge"):
        p = r["p"]
        if p is None or not active(t, r["actor_id"]):
            continue
        g = p.get("sessionId")
        if not g or g not in guests:
            continue
        a = r["actor_id"]
        target = fs.setdefault(a, f"new-{a}")
        dest = items.setdefault(target, {})
        for pid, q in items.pop(g, {}).items():
            dest[pid] = dest.get(pid, 0) + q
        guests.discard(g)
        merged_users.add(a)
    return [(a, pid, q) for a in merged_users for pid, q in items.get(fs[a], {}).items()]


def add_to_wishlist(t):
    prods = {p["id"] for p in t["products"] if p["status"] == "active"}
    pairs = {(w["user_id"], w["product_id"]) for w in t["wishlist"]}
    out = []
    for r in reqs(t, "wishlist.add"):
        p = r["p"]
        pid = to_int(p.get("productId")) if p is not None else None
        ok = (p is not None and active(t, r["actor_id"]) and pid not in (None, 0) and pid in prods
              and (r["actor_id"], pid) not in pairs)
        if ok:
            pairs.add((r["actor_id"], pid))
        out.append((r["seq"], r["actor_id"], pid, ok))
    return out


def remove_from_wishlist(t):
    have = {}
    for w in t["wishlist"]:
        have.setdefault(w["user_id"], set()).add(w["product_id"])
    out = []
    for r in reqs(t, "wishlist.remove"):
        p = r["p"]
        a = r["actor_id"]
        if p is None or not active(t, a):
            out.append((r["seq"], False, 0))
            continue
        if p.get("clearAll") is True:
            out.append((r["seq"], True, len(have.pop(a, set()))))
            continue
        pid = to_int(p.get("productId"))
        if pid in have.get(a, set()):
            have[a].discard(pid)
            out.append((r["seq"], True, 1))
        else:
            out.append((r["seq"], False, 0))
    return out


# -- accounts -------------------------------------------------------------------------

GROUPS = {"gmail.com": "dots", "googlemail.com": "dots", "outlook.com": "plus", "hotmail.com": "plus",
          "live.com": "plus", "icloud.com": "plus", "me.com": "plus", "yahoo.com": "hyphen", "ymail.com": "hyphen"}


def canonical(email):
    e = trim(email).lower()
    if "@" not in e:
        return e
    local, domain = e.rsplit("@", 1)
    rule = GROUPS.get(domain)
    if rule == "dots":
        return local.split("+", 1)[0].replace(".", "") + "@gmail.com"
    if rule == "plus":
        return local.split("+", 1)[0] + "@" + domain
    if rule == "hyphen":
        return (local.rsplit("-", 1)[0] if "-" in local else local) + "@" + domain
    return e


def valid_email(e):
    return isinstance(e, str) and re.fullmatch(r"[^@\s]+@[^@\s]*\.[^@\s]*", e) is not None


def valid_phone(ph):
    return (isinstance(ph, str) and re.fullmatch(r"\+?[0-9 ()-]+", ph) is not None
            and 10 <= len(re.sub(r"[^0-9]", "", ph)) <= 15)


def register_users(t):
    taken = {canonical(u["email"]) for u in t["users"]}
    next_id = max(u["id"] for u in t["users"])
    out = []
    for r in reqs(t, "users.register"):
        p = r["p"]
        ok = False
        if p is not None:
            name = trim(text(p.get("name")))
            email = p.get("email")
            ok = (name is not None and len(name) >= 2 and valid_email(email)
                  and (p.get("phone") is None or valid_phone(p.get("phone"))) and canonical(email) not in taken)
        uid = None
        if ok:
            taken.add(canonical(p["email"]))
            next_id += 1
            uid = next_id
        out.append((r["seq"], ok, uid))
    return out


def _iso(d):
    if not isinstance(d, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        return None
    try:
        return dt.date.fromisoformat(d)
    except ValueError:
        return None


def patch_profiles(t):
    rows = {u["id"]: dict(u) for u in t["users"]}
    touched = set()
    for r in reqs(t, "users.profile"):
        p = r["p"]
        a = r["actor_id"]
        if p is None or not active(t, a):
            continue
        if p.get("name") is not None and len(trim(text(p["name"]))) < 2:
            continue
        if p.get("phone") is not None and not valid_phone(p["phone"]):
            continue
        if p.get("birthdate") is not None and _iso(p["birthdate"]) is None:
            continue
        row = rows[a]
        for f in ("name", "phone", "address", "city", "state", "zip_code"):
            if p.get(f) is not None:
                row[f] = trim(text(p[f]))
        if p.get("birthdate") is not None:
            row["birthdate"] = _iso(p["birthdate"])
        row["updated_at"] = r["ts"]
        touched.add(a)
    cols = ("id", "name", "phone", "address", "city", "state", "zip_code", "birthdate", "updated_at")
    return [tuple(rows[i][c] for c in cols) for i in touched]


def set_user_status(t):
    ids = {u["id"] for u in t["users"]}
    last = {}
    for r in reqs(t, "users.status"):
        p = r["p"]
        if p is None or not admin(t, r["actor_id"]):
            continue
        uid = to_int(p.get("id"))
        if uid in ids and p.get("status") in ("active", "inactive"):
            last[uid] = (uid, p["status"], r["ts"])
    return list(last.values())


# -- content --------------------------------------------------------------------------

def valid_url(u):
    return isinstance(u, str) and re.match(r"https?://[A-Za-z0-9]", u) is not None


def _tags(tags):
    out, seen = [], set()
    for x in tags or []:
        name = trim(text(x))
        if name is not None and name.lower() not in seen:
            seen.add(name.lower())
            out.append(name)
    return out


def _tag_list_ok(p):
    tags = p.get("tags")
    return tags is None or (isinstance(tags, list) and all(x is None or isinstance(x, str) for x in tags))


def blogs(t):
    """Posts and links after the whole log, plus per-request outcomes."""
    events = []
    for kind in ("blogs.create", "blogs.update", "blogs.delete"):
        events += [(r["seq"], kind, r) for r in reqs(t, kind)]
    posts, created, deletes, spelling = {}, [], [], {}
    for seq, kind, r in sorted(events, key=lambda e: e[0]):
        p = r["p"]
        ok = p is not None and admin(t, r["actor_id"])
        if kind == "blogs.create":
            ok = (ok and not blank(p.get("title")) and not blank(p.get("content"))
                  and (p.get("imageUrl") is None or valid_url(p["imageUrl"]))
                  and _tag_list_ok(p))
            if ok:
                tags = _tags(p.get("tags"))
                for x in tags:
                    spelling.setdefault(x.lower(), x)
                posts[seq] = {"blog_id": seq, "title": trim(text(p["title"])), "excerpt": text(p.get("excerpt")),
                              "image_url": text(p.get("imageUrl")), "author": text(p.get("author")),
                              "created_at": r["ts"], "updated_at": r["ts"], "tags": tags}
                created.append((seq, seq, posts[seq]["title"], posts[seq]["author"], posts[seq]["image_url"],
                                tags, r["ts"]))
        elif kind == "blogs.update":
            ok = (ok and (p.get("title") is None or not blank(p["title"]))
                  and (p.get("content") is None or not blank(p["content"]))
                  and (p.get("imageUrl") is None or valid_url(p["imageUrl"])))
            bid = to_int(p.get("id")) if p is not None else None
            if ok and bid in posts:
                post = posts[bid]
                if p.get("title") is not None:
                    post["title"] = trim(text(p["title"]))
                for src, dst in (("excerpt", "excerpt"), ("imageUrl", "image_url"), ("author", "author")):
                    if p.get(src) is not None:
                        post[dst] = text(p[src])
                if isinstance(p.get("tags"), list):
                    post["tags"] = _tags(p["tags"])
                    for x in post["tags"]:
                        spelling.setdefault(x.lower(), x)
                post["updated_at"] = r["ts"]
        else:
            bid = to_int(p.get("id")) if p is not None else None
            acc = ok and bid in posts
            if acc:
                del posts[bid]
            deletes.append((seq, bid, acc))
    links = [(b, spelling[x.lower()]) for b, post in posts.items() for x in post["tags"]]
    return posts, created, deletes, links


def subscriptions(t):
    out, n = [], 0
    for r in reqs(t, "newsletter.subscribe"):
        p = r["p"]
        e = p.get("email") if p is not None else None
        ns = f"[^{re.escape(JS_WS)}]"
        if isinstance(e, str) and e and re.search(f"{ns}+@{ns}+\\.{ns}+", e):
            n += 1
            out.append((r["seq"], n, e, r["ts"]))
    return out


def contacts(t):
    out, n = [], 0
    for r in reqs(t, "contact.submit"):
        p = r["p"]
        if p is not None and all(isinstance(p.get(f), str) and p.get(f) for f in ("name", "email", "subject", "message")):
            n += 1
            out.append((r["seq"], n, p["name"], p["email"], p["subject"], p["message"], "new", r["ts"]))
    return out


# -- checkout and screening ----------------------------------------------------------------

def price_checkout(t):
    prods = {p["id"]: p for p in t["products"] if p["status"] == "active"}
    carts = {}
    for c in t["cart_items"]:
        if c["product_id"] in prods:
            carts.setdefault(c["session_id"], []).append(c)
    out = []
    for r in reqs(t, "checkout.quote"):
        p = r["p"] or {}
        lines = carts.get(p.get("sessionId"), [])
        if any(c["quantity"] > (prods[c["product_id"]]["stock"] or 0) for c in lines):
            out.append((r["seq"], False, None, None, None, None))
            continue
        sub = money(sum((prods[c["product_id"]]["price"] * c["quantity"] for c in lines), Decimal(0)))
        ship = {"Express Delivery": Decimal("9.99"), "Overnight Delivery": Decimal("19.99")}.get(
            p.get("shippingMethod"), Decimal("0.00"))
        tax = money(sub * Decimal("0.08"))
        out.append((r["seq"], True, sub, money(ship), tax, sub + ship + tax))
    return out


def screen_image_uploads(t):
    out = []
    for r in reqs(t, "upload.image"):
        p = r["p"]
        ok = False
        if p is not None and p.get("filename") is not None:
            fn = text(p["filename"])
            ext = fn.rsplit(".", 1)[1].lower() if "." in fn else ""
            mime = text(p.get("mimeType")) or ""
            size = to_num(p.get("size"))
            words = ("jpeg", "jpg", "png", "gif")
            ok = (any(w in ext for w in words) and any(w in mime for w in words)
                  and size is not None and size <= 10_000_000)
        ms = int((r["ts"] - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))
        out.append((r["seq"], ok, f"{ms}-{text(p['filename'])}" if ok else None))
    return out


SLUG_FROM = "àáâäæãåāăąçćčđďèéêëēėęěğǵḧîïíīįìłḿñńǹňôöòóœøōõőṕŕřßśšşșťțûüùúūǘůűųẃẍÿýžźż·/_,:;"
SLUG_TO = "aaaaaaaaaacccddeeeeeeeegghiiiiiilmnnnnoooooooooprrsssssttuuuuuuuuuwxyyzzz------"


def slug(name):
    s = name.lower()
    s = re.sub(f"[{re.escape(JS_WS)}]+", "-", s)
    s = s.translate(str.maketrans(SLUG_FROM, SLUG_TO))
    s = s.replace("&", "-and-")
    s = re.sub(r"[^A-Za-z0-9_-]", "", s)
    s = re.sub(r"-+", "-", s)
    return s.strip("-")


def product_slugs(t):
    slugs = {p["id"]: slug(p["name"]) for p in t["products"]}
    counts = {}
    for s in slugs.values():
        counts[s] = counts.get(s, 0) + 1
    return [(i, s, counts[s]) for i, s in slugs.items()]


def normalize_emails(t):
    norm = {u["id"]: canonical(u["email"]) for u in t["users"]}
    groups = {}
    for i, n in norm.items():
        groups.setdefault(n, []).append(i)
    return [(u["id"], u["email"], norm[u["id"]], min(groups[norm[u["id"]]]), len(groups[norm[u["id"]]]))
            for u in t["users"]]


KNOWN = ("cart.add", "cart.update", "cart.remove", "cart.clear", "cart.merge", "orders.create", "orders.status",
         "orders.cancel", "stock.move", "products.review", "wishlist.add", "wishlist.remove", "users.register",
         "users.profile", "users.status", "products.create", "products.update", "products.delete",
         "categories.create", "categories.update", "categories.delete", "blogs.create", "blogs.update",
         "blogs.delete", "newsletter.subscribe", "contact.submit", "upload.image", "checkout.quote",
         "checkout.settle")


def ingest_commands(t):
    seen = {}
    for r in t["command_log"]:
        seen.setdefault(r["seq"], r)
    out = []
    for seq, r in seen.items():
        try:
            ok = isinstance(json.loads(r["payload"]), dict)
        except ValueError:
            ok = False
        state = "malformed" if not ok else ("unknown" if r["kind"] not in KNOWN else "ok")
        out.append((seq, r["ts"], r["actor_id"], r["kind"], state))
    return out


def apply_insert_defaults(t):
    base = max(u["id"] for u in t["users"])
    out = []
    for i, r in enumerate([r for r in reqs(t, "users.register") if r["p"] is not None]):
        p = r["p"]
        out.append((r["seq"], base + i + 1, text(p.get("name")), text(p.get("email")), text(p.get("phone")),
                    "customer", "active", r["ts"], r["ts"]))
    return out


def cascade_delete(t):
    ordered = {o["user_id"] for o in t["shop_orders"]}
    out = []
    for u in t["users"]:
        if u["status"] != "inactive":
            continue
        ok = u["id"] not in ordered
        counts = [sum(1 for x in t[table] if x["user_id"] == u["id"]) if ok else 0
                  for table in ("product_reviews", "wishlist", "cart_sessions")]
        out.append((u["id"], ok, *counts))
    return out


def settle_checkout(t):
    orders = {o["id"]: o for o in t["shop_orders"]}
    out = []
    for r in reqs(t, "checkout.settle"):
        p = r["p"] or {}
        oid = to_int(p.get("orderId"))
        m = p.get("paymentMethod")
        if oid in orders and isinstance(m, str):
            out.append((r["seq"], oid, m, orders[oid]["total_amount"], "pending", json.dumps({"method": m})))
    return out


def stock_after_cancels(t):
    """Product stock after the accepted cancellations return their lines."""
    accepted = {oid for _, oid, ok, _ in cancel_orders(t) if ok}
    stock = {p["id"]: p["stock"] for p in t["products"]}
    for li in t["order_items"]:
        if li["order_id"] in accepted and li["product_id"] in stock and stock[li["product_id"]] is not None:
            stock[li["product_id"]] += li["quantity"]
    return stock


def cart_items_after_updates(t):
    """cart_items (id -> quantity) after set_cart_quantity."""
    lines = {c["id"]: c["quantity"] for c in t["cart_items"]}
    for iid, deleted, q in set_cart_quantity(t):
        if deleted:
            lines.pop(iid)
        else:
            lines[iid] = q
    return lines


def wishlist_after_removals(t):
    have = {(w["user_id"], w["product_id"]) for w in t["wishlist"]}
    for r in reqs(t, "wishlist.remove"):
        p = r["p"]
        if p is None or not active(t, r["actor_id"]):
            continue
        if p.get("clearAll") is True:
            have = {x for x in have if x[0] != r["actor_id"]}
        else:
            have.discard((r["actor_id"], to_int(p.get("productId"))))
    return have
