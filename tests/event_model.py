"""A sequential model of event application: one message at a time, as a
transactional consumer would apply them.  Used only to check the set-based
Spark replay on real logs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

UTC = dt.timezone.utc
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})?$")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
NUM_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
BAD = object()


def lax_int(v):
    if isinstance(v, bool) or v is None:
        return BAD
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else BAD
    if isinstance(v, str) and INT_TEXT.match(v.strip()):
        return int(v.strip())
    return BAD


def lax_money(v):
    if isinstance(v, bool) or v is None:
        return BAD
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and NUM_TEXT.match(v.strip()):
        d = Decimal(v.strip())
    else:
        return BAD
    return d.quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)


def unix_time(number):
    seconds = Decimal(number) / (1000 if abs(Decimal(number)) > 20_000_000_000 else 1)
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=float(seconds))


def lax_ts(v):
    if isinstance(v, str):
        s = v.strip()
        if ISO.match(s):
            t = dt.datetime.fromisoformat(s.replace("z", "Z"))
            return (t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)).replace(tzinfo=None)
        if NUM_TEXT.match(s):
            return unix_time(s)
        return BAD
    if isinstance(v, bool) or v is None:
        return BAD
    if isinstance(v, (int, Decimal)):
        return unix_time(v)
    return BAD


def title_runs(name):
    name = " ".join(name.split())
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), name)


def cents(d):
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_float=Decimal)
        if isinstance(obj, str):
            obj = json.loads(obj, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def apply(log, products, stores, dims, stock, orders, lines, seed_stores=(1, 2), seed_amount=10):
    """log: [(seq, value)]; products: {id: dict}; stores: set; dims: {key: set};
    stock: {(store, product): [inventory_id, amount, update_date]}; orders: [(order_id, source_event_id)];
    lines: [item_id].  Returns dead letters, new orders, new lines, stock and products."""
    code_to_id = {p["product_code"]: pid for pid, p in products.items()}
    visible = set(products)
    used_ids = {sid for _, sid in orders}
    next_order = max([o for o, _ in orders], default=0)
    next_item = max(lines, default=0)
    next_product = max(products, default=0)
    next_inv = max([v[0] for v in stock.values()], default=0)
    dead, new_orders, new_lines = [], [], []

    def move(store, product, ts, delta=None, set_to=None):
        nonlocal next_inv
        key = (store, product)
        if key not in stock:
            next_inv += 1
            stock[key] = [next_inv, 0, None]
        before = stock[key][1]
        stock[key][1] = max(before + delta, 0) if set_to is None else max(set_to, 0)
        stock[key][2] = ts

    for seq, value in sorted(log):
        obj = decode(value)
        if obj is None:
            dead.append((seq, "malformed_json"))
            continue
        et = obj.get("event_type")
        if not isinstance(et, str) or et not in ("sale", "restock", "stock_update", "new_product"):
            dead.append((seq, "unknown_event_type"))
            continue
        eid, ts = lax_int(obj.get("event_id")), lax_ts(obj.get("timestamp"))
        ok = eid is not BAD and ts is not BAD
        if et == "sale":
            store = lax_int(obj.get("store_id"))
            items = obj.get("items")
            typed = []
            if not isinstance(items, list):
                ok = False
            else:
                for it in items:
                    if not isinstance(it, dict):
                        ok = False
                        break
                    p, pr, q = lax_int(it.get("product_id")), lax_money(it.get("price")), lax_int(it.get("quantity"))
                    if p is BAD or pr is BAD or q is BAD or pr <= 0 or q <= 0:
                        ok = False
                        break
                    typed.append((p, pr, q))
            if not ok or store is BAD:
                dead.append((seq, "validation"))
                continue
            total = sum((pr * q for _, pr, q in typed), Decimal(0))
            if (store not in stores or any(p not in visible or cents(pr) >= 10 ** 8 for p, pr, _ in typed)
                    or cents(total) >= 10 ** 8):
                dead.append((seq, "constraint"))
                continue
            if str(eid) in used_ids:
                continue
            used_ids.add(str(eid))
            next_order += 1
            new_orders.append((next_order, str(eid), store, cents(total), ts))
            for p, pr, q in typed:
                next_item += 1
                new_lines.append((next_item, p, cents(pr), next_order, q))
                move(store, p, ts, delta=-q)
        elif et in ("restock", "stock_update"):
            store = lax_int(obj["store_id"]) if "store_id" in obj else lax_int(obj.get("warehouse_id"))
            p, change = lax_int(obj.get("product_id")), lax_int(obj.get("quantity_change"))
            sae = obj.get("stock_after_event")
            sae_v = None if sae is None else lax_int(sae)
            valid = ok and store is not BAD and p is not BAD and change is not BAD
            valid = valid and (sae_v is None or (sae_v is not BAD and sae_v >= 0))
            if valid:
                valid = change > 0 if et == "restock" else (change != 0 or sae_v is not None)
            if not valid:
                dead.append((seq, "validation"))
                continue
            if store not in stores or p not in visible:
                dead.append((seq, "constraint"))
                continue
            if et == "stock_update" and sae_v is not None:
                move(store, p, ts, set_to=sae_v)
            else:
                move(store, p, ts, delta=change)
        else:
            prod = obj.get("product")
            if not isinstance(prod, dict) or not ok:
                dead.append((seq, "validation"))
                continue
            code = lax_int(prod.get("product_code"))
            name = prod.get("product_name")
            keys = ["brand_id", "category_id", "colour_id", "size_id", "gender_id"]
            ids = {k: lax_int(prod.get(k)) for k in keys}
            price = lax_money(prod.get("price"))
            if (code is BAD or not isinstance(name, str) or price is BAD or price <= 0
                    or any(v is BAD or v <= 0 for v in ids.values())):
                dead.append((seq, "validation"))
                continue
            name = title_runs(name)
            if len(name) > 50 or cents(price) >= 10 ** 8 or any(ids[k] not in dims[k] for k in keys):
                dead.append((seq, "constraint"))
                continue
            if code in code_to_id:
                pid = code_to_id[code]
            else:
                next_product += 1
                pid = next_product
                code_to_id[code] = pid
                visible.add(pid)
            products[pid] = dict(product_code=code, product_name=name, price=cents(price), active=True, **ids)
            for s in seed_stores:
                move(s, pid, ts, set_to=seed_amount)
    return dead, new_orders, new_lines, stock, products
