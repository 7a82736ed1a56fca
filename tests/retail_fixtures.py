"""Small hand-made retail tables for tests (all names and values are invented)."""

import datetime as dt
import json
from decimal import Decimal

UTC = dt.timezone.utc

SCHEMAS = {
    "brands": "brand_id bigint, brand_name string",
    "categories": "category_id bigint, category_name string",
    "colours": "colour_id bigint, colour_name string",
    "sizes": "size_id bigint, size_name string",
    "genders": "gender_id bigint, gender_name string",
    "stores": "store_id bigint, store_code string, store_name string, city string",
    "products": "product_id bigint, product_code bigint, product_name string, brand_id bigint, category_id bigint, "
                "colour_id bigint, size_id bigint, price decimal(10,2), gender_id bigint, active boolean",
    "stock_levels": "inventory_id bigint, product_id bigint, amount bigint, store_id bigint, update_date timestamp, "
                    "created_at timestamp",
    "store_orders": "order_id bigint, source_event_id string, store_id bigint, order_price decimal(10,2), "
                    "order_date timestamp",
    "order_lines": "item_id bigint, product_id bigint, item_price decimal(10,2), order_id bigint, quantity bigint, "
                   "created_at timestamp",
    "event_log": "seq bigint, value string",
    "product_feed": ", ".join(f"{c} string" for c in ["product_id", "product_code", "product_name", "brand_id",
                                                     "category_id", "colour_id", "size_id", "price", "gender_id",
                                                     "active"]),
}

T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def base_rows():
    return {
        "brands": [(1, "Fjellmark")],
        "categories": [(1, "jacket"), (7, "cap"), (8, "jacket")],
        "colours": [(1, "black"), (2, "red")],
        "sizes": [(1, "XS"), (2, "S"), (3, "M"), (4, "L"), (5, "XL")],
        "genders": [(1, "Male"), (2, "Female"), (3, "Unisex")],
        "stores": [(1, "S01", "Norr_Torget", "Norrby"), (2, "S02", "Syd_Hamnen", "Sydby")],
        "products": [(1, 101, "Ridge Jacket", 1, 1, 1, 3, Decimal("10.00"), 1, True),
                     (2, 102, "Ridge Cap", 1, 7, 2, 2, Decimal("5.00"), 2, True)],
        "stock_levels": [(1, 1, 5, 1, T0, T0)],
        "store_orders": [(10, "abc-existing", 1, Decimal("10.00"), T0)],
        "order_lines": [(20, 1, Decimal("10.00"), 10, 1, T0)],
        "product_feed": [],
    }


def sale(event_id, items, ts="2026-07-01T10:00:00Z", store=1):
    return {"event_id": event_id, "event_type": "sale", "timestamp": ts, "store_id": store,
            "items": [{"product_id": p, "price": price, "quantity": q} for p, price, q in items]}


def scenario_log():
    """The walk-through of every event rule, as (seq, value) rows."""
    events = [
        json.dumps(sale(100, [(1, 10.00, 8)], "2026-07-01T10:00:00Z")),
        json.dumps({"event_id": 200, "event_type": "restock", "timestamp": "2026-07-01T11:00:00Z",
                    "store_id": 1, "product_id": 1, "quantity_change": 4, "stock_after_event": 99}),
        json.dumps(sale(100, [(1, 10.00, 8)], "2026-07-01T12:00:00Z")),
        json.dumps(json.dumps({"event_id": 200, "event_type": "restock", "timestamp": "2026-07-01T13:00:00Z",
                               "store_id": 1, "product_id": 1, "quantity_change": 4})),
        json.dumps({"event_id": 300, "event_type": "stock_update", "timestamp": "2026-07-01T14:00:00Z",
                    "store_id": 1, "product_id": 1, "quantity_change": 7, "stock_after_event": 0}),
        json.dumps({"event_id": 301, "event_type": "stock_update", "timestamp": "2026-06-01T00:00:00Z",
                    "warehouse_id": 1, "product_id": 1, "quantity_change": "6"}),
        json.dumps(sale(101, [(1, 10.00, 1), (3, 5.00, 2)], "2026-07-02T10:00:00Z")),
        json.dumps({"event_id": 400, "event_type": "new_product", "timestamp": "2026-07-02T11:00:00Z",
                    "product": {"product_code": 777, "product_name": "  trail   t-shirt ", "brand_id": 1,
                                "category_id": 1, "colour_id": 1, "size_id": 1, "gender_id": 1, "price": 5.0}}),
        json.dumps(sale(101, [(1, 10.00, 1), (3, 5.00, 2)], "2026-07-02T12:00:00Z")),
        json.dumps({"event_id": 401, "event_type": "new_product", "timestamp": "2026-07-02T13:00:00Z",
                    "product": {"product_code": 777, "product_name": "Trail T-Shirt", "brand_id": 1,
                                "category_id": 1, "colour_id": 1, "size_id": 1, "gender_id": 1, "price": 6.5}}),
        json.dumps(sale(102, [], "2026-07-03T10:00:00Z")),
        json.dumps({"event_id": 500, "event_type": "restock", "timestamp": "2026-07-03T11:00:00Z",
                    "store_id": 1, "product_id": 1, "quantity_change": 0}),
        json.dumps({"event_id": 501, "event_type": "stock_update", "timestamp": "2026-07-03T12:00:00Z",
                    "store_id": 1, "product_id": 1, "quantity_change": 0}),
        json.dumps({"event_id": 502, "event_type": "refund", "timestamp": "2026-07-03T13:00:00Z", "store_id": 1}),
        '{"event_id": 503, "event_type": "sale", "timesta',
    ]
    return [(i + 1, v) for i, v in enumerate(events)]


def frames(spark, rows=None, **overrides):
    rows = dict(base_rows() if rows is None else rows)
    rows.setdefault("event_log", scenario_log())
    rows.update(overrides)
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
