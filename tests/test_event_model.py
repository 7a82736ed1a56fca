"""The Spark replay equals a one-message-at-a-time model on the real event logs."""

import pytest

from shelfwise.plans.events import replay
from shelfwise.tables import Tables

from tests import event_model


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, spark, data_dir):
    t = Tables(spark, f"{data_dir}/{request.param}")
    products = {r.product_id: r.asDict() for r in t["products"].collect()}
    stores = {r.store_id for r in t["stores"].collect()}
    dims = {key: {r[0] for r in t[table].select(key).collect()}
            for table, key in [("brands", "brand_id"), ("categories", "category_id"), ("colours", "colour_id"),
                               ("sizes", "size_id"), ("genders", "gender_id")]}
    stock = {}
    for r in t["stock_levels"].orderBy("inventory_id").collect():
        stock[(r.store_id, r.product_id)] = [r.inventory_id, r.amount, r.update_date]
    orders = [(r.order_id, r.source_event_id) for r in t["store_orders"].collect()]
    lines = [r.item_id for r in t["order_lines"].select("item_id").collect()]
    log = [(r.seq, r.value) for r in t["event_log"].collect()]
    model = event_model.apply(log, products, stores, dims, stock, orders, lines)
    return replay(t), model


def test_dead_letters(case):
    r, (dead, *_rest) = case
    assert sorted((x.seq, x.error_class) for x in r.dead_letters.collect()) == sorted(dead)


def test_orders_and_lines(case):
    r, (_, orders, lines, _, _) = case
    got = sorted((o.order_id, o.source_event_id, o.store_id, o.order_price, o.order_date) for o in r.orders.collect())
    assert got == sorted(orders)
    got_lines = sorted((x.item_id, x.product_id, x.item_price, x.order_id, x.quantity) for x in r.order_lines.collect())
    assert got_lines == sorted(lines)


def test_stock(case):
    r, (_, _, _, stock, _) = case
    got = {(x.store_id, x.product_id): [x.inventory_id, x.amount, x.update_date] for x in r.stock.collect()}
    assert got == stock


def test_products(case):
    r, (_, _, _, _, products) = case
    got = {x.product_id: (x.product_code, x.product_name, x.price, x.brand_id, x.category_id, x.colour_id,
                          x.size_id, x.gender_id, x.active) for x in r.products.collect()}
    want = {pid: (p["product_code"], p["product_name"], p["price"], p["brand_id"], p["category_id"],
                  p["colour_id"], p["size_id"], p["gender_id"], p["active"]) for pid, p in products.items()}
    assert got == want
