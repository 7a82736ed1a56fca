"""No value is dropped, or stops a job, because of its size."""

import json

import pytest

from shelfwise.operators.lineage import materialize
from shelfwise.operators.surrogate_keys import assign_sequential_ids
from shelfwise.plans import event_io, event_jobs, events
from shelfwise.plans.event_io import explode_batches
from shelfwise.tables import Tables

from tests.retail_fixtures import frames, sale


def restock(event_id, quantity, ts="2026-07-01T11:00:00Z"):
    return {"event_id": event_id, "event_type": "restock", "timestamp": ts, "store_id": 1, "product_id": 1,
            "quantity_change": quantity}


def replayed(spark, messages):
    log = [(i + 1, m if isinstance(m, str) else json.dumps(m)) for i, m in enumerate(messages)]
    return events.replay(Tables(spark, frames(spark, event_log=log)))


def test_a_bad_message_becomes_a_dead_letter_and_changes_nothing_else(spark):
    good = [sale(100, [(1, 10.0, 2)]), restock(200, 4)]
    bad = [sale(101, [(1, 10.0, 1)], ts=10**18), json.dumps(sale(102, [(1, 10.0, 1)])) + " {}"]
    clean, mixed = replayed(spark, good), replayed(spark, [good[0], *bad, good[1]])
    assert [r.amount for r in mixed.stock.collect()] == [r.amount for r in clean.stock.collect()] == [7]
    assert {(r.seq, r.error_class) for r in mixed.dead_letters.collect()} == {(2, "validation"), (3, "malformed_json")}


def test_large_quantities_of_cheap_goods_are_sold(spark):
    cheap, dear = sale(1, [(1, 0.00001, 2 * 10**12), (2, "0.0000000001", 9 * 10**17)]), sale(2, [(1, 1, 10**9), (1, 1, 9 * 10**18)])
    result = replayed(spark, [cheap, dear, sale(3, [(1, "99999999.994", 1)]), sale(4, [(1, "0.1", 10**9)])])
    assert [(r.source_event_id, str(r.order_price)) for r in result.orders.orderBy("order_id").collect()] == [
        ("3", "99999999.99")]
    result = replayed(spark, [sale(1, [(1, 0.00001, 2 * 10**12), (2, "0.0000000001", 9 * 10**16)])])
    assert [str(r.order_price) for r in result.orders.collect()] == ["29000000.00"]


def test_published_prices_keep_their_digits(spark):
    messages = [sale(3, [(1, "12345678.1234567891", 1)]), restock(2, 4), sale(1, [(1, 0.1, 1)])]
    log = spark.createDataFrame([(i, json.dumps(m)) for i, m in enumerate(messages)], "seq bigint, value string")
    published = events.decode(materialize(event_io.event_messages(events.decode(log.repartition(3)))).drop("key"))
    assert [r.seq for r in event_io.event_messages(events.decode(log)).collect()] == [0, 1, 2]
    prices = {r.seq: str(r["items"][0].price) for r in events.sales_checked(published).collect()}
    assert prices == {0: "12345678.1234567891", 2: "0.1000000000"}


def test_huge_restocks_fill_the_stock_to_the_largest_number(spark):
    half = 5 * 10**18
    count = {"event_id": 9, "event_type": "stock_update", "timestamp": "2026-07-01T12:00:00Z", "store_id": 1,
             "product_id": 1, "quantity_change": 0, "stock_after_event": 3}
    shrinkage = {**restock(3, -half), "event_type": "stock_update"}
    history = replayed(spark, [restock(1, half), restock(2, half), shrinkage, count]).history
    levels = [r.amount_after for r in history.orderBy("seq").collect()]
    assert levels == [half + 5, 2**63 - 1, 2**63 - 1 - half, 3]


def test_late_events_count_on_their_own_day(spark):
    first, second = "2026-07-01T10:00:00Z", "2026-07-02T10:00:00Z"
    log = [restock(1, 100, first), sale(2, [(1, 1.0, 50)], second), sale(3, [(1, 1.0, 5)], first)]
    t = Tables(spark, frames(spark, event_log=[(i + 1, json.dumps(m)) for i, m in enumerate(log)]))
    assert [r.net_change for r in event_jobs.daily_stock_flow(spark, t).collect()] == [95, -50]


def test_ids_follow_the_order_over_the_whole_bigint_range(spark):
    keys = [-2**63, -5, 0, 1, 2, 3, 2**62, 2**63 - 1]
    numbered = assign_sequential_ids(spark.createDataFrame([(k,) for k in keys], "k bigint"), ["k"], "id", 10, ranges=3)
    assert [r.id for r in numbered.orderBy("k").collect()] == list(range(11, 19))


def test_request_bodies_with_any_id(spark):
    # Made-up request bodies; the second is truncated.
    body = json.dumps([restock(1, 3), {k: v for k, v in sale(2, []).items() if k != "event_type"}])
    rows = explode_batches(spark.createDataFrame([(1768000000000000, body), (2, body[:-9])], "body_id bigint, body string"))
    assert sorted(map(tuple, rows.collect())) == [(1768000000000000, 0, "restock", 1), (1768000000000000, 1, "sale", 2)]
