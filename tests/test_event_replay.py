import json
from decimal import Decimal

import pytest

from shelfwise.operators.lineage import materialize
from shelfwise.plans import events
from shelfwise.plans.events import replay
from shelfwise.tables import Tables

from tests.retail_fixtures import T0, base_rows, frames, sale


@pytest.fixture(scope="module")
def result(spark):
    return replay(Tables(spark, frames(spark)))


def test_fields_are_read_from_json_once(result):
    for typed in (result.sales, result.stock_events):
        assert "variant_get" not in typed._jdf.queryExecution().analyzed().toString()


def test_dead_letters_have_their_class(result):
    got = {(r.seq, r.error_class) for r in result.dead_letters.collect()}
    assert got == {(7, "constraint"), (12, "validation"), (13, "validation"), (14, "unknown_event_type"),
                   (15, "malformed_json")}


def test_orders_one_per_first_accepted_sale(result):
    orders = sorted((r.order_id, r.source_event_id, r.store_id, r.order_price) for r in result.orders.collect())
    assert orders == [(11, "100", 1, Decimal("80.00")), (12, "101", 1, Decimal("20.00")),
                      (13, "102", 1, Decimal("0.00"))]


def test_lines_keep_event_prices_and_continue_ids(result):
    lines = sorted((r.item_id, r.order_id, r.product_id, r.item_price, r.quantity)
                   for r in result.order_lines.collect())
    assert lines == [(21, 11, 1, Decimal("10.00"), 8), (22, 12, 1, Decimal("10.00"), 1),
                     (23, 12, 3, Decimal("5.00"), 2)]


def test_stock_is_floored_at_every_step(result):
    stock = {(r.store_id, r.product_id): (r.inventory_id, r.amount) for r in result.stock.collect()}
    assert stock == {(1, 1): (1, 5), (1, 3): (2, 10), (2, 3): (3, 10)}


def test_update_date_follows_arrival_not_time(result):
    history = {(r.seq, r.pos): (r.amount_before, r.amount_after) for r in result.history.collect()
               if (r.store_id, r.product_id) == (1, 1)}
    assert history[(1, 0)] == (5, 0)
    assert history[(2, 0)] == (0, 4)
    assert history[(4, 0)] == (4, 8)
    assert history[(5, 0)] == (8, 0)
    assert history[(6, 0)] == (0, 6)


def test_reannounced_product_keeps_id_and_takes_last_values(result):
    products = {r.product_id: r for r in result.products.collect()}
    assert sorted(products) == [1, 2, 3]
    assert products[3].product_code == 777
    assert products[3].price == Decimal("6.50")
    assert products[3].product_name == "Trail T-Shirt"


def test_first_announcement_name_is_cleaned(result):
    names = {r.seq: r.product_name for r in result.new_products.collect()}
    assert names[8] == "Trail T-Shirt"


def test_typed_fields(result):
    stock_events = {r.seq: r for r in result.stock_events.collect()}
    assert stock_events[6].store_id == 1 and stock_events[6].quantity_change == 6
    assert stock_events[2].stock_after_event == 99
    assert 12 not in stock_events and 13 not in stock_events


def test_daily_stock_flow(spark):
    from shelfwise.plans.event_jobs import daily_stock_flow
    import datetime as dt
    rows = {(r.day, r.store_id, r.product_id): r for r in daily_stock_flow(spark, Tables(spark, frames(spark))).collect()}
    first_day = rows[(dt.date(2026, 7, 1), 1, 1)]
    assert (first_day.units_sold, first_day.units_restocked, first_day.absolute_counts,
            first_day.closing_amount, first_day.net_change) == (8, 8, 1, 0, -5)
    second_day = rows[(dt.date(2026, 7, 2), 1, 1)]
    assert (second_day.units_sold, second_day.closing_amount, second_day.net_change) == (1, 5, -1)


def test_dead_letter_summary_and_daily_sales_with_events(spark):
    import datetime as dt

    from shelfwise.plans.event_jobs import dead_letter_summary, sales_by_day_after_events
    t = Tables(spark, frames(spark))
    summary = {(r.error_class, r.event_type): (r.messages, r.first_seq, r.last_seq)
               for r in dead_letter_summary(spark, t).collect()}
    assert summary == {("constraint", "sale"): (1, 7, 7), ("validation", "restock"): (1, 12, 12),
                       ("validation", "stock_update"): (1, 13, 13), ("unknown_event_type", "refund"): (1, 14, 14),
                       ("malformed_json", None): (1, 15, 15)}
    days = {r.sales_day: (r.total_orders, r.total_revenue) for r in sales_by_day_after_events(spark, t).collect()}
    assert days[dt.date(2026, 7, 1)][0] == 1 and days[dt.date(2026, 7, 2)][0] == 1
    assert days[dt.date(2026, 1, 1)][0] == 1 and sum(n for n, _ in days.values()) == 4


def test_sales_are_dealt_out_by_event_id_once(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(events, "materialize", noted)
    replay(Tables(spark, frames(spark))).accepted_sales
    found = [plan for plan in plans if "min_by" in plan]
    assert len(found) == 1 and found[0].count("hashpartitioning(event_id") <= 2  # the sales, and the stored ids


def test_all_stored_rows_of_a_pair_change(spark):
    rows = base_rows()
    rows["stock_levels"] = [(1, 1, 5, 1, T0, T0), (2, 1, 7, 1, T0, T0), (3, 9, 4, None, T0, T0)]
    log = [(1, json.dumps(sale(1, [(1, 10, 2), (2, 5, 1)])))]
    stock = replay(Tables(spark, frames(spark, rows, event_log=log))).stock
    assert sorted((r.inventory_id, r.product_id, r.amount) for r in stock.collect()) == [(1, 1, 5), (2, 1, 5), (3, 9, 4), (4, 2, 0)]
