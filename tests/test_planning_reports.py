"""Baskets, stock counts, catalogue versions and forecasts on small invented tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from shelfwise.plans import analyst, event_jobs, events, forecasting
from shelfwise.tables import Tables

from tests.retail_fixtures import UTC, base_rows, frames


def test_names_bought_together_count_once_per_order(spark):
    rows = base_rows()
    day = dt.datetime(2026, 1, 5, tzinfo=UTC)
    baskets = {1: [1, 2, 2], 2: [1, 2], 3: [1], 4: [99], 5: [2]}
    rows["store_orders"] = [(o, str(o), 1, Decimal("1"), day) for o in baskets]
    rows["order_lines"] = [(10 * o + i, p, Decimal("1"), o, 1, day) for o, held in baskets.items() for i, p in enumerate(held)]
    got = analyst.products_bought_together(spark, Tables(spark, frames(spark, rows, event_log=[]))).collect()
    assert [tuple(r) for r in got] == [("Ridge Cap", "Ridge Jacket", 2, 3, 3, pytest.approx(2 * 4 / 9))]


def test_tasks_that_pair_lines_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(analyst, "LINES_PER_TASK", 2)
    rows = base_rows()
    rows["order_lines"] = [(i, 1 + i % 2, Decimal("1"), 10, 1, dt.datetime(2026, 1, 5, tzinfo=UTC)) for i in range(14)]
    got = analyst.products_bought_together(spark, Tables(spark, frames(spark, rows, event_log=[])))
    plan = got._jdf.queryExecution().executedPlan().toString()
    tasks = 7 + spark.sparkContext.defaultParallelism
    assert re.search(rf"hashpartitioning\(order_id#[0-9]+L, {tasks}\), REPARTITION_BY_NUM", plan)
    assert [r.orders_together for r in got.collect()] == [1]


def test_stock_counts_against_book_stock(spark):
    got = event_jobs.stock_count_variance(spark, Tables(spark, frames(spark))).collect()
    assert [(r.store_id, r.product_id, r.counts, r.units_missing, r.units_surplus, r.net_value) for r in got] == [
        (1, 1, 1, 8, 0, Decimal("-80.00"))]


def test_catalogue_versions_follow_announcements(spark):
    t = Tables(spark, frames(spark))
    got = event_jobs.catalogue_history(spark, t).collect()
    assert sorted((r.product_id, r.version, r.price, r.from_seq or 0, r.to_seq) for r in got) == [
        (1, 1, Decimal("10.00"), 0, None), (2, 1, Decimal("5.00"), 0, None),
        (3, 1, Decimal("5.00"), 8, 10), (3, 2, Decimal("6.50"), 10, None)]
    current = {(r.product_id, r.product_name, r.price) for r in got if r.to_seq is None}
    assert current == {(r.product_id, r.product_name, r.price) for r in events.products_after_events(spark, t).collect()}


def forecast_of(spark, sales, out):
    """Forecast rows for sales of (date, product, units)."""
    rows = base_rows()
    times = [dt.datetime(*day, 12, tzinfo=UTC) for day, _, _ in sales]
    rows["store_orders"] = [(i, str(i), 1, Decimal("1"), ts) for i, ts in enumerate(times)]
    rows["order_lines"] = [(i, p, Decimal("1"), i, n, times[i]) for i, (_, p, n) in enumerate(sales)]
    got = forecasting.demand_forecast(spark, Tables(spark, frames(spark, rows, event_log=[])), str(out)).collect()
    return sorted(tuple(r) for r in got)


def test_forecast_weeks(spark, tmp_path):
    # Weeks of 2 March to 5 April are complete (the last sale is on that Sunday); four of them are the test.
    sales = [((2026, 3, 2), 1, 6), ((2026, 3, 9), 1, 3), ((2026, 4, 5), 1, 2), ((2026, 4, 5), 2, 9), ((2026, 3, 3), 99, 1)]
    got = forecast_of(spark, sales, tmp_path / "out")
    assert [(p, week, actual) for p, week, actual, _ in got] == [
        (1, dt.date(2026, 3, 9) + dt.timedelta(7 * i), n) for i, n in enumerate([3, 0, 0, 2, None, None, None, None])]
    assert [f for *_, f in got[:4]] == [pytest.approx(6)] * 4
    assert 0 < got[4][3] < 6 and len({f for *_, f in got[4:]}) == 1


def test_forecast_of_no_sales(spark, tmp_path):
    assert forecast_of(spark, [], tmp_path / "out") == []


def test_forecast_beats_repeating_the_last_week(spark, data_dir, tmp_path):
    forecasting.demand_forecast(spark, f"{data_dir}/sf0.01", str(tmp_path / "out"))
    errors = spark.read.parquet(str(tmp_path / "out" / "forecast_errors.parquet")).first()
    assert 0 < errors.forecast < errors.last_week_repeated
