"""Hand-worked report cases on small invented tables."""

import datetime as dt
from decimal import Decimal

from shelfwise.plans import analyst, event_jobs, inventory_dashboard, sales_dashboard
from shelfwise.tables import Tables

from tests.retail_fixtures import UTC, base_rows, frames


def with_orders(spark, months):
    """One order and one line per (date, amount); product 1, quantity 1."""
    rows = base_rows()
    rows["store_orders"] = [(i + 1, str(i + 1), 1, Decimal(a), dt.datetime(*d, 12, tzinfo=UTC))
                            for i, (d, a) in enumerate(months)]
    rows["order_lines"] = [(i + 1, 1, Decimal(a), i + 1, 1, dt.datetime(*d, 12, tzinfo=UTC))
                           for i, (d, a) in enumerate(months)]
    return Tables(spark, frames(spark, rows, event_log=[]))


def test_monthly_change_and_trend_skip_empty_months(spark):
    t = with_orders(spark, [((2026, 1, 5), "100"), ((2026, 2, 5), "200"), ((2026, 4, 5), "600")])
    rows = sales_dashboard.revenue_monthly(spark, t).collect()
    assert [r.month_start for r in rows] == [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 4, 1)]
    assert [r.revenue_change for r in rows] == [None, Decimal("100.00"), Decimal("400.00")]
    assert [r.revenue_trend for r in rows] == [100.0, 150.0, 300.0]


def test_weeks_start_on_monday(spark):
    t = with_orders(spark, [((2026, 1, 11), "1"), ((2026, 1, 12), "2")])
    weeks = [r.week_start for r in sales_dashboard.revenue_weekly(spark, t).collect()]
    assert weeks == [dt.date(2026, 1, 5), dt.date(2026, 1, 12)]


def test_empty_sales_give_zero_kpis_and_null_total(spark):
    t = with_orders(spark, [])
    k = sales_dashboard.sales_kpis(spark, t).collect()[0]
    assert (k.total_revenue_sek, k.total_units_sold, k.total_orders, k.avg_order_value_sek) == (0, 0, 0, 0)
    assert analyst.revenue_total(spark, t).collect()[0].total_company_revenue is None
    assert sales_dashboard.sales_kpis_approx(spark, t).collect()[0].total_orders == 0


def test_period_kpis_count_whole_periods(spark):
    t = with_orders(spark, [((2026, 6, 15), "10"), ((2026, 6, 17), "20"), ((2026, 6, 30), "40"),
                            ((2026, 1, 2), "80"), ((2025, 6, 15), "160")])
    k = sales_dashboard.sales_period_kpis(spark, t, as_of="2026-06-15").collect()[0]
    assert (k.revenue_today_sek, k.revenue_week_sek, k.revenue_month_sek, k.revenue_year_sek) == (
        Decimal("10.00"), Decimal("30.00"), Decimal("70.00"), Decimal("150.00"))


def stock_tables(spark, amounts):
    rows = base_rows()
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows["stock_levels"] = [(i + 1, p, a, s, t0, t0) for i, (s, p, a) in enumerate(amounts)]
    return Tables(spark, frames(spark, rows, event_log=[]))


def test_dashboard_status_codes(spark):
    t = stock_tables(spark, [(1, 1, 0), (2, 1, 1), (1, 2, 9), (2, 2, 10)])
    got = {r.total_stock: r.stock_status_value for r in inventory_dashboard.classified_stock(spark, t).collect()}
    assert got == {0: "OUT_OF_STOCK", 1: "LOW_STOCK", 9: "LOW_STOCK", 10: "OK"}


def test_status_after_summing_at_each_grain(spark):
    t = stock_tables(spark, [(1, 1, 6), (2, 1, 6)])
    per_row = inventory_dashboard.stock_status_summary(spark, t).collect()
    assert [(r.stock_status, r.store_variants_in_status) for r in per_row] == [("Low Stock", 2)]
    per_colour = inventory_dashboard.stock_by_product_colour(spark, t).collect()
    assert [(r.total_stock, r.stock_status) for r in per_colour] == [(12, "OK")]


def test_zero_filled_versus_null_size_cells(spark):
    t = stock_tables(spark, [(1, 1, 4)])
    coverage = analyst.size_coverage(spark, t).collect()[0]
    assert coverage.xs == 0 and coverage.m == 4
    colour = analyst.size_distribution_colour(spark, t).collect()[0]
    assert colour.xs is None and colour.m == 4


def test_sold_product_without_stock_is_unknown(spark):
    t = stock_tables(spark, [(1, 2, 3)])
    rows = {r.product_name: r for r in sales_dashboard.product_revenue_with_stock(spark, t).collect()}
    assert rows["Ridge Jacket"].current_stock == 0 and rows["Ridge Jacket"].stock_status == "Unknown"


def test_unsold_products_rank_with_zero(spark):
    t = Tables(spark, frames(spark))
    top = {r.product_id for r in analyst.top_products_by_units(spark, t).collect()}
    bottom = {r.product_id: r.total_units_sold for r in analyst.bottom_products_by_units(spark, t).collect()}
    assert top == {1} and bottom == {1: 1, 2: 0}


def test_event_job_is_idempotent_on_its_own_output(spark, tmp_path):
    source = tmp_path / "in"
    for name, df in frames(spark).items():
        df.write.parquet(str(source / f"{name}.parquet"))
    first = tmp_path / "first"
    stock1 = sorted(tuple(r) for r in event_jobs.apply_event_log(spark, str(source), str(first)).drop("created_at").collect())
    log = spark.read.parquet(str(source / "event_log.parquet"))
    again = Tables(spark, str(first)).with_tables(event_log=log)
    stock2 = sorted(tuple(r) for r in event_jobs.apply_event_log(spark, again, str(tmp_path / "second"))
                    .drop("created_at").collect())
    assert stock1 == stock2
    orders = Tables(spark, str(tmp_path / "second"))["store_orders"]
    assert orders.count() == 4


def test_view_counts_and_wide_reconciliation(spark):
    from shelfwise.plans import quality
    t = Tables(spark, frames(spark))
    views = {r.table_name: r.row_count for r in quality.table_row_counts(spark, t, views=True).collect()}
    assert views == {"refined_products": 2, "refined_stores": 2, "refined_inventories": 1, "refined_items": 1,
                     "refined_orders": 1}
    wide = quality.reconcile_layers(spark, t, wide=True).collect()[0].asDict()
    assert wide["products_staging"] == 2 and wide["items_refined"] == 1 and len(wide) == 10


def test_parameter_paths(spark):
    from shelfwise.plans.inventory_dashboard import InventoryFilters
    t = stock_tables(spark, [(1, 1, 0), (2, 1, 4), (1, 2, -2), (2, 2, 30)])
    urgent = inventory_dashboard.restock_action_list(spark, t, urgency="OUT_OF_STOCK").collect()
    assert [(r.total_stock, r.stock_status_value) for r in urgent] == [(0, "OUT_OF_STOCK")]
    every = {r.total_stock: (r.stock_status_value, r.status)
             for r in inventory_dashboard.restock_action_list(spark, t).collect()}
    assert every == {-2: (None, None), 0: ("OUT_OF_STOCK", "Out of Stock"), 4: ("LOW_STOCK", "Low Stock")}
    out = analyst.product_availability(spark, t, out_of_stock_only=True).collect()
    assert [r.stock_quantity for r in out] == [0]
    low = inventory_dashboard.classified_stock(spark, t, InventoryFilters(status="LOW%")).collect()
    assert [r.total_stock for r in low] == [4]
    by_store = inventory_dashboard.classified_stock(spark, t, InventoryFilters(store="Syd%")).collect()
    assert sorted(r.total_stock for r in by_store) == [4, 30]


def test_event_job_output_feeds_the_reports(spark, tmp_path):
    source = tmp_path / "in"
    for name, df in frames(spark).items():
        df.write.parquet(str(source / f"{name}.parquet"))
    out = str(tmp_path / "out")
    event_jobs.apply_event_log(spark, str(source), out)
    total = analyst.revenue_total(spark, out).collect()[0].total_company_revenue
    assert total == Decimal("10.00") + Decimal("80.00") + Decimal("20.00") + Decimal("0.00")
    products = {r.product_id for r in analyst.bottom_products_by_units(spark, out).collect()}
    assert products == {1, 2, 3}


def test_average_order_value_is_rounded_once(spark):
    rows = base_rows()
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows["store_orders"] = [(i, str(i), 1, Decimal(0), t0) for i in range(20_001)]
    rows["order_lines"] = [(i, 1, Decimal("100.00") if i == 0 else Decimal(0), i, 1, t0) for i in range(20_001)]
    k = sales_dashboard.sales_kpis(spark, Tables(spark, frames(spark, rows, event_log=[]))).first()
    assert (k.total_orders, k.avg_order_value_sek) == (20_001, Decimal("0.00"))


def test_outliers_by_hand(spark):
    # Totals 10, 3, 0 and 0: the mean is 3.25.
    t = stock_tables(spark, [(1, 1, 10), (2, 1, 3), (1, 2, 0), (2, 2, 0)])
    rows = [(r.total_stock, r.average_stock, r.stock_change_from_average, r.absolute_change)
            for r in inventory_dashboard.stock_outliers(spark, t, top=3).collect()]
    mean = Decimal("3.25")
    assert rows == [(10, mean, Decimal("6.75"), Decimal("6.75")), (0, mean, -mean, mean), (0, mean, -mean, mean)]


def test_product_trends_by_hand(spark):
    rows = base_rows()
    days = [dt.datetime(2025, 12, 31, 23, tzinfo=UTC), dt.datetime(2026, 1, 1, 1, tzinfo=UTC)]
    rows["store_orders"] = [(i, str(i), 1, Decimal(0), day) for i, day in enumerate(days)]
    # Product 1 is for men, product 2 for women.
    rows["order_lines"] = [(1, 1, Decimal("10.00"), 0, 2, days[0]), (2, 2, Decimal("5.00"), 0, 1, days[0]),
                           (3, 2, Decimal("4.00"), 1, 3, days[1]), (4, 2, Decimal("4.00"), 1, 1, days[1])]
    t = Tables(spark, frames(spark, rows, event_log=[]))
    got = {(r.grain, str(r.period_start)): (r.product_name, r.units, r.revenue, r.revenue_change)
           for r in sales_dashboard.filtered_product_trends(spark, t).collect()}
    five, sixteen = Decimal("5.00"), Decimal("16.00")
    assert got == {("day", "2025-12-31"): ("Ridge Cap", 1, five, None),
                   ("day", "2026-01-01"): ("Ridge Cap", 4, sixteen, Decimal("11.00")),
                   ("week", "2025-12-29"): ("Ridge Cap", 5, Decimal("21.00"), None),
                   ("year", "2025-01-01"): ("Ridge Cap", 1, five, None),
                   ("year", "2026-01-01"): ("Ridge Cap", 4, sixteen, Decimal("11.00"))}
    weekly = sales_dashboard.revenue_weekly_by_product(spark, t).collect()
    assert [(r.product_name, r.units, r.revenue) for r in weekly] == [
        ("Ridge Cap", 5, Decimal("21.00")), ("Ridge Jacket", 2, Decimal("20.00"))]
    options = {(r.facet, r.value) for r in sales_dashboard.sales_filter_options(spark, t).collect()}
    assert {("store", "Norr_Torget"), ("week", "2025-12-29")} <= options and ("store", "Syd_Hamnen") not in options


def test_reorder_suggestions_by_hand(spark):
    rows = base_rows()
    t0 = dt.datetime(2026, 1, 28, tzinfo=UTC)
    rows["store_orders"] = [(1, "1", 1, Decimal(0), t0), (2, "2", 1, Decimal(0), t0 - dt.timedelta(days=28))]
    rows["order_lines"] = [(1, 1, Decimal(1), 1, 10, t0), (2, 2, Decimal(1), 2, 10, t0), (3, 2, Decimal(1), 1, 1, t0)]
    tables = frames(spark, rows, event_log=[])
    tables["restock_orders"] = spark.createDataFrame(
        [(1, 1, 1, 2, t0, None), (2, 1, 1, 50, t0, t0)],
        "restock_id bigint, store_id bigint, product_id bigint, quantity bigint, ordered_at timestamp, received_at timestamp")
    got = [tuple(r) for r in analyst.reorder_suggestions(spark, Tables(spark, tables)).orderBy("product_id").collect()]
    # 10 * 30 / 28 is 11 when rounded up, less 5 in stock and 2 on order.
    assert got == [(1, 1, 10, 5, 2, 4), (1, 2, 1, 0, 0, 2)]
