"""Views and summaries that follow events must equal those built from all rows."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.sale_ids import sale_ids, sorted_by_slot
from shelfwise.plans import event_jobs, sales_dashboard
from shelfwise.plans.events import replay
from shelfwise.plans.refined import REFINED_VIEWS, refined_items_frame, summarise_sales
from shelfwise.plans.view_refresh import affected_ids, differing, refresh_changed_views
from shelfwise.sources.versioned import VersionTaken, merge_level, publish_tables, published_folders, read_published
from shelfwise.tables import DIMENSIONS, Tables

from tests.retail_fixtures import T0, base_rows, frames, sale, scenario_log


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stored(spark, folder, rows=None, **tables):
    for name, df in frames(spark, rows, **tables).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return Tables(spark, str(folder))


def renaming(event_id, code, name):
    return json.dumps({"event_id": event_id, "event_type": "new_product", "timestamp": "2026-07-02T11:00:00Z",
                       "product": {"product_code": code, "product_name": name, "brand_id": 1, "category_id": 1,
                                   "colour_id": 1, "size_id": 1, "gender_id": 1, "price": 5.0}})


def test_changed_view_rows_after_events(spark, tmp_path):
    rows, five = base_rows(), Decimal("5.00")
    rows["order_lines"] = [*rows["order_lines"], (21, 2, five, 10, 1, T0), (22, 3, five, 10, 1, T0)]  # product 3 comes later
    log = [(1, renaming(1, 101, "New Jacket")), (2, renaming(2, 900, "Late Sock")), (3, json.dumps(sale(5, [(2, 5, 1)])))]
    t = stored(spark, tmp_path / "in", rows, event_log=log)
    out, views = str(tmp_path / "out"), str(tmp_path / "views")
    changes = rows_of(refresh_changed_views(spark, t, out, views))
    after = Tables(spark, out)
    want = []
    for view, build in REFINED_VIEWS.items():
        assert rows_of(read_published(spark, views, view)) == rows_of(build(after)), view
        want += [(view, *r) for r in differing(build(t), build(after)).collect()]
    assert changes == sorted(want, key=repr)
    assert ("refined_items", 20, "updated") in changes and ("refined_items", 22, "inserted") in changes
    assert not [c for c in changes if c[1] == 21 or c[0] == "refined_stores"]


def test_lines_with_repeated_or_missing_ids(spark, tmp_path):
    rows, five = base_rows(), Decimal("5.00")
    rows["order_lines"] = [*rows["order_lines"], (21, 1, five, 10, 1, T0), (21, 2, five, 10, 1, T0), (None, 2, five, 10, 1, T0)]
    t = stored(spark, tmp_path / "in", rows, event_log=[(1, renaming(1, 101, "New Jacket"))])
    out, views = str(tmp_path / "out"), str(tmp_path / "views")
    changes = rows_of(refresh_changed_views(spark, t, out, views))
    for view, build in REFINED_VIEWS.items():
        assert rows_of(read_published(spark, views, view)) == rows_of(build(Tables(spark, out))), view
    assert changes.count(("refined_items", 21, "updated")) == 3  # each old row against each new one that differs


def test_lines_are_searched_for_changes_without_sorting_them(spark, tmp_path):
    t, out = stored(spark, tmp_path / "in", event_log=[(1, renaming(1, 101, "New Jacket"))]), str(tmp_path / "out")
    event_jobs.apply_event_log(spark, t, out)
    plan = affected_ids(t, Tables(spark, out))["order_lines"]._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_changed_views_of_a_real_log(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    out, views = str(tmp_path / "out"), str(tmp_path / "views")
    changes = refresh_changed_views(spark, source, out, views)
    after = Tables(spark, out)
    assert changes.count() == changes.dropDuplicates(["view_name", "row_id"]).count() > 0
    for view, build in REFINED_VIEWS.items():
        now, want = read_published(spark, views, view), build(after)
        assert now.count() == want.count() and now.exceptAll(want).isEmpty(), view


def test_files_without_changed_rows_stay(spark, tmp_path):
    t = stored(spark, tmp_path / "in")
    views = str(tmp_path / "views")
    refresh_changed_views(spark, t, root=views)
    again = published_folders(spark, views)
    refresh_changed_views(spark, t.with_tables(event_log=t["event_log"].limit(0)), root=views)
    now = published_folders(spark, views)
    assert set(again["refined_stores"]) < set(now["refined_stores"])


def summary_by_lines(t):
    lines = refined_items_frame(t).join(t["store_orders"].select("order_id", "store_id"), "order_id")
    return (lines.groupBy(F.to_date("order_date").alias("sales_day"), "store_id", "product_id")
            .agg(F.count_distinct("order_id"), F.sum("quantity"),
                 F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("item_price")).cast("decimal(38,2)")))


def test_a_log_in_parts_equals_the_log_at_once(spark, tmp_path):
    late = json.dumps(sale(777, [(1, 2.5, 3), (1, 2.5, 1)], "2025-12-31T23:59:59Z"))
    log = [*scenario_log(), (99, late), (100, late), (101, scenario_log()[0][1])]
    t, out = stored(spark, tmp_path / "in", event_log=log[:12]), str(tmp_path / "out")
    event_jobs.update_sales_summary(spark, t, out)
    whole = t.with_tables(event_log=spark.createDataFrame(log, "seq bigint, value string"))
    summary = event_jobs.update_sales_summary(spark, Tables(spark, out).with_tables(event_log=whole["event_log"]), out)
    after = Tables(spark, out)
    assert rows_of(summary) == rows_of(summary_by_lines(after))
    assert rows_of(after["store_orders"].where("order_id > 10")) == rows_of(replay(whole).orders)

    # Reports give the same with and without the summary, and do not read lines with it.
    lines_only = Tables(spark, {name: after[name] for name in ("store_orders", "order_lines", "products", *DIMENSIONS)})
    for report in (sales_dashboard.revenue_daily, sales_dashboard.revenue_monthly, sales_dashboard.revenue_weekly_by_product):
        assert report(spark, after).collect() == report(spark, lines_only).collect()
    assert "item_price" not in sales_dashboard.revenue_monthly(spark, after)._jdf.queryExecution().toString()


def test_a_first_summary_has_each_key_once_and_deals_out_lines_once(spark, tmp_path):
    # A new sale on the day, in the store and of the product of a stored one; a repeated order; rows without ids.
    rows, five = base_rows(), Decimal("5.00")
    rows["store_orders"] = [*rows["store_orders"], (11, "8", 1, five, T0), (11, "8", 1, five, T0), (None, "9", 1, five, T0)]
    rows["order_lines"] = [*rows["order_lines"], (21, 2, five, 11, 2, T0), (22, 2, five, 11, 1, T0), (23, 2, five, None, 1, T0)]
    log = [(1, json.dumps(sale(800, [(2, 5, 4)], f"{T0:%Y-%m-%dT%H:%M:%SZ}")))]
    t, out = stored(spark, tmp_path / "in", rows, event_log=log), str(tmp_path / "out")
    summary = event_jobs.update_sales_summary(spark, t, out)
    found = [(r.orders, r.units, r.revenue) for r in summary.where("product_id = 2").collect()]
    assert found == [(3, 10, Decimal("50.00"))]
    kept = Tables(spark, out)["sales_summary"]
    assert kept.count() == kept.select("sales_day", "store_id", "product_id").distinct().count()

    lines = t["order_lines"]
    plan = summarise_sales(t["store_orders"].hint("merge"), lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # lines, orders and the sums


def test_repeated_sales_are_found_without_reading_stored_orders(spark, tmp_path):
    t = Tables(spark, frames(spark))
    r = replay(t)
    known = spark.createDataFrame([("100",), ("7",), ("a-b",), ("007",)], "source_event_id string")
    sorted_by_slot(sale_ids(known)).write.parquet(str(tmp_path / "ids"))
    r.use_order_index(spark.read.parquet(str(tmp_path / "ids")), spark.createDataFrame([("store_orders", 50)], "table_name string, last_id bigint"))
    assert "source_event_id" not in r.accepted_sales._jdf.queryExecution().toString()
    assert [(x.order_id, x.source_event_id) for x in r.orders.orderBy("order_id").collect()] == [(51, "101"), (52, "102")]


def test_many_small_runs_leave_few_folders(spark, tmp_path):
    root = str(tmp_path / "db")
    for i in range(25):
        kept = published_folders(spark, root) or {}
        publish_tables(spark, root, {"log": spark.range(i, i + 1)}, kept, merges={"log": lambda df: df.orderBy("id")})
    parts = published_folders(spark, root)["log"]
    assert sorted(map(merge_level, parts)) == [0] * 5 + [1] * 2
    assert rows_of(read_published(spark, root, "log")) == [(i,) for i in sorted(range(25), key=lambda i: repr((i,)))]


def test_the_second_of_two_writers_fails(spark, tmp_path):
    root = str(tmp_path / "db")
    publish_tables(spark, root, {"t": spark.range(1)})
    mine = Tables(spark, root)
    publish_tables(spark, root, {"t": spark.range(2)}, based_on=mine.version)
    with pytest.raises(VersionTaken):
        publish_tables(spark, root, {"t": spark.range(3)}, based_on=mine.version)
    assert read_published(spark, root, "t").count() == 2
