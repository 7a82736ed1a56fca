"""Deleted orders leave every table of a version, and only their own files change."""

import json
from decimal import Decimal
from shelfwise.plans.event_jobs import apply_event_log, update_sales_summary
from shelfwise.plans.order_deletion import delete_orders_cascade
from shelfwise.sources.stored import plain_path
from shelfwise.sources.versioned import published_folders
from shelfwise.tables import STAGING, Tables

from tests.retail_fixtures import T0, base_rows, frames


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ids(spark, *order_ids):
    return spark.createDataFrame([(i,) for i in order_ids], "order_id bigint")


def many_orders():
    rows, price = base_rows(), Decimal("5.00")
    rows["store_orders"] = [(i, str(i), 1 + i % 2, price, T0) for i in range(1, 41)]
    rows["order_lines"] = [(i, 1 + i % 2, price, i // 2, 1, T0) for i in range(2, 84)]  # order 41 is unknown
    return rows


def test_only_files_with_deleted_rows_are_written_again(spark, tmp_path):
    source = f"{tmp_path}/plain tables+1"  # characters that Spark encodes when it lists files
    for name, df in frames(spark, many_orders()).items():
        df.repartitionByRange(4, df.columns[0]).write.parquet(f"{source}/{name}.parquet")
    out = str(tmp_path / "out")
    left = delete_orders_cascade(spark, source, ids(spark, 3, 3, None, 999), out)
    before, after = Tables(spark, source), Tables(spark, out)
    assert rows_of(left) == rows_of(before["order_lines"].where("order_id != 3"))
    assert rows_of(after["store_orders"]) == rows_of(before["store_orders"].where("order_id != 3"))
    for name in ("store_orders", "order_lines"):
        stored = set(map(plain_path, before[name].inputFiles()))
        assert len(stored - set(map(plain_path, after[name].inputFiles()))) == 1
    assert set(after.names()) == set(STAGING)
    assert published_folders(spark, out)["stock_levels"] == [f"{source}/stock_levels.parquet"]

    # Again from the published version, at the same place; unknown orders can be named for their lines.
    assert delete_orders_cascade(spark, out, ids(spark, 41, 5), out).where("order_id in (3, 5, 41)").isEmpty()
    unchanged = published_folders(spark, out)
    delete_orders_cascade(spark, out, ids(spark, 3), out)
    assert published_folders(spark, out) == unchanged


def test_tables_without_files_are_written_in_full(spark, tmp_path):
    given = {name: df for name, df in frames(spark, many_orders()).items() if name in ("store_orders", "order_lines")}
    assert delete_orders_cascade(spark, given, ids(spark), str(tmp_path / "a")).count() == 82
    assert delete_orders_cascade(spark, given, given["order_lines"], str(tmp_path / "b")).count() == 0
    assert Tables(spark, str(tmp_path / "b"))["store_orders"].count() == 0
