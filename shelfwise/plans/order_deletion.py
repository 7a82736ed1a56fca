"""Removing orders from the sales history.

An order lies in one file and its lines in a few, so only files that hold a
removed row are written again; the new version of the tables goes on using
all others.  What is kept beside the orders is corrected in the same version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lineage import materialize
from shelfwise.operators.sale_ids import sale_ids
from shelfwise.plans.event_jobs import MERGES, SALE_IDS, output_for, version_read
from shelfwise.plans.refined import SALES_SUMMARY, summarise_sales
from shelfwise.sources.stored import split_by_keys
from shelfwise.sources.versioned import publish_tables
from shelfwise.tables import Tables, as_tables

DEFAULT_DELETE_BEFORE = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
# Findings about a version as it was; they would be wrong for the next one.
OUTDATED = "constraint_violations"


def without_rows(t: Tables, name: str, keys: DataFrame) -> tuple[DataFrame | None, list[str]]:
    """Rows to write so that a table loses those with one of ``keys``, and the folders and files that stay as they are."""
    table, folders = t[name], t.folders(name)
    if not folders:
        return table.join(keys, keys.columns, "left_anti").select(*table.columns), []
    files, others = split_by_keys(table, folders, keys)
    if not files:
        return None, others
    return t.spark.read.parquet(*files).join(keys, keys.columns, "left_anti").select(*table.columns), others


def delete_orders_cascade(spark: SparkSession, source, order_ids: DataFrame | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Remove orders and all their lines, stock untouched; returns the remaining lines.

    ``order_ids`` is a DataFrame with an ``order_id`` column; by default the
    orders placed before 2024-02-01 UTC.  Lines without a known order stay
    unless their order id is listed; ids that no row has change nothing.

    All tables are published at ``output_dir`` as a new version, which can be
    the source itself once it holds published versions.  Stored tables are not
    copied, so keep the source's files.  Views with an ``order_id`` lose the
    same rows, the sales summary takes a correction, and the event ids of
    removed sales are free again.  Tables given as DataFrames are written in full.
    """
    t = as_tables(spark, source)
    out = output_for(t, output_dir, "orders-delete")
    if order_ids is None:
        order_ids = t["store_orders"].where(F.col("order_date") < F.lit(DEFAULT_DELETE_BEFORE))
    ids = materialize(order_ids.select("order_id").dropna().distinct())
    written, kept = {}, {}

    def remove(name: str, keys: DataFrame) -> None:
        rows, kept[name] = without_rows(t, name, keys)
        if rows is not None:
            written[name] = rows

    beside_orders = {SALE_IDS, SALES_SUMMARY}
    for name in t.names():
        if name in beside_orders or name == OUTDATED:
            continue
        if "order_id" in t[name].columns:
            remove(name, ids)
        elif t.folders(name):
            kept[name] = t.folders(name)
        else:
            written[name] = t[name]

    orders = t["store_orders"].join(ids, "order_id", "left_semi")
    if t.kept_with(SALE_IDS, "store_orders", "order_lines") is not None:
        # An event id stays taken if a remaining order has it too.
        free = orders.select("source_event_id").distinct()
        others = t["store_orders"].join(ids, "order_id", "left_anti").join(free, "source_event_id", "left_semi")
        remove(SALE_IDS, materialize(sale_ids(free).join(sale_ids(others), ["slot", "event_id"], "left_anti")))
    if t.kept_with(SALES_SUMMARY, "store_orders", "order_lines") is not None:
        sums = summarise_sales(orders, t["order_lines"].join(ids, "order_id", "left_semi"))
        kept[SALES_SUMMARY] = t.folders(SALES_SUMMARY)
        written[SALES_SUMMARY] = sums.select(*[(-F.col(c)).cast(kind).alias(c) if c in ("orders", "units", "revenue") else c
                                               for c, kind in sums.dtypes])
    publish_tables(spark, out, written, kept, based_on=version_read(t, out), merges=MERGES)
    return Tables(spark, out)["order_lines"]


DELETE_ORDERS_CASCADE_SQL = """
SELECT l.* FROM order_lines l
WHERE l.order_id NOT IN (SELECT order_id FROM store_orders WHERE order_date < TIMESTAMPTZ '2024-02-01 00:00:00+00')
"""
