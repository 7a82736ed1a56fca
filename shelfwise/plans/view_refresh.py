"""Bringing the refined views up to date without building them again.

Two versions of the tables differ in few rows.  Orders and lines are only
added to, so their new folders name the new rows; products, stock and stores
are compared row by row.  From these follow the view rows that can differ:
a renamed product, for example, shows on its stock rows and on all its
earlier sales lines.  Only these rows are joined again, and only files that
hold one of them are written again.

Large tables are searched for sets of ids.  Each task holds its part of the
ids (``held``) and lets the table's rows pass, so that wide view rows are
neither sorted nor spilled to disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lineage import materialize
from shelfwise.plans.event_jobs import apply_event_log
from shelfwise.plans.publishing import refresh_refined_layer
from shelfwise.plans.refined import PRODUCT_DIMENSIONS, REFINED_VIEWS
from shelfwise.session import scratch_dir
from shelfwise.sources.stored import split_by_keys
from shelfwise.sources.versioned import publish_tables
from shelfwise.tables import Tables, as_tables

VIEW_CHANGES = "view_changes"
# Per view the table that its rows come from; both have the same first column.
VIEW_TABLES = {"refined_products": "products", "refined_stores": "stores", "refined_inventories": "stock_levels",
               "refined_items": "order_lines", "refined_orders": "store_orders"}


def differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ids, in the first column, of rows that differ, with ``change``: ``inserted``, ``deleted`` or ``updated``."""
    key = before.columns[0]
    old, new = [df.select(key, F.struct(*before.columns).alias(side)) for df, side in ((before, "old"), (after, "new"))]
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(key, change.alias("change"))


def replaced_rows(before: Tables, after: Tables, name: str) -> DataFrame:
    """Rows in folders that only one of the versions uses; all others are equal in both."""
    old, new = before.folders(name), after.folders(name)
    parts = [before.spark.read.parquet(*own) for own in (sorted(set(old) - set(new)), sorted(set(new) - set(old))) if own]
    if not old or not new:
        parts = [before[name], after[name]]
    return reduce(DataFrame.unionByName, parts) if parts else after[name].limit(0)


def held(keys: DataFrame) -> DataFrame:
    """Keys to search a larger table for: joins hash them and do not sort the table."""
    return keys.hint("shuffle_hash")


def affected_rows(before: Tables, after: Tables, name: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions that have one of ``ids``, which include all replaced rows.

    Folders that both versions use are searched once.
    """
    old, new = before.folders(name), after.folders(name)
    shared = [folder for folder in old if folder in new]
    if not shared:
        return before[name].join(ids, ids.columns, "left_semi"), after[name].join(ids, ids.columns, "left_semi")
    same = materialize(before.spark.read.parquet(*shared).join(ids, ids.columns, "left_semi"))

    def with_own(folders: list[str]) -> DataFrame:
        own = [folder for folder in folders if folder not in shared]
        return same.unionByName(before.spark.read.parquet(*own).dropna(subset=ids.columns)) if own else same

    return with_own(old), with_own(new)


def affected_ids(before: Tables, after: Tables) -> dict[str, DataFrame]:
    """Per table, the ids of all rows whose view row can differ between the two versions."""
    def changed(name: str, *columns: str) -> DataFrame:
        key = before[name].columns[0]
        return differing(before[name].select(key, *columns), after[name].select(key, *columns)).select(key)

    def rows_with(name: str, keys: DataFrame) -> DataFrame:
        # Rows that only the older version has are found as changed or replaced ones.
        return after[name].join(keys, keys.columns, "left_semi").select(after[name].columns[0])

    stores = changed("stores", *before["stores"].columns[1:])
    renamed = held(materialize(changed("products", "product_name")))
    products = changed("products", *before["products"].columns[1:])
    for dimension, key, name in PRODUCT_DIMENSIONS:
        products = products.unionByName(rows_with("products", changed(dimension, name)))
    orders = materialize(replaced_rows(before, after, "store_orders").select("order_id")
                         .unionByName(rows_with("store_orders", stores)).distinct())
    lines = (replaced_rows(before, after, "order_lines").select("item_id")
             .unionByName(rows_with("order_lines", renamed)).unionByName(rows_with("order_lines", held(orders))))
    stock = (changed("stock_levels", *before["stock_levels"].columns[1:])
             .unionByName(rows_with("stock_levels", renamed)).unionByName(rows_with("stock_levels", stores)))
    return {"products": products, "stores": stores, "stock_levels": stock, "order_lines": lines, "store_orders": orders}


def update_refined_views(before: Tables, after: Tables, root: str) -> DataFrame:
    """Publish at ``root`` the refined views of ``after``, given that those of ``before`` are published there.

    All five views switch together, with ``view_changes``: the rows that were
    inserted, deleted or updated, for copies of the views elsewhere.  Returns
    these as ``view_name, row_id, change``.
    """
    spark, published = after.spark, Tables(after.spark, root)
    written, kept, changes = {}, {}, []
    for view, ids in zip(VIEW_TABLES, map(affected_ids(before, after).get, VIEW_TABLES.values())):
        table, build = VIEW_TABLES[view], REFINED_VIEWS[view]
        ids = held(materialize(ids.distinct()))
        old, new = [build(t.with_tables(**{table: rows})) for t, rows in zip((before, after), affected_rows(before, after, table, ids))]
        new = materialize(new)
        change = materialize(differing(old, new))
        changes.append(change.select(F.lit(view).alias("view_name"), F.col(ids.columns[0]).alias("row_id"), "change"))
        key = held(change.select(*ids.columns))
        files, kept[view] = split_by_keys(published[view], published.folders(view), key)
        rows = new.join(key, key.columns, "left_semi").select(*published[view].columns)
        if files:
            rows = spark.read.parquet(*files).join(key, key.columns, "left_anti").select(*rows.columns).unionByName(rows)
        written[view] = rows
    written[VIEW_CHANGES] = reduce(DataFrame.unionByName, changes)
    publish_tables(spark, root, written, kept, based_on=published.version)
    return Tables(spark, root)[VIEW_CHANGES]


def refresh_changed_views(spark: SparkSession, source, output_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Apply the event log and change only the affected rows of the refined views; returns these rows.

    The tables are published at ``output_dir`` and the views at ``root``,
    where they are first built in full if nothing was published yet.
    """
    t = as_tables(spark, source)
    root = root or scratch_dir(spark, "views")
    if not Tables(spark, root).is_published:
        refresh_refined_layer(spark, t, root)
    out = output_dir or scratch_dir(spark, "event-apply")
    apply_event_log(spark, t, out)
    return update_refined_views(t, Tables(spark, out), root)
