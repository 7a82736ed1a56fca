"""The batch event job and reports over what the event log did.

``apply_event_log`` replays a log against a set of tables and publishes the
tables that result (plus dead letters and a progress marker), so its output
can itself be the input of the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import calendar
from shelfwise.operators.lineage import materialize
from shelfwise.operators.sale_ids import sale_ids, sorted_by_slot
from shelfwise.plans.analyst import orders_by_period
from shelfwise.plans.events import replay
from shelfwise.plans.refined import SALES_SUMMARY, SUMMARY_KEYS, add_up, line_revenue, summarise_sales
from shelfwise.session import scratch_dir
from shelfwise.sources.versioned import publish_tables
from shelfwise.tables import DIMENSIONS, Tables, as_tables

PROGRESS = "event_progress"
DEAD_LETTERS = "event_dead_letters"


def pending_events(t: Tables) -> DataFrame:
    """Log rows after the last seq already applied to these tables."""
    log = t["event_log"]
    progress = t.get(PROGRESS)
    if progress is None:
        return log
    done = progress.agg(F.coalesce(F.max("applied_through"), F.lit(-(2 ** 62)))).scalar()
    return log.where(F.col("seq") > done)


# Kept beside the orders, so that a run need not search all of them.
SALE_IDS, LAST_IDS = "sale_event_ids", "last_ids"
# How rows are laid out when folders of a table are merged.
MERGES = {SALE_IDS: sorted_by_slot, SALES_SUMMARY: add_up}


def event_changes(t: Tables, summarise: bool = False) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """What replaying the pending events writes, and the folders that stay as they are.

    New orders, order lines and dead letters are added to their stored
    folders.  Products and stock are whole new tables.  Tables given as
    DataFrames have no folders and are written in full.  A sales summary, if
    there is one, takes in the new orders; with ``summarise`` one is begun.
    """
    r = replay(t.with_tables(event_log=pending_events(t)))
    known = t.kept_with(SALE_IDS, "store_orders", "order_lines")
    if known is not None:
        r.use_order_index(known, t[LAST_IDS])
    progress = t["event_log"].agg(F.max("seq").alias("applied_through"))
    if t.get(PROGRESS) is not None:
        progress = progress.unionByName(t[PROGRESS].select("applied_through")).agg(
            F.max("applied_through").alias("applied_through"))
    new_ids = sale_ids(r.orders)
    written = {"products": r.products, "stock_levels": r.stock, PROGRESS: progress, LAST_IDS: r.last_ids}
    added, kept = {"store_orders": r.orders, "order_lines": r.order_lines, DEAD_LETTERS: r.dead_letters}, {}
    if known is None:
        written[SALE_IDS] = sorted_by_slot(sale_ids(t["store_orders"]).unionByName(new_ids))
    else:
        added[SALE_IDS] = sorted_by_slot(new_ids)
    if t.kept_with(SALES_SUMMARY, "store_orders", "order_lines") is not None:
        added[SALES_SUMMARY] = summarise_sales(r.orders, r.order_lines)
    elif summarise:
        written[SALES_SUMMARY] = summarise_sales(t["store_orders"], t["order_lines"], (r.orders, r.order_lines))
    for name in (*DIMENSIONS, *added):
        stored, rows = t.get(name), added.get(name)
        if stored is None:
            written[name] = rows
        elif t.folders(name):
            kept[name] = t.folders(name)
            if rows is not None:
                written[name] = rows.to(stored.schema)
        else:
            written[name] = stored if rows is None else stored.unionByName(rows)
    return written, kept


def apply_event_log(spark: SparkSession, source, output_dir: str | None = None) -> DataFrame:
    """Replay the event log and write new products, orders, lines, stock and dead letters.

    All tables are published together as a new version of ``output_dir``,
    with ``event_dead_letters`` and ``event_progress``; a run that fails leaves
    readers with the previous version.  The order history is not copied: the
    new version goes on using the source's files for it, so keep those.  Nor
    is it searched for repeated sales, except by the first run: the ids of all
    sales are kept in ``sale_event_ids``.
    ``output_dir`` can be the source itself once it holds published versions.
    Returns the new stock table as written.  Storage errors fail the job;
    nothing is skipped silently.
    """
    t = as_tables(spark, source)
    out = output_for(t, output_dir, "event-apply")
    publish_tables(spark, out, *event_changes(t), based_on=version_read(t, out), merges=MERGES)
    return Tables(spark, out)["stock_levels"]


def update_sales_summary(spark: SparkSession, source, output_dir: str | None = None) -> DataFrame:
    """Apply the event log and keep sales per UTC day, store and product up to date with it.

    As ``apply_event_log``, with ``sales_summary`` as one more table.  The first
    run sums up all stored lines; later ones, also of ``apply_event_log``, add
    the new lines only, a late order to its own day.  Trend reports read the
    summary instead of the lines.  Returns the rows whose product and store
    exist; sales of a missing product show once it is created.
    """
    t = as_tables(spark, source)
    out = output_for(t, output_dir, "sales-summary")
    publish_tables(spark, out, *event_changes(t, summarise=True), based_on=version_read(t, out), merges=MERGES)
    after = Tables(spark, out)
    summary = after[SALES_SUMMARY]
    if len(after.folders(SALES_SUMMARY)) > 1:  # each part is added up already
        summary = add_up(summary)
    known = summary.join(after["products"].select("product_id"), "product_id", "left_semi")
    return known.join(after["stores"].select("store_id"), "store_id", "left_semi").select(*SUMMARY_KEYS, "orders", "units", "revenue")


def version_read(t: Tables, out: str) -> int | None:
    """The version that an update of ``out`` starts from, if the tables were read there."""
    return t.version if out == t.path else None


def output_for(t: Tables, output_dir: str | None, name: str) -> str:
    """The folder to publish to; plain source tables must not be mixed with published versions."""
    out = (output_dir or scratch_dir(t.spark, name)).rstrip("/")
    if out == t.path and not t.is_published:
        raise ValueError("output_dir must differ from the source folder")
    return out


def dead_letter_summary(spark: SparkSession, source) -> DataFrame:
    """Failed messages per failure class and event type, with first and last seq."""
    t = as_tables(spark, source)
    r = replay(t)
    return (r.dead_letters.join(r.decoded.select("seq", "event_type"), "seq")
            .groupBy("error_class", "event_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("messages"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .orderBy("error_class", "event_type"))


def ignored_sales(spark: SparkSession, source) -> DataFrame:
    """Valid sales that were ignored because their event id was taken, and the order that holds the id.

    ``same_sale`` tells a harmless copy (same store, moment and lines) from
    another sale, whose revenue is missing from the orders.  Of several
    stored orders with the id, that with the smallest order_id counts.
    """
    t = as_tables(spark, source)
    r = replay(t)
    ignored = materialize(r.ignored_sales.withColumn("source_event_id", F.col("event_id").cast("string")))
    columns = ["source_event_id", "order_id", F.col("store_id").alias("order_store"), "order_date"]
    orders = (t["store_orders"].select(F.lit(False).alias("added"), *columns)
              .unionByName(r.orders.select(F.lit(True).alias("added"), *columns)))
    holders = materialize(orders.join(ignored.select("source_event_id").distinct(), "source_event_id", "left_semi")
                          .groupBy("source_event_id").agg(F.min(F.struct("added", "order_id", "order_store", "order_date")).alias("o"))
                          .select("source_event_id", "o.*"))
    columns = ["order_id", "product_id", "quantity", "item_price"]
    lines = (t["order_lines"].select(*columns).unionByName(r.order_lines.select(*columns))
             .join(holders.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*columns[1:]))).alias("lines")))
    items = F.sort_array(F.transform("items", lambda item: F.struct(
        item.product_id.alias("product_id"), item.quantity.alias("quantity"),
        F.round(item.price, 2).cast("decimal(10,2)").alias("item_price"))))
    same_lines = F.when(F.col("lines").isNull(), F.size("items") == 0).otherwise(F.col("lines") == items)
    return (ignored.join(holders, "source_event_id").join(lines, "order_id", "left")
            .select("seq", "event_id", "order_id", F.round("total", 2).cast("decimal(38,2)").alias("sale_total"),
                    F.coalesce((F.col("store_id") == F.col("order_store")) & (F.col("ts") == F.col("order_date")) & same_lines,
                               F.lit(False)).alias("same_sale"))
            .orderBy("seq"))


def restock_frequency(spark: SparkSession, source) -> DataFrame:
    """Products by how often they were restocked (every applied restock message counts)."""
    r = replay(as_tables(spark, source))
    # Applied restocks are the accepted restock events; sales are not needed.
    restocks = r.applied_stock_events.where(F.col("event_type") == "restock")
    return (restocks.groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("restocks"),
                 F.sum("quantity_change").cast("bigint").alias("units_restocked"),
                 F.count_distinct("store_id").cast("bigint").alias("stores"),
                 F.max("ts").alias("last_restock"))
            .orderBy(F.desc("restocks"), "product_id"))


def sell_outs_by_product(spark: SparkSession, source) -> DataFrame:
    """Products that sold out, how often and in how many stores, from the stock history."""
    r = replay(as_tables(spark, source))
    outs = r.history.where((F.col("kind") == "sale") & (F.col("amount_before") > 0) & (F.col("amount_after") == 0))
    return (outs.groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("sell_outs"),
                 F.count_distinct("store_id").cast("bigint").alias("stores_sold_out"),
                 F.min("ts").alias("first_sell_out"), F.max("ts").alias("last_sell_out"))
            .orderBy(F.desc("sell_outs"), "product_id"))


def sales_by_day_after_events(spark: SparkSession, source) -> DataFrame:
    """Daily orders and order revenue over stored orders plus those the event log adds."""
    t = as_tables(spark, source)
    r = replay(t)
    orders = t["store_orders"].select("order_id", "order_date", "order_price").unionByName(
        r.orders.select("order_id", "order_date", "order_price"))
    return orders_by_period(orders, calendar.day(F.col("order_date")), "sales_day")


def inventory_turnover(spark: SparkSession, source, start: dt.date | str | None = None,
                       end: dt.date | str | None = None) -> DataFrame:
    """How many times each product's current stock was sold within a period.

    units_sold and revenue count order lines of orders dated in [start, end)
    (default: the whole history).  Staging keeps only today's stock, which
    stands for the average stock of the period; negative amounts count as 0.
    turnover = units_sold / current_stock, null without stock.
    """
    t = as_tables(spark, source)
    orders = t["store_orders"].select("order_id", "order_date")
    if start is not None:
        orders = orders.where(F.col("order_date") >= F.lit(start).cast("timestamp"))
    if end is not None:
        orders = orders.where(F.col("order_date") < F.lit(end).cast("timestamp"))
    sold = (t["order_lines"].select("order_id", "product_id", "quantity", "item_price").join(orders, "order_id")
            .groupBy("product_id").agg(F.sum("quantity").alias("units_sold"),
                                       F.sum(line_revenue()).alias("revenue")))
    stock = t["stock_levels"].groupBy("product_id").agg(F.sum(F.greatest("amount", F.lit(0))).alias("current_stock"))
    df = (t["products"].select("product_id", "product_name")
          .join(sold, "product_id", "left").join(stock, "product_id", "left")
          .select("product_id", "product_name",
                  F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                  F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                  F.coalesce("current_stock", F.lit(0)).cast("bigint").alias("current_stock")))
    return (df.withColumn("turnover", F.when(F.col("current_stock") > 0, F.col("units_sold") / F.col("current_stock")))
            .orderBy(F.desc_nulls_last("turnover"), "product_id"))


def daily_stock_flow(spark: SparkSession, source) -> DataFrame:
    """Per UTC day, store and product: units sold, restocked and counted, and the net change.

    From the stock history the event log produces; net_change sums what each
    movement really changed, so it includes what the zero floor and absolute
    counts did, and late events count on their own day.
    """
    h = replay(as_tables(spark, source)).history
    day = calendar.day(F.col("ts")).alias("day")
    return (h.groupBy(day, "store_id", "product_id")
            .agg(F.coalesce(F.sum(F.when(F.col("kind") == "sale", -F.col("delta"))), F.lit(0)).cast("bigint")
                 .alias("units_sold"),
                 F.coalesce(F.sum(F.when(F.col("kind") == "restock", F.col("delta"))), F.lit(0)).cast("bigint")
                 .alias("units_restocked"),
                 F.count(F.col("set_to")).cast("bigint").alias("absolute_counts"),
                 F.max_by("amount_after", F.struct("seq", "pos")).alias("closing_amount"),
                 F.sum(F.col("amount_after") - F.col("amount_before")).cast("bigint").alias("net_change"))
            .orderBy("day", "store_id", "product_id"))


def stock_count_variance(spark: SparkSession, source) -> DataFrame:
    """Per store and product: how far counted stock lay below and above the book stock, in units and value.

    A count is an applied stock-update event with an absolute amount;
    redelivered ones count each time.  Missing and surplus units are summed
    apart, so that losses and booking errors do not hide each other.
    ``net_value`` is at the product's price after all events.  Sums above the
    largest bigint are shown as that number.
    """
    r = replay(as_tables(spark, source))
    surplus = F.col("amount_after").cast("decimal(20,0)") - F.col("amount_before").cast("decimal(20,0)")

    def total(units):
        return F.sum(F.greatest(units, F.lit(0))).cast("decimal(27,0)")

    counts = (r.history.where("kind = 'stock_update' and set_to is not null").groupBy("store_id", "product_id")
              .agg(F.count(F.lit(1)).alias("counts"), total(-surplus).alias("missing"), total(surplus).alias("surplus"),
                   F.max_by("ts", "seq").alias("last_count")))
    net = F.col("surplus") - F.col("missing")
    return (counts.join(r.products.select("product_id", "price"), "product_id")
            .select("store_id", "product_id", "counts",
                    F.least("missing", F.lit(2 ** 63 - 1)).cast("bigint").alias("units_missing"),
                    F.least("surplus", F.lit(2 ** 63 - 1)).cast("bigint").alias("units_surplus"),
                    (net * F.col("price")).cast("decimal(38,2)").alias("net_value"), "last_count"))


def catalogue_history(spark: SparkSession, source) -> DataFrame:
    """Every version of each product that new-product events wrote over, with the seq range in which it held.

    Version 1 is the stored row, or a new product's first event.  An event
    that changes no value opens no version.  ``from_seq`` is null for stored
    rows and ``to_seq`` for current ones.
    """
    t = as_tables(spark, source)
    r = replay(t)
    written = r.announcements
    stored = t["products"].select(F.lit(None).cast("bigint").alias("seq"), *written.columns[1:])
    values = F.struct(*[c for c in written.columns if c not in ("seq", "product_id", "product_code")])
    arrival = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("seq"))
    opened = (stored.unionByName(written).withColumn("before", F.lag(values).over(arrival))
              .where(~values.eqNullSafe(F.col("before"))))
    return opened.select(
        "product_id", F.row_number().over(arrival).alias("version"), "product_code", "product_name", "brand_id",
        "category_id", "colour_id", "size_id", "gender_id", "price", "active", F.col("seq").alias("from_seq"),
        F.lead("seq").over(arrival).alias("to_seq"))
