"""Sales dashboard: filtered sales lines, headline figures and revenue trends.

Revenue here is the sum of line revenue (quantity * item_price), not the
stored order totals.  Every trend first aggregates to one row per calendar
period (or per period and product name), so the windows that compute changes
and moving averages see at most one row per period: the unpartitioned
windows are bounded by the calendar, never by the size of the sales history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import calendar
from shelfwise.functions.numbers import rounded_ratio
from shelfwise.functions.patterns import MATCH_ALL, all_of, like
from shelfwise.functions.sketches import sketch_distinct
from shelfwise.functions import stock_status
from shelfwise.plans.refined import (inventory_enriched_frame, line_revenue, products_with_dimensions, sales_lines,
                                     sales_sums)
from shelfwise.tables import Tables, as_tables

MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class SalesFilters:
    """The six dashboard dropdowns, as LIKE patterns ('%' means all)."""

    store: str = MATCH_ALL
    category: str = MATCH_ALL
    product: str = MATCH_ALL
    gender: str = MATCH_ALL
    size: str = MATCH_ALL
    colour: str = MATCH_ALL

    def condition(self, store="store_name", category="category_name", product="product_name",
                  gender="gender_name", size="size_name", colour="colour_name"):
        return all_of(like(store, self.store), like(category, self.category),
                      like(product, self.product), like(gender, self.gender),
                      like(size, self.size), like(colour, self.colour))


DEFAULT_FILTERS = SalesFilters()


def filtered_sales_frame(t: Tables, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    # A null name never matches, so lines whose product lacks a dimension
    # drop out: inner joins to the dimensions say the same thing and let the
    # optimizer push each pattern into its (broadcast) dimension.
    return (sales_lines(t, dimensions="inner")
            .where(filters.condition())
            .select("item_id", "order_id", "order_date", "store_name", "product_id", "product_name",
                    "category_name", "quantity", "item_price", "revenue"))


def filtered_sums(t: Tables, period: F.Column, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """The filtered lines summed per product, store and ``period`` before any name is joined."""
    return sales_sums(t, period, dimensions="inner").where(filters.condition())


def filtered_sales(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Sales lines narrowed by the six pattern filters, each with its revenue."""
    return filtered_sales_frame(as_tables(spark, source), filters)


def sales_filter_options(spark: SparkSession, source, category: str = MATCH_ALL) -> DataFrame:
    """Dropdown values: stores with sales, dimension names, products of a category, weeks."""
    t = as_tables(spark, source)
    products = products_with_dimensions(t)
    # One pass over the sales gives the few distinct stores and weeks.
    sold = (sales_sums(t, calendar.week_start_date(F.col("order_date")), dimensions=None)
            .select("store_name", "period").distinct())

    def facet(name: str, df: DataFrame, col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
                .select(F.lit(name).alias("facet"), "value"))

    weeks = (sold.select(F.date_format("period", "yyyy-MM-dd").alias("value")).distinct()
             .select(F.lit("week").alias("facet"), "value"))
    out = (facet("store", sold, "store_name")
           .unionByName(facet("category", products, "category_name"))
           .unionByName(facet("product", products.where(like("category_name", category)), "product_name"))
           .unionByName(facet("gender", products, "gender_name"))
           .unionByName(facet("size", products, "size_name"))
           .unionByName(facet("colour", products, "colour_name"))
           .unionByName(weeks))
    order = F.when(F.col("facet") == "week", 1).otherwise(0)
    return (out.withColumn("label", F.col("value"))
            .orderBy("facet", F.when(order == 0, F.col("label")), F.desc(F.when(order == 1, F.col("label")))))


def _with_average(kpis: DataFrame) -> DataFrame:
    cents = (F.col("total_revenue_sek") * 100).cast("decimal(38,0)")
    avg = F.when(F.col("total_orders") > 0, rounded_ratio(cents, F.col("total_orders"))).otherwise(F.lit(0))
    return kpis.withColumn("avg_order_value_sek", avg.cast(MONEY))


def _total(col: str, kind: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(kind)


def sales_kpis(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Revenue, units, orders, distinct products and average order value.

    The join with the orders comes last, so each order's lines lie together
    and the first of them stands for the order.  Summing per product then
    leaves one row per product: both counts are exact, and neither order ids
    nor copies of the lines are shuffled for them.
    """
    t = as_tables(spark, source)
    products = products_with_dimensions(t, how="inner").select(
        "product_id", "product_name", "category_name", "gender_name", "size_name", "colour_name")
    orders = (t["store_orders"].select("order_id", "store_id")
              .join(t.dim("stores").select("store_id", "store_name"), "store_id"))
    lines = (t["order_lines"].select("order_id", "product_id", "quantity", line_revenue().alias("revenue"))
             .join(products, "product_id").join(orders, "order_id").where(filters.condition()))
    in_order = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    per_product = (lines.select("product_id", "quantity", "revenue", (in_order == 1).alias("starts_order"))
                   .groupBy("product_id").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
                                              F.count_if("starts_order").alias("orders")))
    return _with_average(per_product.agg(
        _total("revenue", MONEY).alias("total_revenue_sek"), _total("quantity", "bigint").alias("total_units_sold"),
        _total("orders", "bigint").alias("total_orders"), F.count("*").alias("distinct_products")))


def sales_kpis_approx(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """sales_kpis with sketch-based distinct counts: one pass, no distinct shuffle."""
    lines = filtered_sales_frame(as_tables(spark, source), filters)
    return _with_average(lines.agg(
        _total("revenue", MONEY).alias("total_revenue_sek"), _total("quantity", "bigint").alias("total_units_sold"),
        sketch_distinct("order_id").alias("total_orders"), sketch_distinct("product_id").alias("distinct_products")))


def sales_period_kpis(spark: SparkSession, source, as_of: dt.date | str = dt.date(2026, 6, 15),
                      filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Revenue in the whole calendar day, week, month and year holding ``as_of``."""
    lines = filtered_sums(as_tables(spark, source), calendar.day(F.col("order_date")), filters)
    ref = F.lit(as_of).cast("date")
    d = F.col("period")

    def period_sum(same: F.Column, name: str):
        return F.coalesce(F.sum(F.when(same, F.col("revenue"))), F.lit(0)).cast(MONEY).alias(name)

    return lines.agg(
        period_sum(d == ref, "revenue_today_sek"),
        period_sum(F.trunc(d, "week") == F.trunc(ref, "week"), "revenue_week_sek"),
        period_sum(F.trunc(d, "month") == F.trunc(ref, "month"), "revenue_month_sek"),
        period_sum(F.trunc(d, "year") == F.trunc(ref, "year"), "revenue_year_sek"),
    )


def product_revenue_with_stock(spark: SparkSession, source,
                               filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Units and revenue per category and product name beside that name's stock."""
    t = as_tables(spark, source)
    sales = (filtered_sums(t, F.lit(None), filters)
             .groupBy("category_name", "product_name")
             .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                  F.sum("revenue").cast(MONEY).alias("total_revenue_sek")))
    # Stock is summed per product name before the join, so the join never fans out.
    stock = (inventory_enriched_frame(t)
             .where(filters.condition(category="category", gender="gender", size="size", colour="colour"))
             .groupBy("product_name")
             .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("bigint").alias("stock_sum")))
    total = F.col("stock_sum")
    status = (F.when(total.isNull(), F.lit(stock_status.LABEL_UNKNOWN))
              .when(total == 0, F.lit(stock_status.LABEL_OUT))
              .when(total < stock_status.LOW_STOCK_THRESHOLD, F.lit(stock_status.LABEL_LOW))
              .otherwise(F.lit(stock_status.LABEL_OK)))
    return (sales.join(stock, "product_name", "left")
            .select("category_name", "product_name", "units_sold", "total_revenue_sek",
                    F.coalesce(total, F.lit(0)).cast("bigint").alias("current_stock"),
                    status.alias("stock_status"))
            .orderBy(F.desc("total_revenue_sek"), "category_name", "product_name"))


def _period_revenue(t: Tables, filters: SalesFilters, period: F.Column, name: str) -> DataFrame:
    return filtered_sums(t, period, filters).groupBy(F.col("period").alias(name)).agg(F.sum("revenue").cast(MONEY).alias("revenue_sek"))


def revenue_daily(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS,
                  days: int = 30) -> DataFrame:
    """The latest sales days with the change from the previous sales day."""
    daily = _period_revenue(as_tables(spark, source), filters, calendar.day(F.col("order_date")), "day")
    w = Window.orderBy("day")
    return (daily.withColumn("revenue_change",
                             (F.col("revenue_sek") - F.lag("revenue_sek").over(w)).cast(MONEY))
            .orderBy(F.desc("day")).limit(days))


def revenue_weekly(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Weekly revenue with the mean of this and up to three earlier sales weeks."""
    weekly = _period_revenue(as_tables(spark, source), filters, calendar.week_start_date(F.col("order_date")), "week_start")
    w = Window.orderBy("week_start").rowsBetween(-3, 0)
    return (weekly.withColumn("revenue_trend", F.avg(F.col("revenue_sek").cast("double")).over(w))
            .orderBy("week_start"))


def revenue_monthly_frame(t: Tables, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    monthly = _period_revenue(t, filters, calendar.month_start_date(F.col("order_date")), "month_start")
    w = Window.orderBy("month_start")
    return (monthly
            .withColumn("revenue_change", (F.col("revenue_sek") - F.lag("revenue_sek").over(w)).cast(MONEY))
            .withColumn("revenue_trend", F.avg(F.col("revenue_sek").cast("double")).over(w.rowsBetween(-2, 0)))
            .orderBy("month_start"))


def revenue_monthly(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Monthly revenue, change from the previous sales month, three-month moving mean."""
    return revenue_monthly_frame(as_tables(spark, source), filters)


def revenue_yearly(spark: SparkSession, source, filters: SalesFilters = DEFAULT_FILTERS) -> DataFrame:
    """Yearly revenue with change from the previous sales year."""
    yearly = _period_revenue(as_tables(spark, source), filters, calendar.year_start_date(F.col("order_date")), "year_start")
    w = Window.orderBy("year_start")
    return (yearly.withColumn("revenue_change",
                              (F.col("revenue_sek") - F.lag("revenue_sek").over(w)).cast(MONEY))
            .orderBy("year_start"))


def _revenue_by_product(t: Tables, period: F.Column, name: str, filters: SalesFilters | None = None) -> DataFrame:
    """Units and revenue per (period, category_name, product_name), with the change
    from the same product name's previous row ordered by (period, category).
    Without filters, lines whose product lacks a dimension count too."""
    sums = sales_sums(t, period, dimensions="left") if filters is None else filtered_sums(t, period, filters)
    grouped = (sums.groupBy(F.col("period").alias(name), "category_name", "product_name")
               .agg(F.sum("quantity").cast("bigint").alias("units"),
                    F.sum("revenue").cast(MONEY).alias("revenue")))
    # One row per period and category for a name: the partition is bounded by the calendar.
    w = Window.partitionBy("product_name").orderBy(name, F.col("category_name").asc_nulls_last())
    return grouped.withColumn("revenue_change", (F.col("revenue") - F.lag("revenue").over(w)).cast(MONEY))


def revenue_daily_by_product(spark: SparkSession, source, rows: int = 100,
                             filters: SalesFilters | None = None) -> DataFrame:
    """The first rows, newest day and highest revenue first, of daily revenue per name."""
    t = as_tables(spark, source)
    df = _revenue_by_product(t, calendar.day(F.col("order_date")), "day", filters)
    return (df.orderBy(F.desc("day"), F.desc("revenue"), F.col("category_name").asc_nulls_last(),
                       "product_name")
            .limit(rows))


def revenue_weekly_by_product_frame(t: Tables, filters: SalesFilters | None = None) -> DataFrame:
    return _revenue_by_product(t, calendar.week_start_date(F.col("order_date")), "week_start", filters)


def revenue_weekly_by_product(spark: SparkSession, source, filters: SalesFilters | None = None) -> DataFrame:
    """Weekly units and revenue per category and product name, with change."""
    return revenue_weekly_by_product_frame(as_tables(spark, source), filters).orderBy(
        F.desc("week_start"), F.desc("revenue"), "category_name", "product_name")


def revenue_yearly_by_product(spark: SparkSession, source, filters: SalesFilters | None = None) -> DataFrame:
    """Yearly units and revenue per category and product name, with change."""
    t = as_tables(spark, source)
    return _revenue_by_product(t, calendar.year_start_date(F.col("order_date")), "year_start", filters).orderBy(
        F.desc("year_start"), F.desc("revenue"), "category_name", "product_name")


def revenue_subtotals(spark: SparkSession, source) -> DataFrame:
    """Category subtotals and a grand total of weekly units and revenue per product name."""
    weekly = revenue_weekly_by_product_frame(as_tables(spark, source))
    return (weekly.rollup("category_name")
            .agg(F.grouping("category_name").alias("_total"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(MONEY).alias("revenue"))
            .select(F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.lit("category")).alias("level"),
                    "category_name", "units", "revenue")
            .orderBy("level", "category_name"))


TREND_FILTERS = SalesFilters(gender="Female")


def filtered_product_trends(spark: SparkSession, source, filters: SalesFilters = TREND_FILTERS) -> DataFrame:
    """Daily, weekly and yearly units and revenue per category and product name under the six filters.

    One row per grain (day, week, year), period, category and product name,
    with the change from the name's previous row of the same grain.
    """
    t = as_tables(spark, source)
    at = F.col("order_date")
    grains = {"day": calendar.day(at), "week": calendar.week_start_date(at), "year": calendar.year_start_date(at)}
    trends = [_revenue_by_product(t, period, "period_start", filters).select(F.lit(grain).alias("grain"), "*")
              for grain, period in grains.items()]
    return trends[0].unionByName(trends[1]).unionByName(trends[2])
