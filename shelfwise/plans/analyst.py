"""Analyst reports over stock, catalogue and order history.

Where a report sums facts per product or store and then adds names, the
facts are aggregated first (map-side partial aggregation absorbs hot keys
such as a best-selling product) and only the small aggregate is joined to
the product or store rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import calendar, stock_status
from shelfwise.functions.patterns import ilike
from shelfwise.operators.lineage import materialize
from shelfwise.plans.refined import (REFINED_INVENTORIES_SQL, REFINED_ITEMS_SQL, REFINED_PRODUCTS_SQL,
                                     inventory_enriched_frame, line_revenue, refined_inventories_frame,
                                     refined_items_frame)
from shelfwise.tables import Tables, as_tables

MONEY = "decimal(38,2)"
ORDER_MONEY = "decimal(20,2)"

# Size and gender names as stored in the size and gender dimensions, with the
# column suffix each gets in the size reports.
SIZES = (("XS", "xs"), ("S", "s"), ("M", "m"), ("L", "l"), ("XL", "xl"))
GENDERS = (("Male", "male"), ("Female", "female"), ("Unisex", "unisex"))

DEFAULT_CATEGORY_PATTERN = "%jacket%"


def _category_stock(t: Tables, category: str) -> DataFrame:
    """Stock rows of products whose category matches, with size, gender and colour names."""
    return (inventory_enriched_frame(t).where(ilike("category", category))
            .withColumnsRenamed({"size": "size_name", "gender": "gender_name", "colour": "colour_name"}))


def _split_sums(prefix: str, zero_fill: bool, genders: bool = True) -> list[Column]:
    cols = []
    pairs = [("size_name", n, s) for n, s in SIZES]
    if genders:
        pairs += [("gender_name", n, s) for n, s in GENDERS]
    for col, value, suffix in pairs:
        total = F.sum(F.when(F.col(col) == value, F.col("amount")))
        if zero_fill:
            total = F.coalesce(total, F.lit(0))
        cols.append(total.cast("bigint").alias(prefix + suffix))
    return cols


def size_coverage(spark: SparkSession, source, category: str = DEFAULT_CATEGORY_PATTERN) -> DataFrame:
    """Stock of one category per store and product name, by size and gender, with status."""
    df = _category_stock(as_tables(spark, source), category)
    return (df.groupBy("store_name", "product_name")
            .agg(F.sum("amount").cast("bigint").alias("total_stock"), *_split_sums("", True))
            .withColumn("stock_status", stock_status.analyst_status(F.col("total_stock")))
            .orderBy(F.desc("total_stock"), "store_name", "product_name"))


def size_distribution(spark: SparkSession, source, category: str = DEFAULT_CATEGORY_PATTERN) -> DataFrame:
    """Company-wide stock of one category per product name, by size and gender, zero-filled."""
    df = _category_stock(as_tables(spark, source), category)
    return (df.groupBy("product_name")
            .agg(F.sum("amount").cast("bigint").alias("total_stock"), *_split_sums("stock_", True))
            .orderBy(F.desc("total_stock"), "product_name"))


def size_distribution_store(spark: SparkSession, source, category: str = DEFAULT_CATEGORY_PATTERN,
                            store_name: str | None = None) -> DataFrame:
    """Stock of one category in one store (default: store 1), empty cells left null."""
    t = as_tables(spark, source)
    if store_name is None:
        store = t["stores"].where(F.col("store_id") == 1).select(F.max("store_name")).scalar()
    else:
        store = F.lit(store_name)
    df = _category_stock(t, category).where(F.col("store_name") == store)
    return (df.groupBy("store_name", "product_name")
            .agg(F.sum("amount").cast("bigint").alias("total_stock"), *_split_sums("stock_", False))
            .orderBy(F.desc("total_stock"), "product_name"))


def size_distribution_colour(spark: SparkSession, source, category: str = DEFAULT_CATEGORY_PATTERN) -> DataFrame:
    """Stock of one category per store, product name and colour, empty cells null."""
    df = _category_stock(as_tables(spark, source), category)
    return (df.groupBy("store_name", "product_name", "colour_name")
            .agg(F.sum("amount").cast("bigint").alias("total_stock"), *_split_sums("", False))
            .orderBy("store_name", F.desc("total_stock"), "product_name", "colour_name"))


def variant_health(spark: SparkSession, source, category: str = DEFAULT_CATEGORY_PATTERN) -> DataFrame:
    """Per store and product name: size split, colour and gender variant counts, health label."""
    df = _category_stock(as_tables(spark, source), category)
    return (df.groupBy("store_name", "product_name")
            .agg(F.sum("amount").cast("bigint").alias("total_stock"),
                 *_split_sums("", False, genders=False),
                 F.count_distinct("colour_name").cast("bigint").alias("color_variants"),
                 F.count_distinct("gender_name").cast("bigint").alias("gender_variants"))
            .withColumn("stock_health", stock_status.analyst_status(F.col("total_stock")))
            .orderBy(F.desc("total_stock"), "store_name", "product_name"))


def current_stock(spark: SparkSession, source) -> DataFrame:
    """Every stock row with store, city, product and last update."""
    inv = refined_inventories_frame(as_tables(spark, source))
    return (inv.select("inventory_id", "store_name", "city", "product_id", "product_name",
                       F.col("amount").alias("current_stock"), "update_date")
            .orderBy("store_name", "product_name", "inventory_id"))


def _stock_per_product(t: Tables) -> DataFrame:
    return refined_inventories_frame(t).groupBy("product_id", "product_name")


def low_stock_products(spark: SparkSession, source, threshold: int = stock_status.LOW_STOCK_THRESHOLD) -> DataFrame:
    """Products whose stock summed over all stores is below the threshold, zero included."""
    return (_stock_per_product(as_tables(spark, source))
            .agg(F.sum("amount").cast("bigint").alias("current_total_stock"))
            .where(F.col("current_total_stock") < threshold)
            .orderBy("current_total_stock", "product_name", "product_id"))


def out_of_stock_products(spark: SparkSession, source) -> DataFrame:
    """Products whose stock summed over all stores is exactly zero."""
    return (_stock_per_product(as_tables(spark, source))
            .agg(F.sum("amount").cast("bigint").alias("total_stock"))
            .where(F.col("total_stock") == 0)
            .orderBy("product_name", "product_id"))


def stock_by_store(spark: SparkSession, source) -> DataFrame:
    """Total units in stock per store."""
    inv = refined_inventories_frame(as_tables(spark, source))
    return (inv.groupBy("store_name", "city")
            .agg(F.sum("amount").cast("bigint").alias("total_items_in_stock"))
            .orderBy(F.desc("total_items_in_stock"), "store_name"))


def active_products_by_category(spark: SparkSession, source) -> DataFrame:
    """Number of active products per category name (shared names counted together)."""
    t = as_tables(spark, source)
    per_id = (t["products"].where(F.col("active")).groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (per_id.join(t.dim("categories"), "category_id")
            .groupBy("category_name").agg(F.sum("n").cast("bigint").alias("active_product_count"))
            .orderBy(F.desc("active_product_count"), "category_name"))


def stock_value_by_product(spark: SparkSession, source) -> DataFrame:
    """Units in stock and their value at catalogue price per product."""
    t = as_tables(spark, source)
    # A product's price is one value, so its stock is summed before the join.
    stock = t["stock_levels"].groupBy("product_id").agg(F.sum("amount").alias("total_stock"))
    return (t["products"].select("product_id", "product_name", "price").join(stock, "product_id")
            .select("product_id", "product_name", "price", F.col("total_stock").cast("bigint"),
                    (F.col("total_stock").cast("decimal(20,0)") * F.col("price")).cast(MONEY)
                    .alias("inventory_value_remaining"))
            .orderBy(F.desc("inventory_value_remaining"), "product_name", "product_id"))


def _stock_values(t: Tables) -> DataFrame:
    return (t["stock_levels"].select("product_id", "store_id", "amount")
            .join(t["products"].select("product_id", "price"), "product_id")
            .withColumn("value", line_revenue("amount", "price")))


def stock_value_by_store(spark: SparkSession, source) -> DataFrame:
    """Value of stock at catalogue price per store."""
    t = as_tables(spark, source)
    per_store = _stock_values(t).groupBy("store_id").agg(F.sum("value").cast(MONEY).alias("v"))
    return (per_store.join(t.dim("stores"), "store_id")
            .select("store_id", "store_name", "city", F.col("v").alias("store_inventory_value_remaining"))
            .orderBy(F.desc("store_inventory_value_remaining"), "store_name"))


def stock_value_total(spark: SparkSession, source) -> DataFrame:
    """Value of all stock at catalogue price; null when there is none."""
    t = as_tables(spark, source)
    return _stock_values(t).agg(F.sum("value").cast(MONEY).alias("total_company_inventory_value_remaining"))


def _lines_per_product(t: Tables) -> DataFrame:
    return (t["order_lines"].groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")))


def revenue_by_product(spark: SparkSession, source) -> DataFrame:
    """Line revenue per product over the whole history (orphan lines dropped)."""
    t = as_tables(spark, source)
    return (_lines_per_product(t).join(t["products"].select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", F.col("revenue").cast(MONEY).alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "product_name", "product_id"))


def top_products_by_units(spark: SparkSession, source) -> DataFrame:
    """Products ranked by units sold, best first; unsold products absent."""
    t = as_tables(spark, source)
    return (_lines_per_product(t).join(t["products"].select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", F.col("units").cast("bigint").alias("total_units_sold"))
            .orderBy(F.desc("total_units_sold"), "product_name", "product_id"))


def bottom_products_by_units(spark: SparkSession, source) -> DataFrame:
    """Every product ranked by units sold, slowest first, unsold with zero."""
    t = as_tables(spark, source)
    return (t["products"].select("product_id", "product_name").join(_lines_per_product(t), "product_id", "left")
            .select("product_id", "product_name",
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_units_sold"))
            .orderBy("total_units_sold", "product_name", "product_id"))


def bottom_products_by_revenue(spark: SparkSession, source) -> DataFrame:
    """Every product ranked by line revenue, lowest first, unsold with zero."""
    t = as_tables(spark, source)
    return (t["products"].select("product_id", "product_name").join(_lines_per_product(t), "product_id", "left")
            .select("product_id", "product_name",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"))
            .orderBy("total_revenue", "product_name", "product_id"))


def revenue_by_store(spark: SparkSession, source) -> DataFrame:
    """Revenue per store from stored order totals."""
    t = as_tables(spark, source)
    per_store = t["store_orders"].groupBy("store_id").agg(F.sum("order_price").alias("r"))
    return (per_store.join(t.dim("stores"), "store_id")
            .select("store_id", "store_name", "city", F.col("r").cast(ORDER_MONEY).alias("total_store_revenue"))
            .orderBy(F.desc("total_store_revenue"), "store_name"))


def revenue_total(spark: SparkSession, source) -> DataFrame:
    """Company revenue from order totals; null when there are no orders."""
    t = as_tables(spark, source)
    return t["store_orders"].agg(F.sum("order_price").cast(ORDER_MONEY).alias("total_company_revenue"))


def orders_by_period(orders: DataFrame, period: Column, name: str, by_store: DataFrame | None = None) -> DataFrame:
    keys = [period.alias(name)]
    if by_store is not None:
        orders = orders.join(by_store.select("store_id", "store_name"), "store_id")
        keys += [F.col("store_id"), F.col("store_name")]
    out = (orders.groupBy(*keys)
           .agg(F.count("order_id").cast("bigint").alias("total_orders"),
                F.sum("order_price").cast(ORDER_MONEY).alias("total_revenue")))
    return out.orderBy(name, "store_name", "store_id") if by_store is not None else out.orderBy(name)


def sales_by_day(spark: SparkSession, source) -> DataFrame:
    """Orders and order revenue per UTC calendar day."""
    t = as_tables(spark, source)
    return orders_by_period(t["store_orders"], calendar.day(F.col("order_date")), "sales_day")


def sales_by_week(spark: SparkSession, source) -> DataFrame:
    """Orders and order revenue per week starting Monday 00:00 UTC."""
    t = as_tables(spark, source)
    return orders_by_period(t["store_orders"], calendar.week_start_ts(F.col("order_date")), "sales_week")


def sales_by_month(spark: SparkSession, source) -> DataFrame:
    """Orders and order revenue per calendar month."""
    t = as_tables(spark, source)
    return orders_by_period(t["store_orders"], calendar.month_start_ts(F.col("order_date")), "sales_month")


def sales_by_day_store(spark: SparkSession, source) -> DataFrame:
    """Orders and order revenue per day and store."""
    t = as_tables(spark, source)
    return orders_by_period(t["store_orders"], calendar.day(F.col("order_date")), "sales_day", t.dim("stores"))


def sales_by_week_store(spark: SparkSession, source) -> DataFrame:
    """Orders and order revenue per week and store."""
    t = as_tables(spark, source)
    return orders_by_period(t["store_orders"], calendar.week_start_ts(F.col("order_date")), "sales_week",
                            t.dim("stores"))


def sales_by_month_store(spark: SparkSession, source) -> DataFrame:
    """Orders and order revenue per month and store."""
    t = as_tables(spark, source)
    return orders_by_period(t["store_orders"], calendar.month_start_ts(F.col("order_date")), "sales_month",
                            t.dim("stores"))


def _inventory_view(spark, source, columns=("inventory_id", "store_name", "city", "product_id",
                                            "product_name", "amount", "update_date")) -> DataFrame:
    return refined_inventories_frame(as_tables(spark, source)).select(*columns)


def recent_stock_updates(spark: SparkSession, source) -> DataFrame:
    """Stock rows from the most recently updated, with store, city and product."""
    return _inventory_view(spark, source).orderBy(F.desc("update_date"), "inventory_id")


def recent_low_stock(spark: SparkSession, source, threshold: int = stock_status.LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock rows below the threshold, most recently updated first."""
    return (_inventory_view(spark, source).where(F.col("amount") < threshold)
            .orderBy(F.desc("update_date"), "amount", "inventory_id"))


def latest_update_by_product(spark: SparkSession, source) -> DataFrame:
    """When each product's stock was last updated in any store."""
    return (refined_inventories_frame(as_tables(spark, source))
            .groupBy("product_id", "product_name")
            .agg(F.max("update_date").alias("latest_inventory_update"))
            .orderBy(F.desc("latest_inventory_update"), "product_name", "product_id"))


def latest_update_by_store_product(spark: SparkSession, source) -> DataFrame:
    """When each product's stock was last updated in each store."""
    return (refined_inventories_frame(as_tables(spark, source))
            .groupBy("store_name", "city", "product_id", "product_name")
            .agg(F.max("update_date").alias("latest_inventory_update"))
            .orderBy(F.desc("latest_inventory_update"), "store_name", "product_name", "product_id"))


def _updates_by(spark, source, period: Column, name: str, by_store: bool) -> DataFrame:
    inv = refined_inventories_frame(as_tables(spark, source))
    keys = [period.alias(name)] + ([F.col("store_name"), F.col("city")] if by_store else [])
    out = inv.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("inventory_updates"))
    return out.orderBy(name, "store_name", "city") if by_store else out.orderBy(name)


def stock_updates_by_week(spark: SparkSession, source) -> DataFrame:
    """Number of stock rows last updated in each week."""
    return _updates_by(spark, source, calendar.week_start_ts(F.col("update_date")), "update_week", False)


def stock_updates_by_month(spark: SparkSession, source) -> DataFrame:
    """Number of stock rows last updated in each month."""
    return _updates_by(spark, source, calendar.month_start_ts(F.col("update_date")), "update_month", False)


def stock_updates_by_store_week(spark: SparkSession, source) -> DataFrame:
    """Number of stock rows last updated per store and week."""
    return _updates_by(spark, source, calendar.week_start_ts(F.col("update_date")), "update_week", True)


def stock_updates_by_store_month(spark: SparkSession, source) -> DataFrame:
    """Number of stock rows last updated per store and month."""
    return _updates_by(spark, source, calendar.month_start_ts(F.col("update_date")), "update_month", True)


def update_frequency_by_product(spark: SparkSession, source) -> DataFrame:
    """Stock rows and latest update per product, a proxy for how often its stock changes."""
    return (refined_inventories_frame(as_tables(spark, source))
            .groupBy("product_id", "product_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("inventory_record_count"),
                 F.max("update_date").alias("latest_update"))
            .orderBy(F.desc("inventory_record_count"), F.desc("latest_update"), "product_id"))


def update_frequency_by_store_product(spark: SparkSession, source) -> DataFrame:
    """Stock rows and latest update per store and product."""
    return (refined_inventories_frame(as_tables(spark, source))
            .groupBy("store_name", "city", "product_id", "product_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("inventory_record_count"),
                 F.max("update_date").alias("latest_update"))
            .orderBy(F.desc("inventory_record_count"), F.desc("latest_update"), "store_name", "product_id"))


def stock_by_product_name(spark: SparkSession, source) -> DataFrame:
    """Total stock per product name across all variants and stores."""
    return (refined_inventories_frame(as_tables(spark, source))
            .groupBy("product_name").agg(F.sum("amount").cast("bigint").alias("total_stock"))
            .orderBy(F.desc("total_stock"), "product_name"))


def product_availability(spark: SparkSession, source, out_of_stock_only: bool = False) -> DataFrame:
    """Where each product can be bought: stock per store with the product's price."""
    t = as_tables(spark, source)
    stock = t["stock_levels"].select("inventory_id", "product_id", "store_id", "amount")
    if out_of_stock_only:
        stock = stock.where(F.col("amount") == 0)
    return (stock.join(t["products"].select("product_id", "product_name", "price"), "product_id")
            .join(t.dim("stores").select("store_id", "store_name"), "store_id")
            .select("inventory_id", "product_name", "store_name", F.col("amount").alias("stock_quantity"), "price")
            .orderBy("price", "product_name", "store_name", "inventory_id"))


# Reference SQL (DuckDB), over tables registered under their names.


_CATEGORY_STOCK = f"""
WITH rp AS ({REFINED_PRODUCTS_SQL}), ri AS ({REFINED_INVENTORIES_SQL}),
cs AS (SELECT ri.*, rp.size_name, rp.gender_name, rp.colour_name FROM rp JOIN ri ON ri.product_id = rp.product_id
       WHERE rp.category_name ILIKE '%jacket%')
"""


def _sums_sql(prefix: str, zero: bool, genders: bool = True) -> str:
    pairs = [("size_name", n, s) for n, s in SIZES] + ([("gender_name", n, s) for n, s in GENDERS] if genders else [])
    parts = []
    for col, value, suffix in pairs:
        expr = f"SUM(CASE WHEN {col} = '{value}' THEN amount END)"
        if zero:
            expr = f"COALESCE({expr}, 0)"
        parts.append(f"CAST({expr} AS BIGINT) AS {prefix}{suffix}")
    return ", ".join(parts)


_STATUS = ("CASE WHEN SUM(amount) = 0 THEN 'OUT OF STOCK' WHEN SUM(amount) < 10 THEN 'LOW STOCK' "
           "ELSE 'OK' END")

SIZE_COVERAGE_SQL = f"""{_CATEGORY_STOCK}
SELECT store_name, product_name, CAST(SUM(amount) AS BIGINT) AS total_stock, {_sums_sql('', True)},
       {_STATUS} AS stock_status
FROM cs GROUP BY store_name, product_name ORDER BY total_stock DESC, store_name, product_name
"""

SIZE_DISTRIBUTION_SQL = f"""{_CATEGORY_STOCK}
SELECT product_name, CAST(SUM(amount) AS BIGINT) AS total_stock, {_sums_sql('stock_', True)}
FROM cs GROUP BY product_name ORDER BY total_stock DESC, product_name
"""

SIZE_DISTRIBUTION_STORE_SQL = f"""{_CATEGORY_STOCK}
SELECT store_name, product_name, CAST(SUM(amount) AS BIGINT) AS total_stock, {_sums_sql('stock_', False)}
FROM cs WHERE store_name = (SELECT store_name FROM stores WHERE store_id = 1)
GROUP BY store_name, product_name ORDER BY total_stock DESC, product_name
"""

SIZE_DISTRIBUTION_COLOUR_SQL = f"""{_CATEGORY_STOCK}
SELECT store_name, product_name, colour_name, CAST(SUM(amount) AS BIGINT) AS total_stock, {_sums_sql('', False)}
FROM cs GROUP BY store_name, product_name, colour_name ORDER BY store_name, total_stock DESC, product_name, colour_name
"""

VARIANT_HEALTH_SQL = f"""{_CATEGORY_STOCK}
SELECT store_name, product_name, CAST(SUM(amount) AS BIGINT) AS total_stock, {_sums_sql('', False, genders=False)},
       COUNT(DISTINCT colour_name) AS color_variants, COUNT(DISTINCT gender_name) AS gender_variants,
       {_STATUS} AS stock_health
FROM cs GROUP BY store_name, product_name ORDER BY total_stock DESC, store_name, product_name
"""

_RI = f"WITH ri AS ({REFINED_INVENTORIES_SQL})"

CURRENT_STOCK_SQL = f"""{_RI}
SELECT inventory_id, store_name, city, product_id, product_name, amount AS current_stock, update_date
FROM ri ORDER BY store_name, product_name, inventory_id
"""

LOW_STOCK_PRODUCTS_SQL = f"""{_RI}
SELECT product_id, product_name, CAST(SUM(amount) AS BIGINT) AS current_total_stock
FROM ri GROUP BY product_id, product_name HAVING SUM(amount) < 10 ORDER BY current_total_stock, product_name, product_id
"""

OUT_OF_STOCK_PRODUCTS_SQL = f"""{_RI}
SELECT product_id, product_name, CAST(SUM(amount) AS BIGINT) AS total_stock
FROM ri GROUP BY product_id, product_name HAVING SUM(amount) = 0 ORDER BY product_name, product_id
"""

STOCK_BY_STORE_SQL = f"""{_RI}
SELECT store_name, city, CAST(SUM(amount) AS BIGINT) AS total_items_in_stock
FROM ri GROUP BY store_name, city ORDER BY total_items_in_stock DESC, store_name
"""

ACTIVE_PRODUCTS_BY_CATEGORY_SQL = """
SELECT c.category_name, COUNT(*) AS active_product_count
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.active GROUP BY c.category_name ORDER BY active_product_count DESC, c.category_name
"""

STOCK_VALUE_BY_PRODUCT_SQL = """
SELECT p.product_id, p.product_name, p.price, CAST(SUM(i.amount) AS BIGINT) AS total_stock,
       CAST(SUM(i.amount * p.price) AS DECIMAL(38,2)) AS inventory_value_remaining
FROM products p JOIN stock_levels i ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.price ORDER BY inventory_value_remaining DESC, p.product_name, p.product_id
"""

STOCK_VALUE_BY_STORE_SQL = """
SELECT st.store_id, st.store_name, st.city,
       CAST(SUM(i.amount * p.price) AS DECIMAL(38,2)) AS store_inventory_value_remaining
FROM stock_levels i JOIN products p ON p.product_id = i.product_id JOIN stores st ON st.store_id = i.store_id
GROUP BY st.store_id, st.store_name, st.city ORDER BY store_inventory_value_remaining DESC, st.store_name
"""

STOCK_VALUE_TOTAL_SQL = """
SELECT CAST(SUM(i.amount * p.price) AS DECIMAL(38,2)) AS total_company_inventory_value_remaining
FROM stock_levels i JOIN products p ON p.product_id = i.product_id
"""

REVENUE_BY_PRODUCT_SQL = """
SELECT p.product_id, p.product_name, CAST(SUM(l.quantity * l.item_price) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name ORDER BY total_revenue DESC, p.product_name, p.product_id
"""

REVENUE_BY_STORE_SQL = """
SELECT st.store_id, st.store_name, st.city, CAST(SUM(o.order_price) AS DECIMAL(20,2)) AS total_store_revenue
FROM store_orders o JOIN stores st ON st.store_id = o.store_id
GROUP BY st.store_id, st.store_name, st.city ORDER BY total_store_revenue DESC, st.store_name
"""

REVENUE_TOTAL_SQL = "SELECT CAST(SUM(order_price) AS DECIMAL(20,2)) AS total_company_revenue FROM store_orders"


def _orders_by_sql(period: str, name: str, by_store: bool) -> str:
    if by_store:
        return f"""
SELECT {period} AS {name}, st.store_id, st.store_name, COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(o.order_price) AS DECIMAL(20,2)) AS total_revenue
FROM store_orders o JOIN stores st ON st.store_id = o.store_id
GROUP BY 1, 2, 3 ORDER BY 1, 3, 2
"""
    return f"""
SELECT {period} AS {name}, COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(o.order_price) AS DECIMAL(20,2)) AS total_revenue
FROM store_orders o GROUP BY 1 ORDER BY 1
"""


SALES_BY_DAY_SQL = _orders_by_sql("CAST(o.order_date AS DATE)", "sales_day", False)
SALES_BY_WEEK_SQL = _orders_by_sql("date_trunc('week', o.order_date)", "sales_week", False)
SALES_BY_MONTH_SQL = _orders_by_sql("date_trunc('month', o.order_date)", "sales_month", False)
SALES_BY_DAY_STORE_SQL = _orders_by_sql("CAST(o.order_date AS DATE)", "sales_day", True)
SALES_BY_WEEK_STORE_SQL = _orders_by_sql("date_trunc('week', o.order_date)", "sales_week", True)
SALES_BY_MONTH_STORE_SQL = _orders_by_sql("date_trunc('month', o.order_date)", "sales_month", True)

TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT p.product_id, p.product_name, CAST(SUM(l.quantity) AS BIGINT) AS total_units_sold
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name ORDER BY total_units_sold DESC, p.product_name, p.product_id
"""

BOTTOM_PRODUCTS_BY_UNITS_SQL = """
SELECT p.product_id, p.product_name, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS total_units_sold
FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
GROUP BY p.product_id, p.product_name ORDER BY total_units_sold, p.product_name, p.product_id
"""

BOTTOM_PRODUCTS_BY_REVENUE_SQL = """
SELECT p.product_id, p.product_name,
       CAST(COALESCE(SUM(l.quantity * l.item_price), 0) AS DECIMAL(38,2)) AS total_revenue
FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
GROUP BY p.product_id, p.product_name ORDER BY total_revenue, p.product_name, p.product_id
"""

RECENT_STOCK_UPDATES_SQL = f"""{_RI}
SELECT inventory_id, store_name, city, product_id, product_name, amount, update_date FROM ri
ORDER BY update_date DESC, inventory_id
"""

RECENT_LOW_STOCK_SQL = f"""{_RI}
SELECT inventory_id, store_name, city, product_id, product_name, amount, update_date FROM ri
WHERE amount < 10 ORDER BY update_date DESC, amount, inventory_id
"""

LATEST_UPDATE_BY_PRODUCT_SQL = f"""{_RI}
SELECT product_id, product_name, MAX(update_date) AS latest_inventory_update FROM ri
GROUP BY product_id, product_name ORDER BY latest_inventory_update DESC, product_name, product_id
"""

LATEST_UPDATE_BY_STORE_PRODUCT_SQL = f"""{_RI}
SELECT store_name, city, product_id, product_name, MAX(update_date) AS latest_inventory_update FROM ri
GROUP BY store_name, city, product_id, product_name ORDER BY latest_inventory_update DESC, store_name, product_name, product_id
"""


def _updates_by_sql(period: str, name: str, by_store: bool) -> str:
    keys = f"{period} AS {name}" + (", store_name, city" if by_store else "")
    group = "1, 2, 3" if by_store else "1"
    order = "1, 2, 3" if by_store else "1"
    return f"""{_RI}
SELECT {keys}, COUNT(*) AS inventory_updates FROM ri GROUP BY {group} ORDER BY {order}
"""


STOCK_UPDATES_BY_WEEK_SQL = _updates_by_sql("date_trunc('week', update_date)", "update_week", False)
STOCK_UPDATES_BY_MONTH_SQL = _updates_by_sql("date_trunc('month', update_date)", "update_month", False)
STOCK_UPDATES_BY_STORE_WEEK_SQL = _updates_by_sql("date_trunc('week', update_date)", "update_week", True)
STOCK_UPDATES_BY_STORE_MONTH_SQL = _updates_by_sql("date_trunc('month', update_date)", "update_month", True)

UPDATE_FREQUENCY_BY_PRODUCT_SQL = f"""{_RI}
SELECT product_id, product_name, COUNT(*) AS inventory_record_count, MAX(update_date) AS latest_update
FROM ri GROUP BY product_id, product_name ORDER BY inventory_record_count DESC, latest_update DESC, product_id
"""

UPDATE_FREQUENCY_BY_STORE_PRODUCT_SQL = f"""{_RI}
SELECT store_name, city, product_id, product_name, COUNT(*) AS inventory_record_count,
       MAX(update_date) AS latest_update
FROM ri GROUP BY store_name, city, product_id, product_name
ORDER BY inventory_record_count DESC, latest_update DESC, store_name, product_id
"""

STOCK_BY_PRODUCT_NAME_SQL = f"""{_RI}
SELECT product_name, CAST(SUM(amount) AS BIGINT) AS total_stock FROM ri GROUP BY product_name
ORDER BY total_stock DESC, product_name
"""

PRODUCT_AVAILABILITY_SQL = """
SELECT i.inventory_id, p.product_name, st.store_name, i.amount AS stock_quantity, p.price
FROM stock_levels i JOIN products p ON p.product_id = i.product_id JOIN stores st ON st.store_id = i.store_id
ORDER BY p.price, p.product_name, st.store_name, i.inventory_id
"""


def revenue_by_brand(spark: SparkSession, source) -> DataFrame:
    """Line revenue and units per brand and calendar month (orphan lines dropped)."""
    t = as_tables(spark, source)
    lines = (t["order_lines"].select("order_id", "product_id", "quantity", "item_price")
             .join(t["store_orders"].select("order_id", "order_date"), "order_id"))
    # Lines are summed per product and month first; only that aggregate meets the products.
    per_product = (lines.groupBy("product_id", calendar.month_start_date(F.col("order_date")).alias("month_start"))
                   .agg(F.sum("quantity").alias("u"), F.sum(line_revenue()).alias("r")))
    return (per_product.join(t["products"].select("product_id", "brand_id"), "product_id")
            .join(t.dim("brands"), "brand_id")
            .groupBy("month_start", "brand_id", "brand_name")
            .agg(F.sum("u").cast("bigint").alias("units"), F.sum("r").cast(MONEY).alias("revenue"))
            .orderBy("month_start", F.desc("revenue"), "brand_name"))


def basket_size_by_store(spark: SparkSession, source) -> DataFrame:
    """Orders, and mean lines and units per order, per store and week (orders without lines count as 0)."""
    t = as_tables(spark, source)
    per_order = t["order_lines"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    orders = (t["store_orders"].select("order_id", "store_id", "order_date").join(per_order, "order_id", "left")
              .withColumn("week_start", calendar.week_start_date(F.col("order_date"))))
    return (orders.groupBy("week_start", "store_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.avg(F.coalesce(F.col("n"), F.lit(0))).alias("lines_per_order"),
                 F.avg(F.coalesce(F.col("q"), F.lit(0))).alias("units_per_order"))
            .join(t.dim("stores").select("store_id", "store_name"), "store_id")
            .select("week_start", "store_id", "store_name", "orders", "lines_per_order", "units_per_order")
            .orderBy("week_start", "store_id"))


def reorder_suggestions(spark: SparkSession, source, target_days: int = 30, window_days: int = 28) -> DataFrame:
    """Units to reorder per store and product so that stock and open restocks last ``target_days``.

    The sales rate is that of the ``window_days`` days up to the last order
    day.  Only pairs that need units have a row.  Lines without an order or
    product are ignored; negative stock counts as 0.
    """
    t = as_tables(spark, source)
    orders = t["store_orders"].select("order_id", "store_id", calendar.day(F.col("order_date")).alias("day"))
    recent = orders.where(F.col("day") > F.date_sub(orders.agg(F.max("day")).scalar(), window_days))
    pair = ["store_id", "product_id"]
    sold = (t["order_lines"].select("order_id", "product_id", "quantity").join(recent, "order_id")
            .groupBy(*pair).agg(F.sum("quantity").alias("units_sold")).where("units_sold > 0")
            .join(t["products"].select("product_id"), "product_id", "left_semi"))
    stock = t["stock_levels"].groupBy(*pair).agg(F.greatest(F.sum("amount"), F.lit(0)).alias("stock"))
    coming = t["restock_orders"].where("received_at is null").groupBy(*pair).agg(F.sum("quantity").alias("on_order"))
    wanted = F.expr(f"(units_sold * {int(target_days)} + {int(window_days) - 1}) div {int(window_days)}")
    return (sold.join(stock, pair, "left").join(coming, pair, "left").fillna(0, ["stock", "on_order"])
            .withColumn("suggested_units", wanted - F.col("stock") - F.col("on_order"))
            .where("suggested_units > 0").select(*pair, "units_sold", "stock", "on_order", "suggested_units"))


REVENUE_BY_BRAND_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, b.brand_id, b.brand_name,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.quantity * l.item_price) AS DECIMAL(38,2)) AS revenue
FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id JOIN brands b ON b.brand_id = p.brand_id
GROUP BY 1, 2, 3 ORDER BY 1, revenue DESC, b.brand_name
"""

BASKET_SIZE_BY_STORE_SQL = """
WITH per_order AS (SELECT order_id, COUNT(*) AS n, SUM(quantity) AS q FROM order_lines GROUP BY order_id)
SELECT CAST(date_trunc('week', o.order_date) AS DATE) AS week_start, o.store_id, st.store_name,
       COUNT(*) AS orders, AVG(COALESCE(n, 0)) AS lines_per_order, AVG(COALESCE(q, 0)) AS units_per_order
FROM store_orders o LEFT JOIN per_order USING (order_id) JOIN stores st ON st.store_id = o.store_id
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def stock_cover_days(spark: SparkSession, source, window_days: int = 28) -> DataFrame:
    """Days of stock left per store and product at the recent daily sales rate.

    The rate is the units sold in the ``window_days`` days up to and including
    the last order day of the history, divided by ``window_days``.  Rows with
    stock and no recent sales have a null cover (no finite estimate); negative
    stock counts as 0.
    """
    t = as_tables(spark, source)
    orders = t["store_orders"].select("order_id", "store_id", calendar.day(F.col("order_date")).alias("d"))
    last_day = orders.agg(F.max("d")).scalar()
    recent = orders.where(F.col("d") > F.date_sub(last_day, window_days))
    sold = (t["order_lines"].select("order_id", "product_id", "quantity").join(recent, "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units")))
    rate = (F.coalesce(F.col("units"), F.lit(0)) / F.lit(window_days)).cast("double")
    stock = F.greatest(F.col("amount"), F.lit(0))
    return (t["stock_levels"].select("inventory_id", "store_id", "product_id", "amount")
            .join(sold, ["store_id", "product_id"], "left")
            .select("inventory_id", "store_id", "product_id", stock.cast("bigint").alias("current_stock"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units_sold_recently"),
                    rate.alias("daily_rate"),
                    F.when(rate > 0, stock / rate).alias("cover_days"))
            .orderBy(F.asc_nulls_last("cover_days"), "store_id", "product_id"))


STOCK_COVER_DAYS_SQL = """
WITH o AS (SELECT order_id, store_id, CAST(order_date AS DATE) AS d FROM store_orders),
recent AS (SELECT * FROM o WHERE d > (SELECT MAX(d) FROM o) - INTERVAL 28 DAY),
sold AS (SELECT r.store_id, l.product_id, SUM(l.quantity) AS units
         FROM order_lines l JOIN recent r ON r.order_id = l.order_id GROUP BY 1, 2)
SELECT i.inventory_id, i.store_id, i.product_id, CAST(GREATEST(i.amount, 0) AS BIGINT) AS current_stock,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold_recently,
       COALESCE(s.units, 0) / 28.0 AS daily_rate,
       CASE WHEN COALESCE(s.units, 0) > 0 THEN GREATEST(i.amount, 0) / (COALESCE(s.units, 0) / 28.0) END AS cover_days
FROM stock_levels i LEFT JOIN sold s ON s.store_id = i.store_id AND s.product_id = i.product_id
ORDER BY cover_days NULLS LAST, i.store_id, i.product_id
"""


# Lines that one task pairs up; their memory is a few hundred MB however many lines there are in all.
LINES_PER_TASK = 1_000_000


def products_bought_together(spark: SparkSession, source) -> DataFrame:
    """Pairs of product names that share an order, and how much more often than by chance (``lift``).

    A name counts once per order, however many lines or variants it has.
    Lines without an order, product or store are ignored.
    """
    t = as_tables(spark, source)
    # Numbers in the order of the names stand for them until the pairs are counted.
    names = materialize(t["products"].select("product_name").where("product_name is not null").distinct().orderBy("product_name")
                        .withColumn("name_no", F.monotonically_increasing_id()))
    numbered = t["products"].join(names, "product_name", "left").select("product_id", F.col("name_no").alias("product_name"))
    tasks = t["order_lines"].count() // LINES_PER_TASK + spark.sparkContext.defaultParallelism
    spread = {name: t[name].repartition(tasks, "order_id") for name in ("order_lines", "store_orders")}
    held = (refined_items_frame(t.with_tables(products=numbered, **spread)).select("order_id", F.col("product_name").alias("name_no"))
            .repartition(tasks, "order_id").distinct())
    orders = (held.groupBy("name_no").agg(F.count(F.lit(1)).alias("orders")).join(names, "name_no")
              .select("name_no", "product_name", "orders"))
    all_orders = held.agg(F.count_distinct("order_id").alias("n")).scalar()
    first, second = (held.withColumnRenamed("name_no", name) for name in ("a", "b"))
    pairs = first.join(second, "order_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(orders.toDF("a", "product_a", "orders_a"), "a").join(orders.toDF("b", "product_b", "orders_b"), "b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * all_orders / expected).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH ri AS ({REFINED_ITEMS_SQL}), held AS (SELECT DISTINCT order_id, product_name FROM ri),
sold AS (SELECT product_name, COUNT(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY 1, 2)
SELECT p.*, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN sold a ON a.product_name = product_a JOIN sold b ON b.product_name = product_b
"""
