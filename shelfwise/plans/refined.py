"""The refined layer: denormalised views over the staging tables.

Small dimensions (stores, brands, categories, colours, sizes, genders) are
broadcast by Spark while they are small; the fact-to-fact join (order lines to orders)
and the join to products are left to the planner, which shuffles on the key
and, with adaptive execution, splits skewed keys such as a best-selling
product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import calendar
from shelfwise.tables import Tables, as_tables

PRODUCT_DIMENSIONS = (
    # (dimension table, id column, name column)
    ("brands", "brand_id", "brand_name"),
    ("categories", "category_id", "category_name"),
    ("colours", "colour_id", "colour_name"),
    ("sizes", "size_id", "size_name"),
    ("genders", "gender_id", "gender_name"),
)

REFINED_PRODUCTS_COLUMNS = ["product_id", "product_name", "brand_name", "category_name",
                            "colour_name", "size_name", "gender_name", "price"]


def products_with_dimensions(t: Tables, products: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Products joined to their five dimensions.

    With ``how='inner'`` only products whose five ids all exist remain.  With
    ``how='left'`` every product stays and ``has_all_dimensions`` says whether
    all five names were found.
    """
    df = t["products"] if products is None else products
    present = F.lit(True)
    for table, key, name in PRODUCT_DIMENSIONS:
        dim = t.dim(table).select(key, name)
        df = df.join(dim, key, how)
        present = present & F.col(name).isNotNull()
    if how == "left":
        df = df.withColumn("has_all_dimensions", present)
    return df


def refined_products_frame(t: Tables, products: DataFrame | None = None) -> DataFrame:
    return products_with_dimensions(t, products).select(*REFINED_PRODUCTS_COLUMNS)


def refined_stores_frame(t: Tables) -> DataFrame:
    return t["stores"].select("store_id", "store_code", "store_name", "city")


def refined_inventories_frame(t: Tables, stock: DataFrame | None = None) -> DataFrame:
    stock = t["stock_levels"] if stock is None else stock
    return (stock
            .join(t["products"].select("product_id", "product_name"), "product_id")
            .join(t.dim("stores").select("store_id", "store_name", "city"), "store_id")
            .select("inventory_id", "product_id", "product_name", "amount",
                    "store_name", "city", "update_date"))


def refined_items_frame(t: Tables) -> DataFrame:
    lines = t["order_lines"].select("item_id", "order_id", "product_id", "item_price", "quantity")
    orders = t["store_orders"].select("order_id", "order_date", "store_id")
    return (lines
            .join(orders, "order_id")
            .join(t["products"].select("product_id", "product_name"), "product_id")
            .join(t.dim("stores").select("store_id", "store_name", "city"), "store_id")
            .select("item_id", "order_id", "order_date", "product_id", "product_name",
                    "item_price", "quantity", "store_name", "city"))


def refined_orders_frame(t: Tables) -> DataFrame:
    return (t["store_orders"]
            .join(t.dim("stores").select("store_id", "store_name", "city"), "store_id")
            .select("order_id", "order_date", "store_name", "city", "order_price"))


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "item_price") -> Column:
    """quantity * price, exact: decimal(31,2) for a bigint quantity and decimal(10,2) price."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(20,0)") * p


def sales_lines(t: Tables, dimensions: str = "left") -> DataFrame:
    """Order lines with order date, store, product and dimension names.

    Products are joined once.  ``dimensions='left'`` keeps lines whose
    product misses a dimension (all its names are then null, as in a left
    join to the product view); ``'inner'`` drops them.
    """
    lines = t["order_lines"].select("item_id", "order_id", "product_id", "item_price", "quantity")
    orders = t["store_orders"].select("order_id", "order_date", "store_id")
    products = t["products"].select("product_id", "product_name", "brand_id", "category_id",
                                    "colour_id", "size_id", "gender_id")
    df = (lines.join(orders, "order_id")
          .join(products, "product_id")
          .join(t.dim("stores").select("store_id", "store_name", "city"), "store_id"))
    return _with_dimension_names(t, df, dimensions).withColumn("revenue", line_revenue())


# Sales per day, store and product, kept beside the orders by the jobs that add some.
SALES_SUMMARY = "sales_summary"
SUMMARY_KEYS = ["sales_day", "store_id", "product_id"]


def add_up(summary: DataFrame) -> DataFrame:
    """One row per day, store and product.  Every order lies in one part of a summary, so orders add up too.

    Deleted orders are parts with negative numbers; rows that they cancel out drop out.
    """
    sums = summary.groupBy(*SUMMARY_KEYS).agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                                              F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return sums.where("orders != 0 or units != 0 or revenue != 0")


def summarise_sales(orders: DataFrame, lines: DataFrame, *more: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Orders, units and revenue per day, store and product of these orders' lines, and of ``more`` (orders, lines).

    An order with several lines of one product counts once, by the first of
    them.  Lines are dealt out by order once, for this and for the join with
    their orders, and sorted once.
    """
    same_product = Window.partitionBy("order_id", "product_id").orderBy("product_id")
    parts = []
    for orders, lines in ((orders, lines), *more):
        by_order = lines.select("order_id", "product_id", "quantity", "item_price").repartition("order_id")
        counted = by_order.withColumn("orders", F.when(F.row_number().over(same_product) == 1, 1).otherwise(0).cast("bigint"))
        dated = orders.select("order_id", "store_id", calendar.day(F.col("order_date")).alias("sales_day"))
        parts.append(counted.join(dated, "order_id")
                     .select(*SUMMARY_KEYS, "orders", F.col("quantity").alias("units"), line_revenue().alias("revenue")))
    return add_up(reduce(DataFrame.unionByName, parts))


def sales_sums(t: Tables, period: Column, dimensions: str | None = "left") -> DataFrame:
    """Units (``quantity``) and ``revenue`` per product, store and ``period`` of the order date, with names.

    Lines are summed before products are joined, so a best-selling product
    is one row per store and period there, not a hot join key.  With a kept
    sales summary no lines are read.  Dimensions as in ``sales_lines``; None
    leaves their names out.
    """
    summary = t.kept_with(SALES_SUMMARY, "store_orders", "order_lines")
    if summary is None:
        lines = t["order_lines"].select("order_id", "product_id", F.col("quantity").alias("units"), line_revenue().alias("revenue"),
                                        F.lit(1).alias("orders"))
        sold = lines.join(t["store_orders"].select("order_id", "store_id", period.alias("period")), "order_id")
    else:
        sold = summary.withColumn("order_date", F.col("sales_day").cast("timestamp")).withColumn("period", period)
    sums = (sold.groupBy("product_id", "store_id", "period")
            .agg(F.sum("units").alias("quantity"), F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
            .where("orders > 0").drop("orders"))  # a summary's deleted sales add up to none
    products = t["products"].select("product_id", "product_name", "brand_id", "category_id",
                                    "colour_id", "size_id", "gender_id")
    df = sums.join(products, "product_id").join(t.dim("stores").select("store_id", "store_name", "city"), "store_id")
    return df if dimensions is None else _with_dimension_names(t, df, dimensions)


def _with_dimension_names(t: Tables, df: DataFrame, dimensions: str) -> DataFrame:
    df = products_with_dimensions(t, df, how=dimensions)
    if dimensions == "left":
        for _, _, name in PRODUCT_DIMENSIONS:
            df = df.withColumn(name, F.when(F.col("has_all_dimensions"), F.col(name)))
    return df


def sales_enriched_frame(t: Tables) -> DataFrame:
    ts = F.col("order_date")
    return (sales_lines(t, "left")
            .select("item_id", "order_id", "order_date",
                    calendar.day(ts).alias("order_day"),
                    calendar.week_start_date(ts).alias("order_week"),
                    calendar.month_start_date(ts).alias("order_month"),
                    "product_id", "product_name", "category_name", "colour_name", "size_name",
                    "gender_name", "item_price", "quantity", "revenue", "store_name", "city"))


def inventory_enriched_frame(t: Tables, stock: DataFrame | None = None) -> DataFrame:
    stock = t["stock_levels"] if stock is None else stock
    products = products_with_dimensions(
        t, t["products"].select("product_id", "product_name", "brand_id", "category_id",
                                "colour_id", "size_id", "gender_id"))
    return (stock
            .join(products, "product_id")
            .join(t.dim("stores").select("store_id", "store_name", "city"), "store_id")
            .select("inventory_id", "product_id", "product_name", "amount", "store_name", "city",
                    "update_date", F.col("brand_name").alias("brand"),
                    F.col("category_name").alias("category"), F.col("colour_name").alias("colour"),
                    F.col("size_name").alias("size"), F.col("gender_name").alias("gender")))


# Jobs of (spark, source).

def refined_products(spark: SparkSession, source) -> DataFrame:
    """Each product with its brand, category, colour, size and gender names."""
    return refined_products_frame(as_tables(spark, source))


def refined_stores(spark: SparkSession, source) -> DataFrame:
    """Stores with code, name and city."""
    return refined_stores_frame(as_tables(spark, source))


def refined_inventories(spark: SparkSession, source) -> DataFrame:
    """Each stock row with product name, store name and city."""
    return refined_inventories_frame(as_tables(spark, source))


def refined_items(spark: SparkSession, source) -> DataFrame:
    """Each order line with order date, product name, store name and city."""
    return refined_items_frame(as_tables(spark, source))


def refined_orders(spark: SparkSession, source) -> DataFrame:
    """Each order with its store name and city."""
    return refined_orders_frame(as_tables(spark, source))


def sales_enriched(spark: SparkSession, source) -> DataFrame:
    """Sales lines with calendar buckets, product attributes and line revenue."""
    return sales_enriched_frame(as_tables(spark, source))


def inventory_enriched(spark: SparkSession, source) -> DataFrame:
    """Stock rows with every product attribute, for the inventory dashboard."""
    return inventory_enriched_frame(as_tables(spark, source))


REFINED_VIEWS = {
    "refined_products": refined_products_frame,
    "refined_stores": refined_stores_frame,
    "refined_inventories": refined_inventories_frame,
    "refined_items": refined_items_frame,
    "refined_orders": refined_orders_frame,
}


# Reference SQL (DuckDB) for the views, over tables registered under their names.

REFINED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, b.brand_name, c.category_name, co.colour_name, s.size_name,
       g.gender_name, p.price
FROM products p
JOIN brands b ON b.brand_id = p.brand_id
JOIN categories c ON c.category_id = p.category_id
JOIN colours co ON co.colour_id = p.colour_id
JOIN sizes s ON s.size_id = p.size_id
JOIN genders g ON g.gender_id = p.gender_id
"""

REFINED_STORES_SQL = "SELECT store_id, store_code, store_name, city FROM stores"

REFINED_INVENTORIES_SQL = """
SELECT i.inventory_id, i.product_id, p.product_name, i.amount, st.store_name, st.city, i.update_date
FROM stock_levels i
JOIN products p ON p.product_id = i.product_id
JOIN stores st ON st.store_id = i.store_id
"""

REFINED_ITEMS_SQL = """
SELECT l.item_id, l.order_id, o.order_date, l.product_id, p.product_name, l.item_price, l.quantity,
       st.store_name, st.city
FROM order_lines l
JOIN store_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
JOIN stores st ON st.store_id = o.store_id
"""

REFINED_ORDERS_SQL = """
SELECT o.order_id, o.order_date, st.store_name, st.city, o.order_price
FROM store_orders o JOIN stores st ON st.store_id = o.store_id
"""

SALES_ENRICHED_SQL = f"""
WITH ri AS ({REFINED_ITEMS_SQL}), rp AS ({REFINED_PRODUCTS_SQL})
SELECT ri.item_id, ri.order_id, ri.order_date, CAST(ri.order_date AS DATE) AS order_day,
       CAST(date_trunc('week', ri.order_date) AS DATE) AS order_week,
       CAST(date_trunc('month', ri.order_date) AS DATE) AS order_month,
       ri.product_id, ri.product_name, rp.category_name, rp.colour_name, rp.size_name, rp.gender_name,
       ri.item_price, ri.quantity, ri.quantity * ri.item_price AS revenue, ri.store_name, ri.city
FROM ri LEFT JOIN rp ON rp.product_id = ri.product_id
"""

INVENTORY_ENRICHED_SQL = f"""
WITH ri AS ({REFINED_INVENTORIES_SQL}), rp AS ({REFINED_PRODUCTS_SQL})
SELECT ri.inventory_id, ri.product_id, ri.product_name, ri.amount, ri.store_name, ri.city, ri.update_date,
       rp.brand_name AS brand, rp.category_name AS category, rp.colour_name AS colour, rp.size_name AS size,
       rp.gender_name AS gender
FROM ri JOIN rp ON rp.product_id = ri.product_id
"""
