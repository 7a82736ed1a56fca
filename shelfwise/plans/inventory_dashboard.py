"""Inventory dashboard: stock classified by status under pattern filters.

Each report classifies stock after summing at its own grain, then applies
the status filter, as the dashboard does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import stock_status as st
from shelfwise.functions.numbers import rounded_ratio
from shelfwise.functions.patterns import MATCH_ALL, all_of, like
from shelfwise.functions.sketches import sketch_distinct
from shelfwise.plans.refined import inventory_enriched_frame
from shelfwise.tables import Tables, as_tables


@dataclass(frozen=True)
class InventoryFilters:
    """Store, category, product and colour LIKE patterns and a status-code pattern."""

    store: str = MATCH_ALL
    category: str = MATCH_ALL
    product: str = MATCH_ALL
    colour: str = MATCH_ALL
    status: str = MATCH_ALL

    def condition(self):
        return all_of(like("store_name", self.store), like("category", self.category),
                      like("product_name", self.product), like("colour", self.colour))


DEFAULT_FILTERS = InventoryFilters()

# Status values offered by the dashboard's dropdowns: (code, label).
STATUS_OPTIONS = ((st.CODE_OK, st.LABEL_OK), (st.CODE_LOW, st.LABEL_LOW), (st.CODE_OUT, st.LABEL_OUT))
URGENCY_OPTIONS = ((st.CODE_LOW, "Low Stock (1-9)"), (st.CODE_OUT, "Out of Stock (0)"))


def _matching_stock(t: Tables, filters: InventoryFilters) -> DataFrame:
    return (inventory_enriched_frame(t).where(filters.condition())
            .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0))))


def _classify(df: DataFrame, filters: InventoryFilters) -> DataFrame:
    total = F.col("total_stock")
    return (df.withColumn("stock_status_value", st.dashboard_code(total))
            .withColumn("stock_status", st.dashboard_label(total))
            .where(like("stock_status_value", filters.status)))


def classified_stock_frame(t: Tables, filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    df = _matching_stock(t, filters).select(
        "inventory_id", "store_name", "product_id", "product_name",
        F.col("colour").alias("colour_name"), F.col("amount").alias("total_stock"))
    return _classify(df, filters)


def classified_stock(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    """Each store variant row with its status code and label, under the filters."""
    return classified_stock_frame(as_tables(spark, source), filters)


def inventory_filter_options(spark: SparkSession, source) -> DataFrame:
    """Dropdown values: stores, product names, colours, categories, statuses, urgencies."""
    t = as_tables(spark, source)

    def facet(name: str, df: DataFrame, col: str) -> DataFrame:
        return (df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
                .select(F.lit(name).alias("facet"), "value", F.col("value").alias("label")))

    literal = t.spark.createDataFrame(
        [("status", code, label) for code, label in STATUS_OPTIONS]
        + [("urgency", code, label) for code, label in URGENCY_OPTIONS],
        "facet string, value string, label string")
    return (facet("store", t.dim("stores"), "store_name")
            .unionByName(facet("product", t["products"], "product_name"))
            .unionByName(facet("colour", t.dim("colours"), "colour_name"))
            .unionByName(facet("category", t.dim("categories"), "category_name"))
            .unionByName(literal)
            .orderBy("facet", "label"))


def _inventory_kpis(stock: DataFrame, distinct) -> DataFrame:
    code = F.col("stock_status_value")
    # A stock row's id is unique, so rows are counted, not distinct ids.
    return stock.agg(
        distinct(F.col("product_name")).alias("products"),
        distinct(F.col("store_name")).alias("stores_covered"),
        F.coalesce(F.sum("total_stock"), F.lit(0)).cast("bigint").alias("total_units"),
        F.count_if(code == st.CODE_LOW).cast("bigint").alias("low_stock_variants"),
        F.count_if(code == st.CODE_OUT).cast("bigint").alias("out_of_stock_variants"),
        F.count_if(code == st.CODE_OK).cast("bigint").alias("ok_stock_variants"),
    )


def inventory_kpis(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    """Product names, stores, units and variant counts by status under the filters."""
    stock = classified_stock_frame(as_tables(spark, source), filters)
    return _inventory_kpis(stock, lambda c: F.count_distinct(c).cast("bigint"))


def inventory_kpis_approx(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    """inventory_kpis with sketch distinct counts, one pass without distinct shuffles."""
    stock = classified_stock_frame(as_tables(spark, source), filters)
    return _inventory_kpis(stock, sketch_distinct)


def stock_status_summary(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    """Number of store variant rows and units in each stock status."""
    stock = classified_stock_frame(as_tables(spark, source), filters)
    return (stock.groupBy("stock_status")
            .agg(F.count("inventory_id").cast("bigint").alias("store_variants_in_status"),
                 F.sum("total_stock").cast("bigint").alias("units_in_status"))
            .orderBy(F.desc("store_variants_in_status"), "stock_status"))


def restock_action_list(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS,
                        urgency: str = MATCH_ALL) -> DataFrame:
    """Store variant rows below ten units, lowest first, to plan restocking."""
    t = as_tables(spark, source)
    total = F.col("total_stock")
    code = F.when(total == 0, F.lit(st.CODE_OUT)).when(total.between(1, st.LOW_STOCK_THRESHOLD - 1), F.lit(st.CODE_LOW))
    label = F.when(total == 0, F.lit(st.LABEL_OUT)).when(total.between(1, st.LOW_STOCK_THRESHOLD - 1), F.lit(st.LABEL_LOW))
    df = (_matching_stock(t, filters)
          .select("inventory_id", "store_name", "product_name", "product_id", "brand", "gender", "size",
                  F.col("colour").alias("colour_name"), F.col("amount").alias("total_stock"))
          .where(total < st.LOW_STOCK_THRESHOLD)
          .withColumn("stock_status_value", code)
          .withColumn("status", label))
    if urgency != MATCH_ALL:
        df = df.where(F.col("stock_status_value") == urgency)
    return df.orderBy("total_stock", "store_name", "brand", "product_name", "inventory_id")


def _by_colour(t: Tables, filters: InventoryFilters, keys: list[str]) -> DataFrame:
    df = (_matching_stock(t, filters).withColumnRenamed("colour", "colour_name")
          .groupBy(*keys).agg(F.sum("amount").cast("bigint").alias("total_stock")))
    return _classify(df, filters)


def stock_by_product_colour(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    """Stock per product name and colour over all stores, with status label."""
    df = _by_colour(as_tables(spark, source), filters, ["product_name", "colour_name"])
    return (df.select("product_name", "colour_name", "total_stock", "stock_status")
            .orderBy("total_stock", "product_name", "colour_name"))


def stock_by_store_product_colour(spark: SparkSession, source,
                                  filters: InventoryFilters = DEFAULT_FILTERS) -> DataFrame:
    """Stock per store, product name and colour, with status label (filtered on the code)."""
    df = _by_colour(as_tables(spark, source), filters, ["store_name", "product_name", "colour_name"])
    return (df.select("store_name", "product_name", "colour_name", "total_stock", "stock_status")
            .orderBy("store_name", "total_stock", "product_name", "colour_name"))


def stock_outliers(spark: SparkSession, source, filters: InventoryFilters = DEFAULT_FILTERS,
                   top: int = 5) -> DataFrame:
    """The store and product-name pairs whose stock lies furthest from the mean."""
    t = as_tables(spark, source)
    groups = _classify(_matching_stock(t, filters).groupBy("store_name", "product_name")
                       .agg(F.sum("amount").cast("bigint").alias("total_stock")), filters)
    groups = groups.select("store_name", "product_name", "total_stock")
    # Sum and count as a scalar subquery; each value is rounded once, from whole numbers.
    exact = "decimal(38,0)"
    stats = groups.agg(F.struct(F.sum(F.col("total_stock").cast("decimal(28,0)")).cast(exact).alias("s"),
                                F.count(F.lit(1)).alias("n")).alias("stats")).scalar()
    total, count = stats.getField("s"), stats.getField("n")
    apart = ((F.col("total_stock").cast("decimal(19,0)") * count).cast(exact) - total).cast(exact)
    money = "decimal(38,2)"
    return (groups
            .select("store_name", "product_name", "total_stock",
                    rounded_ratio((total * 100).cast(exact), count).cast(money).alias("average_stock"),
                    rounded_ratio((apart * 100).cast(exact), count).cast(money).alias("stock_change_from_average"))
            .withColumn("absolute_change", F.abs("stock_change_from_average"))
            .orderBy(F.desc("absolute_change"), "total_stock", "product_name", "store_name")
            .limit(top))
