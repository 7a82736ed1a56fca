"""Data-quality checks and inspection queries over the staging tables.

Each check returns the offending rows (or a count per rule), so an empty
result means healthy data.  Anti joins find missing parents; sums per order
are aggregated before they meet the orders.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.refined import (REFINED_INVENTORIES_SQL, REFINED_ITEMS_SQL, REFINED_ORDERS_SQL,
                                     REFINED_PRODUCTS_SQL, REFINED_STORES_SQL, REFINED_VIEWS, line_revenue,
                                     sales_sums)
from shelfwise.tables import STAGING, Tables, as_tables

MONEY = "decimal(38,2)"


def check_negative_stock(spark: SparkSession, source) -> DataFrame:
    """Stock rows with a negative amount, which the stock rules forbid."""
    t = as_tables(spark, source)
    return t["stock_levels"].where(F.col("amount") < 0)


def check_order_totals(spark: SparkSession, source) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their lines."""
    t = as_tables(spark, source)
    totals = (t["order_lines"].groupBy("order_id")
              .agg(F.sum(line_revenue()).cast(MONEY).alias("calculated_total")))
    return (t["store_orders"].select("order_id", "order_price").join(totals, "order_id")
            .where(F.col("order_price") != F.col("calculated_total"))
            .select("order_id", "order_price", "calculated_total"))


def _orphans(child: DataFrame, parent: DataFrame, key: str, child_id: str, name: str) -> DataFrame:
    return (child.select(child_id, key).where(F.col(key).isNotNull())
            .join(parent.select(key), key, "left_anti")
            .select(F.lit(name).alias("check_name"), F.col(child_id).alias("child_id"),
                    F.col(key).alias("missing_id")))


def check_orphans(spark: SparkSession, source) -> DataFrame:
    """Child rows whose parent is missing: stock and lines without a product, lines without an order."""
    t = as_tables(spark, source)
    return (_orphans(t["stock_levels"], t["products"], "product_id", "inventory_id", "stock_product")
            .unionByName(_orphans(t["order_lines"], t["products"], "product_id", "item_id", "line_product"))
            .unionByName(_orphans(t["order_lines"], t["store_orders"], "order_id", "item_id", "line_order")))


def check_empty_orders(spark: SparkSession, source) -> DataFrame:
    """Orders that have no lines."""
    t = as_tables(spark, source)
    return (t["store_orders"].select("order_id", "source_event_id")
            .join(t["order_lines"].select("order_id"), "order_id", "left_anti"))


def order_item_counts(spark: SparkSession, source) -> DataFrame:
    """Number of lines per order beside its stored total, newest order id first."""
    t = as_tables(spark, source)
    counts = t["order_lines"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return (t["store_orders"].select("order_id", "order_price").join(counts, "order_id", "left")
            .select("order_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("item_count"),
                    "order_price")
            .orderBy(F.desc("order_id")))


def table_row_counts_frame(t: Tables, names: Iterable[str] = STAGING) -> DataFrame:
    parts = [t[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_one")) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # One union and one aggregate: every table is scanned for its row count
    # only (no columns are read), in a single job.
    return out.groupBy("table_name").agg(F.count("_one").cast("bigint").alias("row_count"))


def table_row_counts(spark: SparkSession, source, views: bool = False) -> DataFrame:
    """Row count of each staging table (or, with ``views``, of each refined view), for a quick health check."""
    t = as_tables(spark, source)
    if views:
        t = t.with_tables(**{name: build(t) for name, build in REFINED_VIEWS.items()})
        return table_row_counts_frame(t, list(REFINED_VIEWS)).orderBy("table_name")
    return table_row_counts_frame(t).orderBy("table_name")


# (entity, staging table, refined view)
LAYER_PAIRS = (
    ("products", "products", "refined_products"),
    ("stores", "stores", "refined_stores"),
    ("inventories", "stock_levels", "refined_inventories"),
    ("orders", "store_orders", "refined_orders"),
    ("items", "order_lines", "refined_items"),
)


def reconcile_layers(spark: SparkSession, source, wide: bool = False) -> DataFrame:
    """Staging row counts beside refined view row counts, to spot rows lost in joins.

    With ``wide`` the same counts come back as one row with an
    ``<entity>_staging`` and ``<entity>_refined`` column per entity.
    """
    if wide:
        long = reconcile_layers(spark, source)
        entities = [e for e, _, _ in LAYER_PAIRS]
        return (long.groupBy().pivot("entity", entities)
                .agg(F.first("staging_count").alias("staging"), F.first("refined_count").alias("refined")))
    t = as_tables(spark, source)
    parts = []
    for entity, table, view in LAYER_PAIRS:
        parts.append(t[table].select(F.lit(entity).alias("entity"), F.lit(1).alias("s"), F.lit(None).cast("int").alias("r")))
        parts.append(REFINED_VIEWS[view](t).select(F.lit(entity).alias("entity"), F.lit(None).cast("int").alias("s"), F.lit(1).alias("r")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return (out.groupBy("entity")
            .agg(F.count("s").cast("bigint").alias("staging_count"), F.count("r").cast("bigint").alias("refined_count"))
            .withColumn("difference", F.col("staging_count") - F.col("refined_count"))
            .orderBy("entity"))


# Declared rules of the staging tables.
NOT_NULL_EXEMPT = {("store_orders", "source_event_id")}
UNIQUE_KEYS = (
    ("products.product_code.unique", "products", ["product_code"]),
    ("stores.store_code.unique", "stores", ["store_code"]),
    ("store_orders.source_event_id.unique", "store_orders", ["source_event_id"]),
    ("stock_levels.store_product.unique", "stock_levels", ["store_id", "product_id"]),
)
NON_NEGATIVE = (("products", "price"), ("stock_levels", "amount"), ("store_orders", "order_price"),
                ("order_lines", "item_price"), ("order_lines", "quantity"))
MAX_LENGTHS = (
    ("categories", "category_name", 30), ("colours", "colour_name", 20), ("sizes", "size_name", 20),
    ("genders", "gender_name", 20), ("brands", "brand_name", 50), ("products", "product_name", 50),
    ("stores", "store_name", 50), ("stores", "city", 50), ("stores", "store_code", 10),
    ("store_orders", "source_event_id", 100),
)
FOREIGN_KEYS = (
    ("products", "brand_id", "brands"), ("products", "category_id", "categories"),
    ("products", "colour_id", "colours"), ("products", "size_id", "sizes"),
    ("products", "gender_id", "genders"), ("stock_levels", "product_id", "products"),
    ("stock_levels", "store_id", "stores"), ("store_orders", "store_id", "stores"),
    ("order_lines", "product_id", "products"), ("order_lines", "order_id", "store_orders"),
)


def row_rules(table: str, columns: Iterable[str]) -> dict[str, Column]:
    """The rules that a row of a table keeps or breaks by itself, as conditions that hold for a breach."""
    rules = {f"{table}.{c}.not_null": F.col(c).isNull() for c in columns if (table, c) not in NOT_NULL_EXEMPT}
    rules |= {f"{table}.{c}.ge_0": F.col(c) < 0 for name, c in NON_NEGATIVE if name == table}
    return rules | {f"{table}.{c}.max_len": F.char_length(c) > n for name, c, n in MAX_LENGTHS if name == table}


def row_violations(t: Tables) -> DataFrame:
    """Breaches of each row rule, in a single pass over each table."""
    def counted(table: str) -> DataFrame:
        rules = row_rules(table, t[table].columns)
        counts = t[table].agg(*[F.count_if(breach).cast("bigint").alias(f"c{i}") for i, breach in enumerate(rules.values())])
        stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(rules))
        return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")

    return reduce(DataFrame.unionByName, map(counted, STAGING))


def key_violations(t: Tables) -> DataFrame:
    """Repeated keys and missing parents: one aggregate per key and one anti join per reference, over key columns only."""
    def repeated(table: str, keys: list[str], rule: str) -> DataFrame:
        # SQL uniqueness ignores keys holding a null.
        groups = t[table].select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        violations = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
        return groups.agg(violations.alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    def missing(table: str, column: str, parent: str) -> DataFrame:
        known = t[parent].select(F.col(t[parent].columns[0]).alias(column))
        children = t[table].select(column).where(F.col(column).isNotNull()).join(known, column, "left_anti")
        return (children.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                .select(F.lit(f"{table}.{column}.fk").alias("rule"), "violations"))

    results = [repeated(table, t[table].columns[:1], f"{table}.pk") for table in STAGING]
    results += [repeated(table, keys, rule) for rule, table, keys in UNIQUE_KEYS]
    results += [missing(*reference) for reference in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, results)


def check_constraints(spark: SparkSession, source) -> DataFrame:
    """Violations of every declared rule: non-null, keys, uniqueness, checks, lengths, references."""
    t = as_tables(spark, source)
    return row_violations(t).unionByName(key_violations(t)).orderBy("rule")


def lookup_by_business_key(spark: SparkSession, source, product_codes: list[int] | None = None,
                           source_event_id: str | None = None) -> DataFrame:
    """Products, their stock and sales lines by product code, and an order by its event id.

    Defaults: the codes of products 1 and 2, and the event id of the first order.
    """
    t = as_tables(spark, source)
    products = t["products"].select("product_id", "product_code")
    if product_codes is None:
        wanted = products.where(F.col("product_id").isin(1, 2))
    else:
        wanted = products.where(F.col("product_code").isin(list(product_codes)))
    if source_event_id is None:
        first = t["store_orders"].agg(F.min_by("source_event_id", "order_id").alias("e")).scalar()
    else:
        first = F.lit(source_event_id)
    null_long = F.lit(None).cast("bigint")
    found = wanted.select(F.lit("product").alias("kind"), F.col("product_id").alias("ref_id"),
                          "product_code", null_long.alias("store_id"))
    stock = (t["stock_levels"].select("inventory_id", "product_id", "store_id").join(wanted, "product_id", "inner")
             .select(F.lit("stock").alias("kind"), F.col("inventory_id").alias("ref_id"), "product_code", "store_id"))
    lines = (t["order_lines"].select("item_id", "product_id").join(wanted, "product_id", "inner")
             .select(F.lit("line").alias("kind"), F.col("item_id").alias("ref_id"), "product_code",
                     null_long.alias("store_id")))
    order = (t["store_orders"].where(F.col("source_event_id") == first)
             .select(F.lit("order").alias("kind"), F.col("order_id").alias("ref_id"),
                     null_long.alias("product_code"), "store_id"))
    return found.unionByName(stock).unionByName(lines).unionByName(order)


def latest_rows(spark: SparkSession, source, table: str = "store_orders", key: str = "order_id",
                n: int = 10, highest: bool = True) -> DataFrame:
    """The n rows with the highest (or lowest) key of a table: a top-k, not a full sort."""
    t = as_tables(spark, source)
    order = F.desc(key) if highest else F.asc(key)
    return t[table].orderBy(order).limit(n)


def line_revenue_by_store(spark: SparkSession, source) -> DataFrame:
    """Revenue per store summed from sales lines, to cross-check order totals."""
    sums = sales_sums(as_tables(spark, source), F.lit(None), dimensions=None)
    return (sums.groupBy("store_name").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
            .orderBy(F.desc("revenue"), "store_name"))


# Reference SQL (DuckDB), over tables registered under their names.

CHECK_NEGATIVE_STOCK_SQL = "SELECT * FROM stock_levels WHERE amount < 0"

CHECK_ORDER_TOTALS_SQL = """
WITH t AS (SELECT order_id, CAST(SUM(quantity * item_price) AS DECIMAL(38,2)) AS calculated_total
           FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.order_price, t.calculated_total FROM store_orders o JOIN t ON t.order_id = o.order_id
WHERE o.order_price <> t.calculated_total
"""

CHECK_ORPHANS_SQL = """
SELECT 'stock_product' AS check_name, i.inventory_id AS child_id, i.product_id AS missing_id
FROM stock_levels i WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'line_product', l.item_id, l.product_id FROM order_lines l
WHERE l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'line_order', l.item_id, l.order_id FROM order_lines l
WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM store_orders)
"""

CHECK_EMPTY_ORDERS_SQL = """
SELECT o.order_id, o.source_event_id FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""

ORDER_ITEM_COUNTS_SQL = """
SELECT o.order_id, COUNT(l.item_id) AS item_count, o.order_price
FROM store_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
GROUP BY o.order_id, o.order_price ORDER BY o.order_id DESC
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in STAGING) + " ORDER BY table_name"

RECONCILE_LAYERS_SQL = f"""
SELECT 'products' AS entity, (SELECT COUNT(*) FROM products) AS staging_count,
       (SELECT COUNT(*) FROM ({REFINED_PRODUCTS_SQL})) AS refined_count
UNION ALL SELECT 'stores', (SELECT COUNT(*) FROM stores), (SELECT COUNT(*) FROM ({REFINED_STORES_SQL}))
UNION ALL SELECT 'inventories', (SELECT COUNT(*) FROM stock_levels), (SELECT COUNT(*) FROM ({REFINED_INVENTORIES_SQL}))
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM store_orders), (SELECT COUNT(*) FROM ({REFINED_ORDERS_SQL}))
UNION ALL SELECT 'items', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM ({REFINED_ITEMS_SQL}))
"""
RECONCILE_LAYERS_SQL = (f"SELECT entity, staging_count, refined_count, staging_count - refined_count AS difference "
                        f"FROM ({RECONCILE_LAYERS_SQL}) ORDER BY entity")

LATEST_ROWS_SQL = "SELECT * FROM store_orders ORDER BY order_id DESC LIMIT 10"

LINE_REVENUE_BY_STORE_SQL = f"""
SELECT store_name, CAST(SUM(quantity * item_price) AS DECIMAL(38,2)) AS revenue FROM ({REFINED_ITEMS_SQL})
GROUP BY store_name ORDER BY revenue DESC, store_name
"""

LOOKUP_BY_BUSINESS_KEY_SQL = """
WITH w AS (SELECT product_id, product_code FROM products WHERE product_id IN (1, 2))
SELECT 'product' AS kind, product_id AS ref_id, product_code, CAST(NULL AS BIGINT) AS store_id FROM w
UNION ALL SELECT 'stock', i.inventory_id, w.product_code, i.store_id FROM stock_levels i JOIN w USING (product_id)
UNION ALL SELECT 'line', l.item_id, w.product_code, NULL FROM order_lines l JOIN w USING (product_id)
UNION ALL SELECT 'order', o.order_id, NULL, o.store_id FROM store_orders o
WHERE o.source_event_id = (SELECT source_event_id FROM store_orders ORDER BY order_id LIMIT 1)
"""

# Columns of the staging tables, in table order.
STAGING_COLUMNS = {
    "brands": ["brand_id", "brand_name"],
    "categories": ["category_id", "category_name"],
    "colours": ["colour_id", "colour_name"],
    "sizes": ["size_id", "size_name"],
    "genders": ["gender_id", "gender_name"],
    "stores": ["store_id", "store_code", "store_name", "city"],
    "products": ["product_id", "product_code", "product_name", "brand_id", "category_id", "colour_id", "size_id",
                 "price", "gender_id", "active"],
    "stock_levels": ["inventory_id", "product_id", "amount", "store_id", "update_date", "created_at"],
    "store_orders": ["order_id", "source_event_id", "store_id", "order_price", "order_date"],
    "order_lines": ["item_id", "product_id", "item_price", "order_id", "quantity", "created_at"],
}


def _constraint_rules_sql() -> str:
    parts = []
    for table, columns in STAGING_COLUMNS.items():
        for column in columns:
            if (table, column) not in NOT_NULL_EXEMPT:
                parts.append(f"SELECT '{table}.{column}.not_null' AS rule, COUNT(*) FILTER (WHERE {column} IS NULL) "
                             f"AS violations FROM {table}")
        first = columns[0]
        parts.append(f"SELECT '{table}.pk', COALESCE(SUM(n) FILTER (WHERE n > 1), 0) FROM "
                     f"(SELECT COUNT(*) AS n FROM {table} WHERE {first} IS NOT NULL GROUP BY {first})")
    for rule, table, keys in UNIQUE_KEYS:
        cols = ", ".join(keys)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{rule}', COALESCE(SUM(n) FILTER (WHERE n > 1), 0) FROM "
                     f"(SELECT COUNT(*) AS n FROM {table} WHERE {not_null} GROUP BY {cols})")
    for table, column in NON_NEGATIVE:
        parts.append(f"SELECT '{table}.{column}.ge_0', COUNT(*) FILTER (WHERE {column} < 0) FROM {table}")
    for table, column, n in MAX_LENGTHS:
        parts.append(f"SELECT '{table}.{column}.max_len', COUNT(*) FILTER (WHERE length({column}) > {n}) FROM {table}")
    for table, column, parent in FOREIGN_KEYS:
        pkey = STAGING_COLUMNS[parent][0]
        parts.append(f"SELECT '{table}.{column}.fk', COUNT(*) FROM {table} c WHERE c.{column} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{column})")
    union = "\nUNION ALL ".join(parts)
    return f"SELECT rule, CAST(violations AS BIGINT) AS violations FROM (\n{union}\n) ORDER BY rule"


CHECK_CONSTRAINTS_SQL = _constraint_rules_sql()
