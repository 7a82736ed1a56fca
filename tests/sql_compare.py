"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("brands", "categories", "colours", "sizes", "genders", "stores", "products", "stock_levels",
          "store_orders", "order_lines", "product_feed", "event_log")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def rows_of_spark(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def same_rows(a, b):
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
