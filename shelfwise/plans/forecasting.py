"""Weekly demand forecasts per product.

A product's expected units are the mean of its past weeks, each week counting
``WEEK_DECAY`` times as much as the one after it.  Weeks without sales count
as 0.  All sums come from one pass over units per product and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import calendar
from shelfwise.session import scratch_dir
from shelfwise.tables import as_tables

WEEK_DECAY = 0.85
WEEKS = 4


def demand_forecast(spark: SparkSession, source, output_dir: str | None = None) -> DataFrame:
    """Units each product will sell in the four weeks to come, and a test on the last four complete ones.

    One row per product and week, for products sold before the test weeks.
    ``units_actual`` is null for weeks to come.  Test weeks are forecast from
    the weeks before them only.  Lines without an order or product are
    ignored; a negative mean counts as 0.

    Writes ``demand_forecast`` and ``forecast_errors`` to ``output_dir``: the
    second has the test's sum of squared errors, beside that of taking the
    last week before the test for all four.
    """
    t = as_tables(spark, source)
    out = (output_dir or scratch_dir(spark, "demand-forecast")).rstrip("/")
    orders = t["store_orders"].select("order_id", calendar.day(F.col("order_date")).alias("day"))
    next_week = F.trunc(F.date_add(F.max("day"), 1), "week")
    known = orders.agg(F.trunc(F.min("day"), "week").alias("first_week"), next_week.alias("next_week"),
                       F.date_sub(next_week, 7 * WEEKS).alias("test_week"))
    units = (t["order_lines"].select("order_id", "product_id", "quantity").join(orders, "order_id")
             .groupBy("product_id", F.trunc("day", "week").alias("week")).agg(F.sum("quantity").alias("units"))
             .join(t["products"].select("product_id"), "product_id", "left_semi").crossJoin(F.broadcast(known)))

    def decayed(end: str) -> Column:
        age = F.date_diff(end, "week") / 7 - 1
        return F.sum(F.when(age >= 0, F.col("units") * F.pow(F.lit(WEEK_DECAY), age)))

    def mean(total: str, end: str) -> Column:
        weights = (1 - F.pow(F.lit(WEEK_DECAY), F.date_diff(end, "first_week") / 7)) / (1 - WEEK_DECAY)
        return F.greatest(F.coalesce(F.col(total) / weights, F.lit(0.0)), F.lit(0.0))

    def sold(weeks_on: int) -> Column:
        in_week = F.col("week") == F.date_add("test_week", 7 * weeks_on)
        return F.coalesce(F.sum(F.when(in_week, F.col("units"))), F.lit(0)).cast("bigint")

    products = (units.groupBy("product_id", *known.columns)
                .agg(decayed("test_week").alias("before_test"), decayed("next_week").alias("so_far"),
                     sold(-1).alias("week_before"), F.array(*map(sold, range(WEEKS))).alias("actual"))
                .where("before_test is not null"))
    rows = products.select(
        "product_id", "week_before", "actual", mean("before_test", "test_week").alias("tested"),
        mean("so_far", "next_week").alias("coming"), "test_week", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEKS - 1))).alias("i"))
    is_test = F.col("i") < WEEKS
    forecast = rows.select("product_id", F.expr("date_add(test_week, 7 * i)").alias("week_start"),
                           F.when(is_test, F.get("actual", "i")).alias("units_actual"),
                           F.when(is_test, F.col("tested")).otherwise(F.col("coming")).alias("units_forecast"), "week_before")
    forecast.write.mode("overwrite").parquet(f"{out}/demand_forecast.parquet")
    written = spark.read.schema(forecast.schema).parquet(f"{out}/demand_forecast.parquet")

    def squared_errors(guess: str) -> Column:
        return F.sum(F.pow(F.col("units_actual") - F.col(guess), 2.0))

    errors = written.where("units_actual is not null").agg(squared_errors("units_forecast").alias("forecast"),
                                                           squared_errors("week_before").alias("last_week_repeated"))
    errors.write.mode("overwrite").parquet(f"{out}/forecast_errors.parquet")
    return written.drop("week_before")
