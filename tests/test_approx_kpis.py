"""Sketch-based KPIs are exact while distinct counts fit the sketch, and close beyond."""

from pyspark.sql import functions as F

from shelfwise.plans import inventory_dashboard, sales_dashboard
from shelfwise.functions.sketches import sketch_distinct


def test_small_counts_are_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert (sales_dashboard.sales_kpis_approx(spark, folder).collect()
            == sales_dashboard.sales_kpis(spark, folder).collect())
    assert (inventory_dashboard.inventory_kpis_approx(spark, folder).collect()
            == inventory_dashboard.inventory_kpis(spark, folder).collect())


def test_exact_counts_equal_distinct_ids_of_the_lines(spark, data_dir):
    for filters in (sales_dashboard.DEFAULT_FILTERS, sales_dashboard.SalesFilters(store="%a%", colour="%e%")):
        kpis = sales_dashboard.sales_kpis(spark, f"{data_dir}/odd", filters)  # repeated rows and keys
        lines = sales_dashboard.filtered_sales(spark, f"{data_dir}/odd", filters)
        want = lines.agg(F.sum("revenue"), F.sum("quantity"), F.count_distinct("order_id"), F.count_distinct("product_id")).first()
        assert tuple(kpis.first())[:4] == tuple(want) and want[2] > 0
    assert "Expand" not in kpis._jdf.queryExecution().toString()


def test_large_counts_stay_within_five_percent(spark):
    df = spark.range(0, 200_000, numPartitions=8).withColumn("k", F.col("id") % 150_000)
    estimate = df.agg(sketch_distinct(F.col("k"))).collect()[0][0]
    assert abs(estimate - 150_000) / 150_000 < 0.05
