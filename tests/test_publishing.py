import os

from pyspark.sql import functions as F

from shelfwise.plans import event_io, event_jobs, events, publishing
from shelfwise.sources.versioned import current_version, read_published
from shelfwise.tables import Tables

from tests.retail_fixtures import frames


def typed_all(spark, log):
    t = Tables(spark, frames(spark, event_log=[]).copy()).with_tables(event_log=log)
    sales = events.typed_sales(spark, t).select("seq", "event_id", "ts", "store_id", "items")
    stock = events.typed_stock_events(spark, t)
    products = events.typed_new_products(spark, t)
    return (sorted(map(tuple, sales.collect())), sorted(map(tuple, stock.collect())),
            sorted(map(tuple, products.collect())))


def test_published_messages_decode_to_the_same_events(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    original = typed_all(spark, t["event_log"])
    for double in (True, False):
        topic = str(tmp_path / f"topic-{double}")
        event_io.publish_events(spark, t, double_encode=double).write.parquet(topic)
        messages = spark.read.parquet(topic)
        assert messages.where(F.col("key").isNotNull()).count() == 0
        assert typed_all(spark, messages.select("seq", "value")) == original


def test_published_sets_switch_at_once(spark, tmp_path):
    t = Tables(spark, frames(spark))
    root = str(tmp_path / "snap")
    first = {r.table_name: r.row_count for r in publishing.snapshot_tables(spark, t, root).collect()}
    assert first["products"] == 2 and len(first) == 10
    v1 = current_version(spark, root)
    more = t.with_tables(products=t["products"].unionByName(t["products"].withColumn("product_id", F.lit(9))))
    publishing.snapshot_tables(spark, more, root)
    assert current_version(spark, root) > v1
    assert read_published(spark, root, "products").count() == 4
    # A version folder without a manifest entry (a failed run) is never read.
    os.makedirs(os.path.join(root, "v=99999999T999999999999-unlisted", "products"))
    assert read_published(spark, root, "products").count() == 4


def test_turnover_by_hand(spark):
    t = Tables(spark, frames(spark))
    rows = {r.product_id: r for r in event_jobs.inventory_turnover(spark, t).collect()}
    assert (rows[1].units_sold, rows[1].current_stock, rows[1].turnover) == (1, 5, 0.2)
    assert rows[2].units_sold == 0 and rows[2].turnover is None
