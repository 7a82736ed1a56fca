"""Snapshots of the staging tables and rebuilds of the refined layer.

Both write a complete set of tables to a fresh version folder and publish
it in one step (see ``sources.versioned``), so reports never read a mix of
old and new tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.refined import REFINED_VIEWS
from shelfwise.session import scratch_dir
from shelfwise.sources.versioned import publish_tables
from shelfwise.tables import STAGING, as_tables


def snapshot_tables(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Full copies of the ten staging tables, published together; name and row count each."""
    t = as_tables(spark, source)
    target = root or scratch_dir(spark, "snapshots")
    written = publish_tables(spark, target, {name: t[name] for name in STAGING})
    return written.select(F.col("name").alias("table_name"), "row_count")


def refresh_refined_layer(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Rebuild the five refined views into a fresh version and switch readers at once."""
    t = as_tables(spark, source)
    target = root or scratch_dir(spark, "refined")
    written = publish_tables(spark, target, {name: build(t) for name, build in REFINED_VIEWS.items()})
    return written.select(F.col("name").alias("view_name"), "row_count")
