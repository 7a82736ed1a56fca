"""Batches of texts in Python tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Rows that a Python task holds at a time: texts can be very long, so far
# fewer than Spark's default of 10,000.
ROWS_PER_BATCH = 1000


def limit_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Send texts to Python tasks in small batches, so that long ones fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key))
    if current <= 0 or current > rows:
        spark.conf.set(key, str(rows))
