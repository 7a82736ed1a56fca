"""Stock status labels used by the reports and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_STOCK_THRESHOLD = 10

# Analyst reports: upper-case labels; negatives count as low stock.
ANALYST_OUT, ANALYST_LOW, ANALYST_OK = "OUT OF STOCK", "LOW STOCK", "OK"

# Inventory dashboard: a status code and its display label.
CODE_OUT, CODE_LOW, CODE_OK = "OUT_OF_STOCK", "LOW_STOCK", "OK"
LABEL_OUT, LABEL_LOW, LABEL_OK = "Out of Stock", "Low Stock", "OK"
LABEL_UNKNOWN = "Unknown"


def analyst_status(total: Column, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    return (F.when(total == 0, F.lit(ANALYST_OUT))
            .when(total < threshold, F.lit(ANALYST_LOW))
            .otherwise(F.lit(ANALYST_OK)))


def dashboard_code(total: Column, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    """OUT_OF_STOCK at 0, LOW_STOCK from 1 to threshold-1, else OK (negatives are OK)."""
    return (F.when(total == 0, F.lit(CODE_OUT))
            .when(total.between(1, threshold - 1), F.lit(CODE_LOW))
            .otherwise(F.lit(CODE_OK)))


def dashboard_label(total: Column, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    return (F.when(total == 0, F.lit(LABEL_OUT))
            .when(total.between(1, threshold - 1), F.lit(LABEL_LOW))
            .otherwise(F.lit(LABEL_OK)))
