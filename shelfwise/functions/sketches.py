"""Mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 retained hashes: exact up to 16,384 distinct values, then a relative
# standard error of about 0.8%.
THETA_LG_NOMINAL_ENTRIES = 14


def sketch_distinct(col: Column | str, lg_nominal_entries: int = THETA_LG_NOMINAL_ENTRIES) -> Column:
    """Distinct count from a Theta sketch: exact while the distinct values fit the
    sketch, about 1% error beyond, and mergeable across partitions so no shuffle
    of the values is needed.  Nulls are not counted."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nominal_entries)).cast("bigint")
