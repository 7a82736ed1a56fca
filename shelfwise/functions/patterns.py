"""Dashboard pattern filters with SQL LIKE semantics.

Filter values are applied as LIKE patterns, never pasted into SQL text.
A null value never matches, not even the match-all pattern '%'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_ALL = "%"


def like(col: Column | str, pattern: str | None) -> Column:
    """Case-sensitive LIKE; '%' becomes a plain not-null test the optimizer can drop."""
    col = F.col(col) if isinstance(col, str) else col
    if pattern is None or pattern == MATCH_ALL:
        return col.isNotNull()
    return col.like(pattern)


def ilike(col: Column | str, pattern: str | None) -> Column:
    """Case-insensitive LIKE with the same null rule."""
    col = F.col(col) if isinstance(col, str) else col
    if pattern is None or pattern == MATCH_ALL:
        return col.isNotNull()
    return col.ilike(pattern)


def all_of(*conditions: Column) -> Column:
    result = F.lit(True)
    for cond in conditions:
        result = result & cond
    return result
