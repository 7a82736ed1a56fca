"""Gap-free, repeatable surrogate keys continuing from a table's current maximum.

A global ``row_number()`` would pull every row into one partition, and
``monotonically_increasing_id`` leaves gaps and depends on partitioning.
Instead rows are bucketed by quantiles of their leading order key, so that a
few outlying keys do not crowd the rest into one bucket, numbered within each
bucket, and shifted by the running total of the bucket sizes.
Only the bucket sizes (one row per bucket, a bounded number) meet in one
place; the rows themselves stay spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def next_id_base(table: DataFrame, id_col: str) -> Column:
    """max(id) of a table, or 0 when it is empty, as a scalar subquery."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("m")).scalar()


def cuts_below(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are less than a value, by binary search: every row of a table is looked up."""
    if not cuts:
        return F.lit(0)
    listed = F.array(*[F.lit(cut).cast("bigint") for cut in cuts])
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(F.get(listed, n + step - 1) < value, step).otherwise(0))


def assign_sequential_ids(df: DataFrame, order_cols: list[str], id_col: str, base: Column | int = 0,
                          ranges: int = RANGES) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... in ascending ``order_cols`` order.

    ``order_cols[0]`` must be an integral column; the full list must order
    rows uniquely for the numbering to be repeatable.
    """
    lead = order_cols[0]
    base_col = base if isinstance(base, Column) else F.lit(base).cast("bigint")
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(lead, shares, 10_000)).first()[0] or []  # one number per range
    bucketed = df.withColumn("_bucket", cuts_below(F.col(lead), sorted(set(found))))
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # At most one row per range, so the broadcast is bounded.
    return (numbered.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .withColumn(id_col, (base_col + F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))
