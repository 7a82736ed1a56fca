"""Stage tables, joins with row lists of a checked size, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import scratch_dir

# A list of ids is sent to every task only up to this many rows (16 MB of
# ids); a longer one is joined by a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000
# Rows with the same key that one task takes without trouble.
HOT_GROUP_MEMBERS = 10_000


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write a stage that is read more than once to the shared checkpoint folder, and read it from there.

    Lost executors then cost the tasks of one stage only.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a table for broadcast if it has at most ``max_rows`` rows, counted now; otherwise leave it to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_group_facts(rows: DataFrame, groups: DataFrame, key: str, hot_members: int = HOT_GROUP_MEMBERS) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row per ``key`` and in ``members`` how many rows share it.

    Rows of large groups stay where they are: there are few such groups, so
    these go to all tasks, and only the other rows meet by key.  ``groups``
    should be a stored stage, as it is read more than once.
    """
    hot = groups.where(F.col("members") > hot_members)
    if hot.isEmpty():
        return rows.join(groups, key, "left")
    hot = small_or_shuffled(hot)
    others = rows.join(hot.select(key), key, "left_anti").join(groups.where(F.col("members") <= hot_members), key, "left")
    return others.unionByName(rows.join(hot, key))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for every node of ``edges(u, v)``.

    Alternates the large-star and small-star steps: each node hands its larger
    neighbours, then its smaller ones, to the smallest of them, until every
    component is a star.  Each step groups by node with partial minima, so a
    hub's neighbours never meet in one group.  An edge from a node to itself
    keeps that node in the result.
    """
    current = write_stage(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionAll(least.where("m = u").select("u", F.col("u").alias("v"))).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").distinct())
        current = write_stage(small, "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
        before = now
