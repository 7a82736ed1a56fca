"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its wanted share of the output over its
share of the input.  Each document is repeated a Poisson-distributed number
of times with that mean, found by inverting the distribution at a uniform
number from a seeded hash; no task needs to know what others drew.  Then all
copies are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.stages import small_or_shuffled

# Without given weights a source's share grows with its size to this power,
# so that large sources do not drown small ones.
SIZE_EXPONENT = 0.5


def poisson_table(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until what is left is far below one in 2^53."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40)
    logs = F.transform(F.sequence(F.lit(1), last), lambda k: F.log(mean) - F.log(k))
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("sums"))

    def add(state, step):
        log_p = state["log_p"] + step
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.array_append(state["sums"], total).alias("sums"))

    return F.aggregate(logs, start, add, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, source: str, text: str, weights: Mapping[str, float] | None,
                     epochs: float) -> DataFrame:
    """``source_key``, ``mean_repeats`` and ``up_to`` (the source's Poisson table) per source with a positive weight."""
    size = F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("double")
    sizes = docs.groupBy(F.col(source).alias("source_key")).agg(size.alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_EXPONENT)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "weighted_source string, weight double")
        weighted = sizes.join(F.broadcast(given), F.col("source_key").eqNullSafe(F.col("weighted_source")))
    weighted = weighted.where("weight > 0")
    total = sizes.agg(F.sum("size").alias("all_sizes")).crossJoin(weighted.agg(F.sum("weight").alias("all_weights")))
    mean = F.col("weight") / F.col("all_weights") * F.col("all_sizes") * epochs / F.col("size")
    return (weighted.join(F.broadcast(total)).select("source_key", mean.alias("mean_repeats"))
            .withColumn("up_to", poisson_table(F.col("mean_repeats"))))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source", text: str = "text",
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The rows of docs, each repeated so that sources have the wanted shares of all text bytes, in random order.

    Adds ``copy`` (from 1) and ``mean_repeats``.  ``weights`` maps sources to
    relative weights; sources that it leaves out, or gives 0, go.  Without
    it, weights grow with the square root of a source's size and every
    source stays.  The output has about ``epochs`` times the bytes of the
    input.

    Rows without a source form a source of their own (key None in
    ``weights``).  A null text counts as empty.  Repeated rows draw
    separately.  An empty table gives no rows.  Columns named ``copy`` or
    ``mean_repeats`` are replaced.
    """
    docs = docs.drop("copy", "mean_repeats")
    rates = small_or_shuffled(repetition_rates(docs, source, text, weights, epochs))
    number = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    uniform = F.shiftrightunsigned(number, 11) / F.lit(float(2**53))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("own_source"), number.alias("number"),
                       uniform.alias("uniform"))
    drawn = rows.join(rates, F.col("own_source").eqNullSafe(F.col("source_key")))
    repeats = F.size(F.filter("up_to", lambda p: p <= F.col("uniform")))
    copies = (drawn.withColumn("repeats", repeats).where("repeats > 0")
              .select("row", "mean_repeats", "number", F.explode(F.sequence(F.lit(1), "repeats")).alias("copy")))
    order = F.xxhash64("number", "copy", F.lit(seed + 1))
    return (copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
            .select("row.*", "copy", "mean_repeats"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that large sources do not drown small ones, in random order."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
