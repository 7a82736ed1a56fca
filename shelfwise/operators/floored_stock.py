"""Running stock that never drops below zero, split so hot keys scale.

Each stock movement is a map of the previous amount x:

* a change by d:      x -> max(x + d, 0)
* an absolute count s: x -> max(s, 0)

Both have the form x -> max(x + a, b) (with a = -infinity for a count), and
that form is closed under composition:

    max(max(x + a1, b1) + a2, b2) = max(x + (a1 + a2), max(b1 + a2, b2))

so the amount after the i-th movement of a key is a prefix composition, the
closed form of Lindley's recursion.  With S the running sum of changes and
counts treated as resets:

    amount_i = max(x0 + S_i  [only before the first count],
                   S_i + max over j since the last count of (b_j - S_j))

which Spark computes with running-sum and running-max windows.  A key that
holds a large share of all movements (a best-selling product in the busiest
store) would put its whole history into one task, so the history is cut into
chunks of the arrival sequence: each chunk is scanned by its own task, each
chunk is summarised as one (a, b) map, the chunk maps are composed per key
(one row per chunk), and the entering amount is fed back into its chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.lineage import materialize

CHUNK_SEQ_WIDTH = 250_000

# Running sums ignore resets and the floor, so they can leave the bigint range
# though every level fits; they are carried exactly.
EXACT = "decimal(38,0)"
LARGEST_STORED = 2 ** 63 - 1


def _prefix_maps(df: DataFrame, part: list[str], order: list[str], a: str, reset: str, b: str,
                 prefix: str) -> DataFrame:
    """Add the composed map of all rows up to each row: (A, B) with A null after a reset."""
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = (df.withColumn(f"{prefix}S", F.sum(F.col(a)).over(w).cast(EXACT))
          .withColumn(f"{prefix}seg", F.sum(F.col(reset).cast("int")).over(w)))
    wseg = (Window.partitionBy(*part, f"{prefix}seg").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn(f"{prefix}M", F.max((F.col(b) - F.col(f"{prefix}S")).cast(EXACT)).over(wseg))
    return (df.withColumn(f"{prefix}A", F.when(F.col(f"{prefix}seg") == 0, F.col(f"{prefix}S")))
            .withColumn(f"{prefix}B", (F.col(f"{prefix}S") + F.col(f"{prefix}M")).cast(EXACT))
            .drop(f"{prefix}S", f"{prefix}seg", f"{prefix}M"))


def _stored(level: str) -> F.Column:
    """A level as the stock table stores it."""
    return F.least(F.col(level), F.lit(LARGEST_STORED).cast(EXACT)).cast("bigint")


def _apply(x: F.Column, a: F.Column, b: F.Column) -> F.Column:
    return F.when(a.isNull(), b).otherwise(F.greatest((x + a).cast(EXACT), b))


def floored_stock_levels(movements: DataFrame, opening: DataFrame, keys: list[str],
                         chunk_width: int = CHUNK_SEQ_WIDTH) -> DataFrame:
    """Amount before and after every movement.

    ``movements`` has the key columns, ``seq`` and ``pos`` (arrival order) and
    ``delta``/``set_to`` (exactly one non-null).  ``opening`` has the key
    columns and ``amount``, the stored amount before the first movement (it
    may be negative; a key without a row starts at 0).  Movements marked in a
    column ``full`` fill the stock to the largest number.  Returns the movement
    rows with ``amount_before``, ``amount_after`` and ``too_large``, whether
    the exact level does not fit its column.
    """
    order = ["seq", "pos"]
    full = F.col("full") if "full" in movements.columns else F.lit(False)
    m = (movements
         .withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk_width)))
         .withColumn("_a", F.coalesce(F.col("delta"), F.lit(0)).cast(EXACT))
         .withColumn("_reset", F.col("set_to").isNotNull() | full)
         .withColumn("_b", F.when(full, F.lit(LARGEST_STORED)).when(F.col("_reset"), F.greatest(F.col("set_to"), F.lit(0))).otherwise(F.lit(0))
                     .cast(EXACT)))
    # 1. Within each (key, chunk): the map from the chunk's entering amount to each row's amount.
    m = _prefix_maps(m, keys + ["_chunk"], order, "_a", "_reset", "_b", "_loc")
    # 2. One (A, B) map per chunk: its last row's prefix map.
    chunks = (m.groupBy(*keys, "_chunk")
              .agg(F.max_by(F.struct("_locA", "_locB"), F.struct(*order)).alias("_m"))
              .select(*keys, "_chunk", F.col("_m._locA").alias("_ca"), F.col("_m._locB").alias("_cb")))
    # 3. Compose chunk maps per key (one row per chunk) and find each chunk's entering amount.
    chunks = (chunks.withColumn("_cr", F.col("_ca").isNull())
              .withColumn("_ca0", F.coalesce(F.col("_ca"), F.lit(0)).cast(EXACT)))
    chunks = _prefix_maps(chunks, keys, ["_chunk"], "_ca0", "_cr", "_cb", "_key")
    start = opening.select(*keys, F.col("amount").cast(EXACT).alias("_x0"))
    chunks = chunks.join(start, keys, "left").withColumn("_x0", F.coalesce(F.col("_x0"), F.lit(0)))
    upto = _apply(F.col("_x0"), F.col("_keyA"), F.col("_keyB"))
    chunks = chunks.withColumn(
        "_x_in", F.coalesce(F.lag(upto).over(Window.partitionBy(*keys).orderBy("_chunk")), F.col("_x0")))
    # 4. Feed the entering amount back into every row of its chunk.
    rows = m.join(chunks.select(*keys, "_chunk", "_x_in"), keys + ["_chunk"])
    after = _apply(F.col("_x_in"), F.col("_locA"), F.col("_locB"))
    rows = rows.withColumn("_after", after.cast(EXACT)).withColumn("amount_after", _stored("_after")) \
        .withColumn("too_large", F.col("_after") > F.lit(LARGEST_STORED))
    wrow = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = rows.withColumn("amount_before",
                           F.coalesce(F.lag("amount_after").over(wrow), _stored("_x_in")))
    return rows.drop("_chunk", "_a", "_reset", "_b", "_locA", "_locB", "_x_in", "_after")


def capped_stock_levels(movements: DataFrame, opening: DataFrame, keys: list[str],
                        chunk_width: int = CHUNK_SEQ_WIDTH) -> DataFrame:
    """As ``floored_stock_levels``, where a level too large for its column becomes the largest number and goes on from there.

    The first such movement of each key is turned into one that fills the
    stock, and the levels are worked out again, until all fit.  Real stock
    needs one pass.
    """
    place = [*keys, "seq", "pos"]
    marked = movements.withColumn("full", F.lit(False))
    while True:
        levels = materialize(floored_stock_levels(marked, opening, keys, chunk_width))
        above = levels.where("too_large")
        if above.isEmpty():
            return levels.drop("full", "too_large")
        first = above.groupBy(*keys).agg(F.min(F.struct("seq", "pos")).alias("first")).select(*keys, "first.*", F.lit(True).alias("now"))
        marked = marked.join(first, place, "left").withColumn("full", F.col("full") | F.col("now").isNotNull()).drop("now")
