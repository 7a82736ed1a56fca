"""Random shards of equal size by a two-pass external shuffle.

The first pass scatters rows uniformly over buckets that fit in memory, by a
seeded hash of each row's own number; the second shuffles each bucket
(Fisher-Yates) and writes it.  The buckets, one after the other, are a random
order of the whole table, and a shard is a stretch of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.stages import small_or_shuffled, write_stage

BUCKET_BYTES = 24_000_000


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, text: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of docs with ``shard`` (0 to shards - 1) and ``slot`` (the place in it, without gaps from 0).

    The shards' row counts are at most one apart.  Repeated rows, null ids
    and null texts are rows like any other, and however many rows are alike,
    the buckets stay even.  With fewer rows than shards some shards are
    empty; an empty table gives no rows.  Columns named ``shard`` or ``slot``
    are replaced.  The same files, split alike, give the same shards.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 100)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    place = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    rows = docs.select(place.alias("place"), F.struct("*").alias("row")).withColumn(
        "bucket", F.pmod("place", F.lit(buckets)).cast("int"))
    # One bucket a task, however large the table is.
    scattered = rows.repartitionById(buckets, "bucket").groupBy("bucket").agg(
        # Sorted first, so that a task that runs again shuffles the same list.
        F.shuffle(F.array_sort(F.collect_list(F.struct("place", "row")), lambda a, b: F.when(a.place < b.place, -1)
                               .when(a.place > b.place, 1).otherwise(0)), seed).alias("rows"))
    written = write_stage(scattered.select("bucket", F.posexplode("rows").alias("position", "item"))
                          .select("bucket", "position", "item.row"), "shuffled")

    sizes = written.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("bucket", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    ordered = written.join(small_or_shuffled(offsets), "bucket").withColumn("at", F.col("before") + F.col("position"))
    shard = F.expr(f"((at + 1) * {shards} - 1) div total")
    return (ordered.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"at - shard * total div {shards}")).select("row.*", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; rows keep their ``slot``.  Tasks write the stretches they hold, without a shuffle."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and a checksum of its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(docs, shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
