"""Bounded training samples from a table of document labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS_PER_CLASS = 2000


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text leaves this remainder."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus == remainder, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, modulus: int, remainder: int,
                    per_class: int = TRAINING_ROWS_PER_CLASS) -> list[tuple[str, int]]:
    """At most ``per_class`` (text, label) pairs for each of the labels 0 and 1, without held-out documents.

    The bound holds whatever the size of the tables, so the sample fits in
    the Spark driver.  Which rows are taken follows from their ids.
    """
    usable = labels.where(~held_out(F.col("doc_id"), modulus, remainder) & F.col("doc_id").isNotNull())
    picked = [usable.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    chosen = F.broadcast(picked[0].unionAll(picked[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_class)
    return [(row.text or "", row.label) for row in rows.select("text", "label").collect()]
