"""Exact deduplication by content-defined chunk recipes.

Each text, without its blanks, is cut where a rolling hash of its bytes says
so, hence equal stretches are cut alike wherever they stand.  Chunks get
identifiers from a dictionary of their SHA-256 digests, and a text is the
ordered list of its chunks' identifiers.  Texts are equal if their lists are;
only digests and lists are moved between machines, never the texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.stages import write_stage

BLANKS = b" \t\n\r\x0b\x0c"
# A cut follows a byte where the top 12 bits of the rolling hash are zero, so
# chunks have about 4 KB; shorter than 1 KB and longer than 16 KB are avoided.
CUT_BITS, SHORTEST, LONGEST = 12, 1024, 16384

_BYTE_HASHES = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint64).astype(np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Where the chunks of data end.  A cut depends on the 16 bytes before it and the distance from the last cut."""
    cuts, last, size = [], 0, len(data)
    if size > SHORTEST:
        rolling = _BYTE_HASHES[np.frombuffer(data, np.uint8)]
        for width in (1, 2, 4, 8):
            longer = rolling.copy()
            longer[width:] += rolling[:-width] << np.uint32(width)
            rolling = longer
        for point in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
            while point - last > LONGEST:
                last += LONGEST
                cuts.append(last)
            if point - last >= SHORTEST:
                last = point
                cuts.append(last)
    while size - last > LONGEST:
        last += LONGEST
        cuts.append(last)
    if last < size or not cuts:
        cuts.append(size)
    return cuts


def chunk_documents(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own), ``doc_id``, ``n_chars``, ``text_sha256`` and the digests of the text's ``chunks``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def chunked(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            lengths, wholes, chunks = [], [], []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode().translate(None, BLANKS)
                ends = cut_points(data)
                lengths.append(len(text or ""))
                wholes.append(hashlib.sha256(data).hexdigest())
                chunks.append([hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends)])
            rows = pa.array(range(row, row + len(lengths)), pa.int64())
            row += len(lengths)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(wholes, pa.string()),
                 pa.array(chunks, pa.list_(pa.binary()))], ["row", "doc_id", "n_chars", "text_sha256", "chunks"])

    return docs.select("doc_id", "text").mapInArrow(
        chunked, f"row bigint, doc_id {id_type}, n_chars bigint, text_sha256 string, chunks array<binary>")


def exact_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without their ASCII blanks.  Of
    equal texts the longest original stays, then the one with the smallest id
    (a null id comes last), then any one of rows that agree in both.
    ``text_sha256`` is the digest of the text without blanks.

    A null text counts as empty, and so do texts of blanks only: they form
    one group.  An empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    rows = write_stage(chunk_documents(docs), "chunks")
    chunks = rows.select("row", F.posexplode("chunks").alias("place", "digest"))
    dictionary = write_stage(chunks.select("digest").distinct()
                             .withColumn("chunk_id", F.monotonically_increasing_id()), "chunk-ids")
    recipes = (chunks.join(dictionary, "digest").groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("place", "chunk_id")))["chunk_id"].alias("recipe")))
    texts = write_stage(rows.drop("chunks").join(recipes, "row"), "recipes")
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = texts.groupBy("recipe").agg(F.min(order).alias("stays"), F.count("*").alias("group_size"))
    return texts.join(groups, "recipe").select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                                               (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
