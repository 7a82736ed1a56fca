"""From raw documents to packed training sequences.

``STAGES`` are (name, function) pairs.  Each function takes the Spark session,
the documents that are left and the folder with the tables, and returns the
documents for the next stage with the same columns; the last returns packed
pieces.  ``run`` writes each stage's result before the next one reads it.

Null texts count as empty.  An id names one document: rows without an id
always stay, and of rows that repeat both id and text one stays once any of
them is found to be a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.exact_duplicates import exact_duplicate_groups
from shelfwise.llm.labelled import training_sample
from shelfwise.llm.line_quality import HELD_OUT, score_quality, train_line_field
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.stages import small_or_shuffled, write_stage


def keep_decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions(doc_id, kept)`` keeps."""
    by_id = decisions.where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("any_kept"), F.min("kept").alias("all_kept")).where("not all_kept")
    by_id = write_stage(by_id, "decisions")
    left = docs.join(small_or_shuffled(by_id.where("not any_kept").select("doc_id")), "doc_id", "left_anti")
    repeated = by_id.where("any_kept").select("doc_id")
    if not repeated.isEmpty():
        repeated = small_or_shuffled(repeated)
        left = left.join(repeated, "doc_id", "left_anti").unionByName(
            left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return left.select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line classifier finds good, trained on the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    field = train_line_field(training_sample(docs, labels, "quality", *HELD_OUT))
    return score_quality(docs, field, output="line_quality").where("line_quality >= 0.5").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return keep_decided(docs, exact_duplicate_groups(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_decided(docs, near_duplicate_groups(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that large sources do not drown small ones, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
