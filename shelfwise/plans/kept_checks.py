"""Constraint checks that read new files only.

A stored file never changes, so neither does the number of its rows that
break a rule.  These numbers are kept per file and added up; after a small
event run only the files that it wrote are read.  Repeated keys and missing
parents depend on all rows, so these are counted anew, from key columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.event_jobs import apply_event_log
from shelfwise.plans.quality import key_violations, row_rules
from shelfwise.session import scratch_dir
from shelfwise.sources.stored import SCHEME_AND_HOST, file_paths, plain_path
from shelfwise.sources.versioned import publish_tables
from shelfwise.tables import STAGING, Tables, as_tables

CHECKED_FILES = "checked_files"


def file_violations(spark: SparkSession, table: str, files: list[str]) -> DataFrame:
    """``file`` and ``breaches``, a map from row rule to number of rows, for each of a table's files that has rows."""
    rows = spark.read.parquet(*files)
    counts = [part for rule, breach in row_rules(table, rows.columns).items() for part in (F.lit(rule), F.count_if(breach))]
    path = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")))
    return rows.groupBy(path.alias("file")).agg(F.create_map(*counts).alias("breaches"))


def check_new_files(spark: SparkSession, source, root: str) -> DataFrame:
    """The result of ``check_constraints``, from counts per file that are kept at ``root``.

    Row rules are checked only in files that have no count there yet.  The
    tables must be stored ones whose files are never written over, as those of
    published versions.  Counts of files that are no longer used are dropped.
    """
    t, kept = as_tables(spark, source), Tables(spark, root)
    known = kept.get(CHECKED_FILES)
    counted = set() if known is None else {row.file for row in known.select("file").collect()}  # file names only
    used, parts, rules = [], [] if known is None else [known], []
    for table in STAGING:
        if not t.folders(table):
            raise ValueError(f"table {table!r} is not stored, so its files cannot be told apart")
        files = file_paths(t[table])
        used += [(plain_path(f),) for f in files]
        rules += [(rule,) for rule in row_rules(table, t[table].columns)]
        if new := [f for f in files if plain_path(f) not in counted]:
            parts.append(file_violations(spark, table, new))
    # Files without rows have no count, but are known from now on.
    current = spark.createDataFrame(used, "file string").join(reduce(DataFrame.unionByName, parts), "file", "left")
    publish_tables(spark, root, {CHECKED_FILES: current}, based_on=kept.version)
    breaches = Tables(spark, root)[CHECKED_FILES].select(F.explode("breaches").alias("rule", "violations"))
    sums = (spark.createDataFrame(rules, "rule string").join(breaches, "rule", "left")
            .groupBy("rule").agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations")))
    return sums.unionByName(key_violations(t)).orderBy("rule")


def check_after_events(spark: SparkSession, source, output_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Apply the event log and count breaches of every rule in the tables that result.

    The tables are published at ``output_dir``.  With the same ``root`` each
    time, a run checks the rows of new files only.
    """
    out = output_dir or scratch_dir(spark, "event-apply")
    apply_event_log(spark, source, out)
    return check_new_files(spark, out, root or scratch_dir(spark, "checks"))
