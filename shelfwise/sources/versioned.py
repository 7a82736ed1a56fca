"""Publishing a set of tables together.

Tables are written under a fresh version folder; only after every write has
succeeded is the version entered in the manifest, one row per table with the
folders that make it up.  Readers take the newest version listed there, so
they see either the whole old set or the whole new set, never a mix, and a
failed run leaves only an unlisted folder behind.

Versions are numbered from the one that a job has read.  If another job has
published that number in the meantime, the later one fails instead of
hiding the other's changes.

A table may go on using folders written earlier, so a job that adds rows to a
long history writes the new rows only.  Ten folders of one size are merged
into one of the next size, so readers open few folders however often a job ran.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.stored import child_names, rename_unless_taken

FOLDERS_PER_MERGE = 10


class VersionTaken(RuntimeError):
    """Another job has published since this one read its tables."""


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                   kept: Mapping[str, list[str]] | None = None,
                   derived: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]] | None = None,
                   based_on: int | None = None,
                   merges: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Write each table under a new version of ``root`` and publish it; returns name and row count.

    ``kept`` names folders or files that stay part of a table as they are;
    rows given for the same table are added to them.  ``derived`` is called
    with the tables as written and returns more tables for the same version.
    ``based_on`` is the version that the tables were computed from, by default
    the newest one now; ``VersionTaken`` is raised if it is not the newest at
    the end.  ``merges`` has, per table, what to do with its rows when folders
    are merged, such as sorting or adding up.
    """
    root = root.rstrip("/")
    version = (current_version(spark, root) if based_on is None else based_on) + 1
    target = f"{root}/v={version}-{uuid.uuid4().hex[:8]}"
    folders = {name: list(parts) for name, parts in (kept or {}).items()}

    def write(frames: Mapping[str, DataFrame]) -> None:
        for name, df in frames.items():
            folder = f"{target}/{name}"
            df.write.parquet(folder)
            folders[name] = merged_folders(spark, [*folders.get(name, []), folder], (merges or {}).get(name))

    write(tables)
    if derived is not None:
        write(derived({name: spark.read.parquet(*parts) for name, parts in folders.items()}))
    counts = None
    for name, parts in folders.items():
        part = spark.read.parquet(*parts).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    written = counts.collect()  # one small row per table: the manifest entry's contents
    manifest = spark.createDataFrame([(r["name"], r["row_count"], folders[r["name"]]) for r in written],
                                     "name string, row_count bigint, folders array<string>")
    draft = f"{root}/_manifest/_draft-{uuid.uuid4().hex}"
    manifest.coalesce(1).write.parquet(draft)
    if not rename_unless_taken(spark, draft, f"version={version}"):
        raise VersionTaken(f"version {version} of {root} was published by another job; run this one again")
    return spark.read.parquet(f"{root}/_manifest/version={version}").select("name", "row_count")


def merge_level(folder: str) -> int | None:
    """How often a folder's rows were merged; None for files and for folders that were not published."""
    found = re.search(r"/v=[0-9]+-[0-9a-f]{8}/[^/]+?(?:\.merged([0-9]+))?$", folder)
    return int(found[1] or 0) if found else None


def merged_folders(spark: SparkSession, parts: list[str], prepare: Callable[[DataFrame], DataFrame] | None) -> list[str]:
    """``parts`` after merging as many folders as make a larger one.  The merged ones stay for older versions."""
    level = 0
    while len(full := [part for part in parts if merge_level(part) == level]) >= FOLDERS_PER_MERGE:
        level += 1
        rows = spark.read.parquet(*full)
        larger = f"{parts[-1].split('.merged')[0]}.merged{level}"
        (rows if prepare is None else prepare(rows)).write.parquet(larger)
        parts = [*[part for part in parts if part not in full], larger]
    return parts


def current_version(spark: SparkSession, root: str) -> int:
    """The newest version's number; 0 if nothing was ever published at ``root``."""
    names = child_names(spark, f"{root.rstrip('/')}/_manifest")
    return max([int(name.removeprefix("version=")) for name in names if name.startswith("version=")], default=0)


def published_folders(spark: SparkSession, root: str, version: int | None = None) -> dict[str, list[str]] | None:
    """The folders of each table in a version, by default the newest; None if nothing was ever published at ``root``."""
    version = current_version(spark, root) if version is None else version
    if not version:
        return None
    manifest = spark.read.parquet(f"{root.rstrip('/')}/_manifest/version={version}")
    return {r["name"]: r["folders"] for r in manifest.collect()}  # one row per table


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest published version."""
    return spark.read.parquet(*published_folders(spark, root)[name])
