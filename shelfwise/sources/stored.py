"""Tables and folders that a job may find or not, and files of which only some have to change."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None if the path does not exist.

    Any other failure, such as a folder without readable files, is raised, so
    that no job mistakes a damaged table for a missing one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []


def rename_unless_taken(spark: SparkSession, folder: str, name: str) -> bool:
    """Rename a folder within its parent in one step; False if another has the name already.

    Safe against writers at the same time on file systems that rename
    atomically, such as HDFS.
    """
    fs = spark._jvm.org.apache.hadoop.fs
    parent = folder.rsplit("/", 1)[0]
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    try:
        fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration()).rename(
            fs.Path(folder), fs.Path(f"{parent}/{name}"), options)
    except Exception:
        if name not in child_names(spark, parent):
            raise
        return False
    return True


SCHEME_AND_HOST = "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def plain_path(path: str) -> str:
    """A path without its scheme and host, which Spark writes in several ways."""
    return re.sub(SCHEME_AND_HOST, "", path)


def file_paths(table: DataFrame) -> list[str]:
    """The files of a stored table, as paths that can be read again (Spark lists them URL-encoded)."""
    return [unquote(f) for f in table.inputFiles()]


def split_by_keys(table: DataFrame, folders: list[str], keys: DataFrame) -> tuple[list[str], list[str]]:
    """The files of a stored table that hold rows with one of ``keys``, and the folders and files that hold none.

    Only file names reach the Spark driver.
    """
    found = (table.select(*keys.columns, "_metadata.file_path").join(keys, keys.columns, "left_semi")
             .select("file_path").distinct().collect())
    hit = {plain_path(unquote(row.file_path)) for row in found}
    changed, others = [], []
    files = file_paths(table)
    for folder in folders:
        place = plain_path(folder)
        own = [f for f in files if plain_path(f) == place or plain_path(f).startswith(place + "/")]
        if hit.isdisjoint(map(plain_path, own)):
            others.append(folder)
        else:
            changed += [f for f in own if plain_path(f) in hit]
            others += [f for f in own if plain_path(f) not in hit]
    return changed, others
