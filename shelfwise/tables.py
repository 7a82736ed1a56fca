"""Named access to the retail tables.

A ``Tables`` wraps a directory holding ``<name>.parquet`` for each table, a
directory to which a job published its tables (the newest version is read),
or a mapping of table name to DataFrame (used by streaming micro-batches and
by tests).  Tables are read lazily, so Catalyst prunes
columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import apply_required_conf
from shelfwise.sources.stored import child_names, read_if_present
from shelfwise.sources.versioned import current_version, published_folders

DIMENSIONS = ("brands", "categories", "colours", "sizes", "genders", "stores")
STAGING = DIMENSIONS + ("products", "stock_levels", "store_orders", "order_lines")
RAW = ("product_feed", "event_log")


class Tables:
    """Lazy, name-addressed access to one set of retail tables."""

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame]):
        self.spark = spark
        apply_required_conf(spark)
        self.path: str | None = source.rstrip("/") if isinstance(source, str) else None
        self._given: dict[str, DataFrame] = {} if isinstance(source, str) else dict(source)
        self._read: dict[str, DataFrame] = {}
        # The version read, 0 for plain tables.
        self.version = 0 if self.path is None else current_version(spark, self.path)
        self._published = published_folders(spark, self.path, self.version) if self.version else None

    @property
    def is_published(self) -> bool:
        """Whether the folder holds published versions rather than plain tables."""
        return self._published is not None

    def folders(self, name: str) -> list[str]:
        """Where a table's files lie; none for a table given as a DataFrame, or one that was never published."""
        if self.path is None or name in self._given:
            return []
        return [f"{self.path}/{name}.parquet"] if self._published is None else self._published.get(name, [])

    def names(self) -> list[str]:
        """All tables of a published version, or the staging tables of a plain folder, and those given as DataFrames."""
        if self._published is not None:
            stored = set(self._published)
        else:
            stored = set() if self.path is None else {f"{name}.parquet" for name in STAGING} & set(child_names(self.spark, self.path))
        return sorted({name.removesuffix(".parquet") for name in stored} | set(self._given))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._read:
            folders = self.folders(name)
            if not folders:
                raise KeyError(f"table {name!r} was not supplied")
            self._read[name] = self.spark.read.parquet(*folders)
        return self._read[name]

    def get(self, name: str) -> DataFrame | None:
        """A table, or None if there is none of that name."""
        if name in self._given or self.is_published:
            return self[name] if name in self._given or self.folders(name) else None
        return None if self.path is None else read_if_present(self.spark, self.folders(name)[0])

    def kept_with(self, name: str, *sources: str) -> DataFrame | None:
        """A published table that is kept up to date with ``sources``; None without one, or if a source was replaced here."""
        current = self.is_published and all(self.folders(source) for source in sources)
        return self.get(name) if current else None

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given DataFrames."""
        copy = Tables(self.spark, {**self._given, **frames})
        copy.path, copy.version, copy._published, copy._read = self.path, self.version, self._published, dict(self._read)
        return copy

    def dim(self, name: str) -> DataFrame:
        """A dimension table.  Spark broadcasts it while it is small, and shuffles once it is not."""
        return self[name]


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a Tables, a directory path or a mapping of DataFrames."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
