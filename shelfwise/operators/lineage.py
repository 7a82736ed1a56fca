"""Cutting long lineages at stage boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a stage's result to the shared checkpoint folder and cut its lineage.

    A stage that is reused several times (per event type, per id
    assignment, per output) is computed once; plans stay small; and a lost
    executor only recomputes from the last stage boundary.  The folder is the
    session's ``spark.checkpoint.dir``.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
