"""Event ids of stored orders, laid out so that looking up a few does not read them all.

A new sale is ignored if its event id is already an order.  The ids are kept
in a table of their own, sorted by a hash slot: files, row groups and pages
cover narrow ranges of slots, and a lookup reads only those that its own ids
fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 256


def slot(event_id: str) -> Column:
    return F.pmod(F.xxhash64(event_id), F.lit(SLOTS)).cast("int")


def sale_ids(orders: DataFrame) -> DataFrame:
    """``slot`` and ``event_id`` of orders.

    Events have integer ids, so ids of another form, such as the UUIDs of
    older orders, can never be met again and are left out.
    """
    text = F.col("source_event_id")
    ids = orders.where(text.rlike("^(0|-?[1-9][0-9]*)$")).select(text.try_cast("bigint").alias("event_id"))
    return ids.where("event_id is not null").select(slot("event_id").alias("slot"), "event_id")


def sorted_by_slot(ids: DataFrame) -> DataFrame:
    return ids.repartitionByRange("slot").sortWithinPartitions("slot", "event_id")


def ids_like(ids: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``ids`` in the slots of ``wanted(event_id)``: all that can match, and a small part of the rest."""
    slots = sorted(row.slot for row in wanted.select(slot("event_id").alias("slot")).distinct().collect())
    starts = [s for s in slots if s - 1 not in set(slots)]
    ends = [s for s in slots if s + 1 not in set(slots)]
    inside = F.lit(False)
    for start, end in zip(starts, ends):
        inside = inside | F.col("slot").between(start, end)
    return ids.where(inside)
