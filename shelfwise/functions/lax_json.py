"""Typed reads of loosely typed JSON event fields.

Event producers send numbers as JSON integers, as floats with a zero
fraction (2.0) or as strings ("5").  Parsing messages to VARIANT keeps each
leaf's JSON type, so an integer rule can accept 2.0 and "5" but reject 2.5
and "2.5", and a missing key can be told from an explicit null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.numbers import FINITE_NUMBER, SIGNED_INTEGER

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")

# ISO 8601 date and time, 'T' or space between, optional fraction and offset.
ISO_TIMESTAMP = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                 r"([Zz]|[+-][0-9]{2}:?[0-9]{2})?$")


def field(doc: Column, path: str) -> Column:
    """The leaf at a JSON path as VARIANT: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(doc, path, "variant")


def kind(leaf: Column) -> Column:
    return F.schema_of_variant(leaf)


def is_present(leaf: Column) -> Column:
    """The key exists (its value may be JSON null)."""
    return leaf.isNotNull()


def has_value(leaf: Column) -> Column:
    """The key exists and is not JSON null."""
    return leaf.isNotNull() & ~F.is_variant_null(leaf)


def _text(leaf: Column) -> Column:
    """The leaf's text form: a string as itself, a number as written (VARIANT keeps
    2.0 as the integer 2 and 2.5 as 2.5), anything else as JSON text."""
    return F.trim(F.try_variant_get(leaf, "$", "string"))


def _is_numeric(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS) | k.isin(*FLOAT_KINDS) | k.startswith("DECIMAL")


# Unix times beyond this many seconds (year 2603) are milliseconds.
LARGEST_SECONDS = 20_000_000_000
# Timestamps lie in the years 1 to 9999; other Unix times are no timestamps.
FIRST_SECOND, END_SECOND = -62135596800, 253402300800


def listed_json(text: Column) -> Column:
    """The text as the first of two list elements, as VARIANT: the parser would stop after the text's first value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))


def only_value(listed: Column) -> Column:
    """The one JSON value that the whole text held, as VARIANT; null if it held anything else or more.

    ``listed`` is a column of ``listed_json``, so that each text is parsed once.
    """
    whole = ((F.try_variant_get(listed, "$[1]", "string") == "end") & F.variant_get(listed, "$[2]", "variant").isNull())
    return F.when(F.coalesce(whole, F.lit(False)), F.variant_get(listed, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """``only_value`` of a text, for a few texts: it is parsed again for each check."""
    return only_value(listed_json(text))


def lax_int(leaf: Column) -> Column:
    """An integer from a JSON integer, a float with zero fraction, or a signed-integer string."""
    text = _text(leaf)
    number = text.try_cast("decimal(38,10)")  # also reads 1.0E7, the text form of 1e7
    return (F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))
            .when(text.rlike(FINITE_NUMBER) & (kind(leaf) != "STRING") & (number == F.floor(number)),
                  number.try_cast("bigint")))


def lax_decimal(leaf: Column, precision: int = 24, scale: int = 10) -> Column:
    """A number (or numeric string) rounded half up to ``scale`` places."""
    text = _text(leaf)
    return F.when(text.rlike(FINITE_NUMBER), text.try_cast(f"decimal({precision},{scale})"))


def lax_timestamp(leaf: Column) -> Column:
    """ISO 8601 text (no offset means UTC) or Unix time in seconds or milliseconds (a number or numeric text)."""
    text = _text(leaf)
    number = text.try_cast("decimal(27,9)")
    unit = F.when(F.abs(number) > LARGEST_SECONDS, Decimal("0.001")).otherwise(Decimal("1.000"))
    seconds = (number * unit).try_cast("decimal(20,6)")
    return (F.when(text.rlike(ISO_TIMESTAMP), F.upper(text).try_cast("timestamp"))
            .when((seconds >= FIRST_SECOND) & (seconds < END_SECOND), F.timestamp_seconds(seconds)))


def lax_string(leaf: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(leaf) == "STRING", F.try_variant_get(leaf, "$", "string"))
