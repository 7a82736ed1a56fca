"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits with an optional fraction
# (or a fraction alone), optional exponent.  'inf', '12d' and '1,299.00' fail.
FINITE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def is_number(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(FINITE_NUMBER), F.lit(False))


def to_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """The number's value, or null when the text is not a finite number."""
    return F.when(is_number(text), F.trim(text).try_cast(f"decimal({precision},{scale})"))


def to_integral(text: Column) -> Column:
    """The number truncated to a bigint, or null when not a number."""
    return F.when(is_number(text), F.trim(text).try_cast("decimal(38,10)").try_cast("bigint"))


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """total / count in decimal places, rounded half away from zero once, from the exact whole numbers.

    ``total`` is a whole number of the smallest unit, e.g. cents for two places.
    """
    half_up = F.floor((F.abs(total) * 2 + count) / (count * 2)).cast("decimal(38,0)")
    exact = F.when(F.abs(total) * 2 + count < half_up * count * 2, half_up - 1).otherwise(half_up)
    return (F.signum(total).cast("decimal(1,0)") * exact).cast("decimal(38,0)") / F.lit(10 ** places).cast("decimal(10,0)")


def is_integral(text: Column) -> Column:
    value = F.trim(text).try_cast("decimal(38,10)")
    return is_number(text) & F.coalesce(value == F.floor(value), F.lit(False))
