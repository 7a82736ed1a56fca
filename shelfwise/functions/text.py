"""Text normalisation for product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_whitespace(col: Column) -> Column:
    """Every run of Unicode white space becomes one space; ends trimmed."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def title_letter_runs(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Runs are split at any non-letter, so 't-shirt' gives 'T-Shirt' and
    "men's 3d" gives "Men'S 3D".  Unlike ``initcap``, which only splits at
    spaces, this matches the usual title-case rule for names.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def clean_name(col: Column) -> Column:
    """Collapse white space, trim, then title-case each run of letters."""
    return title_letter_runs(collapse_whitespace(col))
