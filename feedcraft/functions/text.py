"""Column helpers for text cells.

All helpers are built-in Spark expressions so they stay inside whole-stage
codegen. ``(?U)`` makes ``\\s`` Unicode-aware, so NBSP counts as whitespace.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value" in supplier files and spec sheets.
PLACEHOLDERS = ["", "N/A", "-", "—", "TBA", "null"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace, NBSP included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Trim and turn every inner whitespace run into one space."""
    return F.regexp_replace(strip_ws(c), r"(?U)\s+", " ")


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def trimmed_or_null(c: Column) -> Column:
    """Trimmed text, NULL when blank."""
    return blank_to_null(strip_ws(c))


def null_placeholders(c: Column) -> Column:
    return F.when(c.isin(PLACEHOLDERS), F.lit(None).cast("string")).otherwise(c)


def clean_name(c: Column) -> Column:
    """Trim, collapse whitespace, ';' to ',' and blank placeholder values."""
    cleaned = collapse_ws(c)
    return F.when(cleaned.isin(PLACEHOLDERS), F.lit(None).cast("string")).otherwise(
        F.translate(cleaned, ";", ",")
    )


def clean_cell(c: Column) -> Column:
    """Trim and collapse whitespace; placeholders become NULL."""
    return null_placeholders(collapse_ws(c))


def contains_any(c: Column, needles: list[str]) -> Column:
    """True when ``c`` contains any of the plain substrings; false when it is NULL.

    One pattern holds all substrings, so ``c``, often cleaned from a raw cell, is worked out once and not once for each.
    """
    if not needles:
        return F.lit(False)
    return F.coalesce(c.rlike("|".join(re.escape(n) for n in needles)), F.lit(False))


def first_digits(c: Column) -> Column:
    """First run of ASCII digits as BIGINT, else 0."""
    digits = F.nullif(F.regexp_extract(c, r"[0-9]+", 0), F.lit(""))
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))
