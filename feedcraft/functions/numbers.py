"""Column helpers that parse quantities and prices from supplier text.

Money is DECIMAL(15,4) inside and rounded half-up to cents; no binary floats
touch prices. Quantities are BIGINT truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcraft.functions.text import strip_ws

MONEY = "decimal(15,4)"
# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_quantity(c: Column) -> Column:
    """Trimmed text read as a number and truncated toward zero; blank or invalid 0."""
    return F.coalesce(quantity_or_null(c), F.lit(0).cast("bigint"))


def quantity_or_null(c: Column) -> Column:
    """Like :func:`parse_quantity` but NULL when the text does not parse."""
    t = strip_ws(c)
    as_num = F.when(t.rlike(NUMBER_RE), t.try_cast("double"))
    return F.when(as_num.isNotNull(), as_num.try_cast("bigint"))


def quantity_valid(c: Column) -> Column:
    return F.coalesce(quantity_or_null(c).isNotNull(), F.lit(False))


def price_text(c: Column, decimal_sep: str | None = None) -> Column:
    """Price text with spaces, NBSP and euro signs removed and '.' as decimal point.

    With ``decimal_sep=None`` a comma is the decimal point only when the text
    has no point; with ``','`` every comma is the point and points are dropped.
    """
    t = F.regexp_replace(c, r"(?U)[\s€]", "")
    if decimal_sep == ",":
        return F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")
    if decimal_sep == ".":
        return t
    return F.when(t.contains(",") & ~t.contains(".") & (F.length(t) - F.length(F.regexp_replace(t, ",", "")) == 1),
                  F.translate(t, ",", ".")).otherwise(t)


def parse_price(c: Column, decimal_sep: str | None = None) -> Column:
    """Round mode: parse, round half-up to 2 places, invalid NULL."""
    t = price_text(c, decimal_sep)
    dec = F.when(t.rlike(NUMBER_RE), t.try_cast("decimal(30,8)"))
    return F.round(dec, 2).try_cast(MONEY)


def price_prefix(c: Column) -> Column:
    """Prefix mode: the leading numeric part of the text, else 0."""
    t = strip_ws(c)
    lead = F.regexp_extract(t, r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", 0)
    return F.coalesce(F.nullif(lead, F.lit("")).try_cast("decimal(30,8)").try_cast(MONEY),
                      F.lit(0).cast(MONEY))


def format_price(c: Column, decimal_sep: str | None = None) -> Column:
    """Format mode: 2-place text of the rounded value; invalid text passes through."""
    dec = parse_price(c, decimal_sep)
    return F.when(dec.isNotNull(), dec.cast("decimal(15,2)").cast("string")).otherwise(c)


def round_money(c: Column) -> Column:
    return F.round(c, 2).try_cast(MONEY)
