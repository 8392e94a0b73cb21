"""URL slugs and name clean-up as Column expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SLUG = 120


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database: each such character maps to its base
    letter, which is what decomposing and dropping combining marks gives.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x1F00):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not ("\u0300" <= c <= "\u036f"))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTS_FROM, ACCENTS_TO = _accent_table()


def strip_accents(c: Column) -> Column:
    return F.regexp_replace(F.translate(c, ACCENTS_FROM, ACCENTS_TO), "[\u0300-\u036f]", "")


def slugify(c: Column, max_len: int = MAX_SLUG, empty: str = "product") -> Column:
    """Lower-case, strip accents, runs outside [a-z0-9] to '-', trim dashes, cut."""
    s = F.regexp_replace(strip_accents(F.lower(c)), r"[^a-z0-9]+", "-")
    s = F.substring(F.regexp_replace(s, r"^-+|-+$", ""), 1, max_len)
    return F.when(F.coalesce(s, F.lit("")) == "", F.lit(empty)).otherwise(s)


# Colour phrases shortened in supplier page slugs, applied in this order.
SLUG_ABBREVIATIONS = [
    ("liquid metal silver", "lms"),
    ("liquid metal", "lm"),
    ("black satin", "blks"),
    ("see thru black", "stblk"),
    ("vintage black", "vb"),
    ("snow white", "sw"),
    ("reindeer blue", "rdb"),
    ("charcoal metallic satin", "chms"),
    ("black turquoise burst", "btb"),
    ("purple natural fade", "pnf"),
]


def guess_slug(name: Column, abbreviations=SLUG_ABBREVIATIONS, tokens: int = 4) -> Column:
    s = F.lower(name)
    s = F.replace(F.replace(s, F.lit("original "), F.lit("")), F.lit("series"), F.lit(""))
    for long, short in abbreviations:
        s = F.replace(s, F.lit(long), F.lit(short))
    words = F.filter(F.split(s, r"\s+"), lambda w: w != "")
    s = F.array_join(F.slice(words, 1, tokens), "-")
    s = F.regexp_replace(F.regexp_replace(s, r"[^a-z0-9-]", ""), r"-+", "-")
    return F.when(F.length(s) > 3, s)
