"""Column helpers for fixed-width text fields.

The clearing records keep codes as fixed-width text with leading zeros, use
1-based character positions, and treat a blank field as missing.  These
helpers state those rules once so every operator applies them the same way,
and all of them stay inside Spark's built-in expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chars(c: str | Column, pos: int, length: int = 1) -> Column:
    """Characters ``pos .. pos+length-1`` (1-based); NULL when past the end.

    Spark's ``substring`` returns ``''`` past the end of a string, while the
    records' rules treat a missing part as NULL.
    """
    return F.nullif(F.substring(col_(c), pos, length), F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """Trailing blanks removed; an all-blank or empty value becomes NULL."""
    return F.nullif(F.rtrim(col_(c)), F.lit(""))


def rtrim_key(c: str | Column) -> Column:
    """Join key that ignores trailing blanks, as fixed-width CHAR keys do."""
    return F.rtrim(col_(c))


def is_digits(c: str | Column) -> Column:
    """True when the value is one or more ASCII digits only."""
    return col_(c).rlike("^[0-9]+$")


def pad_left(c: str | Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; a longer value is cut to its first ``width``
    characters (Spark's ``lpad`` does both)."""
    return F.lpad(col_(c), width, fill)


def pad_right(c: str | Column, width: int, fill: str = " ") -> Column:
    return F.rpad(col_(c), width, fill)


def number_text(c: str | Column) -> Column:
    """A decimal printed the way the settlement tag expects it.

    Trailing fractional zeros and a bare point are dropped and a leading
    ``0`` before the point is omitted: 16.00 -> ``16``, 0.50 -> ``.5``,
    12.50 -> ``12.5``, 0 -> ``0``.
    """
    s = col_(c).cast("string")
    frac_trimmed = F.when(
        s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")
    ).otherwise(s)
    no_lead = F.regexp_replace(frac_trimmed, "^(-?)0\\.", "$1.")
    return F.when(no_lead == "", F.lit("0")).otherwise(no_lead)


def join_parts(*parts: Column) -> Column:
    """Concatenate parts, skipping NULL parts (they vanish and shift the rest)."""
    return F.concat_ws("", *parts)
