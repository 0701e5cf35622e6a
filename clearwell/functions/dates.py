"""Date and slot helpers.

A slot is one (session_date, process_hour) pair; the hour is two-digit text.
Record dates are carried as ``yyMMdd`` text whose century follows the
two-digit-year rule of the clearing files: 00-49 are 2000-2049 and 50-99 are
1950-1999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yymmdd_to_date(c: str | Column) -> Column:
    """``yyMMdd`` text to a date; NULL when not six digits or not a real day."""
    s = _col(c)
    yy = F.substring(s, 1, 2).cast("int")
    century = F.when(yy < 50, F.lit("20")).otherwise(F.lit("19"))
    full = F.concat(century, s)
    return F.when(s.rlike("^[0-9]{6}$"), F.try_to_date(full, "yyyyMMdd"))


def slot_start(session_date: str | Column, process_hour: str | Column) -> Column:
    """Start of a slot as a timestamp without zone."""
    return F.make_timestamp_ntz(
        F.year(_col(session_date)),
        F.month(_col(session_date)),
        F.dayofmonth(_col(session_date)),
        _col(process_hour).cast("int"),
        F.lit(0),
        F.lit(0),
    )


def slot_end(session_date: str | Column, process_hour: str | Column) -> Column:
    """End of a slot (its start plus one hour)."""
    return slot_start(session_date, process_hour) + F.expr("INTERVAL 1 HOUR")


def hour_text(hour: Column) -> Column:
    """Hour number 0-23 as two-digit text."""
    return F.lpad(hour.cast("string"), 2, "0")


def previous_slot_of(ts: str | Column) -> tuple[Column, Column]:
    """(slot_date, slot_hour) of the last complete hour before ``ts``."""
    prev = F.date_trunc("hour", _col(ts).cast("timestamp_ntz")) - F.expr("INTERVAL 1 HOUR")
    return F.to_date(prev), hour_text(F.hour(prev))


def utc_wall_clock(ts: str | Column, session_time_zone: str) -> Column:
    """A zoned timestamp as its UTC wall-clock time (timestamp without zone).

    Casting a zoned timestamp to one without zone uses the session's time
    zone; shifting it first makes the result the UTC wall clock whatever the
    session's zone is.
    """
    return F.to_utc_timestamp(_col(ts), session_time_zone).cast("timestamp_ntz")
