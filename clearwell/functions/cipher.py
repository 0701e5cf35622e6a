"""Card-number cipher as a Spark column expression.

Stored records carry the card number as 19 encrypted bytes.  The production
cipher is supplied by the caller; this module provides the stand-in the
stored data uses, written with built-in higher-order functions so it runs
inside the JVM without a Python worker:

    key byte k_i = (37 * D + 11 * M + 101 * i + 59) mod 256,  i = 0..18

for day D and month M of the session date; clear byte i = raw byte i XOR k_i.
The clear bytes are read as characters and trailing blanks are removed.

Clear card numbers are never logged: these functions only build expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD_BYTES = 19


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stand_in_key_byte(session_date: Column, i: Column) -> Column:
    """Key byte i of the stand-in cipher for the session date."""
    return (
        F.lit(37) * F.dayofmonth(session_date)
        + F.lit(11) * F.month(session_date)
        + F.lit(101) * i
        + F.lit(59)
    ) % F.lit(256)


def byte_at(raw: Column, i: Column) -> Column:
    """Unsigned value of byte ``i`` (0-based) of a binary column."""
    return F.conv(F.hex(F.substring(raw, i + 1, 1)), 16, 10).cast("int")


def decrypt_stand_in(raw: str | Column, session_date: str | Column) -> Column:
    """Clear card number from the 19 encrypted bytes and the session date.

    NULL raw bytes give NULL.  Trailing blanks are removed.  The bytes are
    decoded once as Latin-1, where each byte is one character, so a byte's
    value is its character's code.
    """
    raw_c = _col(raw)
    day = _col(session_date)
    # Split into characters once; the lambda then only XORs each code.
    codes = F.split(F.decode(raw_c, "ISO-8859-1"), "")
    chars = F.transform(
        codes, lambda c, i: F.char(F.ascii(c).bitwiseXOR(stand_in_key_byte(day, i)))
    )
    clear = F.rtrim(F.array_join(chars, ""))
    return F.when(raw_c.isNotNull(), clear)


def encrypt_stand_in(clear: str | Column, session_date: str | Column) -> Column:
    """Inverse of :func:`decrypt_stand_in`: blank-padded digits to 19 bytes.

    Used to build test rows and to check round trips.
    """
    text = F.rpad(_col(clear), CARD_BYTES, " ")
    day = _col(session_date)
    hexes = F.transform(
        F.sequence(F.lit(0), F.lit(CARD_BYTES - 1)),
        lambda i: F.lpad(
            F.hex(F.ascii(F.substring(text, i + 1, 1)).bitwiseXOR(stand_in_key_byte(day, i))),
            2,
            "0",
        ),
    )
    return F.when(_col(clear).isNotNull(), F.unhex(F.array_join(hexes, "")))
