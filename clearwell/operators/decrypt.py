"""Recovering clear card numbers (decrypt job).

The clear number is a pure function of the encrypted bytes and the session
date, so this is one projection: no join beyond the tiny set of finished
loads, no shuffle of the transactions, and nothing is logged.  Callers may
pass their own cipher as a column function ``decrypt(raw, session_date)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.cipher import decrypt_stand_in
from clearwell.operators.failures import broadcast_by_ledger
from clearwell.operators.scope import scoped_loads

Cipher = Callable[[Column, Column], Column]


def decrypt_card_numbers(
    txns: DataFrame,
    ledger: DataFrame,
    decrypt: Cipher = decrypt_stand_in,
    raw_col: str = "numtar_p02_raw",
    out_col: str = "numtar_p02",
) -> DataFrame:
    """Every stored row with ``numtar_p02`` set from its encrypted bytes.

    Only rows of finished loads of MX, EX and dispute feeds are decrypted;
    all other rows get NULL.  Row count and order of columns are kept, with
    the clear number appended (or replaced when present).
    """
    loads = scoped_loads(ledger, "decrypt").select(
        "load_id", F.lit(True).alias("_decrypt_scope")
    )
    joined = txns.join(broadcast_by_ledger(loads, ledger), "load_id", "left")
    clear = F.when(
        F.col("_decrypt_scope"), decrypt(F.col(raw_col), F.col("session_date"))
    )
    return joined.withColumn(out_col, clear).drop("_decrypt_scope")


def decrypt_rows(rows: DataFrame, decrypt: Cipher = decrypt_stand_in) -> DataFrame:
    """Decrypt rows that carry their own session date (dispute messages)."""
    return rows.withColumn(
        "numtar_p02", decrypt(F.col("numtar_p02_raw"), F.col("session_date"))
    )
