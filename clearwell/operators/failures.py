"""Failing whole loads.

A hard error on any row fails that row's whole load: the job then leaves
every row of the load as it was and reports the load.  Operators never
raise on data; they set a per-row flag, and :func:`fail_loads` spreads it to
the load.

The set of failed loads is tiny (at most one row per load), so it is
materialised once, its size is checked, and it is broadcast back to the
rows; beyond the bound it is joined with a shuffle instead.  This avoids a
window over ``load_id``, which would put a whole (possibly huge) load into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.session import checkpoint_root

MAX_BROADCAST_KEYS = 2_000_000

_ROW_COUNTS: dict[tuple, int] = {}


def row_count(df: DataFrame) -> int:
    """Row count of a (small or stored) frame, counted once per distinct plan and set of files."""
    key = (df.semanticHash(), *sorted(df.inputFiles()))
    if key not in _ROW_COUNTS:
        _ROW_COUNTS[key] = df.count()
    return _ROW_COUNTS[key]


def ledger_rows(ledger: DataFrame) -> int:
    """Row count of a ledger, counted once per distinct plan."""
    return row_count(ledger)


def broadcast_by_ledger(per_load: DataFrame, ledger: DataFrame) -> DataFrame:
    """Broadcast a frame with at most one row per load of ``ledger``.

    Such a frame can never hold more rows than the ledger, so the ledger's
    row count is its proven size bound.
    """
    return F.broadcast(per_load) if ledger_rows(ledger) <= MAX_BROADCAST_KEYS else per_load


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Broadcast ``small`` only when it holds at most ``max_rows`` rows.

    The frame is checkpointed so that counting it and joining it do not compute
    it twice.
    """
    checkpoint_root(small.sparkSession)
    return broadcast_if_at_most(small.checkpoint(), max_rows)


def broadcast_if_at_most(small: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Broadcast ``small`` when a count shows at most ``max_rows`` rows.

    Unlike :func:`bounded_broadcast` nothing is stored, which suits cheap
    frames (metadata) and frames over a stream's micro-batch.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def failed_loads(rows: DataFrame, row_failed: Column, key: str = "load_id") -> DataFrame:
    """Distinct keys of loads with at least one failing row."""
    return rows.filter(F.coalesce(row_failed, F.lit(False))).select(key).distinct()


def fail_loads(
    rows: DataFrame,
    row_failed: Column,
    out_col: str = "load_failed",
    key: str = "load_id",
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out_col``: True on every row of a load where any row fails.

    With the ledger given, the failed loads are a subset of its loads, so
    the ledger's row count bounds the broadcast without computing the set
    first; otherwise the set itself is counted.
    The set reads only the columns that its lookups need.
    """
    return mark_failed(rows, failed_loads(rows, row_failed, key), ledger, out_col, key)


def mark_failed(
    rows: DataFrame,
    failed: DataFrame,
    ledger: DataFrame | None = None,
    out_col: str = "load_failed",
    key: str = "load_id",
) -> DataFrame:
    """Adds ``out_col``: True on every row whose load is in ``failed`` (distinct keys)."""
    failed = failed.withColumn("_failed", F.lit(True))
    if ledger is not None:
        failed = broadcast_by_ledger(failed, ledger)
    else:
        failed = bounded_broadcast(failed)
    return (
        rows.join(failed, key, "left")
        .withColumn(out_col, F.coalesce(F.col("_failed"), F.lit(False)))
        .drop("_failed")
    )
