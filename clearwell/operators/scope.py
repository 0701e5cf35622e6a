"""Which loads and which rows each enrichment job processes.

A job processes the loads of its feeds (the job scope in
:mod:`clearwell.catalogue`) that finished loading (status ``F``; batch opening
takes any status), and within those loads only the rows its rule selects.
Everything here is a filter or a join against the selected loads, which
are broadcast (their count is bounded by the ledger's), so the transactions
are never shuffled to find their scope.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.catalogue import DECRYPT_FEED_PREFIXES, JOBS, JOBS_ANY_STATUS, job_scope
from clearwell.functions.text import chars
from clearwell.operators.failures import broadcast_by_ledger

LOAD_COLUMNS = ["load_id", "file_code", "session_date", "process_hour"]


def decrypt_feed(file_code: Column) -> Column:
    """True for feeds whose card numbers are decrypted (MX, EX and dispute feeds)."""
    cond = F.lit(False)
    for prefix in DECRYPT_FEED_PREFIXES:
        cond = cond | file_code.startswith(prefix)
    return cond


def _restrict_to_slots(loads: DataFrame, slots: DataFrame | None) -> DataFrame:
    if slots is None:
        return loads
    keys = slots.select("session_date", "process_hour").distinct()
    return loads.join(keys, ["session_date", "process_hour"], "left_semi")


def scoped_loads(ledger: DataFrame, job: str, slots: DataFrame | None = None) -> DataFrame:
    """Loads a job selects, with the job's lot, MTI set and touched flag."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {JOBS}")
    loads = ledger
    if job not in JOBS_ANY_STATUS:
        loads = loads.filter(F.col("status") == "F")
    loads = _restrict_to_slots(loads, slots)
    if job == "decrypt":
        return loads.filter(decrypt_feed(F.col("file_code"))).select(
            *LOAD_COLUMNS,
            F.lit(None).cast("string").alias("lot"),
            F.lit(None).cast("array<int>").alias("mti_set"),
            F.lit(True).alias("touched"),
        )
    scope = F.broadcast(job_scope(ledger.sparkSession, job).drop("job"))
    return loads.select(*LOAD_COLUMNS).join(scope, "file_code", "inner").select(
        *LOAD_COLUMNS, "lot", "mti_set", "touched"
    )


def select_loads(ledger: DataFrame, job: str, slots: DataFrame | None = None) -> DataFrame:
    """Loads of the given slots (all slots when None) that ``job`` must process.

    Feeds a job selects without a rule for them are included.
    """
    return scoped_loads(ledger, job, slots).select(*LOAD_COLUMNS)


def row_rule(job: str) -> Column:
    """Row predicate of a job over a transaction joined to its scoped load."""
    mti = F.col("idemen_p00")
    in_set = F.coalesce(F.array_contains(F.col("mti_set"), mti), F.lit(False))
    if job == "accounts":
        rule = in_set
    elif job == "interchange":
        rule = F.col("inlote_p29") == F.col("lot")
    elif job == "loyalty":
        rule = in_set & (F.col("indpre_p48") == "04") & (chars("filler_p48", 11) == "2")
    elif job == "open_batches":
        rule = in_set & (chars("numgui_p48", 5) == "1")
    elif job in ("device", "decrypt"):
        rule = F.lit(True)
    else:
        raise ValueError(f"unknown job {job!r}")
    return F.col("touched") & F.coalesce(rule, F.lit(False))


def job_rows(
    txns: DataFrame,
    ledger: DataFrame,
    job: str,
    slots: DataFrame | None = None,
    load_slot: bool = False,
) -> DataFrame:
    """Stored rows a job touches, all columns.

    Repeated stored rows stay repeated.  The join is on ``load_id`` against
    the small set of selected loads.  With ``load_slot`` the load's own
    session date and hour (from the ledger) are added as ``load_date`` and
    ``load_hour``.
    """
    cols = ["load_id", "lot", "mti_set", "touched"]
    scoped = scoped_loads(ledger, job, slots)
    if load_slot:
        scoped = scoped.withColumnsRenamed({"session_date": "load_date", "process_hour": "load_hour"})
        cols += ["load_date", "load_hour"]
    joined = txns.join(broadcast_by_ledger(scoped.select(*cols), ledger), "load_id", "inner")
    return joined.filter(row_rule(job)).drop("lot", "mti_set", "touched")


def untouched_rows(txns: DataFrame, ledger: DataFrame, job: str, slots: DataFrame | None = None) -> DataFrame:
    """Stored rows of a job's loads that the job does not touch, all columns."""
    loads = scoped_loads(ledger, job, slots).select("load_id", "lot", "mti_set", "touched")
    joined = txns.join(broadcast_by_ledger(loads, ledger), "load_id", "inner")
    return joined.filter(~row_rule(job)).drop("lot", "mti_set", "touched")


def in_scope_flag(txns: DataFrame, ledger: DataFrame, job: str, name: str = "in_scope") -> DataFrame:
    """All stored rows, with a boolean column saying whether ``job`` touches it."""
    loads = scoped_loads(ledger, job).select("load_id", "lot", "mti_set", "touched")
    joined = txns.join(broadcast_by_ledger(loads, ledger), "load_id", "left")
    flag = F.coalesce(row_rule(job), F.lit(False))
    return joined.withColumn(name, flag).drop("lot", "mti_set", "touched")


def filter_job_rows(txns: DataFrame, ledger: DataFrame, jobs: list[str]) -> DataFrame:
    """(job, load_id, record_no, file_code) of every stored row each job touches.

    The jobs' loads are joined together, so the rows are read once however
    many jobs are asked for.
    """
    loads = reduce(DataFrame.unionByName, [
        scoped_loads(ledger, job).select("load_id", "lot", "mti_set", "touched", F.lit(job).alias("job"))
        for job in jobs
    ])
    rule = reduce(Column.__or__, [(F.col("job") == job) & row_rule(job) for job in jobs])
    joined = txns.join(broadcast_by_ledger(loads, ledger), "load_id", "inner")
    return joined.filter(rule).select("job", "load_id", "record_no", "file_code")
