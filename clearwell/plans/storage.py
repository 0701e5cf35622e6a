"""Storage jobs: feed union, duplicates, reversal and partition rewrites.

Entry points take (spark, tables_dir).  Jobs that change tables write the
new contents under a fresh folder in the shared checkpoint location and
never modify the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.catalogue import FORMAT_TABLES
from clearwell.operators import storage as so
from clearwell.operators.scope import in_scope_flag, scoped_loads
from clearwell.plans.accounts import account_rows
from clearwell.session import checkpoint_root, work_area
from clearwell.sources import store as st
from clearwell.sources.tables import Tables

FACT_TABLES = ("clearing_txns", "chip_records", "batch_close_msgs")


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions of all feeds as one table keyed by feed, load and record.

    They are stored together, so one scan serves all feeds; tables kept apart by
    feed are joined up with :func:`clearwell.operators.storage.union_feeds`.
    """
    txns = Tables(spark, tables_dir).clearing_txns
    first = ["file_code", "load_id", "record_no", "idemen_p00", "imptra_p04"]
    return txns.select(*first, *[c for c in txns.columns if c not in first])


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearing records stored more than once under one load and record number."""
    return so.duplicate_record_report(Tables(spark, tables_dir).clearing_txns)


def _reverse(spark: SparkSession, t: Tables, load_ids: DataFrame) -> DataFrame:
    """Write the tables that hold rows of the loads without them; other tables stand."""
    tables = {name: getattr(t, name) for name in FACT_TABLES}
    report, new_tables = so.reverse_loads(tables, t.load_ledger, load_ids)
    checkpoint_root(spark)
    report = report.checkpoint()
    hit = {r["target_table"] for r in report.filter("rows_deleted > 0").select("target_table").distinct().collect()}
    root = work_area(spark, "reversal")
    for name in hit:
        st.write_state(new_tables[name], root, name)
    return report


def reverse_stored_loads(spark: SparkSession, store_root: str, ledger: DataFrame, load_ids: DataFrame) -> DataFrame:
    """Delete the rows of the given loads from a store that ingest jobs wrote, and report them.

    Only the partitions of these loads are written; all other files stay as they
    are.  Doing it again deletes nothing.
    """
    formats = {FORMAT_TABLES[fmt]: fmt for fmt in ("EXMX", "ACCP", "OTRO", "AX01", "AX02")}
    tables = {
        name: st.read_partitioned(spark, f"{store_root}/{name}", st.layout_schema(fmt))
        for name, fmt in formats.items() if st.is_stored(spark, f"{store_root}/{name}")}
    report, _ = so.reverse_loads(tables, ledger, load_ids)
    checkpoint_root(spark)
    report = report.checkpoint()
    deleted = report.filter("rows_deleted > 0").join(ledger.select("load_id", "session_date"), "load_id")
    for name, rows in tables.items():
        loads = deleted.filter(F.col("target_table") == name)
        if not loads.isEmpty():
            st.write_load_partitions(rows.limit(0), f"{store_root}/{name}", loads)
    return report


def reverse_loads(spark: SparkSession, tables_dir: str, load_ids: list[int] | None = None) -> DataFrame:
    """Delete every stored row of the given loads (default: the failed loads).

    The tables that hold such rows are written anew without them; the
    ledger, exceptions and batches are left as they are.
    """
    t = Tables(spark, tables_dir)
    if load_ids is None:
        ids = t.load_ledger.filter(F.col("status") == "E").select("load_id")
    else:
        ids = spark.createDataFrame([(int(i),) for i in load_ids], "load_id bigint")
    return _reverse(spark, t, ids)


def reverse_session(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None, hour: str | None = None
) -> DataFrame:
    """Reverse every load of a session day (default: the latest), or of one hour of it."""
    t = Tables(spark, tables_dir)
    if day is None:
        day = t.load_ledger.agg(F.max("session_date").alias("d")).first()["d"]
    loads = t.load_ledger.filter(F.col("session_date") == F.lit(day))
    if hour is not None:
        loads = loads.filter(F.col("process_hour") == hour)
    return _reverse(spark, t, loads.select("load_id"))


def processed_txns(t: Tables) -> DataFrame:
    """Every row of the accounts job's loads, with the job's columns where in scope."""
    txns = t.clearing_txns
    cols = txns.columns
    processed = scoped_loads(t.load_ledger, "accounts").select("load_id")
    flagged = in_scope_flag(txns, t.load_ledger, "accounts")
    out_of_scope = flagged.join(processed, "load_id", "left_semi").filter(~F.col("in_scope")).select(*cols)
    enriched = account_rows(t)
    enriched = enriched.withColumns(
        {
            "ctaabo_p48": F.col("new_ctaabo_p48"),
            "filler_p62": F.col("new_filler_p62"),
            "filler_p48": F.col("new_filler_p48"),
        }
    ).select(*cols)
    return out_of_scope.unionByName(enriched)


def rewrite_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearing table after storing the accounts job's columns for its loads.

    Only the processed loads' partitions are written; rows of other loads and
    other columns are unchanged.
    """
    t = Tables(spark, tables_dir)
    processed_rows = processed_txns(t)
    path = f"{work_area(spark, 'store')}/clearing_txns"
    st.write_load_partitions(processed_rows, path)
    stored = spark.read.schema(processed_rows.schema).parquet(path).select(*t.clearing_txns.columns)
    untouched = t.clearing_txns.join(
        scoped_loads(t.load_ledger, "accounts").select("load_id"), "load_id", "left_anti"
    )
    new_table = untouched.unionByName(stored)
    first = ["load_id", "record_no", "ctaabo_p48", "filler_p62", "filler_p48"]
    return new_table.select(*first, *[c for c in new_table.columns if c not in first])
