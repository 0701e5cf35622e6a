"""Ingest: landed files to stored tables, with the load ledger kept in step.

For a set of landed files the job registers each file's load in the ledger
(get-or-create), cuts the files into fixed-length records, decodes each
format, quarantines rejected records (path and record number only: records
hold card data), replaces the loads' partitions in the format's table, and
sets each load's status to ``F`` (no rejected record) or ``E``.  Unknown
feeds are rejected without a ledger row.

The per-file outcome is one row per distinct path:
``records`` = full records (length div record size), ``rejected`` = short
trailing piece plus full records with a bad amount, ``loaded`` = full records
that are not rejected, and ``status`` ``F``, ``E`` or ``R`` (unknown feed).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.catalogue import FEED_FORMATS, FORMAT_TABLES
from clearwell.operators import ledger as lg
from clearwell.operators.decrypt import decrypt_rows
from clearwell.operators.failures import broadcast_if_at_most
from clearwell.operators.storage import replace_loads
from clearwell.session import checkpoint_root, work_area
from clearwell.sources import decode as dec
from clearwell.sources import store as st
from clearwell.sources.fixed_records import DEFAULT_RANGE_BYTES, read_landing_listing, read_landing_records
from clearwell.sources.landing import files_with_format, read_fixed_records as read_records_op
from clearwell.sources.landing import resolve_feeds as resolve_feeds_op
from clearwell.functions.dates import utc_wall_clock
from clearwell.sources.tables import Tables

FORMATS = ("EXMX", "ACCP", "OTRO", "AX01", "AX02")
OUTCOME_COLUMNS = [
    "path", "file_code", "session_date", "process_hour", "format", "records", "loaded",
    "rejected", "status",
]
STAMPS = ("load_id", "file_code", "session_date", "process_hour")


@dataclass
class IngestRun:
    outcomes: DataFrame
    ledger_path: str
    table_paths: dict[str, str] = field(default_factory=dict)
    quarantine_path: str = ""


def record_rejected():
    """Per raw record: short piece, or an amount that is neither blank nor digits.

    Needs the record's Latin-1 text (see :func:`with_text`).
    """
    cond = F.col("short")
    for fmt in FORMATS:
        cond = cond | ((F.col("format") == fmt) & ~F.col("short") & dec.bad_amount(fmt))
    return cond


def with_text(records: DataFrame) -> DataFrame:
    return records.withColumn(dec.TEXT, dec.record_text())


def file_outcomes(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per distinct path: records, loaded, rejected and status."""
    per_file = with_text(records).groupBy("path").agg(
        F.count_if(record_rejected()).alias("_rejected"), F.count_if("short").alias("_short")
    )
    size = F.col("record_size")
    n_records = F.floor(F.col("length") / size).cast("bigint")
    joined = files.join(per_file, "path", "left")
    rejected = F.coalesce(F.col("_rejected"), F.lit(0)).cast("bigint")
    known = F.col("format").isNotNull()
    return joined.select(
        "path", "file_code", "session_date", "process_hour", "format",
        F.when(known, n_records).alias("records"),
        F.when(known, n_records - rejected + F.coalesce("_short", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("loaded"),
        F.when(known, rejected).alias("rejected"),
        F.when(~known, F.lit("R")).when(rejected == 0, F.lit("F")).otherwise(F.lit("E")).alias("status"),
    )


def with_rows_of(files: DataFrame | None, rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with those that the given files (path, load_id) have in the table stored at ``path``."""
    if files is None or not st.is_stored(rows.sparkSession, path):
        return rows
    stored = st.read_partitioned(rows.sparkSession, path, rows.schema)
    kept = stored.join(broadcast_if_at_most(files.select("path", "load_id")), ["path", "load_id"], "left_semi")
    # Held apart from the table, which is about to be written.
    return rows.unionByName(kept.select(*rows.columns).checkpoint())


def run_ingest(
    spark: SparkSession,
    landed: DataFrame,
    ledger: DataFrame,
    store_root: str,
    now: dt.datetime,
    loads_filter: DataFrame | None = None,
    records: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> IngestRun:
    """Load the landed files (optionally only those of given triples) into the store.

    A load's stored rows are replaced by those of the files given.  ``earlier`` are
    outcomes of files that were loaded before and still stand; those of the same
    loads keep their rows and count towards the loads' status.

    ``landed`` is the landing listing (path, modification_time, length and,
    unless ``records`` is given, content).  ``records`` are the files'
    fixed-length records when they were read separately, e.g. by byte
    ranges with :func:`clearwell.sources.fixed_records.read_landing_records`.
    """
    checkpoint_root(spark)
    files = files_with_format(landed)
    if loads_filter is not None:
        files = files.join(loads_filter.select(*lg.TRIPLE).distinct(), lg.TRIPLE, "left_semi")
    if records is None:
        records = read_records_op(files.select("path", "modification_time", "length", "content"))
        files = files.drop("content")
    else:
        records = records.join(files.select("path", "file_code", "session_date", "process_hour", "format"), "path", "inner")
        files = files.drop("content") if "content" in files.columns else files
    files = files.persist()
    known = files.filter(F.col("format").isNotNull())
    new_ledger = lg.register_loads(ledger, known.select(*lg.TRIPLE), now)
    new_ledger = new_ledger.checkpoint()
    load_of_path = known.select("path", *lg.TRIPLE).join(
        new_ledger.select("load_id", *lg.TRIPLE), lg.TRIPLE, "inner"
    ).select("path", "session_date", "file_code", "load_id")
    loads = load_of_path.select("session_date", "load_id", "file_code")

    records = records.join(load_of_path.select("path", "load_id"), "path", "inner").persist()

    others = None
    if earlier is not None:
        others = earlier.join(files.select("path"), "path", "left_anti").join(new_ledger.select("load_id", *lg.TRIPLE), lg.TRIPLE)
        others = others.join(loads.select("load_id").distinct(), "load_id", "left_semi").select("path", "load_id", "status").checkpoint()
        others = None if others.isEmpty() else others

    run = IngestRun(outcomes=None, ledger_path="")
    for fmt in FORMATS:
        decoded = dec.decode_records(records, fmt, keep=STAMPS)
        good = decoded.filter(~F.col("rejected")).drop("rejected")
        path = f"{store_root}/{FORMAT_TABLES[fmt]}"
        feeds = [feed for feed, feed_format in FEED_FORMATS.items() if feed_format == fmt]
        good = with_rows_of(others, good, path)
        st.write_load_partitions(good, path, loads.filter(F.col("file_code").isin(feeds)))
        run.table_paths[FORMAT_TABLES[fmt]] = path

    quarantine = with_text(records).filter(record_rejected()).select(
        "path", "record_no", "load_id", "session_date",
        F.when(F.col("short"), F.lit("short")).otherwise(F.lit("amount")).alias("reason"),
    )
    run.quarantine_path = f"{store_root}/quarantine"
    quarantine = with_rows_of(others, quarantine, run.quarantine_path)
    st.write_load_partitions(quarantine, run.quarantine_path, loads)

    outcomes = file_outcomes(files, records).checkpoint()
    # A load with several files has finished only if all of them have: E sorts before F.
    changes = outcomes.filter(F.col("format").isNotNull()).join(
        load_of_path.select("path", "load_id"), "path", "inner"
    ).select("load_id", "status")
    if others is not None:
        changes = changes.unionByName(others.select("load_id", "status"))
    changes = changes.groupBy("load_id").agg(F.min("status").alias("status"), F.lit(0).alias("ordinal"))
    final_ledger = lg.set_load_status(new_ledger, changes, now)
    run.ledger_path = st.write_state(final_ledger, store_root, "load_ledger")
    run.outcomes = outcomes.select(*OUTCOME_COLUMNS)
    records.unpersist()
    files.unpersist()
    return run


# ------------------------------------------------------------ entry points


def _landing_time(t: Tables):
    tz = t.spark.conf.get("spark.sql.session.timeZone")
    return t.landed_files.agg(F.max(utc_wall_clock("modification_time", tz)).alias("m")).first()["m"]


def resolve_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, slot, format and target table of every landed file."""
    return resolve_feeds_op(Tables(spark, tables_dir).landed_files)


def read_fixed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-length records of every landed file of a known feed."""
    records = read_records_op(Tables(spark, tables_dir).landed_files)
    return records.select("path", "record_no", "record", "short")


def decode_records_of(t: Tables, fmt: str) -> DataFrame:
    """Landed records of one format with their feed and session date, rejected ones marked."""
    return dec.decode_records(read_records_op(t.landed_files), fmt, keep=("file_code", "session_date"))


def _decoded(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    return decode_records_of(Tables(spark, tables_dir), fmt).drop("rejected", "file_code", "session_date")


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every EXMX clearing record of the landed files, decoded."""
    return _decoded(spark, tables_dir, "EXMX")


def ingest_accp_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ACCP dispute message of the landed files, decoded."""
    return _decoded(spark, tables_dir, "ACCP")


def ingest_chip_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every OTRO chip record of the landed files, decoded."""
    return _decoded(spark, tables_dir, "OTRO")


def ingest_terminal_admin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every AX01 terminal administrative message of the landed files, decoded."""
    return _decoded(spark, tables_dir, "AX01")


def ingest_batch_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every AX02 batch-close message of the landed files, decoded."""
    return _decoded(spark, tables_dir, "AX02")


def decrypt_dispute_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear card number of every landed dispute message (session date from the file name)."""
    records = read_records_op(Tables(spark, tables_dir).landed_files)
    rows = dec.decode_records(records, "ACCP", keep=("session_date",))
    return decrypt_rows(rows).select("path", "record_no", "numtar_p02")


def write_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded clearing records stamped with their load and slot, stored and read back.

    Loads are registered first; the rows are written to the partitions of
    their loads (session date, load id) in a fresh store under the shared
    checkpoint folder, then read back with the explicit schema.
    """
    t = Tables(spark, tables_dir)
    now = _landing_time(t)
    files = files_with_format(t.landed_files).filter(F.col("format").isNotNull())
    ledger = lg.register_loads(t.load_ledger, files.select(*lg.TRIPLE), now)
    load_of_path = files.select("path", *lg.TRIPLE).join(
        ledger.select("load_id", *lg.TRIPLE), lg.TRIPLE, "inner"
    ).select("path", "load_id")
    records = read_records_op(t.landed_files).join(load_of_path, "path", "inner")
    rows = dec.decode_records(records, "EXMX", keep=STAMPS).drop("rejected", "path")
    path = f"{work_area(spark, 'store')}/clearing_txns"
    st.write_load_partitions(rows, path)
    back = st.read_partitioned(spark, path, st.layout_schema("EXMX"))
    first = ["load_id", "record_no", "file_code", "session_date", "process_hour", "idemen_p00", "imptra_p04"]
    return back.select(*first, *[c for c in back.columns if c not in first])


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file into a fresh store and report each file's outcome."""
    t = Tables(spark, tables_dir)
    run = run_ingest(spark, t.landed_files, t.load_ledger, work_area(spark, "store"), _landing_time(t))
    return run.outcomes


def ingest_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    ledger: DataFrame,
    store_root: str,
    now: dt.datetime,
    range_bytes: int = DEFAULT_RANGE_BYTES,
) -> IngestRun:
    """Ingest every file under a landing folder, reading files by byte ranges.

    Large files are read by many tasks in record-aligned ranges; the listing
    itself carries no file contents.
    """
    listing = read_landing_listing(spark, landing_dir)
    records = read_landing_records(spark, landing_dir, range_bytes)
    return run_ingest(spark, listing, ledger, store_root, now, records=records)


def restart_interrupted_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every started-or-failed load that has a landed file.

    The file is loaded again and the ledger status set.  The tables are stored
    anew with the loaded rows in place of all rows those loads had.
    """
    t = Tables(spark, tables_dir)
    redo = t.load_ledger.filter(F.col("status").isin("I", "E"))
    landed = resolve_feeds_op(t.landed_files).filter(F.col("known")).select(*lg.TRIPLE).distinct()
    redo = redo.join(landed, lg.TRIPLE, "left_semi").select("load_id", *lg.TRIPLE)
    stored = (
        t.clearing_txns.select("load_id")
        .unionByName(t.chip_records.select("load_id"))
        .unionByName(t.batch_close_msgs.select("load_id"))
    )
    removed = stored.join(redo.select("load_id"), "load_id", "left_semi").groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_removed")
    )
    root = work_area(spark, "store")
    run = run_ingest(spark, t.landed_files, t.load_ledger, root, _landing_time(t), loads_filter=redo)
    for name, fmt in (("clearing_txns", "EXMX"), ("chip_records", "OTRO"), ("batch_close_msgs", "AX02")):
        table = getattr(t, name)
        loaded = st.read_partitioned(spark, run.table_paths[name], st.layout_schema(fmt)).select(*table.columns)
        st.write_state(replace_loads(table, loaded, redo), root, f"{name}_restarted")
    outcome = run.outcomes.select(*lg.TRIPLE, F.col("loaded").alias("rows_loaded"), "status")
    return (
        redo.join(outcome, lg.TRIPLE, "inner")
        .join(removed, "load_id", "left")
        .select(
            "load_id", "file_code", "session_date", "process_hour",
            F.coalesce(F.col("rows_removed"), F.lit(0)).cast("bigint").alias("rows_removed"),
            "rows_loaded", "status",
        )
    )
