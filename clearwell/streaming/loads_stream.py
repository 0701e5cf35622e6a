"""Streaming ingest: every newly landed file is loaded exactly once.

The landing listing is read as a file stream.  Each micro-batch takes the
files it has not loaded before (a path that arrives again is loaded again only
when it was modified since), registers their loads in the ledger state of the previous batch, loads
them like the batch ingest, and records the ledger state and the per-file
outcomes under its own batch id.  Other files of the same loads keep their rows.
Late files of any past slot are loaded; no watermark drops data.  What is done
with the loaded rows next is up to ``after_loading``, see
:mod:`clearwell.streaming.enriched_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.dates import utc_wall_clock
from clearwell.operators import ledger as lg
from clearwell.operators.failures import broadcast_if_at_most
from clearwell.plans.ingest import OUTCOME_COLUMNS, IngestRun, run_ingest
from clearwell.session import checkpoint_root, work_area
from clearwell.sources.tables import Tables
from clearwell.streaming.common import (
    latest_state, read_batches, run_available, state_before, table_stream, write_batch_partition,
)

STREAM_OUTCOME_COLUMNS = [c for c in OUTCOME_COLUMNS if c != "format"]


class Steps:
    """What a stream does with each micro-batch beside loading its files."""

    def before_loading(self, files: DataFrame, ledger: DataFrame, batch_id: int) -> None:
        """Called with the new files, while the store is as the last micro-batch left it."""

    def after_loading(self, run: IngestRun, ledger: DataFrame, batch_id: int) -> None:
        """Called when the files' rows and the new ledger are stored."""


def load_batch_handler(spark: SparkSession, base_ledger: DataFrame, root: str, steps: Steps | None = None):
    steps = steps or Steps()
    ledger_path = f"{root}/ledger"
    outcomes_path = f"{root}/outcomes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = state_before(spark, ledger_path, batch_id, lg.LEDGER_SCHEMA)
        ledger = ledger if ledger is not None else base_ledger
        done, earlier = read_batches(spark, outcomes_path), None
        files = batch
        if done is not None:
            last = F.max(F.struct("batch_id", "modification_time", "session_date", "file_code", "process_hour", "status"))
            earlier = done.filter(F.col("batch_id") < batch_id).groupBy("path").agg(last.alias("last")).select("path", "last.*")
            loaded = earlier.select("path", F.col("modification_time").alias("_loaded"))
            files = files.join(broadcast_if_at_most(loaded), "path", "left").filter(
                F.col("_loaded").isNull() | (F.col("modification_time") > F.col("_loaded"))
            ).drop("_loaded")
        tz = spark.conf.get("spark.sql.session.timeZone")
        now = batch.agg(F.max(utc_wall_clock("modification_time", tz)).alias("m")).first()["m"]
        if now is None:
            write_batch_partition(ledger, ledger_path, batch_id)
            return
        steps.before_loading(files, ledger, batch_id)
        run = run_ingest(spark, files, ledger, f"{root}/store", now, earlier=earlier)
        new_ledger = spark.read.schema(lg.LEDGER_SCHEMA).parquet(run.ledger_path)
        write_batch_partition(new_ledger, ledger_path, batch_id)
        listed = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
        write_batch_partition(run.outcomes.join(listed, "path", "left"), outcomes_path, batch_id)
        steps.after_loading(run, new_ledger, batch_id)

    return handle


def start(spark: SparkSession, tables_dir: str, root: str, steps: Steps | None = None) -> None:
    """Run the load stream over everything landed so far (resumable)."""
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    stream = table_stream(spark, tables_dir, "landed_files")
    run_available(stream, load_batch_handler(spark, t.load_ledger, root, steps), f"{root}/checkpoint")


def final_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome row per path: that of the last batch that loaded it."""
    done = read_batches(spark, f"{root}/outcomes")
    last = done.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    return done.join(last, ["path", "batch_id"], "inner").select(*STREAM_OUTCOME_COLUMNS)


def stream_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file outcomes after streaming every landed file into a fresh store."""
    root = work_area(spark, "load-stream")
    start(spark, tables_dir, root)
    return final_outcomes(spark, root)


def current_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    return latest_state(spark, f"{root}/ledger", lg.LEDGER_SCHEMA)


def landing_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder as a file stream of (path, modification_time, length, content).

    Every new file that lands in the folder arrives once, in the shape the
    load stream's handler expects.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
    )
    local_path = F.regexp_replace(F.col("path"), r"^file:(//)?(?=/)", "")
    return stream.select(local_path.alias("path"), "modification_time", "length", "content")


def start_from_folder(spark: SparkSession, folder: str, ledger: DataFrame, root: str) -> None:
    """Run the load stream over a landing folder (resumable from ``root``)."""
    checkpoint_root(spark)
    run_available(landing_folder_stream(spark, folder), load_batch_handler(spark, ledger, root), f"{root}/checkpoint")
