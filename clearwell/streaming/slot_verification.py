"""Streaming load verification: alerts for each hourly slot as the ledger grows.

The ledger is read as a file stream.  Each micro-batch adds its rows to
the rows seen so far and re-checks every slot of the closed period whose
hour has passed by the latest start time seen (the previous-slot rule), so
a load registered late for an earlier slot still updates that slot's
alerts.  The alerts are written under the micro-batch's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.dates import previous_slot_of
from clearwell.operators import ledger as lg
from clearwell.session import checkpoint_root, work_area
from clearwell.streaming.common import (
    latest_state, read_batches, run_available, table_stream, write_batch_partition,
)

ALERT_SCHEMA = "session_date date, process_hour string, alert string, n_loads bigint, n_failed bigint"


def verification_handler(spark: SparkSession, root: str):
    seen_path = f"{root}/seen"
    alerts_path = f"{root}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select(*lg.LEDGER_COLUMNS), seen_path, batch_id)
        seen = read_batches(spark, seen_path, lg.LEDGER_SCHEMA)
        seen = seen.filter(F.col("batch_id") <= batch_id).drop("batch_id")
        row = seen.agg(F.max("started_at").alias("t")).first()
        if row["t"] is None:
            return
        check_day, check_hour = previous_slot_of(F.lit(row["t"]))
        limit = spark.range(1).select(check_day.alias("d"), check_hour.alias("h")).first()
        first, last = lg.closed_period(seen)
        slots = lg.slots_between(spark, first, last).filter(
            (F.col("session_date") < F.lit(limit["d"]))
            | ((F.col("session_date") == F.lit(limit["d"])) & (F.col("process_hour") <= F.lit(limit["h"])))
        )
        write_batch_partition(lg.verify_loads(seen, slots), alerts_path, batch_id)

    return handle


def stream_slot_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every checked slot after streaming the whole ledger."""
    checkpoint_root(spark)
    root = work_area(spark, "verify-stream")
    run_available(
        table_stream(spark, tables_dir, "load_ledger"),
        verification_handler(spark, root),
        f"{root}/checkpoint",
    )
    return latest_state(spark, f"{root}/alerts", ALERT_SCHEMA)
