"""The load ledger: registering loads, setting status, finding loads and alerts.

The ledger has one row per load, i.e. one feed file in one hourly slot.  It
grows with time (feeds x hours), not with data volume, but every operator
here is still written as a distributed DataFrame job: no per-load loop and
no global window that would pull the ledger into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwell.catalogue import FEED_FORMATS
from clearwell.functions.dates import hour_text, previous_slot_of, slot_end
from clearwell.session import checkpoint_root

LEDGER_COLUMNS = [
    "load_id", "session_date", "file_code", "process_hour", "status", "log_name",
    "started_at", "updated_at",
]
LEDGER_SCHEMA = (
    "load_id bigint, session_date date, file_code string, process_hour string, status string, "
    "log_name string, started_at timestamp_ntz, updated_at timestamp_ntz"
)
SLOT = ["session_date", "process_hour"]
TRIPLE = ["session_date", "file_code", "process_hour"]


# ------------------------------------------------------------------ helpers


def positions(df: DataFrame, order, out_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds 1-based consecutive positions in ``order`` without a global window.

    ``order`` is a column name or a list of names / sort-ordered columns.
    Rows are range-partitioned and numbered inside each partition; the
    per-partition counts (one row per partition) give each partition's
    offset.  Ties get distinct positions.  The numbered rows are
    checkpointed once, so the counts and the numbering come from the same
    partitioning even if a stage is recomputed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [order] if isinstance(order, (str, Column)) else list(order)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*keys))
    ).checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def slots_between(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every (session_date, process_hour) from first_day 00 to last_day 23."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("session_date")
    )
    slots = days.select("session_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    return slots.select("session_date", hour_text(F.col("_h")).alias("process_hour"))


def closed_period(ledger: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last session of the ledger's closed period.

    The latest session in the ledger is still being loaded, so the closed
    period runs from the first session to the day before the latest one.
    Only two dates come back to the driver.
    """
    row = ledger.agg(F.min("session_date").alias("a"), F.max("session_date").alias("b")).first()
    first, latest = row["a"], row["b"]
    last = latest - dt.timedelta(days=1) if latest > first else latest
    return first, last


# ------------------------------------------------------------ lookups


def list_feeds(feed_config: DataFrame) -> DataFrame:
    """The expected feed codes in order (one row per configured feed)."""
    return feed_config.select("file_code").distinct().orderBy("file_code")


def feed_coverage(feed_config: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every expected feed, in order, with its loads by status and session span."""
    per_feed = ledger.groupBy("file_code").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_if(F.col("status") == "F").alias("n_finished"),
        F.count_if(F.col("status") == "E").alias("n_failed"),
        F.count_if(F.col("status") == "I").alias("n_started"),
        F.min("session_date").alias("first_session"),
        F.max("session_date").alias("last_session"),
    )
    feeds = list_feeds(feed_config).join(per_feed, "file_code", "left")
    return feeds.select(
        "file_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_loads", "n_finished", "n_failed", "n_started")],
        "first_session",
        "last_session",
    ).orderBy("file_code")


def find_load_ids(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Load id per distinct (session_date, file_code, process_hour), or 0."""
    ids = ledger.groupBy(*TRIPLE).agg(F.min("load_id").alias("_id"))
    return (
        keys.select(*TRIPLE)
        .distinct()
        .join(ids, TRIPLE, "left")
        .select(*TRIPLE, F.coalesce(F.col("_id"), F.lit(0)).cast("bigint").alias("load_id"))
    )


def slot_has_status(ledger: DataFrame, slots: DataFrame, status: str) -> DataFrame:
    """Per given slot: ``status`` if any of its loads has it, else '0'."""
    hit = ledger.filter(F.col("status") == status).select(*SLOT).distinct().withColumn("_hit", F.lit(True))
    return (
        slots.select(*SLOT)
        .distinct()
        .join(hit, SLOT, "left")
        .select(*SLOT, F.when(F.col("_hit"), F.lit(status)).otherwise(F.lit("0")).alias("result"))
    )


def verify_loads(ledger: DataFrame, slots: DataFrame, expected: int | None = None) -> DataFrame:
    """Missing, failed and incomplete load alerts, one row per slot and alert."""
    expected = expected if expected is not None else len(FEED_FORMATS)
    counts = ledger.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "E").alias("_e")
    )
    per_slot = slots.select(*SLOT).distinct().join(counts, SLOT, "left").select(
        *SLOT,
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_loads"),
        F.coalesce(F.col("_e"), F.lit(0)).cast("bigint").alias("n_failed"),
    )
    alerts = F.filter(
        F.array(
            F.when(F.col("n_loads") == 0, F.lit("missing")),
            F.when(F.col("n_failed") > 0, F.lit("failed")),
            F.when(F.col("n_loads") != expected, F.lit("incomplete")),
        ),
        lambda a: a.isNotNull(),
    )
    return per_slot.select(*SLOT, F.explode(alerts).alias("alert"), "n_loads", "n_failed")


def previous_slot(ledger: DataFrame) -> DataFrame:
    """The last complete hourly slot before each load's start time."""
    slot_date, slot_hour = previous_slot_of(F.col("started_at"))
    return ledger.select(
        "load_id",
        F.col("started_at").cast("timestamp_ntz").alias("check_time"),
        slot_date.alias("slot_date"),
        slot_hour.alias("slot_hour"),
    )


def order_loads(ledger: DataFrame) -> DataFrame:
    """Finished transaction loads (EXMX feeds) numbered by ascending load id."""
    exmx = [feed for feed, fmt in FEED_FORMATS.items() if fmt == "EXMX"]
    loads = ledger.filter((F.col("status") == "F") & F.col("file_code").isin(exmx)).select(
        "load_id", "file_code", "session_date", "process_hour"
    )
    return positions(loads, "load_id").select(
        "position", "load_id", "file_code", "session_date", "process_hour"
    )


def load_latency_report(ledger: DataFrame) -> DataFrame:
    """Per feed: load counts by status, start delay after the slot and duration."""
    # Differences of wall-clock timestamps, independent of the session's zone.
    def micros_between(start, end):
        return F.timestamp_diff("MICROSECOND", start, end).cast("double")

    delay = micros_between(slot_end("session_date", "process_hour"), F.col("started_at")) / 60e6
    duration = micros_between(F.col("started_at"), F.col("updated_at")) / 1e6
    return ledger.groupBy("file_code").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_if(F.col("status") == "F").alias("n_f"),
        F.count_if(F.col("status") == "E").alias("n_e"),
        F.count_if(F.col("status") == "I").alias("n_i"),
        F.avg(delay).alias("start_delay_min_avg"),
        F.max(delay).alias("start_delay_min_max"),
        F.avg(duration).alias("duration_s_avg"),
    )


# ------------------------------------------------------------ new states


def log_name(file_code, session_date, process_hour):
    return F.concat(
        F.lit("clrload_"), file_code, F.lit("_"), F.date_format(session_date, "yyyyMMdd"),
        process_hour, F.lit(".log"),
    )


def register_loads(ledger: DataFrame, arrivals: DataFrame, now) -> DataFrame:
    """The whole new ledger: existing rows unchanged plus one row per new triple.

    New ids are distinct and greater than every existing id; repeated
    arrivals create one row; registering twice changes nothing.
    """
    known = arrivals.filter(F.col("file_code").isin(list(FEED_FORMATS))).select(*TRIPLE).distinct()
    new = known.join(ledger.select(*TRIPLE), TRIPLE, "left_anti")
    top = ledger.agg(F.max("load_id").alias("m")).first()["m"] or 0
    numbered = positions(new.withColumn("_order", F.concat_ws("|", F.date_format("session_date", "yyyyMMdd"), "process_hour", "file_code")), "_order", "_pos")
    now_c = F.lit(now).cast("timestamp_ntz")
    created = numbered.select(
        (F.lit(top) + F.col("_pos")).cast("bigint").alias("load_id"),
        "session_date", "file_code", "process_hour",
        F.lit("I").alias("status"),
        log_name(F.col("file_code"), F.col("session_date"), F.col("process_hour")).alias("log_name"),
        now_c.alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(created)


def set_load_status(ledger: DataFrame, changes: DataFrame, now) -> DataFrame:
    """Status and update time of the given loads; the last listed change wins.

    ``changes`` has load_id, status and an ``ordinal`` giving the listing
    order.  Unknown ids change nothing.
    """
    last = changes.groupBy(F.col("load_id").alias("_cid")).agg(
        F.max_by("status", "ordinal").alias("_status")
    )
    joined = ledger.join(last, F.col("load_id") == F.col("_cid"), "left")
    hit = F.col("_cid").isNotNull()
    return joined.select(
        "load_id", "session_date", "file_code", "process_hour",
        F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status"),
        "log_name", "started_at",
        F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
