"""Ledger jobs and reports, as (spark, tables_dir) entry points.

Parameters that a caller would pass (slots, statuses, changes, the current
time) have defaults taken from the stored data, so each entry point runs
over whole tables: the slots of the closed period (every hour from the
ledger's first session to the day before its latest, still-open session),
the files that have landed, and so on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.catalogue import feed_catalogue
from clearwell.operators import ledger as lg
from clearwell.operators.scope import select_loads as select_loads_op
from clearwell.sources.landing import resolve_feeds
from clearwell.functions.dates import utc_wall_clock
from clearwell.session import work_area
from clearwell.sources.store import write_state
from clearwell.sources.tables import Tables


def period_slots(t: Tables) -> DataFrame:
    first, last = lg.closed_period(t.load_ledger)
    return lg.slots_between(t.spark, first, last)


def landed_triples(t: Tables) -> DataFrame:
    return resolve_feeds(t.landed_files).filter(F.col("file_code").isNotNull()).select(*lg.TRIPLE)


def latest_landing_time(t: Tables):
    """Time of the latest landed file, as a UTC wall-clock timestamp."""
    tz = t.spark.conf.get("spark.sql.session.timeZone")
    return t.landed_files.agg(F.max(utc_wall_clock("modification_time", tz)).alias("m")).first()["m"]


def find_load_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load id of every landed file's (session date, feed, hour), or 0."""
    t = Tables(spark, tables_dir)
    return lg.find_load_ids(t.load_ledger, landed_triples(t))


def select_loads(
    spark: SparkSession, tables_dir: str, job: str = "accounts", slots: DataFrame | None = None
) -> DataFrame:
    """Loads of the given slots (default: the closed period) that ``job`` processes."""
    t = Tables(spark, tables_dir)
    return select_loads_op(t.load_ledger, job, slots if slots is not None else period_slots(t))


def slot_has_status(
    spark: SparkSession, tables_dir: str, status: str = "E", slots: DataFrame | None = None
) -> DataFrame:
    """Per slot of the closed period: the status if any load has it, else '0'."""
    t = Tables(spark, tables_dir)
    return lg.slot_has_status(t.load_ledger, slots if slots is not None else period_slots(t), status)


def verify_loads(spark: SparkSession, tables_dir: str, slots: DataFrame | None = None) -> DataFrame:
    """Missing, failed and incomplete load alerts for every slot of the closed period."""
    t = Tables(spark, tables_dir)
    return lg.verify_loads(t.load_ledger, slots if slots is not None else period_slots(t))


def previous_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last complete slot before each load's start time."""
    return lg.previous_slot(Tables(spark, tables_dir).load_ledger)


def order_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished transaction loads in ascending load id, numbered."""
    return lg.order_loads(Tables(spark, tables_dir).load_ledger)


def load_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: loads by status, start delay and duration."""
    return lg.load_latency_report(Tables(spark, tables_dir).load_ledger)


def register_loads(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """New ledger after registering every landed file's load (get-or-create).

    ``now`` defaults to the time the latest file landed.  The new ledger is
    stored at a new location.
    """
    t = Tables(spark, tables_dir)
    now = now or latest_landing_time(t)
    arrivals = resolve_feeds(t.landed_files).filter(F.col("known"))
    path = write_state(lg.register_loads(t.load_ledger, arrivals, now), work_area(spark, "ledger"), "load_ledger")
    return spark.read.parquet(path)


def set_load_status(
    spark: SparkSession,
    tables_dir: str,
    changes: list[tuple[int, str]] | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """New ledger after setting the given statuses.

    By default every load left started (``I``) is marked failed (``E``) at the
    time the latest file landed.
    """
    t = Tables(spark, tables_dir)
    now = now or latest_landing_time(t)
    if changes is None:
        change_df = t.load_ledger.filter(F.col("status") == "I").select(
            "load_id", F.lit("E").alias("status"), F.lit(0).alias("ordinal")
        )
    else:
        change_df = spark.createDataFrame(
            [(int(i), s, n) for n, (i, s) in enumerate(changes)],
            "load_id bigint, status string, ordinal int",
        )
    return lg.set_load_status(t.load_ledger, change_df, now)


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue feed in order with its ledger loads by status and session span."""
    t = Tables(spark, tables_dir)
    return lg.feed_coverage(feed_catalogue(spark), t.load_ledger)
