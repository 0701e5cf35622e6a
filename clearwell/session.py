"""Spark session settings and the shared work area.

The settings favour large clusters: adaptive execution re-plans joins and
shuffle partition counts at run time, and splits skewed join partitions (one
merchant can hold a large share of all rows).  Timestamps are read and
written in UTC so slot arithmetic never depends on the machine's zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clearing records have ~150 fields; keep whole-stage codegen for them.
    "spark.sql.codegen.maxFields": "200",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "clearwell",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-changeable settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key in ("spark.ui.enabled", "spark.sql.codegen.maxFields"):
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach).  A
    local session without it gets a fresh folder of its own under the
    system temp directory, which is only valid because all tasks run on this
    one machine.
    """
    sc = spark.sparkContext
    found = None
    try:
        found = sc.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="clearwell-ckpt-")
    sc.setCheckpointDir(local)
    found = sc.getCheckpointDir() or local
    return found.rstrip("/")


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/clearwell/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
