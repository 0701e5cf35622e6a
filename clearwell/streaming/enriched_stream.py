"""Streaming enrichment: clearing records are enriched as their files land.

After a micro-batch has loaded its files, every job runs for the loads that it
touched: those whose files it brought, and earlier ones with a record that
chip data in the micro-batch belongs to, since chip data often lands an hour after
the records.  Chip data that a reloaded file no longer holds counts as well, so
its keys are noted before the store changes.  The loads' enriched rows replace
those stored before, so running a micro-batch again changes nothing, and the
result depends neither on the order of arrival nor on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clearwell.catalogue import FEED_FORMATS
from clearwell.operators import ledger as lg
from clearwell.operators.enrich import chip_key_match
from clearwell.operators.failures import broadcast_by_ledger, broadcast_if_at_most
from clearwell.plans.enriched import enriched_transactions
from clearwell.plans.ingest import IngestRun
from clearwell.session import work_area
from clearwell.sources import store as st
from clearwell.sources.landing import resolve_feeds
from clearwell.sources.tables import Tables
from clearwell.streaming import loads_stream
from clearwell.streaming.common import finished_batch, read_batches, write_batch_partition

ENRICHED = [
    "path", "record_no", "file_code", "session_date", "process_hour", "imptra_p04", "ctaabo_p48", "filler_p48",
    "filler_p62", "impcu1_p46", "impcu2_p46", "sigcu3_p46", "impcu3_p46", "tipdis_p55",
]
CHIP_KEYS = "_chip_date date, _chip_trace bigint, _chip_time string"
CHIP_FEEDS = [feed for feed, fmt in FEED_FORMATS.items() if fmt == "OTRO"]


def _stored(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """Rows of a table with their file's path, or None before it has any."""
    schema = StructType([*st.layout_schema(fmt).fields]).add("path", "string")
    return st.read_partitioned(spark, path, schema) if st.is_stored(spark, path) else None


class Enrichment(loads_stream.Steps):
    """Runs the enrichment jobs for the loads that a micro-batch touches."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.spark, self.tables_dir, self.root = spark, tables_dir, root
        self.replaced = f"{root}/replaced-chips"
        self.enriched = f"{root}/enriched"

    def chips(self, loads: DataFrame) -> DataFrame:
        """Match keys of the stored chip data of the given loads (session_date, load_id)."""
        stored = _stored(self.spark, f"{self.root}/store/chip_records", "OTRO")
        if stored is None:
            return self.spark.createDataFrame([], CHIP_KEYS)
        rows = stored.join(broadcast_if_at_most(loads), st.PARTITION_COLUMNS, "left_semi")
        return rows.select(
            F.col("session_date").alias("_chip_date"), F.col("idetra_p11").alias("_chip_trace"),
            F.col("timloc_p12").alias("_chip_time")).distinct()

    def before_loading(self, files: DataFrame, ledger: DataFrame, batch_id: int) -> None:
        if finished_batch(self.spark, self.replaced, batch_id):
            return  # An interrupted run noted them, and may have changed the store since.
        feeds = resolve_feeds(files).filter(F.col("file_code").isin(CHIP_FEEDS))
        loads = ledger.join(feeds.select(*lg.TRIPLE).distinct(), lg.TRIPLE, "left_semi")
        write_batch_partition(self.chips(loads.select(*st.PARTITION_COLUMNS)), self.replaced, batch_id)

    def after_loading(self, run: IngestRun, ledger: DataFrame, batch_id: int) -> None:
        spark = self.spark
        columns = Tables(spark, self.tables_dir).clearing_txns.columns
        records = _stored(spark, run.table_paths["clearing_txns"], "EXMX")
        chips = _stored(spark, run.table_paths["chip_records"], "OTRO")
        if records is None:
            return
        arrived = ledger.join(run.outcomes.select(*lg.TRIPLE).distinct(), lg.TRIPLE, "left_semi")
        keys = self.chips(arrived.filter(F.col("file_code").isin(CHIP_FEEDS)).select(*st.PARTITION_COLUMNS))
        replaced = read_batches(spark, self.replaced, CHIP_KEYS).filter(F.col("batch_id") == batch_id).drop("batch_id")
        matched = records.join(keys.unionByName(replaced).distinct(), chip_key_match(), "left_semi")
        loads = matched.select("load_id").unionByName(arrived.select("load_id")).distinct()
        loads = ledger.join(loads, "load_id", "left_semi").checkpoint()

        mine = broadcast_by_ledger(loads.select(*st.PARTITION_COLUMNS), ledger)
        days = F.broadcast(loads.select("session_date").distinct())
        none = spark.createDataFrame([], st.layout_schema("OTRO"))
        t = Tables(spark, self.tables_dir, {
            "load_ledger": loads,
            "clearing_txns": records.join(mine, st.PARTITION_COLUMNS, "left_semi").select(*columns, "path"),
            "chip_records": none if chips is None else chips.join(days, "session_date", "left_semi"),
        })
        rows = enriched_transactions(t).select(*ENRICHED, "load_id")
        st.write_load_partitions(rows, self.enriched, loads.select(*st.PARTITION_COLUMNS))

    def result(self) -> DataFrame:
        """Every enriched record as it stands."""
        amount = "decimal(30,10)"
        schema = ", ".join(
            f"{c} " + {"record_no": "bigint", "session_date": "date", "imptra_p04": amount}.get(c, amount if c.startswith("impcu") else "string")
            for c in ENRICHED)
        if not st.is_stored(self.spark, self.enriched):
            return self.spark.createDataFrame([], schema)
        rows = st.read_partitioned(self.spark, self.enriched, StructType.fromDDL(schema))
        return rows.select(*ENRICHED)


def stream_enriched_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clearing records of all landed files, enriched as the files arrived.

    A run with the same ``root`` goes on where the last one stopped.
    """
    root = root or work_area(spark, "enriched-stream")
    enrichment = Enrichment(spark, tables_dir, root)
    loads_stream.start(spark, tables_dir, root, enrichment)
    return enrichment.result()
