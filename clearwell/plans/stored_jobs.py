"""Storing what an enrichment job computed.

A job's loads are stored as a whole: the rows it touches with its columns, all
other rows as they were.  The job's own result is then read from the stored
rows, so its lookups run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.operators.scope import untouched_rows
from clearwell.sources import store as st
from clearwell.sources.tables import Tables


def store_job(
    t: Tables, job: str, rows: DataFrame, columns: list[str], root: str, slots: DataFrame | None = None
) -> DataFrame:
    """Store the loads of ``job`` under ``root`` and return the rows it touched, as stored.

    ``rows`` are the touched rows; ``columns`` are those of the job, which
    replace stored columns of the same name.  ``touched`` tells the rows apart.
    """
    kept = [c for c in t.clearing_txns.columns if c not in columns]
    touched = rows.select(*kept, *columns, F.lit(True).alias("touched"))
    others = untouched_rows(t.clearing_txns, t.load_ledger, job, slots).withColumn("touched", F.lit(False))
    path = st.write_state(touched.unionByName(others, allowMissingColumns=True), root, "clearing_txns")
    return t.spark.read.parquet(path).filter("touched")
