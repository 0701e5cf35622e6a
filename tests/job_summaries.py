"""Rows and errors per job and load, from running each job on its own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from clearwell.plans.interchange import interchange_rows


def _per_load(rows: DataFrame, job: str, errors=None) -> DataFrame:
    errors = errors if errors is not None else F.lit(0)
    return rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(errors.cast("bigint")).alias("_row_errors"),
        F.max("load_failed").alias("load_failed"),
    ).select(
        F.lit(job).alias("job"),
        "load_id",
        "n_rows",
        (F.coalesce(F.col("_row_errors"), F.lit(0)) + F.col("load_failed").cast("bigint")).alias("n_errors"),
        "load_failed",
    )
