"""Shared pieces of the streaming jobs.

Every stream runs its work in ``foreachBatch`` and keeps its state in tables
partitioned by micro-batch id.  A micro-batch reads only the state of
earlier batches and overwrites its own partition, so Spark may rerun a
micro-batch after a failure without opening, closing or loading anything
twice, and a restart resumes from the checkpoint without loss.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clearwell.sources.tables import table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table read as a file stream with the table's own schema.

    A table kept as one Parquet file is watched through a glob matching just
    that file, since file streams watch folders.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).parquet(source)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's partition of a state table, also by no rows.

    A mark beside the table says that the micro-batch is finished, so that a
    state without rows counts as the latest one.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    mark = df.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("finished"))
    mark.write.mode("overwrite").parquet(f"{path}-finished/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All partitions of a state table, or None before the first batch wrote one."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema + ", batch_id bigint")
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def state_before(spark: SparkSession, path: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """The latest state partition written by a batch before ``batch_id``."""
    finished = read_batches(spark, f"{path}-finished")
    if finished is None:
        return None
    last = finished.filter(F.col("finished") < batch_id).agg(F.max("finished").alias("b")).first()["b"]
    if last is None:
        return None
    return read_batches(spark, path, schema).filter(F.col("batch_id") == last).drop("batch_id")


def finished_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a micro-batch has written its partition of a state table."""
    finished = read_batches(spark, f"{path}-finished")
    return finished is not None and not finished.filter(F.col("finished") == batch_id).isEmpty()


def latest_state(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    return state_before(spark, path, 1 << 62, schema)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
