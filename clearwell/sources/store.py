"""Where loaded and enriched rows are stored.

Fact tables are Parquet datasets partitioned by ``session_date`` and
``load_id``: one load (one feed file of one slot) is one partition, so
loading a file again, or storing a job's rewritten rows for a set of loads,
is a dynamic partition overwrite that replaces exactly those loads and
leaves every other partition untouched.  Readers always pass an explicit
schema, so a partition value such as ``07`` is never re-inferred as a
number.

State tables that change as a whole (the ledger, the batches, the account
exceptions) are written to a new location for every new state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from clearwell.sources.layouts import LAYOUTS, TYPED_FIELDS

PARTITION_COLUMNS = ["session_date", "load_id"]
STAMP_FIELDS = [
    T.StructField("record_no", T.LongType()),
    T.StructField("file_code", T.StringType()),
    T.StructField("process_hour", T.StringType()),
]


def _spark_type(name: str) -> T.DataType:
    return {
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "decimal(12,0)": T.DecimalType(12, 0),
        "decimal(10,0)": T.DecimalType(10, 0),
    }[name]


def layout_schema(fmt: str) -> T.StructType:
    """Explicit schema of a stored table of one format (partition columns last)."""
    typed = TYPED_FIELDS[fmt]
    fields = list(STAMP_FIELDS)
    for name, _start, _end, kind in LAYOUTS[fmt]:
        if kind == "binary":
            fields.append(T.StructField(name, T.BinaryType()))
        elif kind == "integer":
            fields.append(T.StructField(name, _spark_type(typed.get(name, "bigint"))))
        elif name in typed:
            fields.append(T.StructField(name, _spark_type(typed[name])))
        else:
            fields.append(T.StructField(name, T.StringType()))
    fields.append(T.StructField("session_date", T.DateType()))
    fields.append(T.StructField("load_id", T.LongType()))
    return T.StructType(fields)


def write_load_partitions(rows: DataFrame, path: str, loads: DataFrame | None = None) -> None:
    """Replace the partitions of the loads present in ``rows``; keep all others.

    ``loads`` (session_date, load_id) names every load that is being loaded.
    One of them that has no rows any more but has stored rows gets a partition with a
    single mark, a row without a record number, which :func:`read_partitioned`
    skips.  Rows are gathered by partition; a large load is dealt to several
    tasks.
    """
    if loads is not None:
        emptied = emptied_loads(rows, path, loads)
        if emptied is not None:
            rows = rows.unionByName(emptied, allowMissingColumns=True)
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def emptied_loads(rows: DataFrame, path: str, loads: DataFrame) -> DataFrame | None:
    """Those of ``loads`` with a stored partition but no row in ``rows``; None before the first write."""
    try:
        stored = rows.sparkSession.read.schema("record_no bigint, session_date date, load_id bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    old = stored.select(*PARTITION_COLUMNS).distinct()
    emptied = old.join(loads.select(*PARTITION_COLUMNS), PARTITION_COLUMNS, "left_semi").join(
        rows.select(*PARTITION_COLUMNS), PARTITION_COLUMNS, "left_anti"
    )
    # Held apart from the table, which is about to be written.
    return emptied.checkpoint()


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.schema("record_no bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows of every load, without the marks of emptied loads."""
    return spark.read.schema(schema).parquet(path).filter("record_no IS NOT NULL")


def new_version_path(root: str, name: str) -> str:
    """A new, unused location for the next state of a table."""
    return f"{root.rstrip('/')}/{name}/state-{uuid.uuid4().hex[:12]}"


def write_state(df: DataFrame, root: str, name: str) -> str:
    """Write a whole new state of ``name`` to a new location and return it."""
    path = new_version_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path
