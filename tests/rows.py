"""Building small clearing rows for tests.

All card numbers, merchants and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import data_dir

DEFAULTS = {
    "load_id": 1,
    "record_no": 1,
    "file_code": "MX9898",
    "session_date": dt.date(2025, 3, 10),
    "process_hour": "10",
    "idemen_p00": 1244,
    "imptra_p04": Decimal(10000),
    "idetra_p11": "000042",
    "timloc_p12": "250310101500",
    "codact_p18": "5411",
    "punser_p22": "500000500000",
    "sesion_p28": "250310",
    "inlote_p29": "316",
    "ideadq_p32": "010105",
    "datref_p37": "000000100000",
    "codser_p40": "101",
    "ideter_p41": "T1",
    "ideest_p42": "M1",
    "tiptra_p48": "001",
    "tipmov_p48": "c",
    "indpre_p48": "00",
    "numgui_p48": "002510000000",
    "filler_p48": "00000000  200",
    "ctaabo_p48": "ORIGINAL",
}


def txn_schema(spark: SparkSession):
    return spark.read.parquet(f"{data_dir('sf0.001')}/clearing_txns.parquet").schema


def txns(spark: SparkSession, rows: list[dict], extra: dict | None = None) -> DataFrame:
    """Rows with the stored clearing schema; unspecified fields take the defaults."""
    schema = txn_schema(spark)
    out = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS)
        full["record_no"] = i + 1
        full.update(r)
        out.append(tuple(full.get(f.name) for f in schema.fields))
    df = spark.createDataFrame(out, schema)
    for name, (value, typ) in (extra or {}).items():
        from pyspark.sql import functions as F

        df = df.withColumn(name, F.lit(value).cast(typ))
    return df
