"""Reading the stored tables.

Each table is one Parquet dataset named after the table under a folder the
caller passes in.  Reads go through ``spark.read.parquet`` so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "load_ledger",
    "clearing_txns",
    "chip_records",
    "batch_close_msgs",
    "landed_files",
    "merchants",
    "merchant_accounts",
    "card_bins",
    "tax_rates",
    "fee_rates",
    "mcc_rates",
    "fx_rates",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).clearing_txns``."""

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
