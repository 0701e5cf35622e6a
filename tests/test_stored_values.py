"""Expected values for jobs that store, delete or count rows.

All records, merchants and amounts here are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from clearwell.plans import storage
from clearwell.sources.landing import read_fixed_records
from clearwell.sources.tables import Tables
from tests.helpers import data_dir
CHIP = {"ideadq_p32": "010105", "idetra_p11": "42", "timloc_p12": "250323101500", "idemen_p00": "1244"}


def files_under(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_reversing_a_session_reports_the_rows_of_its_loads(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    day = dt.date(2025, 3, 10)
    loads = {r.load_id: r.file_code for r in t.load_ledger.filter(F.col("session_date") == F.lit(day)).collect()}
    stored = {name: Counter(r.load_id for r in getattr(t, name).select("load_id").collect()) for name in storage.FACT_TABLES}
    report = {r.load_id: (r.file_code, r.target_table, r.rows_deleted) for r in storage.reverse_session(spark, folder, day).collect()}
    assert report.keys() == loads.keys()
    for load, (feed, table, deleted) in report.items():
        assert feed == loads[load] and deleted == stored.get(table, Counter())[load]
    assert sum(r[2] for r in report.values()) > 0


def test_feeds_keep_their_rows_when_joined_up(spark):
    folder = data_dir("odd")
    txns = Tables(spark, folder).clearing_txns
    count = lambda rows: Counter(r.file_code for r in rows.select("file_code").collect())
    assert count(storage.union_feeds(spark, folder)) == count(txns)
