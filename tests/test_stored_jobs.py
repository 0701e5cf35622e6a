"""What the jobs store, and jobs run for some slots only."""

import glob
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clearwell.operators.decrypt import decrypt_rows
from clearwell.operators.scope import scoped_loads
from clearwell.plans import accounts, disputes, ingest, interchange
from clearwell.session import work_area
from clearwell.sources.tables import Tables
from tests.helpers import data_dir, rows_of_spark


def stored(spark, root, name):
    return spark.read.parquet(*glob.glob(f"{root}/{name}/state-*"))


@pytest.mark.parametrize("name, job, replaced", [
    ("accounts", accounts.assign_accounts, {"ctaabo_p48", "filler_p62", "filler_p48"}),
    ("interchange", interchange.recompute_interchange, {"impcu1_p46", "impcu2_p46", "sigcu3_p46", "impcu3_p46"}),
])
def test_only_the_jobs_columns_of_touched_rows_change(spark, name, job, replaced):
    folder, root = data_dir("sf0.001"), work_area(spark, "stored-test")
    t = Tables(spark, folder)
    result = job(spark, folder, root=root)
    table = stored(spark, root, "clearing_txns")
    before = t.clearing_txns.join(scoped_loads(t.load_ledger, name).select("load_id"), "load_id", "left_semi")
    same = [c for c in before.columns if c not in replaced]
    assert rows_of_spark(table.select(*same)) == rows_of_spark(before.select(*same))
    touched = result.select("load_id", "record_no").distinct()
    rest = lambda rows: rows_of_spark(rows.join(touched, ["load_id", "record_no"], "left_anti").select(*before.columns))
    assert rest(table) == rest(before)
    if name == "accounts":
        assert rows_of_spark(stored(spark, root, "account_exceptions")) == rows_of_spark(accounts.find_unassigned(spark, folder))
    if name == "interchange":
        assert rows_of_spark(stored(spark, root, "interchange_failures")) == rows_of_spark(interchange.interchange_failures(spark, folder))


def test_exceptions_of_other_loads_stay(spark):
    folder, root = data_dir("sf0.001"), work_area(spark, "exceptions-test")
    every = accounts.find_unassigned(spark, folder).checkpoint()
    loads = Tables(spark, folder).load_ledger
    slot = loads.join(every, "load_id", "left_semi").select("session_date", "process_hour").orderBy("session_date", "process_hour").limit(1)
    accounts.assign_accounts(spark, folder, slots=slot, exceptions=every, root=root)
    assert rows_of_spark(stored(spark, root, "account_exceptions")) == rows_of_spark(every)


def test_a_dispute_meets_the_records_of_its_trace_time_and_card(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    messages = decrypt_rows(ingest.decode_records_of(t, "ACCP")).collect()
    columns = ["idetra_p11", "timloc_p12", "numtar_p02", *disputes.ORIGINAL.values()]
    known = defaultdict(set)
    for rows in (t.clearing_txns, ingest.decode_records_of(t, "EXMX").filter(~F.col("rejected"))):
        for r in decrypt_rows(rows).select(*columns).collect():
            if None not in r[:3]:
                known[tuple(r[:3])].add(tuple(r[3:]))
    want = {}
    for m in messages:
        found = known.get((m.oritra_p56, m.oritim_p56, m.numtar_p02), set())
        want[m.path, m.record_no] = (m.codraz_p25, len(found), *(next(iter(found)) if len(found) == 1 else [None] * 5))
    got = {(r[0], r[1]): tuple(r[2:]) for r in disputes.match_disputes(spark, folder).collect()}
    assert got == want
    assert any(row[1] for row in want.values())
