"""Laws the jobs keep on the stored tables."""

from pyspark.sql import functions as F
from clearwell.plans import accounts, interchange, ledger, storage
from clearwell.sources.tables import Tables
from tests.helpers import data_dir, rows_of_spark


def test_rerun_gives_same_rows(spark):
    folder = data_dir("sf0.001")
    assert rows_of_spark(interchange.recompute_interchange(spark, folder)) == rows_of_spark(
        interchange.recompute_interchange(spark, folder)
    )


def test_fee_law_holds_where_all_parts_are_known(spark):
    folder = data_dir("odd")
    split = interchange.split_fees(spark, folder).dropna(subset=["total", "fee1", "fee2", "fee3"])
    signed3 = F.when(F.col("sign3") == "D", -F.col("fee3")).otherwise(F.col("fee3"))
    assert split.filter(F.col("fee1") + F.col("fee2") + signed3 != F.col("total")).count() == 0
    assert split.count() > 0


def test_repartitioning_changes_nothing(spark):
    folder = data_dir("sf0.001")
    before = rows_of_spark(accounts.settlement_by_account(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(accounts.settlement_by_account(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_duplicates_report_matches_brute_force(spark):
    folder = data_dir("odd")
    rows = Tables(spark, folder).clearing_txns.collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.load_id, r.record_no), []).append(tuple(r))
    want = {k: (len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1}
    got = {(r.load_id, r.record_no): (r.copies, r.identical) for r in storage.duplicate_record_report(spark, folder).collect()}
    assert got == want


def test_register_loads_twice_changes_nothing(spark):
    import datetime as dt

    from clearwell.operators import ledger as lg
    from clearwell.sources.landing import resolve_feeds

    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    arrivals = resolve_feeds(t.landed_files).filter(F.col("known"))
    now = dt.datetime(2025, 3, 24, 7, 0)
    once = lg.register_loads(t.load_ledger, arrivals, now).checkpoint()
    twice = lg.register_loads(once, arrivals, now)
    assert rows_of_spark(once) == rows_of_spark(twice)
    new = once.join(t.load_ledger, "load_id", "left_anti")
    top = t.load_ledger.agg(F.max("load_id")).first()[0]
    assert new.filter(F.col("load_id") <= top).count() == 0
    assert new.select("load_id").distinct().count() == new.count()


def test_set_load_status_last_change_wins(spark):
    import datetime as dt

    folder = data_dir("sf0.001")
    first_id = Tables(spark, folder).load_ledger.agg(F.min("load_id")).first()[0]
    out = ledger.set_load_status(spark, folder, changes=[(first_id, "X"), (first_id, "E"), (1, "F")], now=dt.datetime(2025, 3, 25))
    row = out.filter(F.col("load_id") == first_id).first()
    assert (row.status, row.updated_at) == ("E", dt.datetime(2025, 3, 25))
    assert out.count() == Tables(spark, folder).load_ledger.count()


def test_interchange_failures_name_exactly_the_failed_loads(spark):
    folder = data_dir("odd")
    failed = {r.load_id for r in interchange.recompute_interchange(spark, folder).filter("load_failed").select("load_id").distinct().collect()}
    report = interchange.interchange_failures(spark, folder).collect()
    assert {r.load_id for r in report} == failed
    assert all(r.failed_lookup in ("interchange_rate", "mcc_rate", "fx_rate") for r in report)


def test_feed_coverage_counts_every_ledger_load(spark):
    folder = data_dir("sf0.001")
    total = sum(r.n_loads for r in ledger.feed_coverage(spark, folder).collect())
    assert total == Tables(spark, folder).load_ledger.count()
