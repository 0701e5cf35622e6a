"""Jobs that find what a change or a conflict in reference tables does to stored records."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from clearwell.operators.rate_conflicts import rate_conflicts
from clearwell.plans import accounts, interchange
from clearwell.plans.account_changes import COMPARED, affected_loads, reassign_changed_accounts
from clearwell.session import work_area
from clearwell.sources.tables import Tables
from tests.helpers import data_dir


def test_rate_conflicts_equal_all_pairs(spark):
    rng = random.Random(7)
    day = lambda n: dt.date(2025, 3, 1) + dt.timedelta(days=n)
    rates = [(rng.choice("ab"), rng.choice("xy"), start := rng.randint(0, 20), start + rng.randint(-2, 6)) for _ in range(40)]
    rates += [rates[0]] * 2 + [("a", "x", 5, 5), ("a", "x", 5, 5)]
    records = [(rng.randint(1, 9), rng.choice("ab"), rng.choice("xyz"), rng.randint(0, 25)) for _ in range(300)] + [(1, None, "x", 3)]
    found = rate_conflicts(
        spark.createDataFrame([(t, i, day(a), day(b)) for t, i, a, b in rates], "txn_type string, ird string, valid_from date, valid_to date"),
        spark.createDataFrame([(load, t, i, day(d)) for load, t, i, d in records], "load_id long, txn_type string, ird string, record_date date"))
    want = Counter()
    for k, one in enumerate(rates):
        for other in rates[:k]:
            (t, i, a, b), (t2, i2, c, d) = sorted([one, other], key=lambda r: r[2:])
            if (t, i) == (t2, i2) and a <= b and c <= d and c <= b:
                hits = [r[0] for r in records if r[1:3] == (t, i) and c <= r[3] <= min(b, d)]
                want[t, i, day(a), day(b), day(c), day(d), day(c), day(min(b, d)), len(hits), len(set(hits))] += 1
    assert Counter(map(tuple, found.collect())) == want


def test_conflicting_rates_count_the_records_with_several_matches(spark):
    folder = data_dir("sf0.01")
    several = interchange.attach_interchange_rate(spark, folder).filter("n_matches >= 2").count()
    found = interchange.fee_rate_conflicts(spark, folder).collect()
    assert len(found) == 1 and found[0].n_records == several > 0


def test_changed_links_rerun_only_the_loads_they_affect(spark):
    folder = data_dir("odd")
    links = Tables(spark, folder).merchant_accounts
    old = links.filter(F.col("account_id") % 20 != 0)
    new = links.withColumn("state", F.when(F.col("account_id") % 20 == 10, 0).otherwise(F.col("state")).cast("int"))
    t = Tables(spark, folder)

    def results(version):
        rows = accounts.assigned_rows(Tables(spark, folder, {"merchant_accounts": version}))
        found = {}
        for r in rows.select("load_id", "record_no", *COMPARED).collect():
            found.setdefault((r.load_id, r.record_no), []).append(tuple(r[2:]))
        return {key: sorted(values, key=repr) for key, values in found.items()}

    before, after = results(old), results(new)
    want = Counter()
    for key, values in before.items():
        for a, b in zip(values, after[key]):
            if a != b:
                want[(*key, *[v for pair in zip(a, b) for v in pair])] += 1
    root = work_area(spark, "changes-test")
    changed = reassign_changed_accounts(t, old, new, root).collect()
    assert Counter(map(tuple, changed)) == want and want
    loads = {r.load_id for r in affected_loads(t, old, new).collect()}
    assert {r.load_id for r in changed} <= loads < {r.load_id for r in t.load_ledger.collect()}
    stored = spark.read.parquet(f"{root}/clearing_txns")
    assert stored.count() == t.clearing_txns.filter(F.col("load_id").isin(list(loads))).count()
    kept = {(r.load_id, r.record_no, r.ctaabo_p48) for r in stored.select("load_id", "record_no", "ctaabo_p48").collect()}
    assert {(r.load_id, r.record_no, r.new_ctaabo_p48) for r in changed} <= kept
    assert affected_loads(t, old, old).isEmpty()
