"""The salted join path gives the same rows as the broadcast path."""

from collections import Counter

from pyspark.sql import functions as F

from clearwell.operators import accounts as acc
from clearwell.operators.decrypt import decrypt_card_numbers
from clearwell.operators.scope import job_rows
from clearwell.sources.tables import Tables
from tests.helpers import data_dir


def _rows(spark, **opts):
    t = Tables(spark, data_dir("odd"))
    rows = job_rows(decrypt_card_numbers(t.clearing_txns, t.load_ledger), t.load_ledger, "accounts")
    rows = acc.derive_subtype(acc.attach_product(acc.classify_transactions(rows), t.card_bins))
    rows = acc.resolve_account(acc.attach_acquirer(rows), acc.active_accounts(t.merchant_accounts), **opts)
    rows = acc.attach_tax_rates(rows, t.merchants, t.tax_rates, **opts)
    cols = ["load_id", "record_no", "tier", "account_id", "account_failed", "islr_rate", "iva_rate", "tax_miss", "tax_failed"]
    return Counter(map(tuple, rows.select(*cols).collect()))


def test_salted_join_matches_broadcast_join(spark):
    broadcast = _rows(spark)
    salted = _rows(spark, max_broadcast_bytes=0, hot_share=0.001, buckets=7)
    assert salted == broadcast


def test_hot_keys_are_found(spark):
    from clearwell.operators.joins import lookup_join

    records = spark.range(1000).select(
        F.when(F.col("id") < 400, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("k"), "id"
    )
    lookup = spark.createDataFrame([("HOT", 1), ("500", 2)], "key string, v int")
    out = lookup_join(records, lookup, [F.col("k")], ["key"], max_broadcast_bytes=0, buckets=4)
    assert out.count() == 1000
    assert out.filter(F.col("v") == 1).count() == 400 and out.filter(F.col("v") == 2).count() == 1
