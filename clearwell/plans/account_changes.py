"""Rerunning the accounts job after deposit links have changed.

Only loads with a record of a merchant whose active links differ can come out
otherwise, so only they are run again.  Their rows are resolved under both
versions of the links side by side, which tells for each stored row what changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.functions.text import rtrim_key
from clearwell.operators import accounts as acc
from clearwell.operators.decrypt import decrypt_card_numbers
from clearwell.operators.failures import broadcast_by_ledger, broadcast_if_at_most
from clearwell.operators.scope import job_rows, scoped_loads, untouched_rows
from clearwell.operators.storage import replace_account_exceptions
from clearwell.plans.accounts import unassigned_rows
from clearwell.session import checkpoint_root
from clearwell.sources import store as st
from clearwell.sources.tables import Tables

COMPARED = ("account_id", "ctaabo_p48", "filler_p62", "load_failed")
VERSIONS = ("old", "new")


def affected_loads(t: Tables, old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Ledger rows of the job's loads with a record of a merchant whose active links differ."""
    old, new = acc.active_accounts(old_links), acc.active_accounts(new_links)
    changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select("acquirer", "merchant").distinct()
    rows = acc.attach_acquirer(job_rows(t.clearing_txns, t.load_ledger, "accounts"))
    keys = rows.select("load_id", "acquirer", rtrim_key("ideest_p42").alias("merchant"))
    hit = keys.join(broadcast_if_at_most(changed), ["acquirer", "merchant"], "left_semi").select("load_id").distinct()
    return t.load_ledger.join(hit, "load_id", "left_semi")


def _under(rows: DataFrame, links: DataFrame, version: str) -> DataFrame:
    """Adds the job's columns under one version of the links, in one struct."""
    fails = F.col("unknown_acquirer") | F.col("account_failed") | F.col("tax_failed")
    resolved = acc.resolve_account(rows, acc.active_accounts(links), links)
    result = F.struct(
        "tier", "account_id", F.coalesce("account_no", "ctaabo_p48").alias("ctaabo_p48"),
        acc.settlement_tag_expr().alias("filler_p62"), fails.alias("fails"))
    return resolved.withColumn(version, result).drop("tier", "account_id", "account_no", "bank_code", "account_failed")


def reassign_changed_accounts(
    t: Tables, old_links: DataFrame, new_links: DataFrame, root: str, exceptions: DataFrame | None = None
) -> DataFrame:
    """Rows whose account, tag or failure differs between two versions of the deposit links.

    Each has both versions' values as ``old_*`` and ``new_*``.  Under ``root`` the run
    stores the affected loads' rows as the new version leaves them, the account exceptions
    (those given, with the affected loads' replaced) and the affected loads.
    """
    checkpoint_root(t.spark)
    loads = affected_loads(t, old_links, new_links).checkpoint()
    rows = decrypt_card_numbers(job_rows(t.clearing_txns, loads, "accounts"), loads)
    rows = acc.attach_issuer(acc.attach_product(rows, t.card_bins), t.card_bins).drop("numtar_p02")
    rows = acc.attach_acquirer(acc.derive_subtype(acc.classify_transactions(rows)))
    rows = acc.attach_tax_rates(rows, t.merchants, t.tax_rates)
    rows = _under(_under(rows, old_links, "old"), new_links, "new").checkpoint()

    failed = rows.groupBy("load_id").agg(*[F.max(f"{v}.fails").alias(f"{v}_load_failed") for v in VERSIONS])
    rows = rows.join(broadcast_by_ledger(failed, t.load_ledger), "load_id")
    for version in VERSIONS:
        ok = ~F.col(f"{version}_load_failed")
        rows = rows.withColumns({
            f"{version}_account_id": F.when(ok, F.col(f"{version}.account_id")),
            f"{version}_ctaabo_p48": F.when(ok, F.col(f"{version}.ctaabo_p48")).otherwise(F.col("ctaabo_p48")),
            f"{version}_filler_p62": F.when(ok, F.col(f"{version}.filler_p62")).otherwise(F.col("filler_p62")),
        })

    written = {"ctaabo_p48": F.col("new_ctaabo_p48"), "filler_p62": F.col("new_filler_p62"),
               "filler_p48": F.when(F.col("new_load_failed"), F.col("filler_p48")).otherwise(acc.patched_filler_expr())}
    columns = t.clearing_txns.columns
    touched = rows.select(*[written.get(c, F.col(c)).alias(c) for c in columns])
    others = untouched_rows(t.clearing_txns, loads, "accounts").select(*columns)
    st.write_load_partitions(touched.unionByName(others), f"{root}/clearing_txns")
    unassigned = unassigned_rows(rows.withColumns({
        "tier": F.col("new.tier"), "load_failed": F.col("new_load_failed"), "account_id": F.col("new.account_id")}))
    if exceptions is not None:
        unassigned = replace_account_exceptions(exceptions, unassigned, scoped_loads(loads, "accounts"))
    st.write_state(unassigned, root, "account_exceptions")
    st.write_state(loads, root, "rerun_loads")

    pairs = [(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in COMPARED]
    same = F.lit(True)
    for old, new in pairs:
        same = same & old.eqNullSafe(new)
    return rows.filter(~same).select("load_id", "record_no", *[column for pair in pairs for column in pair])
