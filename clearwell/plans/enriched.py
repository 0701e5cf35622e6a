"""The enriched clearing table: every job's columns applied to every stored row.

This is what an hourly run leaves behind.  One plan computes, for every
stored row, the clear card number, the device type, the rescaled loyalty
amount, the account columns and the recomputed fees; each job's values are
taken only for rows in that job's scope, and only when the row's load did
not fail that job.  All other rows and columns stay exactly as stored.

The lookups run once: the wide candidate rows are stored under the shared
checkpoint folder, and the per-job sets of failed loads, the reports and the
final projection read their columns of them instead of repeating the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.operators import accounts as acc
from clearwell.operators import enrich as en
from clearwell.operators import interchange as ic
from clearwell.operators.decrypt import decrypt_card_numbers
from clearwell.operators.failures import broadcast_by_ledger, failed_loads
from clearwell.operators.scope import in_scope_flag
from clearwell.session import work_area
from clearwell.sources.store import write_state
from clearwell.sources.tables import Tables

AMOUNT = "decimal(30,10)"
JOB_FLAGS = {
    "device": "in_device",
    "loyalty": "in_loyalty",
    "accounts": "in_accounts",
    "interchange": "in_interchange",
}


def candidate_rows(t: Tables) -> DataFrame:
    """Every stored row with every job's scope flag, lookups and new values."""
    ledger = t.load_ledger
    # Both lookups by card come first: the clear number goes before any row is moved or stored.
    rows = decrypt_card_numbers(t.clearing_txns, ledger)
    rows = acc.attach_issuer(acc.attach_product(rows, t.card_bins), t.card_bins).drop("numtar_p02")
    for job, flag in JOB_FLAGS.items():
        rows = in_scope_flag(rows, ledger, job, flag)
    rows = en.attach_device_type(rows, t.chip_records)
    rows = en.rescale_loyalty_amounts(rows)
    rows = acc.derive_subtype(acc.classify_transactions(rows))
    rows = acc.attach_acquirer(rows)
    rows = acc.resolve_account(rows, acc.active_accounts(t.merchant_accounts), t.merchant_accounts)
    rows = acc.attach_tax_rates(rows, t.merchants, t.tax_rates)
    rows = ic.interchange_rows(rows, t.fee_rates, t.mcc_rates, t.fx_rates)
    return rows.withColumns(
        {
            "device_fails": F.col("ambiguous_chip"),
            "loyalty_fails": F.col("pct_invalid"),
            "accounts_fails": F.col("unknown_acquirer") | F.col("account_failed") | F.col("tax_failed"),
            "interchange_fails": F.col("row_fails"),
        }
    )


def _failed(rows: DataFrame, ledger: DataFrame, job: str) -> DataFrame:
    flag = F.col(JOB_FLAGS[job]) & F.col(f"{job}_fails")
    return broadcast_by_ledger(
        failed_loads(rows, flag).withColumn(f"{job}_failed", F.lit(True)), ledger
    )


def stored_candidates(t: Tables) -> DataFrame:
    """The candidate rows, computed once and stored by column under the shared checkpoint folder."""
    path = write_state(candidate_rows(t), work_area(t.spark, "candidates"), "rows")
    return t.spark.read.parquet(path)


def enriched_transactions(t: Tables, candidates: DataFrame | None = None) -> DataFrame:
    """Stored rows with every job's columns written where the job applies."""
    columns = t.clearing_txns.columns
    rows = stored_candidates(t) if candidates is None else candidates
    for job in JOB_FLAGS:
        rows = rows.join(_failed(rows, t.load_ledger, job), "load_id", "left")
    rows = decrypt_card_numbers(rows, t.load_ledger)

    def applies(job: str) -> Column:
        return F.col(JOB_FLAGS[job]) & F.col(f"{job}_failed").isNull()

    def pick(job: str, new: Column, old: str) -> Column:
        return F.when(applies(job), new).otherwise(F.col(old))

    replaced = {
        "imptra_p04": pick("loyalty", F.col("new_amount"), "imptra_p04").cast(AMOUNT),
        "ctaabo_p48": pick("accounts", F.coalesce(F.col("account_no"), F.col("ctaabo_p48")), "ctaabo_p48"),
        "filler_p62": pick("accounts", acc.settlement_tag_expr(), "filler_p62"),
        "filler_p48": pick("accounts", acc.patched_filler_expr(), "filler_p48"),
        "impcu1_p46": pick("interchange", F.col("fee1"), "impcu1_p46").cast(AMOUNT),
        "impcu2_p46": pick("interchange", F.col("fee2"), "impcu2_p46").cast(AMOUNT),
        "sigcu3_p46": pick("interchange", F.col("sign3"), "sigcu3_p46"),
        "impcu3_p46": pick("interchange", F.col("fee3"), "impcu3_p46").cast(AMOUNT),
    }
    added = {
        "numtar_p02": F.col("numtar_p02"),
        "tipdis_p55": F.when(applies("device"), F.col("tipdis_p55")),
    }
    out = [replaced.get(c, F.col(c)).alias(c) for c in columns]
    return rows.select(*out, *[v.alias(k) for k, v in added.items()])


def enriched_transactions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched clearing table of the stored tables."""
    return enriched_transactions(Tables(spark, tables_dir))
