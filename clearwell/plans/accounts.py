"""The accounts job and its reports, as (spark, tables_dir) entry points.

For every in-scope record (finished loads of the accounts feeds, MTI in set
M) the job classifies the transaction, derives the account subtype, finds
the merchant's deposit account in three tiers, the card's issuing bank and
the merchant's tax rates, and rewrites three columns: the deposit account
(``ctaabo_p48``), the settlement tag (``filler_p62``) and the product code
inside ``filler_p48``.  A record with no account is an exception; a lookup
that is ambiguous fails its whole load, which then keeps its stored values.

The whole job is one lazy plan of narrow projections and left joins against
lookup tables aggregated to unique keys; the only shuffle of the
transactions is the one Catalyst picks for joins to dimensions too large to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.catalogue import JOBS
from clearwell.operators import accounts as acc
from clearwell.operators.decrypt import decrypt_card_numbers
from clearwell.operators.failures import fail_loads
from clearwell.operators.ledger import positions
from clearwell.operators.lookups import lookup_cardinality as lookup_cardinality_op
from clearwell.operators.scope import filter_job_rows as filter_job_rows_op
from clearwell.operators.scope import job_rows, scoped_loads
from clearwell.operators.storage import replace_account_exceptions
from clearwell.plans.stored_jobs import store_job
from clearwell.session import work_area
from clearwell.sources.store import write_state
from clearwell.sources.tables import Tables

EXCEPTION_COLUMNS = [
    "load_id", "idemen_p00", "codpro_p03", "punser_p22", "ideadq_p32",
    "ideest_p42", "tiptra_p48", "attempted_type", "txn_class", "account_id",
]


def _decrypted(t: Tables) -> DataFrame:
    return decrypt_card_numbers(t.clearing_txns, t.load_ledger)


def _subtyped(rows: DataFrame, card_bins: DataFrame) -> DataFrame:
    rows = acc.classify_transactions(rows)
    rows = acc.attach_product(rows, card_bins)
    return acc.derive_subtype(rows)


def account_rows(t: Tables, slots: DataFrame | None = None) -> DataFrame:
    """In-scope rows with every computed column of the accounts job.

    Adds txn_class, product, subtype, acquirer, tier, account columns,
    issuer_bank, tax rates, the new ctaabo_p48 / filler_p62 / filler_p48
    (prefixed ``new_``) and ``load_failed``.  ``slots`` (session_date,
    process_hour) restricts the job to the loads of those slots.
    """
    # Scope first, so only in-scope rows (all of finished loads) are decrypted.
    scoped = job_rows(t.clearing_txns, t.load_ledger, "accounts", slots)
    rows = decrypt_card_numbers(scoped, t.load_ledger)
    # Both lookups by card come first: the clear number goes before any row is moved or stored.
    rows = acc.attach_issuer(_subtyped(rows, t.card_bins), t.card_bins).drop("numtar_p02")
    rows = acc.attach_acquirer(rows)
    rows = acc.resolve_account(rows, acc.active_accounts(t.merchant_accounts), t.merchant_accounts)
    rows = acc.attach_tax_rates(rows, t.merchants, t.tax_rates)
    row_failed = F.col("unknown_acquirer") | F.col("account_failed") | F.col("tax_failed")
    rows = fail_loads(rows, row_failed, ledger=t.load_ledger)
    ok = ~F.col("load_failed")
    new_filler = acc.patched_filler_expr()
    return (
        rows.withColumn("new_filler_p48", F.when(ok, new_filler).otherwise(F.col("filler_p48")))
        .withColumn(
            "new_ctaabo_p48",
            F.when(ok, F.coalesce(F.col("account_no"), F.col("ctaabo_p48"))).otherwise(
                F.col("ctaabo_p48")
            ),
        )
        .withColumn(
            "new_filler_p62", F.when(ok, acc.settlement_tag_expr()).otherwise(F.col("filler_p62"))
        )
    )


# ------------------------------------------------------------ entry points


def classify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction class of every stored clearing record."""
    t = Tables(spark, tables_dir)
    return acc.classify_transactions(t.clearing_txns).select("load_id", "record_no", "txn_class")


def attach_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher product of every stored record's card BIN."""
    t = Tables(spark, tables_dir)
    return acc.attach_product(_decrypted(t), t.card_bins).select("load_id", "record_no", "product")


def derive_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and account subtype of every stored record."""
    t = Tables(spark, tables_dir)
    rows = _subtyped(_decrypted(t), t.card_bins)
    return rows.select("load_id", "record_no", "txn_class", "subtype")


def patch_product_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filler with the product code written in, for in-scope records."""
    t = Tables(spark, tables_dir)
    rows = decrypt_card_numbers(job_rows(t.clearing_txns, t.load_ledger, "accounts"), t.load_ledger)
    return acc.patch_product_code(_subtyped(rows, t.card_bins)).select("load_id", "record_no", "filler_p48")


def attach_acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirer code of every stored record; unknown ids flagged."""
    t = Tables(spark, tables_dir)
    return acc.attach_acquirer(t.clearing_txns).select(
        "load_id", "record_no", "acquirer", F.col("unknown_acquirer").alias("unknown")
    )


def active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active merchant deposit links with a bank account."""
    t = Tables(spark, tables_dir)
    return acc.active_accounts(t.merchant_accounts)


def _resolved(t: Tables) -> DataFrame:
    rows = decrypt_card_numbers(job_rows(t.clearing_txns, t.load_ledger, "accounts"), t.load_ledger)
    rows = _subtyped(rows, t.card_bins)
    rows = acc.attach_acquirer(rows)
    return acc.resolve_account(rows, acc.active_accounts(t.merchant_accounts), t.merchant_accounts)


def resolve_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit account tier and account of every in-scope record."""
    t = Tables(spark, tables_dir)
    return _resolved(t).select(
        "load_id", "record_no", "tier", "account_id", "account_no", "bank_code",
        F.col("account_failed").alias("failed"),
    )


def attach_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuing bank of every stored record's card BIN."""
    t = Tables(spark, tables_dir)
    return acc.attach_issuer(_decrypted(t), t.card_bins).select("load_id", "record_no", "issuer_bank")


def attach_tax_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income-tax and VAT rates of every in-scope record."""
    t = Tables(spark, tables_dir)
    rows = job_rows(t.clearing_txns, t.load_ledger, "accounts")
    rows = acc.attach_tax_rates(rows, t.merchants, t.tax_rates)
    return rows.select(
        "load_id", "record_no", "islr_rate", "iva_rate", "tax_miss",
        F.col("tax_failed").alias("failed"),
    )


def unassigned_rows(rows: DataFrame) -> DataFrame:
    """Exception rows: in-scope records of non-failed loads with no account."""
    return rows.filter((F.col("tier") == 0) & ~F.col("load_failed")).select(
        "load_id", "idemen_p00", "codpro_p03", "punser_p22", "ideadq_p32", "ideest_p42",
        "tiptra_p48", F.lit("02").alias("attempted_type"), "txn_class",
        F.lit(None).cast("bigint").alias("account_id"),
    )


def find_unassigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One exception row per in-scope record that found no deposit account."""
    return unassigned_rows(account_rows(Tables(spark, tables_dir)))


def pack_settlement_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement tag of every in-scope record (NULL for failed loads)."""
    rows = account_rows(Tables(spark, tables_dir))
    return rows.select(
        "load_id", "record_no",
        F.when(~F.col("load_failed"), F.col("new_filler_p62")).alias("filler_p62"),
    )


def override_deposit_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit account of every in-scope record after assignment."""
    rows = account_rows(Tables(spark, tables_dir))
    return rows.select("load_id", "record_no", F.col("new_ctaabo_p48").alias("ctaabo_p48"))


ASSIGNED = [
    "load_id", "record_no", "txn_class", "subtype", "tier", "account_id", "ctaabo_p48", "filler_p62",
    "filler_p48", "load_failed",
]


def assigned_rows(t: Tables, slots: DataFrame | None = None) -> DataFrame:
    """In-scope rows with the job's values in the stored columns' places."""
    rows = account_rows(t, slots)
    ok = ~F.col("load_failed")
    return rows.withColumns({
        "tier": F.when(ok, F.col("tier")),
        "account_id": F.when(ok, F.col("account_id")),
        "ctaabo_p48": F.col("new_ctaabo_p48"),
        "filler_p62": F.col("new_filler_p62"),
        "filler_p48": F.col("new_filler_p48"),
    })


def assign_accounts(
    spark: SparkSession, tables_dir: str, slots: DataFrame | None = None, exceptions: DataFrame | None = None,
    root: str | None = None,
) -> DataFrame:
    """Per in-scope record: class, subtype, tier, account and rewritten columns.

    ``slots`` (session_date, process_hour) restricts the job to their loads.
    Under ``root`` the job stores its loads' rows, the account exceptions
    (those given, with the rows of its loads replaced) and a report of errors
    by load.
    """
    t = Tables(spark, tables_dir)
    root = root or work_area(spark, "accounts")
    stored = store_job(t, "accounts", assigned_rows(t, slots), [*ASSIGNED, "tax_miss"], root, slots)
    unassigned = unassigned_rows(stored)
    if exceptions is not None:
        loads = scoped_loads(t.load_ledger, "accounts", slots)
        unassigned = replace_account_exceptions(exceptions, unassigned, loads)
    write_state(unassigned, root, "account_exceptions")
    ok = ~F.col("load_failed")
    report = stored.groupBy("load_id").agg(
        F.max("load_failed").alias("load_failed"),
        F.count_if(ok & (F.col("tier") == 0)).alias("without_account"),
        F.count_if(ok & F.col("tax_miss")).alias("without_tax_rate"),
    )
    write_state(report, root, "accounts_report")
    return stored.select(*ASSIGNED)


def settlement_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and count per session date, class and deposit account.

    Records with no account fall in the group whose account is NULL; loads
    that fail the job are left out.  Partial aggregation runs before the
    shuffle, so the busiest merchant costs one partial row per task.
    """
    rows = account_rows(Tables(spark, tables_dir)).filter(~F.col("load_failed"))
    return rows.groupBy("session_date", "txn_class", "account_id", "bank_code").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum("imptra_p04").cast("decimal(22,0)").alias("amount"),
    )


def unassigned_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose records found no account, worst first, with a rank."""
    rows = account_rows(Tables(spark, tables_dir))
    rows = rows.filter((F.col("tier") == 0) & ~F.col("load_failed"))
    grouped = rows.groupBy(
        F.rtrim("ideest_p42").alias("merchant"), "txn_class"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("imptra_p04").cast("decimal(22,0)").alias("amount"),
        F.min("session_date").alias("first_session"),
        F.max("session_date").alias("last_session"),
    )
    # Ranked over the per-(merchant, class) summary with distributed
    # positions; a merchant left blank in the records ranks after named ones.
    order = [
        F.col("n_rows").desc(), F.col("merchant").asc_nulls_last(), F.col("txn_class").asc_nulls_last()
    ]
    ranked = positions(grouped, order, "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def lookup_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind every lookup key of the dimensions (missing/ambiguous keys)."""
    t = Tables(spark, tables_dir)
    return lookup_cardinality_op(
        acc.active_accounts(t.merchant_accounts), t.card_bins, t.merchants, t.tax_rates,
        t.mcc_rates, t.fx_rates,
    )


def filter_job_rows(spark: SparkSession, tables_dir: str, job: str | None = None) -> DataFrame:
    """Stored records the given enrichment job touches (default: every job)."""
    t = Tables(spark, tables_dir)
    jobs = [job] if job else list(JOBS)
    return filter_job_rows_op(t.clearing_txns, t.load_ledger, jobs)
