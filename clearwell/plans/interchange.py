"""The interchange job and its reports, as (spark, tables_dir) entry points.

In-scope records are those of finished loads of the interchange feeds whose
lot matches the feed's lot.  Each record's fee is recomputed and split into
fees 1-3; a load with any failing rate lookup keeps all its stored fees and
is reported with its first failing lookup.  Other loads are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.operators import interchange as ic
from clearwell.operators.failures import fail_loads
from clearwell.operators.rate_conflicts import rate_conflicts
from clearwell.operators.scope import job_rows
from clearwell.plans.stored_jobs import store_job
from clearwell.session import work_area
from clearwell.sources.store import write_state
from clearwell.sources.tables import Tables

AMOUNT = ic.AMOUNT


def scoped_rows(t: Tables, slots: DataFrame | None = None) -> DataFrame:
    return job_rows(t.clearing_txns, t.load_ledger, "interchange", slots)


def interchange_rows(t: Tables, slots: DataFrame | None = None) -> DataFrame:
    """In-scope rows with every lookup, the split and ``load_failed``.

    All interchange lookups are broadcast joins of small rate tables, so the
    set of failed loads simply re-reads the in-scope rows rather than
    checkpointing them.
    """
    rows = ic.interchange_rows(scoped_rows(t, slots), t.fee_rates, t.mcc_rates, t.fx_rates)
    return fail_loads(rows, F.col("row_fails"), ledger=t.load_ledger)


def recomputed(rows: DataFrame) -> DataFrame:
    """The written fee columns: recomputed for good loads, stored for failed ones."""
    ok = ~F.col("load_failed")
    return rows.withColumns(
        {
            "new_impcu1_p46": F.when(ok, F.col("fee1")).otherwise(F.col("impcu1_p46").cast(AMOUNT)),
            "new_impcu2_p46": F.when(ok, F.col("fee2")).otherwise(F.col("impcu2_p46").cast(AMOUNT)),
            "new_sigcu3_p46": F.when(ok, F.col("sign3")).otherwise(F.col("sigcu3_p46")),
            "new_impcu3_p46": F.when(ok, F.col("fee3")).otherwise(F.col("impcu3_p46").cast(AMOUNT)),
        }
    )


# ------------------------------------------------------------ entry points


def prepare_fee_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised date, service code, fee tokens, acquirer and loyalty context."""
    rows = ic.prepare_fee_inputs(scoped_rows(Tables(spark, tables_dir)))
    return rows.select(
        "load_id", "record_no", "record_date", "service_code", "token1", "token2", "token3",
        "token4", "acquirer_code", "loyalty_context",
    )


def issuer_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed sum of the issuer's fee groups 1 and 2."""
    rows = scoped_rows(Tables(spark, tables_dir))
    return rows.select("load_id", "record_no", ic.issuer_fee_expr().alias("issuer_fee"))


def acquirer_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed acquirer fee (groups 3 and 4) net of the loyalty share."""
    rows = ic.attach_loyalty_share(scoped_rows(Tables(spark, tables_dir)))
    return rows.select("load_id", "record_no", ic.acquirer_fee_expr(F.col("share")).alias("acquirer_fee"))


def assign_ird(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interchange rate designator of every in-scope record."""
    return ic.assign_ird(scoped_rows(Tables(spark, tables_dir))).select("load_id", "record_no", "ird")


def attach_loyalty_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty share of every in-scope record."""
    rows = ic.attach_loyalty_share(scoped_rows(Tables(spark, tables_dir)))
    return rows.select("load_id", "record_no", "share")


def _rated(t: Tables) -> DataFrame:
    rows = ic.assign_ird(ic.prepare_fee_inputs(scoped_rows(t)))
    return ic.attach_interchange_rate(rows, t.fee_rates)


def attach_interchange_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective rate by type, designator and record date, with the match count."""
    return _rated(Tables(spark, tables_dir)).select(
        "load_id", "record_no", "n_matches", "percent", "fixed_fee"
    )


def fee_rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interchange rates that are valid on the same day, with the records and loads they fail."""
    t = Tables(spark, tables_dir)
    rows = ic.assign_ird(ic.prepare_fee_inputs(scoped_rows(t)))
    records = rows.select("load_id", F.substring("tiptra_p48", 1, 2).alias("txn_type"), "ird", "record_date")
    return rate_conflicts(t.fee_rates, records)


def fallback_mcc_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant-category rate for records that found no interchange rate."""
    t = Tables(spark, tables_dir)
    rows = ic.fallback_mcc_rate(_rated(t), t.mcc_rates).filter(F.col("n_matches") == 0)
    return rows.select(
        "load_id", "record_no", F.col("mcc_pct").alias("pct"),
        F.col("mcc_fixed_fee").alias("fixed_fee"), F.col("mcc_fails").alias("fails"),
    )


def distinct_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange rates collapsed per brand and day, with the count of distinct values."""
    return ic.distinct_fx_rates(Tables(spark, tables_dir).fx_rates)


def attach_fx_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MC rate of exactly the day before each in-scope record's date."""
    t = Tables(spark, tables_dir)
    rows = ic.attach_fx_rate(ic.prepare_fee_inputs(scoped_rows(t)), t.fx_rates)
    return rows.select("load_id", "record_no", "fx", F.col("fx_fails").alias("fails"))


def split_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fee split into a percentage part, a fixed part and a signed remainder."""
    t = Tables(spark, tables_dir)
    rows = ic.interchange_rows(scoped_rows(t), t.fee_rates, t.mcc_rates, t.fx_rates)
    return rows.select("load_id", "record_no", "total", "fee1", "fee2", "sign3", "fee3")


RECOMPUTED = ["load_id", "record_no", "ird", "impcu1_p46", "impcu2_p46", "sigcu3_p46", "impcu3_p46", "load_failed"]


def recompute_interchange(
    spark: SparkSession, tables_dir: str, slots: DataFrame | None = None, root: str | None = None
) -> DataFrame:
    """Rewritten fees 1-3 of every in-scope record; failed loads keep theirs.

    ``slots`` (session_date, process_hour) restricts the job to their loads.
    Under ``root`` the job stores its loads' rows, and the failed loads with
    their first failing lookup.
    """
    t = Tables(spark, tables_dir)
    root = root or work_area(spark, "interchange")
    rows = recomputed(interchange_rows(t, slots))
    rows = rows.withColumns({c: F.col(f"new_{c}") for c in RECOMPUTED if f"new_{c}" in rows.columns})
    stored = store_job(t, "interchange", rows, [*RECOMPUTED, "row_fails", "failed_lookup"], root, slots)
    write_state(first_failures(stored), root, "interchange_failures")
    return stored.select(*RECOMPUTED)


def first_failures(rows: DataFrame) -> DataFrame:
    """Failed loads with their first failing record and lookup."""
    first = F.min(F.struct("record_no", "failed_lookup"))
    return rows.filter("row_fails").groupBy("load_id", "file_code").agg(first.alias("_first"), F.count(F.lit(1)).alias("failing_rows")).select(
        "load_id", "file_code", F.col("_first.record_no").alias("first_record_no"),
        F.col("_first.failed_lookup").alias("failed_lookup"), "failing_rows",
    )


def interchange_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed loads with their first failing record and lookup."""
    return first_failures(interchange_rows(Tables(spark, tables_dir)))


def interchange_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: old and new fee totals and records that break the balance law.

    The feed reported is the load's feed in the ledger.
    """
    t = Tables(spark, tables_dir)
    rows = recomputed(interchange_rows(t)).drop("file_code")
    signed3 = F.when(F.col("new_sigcu3_p46") == "D", -F.col("new_impcu3_p46")).otherwise(
        F.col("new_impcu3_p46")
    )
    law = F.col("fee1") + F.col("fee2") + F.when(F.col("sign3") == "D", -F.col("fee3")).otherwise(F.col("fee3"))
    broken = ~F.col("load_failed") & F.coalesce(law != F.col("total"), F.lit(True))
    per_load = rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("total")).cast(AMOUNT).alias("old_total"),
        F.sum("new_impcu1_p46").cast(AMOUNT).alias("new_fee1"),
        F.sum("new_impcu2_p46").cast(AMOUNT).alias("new_fee2"),
        F.sum(signed3).cast(AMOUNT).alias("new_fee3_signed"),
        F.count_if(broken).alias("n_unbalanced"),
        F.max("load_failed").alias("load_failed"),
    )
    feeds = t.load_ledger.select("load_id", "file_code")
    return per_load.join(feeds, "load_id", "left").select(
        "load_id", "file_code", "n_rows", "old_total", "new_fee1", "new_fee2", "new_fee3_signed",
        "n_unbalanced", "load_failed",
    )


def daily_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees per session date and feed before and after recomputation."""
    rows = recomputed(interchange_rows(Tables(spark, tables_dir)))
    return rows.groupBy("session_date", "file_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("load_failed")).alias("n_failed_rows"),
        F.sum("imptra_p04").cast("decimal(22,0)").alias("amount"),
        F.sum("impcu1_p46").cast(AMOUNT).alias("stored_fee1"),
        F.sum("new_impcu1_p46").cast(AMOUNT).alias("new_fee1"),
        F.sum("impcu2_p46").cast(AMOUNT).alias("stored_fee2"),
        F.sum("new_impcu2_p46").cast(AMOUNT).alias("new_fee2"),
    )
