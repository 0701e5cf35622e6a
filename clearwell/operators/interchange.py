"""Interchange recomputation: fee inputs, designator, rates and the fee split.

For every in-scope record the merchant fee is recomputed and split three
ways: a percentage part (fee 1), a fixed part converted at the day-before
exchange rate (fee 2), and a signed remainder (fee 3) so that

    fee1 + fee2 + signed fee3 = issuer fee + acquirer fee.

All arithmetic stays in decimals.  Rates come from small, effective-dated
tables: each is aggregated to one row per lookup key (an array of validity
ranges for interchange rates) and joined with a left join, so a record is
never multiplied and the range test is an array filter on the joined row.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.dates import yymmdd_to_date
from clearwell.functions.text import chars, pad_left, pad_right
from clearwell.operators.accounts import acquirer_expr

AMOUNT = "decimal(30,10)"
DEBIT_IRD = "MD"


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


# ---------------------------------------------------------------- fee inputs


def fee_token(i: int) -> Column:
    """Fee group ``i`` packed as type (2), sign (1), amount (10); NULL parts are '0'."""
    return F.concat(
        pad_left(F.coalesce(F.col(f"tipcu{i}_p46"), F.lit("0")), 2),
        F.coalesce(F.col(f"sigcu{i}_p46"), F.lit("0")),
        pad_left(F.coalesce(F.col(f"impcu{i}_p46").cast("string"), F.lit("0")), 10),
    )


def loyalty_context() -> Column:
    """28-character context handed to the loyalty-share rule; NULL parts vanish."""
    return F.concat_ws(
        "",
        pad_left(F.col("vtapla_p48"), 2),
        pad_right(chars("filler_p48", 3, 1 << 20), 11),
        pad_left(F.col("mcashb_p48"), 10),
        pad_left(F.col("indpre_p48"), 2, " "),
        pad_left(F.coalesce(chars("numgui_p48", 2, 3), F.lit(" ")), 3, " "),
    )


def prepare_fee_inputs(rows: DataFrame) -> DataFrame:
    """Adds record_date, service_code, token1-4, acquirer_code, loyalty_context."""
    return rows.withColumns(
        {
            "record_date": yymmdd_to_date("sesion_p28"),
            "service_code": pad_left(F.coalesce(F.col("codser_p40"), F.lit("0")), 3),
            "token1": fee_token(1),
            "token2": fee_token(2),
            "token3": fee_token(3),
            "token4": fee_token(4),
            "acquirer_code": acquirer_expr(F.col("ideadq_p32")),
            "loyalty_context": loyalty_context(),
        }
    )


# ----------------------------------------------------------------- fee sums


def signed_fee(i: int) -> Column:
    """+amount for sign C, -amount for D, 0 for any other sign; NULL amount is 0."""
    amount = F.coalesce(F.col(f"impcu{i}_p46"), _dec("0"))
    sign = F.col(f"sigcu{i}_p46")
    return F.when(sign == "C", amount).when(sign == "D", -amount).otherwise(_dec("0"))


def issuer_fee_expr() -> Column:
    return (signed_fee(1) + signed_fee(2)).cast(AMOUNT)


def acquirer_fee_expr(share: Column, count_fee4_credit: bool = False) -> Column:
    """(1 - share) * (signed fee 3 + fee 4); fee 4 counts only as a debit.

    Each term is weighted only when it is counted, so a NULL share makes the
    result NULL only when fee 3 or fee 4 contributes.
    """
    net = _dec("1") - share
    sig3 = F.col("sigcu3_p46")
    sig4 = F.col("sigcu4_p46")
    fee3 = F.when(sig3.isin("C", "D"), signed_fee(3) * net).otherwise(_dec("0"))
    fee4_counted = sig4.isin("C", "D") if count_fee4_credit else (sig4 == "D")
    fee4 = F.when(fee4_counted, signed_fee(4) * net).otherwise(_dec("0"))
    return (fee3 + fee4).cast(AMOUNT)


# ------------------------------------------------- designator and loyalty share


def stand_in_ird() -> Column:
    """Designator rule for non-debit records used with the stored data.

    Service code 221 gives 73 for type 20 and 70 otherwise; anything else 75.
    """
    return F.when(F.col("codser_p40") == "221", F.when(
        F.substring(F.col("tiptra_p48"), 1, 2) == "20", F.lit("73")
    ).otherwise(F.lit("70"))).otherwise(F.lit("75"))


def assign_ird(
    rows: DataFrame, debit_ird: str = DEBIT_IRD, rule: Callable[[], Column] = stand_in_ird
) -> DataFrame:
    """``ird``: the debit designator for type 10, else the caller's rule."""
    debit = F.coalesce(F.substring(F.col("tiptra_p48"), 1, 2) == "10", F.lit(False))
    return rows.withColumn("ird", F.when(debit, F.lit(debit_ird)).otherwise(rule()))


def stand_in_share() -> Column:
    """Loyalty share rule used with the stored data: 0.25 for loyalty records."""
    return F.when(F.col("indpre_p48") == "04", _dec("0.25")).otherwise(_dec("0.00"))


def attach_loyalty_share(rows: DataFrame, rule: Callable[[], Column] = stand_in_share) -> DataFrame:
    """``share`` as a two-decimal fraction."""
    return rows.withColumn("share", rule().cast("decimal(5,2)"))


# --------------------------------------------------------------------- rates


def rate_ranges(fee_rates: DataFrame) -> DataFrame:
    """Validity ranges per (txn_type, ird), as one array per key."""
    return fee_rates.groupBy(
        F.col("txn_type").alias("_rate_type"), F.col("ird").alias("_rate_ird")
    ).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "percent", "fixed_fee")).alias("_ranges")
    )


def attach_interchange_rate(rows: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """``n_matches``, ``percent``, ``fixed_fee`` by type, designator and record date.

    Needs ``ird`` and ``record_date``.  One match gives its rates (NULL read
    as 0); none or several give NULL.
    """
    ranges = rate_ranges(fee_rates)
    joined = rows.join(
        ranges,
        (F.substring(F.col("tiptra_p48"), 1, 2) == F.col("_rate_type"))
        & (F.col("ird") == F.col("_rate_ird")),
        "left",
    )
    day = F.col("record_date")
    hits = F.filter(
        F.col("_ranges"), lambda r: (r["valid_from"] <= day) & (r["valid_to"] >= day)
    )
    n = F.when(day.isNull() | hits.isNull(), F.lit(0)).otherwise(F.size(hits))
    one = F.col("n_matches") == 1
    return (
        joined.withColumn("_hits", hits)
        .withColumn("n_matches", n.cast("bigint"))
        .withColumn(
            "percent",
            F.when(one, F.coalesce(F.element_at("_hits", 1)["percent"], _dec("0").cast("decimal(7,4)"))),
        )
        .withColumn(
            "fixed_fee",
            F.when(one, F.coalesce(F.element_at("_hits", 1)["fixed_fee"], _dec("0").cast("decimal(10,4)"))),
        )
        .drop("_rate_type", "_rate_ird", "_ranges", "_hits")
    )


def mcc_lookup(mcc_rates: DataFrame) -> DataFrame:
    return mcc_rates.groupBy(F.col("mcc").alias("_mcc")).agg(
        F.count(F.lit(1)).alias("_n_mcc"),
        F.min(F.struct("credit_rate", "debit_rate")).alias("_mcc_rates"),
    )


def fallback_mcc_rate(rows: DataFrame, mcc_rates: DataFrame) -> DataFrame:
    """``mcc_pct``, ``mcc_fixed_fee``, ``mcc_fails`` for rows with no interchange rate.

    The merchant category's credit (``c``) or debit (``d``) rate, times 0.8
    and as a fraction; other movements give NULL.  No row or several rows
    for the category fail.  Rows with a rate match get NULLs and no failure.
    """
    joined = rows.join(mcc_lookup(mcc_rates), F.col("codact_p18") == F.col("_mcc"), "left")
    needed = F.col("n_matches") == 0
    single = F.col("_n_mcc") == 1
    factor = _dec("0.008")
    mov = F.col("tipmov_p48")
    pct = F.when(mov == "c", F.col("_mcc_rates.credit_rate") * factor).when(
        mov == "d", F.col("_mcc_rates.debit_rate") * factor
    )
    return (
        joined.withColumn("mcc_pct", F.when(needed & single, pct).cast(AMOUNT))
        .withColumn("mcc_fixed_fee", F.when(needed, _dec("0").cast("decimal(10,4)")))
        .withColumn("mcc_fails", F.coalesce(needed & ~F.coalesce(single, F.lit(False)), F.lit(False)))
        .drop("_mcc", "_n_mcc", "_mcc_rates")
    )


def distinct_fx_rates(fx_rates: DataFrame) -> DataFrame:
    """One row per (brand, rate_date): n_values distinct rates (NULL is a value), rate if single."""
    return (
        fx_rates.select("brand", "rate_date", "rate")
        .distinct()
        .groupBy("brand", "rate_date")
        .agg(F.count(F.lit(1)).alias("n_values"), F.max("rate").alias("_rate"))
        .withColumn("rate", F.when(F.col("n_values") == 1, F.col("_rate")))
        .drop("_rate")
    )


def attach_fx_rate(rows: DataFrame, fx_rates: DataFrame, brand: str = "MC") -> DataFrame:
    """``fx`` (brand rate of exactly the day before record_date) and ``fx_fails``."""
    day_rates = distinct_fx_rates(fx_rates).filter(F.col("brand") == brand).select(
        F.col("rate_date").alias("_fx_date"), F.col("n_values").alias("_fx_n"), F.col("rate").alias("_fx_rate")
    )
    joined = rows.join(day_rates, F.date_sub(F.col("record_date"), 1) == F.col("_fx_date"), "left")
    single = F.coalesce(F.col("_fx_n") == 1, F.lit(False))
    return (
        joined.withColumn(
            "fx", F.when(single, F.coalesce(F.col("_fx_rate"), _dec("0").cast("decimal(18,6)")))
        )
        .withColumn("fx_fails", ~single)
        .drop("_fx_date", "_fx_n", "_fx_rate")
    )


# ---------------------------------------------------------------------- split


def split_fees(rows: DataFrame) -> DataFrame:
    """Adds total, fee1, fee2, sign3, fee3 (needs fees, share, rates and fx)."""
    total = (issuer_fee_expr() + acquirer_fee_expr(F.col("share"))).cast(AMOUNT)
    matched = F.col("n_matches") == 1
    pct = F.when(matched, F.col("percent") * _dec("0.01")).otherwise(F.col("mcc_pct"))
    fixed = F.when(matched, F.col("fixed_fee")).otherwise(_dec("0").cast("decimal(10,4)"))
    amount = F.col("imptra_p04")
    fee1 = F.round(pct * amount, 0)
    fee1 = F.when(F.col("sigcu1_p46") == "D", F.abs(fee1)).otherwise(fee1).cast(AMOUNT)
    fee2 = fixed * F.col("fx") * F.lit(Decimal(100))
    fee2 = F.when(F.col("sigcu2_p46") == "D", F.abs(fee2)).otherwise(fee2).cast(AMOUNT)
    rows = rows.withColumns({"total": total, "fee1": fee1, "fee2": fee2})
    rest = F.col("total") - (F.col("fee1") + F.col("fee2"))
    return rows.withColumns(
        {
            "fee3": F.abs(rest).cast(AMOUNT),
            "sign3": F.when(rest < 0, F.lit("D")).otherwise(F.lit("C")),
        }
    )


def interchange_rows(
    rows: DataFrame,
    fee_rates: DataFrame,
    mcc_rates: DataFrame,
    fx_rates: DataFrame,
    debit_ird: str = DEBIT_IRD,
    ird_rule: Callable[[], Column] = stand_in_ird,
    share_rule: Callable[[], Column] = stand_in_share,
) -> DataFrame:
    """Every lookup and the split for in-scope rows, plus ``row_fails`` and ``failed_lookup``.

    The failing lookup is named in the order the rates are looked up:
    ambiguous interchange rate, then merchant-category fallback, then
    exchange rate.
    """
    rows = prepare_fee_inputs(rows)
    rows = assign_ird(rows, debit_ird, ird_rule)
    rows = attach_loyalty_share(rows, share_rule)
    rows = attach_interchange_rate(rows, fee_rates)
    rows = fallback_mcc_rate(rows, mcc_rates)
    rows = attach_fx_rate(rows, fx_rates)
    rows = split_fees(rows)
    failed_lookup = (
        F.when(F.col("n_matches") > 1, F.lit("interchange_rate"))
        .when(F.col("mcc_fails"), F.lit("mcc_rate"))
        .when(F.col("fx_fails"), F.lit("fx_rate"))
    )
    return rows.withColumn("failed_lookup", failed_lookup).withColumn(
        "row_fails", failed_lookup.isNotNull()
    )
