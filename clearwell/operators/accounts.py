"""Account assignment: class, subtype, deposit account, issuer, tax rates.

Each lookup of the back office is an *exactly-one* lookup: no row is a miss,
several rows are either a miss or a load failure depending on the lookup.
Every dimension is therefore first aggregated to one row per lookup key with
the number of rows behind it (``n``) and one representative value; the
transactions then take a plain left join against a table whose key is
unique, so a join can never multiply transaction rows.  The tests for a
match look at ``n``, never at the value, because a matched value may be NULL.

The merchant-keyed lookups (deposit accounts, tax codes) grow with the
business, so they go through :func:`clearwell.operators.joins.lookup_join`:
broadcast when their counted size allows, otherwise a shuffle join that
salts the hottest merchants.  The fixed reference tables (BINs)
are left to Catalyst, which broadcasts them by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.catalogue import ACQUIRER_CODES
from clearwell.functions.text import chars, number_text, pad_left, rtrim_key
from clearwell.operators.joins import lookup_join

TWO_BLANKS = "  "


# --------------------------------------------------------------------- class


def class_expr() -> Column:
    """Transaction class by the first matching rule; a NULL test is false."""
    mti = F.col("idemen_p00")
    pos = F.col("punser_p22")
    tiptra = F.col("tiptra_p48")
    tiptra_t = F.trim(tiptra)
    p7 = chars(pos, 7) == "1"
    rules = [
        ((mti == 1444) & p7, "12"),  # cancellation
        (mti == 1442, "11"),  # chargeback
        (mti == 1744, "10"),  # miscellaneous
        (tiptra == "200", "09"),  # private label
        (tiptra.isin("201", "202"), "08"),  # food voucher
        (F.col("indpre_p48") == "04", "07"),  # loyalty
        (
            p7
            & (chars(pos, 1) == "1")
            & (chars(pos, 9) == "3")
            & (F.substring(F.col("ideadq_p32"), 1, 2) == "01"),
            "13",
        ),  # entry point
        (p7, "04"),  # manual
        (
            (F.substring(tiptra_t, 1, 2) == "10")
            | (F.trim(F.col("tipmov_p48")) == "d")
            | tiptra_t.isin("01C", "01E", "01D", "011"),
            "02",
        ),  # debit
    ]
    expr = None
    for cond, value in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise("01")  # credit


def classify_transactions(txns: DataFrame) -> DataFrame:
    return txns.withColumn("txn_class", class_expr())


# ------------------------------------------------------------------- product


def product_lookup(card_bins: DataFrame) -> DataFrame:
    """Voucher BINs by numeric value: (bin_num, n_product, product)."""
    return (
        card_bins.filter(F.col("product").isNotNull())
        .select(F.expr("try_cast(bin AS BIGINT)").alias("bin_num"), "product")
        .filter(F.col("bin_num").isNotNull())
        .groupBy("bin_num")
        .agg(F.count(F.lit(1)).alias("n_product"), F.min("product").alias("product_value"))
    )


def attach_product(txns: DataFrame, card_bins: DataFrame, pan_col: str = "numtar_p02") -> DataFrame:
    """``product``: voucher product of the card's BIN, or two blanks.

    Needs the clear card number.  The BIN is the first 8 characters when they
    are all digits, compared as a number.  No match, several matches, a
    non-numeric or a missing prefix give two blanks.
    """
    prefix = F.substring(F.col(pan_col), 1, 8)
    key = F.when(prefix.rlike("^[0-9]+$"), prefix.cast("bigint"))
    lookup = product_lookup(card_bins)
    joined = txns.withColumn("_bin_num", key).join(
        lookup, F.col("_bin_num") == lookup["bin_num"], "left"
    )
    product = F.when(F.col("n_product") == 1, F.col("product_value")).otherwise(F.lit(TWO_BLANKS))
    return joined.withColumn("product", product).drop("_bin_num", "bin_num", "n_product", "product_value")


def derive_subtype(txns: DataFrame) -> DataFrame:
    """``subtype`` from ``txn_class``, movement and product (needs ``product``).

    The filler's characters 9-10 give the product; when they are blank the
    BIN's product is used; a filler shorter than 9 characters gives NULL.
    """
    filler = F.col("filler_p48")
    p = F.substring(filler, 9, 2)
    filler_product = (
        F.when(filler.isNull() | (F.length(filler) < 9), F.lit(None).cast("string"))
        .when(F.trim(p) == "", F.col("product"))
        .otherwise(p)
    )
    klass = F.col("txn_class")
    mov = F.col("tipmov_p48")
    sub = (
        F.when(klass == "08", filler_product)
        .when(
            klass.isin("11", "12", "13"),
            F.when(mov == "c", "01").when(mov == "d", "02").when(mov == "a", filler_product),
        )
        .otherwise(F.lit(None).cast("string"))
    )
    padded = F.when(F.length(sub) == 1, F.concat(sub, F.lit(" "))).otherwise(sub)
    return txns.withColumn("subtype", padded)


def patched_filler_expr() -> Column:
    """``filler_p48`` with the subtype written into characters 9-10.

    Applies to class 08 and to class 11 with movement ``a``; other rows keep
    their filler.  Parts beyond the filler's end vanish, so a short filler
    grows by the subtype, and a missing subtype writes two blanks.
    """
    filler = F.col("filler_p48")
    patched = F.concat_ws(
        "",
        F.coalesce(F.substring(filler, 1, 8), F.lit("")),
        F.coalesce(F.col("subtype"), F.lit(TWO_BLANKS)),
        F.coalesce(F.substring(filler, 11, 3), F.lit("")),
    )
    applies = (F.col("txn_class") == "08") | (
        (F.col("txn_class") == "11") & (F.col("tipmov_p48") == "a")
    )
    return F.when(F.coalesce(applies, F.lit(False)), patched).otherwise(filler)


def patch_product_code(txns: DataFrame) -> DataFrame:
    """Rewrites ``filler_p48`` with :func:`patched_filler_expr`."""
    return txns.withColumn("filler_p48", patched_filler_expr())


# ------------------------------------------------------------------ acquirer


def acquirer_expr(ideadq: Column) -> Column:
    key = F.substring(ideadq, 3, 4)
    expr = None
    for acquirer_id, code in ACQUIRER_CODES.items():
        expr = F.when(key == acquirer_id, code) if expr is None else expr.when(key == acquirer_id, code)
    return expr


def attach_acquirer(txns: DataFrame) -> DataFrame:
    """``acquirer`` code from ``ideadq_p32`` characters 3-6; ``unknown_acquirer`` when none."""
    acq = acquirer_expr(F.col("ideadq_p32"))
    return txns.withColumn("acquirer", acq).withColumn("unknown_acquirer", acq.isNull())


# ------------------------------------------------------------------ accounts


def active_accounts(merchant_accounts: DataFrame) -> DataFrame:
    """Active deposit links (state 1) that have a bank account."""
    return merchant_accounts.filter(
        (F.col("state") == 1) & F.col("account_no").isNotNull()
    ).select(
        "account_id",
        "acquirer",
        rtrim_key("merchant").alias("merchant"),
        "account_type",
        "account_no",
        "bank_code",
    )


def account_lookup(links: DataFrame) -> DataFrame:
    """One row per (acquirer, merchant) with a map type -> (n, account).

    Accounts per merchant are few (one per type), so the map is small even
    for the busiest merchant, and the transactions need a single join.
    """
    per_type = links.groupBy("acquirer", "merchant", "account_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("account_id", "account_no", "bank_code")).alias("acct"),
    )
    return per_type.groupBy(
        F.col("acquirer").alias("_acq"), F.col("merchant").alias("_merchant")
    ).agg(
        F.map_from_entries(
            F.collect_list(F.struct("account_type", F.struct("n", "acct")))
        ).alias("_accounts")
    )


def resolve_account(
    txns: DataFrame, links: DataFrame, links_source: DataFrame | None = None, **join_options
) -> DataFrame:
    """``tier``, ``account_id``, ``account_no``, ``bank_code``, ``account_failed``.

    Needs ``acquirer``, ``txn_class`` and ``subtype``.  Tier 1 looks for the
    subtype (or class), tier 2 for ``01``, tier 3 for ``02``.  The first tier
    with any link decides: one link gives its account, several fail the
    load.  No link in any tier is tier 0.
    """
    lookup = account_lookup(links)
    joined = lookup_join(
        txns, lookup, [F.col("acquirer"), rtrim_key("ideest_p42")], ["_acq", "_merchant"],
        source=links_source, **join_options
    )
    m = F.col("_accounts")
    t1 = F.coalesce(F.col("subtype"), F.col("txn_class"))
    e1 = F.when(t1.isNotNull(), F.element_at(m, t1))
    e2 = F.element_at(m, F.lit("01"))
    e3 = F.element_at(m, F.lit("02"))
    tier = (
        F.when(e1.isNotNull(), 1).when(e2.isNotNull(), 2).when(e3.isNotNull(), 3).otherwise(0)
    )
    hit = F.when(tier == 1, e1).when(tier == 2, e2).when(tier == 3, e3)
    joined = joined.withColumn("tier", tier).withColumn("_hit", hit)
    single = F.col("_hit.n") == 1
    return (
        joined.withColumn("account_failed", F.coalesce(F.col("_hit.n") > 1, F.lit(False)))
        .withColumn("account_id", F.when(single, F.col("_hit.acct.account_id")))
        .withColumn("account_no", F.when(single, F.col("_hit.acct.account_no")))
        .withColumn("bank_code", F.when(single, F.col("_hit.acct.bank_code")))
        .drop("_acq", "_merchant", "_accounts", "_hit")
    )


# -------------------------------------------------------------------- issuer


def issuer_lookup(card_bins: DataFrame) -> DataFrame:
    return card_bins.groupBy(F.col("bin").alias("_issuer_bin")).agg(
        F.count(F.lit(1)).alias("_n_issuer"), F.min("issuer_bank").alias("_issuer_value")
    )


def attach_issuer(txns: DataFrame, card_bins: DataFrame, pan_col: str = "numtar_p02") -> DataFrame:
    """``issuer_bank``: bank of the card's 8-character BIN, else ``0099``."""
    lookup = issuer_lookup(card_bins)
    joined = txns.join(
        lookup, F.substring(F.col(pan_col), 1, 8) == F.col("_issuer_bin"), "left"
    )
    bank = F.when(F.col("_n_issuer") == 1, pad_left(F.col("_issuer_value"), 4)).otherwise("0099")
    return joined.withColumn("issuer_bank", bank).drop("_issuer_bin", "_n_issuer", "_issuer_value")


# ---------------------------------------------------------------------- taxes


def merchant_tax_rates(merchants: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """One row per merchant and side (``credit`` or ``debit``) with complete rates.

    ``_n_taxes`` counts the combinations of a merchant row with a rate row for
    each of its two codes; a merchant row without a complete pair adds none.
    """
    side = lambda name: F.struct(
        F.lit(name).alias("side"), F.col(f"islr_{name}").alias("islr"), F.col(f"iva_{name}").alias("iva"))
    codes = merchants.select(
        rtrim_key("merchant").alias("_tax_merchant"), F.explode(F.array(side("credit"), side("debit"))).alias("code"))
    rates = tax_rates.groupBy("tax", "code").agg(F.count(F.lit(1)).alias("n"), F.min("rate").alias("rate"))
    islr = rates.filter(F.col("tax") == "ISLR").select(F.col("code").alias("c1"), F.col("n").alias("n1"), F.col("rate").alias("_islr"))
    iva = rates.filter(F.col("tax") == "IVA").select(F.col("code").alias("c2"), F.col("n").alias("n2"), F.col("rate").alias("_iva"))
    pairs = codes.join(islr, F.col("code.islr") == F.col("c1")).join(iva, F.col("code.iva") == F.col("c2"))
    return pairs.groupBy("_tax_merchant", F.col("code.side").alias("_tax_side")).agg(
        F.sum(F.col("n1") * F.col("n2")).alias("_n_taxes"), F.min(F.struct("_islr", "_iva")).alias("_taxes"))


def attach_tax_rates(
    txns: DataFrame, merchants: DataFrame, tax_rates: DataFrame, **join_options
) -> DataFrame:
    """``islr_rate``, ``iva_rate``, ``tax_miss`` (soft error), ``tax_failed``.

    Movement ``c`` takes the merchant's credit codes, anything else (NULL
    too) the debit codes.  Exactly one combination of a merchant row and a rate
    row for each code gives the rates; several fail the load, and none, for
    whatever reason, is a miss with both rates NULL.
    """
    side = F.when(F.col("tipmov_p48") == "c", "credit").otherwise("debit")
    join_options.setdefault("source", merchants)
    joined = lookup_join(
        txns, merchant_tax_rates(merchants, tax_rates), [rtrim_key("ideest_p42"), side], ["_tax_merchant", "_tax_side"], **join_options)
    n = F.coalesce(F.col("_n_taxes"), F.lit(0))
    return joined.withColumns({
        "tax_failed": n > 1,
        "tax_miss": n == 0,
        "islr_rate": F.when(n == 1, F.col("_taxes._islr")),
        "iva_rate": F.when(n == 1, F.col("_taxes._iva")),
    }).drop("_tax_merchant", "_tax_side", "_n_taxes", "_taxes")


# ------------------------------------------------------------ settlement tag


def settlement_tag_expr() -> Column:
    """The 26-character settlement tag of a row (needs the lookups' columns).

    Class (2), account id (6), account bank (4), issuer (4), ISLR (5) and
    IVA (5), each zero-padded on the left and cut to its width.  Without an
    account the first 12 characters are zeros; a tax miss prints both rates
    as zeros; a NULL part is left out.
    """
    head = F.when(
        F.col("tier") == 0, F.lit("0" * 12)
    ).otherwise(
        F.concat_ws(
            "",
            pad_left(F.col("txn_class"), 2),
            pad_left(F.col("account_id").cast("string"), 6),
            pad_left(F.col("bank_code"), 4),
        )
    )
    islr = F.when(F.col("tax_miss"), F.lit("00000")).otherwise(pad_left(number_text("islr_rate"), 5))
    iva = F.when(F.col("tax_miss"), F.lit("00000")).otherwise(pad_left(number_text("iva_rate"), 5))
    return F.concat_ws("", head, pad_left(F.col("issuer_bank"), 4), islr, iva)
