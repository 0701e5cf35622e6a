"""Cardinality of every lookup key of the dimension tables.

The enrichment jobs treat each dimension as an exactly-one lookup.  This
report shows, per dimension and key, how many rows stand behind the key and
how many distinct rows they are, so missing and ambiguous reference data can
be fixed before a load fails on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(*parts: Column) -> Column:
    """Key parts joined with ``|``; a NULL part is written as empty."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def key_counts(dim: DataFrame, name: str, key: Column) -> DataFrame:
    """(dimension, lookup_key, n_rows, n_values, ambiguous) of one dimension."""
    whole_row = F.struct(*[F.col(c) for c in dim.columns])
    return (
        dim.groupBy(key.alias("lookup_key"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole_row).alias("n_values"),
        )
        .select(
            F.lit(name).alias("dimension"),
            "lookup_key",
            "n_rows",
            "n_values",
            (F.col("n_rows") > 1).alias("ambiguous"),
        )
    )


def lookup_cardinality(
    links: DataFrame,
    card_bins: DataFrame,
    merchants: DataFrame,
    tax_rates: DataFrame,
    mcc_rates: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """One row per (dimension, key) present in the reference data.

    ``links`` are the active deposit links (merchant already right-trimmed).
    """
    parts = [
        key_counts(
            links, "links", key_text(F.col("acquirer"), F.rtrim("merchant"), F.col("account_type"))
        ),
        key_counts(card_bins, "issuer", key_text(F.col("bin"))),
        key_counts(card_bins.filter(F.col("product").isNotNull()), "product", key_text(F.col("bin"))),
        key_counts(merchants, "merchant", key_text(F.rtrim("merchant"))),
        key_counts(tax_rates, "tax", key_text(F.col("tax"), F.col("code"))),
        key_counts(mcc_rates, "mcc", key_text(F.col("mcc"))),
        key_counts(
            fx_rates, "fx", key_text(F.col("brand"), F.date_format("rate_date", "yyyy-MM-dd"))
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
