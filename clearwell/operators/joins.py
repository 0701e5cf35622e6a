"""Joining records to a lookup table whose key is unique.

Lookups are aggregated to one row per key before they are joined, so a left
join keeps every record once.  The join strategy is chosen from the lookup's
size, which is measured first:

* up to ``max_broadcast_bytes``, the lookup is broadcast and the records
  are never shuffled;
* beyond that, records are joined with a shuffle, and keys that hold more
  than ``hot_share`` of the records (one merchant can hold a third of all
  rows) are salted: their records spread over ``buckets`` salt values by a
  hash of the record, and their lookup rows are copied once per salt value.
  At most ``1 / hot_share`` keys can be hot, so the list of hot keys has a
  proven bound and is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 256 << 20
#: What a field takes in memory beside its text.
FIELD_BYTES = 16
HOT_SHARE = 0.01
BUCKETS = 64


def data_bytes(table: DataFrame) -> int:
    """About how much memory a table's rows take."""
    fields = [F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) + FIELD_BYTES for c in table.columns]
    return table.agg(F.sum(reduce(Column.__add__, fields)).alias("n")).first()["n"] or 0


def lookup_join(
    records: DataFrame,
    lookup: DataFrame,
    record_keys: list[Column],
    lookup_keys: list[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_share: float = HOT_SHARE,
    buckets: int = BUCKETS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join of ``records`` to ``lookup`` (unique on ``lookup_keys``).

    ``record_keys`` are expressions over the records, matched in order with
    ``lookup_keys``.  The result has the records' columns plus the lookup's.
    ``source`` is the stored table the lookup is aggregated from.  The lookup
    holds little more than its values, so the source's size bounds it without
    computing the lookup first.
    """
    names = [f"_jk{i}" for i in range(len(record_keys))]
    keyed = records.withColumns(dict(zip(names, record_keys)))
    if data_bytes(lookup if source is None else source) <= max_broadcast_bytes:
        cond = [keyed[n] == lookup[k] for n, k in zip(names, lookup_keys)]
        return keyed.join(F.broadcast(lookup), cond, "left").drop(*names)
    return _salted_join(keyed, lookup, names, lookup_keys, hot_share, buckets).drop(*names)


def _salted_join(
    keyed: DataFrame, lookup: DataFrame, names: list[str], lookup_keys: list[str],
    hot_share: float, buckets: int,
) -> DataFrame:
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.count()
    hot = counts.filter(F.col("_n") > F.lit(hot_share * total)).select(
        *names, F.lit(True).alias("_hot")
    )
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in keyed.columns if not c.startswith("_jk")])
    records = keyed.join(hot, names, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot")
    hot_lookup = hot.select(*[F.col(n).alias(k) for n, k in zip(names, lookup_keys)], "_hot")
    salts = F.when(
        F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))
    ).otherwise(F.array(F.lit(0)))
    spread = (
        lookup.join(hot_lookup, lookup_keys, "left")
        .withColumn("_salt_l", F.explode(salts))
        .drop("_hot")
    )
    cond = [records[n] == spread[k] for n, k in zip(names, lookup_keys)] + [
        records["_salt"] == spread["_salt_l"]
    ]
    return records.join(spread, cond, "left").drop("_salt", "_salt_l")
