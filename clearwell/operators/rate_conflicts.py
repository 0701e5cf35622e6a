"""Rates whose validity overlaps, and the records they leave without a single rate.

Overlaps are found by a sweep over each key's sorted periods: the periods that
overlap one and start no earlier stand right behind it, up to the last that
starts before it ends.  So only pairs that do overlap are ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["txn_type", "ird"]


def overlapping_periods(fee_rates: DataFrame) -> DataFrame:
    """Each pair of rates with equal type and designator that are valid on the same day.

    ``first`` and ``second`` are their places among the key's periods in order of
    start and end; equal rates are a pair too.  Periods that end before they
    start are never valid.
    """
    by_key = Window.partitionBy(*KEY)
    periods = fee_rates.filter(F.col("valid_from") <= F.col("valid_to")).select(
        *KEY, "valid_from", "valid_to", F.row_number().over(by_key.orderBy("valid_from", "valid_to")).alias("place"))
    starts = periods.select(*KEY, F.col("valid_from").alias("day"), F.lit(0).alias("is_end"))
    ends = periods.select("*", F.col("valid_to").alias("day"), F.lit(1).alias("is_end"))
    so_far = by_key.orderBy("day", "is_end").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ends.unionByName(starts, allowMissingColumns=True).withColumn("started", F.count_if(F.col("is_end") == 0).over(so_far))
    behind = swept.filter((F.col("is_end") == 1) & (F.col("started") > F.col("place"))).select(
        *KEY, F.col("place").alias("first"), F.col("valid_from").alias("first_from"), F.col("valid_to").alias("first_to"),
        F.explode(F.sequence(F.col("place") + 1, F.col("started").cast("int"))).alias("second"))
    second = periods.select(*KEY, F.col("place").alias("second"), F.col("valid_from").alias("second_from"), F.col("valid_to").alias("second_to"))
    return behind.join(second, [*KEY, "second"]).withColumns({
        "shared_from": F.col("second_from"), "shared_to": F.least("first_to", "second_to")})


def rate_conflicts(fee_rates: DataFrame, records: DataFrame) -> DataFrame:
    """Overlapping rates with the number of records and loads dated in the shared days.

    ``records`` has load_id, txn_type, ird and record_date.  They are counted by load and
    day before they meet the pairs.
    """
    pairs = overlapping_periods(fee_rates)
    days = records.groupBy("load_id", *KEY, "record_date").agg(F.count(F.lit(1)).alias("n"))
    hit = pairs.join(days, KEY).filter(F.col("record_date").between(F.col("shared_from"), F.col("shared_to")))
    counts = hit.groupBy(*KEY, "first", "second").agg(F.sum("n").alias("n_records"), F.count_distinct("load_id").alias("n_loads"))
    counted = pairs.join(counts, [*KEY, "first", "second"], "left")
    return counted.select(
        *KEY, "first_from", "first_to", "second_from", "second_to", "shared_from", "shared_to",
        F.coalesce("n_records", F.lit(0)).alias("n_records"), F.coalesce("n_loads", F.lit(0)).alias("n_loads"))
