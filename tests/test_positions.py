"""Positions from range partitioning equal a plain sort, ties included."""

from pyspark.sql import functions as F

from clearwell.operators.ledger import positions


def test_positions_match_a_sort(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("v")
    )
    got = positions(df, [F.col("k").desc(), F.col("v").asc()], partitions=7).collect()
    ordered = sorted(got, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 5001))
    keys = [(-r.k, r.v) for r in ordered]
    assert keys == sorted(keys)


def test_positions_with_ties_are_distinct_and_dense(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (2,)], "k int")
    got = sorted(r.position for r in positions(df, "k", partitions=3).collect())
    assert got == [1, 2, 3, 4, 5]
