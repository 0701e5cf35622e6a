"""Link similar rows that share a key, and join the links to classes.

Rows of one key meet in a task a block at a time, however many they are.  A
task compares all pairs of its block but returns only enough links to hold
the block's classes together, so the result grows with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.session import checkpoint_root, work_area

#: Rows of a heavy key that meet all its other rows, on average.
LEADERS = 8

Similar = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]


def saved(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared checkpoint folder and cut from their lineage."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again.

    Spark then knows their true size.  What it assumes of checkpointed rows is
    multiplied by each join, which makes loops of joins slow to plan.
    """
    path = f"{work_area(rows.sparkSession, 'links')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, and the number of the block of each row."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None and rest.num_rows else table
        number = _number(table)
        cut = int(np.searchsorted(number, number[-1])) if len(number) else 0
        if cut:
            yield table.slice(0, cut), number[:cut]
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest, _number(rest)


def _number(table: pa.Table) -> np.ndarray:
    key, block = table.column("key").to_numpy(), table.column("block").to_numpy()
    new = (key[1:] != key[:-1]) | (block[1:] != block[:-1])
    return np.concatenate([[0], np.cumsum(new)]) if len(key) else np.zeros(0, int)


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``size`` items' class under the links (a, b)."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def pairs_in_blocks(number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of equal number, in groups no longer than the rows."""
    for step in range(1, len(number)):
        first = np.flatnonzero(number[step:] == number[:-step])
        if not len(first):
            return
        yield first, first + step


def link_similar(rows: DataFrame, similar: Similar) -> DataFrame:
    """Links (a, b) that hold the classes of similar rows of each block together.

    ``rows`` has key, block, id and what ``similar`` needs; that gets whole
    blocks and returns the similar pairs as positions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in _whole_blocks(batches):
            ids = table.column("id").to_numpy()
            root = roots(len(ids), *similar(table, number))
            linked = np.flatnonzero(ids[root] != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[root[linked]]), pa.array(ids[linked])], ["a", "b"])

    dealt = rows.repartition("key", "block").sortWithinPartitions("key", "block", "id")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _ends(names: DataFrame) -> DataFrame:
    """(old, new) with the last name that each id's names lead to."""
    names = stored(names)
    while True:
        twice = names.join(names.toDF("new", "next"), "new").select("old", F.col("next").alias("new"))
        further = stored(twice.join(twice.toDF("new", "next"), "new").select("old", "new", "next"))
        names = further.select("old", F.col("next").alias("new"))
        if further.where("next <> new").isEmpty():
            return names


def classes(links: DataFrame) -> DataFrame:
    """(id, class) for each id in a link (a, b); ``class`` is the smallest id it reaches.

    Each round names every id after its smallest neighbour and follows these
    names to their end, in steps that double, until no link is left between
    different names.  At most half of the names are left after two rounds.
    """
    links = stored(links.where("a <> b"))
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        names = _ends(both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).select("old", F.least("old", "new").alias("new")))
        if found is None:
            found = names.select(F.col("old").alias("id"), F.col("new").alias("class"))
        else:
            found = found.join(names, F.col("class") == F.col("old"), "left").select("id", F.coalesce("new", "class").alias("class"))
        of_a, of_b = names.toDF("a", "new_a"), names.toDF("b", "new_b")
        renamed = links.join(of_a, "a").join(of_b, "b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = stored(renamed.where("a <> b").distinct())
    if found is None:
        return links.toDF("id", "class")
    return stored(found)


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), parts)


def similar_classes(rows: DataFrame, contents: DataFrame, similar: Similar, size: int) -> DataFrame:
    """(id, class) of the ids that links between similar rows of a key join.

    ``rows`` has key, id and weight; ``contents`` has id and what ``similar``
    needs.  Rows of a key up to a weight of ``size`` meet in one task.  A
    heavier key is dealt into parts.  A few of its rows go to every part, and
    in a group of near copies all others are linked to those.  Only rows that
    are not in the key's largest class then meet the rows of every part, so the
    work grows with the rows and with how many stand apart, and no link is lost.
    """
    counts = stored(rows.groupBy("key").agg(F.count("id").alias("n"), F.sum("weight").alias("weight")).where("n > 1"))
    dealt = rows.drop("weight").join(counts, "key").withColumn("parts", F.ceil(F.col("weight") / size))
    everywhere = F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < LEADERS
    blocks = F.when((F.col("parts") > 1) & everywhere, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(_part(F.col("parts"))))
    met = dealt.select("key", "id", F.explode(blocks).alias("block"))
    found = classes(link_similar(met.join(contents, "id"), similar))

    heavy = counts.where(F.col("weight") > size).select("key")
    if heavy.isEmpty():
        return found
    named = stored(rows.join(heavy, "key").join(found, "id", "left").withColumn("class", F.coalesce("class", "id")))
    sizes = named.groupBy("key", "class").agg(F.sum("weight").alias("weight"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("weight", "class")).alias("main"), F.sum("weight").alias("weight"))
    inside, outside = F.ceil(F.col("main.weight") / size), F.ceil((F.col("weight") - F.col("main.weight")) / size)
    apart = stored(largest.where(F.col("weight") > F.col("main.weight")).select("key", F.col("main.class").alias("main"), inside.alias("inside"), outside.alias("outside")))
    if apart.isEmpty():
        return found
    mine = _part(F.col("outside"))
    others = F.sequence(F.lit(0).cast("long"), F.col("outside") - 1)
    with_main = F.transform(F.sequence(F.lit(0).cast("long"), F.col("inside") - 1), lambda i: i * F.col("outside") + mine)
    among = F.transform(others, lambda j: (F.col("inside") + F.least(mine, j)) * F.col("outside") + F.greatest(mine, j))
    blocks = F.when(F.col("class") == F.col("main"), F.transform(others, lambda j: _part(F.col("inside")) * F.col("outside") + j)).otherwise(F.concat(with_main, among))
    met = named.drop("weight").join(apart, "key").select("key", "id", F.explode(blocks).alias("block"))
    more = link_similar(met.join(contents, "id"), similar)
    return classes(more.union(found.select("class", "id")))
