"""Audit how document filters interact, for every order of applying them.

Each document fails some of the filters; per part of the corpus, documents are
counted by the set they fail.  The counts form a decision diagram: one level per
filter, one branch for documents that pass it and one for those that fail it, and
no branch where there are no documents.  Going down the branches of those that
pass shows what each filter removes in the diagram's order.  Exchanging two
neighbouring levels gives the diagram of another order, and all orders can be
reached that way without counting anything again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
#: Parts of the corpus whose steps leave a task together.
PARTS_AT_ONCE = 50
COUNTS = ("documents", "good", "toxic")


class Node(NamedTuple):
    """Documents that reached a level: their counts, and the branches that pass and fail its filter.

    Below the last level there are no branches.
    """

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


def _join(passed: Node | None, failed: Node | None) -> Node | None:
    if passed is None and failed is None:
        return None
    both = [node.counts for node in (passed, failed) if node is not None]
    return Node(tuple(map(sum, zip(*both))), passed, failed)


def build_diagram(masks: dict[int, tuple[int, ...]], levels: int, level: int = 0, mask: int = 0) -> Node | None:
    """The diagram of counts by failed filters, where bit k of a mask stands for the k-th filter."""
    if level == levels:
        return Node(masks[mask]) if mask in masks else None
    return _join(build_diagram(masks, levels, level + 1, mask), build_diagram(masks, levels, level + 1, mask | 1 << level))


def swap_levels(node: Node | None, level: int) -> Node | None:
    """The same documents with the filters of ``level`` and the next one exchanged."""
    if node is None:
        return None
    if level:
        return _join(swap_levels(node.passed, level - 1), swap_levels(node.failed, level - 1))
    passed, failed = node.passed or Node(()), node.failed or Node(())
    return _join(_join(passed.passed, failed.passed), _join(passed.failed, failed.failed))


def neighbour_orders(size: int) -> Iterator[int]:
    """Levels to swap with the next, one after the other, so that every order comes up once.

    The last filter wanders through each order of the others, to and fro.
    """
    if size < 2:
        return
    down = True
    for swap in [*neighbour_orders(size - 1), None]:
        yield from (range(size - 2, -1, -1) if down else range(size - 1))
        if swap is not None:
            yield swap + down
        down = not down


def removed_by_step(node: Node | None, levels: int, width: int) -> list[tuple[tuple[int, ...], int]]:
    """Per level on the path of documents that pass all: counts removed there, and documents kept."""
    steps, nothing = [], (0,) * width
    for _ in range(levels):
        failed, node = (node.failed, node.passed) if node else (None, None)
        steps.append((failed.counts if failed else nothing, node.counts[0] if node else 0))
    return steps


def audit_part(masks: dict[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for all orders.

    A filter put first removes all that fail it, and put last only those that
    fail nothing else.
    """
    diagram, order, paths = build_diagram(masks, len(filters)), list(filters), {}
    for swap in [None, *neighbour_orders(len(filters))]:
        if swap is not None:
            diagram = swap_levels(diagram, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        paths["".join(order)] = removed_by_step(diagram, len(filters), len(COUNTS))
    failing, alone, shares = {}, {}, dict.fromkeys(filters, 0)
    for name, path in paths.items():
        failing[name[0]], alone[name[-1]] = path[0][0][0], path[-1][0][0]
        for letter, (removed, _) in zip(name, path):
            shares[letter] += removed[0]
    return [
        (name, step, kept, removed[0], failing[letter] - removed[0], alone[letter], removed[1], removed[2], shares[letter])
        for name, path in sorted(paths.items())
        for step, (letter, (removed, kept)) in enumerate(zip(name, path), 1)]


STEPS_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_filters(rows: DataFrame, part: str, filters: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """What each filter removes at each step of every order, per part of ``rows``.

    ``filters`` names the condition under which a row fails by one letter each,
    ``good`` and ``toxic`` mark rows whose loss is reported.  A condition that is
    NULL counts as not met, and a part that is NULL as empty.  Without rows
    there are no parts.  Orders grow as the factorial of the filters, so they
    should be few.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    met = lambda condition: F.coalesce(condition.cast("int"), F.lit(0))
    mask = sum((met(fails) * (1 << k) for k, fails in enumerate(filters.values())), F.lit(0))
    counts = [F.count("*"), F.sum("good"), F.sum("toxic")]
    flagged = rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), met(good).alias("good"), met(toxic).alias("toxic"))
    masks = flagged.groupBy("part", "mask").agg(*[c.alias(name) for c, name in zip(counts, COUNTS)])
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks"))
    letters, arrow = "".join(filters), to_arrow_schema(StructType.fromDDL(STEPS_SCHEMA))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS_AT_ONCE):
                steps = []
                for row in batch.slice(at, PARTS_AT_ONCE).to_pylist():
                    counted = {m["mask"]: tuple(m[name] for name in COUNTS) for m in row["masks"]}
                    steps += [(row["part"], *step) for step in audit_part(counted, letters)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*steps), arrow)], schema=arrow)

    return parts.mapInArrow(audit, STEPS_SCHEMA)


def text_measures(text: Column) -> dict[str, Column]:
    """Failure conditions A to D of a text; NULL is an empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * distinct.cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def flag_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``source``, conditions A to E and both labels of every document.

    E holds for a document whose text a smaller ``doc_id`` has too.  Texts are
    compared by their digest and stay where they are; repeated rows of one
    ``doc_id`` all count, and a row without one repeats nothing.  Labels given
    more than once hold if any row says so.
    """
    conditions = [c.alias(name) for name, c in text_measures(F.col("text")).items()]
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    flagged = documents.select("doc_id", F.col("source"), digest, *conditions)
    first = flagged.select("doc_id", "digest").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = flagged.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    return joined.select("source", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good", "toxic")


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of five document filters in each source, over all 120 orders.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2%
    capitals.  D: holds one of # $ % & * |.  E: repeats an earlier document.
    """
    rows = flag_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return audit_filters(rows, "source", {name: F.col(name) for name in "ABCDE"}, F.col("good"), F.col("toxic"))
