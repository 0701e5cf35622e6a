"""Find passages of benchmark items in documents, and remove them.

Windows of consecutive benchmark words form a hash table that every task
holds, keyed by the longest word of each window.  A document can only repeat
a window where it has that word, so one pass over its words finds all places
to look at; there the words around are compared with the windows.  Only
built-in functions run on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.words import positions, split_words
from clearwell.sources.tables import read_table

WINDOW = 10
#: A benchmark with more distinct windows than this is joined, not held in every task.
MAX_HELD_WINDOWS = 200_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: (words, anchor, offset, items).

    ``anchor`` is the window's longest word and ``offset`` its place in it.
    An item of fewer words than a window is one window; an item without
    words has none.  Items are known by ``item_id``; repeated ids are one
    item, and an item whose id is NULL marks words but is not listed.
    """
    items = benchmark.select("item_id", split_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("words"))
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("w"), (-i).alias("i"))))
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        "words", "items", longest["w"].alias("anchor"), (-longest["i"]).alias("offset"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: (doc_id, text_hash, n_words, hits).

    ``hits`` is an array of (start, length, items) in word positions from 0,
    sorted; it is empty for a clean document, and for one without words or
    with a NULL text.  Repeated rows each give their own row.  Other columns
    of either table are ignored.  ``text_hash`` tells apart rows that share
    a ``doc_id``.
    """
    windows = benchmark_windows(benchmark, window)
    anchors = [r["anchor"] for r in windows.select("anchor").distinct().limit(MAX_HELD_WINDOWS + 1).collect()]
    held = len(anchors) <= MAX_HELD_WINDOWS and windows.count() <= MAX_HELD_WINDOWS
    words = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"),
        split_words(F.col("text")).alias("w"),
    )
    places = positions(F.col("w"), lambda w: w.isin(anchors) if held else F.lit(True))
    before = lambda i: F.least(i, F.lit(window - 1))
    around = F.transform(places, lambda i: F.struct(
        i.alias("at"), before(i).alias("before"), F.get("w", i).alias("anchor"),
        F.slice("w", i - before(i) + 1, 2 * window - 1).alias("near")))
    looked = words.select(
        "doc_id", "text_hash", "row", F.size("w").alias("n_words"), F.explode_outer(around).alias("place"),
    ).select("doc_id", "text_hash", "row", "n_words", "place.*").alias("d")
    table = (F.broadcast(windows) if held else windows).alias("b")
    start_near = F.greatest(F.col("before") - F.col("offset"), F.lit(0))
    same = (
        (F.col("d.anchor") == F.col("b.anchor")) & (F.col("before") >= F.col("offset"))
        & (F.slice("near", start_near + 1, F.size("words")) == F.col("words"))
    )
    hit = F.when(F.col("items").isNotNull(), F.struct(
        (F.col("at") - F.col("offset")).alias("start"), F.size("words").alias("length"), "items"))
    return (
        looked.join(table, same, "left").groupBy("row", "doc_id", "text_hash", "n_words")
        .agg(F.array_sort(F.collect_list(hit)).alias("hits")).drop("row")
    )


def words_hit(hits: Column) -> Column:
    """Number of words inside at least one hit; hits are sorted by start."""
    def add(seen: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        new = F.greatest(end - F.greatest(hit["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(end, seen["end"]).alias("end"), (seen["n"] + new).alias("n"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(hits, start, add, lambda seen: seen["n"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold no window of the benchmark, with all their columns."""
    dirty = (
        find_contamination(documents, benchmark, window).where(F.size("hits") > 0)
        .select(F.col("doc_id").alias("dirty_id"), F.col("text_hash").alias("dirty_hash")).distinct()
    )
    same = F.col("doc_id").eqNullSafe(F.col("dirty_id")) & (F.xxhash64("text") == F.col("dirty_hash"))
    return documents.join(dirty, same, "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform(F.array_distinct(F.flatten("hits.items")), lambda i: i.cast("string")))
    n_hit = words_hit(F.col("hits")).cast("long")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
