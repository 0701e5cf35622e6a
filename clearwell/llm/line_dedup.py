"""Remove lines that nearly repeat a line of another document or place.

Two lines are near when a few edits turn one into the other.  A line is cut
into one segment more than edits are allowed, so one segment of it stands
unchanged in each near line, and close to its place.  Each line therefore
looks for the segments of lines of its own length and a little shorter.  Lines
that find each other are compared by edit distance, in bits that stand for the
diagonals near the main one.  Of each class of near lines the first stays.
Short lines are near only to their exact repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.links import classes, link_similar, pairs_in_blocks, saved
from clearwell.sources.tables import read_table

#: Edits between near lines; characters under which no edit is allowed.
EDITS, SHORTEST = 2, 40
#: Lines of one segment that meet in one task.
BLOCK = 1000
#: Characters, beside whole documents, whose lines are hashed together, which
#: takes some 100 bytes each; documents read at once.
CHUNK, READ = 1 << 18, 256
#: Rows, of some ten bytes each, up to which a list is sent to every task.
MAX_HELD_ROWS = 1_000_000

BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64)
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Lines:
    """Stripped lines of a text that are long enough, with hashes of any part of them."""

    def __init__(self, text: str | None, shortest: int = 1):
        every = [line.strip() for line in (text or "").split("\n")]
        self.numbers = np.array([i for i, line in enumerate(every) if len(line) >= shortest], int)
        self.texts = [every[i] for i in self.numbers]
        self.lengths = np.array([len(t) for t in self.texts], int)
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = np.frombuffer("".join(self.texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(BASE, len(codes)))])
        self.shifts = _powers(INVERSE, len(codes) + 1)

    def first_of_each(self) -> Lines:
        """One line of each text."""
        at = np.sort(np.unique(self.ids(), return_index=True)[1])
        only = copy(self)
        only.texts = [self.texts[i] for i in at]
        only.numbers, only.lengths, only.starts = self.numbers[at], self.lengths[at], self.starts[at]
        return only

    def hashes(self, start: np.ndarray, length: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        at = self.starts + start
        x = (self.sums[at + length] - self.sums[at]) * self.shifts[at] + np.asarray(salt * 2654435761 + length, np.uint64)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(29))).view(np.int64)

    def ids(self) -> np.ndarray:
        """Equal lines have equal ids."""
        return self.hashes(np.zeros_like(self.lengths), self.lengths, -1)

    def segments(self, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
        """For each line, the keys of all segments that a near line can share with it.

        The second result tells which of them are the line's own segments; the
        others are where those of a line as long or shorter may stand.
        """
        keys, own = [], []
        for shorter in range(edits + 1):
            other = self.lengths - shorter
            for k in range(edits + 1):
                start, end = other * k // (edits + 1), other * (k + 1) // (edits + 1)
                for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1):
                    keys.append(self.hashes(start + shift, end - start, other * (edits + 1) + k))
                    own.append(shorter == shift == 0)
        return np.array(keys), np.array(own)


def near(texts: list[str], a: np.ndarray, b: np.ndarray, edits: int = EDITS) -> np.ndarray:
    """Whether at most ``edits`` edits turn text a[i] into text b[i], for all pairs at once.

    A bit of ``reached[k]`` stands for a diagonal that k edits can reach.
    """
    lengths = np.array([len(t) for t in texts])
    width = 2 * edits + 1
    pad = "\0" * width
    codes = np.frombuffer((pad + "".join(t + pad for t in texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths + width) - lengths
    out = np.zeros(len(a), bool)
    at = np.flatnonzero(np.abs(lengths[a] - lengths[b]) <= edits)
    at = at[np.argsort(-lengths[b[at]], kind="stable")]
    all_bits = (1 << width) - 1
    reached = [np.full(len(at), sum(1 << (edits + d) for d in range(k + 1)), np.int64) for k in range(edits + 1)]
    step = 0
    while len(at):
        size = lengths[b[at]]
        going = int(np.searchsorted(-size, -step, side="left"))
        done = at[going:]
        last = edits + lengths[a[done]] - lengths[b[done]]
        out[done] = (reached[edits][going:] >> last) & 1
        at, reached = at[:going], [r[:going] for r in reached]
        if step % 16 == 15:
            alive = reached[edits] != 0
            at, reached = at[alive], [r[alive] for r in reached]
        if not len(at):
            break
        char, place = codes[starts[b[at]] + step], starts[a[at]] + step - edits
        equal = sum((codes[place + d] == char).astype(np.int64) << d for d in range(width))
        new = [reached[0] & equal]
        for k in range(1, edits + 1):
            new.append(((reached[k] & equal) | reached[k - 1] | (reached[k - 1] >> 1) | (new[k - 1] << 1)) & all_bits)
        reached, step = new, step + 1
    return out


def _similar_lines(edits: int):
    def similar(table: pa.Table, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = table.column("line").to_pylist()
        own = table.column("own").to_numpy()
        pairs = [(a[meet], b[meet]) for a, b in pairs_in_blocks(number) for meet in [own[a] | own[b]]]
        if not pairs:
            return np.zeros(0, int), np.zeros(0, int)
        a, b = (np.concatenate(side) for side in zip(*pairs))
        if not len(a):
            return a, b
        found = np.concatenate([near(texts, a[i : i + 200_000], b[i : i + 200_000], edits) for i in range(0, len(a), 200_000)])
        return a[found], b[found]
    return similar


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str]]]:
    """Documents whose lines are hashed together."""
    ids, texts, size = [], [], 0
    parts = (batch.slice(start, READ) for start in range(0, batch.num_rows, READ))
    for doc_id, text in (row for part in parts for row in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")))):
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
        if size > CHUNK:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _map_lines(documents: DataFrame, make: Callable[[Lines, np.ndarray, np.ndarray], tuple], schema: str, shortest: int = 1) -> DataFrame:
    """The columns that ``make`` returns for lines, their documents and their numbers there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _chunks(batch):
                lines = Lines("\n".join(texts), shortest)
                before = np.cumsum([0] + [text.count("\n") + 1 for text in texts[:-1]])
                of_doc = np.searchsorted(before, lines.numbers, "right") - 1
                columns = make(lines, np.array(ids, np.int64)[of_doc], (lines.numbers - before[of_doc]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [part.split()[0] for part in schema.split(", ")]
    return documents.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(run, schema)


def _meeting(keys: DataFrame) -> DataFrame:
    """(key, id, own, block) of the lines whose key another line has as its own.

    A key of more than ``BLOCK`` lines is dealt into parts, and each two parts
    meet in a block of their own.
    """
    keyed = keys.repartition("key").distinct()
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("own").alias("any"), F.count("id").alias("n"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(mine, other) * parts + F.greatest(mine, other))
    return keyed.join(shared.where("low <> high and any"), "key").select("key", "id", "own", F.explode(blocks).alias("block"))


def _held(rows: DataFrame) -> DataFrame:
    """The rows, sent to every task when they are few."""
    return F.broadcast(rows) if rows.count() <= MAX_HELD_ROWS else rows


def repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, repeats): the numbers, from 0, of each document's lines that an earlier place has.

    Lines are compared without white space at their ends.  Lines come in the
    order of ``doc_id`` and then of their number.  Lines of fewer than
    ``SHORTEST`` characters repeat only equal ones, and blank lines none.
    Documents without a repeat have no row.
    """
    def keys_of(lines: Lines, *_) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = lines.first_of_each()
        keys, own = lines.segments(edits)
        return keys.ravel(), np.tile(lines.ids(), len(keys)), np.repeat(own, len(lines.texts))

    def texts_of(lines: Lines, *_) -> tuple[np.ndarray, list[str]]:
        lines = lines.first_of_each()
        return lines.ids(), pa.array(lines.texts, pa.string())

    found = saved(_meeting(_map_lines(documents, keys_of, "key long, id long, own boolean", SHORTEST)))
    wanted = _held(saved(found.select("id").distinct()))
    texts = _map_lines(documents, texts_of, "id long, line string", SHORTEST)
    texts = texts.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    alike = classes(link_similar(found.join(texts, "id"), _similar_lines(edits)))

    places = saved(_map_lines(documents, lambda lines, doc_ids, numbers: (lines.ids(), doc_ids, numbers), "id long, doc_id long, number int"))
    named = places.join(_held(alike), "id", "left").select(F.coalesce("class", "id").alias("class"), F.struct("doc_id", "number").alias("place"))
    first = named.groupBy("class").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    later = named.join(_held(saved(first)), "class").where("place <> first")
    return later.groupBy("place.doc_id").agg(F.collect_set("place.number").alias("repeats"))


def remove_repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """All columns of ``documents``, the text without repeated lines, and ``n_removed``.

    NULL and empty texts stay as they are.  Rows that share a ``doc_id`` and
    have a repeat on the same line lose that line both.
    """
    repeats = _held(saved(repeated_lines(documents, edits)).withColumnRenamed("doc_id", "of_doc"))
    joined = documents.join(repeats, F.col("doc_id") == F.col("of_doc"), "left")
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("repeats", i))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    kept = [text.alias("text") if c == "text" else F.col(c) for c in documents.columns]
    return joined.select(*kept, F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that an earlier place has, and how many those are."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
