"""Find near-duplicate documents by b-bit MinHash, and keep one of each group.

A document is the set of its word shingles.  The smallest value of each of
many hash functions over the set makes a signature; documents that agree on
a band of it are candidates.  Of each minimum only the lowest bits are kept
and packed: counting equal ones, less those equal by chance, estimates the
similarity.  What may be similar is compared on the full sets, so every link
is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.links import pairs_in_blocks, saved, similar_classes
from clearwell.llm.texts import map_texts
from clearwell.sources.tables import read_table

#: Bands and minima in each.  At a similarity of 0.8 one of 100,000 pairs shares no band.
BANDS, ROWS = 30, 5
#: Bits kept of each minimum, and the slots that 64 bits hold.
BITS = 2
SLOTS = 64 // BITS
#: An estimate strays by about 0.04; a pair this far under the threshold can't reach it.
MARGIN = 0.18
#: Documents of a key that meet in one task: by signature, and by full set.
SIGNATURE_BLOCK, SET_BLOCK = 1000, 400
#: Shingles for which a full set counts as one more document.
SET_WEIGHT = 10_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTORS = _mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * ODD) | np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    runs = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mix(runs * ODD + hashes[k : k + len(runs)])
    return np.unique(runs)


def signature(runs: np.ndarray) -> tuple[list[int], bytes]:
    """A key for each band, and the packed low bits of the minima."""
    minima = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 512):
        np.minimum(minima, (runs[start : start + 512, None] * FACTORS).min(axis=0), out=minima)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in minima.reshape(BANDS, ROWS).T:
        keys = _mix(keys * ODD + row)
    low = np.zeros(-(-len(minima) // SLOTS) * SLOTS, np.uint64)
    low[: len(minima)] = (minima >> np.uint64(32)) & np.uint64((1 << BITS) - 1)
    packed = (low.reshape(-1, SLOTS) << (np.arange(SLOTS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)
    return keys.view(np.int64).tolist(), packed.tobytes()


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, row by row, corrected for low bits that agree by chance."""
    differ = a ^ b
    for k in range(1, BITS):
        differ = differ | (a ^ b) >> np.uint64(k)
    lowest = np.uint64(sum(1 << (BITS * k) for k in range(SLOTS)))
    equal = 1 - np.bitwise_count(differ & lowest).sum(axis=1) / len(FACTORS)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _similar_signatures(limit: float):
    def similar(table: pa.Table, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(len(number), -1)
        found = [(a[near], b[near]) for a, b in pairs_in_blocks(number) if (near := estimate(packed[a], packed[b]) >= limit).any()]
        return _joined(found)
    return similar


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _similar_sets(percent: int):
    """Pairs of rows with 100 * intersection >= percent * union."""
    def similar(table: pa.Table, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()]
        edges = np.flatnonzero(np.diff(number, prepend=-1, append=number[-1] + 1))
        return _joined([(a + start, b + start) for start, end in zip(edges, edges[1:]) if end - start > 1 for a, b in [_pairs_of(sets[start:end], percent)]])
    return similar


def _pairs_of(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Common members are counted by products of membership tables, some thousand columns at a time."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1
    shared = uses[member] > 1
    owner, member = owner[shared], column[member[shared]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        part = slice(*np.searchsorted(member, [start, start + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[part], member[part] - start] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(100 * common.astype(np.int64) >= percent * union.astype(np.int64), 1))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document.

    ``component_id`` is the smallest ``doc_id`` that links of at least
    ``percent`` similarity lead to, itself included.  NULL, empty and blank
    texts have no shingle and no link.  Rows that share a ``doc_id`` count as
    one document with several texts.  Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")

    def describe(text):
        runs = shingles(text, words)
        keys, packed = signature(runs) if len(runs) else ([], b"")
        return len(runs), xxhash.xxh3_128_digest(runs.tobytes()), keys, packed

    signed = saved(map_texts(texts, describe, "n_shingles long, same binary, keys array<bigint>, packed binary"))
    some = signed.where("n_shingles > 0")
    alone = some.groupBy("same").agg(F.min("doc_id").alias("id"), F.min_by(F.struct("keys", "packed", "n_shingles"), "doc_id").alias("s"))
    alone = saved(alone.select("same", "id", "s.*"))

    limit = percent / 100 - MARGIN
    candidates = alone.select(F.explode("keys").alias("key"), "id", F.lit(1).alias("weight"))
    near = similar_classes(candidates, alone.select("id", "packed"), _similar_signatures(limit), SIGNATURE_BLOCK)

    weight = 1 + F.floor(F.col("n_shingles") / SET_WEIGHT)
    members = near.join(alone.select("id", weight.alias("weight")), "id").select(F.col("class").alias("key"), "id", "weight")
    whole = map_texts(texts.join(near.select(F.col("id").alias("doc_id")), "doc_id"), lambda t: (shingles(t, words).tobytes(),), "runs binary")
    whole = whole.where(F.length("runs") > 0).withColumnRenamed("doc_id", "id")
    exact = similar_classes(members, whole, _similar_sets(percent), SET_BLOCK)

    named = signed.select("doc_id", "n_shingles", "same").join(alone.select("same", "id"), "same", "left")
    named = named.join(exact, "id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("class", "id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """All columns of one document of each group: the one with the smallest id."""
    found = near_duplicates(documents, words, percent)
    dropped = found.where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document by shingles of two words, and whether it is the one kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
