"""Reject repetitive or incompressible text by how far zstandard shrinks it.

The ratio of compressed to plain bytes is taken of the whole document and of
fixed chunks.  Each length has its own band of accepted ratios, as short
texts shrink less.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.texts import map_texts
from clearwell.sources.tables import read_table

#: (bytes from which a band holds, lowest ratio, highest ratio).
BANDS = ((0, 0.0, 9.0), (200, 0.36, 0.95), (1000, 0.34, 0.75), (4000, 0.32, 0.65), (32000, 0.2, 0.6))
CHUNK = 2048
#: Band of a chunk, and the share of chunks that may lie outside it.
CHUNK_BAND = (0.3, 0.75)
CHUNK_SHARE = 0.2
LEVEL = 3
RUN = 8


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)


def compression(data: bytes) -> tuple[float, float]:
    """Ratio of the whole, and share of whole chunks outside their band."""
    if not data:
        return 1.0, 0.0
    shrink = _compressor().compress
    chunks = [data[i : i + CHUNK] for i in range(0, len(data) - CHUNK + 1, CHUNK)]
    low, high = CHUNK_BAND
    outside = sum(not low <= len(shrink(c)) / CHUNK <= high for c in chunks)
    return len(shrink(data)) / len(data), outside / max(1, len(chunks))


def in_bands(size: int, ratio: float, outside: float) -> bool:
    low, high = next((low, high) for start, low, high in reversed(BANDS) if size >= start)
    return low <= ratio <= high and outside <= CHUNK_SHARE


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight that stand twice or more in the text."""
    if len(words) <= RUN:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    starts, runs = len(words) - RUN + 1, np.zeros(len(words) - RUN + 1, np.uint64)
    for k in range(RUN):
        runs = (runs ^ codes[k : k + starts]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    _, back, count = np.unique(runs, return_inverse=True, return_counts=True)
    twice = np.concatenate([[0], np.cumsum(count[back] > 1), np.zeros(RUN - 1, int)])
    twice[starts + 1 :] = twice[starts]
    at = np.arange(len(words))
    return int(np.count_nonzero(twice[at + 1] > twice[np.maximum(at - RUN + 1, 0)]))


def measure(text: str | None) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    ratio, outside = compression(data)
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return (
        len(words), len(text) - blanks, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
        repeated_words(words), ratio, outside, in_bands(len(data), ratio, outside))


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, chunks_outside double, in_bands boolean")


def measure_documents(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, ratios and whether they are in their bands.

    An empty text and NULL count nothing and are in their band.  Repeated
    rows each give their own row; other columns are ignored.
    """
    return map_texts(documents.select("doc_id", "text"), measure, MEASURES)


def compression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep by length, repetition and compression."""
    found = measure_documents(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_bands")).alias("kept"), "ratio", "chunks_outside")
