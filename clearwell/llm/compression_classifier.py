"""Score text quality by which of two zstandard dictionaries shrinks it more.

One dictionary holds good text and the other bad text.  Each chunk of a
document is compressed with both; the difference of the two sizes over their
sum says whose text it resembles.  A logistic curve, fitted on labelled
documents that are in neither dictionary, turns the mean and the extreme of
the chunks into a score.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.texts import fit_logistic, labelled_texts, logistic, map_texts, remainder, sample_per_label
from clearwell.sources.tables import read_table

CHUNK = 1024
LEVEL = 3
#: Labelled documents of each label to learn from: half for the dictionaries, half for the curve.
SAMPLE = 1600
#: Bytes of each document, from its middle, and of each dictionary.
PIECE, DICTIONARY = 1024, 512 * 1024
KEEP_FROM = 0.7


@lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for data in (good, bad):
        held = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False))
    return made


def features(text: str | None, good: bytes, bad: bytes) -> list[float]:
    """Mean, lowest and highest difference of the chunks, and how far the text shrinks; zeros without text."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * 4
    as_good, as_bad = (c.compress for c in _compressors(good, bad))
    chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
    if len(chunks) > 1 and len(chunks[-1]) < CHUNK // 2:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    sizes = np.array([(len(as_good(c)), len(as_bad(c)), len(c)) for c in chunks], float)
    each = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 1] + sizes[:, 0])
    total = sizes.sum(axis=0)
    return [10 * (total[1] - total[0]) / (total[1] + total[0]), 10 * each.min(), 10 * each.max(), float(np.log((sizes[:, 0] / sizes[:, 2]).min()))]


def train(good: list[str], bad: list[str]) -> tuple[bytes, bytes, list[float]]:
    """Both dictionaries and the curve; without texts of both labels, every score is a half."""
    half = lambda texts, k: [t for t in texts[k::2] if t]
    piece = lambda t: (b := t.encode("utf-8", "replace"))[max(0, len(b) // 2 - PIECE // 2) :][:PIECE]
    held = [b"\n".join(map(piece, half(texts, 0)))[:DICTIONARY] or b"-" * 8 for texts in (good, bad)]
    rows = [(t, 1) for t in half(good, 1)] + [(t, 0) for t in half(bad, 1)]
    if len({y for _, y in rows}) < 2:
        return *held, [0.0] * 5
    return *held, fit_logistic([features(t, *held) for t, _ in rows], [y for _, y in rows])


def score_quality(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``documents`` without their text, and with a ``score`` from 0 (bad) to 1 (good).

    ``labelled`` has ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad);
    rows with a NULL in one of them teach nothing.  At most ``sample`` rows
    of each label are read by the driver.  An empty text and NULL get the
    score of a text that resembles neither side.
    """
    rows = labelled.select("doc_id", "text", "quality").dropna().where(F.col("quality").isin(0, 1))
    texts = {1: [], 0: []}
    for r in sample_per_label(rows.where(F.length("text") <= 20_000), "quality", sample).toLocalIterator():
        texts[r["quality"]].append(r["text"])
    good, bad, curve = train(texts[1], texts[0])
    return map_texts(documents, lambda text: (logistic(curve, features(text, good, bad)),), "score double")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a quarter of the labels stays unread for a fair test."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    found = score_quality(documents, labelled_texts(documents, labels, "quality", SAMPLE))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
