"""Applying a Python function to every text of a table, and samples to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def map_texts(rows: DataFrame, function: Callable[[str | None], tuple], schema: str, text: str = "text") -> DataFrame:
    """All columns of ``rows`` but the text, and those that ``function`` returns for it.

    Arrow batches of at most 64 MB reach a task, whatever the lengths.
    """
    kept = [c for c in rows.columns if c != text]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema] + [schema])
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [function(value.as_py()) for value in batch.column(text)]
            made = [pa.array(column, kind) for column, kind in zip(zip(*found), types)] if found else [pa.array([], kind) for kind in types]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, kept + names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names, types = arrow.names, arrow.types
    return rows.select(*kept, text).mapInArrow(run, fields)


def remainder(doc_id: str, parts: int) -> Column:
    """The part of ``parts`` that a document's id falls into."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def sample_per_label(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Up to ``size`` rows of each label, chosen by a hash of their id.

    Rows beyond a label's share are left out before any are moved, so that no
    task sorts all rows of a frequent label.
    """
    parts = 1 << 20
    share = {r[label]: min(1.0, 1.3 * size / r["count"]) for r in rows.groupBy(label).count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    chosen = F.lit(False)
    for value, most in share.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (part < int(parts * most)))
    order = Window.partitionBy(label).orderBy(part, "doc_id")
    return rows.where(chosen).withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``doc_id``, ``text`` and label (1 or 0) of up to ``size`` labelled ids of each label.

    The ids are chosen from the labels alone, so they are few whatever the
    corpus and no text is moved to meet its label.
    """
    known = labels.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    return documents.select("doc_id", "text").join(F.broadcast(sample_per_label(known, label, size)), "doc_id")


def fit_logistic(features: list[list[float]], labels: list[int], rounds: int = 30, ridge: float = 1e-2) -> list[float]:
    """Weights, the intercept last, by Newton's method."""
    import numpy as np

    if not features:
        return []
    x = np.column_stack([np.asarray(features, float), np.ones(len(labels))])
    y, w = np.asarray(labels, float), np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - ridge * w), -5, 5)
    return w.tolist()


def logistic(weights: list[float], features: list[float]) -> float:
    import math

    return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(w * f for w, f in zip(weights, [*features, 1.0]))))))
