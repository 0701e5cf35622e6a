"""Whiten embeddings with an exact covariance.

Vectors become integers.  Within a task, the bits of each dimension are packed
into words across rows, one row of words per bit plane; the sum of products of
two dimensions is then the number of common bits of each pair of planes, weighted
by the planes' values.  The sums are exact integers, so they come out the same
however the rows are dealt over tasks, and the covariance is centred before
anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.sources.tables import read_table

#: Steps of 1/256 keep more than two digits of a unit vector's entries.
STEPS = 256
COMPONENTS = 4
#: Sums of products leave a task in pieces of so many bits, since they may exceed a long.
PIECE_BITS = 40
PIECES = 4


@dataclass(frozen=True)
class Whitening:
    """What is known of the distinct vectors: their number, sums and main components."""

    n: int
    sums: list[int]
    #: One unit vector per component, and the variance along it.
    directions: list[list[float]]
    variances: list[float]
    explained: list[float]
    identity_error: float


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector can be used: of the table's commonest length, with finite entries only."""
    values = F.col(vector)
    usable = embeddings.where(F.forall(values, _is_finite) & (F.size(values) > 0))
    lengths = usable.groupBy(F.size(values).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").limit(1).collect()
    return usable.where(F.size(values) == (common[0]["length"] if common else 0))


def _is_finite(value: Column) -> Column:
    value = value.cast("double")
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def to_steps(vectors, steps: int = STEPS):
    """Matrix of long integers, floor(steps * entry); entries beyond a long take its nearest end."""
    import numpy as np

    scaled = np.floor(np.asarray(vectors, np.float64) * steps)
    ends = np.iinfo(np.int64)
    whole = np.clip(scaled, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    return np.where(scaled >= 2.0**63, ends.max, whole)


def matrix(column: pa.ListArray):
    """Rows of an Arrow list column, all of one length, as a matrix."""
    import numpy as np

    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _pack(rows) -> list[bytes]:
    """Each row as bytes, in the fewest bytes per entry that hold it; equal rows give equal bytes."""
    import numpy as np

    most = np.maximum(rows.max(axis=1), -(rows.min(axis=1) + 1))
    keys = np.empty(len(rows), object)
    for code, limit, kind in ((1, 2**7, "i1"), (2, 2**15, "<i2"), (4, 2**31, "<i4"), (8, 2**63, "<i8")):
        fits = np.flatnonzero((most < limit) & np.equal(keys, None))
        narrow = rows[fits].astype(kind)
        for at, row in zip(fits, narrow):
            keys[at] = bytes([code]) + row.tobytes()
    return keys.tolist()


def _unpack(keys: list[bytes]):
    import numpy as np

    kinds = {1: "i1", 2: "<i2", 4: "<i4", 8: "<i8"}
    return np.array([np.frombuffer(key, kinds[key[0]], offset=1) for key in keys], np.int64)


def bit_planes(shifted):
    """Words of packed bits by (dimension, bit, word) of a matrix of unsigned integers."""
    import numpy as np

    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(bool), axis=0) for b in range(bits)])
    planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8), (0, 0)))
    return np.ascontiguousarray(planes.transpose(2, 0, 1)).view(np.uint64)


def cross_products(rows):
    """Exact sums over rows of the products of each two dimensions, as Python integers.

    Dimensions are shifted to start at 0 and the shift is taken out of the sums
    again.
    """
    import numpy as np

    low = rows.min(axis=0)
    shifted = rows.view(np.uint64) - low.view(np.uint64)
    planes = bit_planes(shifted)
    dims, bits, _ = planes.shape
    values = np.array([1 << b for b in range(bits)], object)
    sums = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ values
    products = np.zeros((dims, dims), object)
    weights = np.multiply.outer(values, values)
    if 2 * bits + len(rows).bit_length() < 63:
        weights = weights.astype(np.int64)
    for i in range(dims):
        common = np.stack([np.bitwise_count(plane & planes[i:]).sum(axis=2, dtype=np.int64) for plane in planes[i]])
        products[i, i:] = products[i:, i] = (common * weights[:, None, :]).sum(axis=(0, 2))
    low = low.astype(object)
    return products + np.multiply.outer(low, sums) + np.multiply.outer(sums, low) + len(rows) * np.multiply.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of one task's rows by (i, j); dimension 0 is 1 in each row, so its products are the sums."""
    import numpy as np

    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = _unpack(batch.column(0).to_pylist())
            total = total + cross_products(np.column_stack([np.ones(len(rows), np.int64), rows]))
    if isinstance(total, int):
        return
    i, j = np.triu_indices(len(total))
    products = [int(p) for p in total[i, j]]
    low = (1 << PIECE_BITS) - 1
    pieces = [[p >> PIECE_BITS * k & low for p in products] for k in range(PIECES - 1)]
    pieces.append([p >> PIECE_BITS * (PIECES - 1) for p in products])
    yield pa.RecordBatch.from_arrays(
        [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *[pa.array(p, pa.int64()) for p in pieces]],
        ["i", "j", *[f"piece{k}" for k in range(PIECES)]])


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding", steps: int = STEPS) -> Whitening | None:
    """Main components of the distinct integer vectors; None without vectors.

    The driver receives one row for each two dimensions, however many vectors
    there are.
    """
    import numpy as np

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _pack(to_steps(matrix(batch.column(0)), steps)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["key"])

    distinct = embeddings.select(vector).mapInArrow(keys, "key binary").distinct()
    fields = ", ".join(["i int", "j int", *[f"piece{k} long" for k in range(PIECES)]])
    sums = [F.sum(f"piece{k}").alias(f"piece{k}") for k in range(PIECES)]
    found = distinct.mapInArrow(_scatter, fields).groupBy("i", "j").agg(*sums).collect()
    if not found:
        return None
    size = max(r["j"] for r in found) + 1
    products = np.zeros((size, size), object)
    for r in found:
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = sum(r[f"piece{k}"] << PIECE_BITS * k for k in range(PIECES))
    n, sums = products[0, 0], products[0, 1:]
    centred = n * products[1:, 1:] - np.multiply.outer(sums, sums)
    return _main_components(int(n), [int(s) for s in sums], (centred / (n * n)).astype(np.float64), components)


def _main_components(n: int, sums: list[int], covariance, components: int) -> Whitening:
    import numpy as np

    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions.T[::-1][:components]
    trace = float(np.trace(covariance))
    spread = variances > trace * len(sums) * np.finfo(float).eps
    scaled = directions[spread] / np.sqrt(variances[spread])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max(initial=0.0)
    return Whitening(n, sums, directions.tolist(), np.where(spread, variances, 0.0).tolist(),
                     (np.where(spread, variances, 0.0) / (trace or 1.0)).tolist(), float(error))


def whiten(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding", steps: int = STEPS) -> tuple[DataFrame, Whitening | None]:
    """``vec_id``, ``deviation`` and ``whitened`` of each usable vector, and what was fitted.

    ``whitened`` holds one value per component, the one of the largest variance
    first: the vector less the mean, along the component, in standard
    deviations; NULL where all vectors are alike along it.  ``deviation`` is the
    exact sum of the squares of n times the vector less the sums.

    Vectors that are NULL or empty, hold NULL or entries that are not finite, or differ
    in length from most others give no row.  Repeated rows each give theirs, but
    count once in the fit.  Other columns are ignored.
    """
    import numpy as np

    whole = whole_vectors(embeddings, vector).select("vec_id", F.col(vector).alias("vector"))
    fit = fit_whitening(whole, components, "vector", steps)
    kind = whole.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fit.sums, object)
        mean = np.array([s / fit.n for s in fit.sums])
        directions, variances = np.array(fit.directions), np.array(fit.variances)
        for batch in batches:
            rows = to_steps(matrix(batch.column("vector")), steps) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            along = (rows - mean) @ directions.T / np.sqrt(np.where(variances > 0, variances, 1.0))
            whitened = [[v if e > 0 else None for v, e in zip(row, fit.variances)] for row in along.tolist()]
            largest = fit.n * max(1, int(rows.max(initial=0)), -int(rows.min(initial=0))) + max(map(abs, fit.sums))
            exact = np.int64 if largest * largest * len(sums) < 2**63 else object
            apart = fit.n * rows.astype(exact) - sums.astype(exact)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([str(d) for d in (apart * apart).sum(axis=1)], pa.string()), pa.array(whitened, pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    rows = whole if fit else whole.limit(0)
    found = rows.mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")
    return found, fit


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's first whitened components, with how much of the variance they explain.

    ``deviation`` is NULL where the exact value exceeds a long;
    ``deviation_digits`` holds it as text at any size.
    """
    found, fit = whiten(read_table(spark, tables_dir, "embeddings"))
    n, explained, error = (fit.n, fit.explained, fit.identity_error) if fit else (0, [], 0.0)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("deviation_digits"))
