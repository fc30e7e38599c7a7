"""Embedding whitening: components without correlation and of equal variance.

Each partition keeps the eigenvalues and eigenvectors of what it has seen.  A
block of rows is first reduced to the few rows of its triangular factor, which
have the same products; each of those, and the shift of the mean, then changes
the spectrum as one centred rank-one update.  The new eigenvalues are the roots
of the secular equation, once the parts that the update leaves alone are set
aside.  Spectra of partitions combine by the same updates, in groups, so no
task and no driver gets all of them.  A last pass over all vectors projects
them on the result and solves the small problem that is left (Rayleigh-Ritz).
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from jobforge.config import work_dir
from jobforge.llm.texts import with_row

# Variance below this share of the largest is rounding: such directions can't be scaled to 1.
NO_VARIANCE = 1e-12
_EPS = float(np.finfo(float).eps)

Spectrum = tuple[np.ndarray, np.ndarray]  # eigenvalues, rising, and eigenvectors as columns


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``roots[j, i]``: pole i less root j of 1 + sum(weights / (poles - x)) = 0, for rising poles and positive weights.

    Root j lies above pole j and below the next one.  It is sought as a
    distance from the nearer of the two, so that small distances stay exact.
    """
    n = len(poles)
    every = np.arange(n)
    top = np.append(poles[1:], poles[-1] + weights.sum())
    width = top - poles
    middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(axis=1)
    from_next = (middle < 0) & (every < n - 1)  # the root is in the upper half
    origin = np.where(from_next, np.minimum(every + 1, n - 1), every)
    gaps = poles - poles[origin][:, None]
    low = np.where(from_next, -width / 2, 0.0)
    high = np.where(from_next, 0.0, np.where(every < n - 1, width / 2, width))
    x = (low + high) / 2
    below = every[:, None] >= every
    near, far = gaps[every, every], np.append(gaps[every[:-1], every[1:]], gaps[-1, -1] + width[-1])
    for _ in range(80):
        part = gaps - x[:, None]
        terms = weights / part
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        done = abs(value) <= 4 * _EPS * n * (1 + abs(terms).sum(axis=1))
        if done.all():
            break
        # The sum is replaced by two fractions, one for either neighbouring pole, with its value and slopes.
        slopes = terms / part
        left = np.where(below, slopes, 0.0).sum(axis=1)
        right = slopes.sum(axis=1) - left
        a, b = near - x, far - x
        c = value - a * left - b * right
        p = (a + b) * value - a * b * (left + right)
        root = np.sqrt(np.maximum(p * p - 4 * a * b * value * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(p > 0, 2 * a * b * value / (p + root), (p - root) / (2 * c))
            step[-1] = a[-1] * value[-1] / (value[-1] - a[-1] * left[-1])  # the last root has no pole above it
        new = x + step
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return gaps - x[:, None]


def rank_one(spectrum: Spectrum, row: np.ndarray) -> Spectrum:
    """The spectrum of a matrix after adding the products of ``row`` with itself."""
    values, vectors = spectrum
    z = row @ vectors
    size = z @ z
    if not size:
        return spectrum
    scale = max(values[-1], size)
    # Deflation.  Of equal eigenvalues, a turn puts all of the update on one; what the update hardly touches stays.
    for i in np.flatnonzero(np.diff(values) <= 8 * _EPS * scale):
        length = math.hypot(z[i], z[i + 1])
        if z[i] and length:
            cos, sin = z[i + 1] / length, z[i] / length
            vectors[:, i], vectors[:, i + 1] = cos * vectors[:, i] - sin * vectors[:, i + 1], sin * vectors[:, i] + cos * vectors[:, i + 1]
            z[i], z[i + 1] = 0.0, length
    moved = np.flatnonzero(abs(z) * math.sqrt(size) > 8 * _EPS * scale)
    if not len(moved):
        return spectrum
    poles = values[moved]
    differ = _roots(poles, z[moved] ** 2)
    # Weights for which the roots found are exact ones keep the new eigenvectors at right angles.
    apart = np.where(np.eye(len(poles), dtype=bool), 1.0, poles[:, None] - poles)
    exact = np.sqrt(abs(np.prod(differ / apart, axis=0))) * np.sign(z[moved])
    turned = exact / differ
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[moved] = poles - differ.diagonal()
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Seen:
    """Number, sum and spectrum of the vectors seen so far; sums are counted from a common origin."""

    def __init__(self, dims: int, dtype: type):
        self.n, self.total = 0, np.zeros(dims, dtype)
        self.spectrum: Spectrum = (np.zeros(dims), np.eye(dims))

    def _shift(self, n: int, total: np.ndarray) -> None:
        if self.n and n:
            apart = total / n - self.total / self.n
            self.spectrum = rank_one(self.spectrum, apart * math.sqrt(self.n / (self.n + n) * n))
        self.n, self.total = self.n + n, self.total + total

    def add(self, rows: np.ndarray) -> None:
        total = rows.sum(axis=0)
        centred = rows - total / len(rows)
        for row in np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred:
            self.spectrum = rank_one(self.spectrum, row)
        self._shift(len(rows), total)

    def combine(self, other: Seen) -> Seen:
        values, vectors = other.spectrum
        for value, vector in zip(values, vectors.T, strict=True):
            if value > 0:
                self.spectrum = rank_one(self.spectrum, vector * math.sqrt(value))
        self._shift(other.n, other.total)
        return self


def _gathered(vectors: DataFrame, of_rows: Callable[[Iterator[np.ndarray]], Any], combine: Callable[[Any, Any], Any], dims: int) -> Any:
    """What ``of_rows`` makes of each partition, combined; about as many results meet in a task as tasks meet at the driver."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = of_rows(_matrix(batch["x"], dims) for batch in batches if len(batch))
        number = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([number % groups]), pa.array([pickle.dumps(found)], pa.binary())], ["part", "found"])

    def merged(results: Iterator[bytes]) -> Any:
        whole = None
        for one in map(pickle.loads, results):
            whole = one if whole is None else whole if one is None else combine(whole, one)
        return whole

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = merged(one.as_py() for batch in batches for one in batch["found"])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    groups = max(1, math.isqrt(vectors.rdd.getNumPartitions()))
    parts = vectors.select("x").mapInArrow(first, "part long, found binary").repartitionById(groups, F.col("part").cast("int"))
    return merged(bytes(r["found"]) for r in parts.mapInArrow(second, "found binary").toLocalIterator())


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sum_of_squares(rows: np.ndarray) -> list:
    """Exact for whole numbers of any size."""
    if rows.dtype == np.float64 or abs(rows).max(initial=0) < 2**31 / math.sqrt(2 * rows.shape[1]):
        return (rows * rows).sum(axis=1).tolist()
    low, high = rows & (2**31 - 1), rows >> 31
    found = [(part.astype(object)).sum(axis=1) for part in (low * low, low * high, high * high)]
    return (found[0] + (found[1] << 32) + (found[2] << 62)).tolist()


def whiten(vectors: DataFrame, vector_column: str = "embedding", components: int = 16) -> DataFrame:
    """Every row with a usable vector, and ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Mean and covariance are those of the different vectors: each counts once,
    however often it occurs.  ``whitened`` has a vector's first ``components``
    components, by falling variance, each with variance 1.  ``explained`` is
    their share of all variance.  ``n`` is the number of different vectors,
    ``deviation`` the sum of squares of n times the vector less the sum of all;
    for vectors of whole numbers it is exact.  ``identity_error`` is the
    largest difference between the covariance of ``whitened`` and the identity.

    Left out are rows whose vector is null, is empty, holds a null or a number
    that isn't finite, or has another length than most (of two lengths that are
    equally common, the longer one counts).  Directions without variance are no
    components, so few or equal vectors have fewer or none.  The added columns
    replace input columns of their names.
    """
    spark = vectors.sparkSession
    whole = isinstance(vectors.schema[vector_column].dataType.elementType, IntegralType)
    kind = "long" if whole else "double"
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row")
    rows = vectors.select(row, F.col(f"`{vector_column}`").cast(f"array<{kind}>").alias("x"))
    rows = rows.where(F.forall("x", lambda c: F.coalesce(F.abs(c.cast("double")) < math.inf, F.lit(False))) & (F.size("x") > 0))
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 1
    rows = rows.where(F.size("x") == dims)

    folder = work_dir(spark, "vectors")
    rows.select("x").distinct().write.parquet(folder)
    different = spark.read.parquet(folder)
    some = different.first()
    origin = np.array(some["x"] if some else [0], np.int64 if whole else np.float64)

    def see(blocks: Iterator[np.ndarray]) -> Seen:
        seen = Seen(dims, origin.dtype)
        for block in blocks:
            seen.add(block - origin)
        return seen

    def products(basis: np.ndarray) -> np.ndarray:
        """Sums of the products of the centred vectors' coordinates in a basis, and of the coordinates in the last row."""

        def of_rows(blocks: Iterator[np.ndarray]) -> np.ndarray:
            found = np.zeros((basis.shape[1] + 1, basis.shape[1]))
            for block in blocks:
                placed = (block - origin - mean) @ basis
                found += np.vstack([placed.T @ placed, placed.sum(axis=0)])
            return found

        return _gathered(different, of_rows, np.add, dims)

    seen = _gathered(different, see, Seen.combine, dims)
    n, total = seen.n, seen.total
    mean = total / max(n, 1)
    basis = seen.spectrum[1]
    values, turn = np.linalg.eigh(products(basis)[:-1] / max(n, 1))
    values, basis = values[::-1], (basis @ turn)[:, ::-1]
    chosen = np.flatnonzero(values > NO_VARIANCE * max(values[0], 0))[:components]
    scaled = basis[:, chosen] / np.sqrt(values[chosen])
    found = products(scaled) / max(n, 1)
    error = float(abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(chosen))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dims) - origin
            placed = pa.array(((x - mean) @ scaled).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(chosen)), placed)
            squares = pa.array(_sum_of_squares(n * x - total), pa.decimal128(38) if whole else pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], squares, lists], ["row", "deviation", "whitened"])

    done = rows.mapInArrow(run, with_row(rows, f"deviation {'decimal(38,0)' if whole else 'double'}, whitened array<double>"))
    shares = (values[chosen] / values.sum()).tolist()
    added = {
        "n": F.lit(n).cast("long"), "deviation": F.col("deviation"), "whitened": F.col("whitened"),
        "explained": F.array(*map(F.lit, shares)).cast("array<double>"), "identity_error": F.lit(error),
    }
    return done.select(*[F.col("row").getField(c).alias(c) for c in vectors.columns if c not in added], *[c.alias(name) for name, c in added.items()])
