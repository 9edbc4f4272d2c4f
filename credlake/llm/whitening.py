"""Whiten embeddings: turn them onto their main axes and give every axis unit variance.

Vectors are put on a grid of 1/256. Hence their covariance comes from exact integer sums, which do not depend on how rows are
dealt to tasks. The main axes are found by spectral divide and conquer. The polar factor of the covariance minus a shift
is +1 along the axes with more variance than the shift, and -1 along the others, so it splits the space in two.
Each part is split again until single axes are left. Polar factors come from the QR-based dynamically weighted
Halley iteration (QDWH).

Rows stay distributed. The driver holds one matrix, whose size is the square of a vector's length.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.streaming.state import shared_root
from credlake.workers import travel_by_value

GRID = 256
COMPONENTS = 4
#: Sums travel in two parts, as units of this and a rest, since a decimal holds 38 digits only.
PART = 10**19
LARGEST_LONG = 2**63 - 1
EPSILON = float(np.finfo(np.float64).eps)


@dataclass
class Whitening:
    """What turns vectors of one length into whitened ones.

    ``rows`` distinct vectors were fitted, with ``sums`` per dimension. ``axes`` holds a unit vector per row, by falling
    ``variances``. ``explained`` gives their shares of the whole variance. ``identity_error`` is the largest difference
    between the covariance of the whitened vectors and the identity, None if no axis has variance.
    """

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float | None]
    identity_error: float | None


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def on_grid(vector: Column) -> Column:
    """A vector in whole steps of 1/256, rounded down. Entries beyond the range of a long take its end."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * GRID))


# --- main axes of a symmetric matrix ---------------------------------------------------

def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by QDWH iteration."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPSILON / 16
    while True:
        # Weights that lift singular values between low and 1 as near to 1 as one step can.
        root = np.sqrt(1 + np.cbrt(4 * (1 - low**2) / low**4))
        a = root + np.sqrt(8 - 4 * (root**2 - 1) + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if low > 0.99 and np.linalg.norm(x - before) < 1e-5:
            return x


def halves(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the spaces where a symmetric matrix is above and below ``shift``."""
    size = len(matrix)
    above = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    rank = round(float(np.trace(above)))
    basis = np.random.default_rng(size).standard_normal((size, size))
    for _ in range(3):
        upper, lower = basis[:, :rank], basis[:, rank:]
        basis = np.linalg.qr(np.hstack([above @ upper, lower - above @ lower]))[0]
    return basis[:, :rank], basis[:, rank:]


def main_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    noise = 4 * len(matrix) * EPSILON * np.linalg.norm(matrix)
    found, waiting = [], [np.eye(len(matrix))]
    while waiting and len(found) < count:
        basis = waiting.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        size, middle = len(part), float(np.trace(part)) / len(part)
        spread = np.linalg.norm(part - middle * np.eye(size))
        parts = None
        # A shift that hits an eigenvalue gives no clean split, so others are tried.
        for move in (0.0, 0.1, -0.1, 0.23, -0.23) if spread > noise else ():
            above, below = halves(part, middle + move * spread / np.sqrt(size))
            if above.size and below.size and np.linalg.norm(above.T @ part @ below) <= noise:
                parts = [basis @ below, basis @ above]
                break
        if parts:
            waiting += parts
        else:
            found += [(float(part[i, i]), basis[:, i]) for i in range(size)]
    found = sorted(found, key=lambda pair: -pair[0])[:count]
    # Of the two directions of an axis, the one whose largest entry is positive.
    axes = np.array([v * np.sign(v[np.argmax(np.abs(v))]) / np.linalg.norm(v) for _, v in found])
    return np.array([value for value, _ in found]), axes.reshape(len(found), len(matrix))


# --- exact sums over all rows -----------------------------------------------------------

def whole_numbers(block: np.ndarray, largest: int) -> np.ndarray:
    """The block as floats if sums of squares stay exact in them, else as Python integers."""
    return block.astype(np.float64 if largest**2 * len(block) < 2**53 else object)


def blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch as one matrix per length, with their positions in the batch."""
    lengths = np.asarray(column.value_lengths())
    values, starts = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        yield int(size), at, values[starts[at][:, None] + np.arange(size)]


def vector_sums(block: np.ndarray) -> np.ndarray:
    """The number of vectors, then their sum."""
    largest = max(abs(int(block.min())), abs(int(block.max())))
    return np.concatenate([[len(block)], whole_numbers(block, largest).sum(axis=0)])


def product_sums(centre: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of products between dimensions, after taking ``centre`` from each vector."""

    def total(block: np.ndarray) -> np.ndarray:
        largest = max(abs(int(block.min())), abs(int(block.max()))) + max(map(abs, centre))
        near = block - np.array(centre) if largest < 2**62 else block.astype(object) - np.array(centre, object)
        numbers = whole_numbers(near, largest)
        return (numbers.T @ numbers)[np.triu_indices(len(centre))]

    return total


def exact_sums(rows: DataFrame, measures: dict[int, Callable] | Callable) -> dict[int, list[int]]:
    """Sums of what a function gives for the vectors of each length, as whole numbers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for size, _, block in blocks(batch.column(0)):
                measure = measures if callable(measures) else measures[size]
                part = np.array([int(v) for v in measure(block)], object)
                totals[size] = totals[size] + part if size in totals else part
        for size, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([size] * len(total), pa.int32()),
                "place": pa.array(range(len(total)), pa.int32()),
                "high": pa.array([Decimal(v // PART) for v in total], pa.decimal128(38, 0)),
                "low": pa.array([Decimal(v % PART) for v in total], pa.decimal128(38, 0)),
            })

    parts = rows.mapInArrow(add_up, "size int, place int, high decimal(38,0), low decimal(38,0)")
    found = {}
    for row in parts.groupBy("size", "place").agg(F.sum("high"), F.sum("low")).orderBy("size", "place").collect():
        found.setdefault(row[0], []).append(int(row[2]) * PART + int(row[3]))
    return found


# --- fitting and whitening ----------------------------------------------------------------

def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn to whiten, for each length of vector that occurs.

    Each distinct vector counts once, so that copies do not pull the axes. Vectors that are null or empty, or hold null
    or non-finite entries, are left out. An empty table gives no result. The distinct vectors are written to
    the session's checkpoint folder, which keeps a lost executor from repeating more than one pass.
    """
    spark = vectors.sparkSession
    path = f"{shared_root(spark)}/credlake-whitening/{uuid.uuid4().hex}"
    column = F.col(vector)
    vectors.filter(usable(column) & (F.size(column) > 0)).select(on_grid(column).alias("steps")).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    sums = exact_sums(distinct, vector_sums)
    centres = {size: [(2 * s + n) // (2 * n) for s in rest] for size, (n, *rest) in sums.items()}
    products = exact_sums(distinct, {size: product_sums(centre) for size, centre in centres.items()})
    return {
        size: _learn(n, rest, centres[size], products[size], min(components, size))
        for size, (n, *rest) in sums.items()
    }


def _learn(n: int, sums: list[int], centre: list[int], products: list[int], components: int) -> Whitening:
    size = len(sums)
    # The centre is the mean rounded; what it misses is taken off in whole numbers, before the only rounding.
    rest = [s - n * c for s, c in zip(sums, centre)]
    covariance = np.zeros((size, size))
    for i, j, product in zip(*np.triu_indices(size), products):
        covariance[i, j] = covariance[j, i] = (n * product - rest[i] * rest[j]) / n**2
    whole = float(np.trace(covariance))
    variances, axes = main_axes(covariance, components)
    variances = np.where(variances > 4 * size * EPSILON * whole, variances, 0.0)
    varied = axes[variances > 0] / np.sqrt(variances[variances > 0])[:, None]
    error = np.abs(varied @ covariance @ varied.T - np.eye(len(varied))).max() if len(varied) else None
    return Whitening(
        n, sums, axes, variances, [float(v) / whole if whole else None for v in variances],
        None if error is None else float(error))


def deviations(block: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over dimensions of the square of (n * x - sum), exact; None where a long cannot hold it."""
    largest = model.rows * max(abs(int(block.min())), abs(int(block.max()))) + max(map(abs, model.sums))
    kind = np.int64 if largest**2 * block.shape[1] <= LARGEST_LONG else object
    away = block.astype(kind) * model.rows - np.array(model.sums, kind)
    return [int(v) if v <= LARGEST_LONG else None for v in (away * away).sum(axis=1)]


def whiten(
    vectors: DataFrame, models: dict[int, Whitening], vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector that can be whitened: ``vec_id``, ``size``, ``deviation`` and ``whitened``.

    ``whitened`` holds a number per axis of the model for the vector's length, null for axes without variance.
    ``deviation`` is the exact squared distance from the mean in grid steps, times the square of the number of fitted vectors, or
    null if a long cannot hold it. Vectors that are null or empty, hold null or non-finite entries, or have a length
    without a model are left out. Repeated rows and ids each get their row. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.filter(usable(F.col("vector")) & F.size("vector").isin(sorted(models)))
    kind = rows.schema["vec_id"].dataType.simpleString()

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, block in blocks(batch.column(1)):
                model = models[size]
                mean = np.array([s / model.rows for s in model.sums])
                heights = (block - mean) @ model.axes.T
                with np.errstate(divide="ignore", invalid="ignore"):
                    white = np.where(model.variances > 0, heights / np.sqrt(model.variances), np.nan)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0).take(pa.array(at)),
                    "size": pa.array([size] * len(at), pa.int32()),
                    "deviation": pa.array(deviations(block, model), pa.int64()),
                    "whitened": pa.array(
                        [[None if np.isnan(v) else float(v) for v in row] for row in white], pa.list_(pa.float64())),
                })

    return rows.select("vec_id", on_grid(F.col("vector")).alias("steps")).mapInArrow(
        turn, f"vec_id {kind}, size int, deviation long, whitened array<double>")


travel_by_value(__name__)
