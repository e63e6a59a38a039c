"""Whitening of embeddings: pivoted Cholesky of the scatter, one-sided Jacobi on its triangular factor.

Vectors are first put on a grid: an entry c becomes the whole number
floor(scale * c) + shift. All sums of grid values are exact, and equal grid
vectors are fitted once, so copies do not bend the components.

Spark sums the fit list and its centred scatter. Each task adds up its own rows
and hands on one partial matrix, whose rows are then summed by row number, so
only one finished matrix (as wide and as high as a vector) reaches the driver.
There a pivoted Cholesky factor L of the covariance is made. One-sided Jacobi
rotates L's columns until they are orthogonal: their squared norms are then
the eigenvalues and the normalised columns the components.

Vectors that are null or hold a null or non-finite entry take no part. Shorter
vectors are filled with zeros to the longest one's length, but count as distinct
from it. Entries beyond ``LARGEST`` count as that. Directions without variance give no component, so an
empty table, or one with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.session import cut_lineage

SCALE = 64
SHIFT = 1_000_000
LARGEST = 1e7
COMPONENTS = 16
#: A pivot or eigenvalue below this share of the largest one is rounding error.
NEGLIGIBLE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What ``whitened`` needs to project a grid vector, and how well the result is white."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance."""
        return self.eigenvalues / self.total_variance

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one row each."""
        return (self.n * grid - self.sums) / self.n @ (self.components / np.sqrt(self.eigenvalues))

    def deviation(self, grid: np.ndarray) -> pa.Array:
        """Per grid vector the exact sum of (n * x - sum) ** 2; null where a long cannot hold it."""
        apart = self.n * grid - self.sums
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array(np.square(apart).sum(axis=1), mask=~fits)


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and grid vector ``x`` of each row of ``vectors`` (vec_id, embedding) that takes part."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))

    def place(c: Column) -> Column:
        bounded = F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
        return F.floor(bounded * SCALE) + SHIFT

    return vectors.where(finite).select("vec_id", F.transform("embedding", place).alias("x"))


def _matrix(x: pa.Array, width: int) -> np.ndarray:
    """Grid vectors as rows; missing entries are zeros on the grid."""
    values, lengths = x.flatten().to_numpy(), x.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(x), width)
    grid = np.full((len(x), width), SHIFT, np.int64)
    grid[np.arange(width) < lengths[:, None]] = values
    return grid


def _summed(fit_list: DataFrame, width: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``product`` (a matrix per block of grid vectors) over the whole fit list."""

    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(_matrix(b.column("x"), width)) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield _numbered(dict(enumerate(total)))

    def per_row(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch.column("i").to_pylist(), batch.column("values")):
                rows[i] = rows.get(i, 0) + values.values.to_numpy()
        yield _numbered(rows)

    schema = "i int, values array<double>"
    partial = fit_list.select("x").mapInArrow(per_task, schema)
    rows = partial.repartition("i").mapInArrow(per_row, schema).orderBy("i").collect()
    return np.array([r["values"] for r in rows])


def _numbered(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([r.tolist() for r in rows.values()], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), values], ["i", "values"])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L of a positive semi-definite matrix, L @ L.T, with one column per pivot, largest first."""
    rest = np.diag(matrix).copy()
    factor = np.zeros((len(matrix), 0))
    done = np.zeros(len(matrix), bool)
    smallest = NEGLIGIBLE * rest.max(initial=0)
    while rest.max(initial=0) > smallest:
        pivot = int(np.argmax(rest))
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[done] = 0
        done[pivot] = True
        factor = np.column_stack([factor, column])
        rest = np.where(done, 0, rest - column**2)
    return factor


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` (even) columns once, in rounds of disjoint pairs."""
    order = np.arange(n)
    for _ in range(n - 1):
        yield order[: n // 2], order[: n // 2 - 1 : -1]
        order = np.concatenate([order[:1], np.roll(order[1:], 1)])


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi)."""
    odd = factor.shape[1] % 2
    columns = np.column_stack([factor, np.zeros((len(factor), odd))])
    apart, rounding = 1.0, 1e-15 * max(len(factor), 10)
    while apart > rounding:
        apart = 0.0
        for left, right in _rounds(columns.shape[1]):
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-16 * size
            apart = max(apart, float(np.max(np.abs(ab[turn]) / size[turn], initial=0)))
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of all directions with variance."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    order = order[eigenvalues[order] > NEGLIGIBLE * eigenvalues.max(initial=0)]
    return eigenvalues[order], columns[:, order] / np.sqrt(eigenvalues[order])


def learn(grid: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct vectors of ``grid`` (x), with so many components at most."""
    fit_list = cut_lineage(grid.select("x").distinct())
    n, width = fit_list.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    entries = fit_list.select(F.posexplode("x").alias("i", "c"))
    above = dict(entries.groupBy("i").agg(F.sum(F.col("c") - SHIFT)).collect())
    sums = np.array([above[i] + n * SHIFT for i in range(width)], np.int64)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _summed(fit_list, width, scatter).reshape(width, width) / max(n, 1)
    eigenvalues, vectors = principal_components(covariance)
    model = Whitening(n, sums, vectors[:, :components], eigenvalues[:components], float(np.trace(covariance)))
    white = _summed(fit_list, width, lambda x: model.project(x).T @ model.project(x)) / max(n, 1)
    found = len(model.eigenvalues)
    error = float(np.abs(white.reshape(found, found) - np.eye(found)).max(initial=0))
    return replace(model, identity_error=error)


def whitened(grid: DataFrame, model: Whitening) -> DataFrame:
    """Per row of ``grid`` (vec_id, x): vec_id, ``deviation`` from the mean and the ``whitened`` coordinates."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(model.sums))
            values = model.project(x)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), model.deviation(x), lists], ["vec_id", "deviation", "whitened"])

    return grid.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>"
    )
