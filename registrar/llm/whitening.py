"""Whitened principal components of an embedding table, found with contour integrals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.session import materialize_table

#: Entries are compared and fitted in whole steps of one 256th.
STEPS = 256
#: Steps outside this range do not fit the exact sums.
LARGEST = float(1 << 50)


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``: the negative pivots of ``matrix - shift``.

    Symmetric elimination with pivots of one or two rows, whichever is larger (Bunch and Parlett); a
    pivot of two rows has one eigenvalue of each sign.
    """
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, off = np.abs(np.diag(rest)), np.abs(rest - np.diag(np.diag(rest)))
        if diagonal.max() >= 0.64 * off.max():
            pivot = [int(diagonal.argmax())]
            below += rest[pivot[0], pivot[0]] < 0
        else:
            pivot = list(np.unravel_index(off.argmax(), off.shape))
            below += 1
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        block = rest[np.ix_(pivot, pivot)]
        if not block.any():
            break
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return int(below)


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, points: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix between ``low`` and ``high``, falling, and their unit vectors.

    The FEAST method: the integral of the resolvent along a circle through both
    bounds projects a block of vectors onto the wanted eigenvectors.  Gauss
    quadrature replaces the integral by complex shifted solves, Rayleigh-Ritz
    takes the eigenpairs out of the projected block, and this repeats until the
    vectors satisfy the matrix to rounding.
    """
    size = min(len(matrix), 2 * count + 8)
    block = np.random.default_rng(0).standard_normal((len(matrix), size))
    nodes, weights = np.polynomial.legendre.leggauss(points)
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(0.5j * np.pi * (1 - nodes))
    scale, best = np.abs(matrix).sum(axis=0).max(), np.inf
    for _ in range(50):
        projected = sum(w / 2 * (turn * np.linalg.solve((middle + turn) * np.eye(len(matrix)) - matrix, block)).real
                        for w, turn in zip(weights, turns))
        basis, _ = np.linalg.qr(projected)
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ vectors
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        found, kept = values[inside], block[:, inside]
        error = np.abs(matrix @ kept - kept * found).max(initial=0) / scale
        if len(inside) == count and (error < 1e-15 or error >= best / 2 and error < 1e-12):
            return found, kept
        best = min(best, error) if len(inside) == count else np.inf
    raise ArithmeticError(f"the contour from {low} to {high} gave {len(inside)} of {count} eigenvalues")


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding, falling, and their unit vectors as columns.

    Counts of eigenvalues below a shift find a lower bound between the wanted
    ones and the rest, so none can be missed; where the next ones are as good
    as equal to the last, all of them are found and the first ones taken.
    """
    size, high = len(matrix), np.abs(matrix).sum(axis=0).max() * 1.01
    low = high * size * np.finfo(float).eps
    held = size - eigenvalues_below(matrix, low) if high else 0
    count, above = min(count, held), high
    if not count:
        return np.zeros(0), np.zeros((size, 0))
    while held > count and above - low > 1e-9 * high:
        middle = (low + above) / 2
        found = size - eigenvalues_below(matrix, middle)
        low, held, above = (middle, found, above) if found >= count else (low, held, middle)
    values, vectors = eigenpairs_between(matrix, low, high, held)
    return values[:count], vectors[:, :count]


@dataclass
class Fit:
    """Exact moments of the distinct vectors, and the components found from them."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean: whole parts are subtracted exactly before anything is rounded."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def squared_deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum over the entries of ``(n * x - sum) ** 2``; None if it is no 64-bit integer."""
        sums = np.array([s % (1 << 64) for s in self.sums], np.uint64).view(np.int64)
        exact = ((self.n * x - sums) ** 2).sum(axis=1)
        near = (self.deviations(x) ** 2).sum(axis=1) * float(self.n) ** 2
        return [value if about < 2.0 ** 63 * (1 - 1e-12) else None for value, about in zip(exact.tolist(), near.tolist())]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The components of every vector, each with variance one over the distinct vectors."""
        return self.deviations(x) @ self.vectors / np.sqrt(self.values)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stepped_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``key`` and x: the vectors in whole steps, without the rows whose vector is missing or broken."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(vector)
            values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
            lengths = vectors.value_lengths().fill_null(0).to_numpy()
            row = np.repeat(np.arange(len(batch)), lengths)
            broken = np.bincount(row, ~(np.abs(values) < LARGEST), len(batch)) > 0
            kept = (lengths > 0) & ~broken
            ends = np.concatenate(([0], np.cumsum(lengths[kept])))
            yield pa.record_batch({key: batch.column(key).filter(pa.array(kept)), "x": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(values[~broken[row]].astype(np.int64)))})

    chosen = rows.select(key, vector)
    return chosen.mapInArrow(step, T.StructType([chosen.schema[key]]).add("x", T.ArrayType(T.LongType())))


def exact_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors in column x, and the exact sum of every entry, added up in two halves."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            yield pa.record_batch({"entry": pa.array(np.arange(x.shape[1]), pa.int32()), "n": pa.array(np.full(x.shape[1], len(x))),
                                   "high": pa.array((x >> 25).sum(axis=0)), "low": pa.array((x & (1 << 25) - 1).sum(axis=0))})

    totals = fit.select("x").mapInArrow(add, "entry int, n long, high long, low long").groupBy("entry").agg(
        *[F.sum(c).alias(c) for c in ("n", "high", "low")]).orderBy("entry").collect()
    return totals[0].n if totals else 0, [(t.high << 25) + t.low for t in totals]


def covariance(fit: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Mean product of every two entries of ``centred(x)``; only this matrix comes to the driver."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = None
        for batch in batches:
            values = centred(_matrix(batch.column("x")))
            products = values.T @ values + (0 if products is None else products)
        if products is not None:
            i, j = np.indices(products.shape)
            yield pa.record_batch({"i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()), "product": pa.array(products.ravel())})

    cells = fit.select("x").mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).collect()
    size = max((c.i for c in cells), default=-1) + 1
    matrix = np.zeros((size, size))
    for c in cells:
        matrix[c.i, c.j] = c.product / n
    return (matrix + matrix.T) / 2


def whiten_embeddings(rows: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project vectors onto their first principal components, each scaled to variance one.

    Every entry c becomes the whole number x = floor(256 * c).  The components
    come from the covariance of the distinct x vectors, so copies do not pull
    them.  One row for each vector and component, with columns ``key``,
    component (from 1, by falling variance), n (distinct vectors), deviation
    (sum of (n * x - sum of x) ** 2, exact; null beyond 64 bits), whitened,
    explained (share of the total variance) and identity_error: the largest
    entry of the whitened vectors' measured covariance less the identity.

    Rows are dropped whose vector is null or empty, has null, non-finite or huge
    entries (2 ** 42 or more), or has another length than most.  A component
    without variance has null in ``whitened`` and 0 in ``explained``.  Repeated
    and null keys stay; further columns are left out.
    """
    stepped = stepped_vectors(rows, key, vector)
    fit = materialize_table(stepped.select("x").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    entries = lengths.length if lengths else 0
    fit = fit.where(F.size("x") == entries)
    n, sums = exact_sums(fit)
    found = Fit(n, sums, np.zeros(0), np.zeros((entries, 0)), np.zeros(0))
    if n:
        matrix = covariance(fit, found.deviations, n)
        found.values, found.vectors = largest_components(matrix, components)
        found.explained = found.values / (np.trace(matrix) or 1)
    held, wanted = len(found.values), min(components, entries)
    error = float(np.abs(covariance(fit, found.whiten, n) - np.eye(held)).max()) if held else None

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            whitened = np.full((len(x), wanted), np.nan)
            whitened[:, :held] = found.whiten(x)
            shares = np.concatenate((found.explained, np.zeros(wanted - held)))
            size, row = whitened.size, pa.array(np.repeat(np.arange(len(x)), wanted))
            yield pa.record_batch({
                key: batch.column(key).take(row), "component": pa.array(np.tile(np.arange(1, wanted + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(size, n), pa.int64()), "deviation": pa.array(found.squared_deviation(x), pa.int64()).take(row),
                "whitened": pa.array(whitened.ravel(), from_pandas=True), "explained": pa.array(np.tile(shares, len(x))),
                "identity_error": pa.array([error] * size, pa.float64())})

    schema = T.StructType([stepped.schema[key]]).add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    return stepped.where(F.size("x") == entries).mapInArrow(project, schema)
