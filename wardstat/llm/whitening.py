"""Whitening of vectors by an incremental eigendecomposition of their covariance.

Vectors are rounded down to multiples of 1/256 and handled as whole numbers. The covariance is taken over the
distinct ones, so copies do not pull the axes. No task or driver ever holds the vectors or a matrix that grows
with their number:

1. Each partition condenses its centred vectors to a triangle of as many rows as there are dimensions and adds
   these rows to a spectrum (eigenvalues and eigenvectors) one at a time. Such a rank-one update solves the
   secular equation; eigenpairs that it leaves alone, and equal eigenvalues, are set aside first (deflation).
2. The partitions' spectra are combined in a tree by further rank-one updates.
3. The leading eigenvectors are refined by Rayleigh-Ritz steps over all vectors until nothing is left to gain.

Left out are vectors that are null, empty, hold null or non-finite entries, or have another length than most
(of equally frequent lengths, the longest counts). Where a direction has no variance, its whitened value is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.settings import materialize

STEPS = 256
COMPONENTS = 4
#: Spectra that one task combines.
FAN_IN = 64
#: Rayleigh-Ritz steps end at this residual, relative to the greatest eigenvalue, or after so many.
RESIDUAL, REFINEMENTS = 1e-13, 8
EPSILON = np.finfo(float).eps

Batches = Iterator[pa.RecordBatch]


def _secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(poles) + z zT; poles rise strictly and no z is zero.

    One eigenvalue lies above each pole. Each is found as a distance from the nearer pole, by bisection.
    """
    length = z @ z
    upper = np.append(poles[1:], poles[-1] + length)
    half = (upper - poles) / 2
    between = poles[None, :] - poles[:, None]

    def rising(apart: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return 1 + (z**2 / (apart - shift[:, None])).sum(axis=1)

    near_lower = rising(between, half) >= 0
    near_lower[-1] = True
    origin = np.where(near_lower, poles, upper)
    apart = poles[None, :] - origin[:, None]
    low, high = np.where(near_lower, 0, -half), np.where(near_lower, half, 0)
    high[-1] = length
    for _ in range(90):
        middle = (low + high) / 2
        below = rising(apart, middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    away = apart - ((low + high) / 2)[:, None]
    # Weights for which the eigenvalues found are exact keep the eigenvectors orthogonal.
    np.fill_diagonal(between, 1)
    weights = np.sign(z) * np.exp((np.log(np.abs(away)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0)) / 2)
    vectors = (weights / away).T
    return origin + (low + high) / 2, vectors / np.linalg.norm(vectors, axis=0)


class Spectrum:
    """Eigenvalues (rising) and eigenvectors (columns) of a sum of outer products."""

    def __init__(self, dimensions: int) -> None:
        self.values = np.zeros(dimensions)
        self.vectors = np.eye(dimensions)

    def add(self, row: np.ndarray) -> None:
        """Add the outer product of ``row`` with itself."""
        z = self.vectors.T @ row
        size = np.linalg.norm(z)
        limit = 8 * EPSILON * max(self.values[-1], size**2)
        if not size**2 > 0:
            return
        active = np.flatnonzero(np.abs(z) * size > limit)
        for i, j in zip(active, active[1:]):
            if self.values[j] - self.values[i] <= limit:
                # Turn the two axes so that the row has no part along the first.
                both = np.hypot(z[i], z[j])
                cos, sin = z[j] / both, z[i] / both
                first, second = self.vectors[:, i].copy(), self.vectors[:, j]
                self.vectors[:, i], self.vectors[:, j] = cos * first - sin * second, sin * first + cos * second
                z[i], z[j] = 0, both
        active = active[np.abs(z[active]) * size > limit]
        if len(active):
            values, turned = _secular(self.values[active], z[active])
            self.values[active] = values
            self.vectors[:, active] = self.vectors[:, active] @ turned
            order = np.argsort(self.values)
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def rows(self) -> np.ndarray:
        """Rows whose outer products add up to the same sum."""
        return (self.vectors * np.sqrt(np.maximum(self.values, 0))).T

    @classmethod
    def of(cls, rows: np.ndarray) -> Spectrum:
        spectrum = cls(rows.shape[1])
        for row in rows:
            spectrum.add(row)
        return spectrum


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)


def _one_row(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"numbers": [numbers.ravel()]}, pa.schema([("numbers", pa.list_(pa.float64()))]))


def _partition_spectra(mean: np.ndarray) -> Callable[[Batches], Batches]:
    def spectra(batches: Batches) -> Batches:
        triangle = np.zeros((0, len(mean)))
        for batch in batches:
            triangle = np.linalg.qr(np.vstack([triangle, _matrix(batch) - mean]), mode="r")
        if len(triangle):
            yield _one_row(Spectrum.of(triangle).rows())

    return spectra


def _combined(dimensions: int) -> Callable[[Batches], Batches]:
    def combine(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            for numbers in batch["numbers"]:
                rows = numbers.values.to_numpy().reshape(-1, dimensions)
                total = total or Spectrum(dimensions)
                for row in rows:
                    total.add(row)
        if total is not None:
            yield _one_row(total.rows())

    return combine


def _sum_over(points: DataFrame, numbers: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``numbers`` of all points; only one array of this shape leaves each partition."""

    def sums(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            total += numbers(_matrix(batch))
        yield _one_row(total)

    parts = points.mapInArrow(sums, "numbers array<double>").select(F.posexplode("numbers").alias("place", "number"))
    found = parts.groupBy("place").agg(F.sum("number").alias("number")).toArrow()
    total = np.zeros(int(np.prod(shape)))
    total[found["place"].to_numpy()] = found["number"].to_numpy()
    return total.reshape(shape)


def _whole_sums(batches: Batches) -> Batches:
    """Number of points and exact sum of each dimension, in halves of 32 bits that cannot overflow."""
    count, high, low = 0, 0, 0
    for batch in batches:
        x = _matrix(batch)
        count += len(x)
        high, low = high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
    if count:
        yield pa.RecordBatch.from_pydict({"n": [count], "high": [high], "low": [low]})


@dataclass
class Whitening:
    """Axes of the distinct whole-number vectors: their number, sums, leading eigenvectors and eigenvalues."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: list[float | None]
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows of whole numbers; NaN along directions without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.values > 0, 1 / np.sqrt(self.values), np.nan)
        return (x - self.mean) @ self.vectors * scale

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Exact sums of squares of n x - sums; masked where one passes 63 bits."""
        about = (((x - self.mean) * self.n) ** 2).sum(axis=1)
        # Whole numbers wrap around, so the result is right wherever it fits.
        sums = np.array([s % 2**64 for s in self.sums], dtype=np.uint64).view(np.int64)
        with np.errstate(over="ignore"):
            exact = ((x * np.int64(self.n) - sums) ** 2).sum(axis=1)
        return np.ma.masked_array(exact, about >= 2.0**63)


def whole_numbers(vector: Column) -> Column:
    """A vector's entries in steps of 1/256, rounded down; null for vectors that are left out."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(vector) > 0)
    return F.when(fine, F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS)))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Axes of the distinct values of column ``x`` (whole numbers); None without any."""
    points = materialize(vectors.where("x is not null").select("x").distinct(), "whitening-points")
    lengths = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    dimensions = lengths.length
    points = points.where(F.size("x") == dimensions)
    parts = points.mapInArrow(_whole_sums, "n long, high array<long>, low array<long>")
    halves = parts.select("n", F.posexplode(F.arrays_zip("high", "low")).alias("place", "sum")).groupBy("place")
    exact = [F.sum(F.col(f"sum.{half}").cast("decimal(38,0)")).alias(half) for half in ("high", "low")]
    found = {r.place: r for r in halves.agg(F.sum("n").alias("n"), *exact).collect()}
    n, sums = found[0].n, [(int(found[i].high) << 32) + int(found[i].low) for i in range(dimensions)]
    mean = np.array([s / n for s in sums])

    spectra = materialize(points.mapInArrow(_partition_spectra(mean), "numbers array<double>"), "spectra")
    left = spectra.count()
    while left > 1:
        left = ceil(left / FAN_IN)
        spectra = materialize(spectra.repartition(left).mapInArrow(_combined(dimensions), "numbers array<double>"), "spectra")
    rows = np.array(spectra.first().numbers).reshape(dimensions, dimensions)[::-1]
    squares = (rows**2).sum(axis=1)
    trace = squares.sum() / n

    # Twice the components asked for, so that what the last of them lacks is within reach.
    some = min(dimensions, 2 * components)
    basis = np.linalg.qr((rows[:some] / np.sqrt(np.where(squares[:some] > 0, squares[:some], 1))[:, None]).T)[0]
    for _ in range(REFINEMENTS):
        image = _sum_over(points, lambda x, b=basis: (x - mean).T @ ((x - mean) @ b), basis.shape) / n
        inner = basis.T @ image
        values, turned = np.linalg.eigh((inner + inner.T) / 2)
        values, turned = values[::-1][:components], turned[:, ::-1]
        axes = (basis @ turned)[:, :components]
        residual = np.abs(image @ turned[:, :components] - axes * values).max()
        if residual <= RESIDUAL * max(values[0], 0) or some == dimensions:
            break
        basis = np.linalg.qr(image @ turned)[0]
    values = np.where(values > 8 * dimensions * EPSILON * max(values[0], 0), values, 0)
    explained = [float(v / trace) if trace > 0 else None for v in values]
    fitted = Whitening(n, sums, axes, values, explained, 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(fitted.whiten(x))
        return w.T @ w

    identity = np.diag((values > 0).astype(float))
    error = float(np.abs(_sum_over(points, products, (len(values),) * 2) / n - identity).max())
    return Whitening(n, sums, axes, values, explained, error)


def whiten_vectors(
    embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """A row per usable vector and leading component: its whitened coordinate and how good the axes are.

    Columns: the id, component (from 1), n (distinct vectors), deviation (sum of squares of n x - sums, exact;
    null beyond 63 bits), whitened, explained (the component's share of all variance) and identity_error
    (greatest difference between the whitened covariance and the identity).
    """
    rows = embeddings.select(F.col(id).alias("id"), whole_numbers(F.col(vector)).alias("x")).where("x is not null")
    schema = rows.select(F.col("id").alias(id)).schema.add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)

    def whitened(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            found, deviation = fitted.whiten(x), fitted.deviations(x)
            each, shown = np.repeat(np.arange(len(x)), found.shape[1]), np.tile(np.arange(found.shape[1]), len(x))
            yield pa.RecordBatch.from_pydict(
                {
                    id: batch["id"].take(pa.array(each)),
                    "component": pa.array(shown + 1, pa.int32()),
                    "n": pa.array(np.full(len(each), fitted.n)),
                    "deviation": pa.array(deviation.data[each], mask=np.ma.getmaskarray(deviation)[each]),
                    "whitened": pa.array(found.ravel(), from_pandas=True),
                    "explained": pa.array([fitted.explained[i] for i in range(found.shape[1])], pa.float64()).take(pa.array(shown)),
                    "identity_error": pa.array(np.full(len(each), fitted.identity_error)),
                }
            )

    return rows.where(F.size("x") == len(fitted.sums)).mapInArrow(whitened, schema)
