"""Whitening of embeddings: components of the covariance, each brought to variance one.

The covariance is summed up by Spark. Its components are found by divide and conquer: the polar
factor of the covariance less a shift is +1 on the components above the shift and -1 on those
below, so it gives projectors onto both, and each part is split again until single components are
left. The directions are few and go to every task, which whitens its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: Halley's iteration with weights from a lower
    bound of the smallest singular value, by QR while that is small and by Cholesky after."""
    n = len(a)
    x = a / np.abs(a).sum(axis=0).max()
    try:
        low = 1 / (np.abs(np.linalg.inv(x)).sum(axis=0).max() * np.sqrt(n))
    except np.linalg.LinAlgError:
        low = 0.0
    low = min(max(low, EPS), 1.0)
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a_ = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a_ - 1) ** 2 / 4
        c = a_ + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
            new = b / c * x + (a_ - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        else:
            w = np.linalg.cholesky(np.eye(n) + c * x.T @ x)
            new = b / c * x + (a_ - b / c) * np.linalg.solve(w.T, np.linalg.solve(w, x.T)).T
        change, x = np.abs(new - x).max(), (new + new.T) / 2
        low = min(low * (a_ + b * square) / (1 + c * square), 1.0)
        if change < 1e-9 and 1 - low < 1e-9:
            break
    return x


def _split(a: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two subspaces that ``a`` maps to themselves, or none if all its components are equal."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.abs(a - mean * np.eye(n)).max()
    if spread <= 4 * n * EPS * np.abs(a).max():
        return None
    # The mean lies between the smallest and the largest component. A shift that meets one gives no projector.
    for shift in (np.median(np.diag(a)), mean, *(mean + spread / n * random.uniform(-0.5, 0.5, 20))):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n and np.abs(above @ above - above).max() < 1e-10:
            bases = []
            for projector, size in ((above, k), (np.eye(n) - above, n - k)):
                basis, _ = np.linalg.qr(projector @ random.normal(size=(n, size)))
                bases.append(np.linalg.qr(projector @ basis)[0])
            return bases[0], bases[1]
    return None


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    random, parts, values, vectors = np.random.default_rng(5), [np.eye(len(a))], [], []
    while parts:
        basis = parts.pop()
        own = basis.T @ a @ basis
        split = _split((own + own.T) / 2, random) if len(own) > 1 else None
        if split is None:
            values.extend(np.diag(own))
            vectors.append(basis)
        else:
            parts += [basis @ split[0], basis @ split[1]]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack([np.zeros((len(a), 0)), *vectors])[:, order]


@dataclass
class Whitening:
    n: int
    sums: np.ndarray        # of the vectors, by dimension
    variances: np.ndarray   # of the components, falling
    directions: np.ndarray  # (dimensions, components)

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / max(self.variances.sum(), np.finfo(float).tiny)

    @property
    def varied(self) -> np.ndarray:
        """Components that vary at all."""
        return self.variances > 1e-13 * max(self.variances.max(initial=0.0), np.finfo(float).tiny)

    def matrix(self, k: int) -> np.ndarray:
        scale = np.where(self.varied, 1 / np.sqrt(np.where(self.varied, self.variances, 1)), 0)
        return (self.directions * scale)[:, :k]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor holds null or non-finite components."""
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~wrong)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of what ``part`` makes of their vectors, added up in Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(total)], pa.int32()), pa.array(total))], names=["sums"])

    rows = (vectors.select("embedding").mapInArrow(run, "sums array<double>")
            .select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect())
    return np.array([r["total"] for r in sorted(rows, key=lambda r: r["pos"])])


def fit_whitening(vectors: DataFrame) -> Whitening:
    """The whitening of usable vectors of one length. Vectors are centred before they are multiplied,
    and the covariance is divided by their number."""
    n, *sums = _summed(vectors, lambda x: np.append(len(x), x.sum(axis=0))) if vectors.head(1) else [0]
    sums = np.array(sums)
    if not len(sums):
        return Whitening(int(n), sums, np.zeros(0), np.zeros((0, 0)))
    mean = sums / n
    return Whitening(int(n), sums, *components(covariance(vectors, mean, n)))


def covariance(vectors: DataFrame, mean: np.ndarray, n: float) -> np.ndarray:
    return _summed(vectors, lambda x: (x - mean).T @ (x - mean)).reshape(len(mean), -1) / n


def whiten(vectors: DataFrame, model: Whitening, k: int) -> DataFrame:
    """(vec_id, embedding, whitened): the first ``k`` components of usable vectors, each with mean
    zero and variance one over the vectors of the fit. A component that does not vary is 0."""
    mean, matrix = model.sums / max(model.n, 1), model.matrix(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column("embedding")) - mean) @ matrix if len(batch) else np.zeros((0, matrix.shape[1]))
            edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1])
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(edges, pa.array(found.ravel()))],
                                  names=["vec_id", "embedding", "whitened"])

    rows = vectors.select("vec_id", "embedding")
    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id bigint, embedding {kind}, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening, k: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured over
    all rows; components that do not vary are left out."""
    kept = model.varied[:k]
    if not kept.any():
        return 0.0
    rows = whitened.select(F.col("whitened").alias("embedding"))
    mean = _summed(rows, lambda x: x.sum(axis=0)) / model.n
    return float(np.abs(covariance(rows, mean, model.n) - np.eye(len(kept)))[np.ix_(kept, kept)].max())


def whitened_components(vectors: DataFrame, k: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row per usable vector and component up to ``k``: vec_id, component (from 1), n, deviation,
    whitened, explained and identity_error.

    Vectors are taken on a grid of whole numbers, floor(``scale`` * c) + ``offset``, so that sums and
    deviation (the squared distance from the mean, times n squared) are exact; the latter fits a long
    up to some ten million vectors. Vectors of each length are whitened by themselves; empty ones give
    no rows. A repeated vec_id gives its rows each time. Other columns are ignored.
    """
    rows = usable(vectors).where(F.size("embedding") > 0).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset)).alias("embedding"))
    sizes = sorted(r[0] for r in rows.select(F.size("embedding")).distinct().collect())
    out = [_whitened_rows(rows.where(F.size("embedding") == size), k) for size in sizes]
    found = out[0] if out else _whitened_rows(rows, k)
    for more in out[1:]:
        found = found.union(more)
    return found


def _whitened_rows(rows: DataFrame, k: int) -> DataFrame:
    model = fit_whitening(rows)
    found = whiten(rows, model, k)
    error = identity_error(found, model, k)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>")
    apart = F.zip_with("embedding", sums, lambda x, s: x * F.lit(model.n) - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    shares = F.array(*(F.lit(float(e)) for e in model.explained[:k])).cast("array<double>")
    return found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
