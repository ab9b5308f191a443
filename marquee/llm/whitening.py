"""Whitening of vectors: projections on the principal components, each with
variance one and none correlated with another.

Spark sums the covariance. Its eigenvectors are found in single precision and
then refined in extended precision by the iteration of Ogita and Aishima, which
needs matrix products only. Eigenvalues too close to tell their vectors apart
form clusters; the small problem inside each cluster is solved on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import matrix, summed, whole

COMPONENTS = 32
#: More iterations than any matrix needs: the error is squared in each.
ITERATIONS = 12


def _clusters(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Places of eigenvalues with less than ``apart`` between neighbours."""
    order = np.argsort(values)
    ends = np.flatnonzero(np.diff(values[order]) > apart) + 1
    return [c for c in np.split(order, ends) if len(c) > 1]


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, to double precision."""
    scale = abs(symmetric).max() if symmetric.size else 0
    if not scale:
        return np.zeros(len(symmetric)), np.eye(len(symmetric))
    a = np.asarray(symmetric, np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    tiny = 8 * len(a) * float(np.finfo(np.longdouble).eps)
    for _ in range(ITERATIONS):
        r, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # else rounding, divided by a small gap, bends the axes
        values = np.diag(s) / (1 - np.diag(r))
        rest = s - np.diag(values)
        apart = 2 * float(np.sqrt((rest ** 2).sum()) + np.sqrt((a ** 2).sum() * (r ** 2).sum()))
        gaps = values - values[:, None]
        close = abs(gaps) <= apart
        change = np.where(close, r / 2, (s + values * r) / np.where(close, 1, gaps))
        x = x + x @ change
        for c in _clusters(values.astype(float), apart):
            inner = x[:, c].T @ (a - np.eye(len(a)) * values[c].mean()) @ x[:, c]
            size = abs(inner).max()
            if size > tiny:
                x[:, c] = x[:, c] @ np.linalg.eigh((inner / size).astype(float))[1]
        if apart <= tiny or abs(change).max() < np.finfo(float).eps / 16 and not close[~np.eye(len(a), dtype=bool)].any():
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.diag(x.T @ a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows vec_id, component, n, deviation, whitened, explained, identity_error
    for each of ``vectors`` (vec_id, embedding) and its first ``components``.

    Components c become whole numbers x = floor(64 * c) + 1000000, of which n
    vectors have the sums S. ``deviation`` is the exact sum of (n * x - S)^2,
    ``explained`` the component's share of the variance, and ``identity_error`` how
    far the covariance of ``whitened`` is from the identity at most.

    NULL and empty vectors, those with a NULL or non-finite component and those of
    another length than the first take no part. Repeated rows each count and return.
    In a component without variance ``whitened`` is NULL, and identity_error leaves
    it out (NULL if there is no other).
    """
    rows, size = whole(vectors, 64, 1_000_000)

    def sums(batches) -> np.ndarray:
        total = np.zeros(size + 1, np.int64)
        for b in batches:
            total += np.append(b.num_rows, matrix(b.column("x"), size).sum(axis=0))
        return total

    n, *total = summed(rows.select("x"), sums, "bigint").tolist() or [0]
    # x - S/n is (x - middle) - rest/n with whole numbers middle and rest, 0 <= rest < n
    middle, rest = np.array([divmod(t, n) for t in total], np.int64).reshape(-1, 2).T

    def products(batches) -> np.ndarray:
        out = np.zeros((size, size))
        for b in batches:
            y = (matrix(b.column("x"), size) - middle).astype(float)
            out += y.T @ y
        return out

    shift = rest.astype(np.longdouble) / max(n, 1)
    around = summed(rows.select("x"), products, "double").reshape(len(middle), -1) if n else np.zeros((0, 0))
    covariance = around.astype(np.longdouble) / max(n, 1) - np.outer(shift, shift)
    values, axes = eigenvectors(covariance)
    share = values / max(values.sum(), np.finfo(float).tiny)
    varied = share[:components] > size * np.finfo(float).eps
    scaled = axes[:, :components] / np.sqrt(np.where(varied, values[:components], np.nan))
    shift = shift.astype(float)

    def projected(x: np.ndarray) -> np.ndarray:
        return (x - middle - shift) @ scaled

    def moments(batches) -> np.ndarray:
        k = int(varied.sum())
        out = np.zeros((k + 1, k))
        for b in batches:
            w = projected(matrix(b.column("x"), size))[:, varied]
            out += np.vstack([w.sum(axis=0), w.T @ w])
        return out

    error = None
    if varied.any():
        found = summed(rows.select("x"), moments, "double").reshape(-1, int(varied.sum())) / n
        error = float(abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(found) - 1)).max())

    def deviation(x: np.ndarray) -> list[int]:
        far = n * (x - middle) - rest
        if abs(far).max(initial=0) >= 2 ** 31 / size ** 0.5:  # squares need more than 64 bits
            far = far.astype(object)
        return (far ** 2).sum(axis=1).tolist()

    def out(batches):
        for b in batches:
            for at in range(0, b.num_rows, 2000):
                part = b.slice(at, 2000)
                x = matrix(part.column("x"), size)
                w = projected(x)
                row = pa.array(np.repeat(np.arange(len(x)), w.shape[1]))
                yield pa.record_batch(
                    [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, w.shape[1] + 1, dtype=np.int32), len(x))),
                     pa.array(deviation(x), pa.decimal128(38, 0)).take(row), pa.array(w.ravel(), from_pandas=True),
                     pa.array(np.tile(share[:components], len(x)))],
                    names=["vec_id", "component", "deviation", "whitened", "explained"])

    found = rows.mapInArrow(out, "vec_id bigint, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).cast("double").alias("identity_error"))
