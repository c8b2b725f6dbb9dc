"""Whitening of embeddings: uncorrelated directions of equal variance, most telling first.

Vectors are rounded to multiples of 1/``scale`` and each distinct one counts once, so copies
do not bend the directions.  Tasks reduce their centred rows to a triangle by blockwise QR
and triangles are merged in a tree until one is left, whose size is that of one vector squared.
The driver makes it bidiagonal with Householder reflections, finds the singular values with
differential quotient-difference steps and each direction from a twisted factorisation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import materialize

FAN = 8  # triangles merged by one task
EPS = float(np.finfo(float).eps)
#: Variance, as a share of the largest, under which a direction is rounding noise.
NOISE = 1e-14


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``u.T @ r @ v`` for orthogonal ``u`` and ``v``, and ``v``."""
    r, n = r.copy(), r.shape[1]
    v = np.eye(n)
    for k in range(n):
        mirror = _mirror(r[k:, k])
        r[k:, k:] -= np.outer(mirror, mirror @ r[k:, k:])
        if k < n - 2:
            mirror = _mirror(r[k, k + 1 :])
            r[k:, k + 1 :] -= np.outer(r[k:, k + 1 :] @ mirror, mirror)
            v[:, k + 1 :] -= np.outer(v[:, k + 1 :] @ mirror, mirror)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _mirror(x: np.ndarray) -> np.ndarray:
    """The vector of length sqrt(2) whose reflection maps ``x`` onto its first axis."""
    w = x.copy()
    w[0] += math.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(w)
    return w * (math.sqrt(2) / length) if length else w


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared singular values of the bidiagonal matrix (``a``, ``b``), largest first.

    Each step shifts by less than the smallest value left, which keeps every number positive
    and so even small values accurate.  A shift that goes too far is halved down to none.
    """
    q, e = (a**2).tolist(), (b**2).tolist()
    found, shifted = [], 0.0
    while q:
        last = len(q) - 1
        if not last or e[-1] <= EPS * EPS * (shifted + q[-1]):
            found.append(shifted + q.pop())
            if last:
                e.pop()
            continue
        half = (q[-2] + e[-1] + q[-1]) / 2
        shift = q[-2] * q[-1] / (half + math.sqrt(max(half * half - q[-2] * q[-1], 0.0))) * (1 - 4 * EPS)
        step = None
        while step is None:
            step = _qd_step(q, e, shift)
            taken, shift = shift, shift / 2 if shift > EPS * (shifted + q[-1]) else 0.0
        (q, e), shifted = step, shifted + taken
    return np.sort(np.array(found))[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential step with ``shift``; None where it exceeds the smallest value."""
    rest, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if rest < 0:
            return None
        total = rest + off
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(off * ratio)
        rest = rest * ratio - shift
    return ([*new_q, rest], new_e) if rest >= 0 else None


def singular_vector(a: np.ndarray, b: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """The unit right singular vector of (``a``, ``b``) for the squared singular value ``value``.

    Factorisations from the top and from the bottom meet where they leave the smallest remainder.
    Equal values have their smallest remainders in separate blocks: a place whose vector repeats
    the ``known`` ones of the same value is passed over.
    """
    n, d, l = len(a), a**2, b / a[:-1]
    down, up = np.zeros(n), np.zeros(n)  # remainders, and the multipliers next to them
    left, right = np.zeros(n - 1), np.zeros(n - 1)
    tiny = EPS * EPS * max(value, d.max())
    down[0] = -value
    for i in range(n - 1):
        pivot = down[i] + d[i]
        left[i] = d[i] * l[i] / (pivot if abs(pivot) > tiny else tiny)
        down[i + 1] = left[i] * l[i] * down[i] - value
    up[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * l[i] ** 2 + up[i + 1]
        ratio = d[i] / (pivot if abs(pivot) > tiny else tiny)
        right[i] = l[i] * ratio
        up[i] = up[i + 1] * ratio - value
    best = None
    for k in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -left[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -right[i] * z[i]
        z /= np.linalg.norm(z)
        own = z.copy()
        for _ in range(2):
            for other in known:
                own -= (own @ other) * other
        new = float(np.linalg.norm(own))
        if best is None or new > best[0]:
            best = (new, own / new if new else z)
        if new > 0.5:
            break
    return best[1]


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r`` above noise, ``most`` at most, and their right vectors as rows."""
    r = np.vstack([r, np.zeros((max(0, r.shape[1] - len(r)), r.shape[1]))])
    scale = float(np.abs(r).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((0, r.shape[1]))
    a, b, v = bidiagonal(r / scale)
    floor = EPS * EPS  # stands for an exact zero, which would stop the recurrences
    a = np.where(np.abs(a) < floor, floor, a)
    values = squared_singular_values(a, b)[:most]
    values = values[values > NOISE * values[0]]
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        alike = [z for z, other in zip(vectors, values[:i], strict=True) if other - value <= 1e-9 * values[0]]
        vectors.append(singular_vector(a, b, float(value), alike))
    return values * scale**2, np.array(vectors).reshape(len(values), -1) @ v.T


@dataclass(frozen=True)
class Whitening:
    """``count`` distinct vectors with exact ``sums`` per dimension; unit ``directions`` with their ``variances``."""

    count: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """The exact sum of ``(count * x - sums) ** 2`` over each row's dimensions."""
        largest = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest**2 * max(1, len(self.sums)) < 1 << 63 else object
        return ((self.count * x.astype(kind) - np.array(self.sums, kind)) ** 2).sum(1)


def rounded(vector: Column, scale: int) -> Column:
    """``vector`` in whole multiples of 1/``scale``, rounded down; null where it has no finite value for each entry."""
    finite = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(vector.isNotNull() & finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame) -> dict[int, int]:
    """Exact sums per dimension; the count of vectors stands at -1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                safe = int(np.abs(x).max()) * len(x) < 1 << 63
                total = [batch.num_rows, *(x if safe else x.astype(object)).sum(0).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([[str(t) for t in total]], pa.list_(pa.string()))], names=["total"])

    each = fit.select("x").mapInArrow(add, "total array<string>").select(F.posexplode("total").alias("at", "part"))
    return {r["at"] - 1: int(r["total"]) for r in each.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}


def _triangle(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows, merged ``FAN`` triangles at a time."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, len(mean)))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, matrix(batch.column("x")) - mean]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, float).reshape(-1, len(mean)) for x in sorted(table.column("r").to_pylist())]
        return pa.table({"r": pa.array([np.linalg.qr(np.vstack(parts), mode="r").tobytes()], pa.binary())})

    triangles = materialize(fit.select("x").mapInArrow(reduce_rows, "r binary"))
    while (left := triangles.count()) > 1:
        groups = math.ceil(left / FAN)
        dealt = triangles.withColumn("node", F.pmod(F.xxhash64("r"), F.lit(groups)))
        triangles = materialize(dealt.groupBy("node").applyInArrow(merge, "r binary"))
    return np.frombuffer(triangles.first()["r"], float).reshape(-1, len(mean))


def fit_whitening(fit: DataFrame, most: int) -> Whitening | None:
    """Learn up to ``most`` directions from ``fit``, whose ``x`` are distinct whole-numbered vectors of one size.

    None without rows.  Directions without variance are left out, so constant vectors have none.
    Vectors of several sizes raise an error.
    """
    sizes = [r[0] for r in fit.groupBy(F.size("x")).count().limit(2).collect()]
    if not sizes:
        return None
    if len(sizes) > 1:
        raise ValueError("vectors of different sizes have no common directions")
    totals = _sums(fit)
    count, sums = totals[-1], tuple(totals[i] for i in range(sizes[0]))
    r = _triangle(fit, np.array([s / count for s in sums]))
    values, directions = principal_directions(r, most)
    return Whitening(count, sums, directions, values / count, float((r**2).sum()) / count)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors of ``fit`` is from the identity, in its worst entry."""
    size = len(model.variances)
    shared = fit.sparkSession.sparkContext.broadcast(model)  # one vector per direction

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + size * size)
        for batch in batches:
            w = shared.value.apply(matrix(batch.column("x")))
            total += np.concatenate([w.sum(0), (w.T @ w).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

    each = fit.select("x").mapInArrow(add, "total array<double>").select(F.posexplode("total").alias("at", "part"))
    rows = each.groupBy("at").agg(F.sum("part").alias("total")).collect()
    total = np.zeros(size + size * size)
    total[[r["at"] for r in rows]] = [r["total"] for r in rows]
    mean = total[:size] / model.count
    covariance = total[size:].reshape(size, size) / model.count - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, vector: str, most: int, scale: int = 256) -> DataFrame:
    """``rows`` whose ``vector`` is usable, with their place along each of the ``most`` widest directions.

    Added columns: ``n`` (distinct vectors learned from), ``deviation`` (exact squared distance from
    their mean, times ``n`` squared), ``whitened`` (one number per direction, of unit variance over the
    distinct vectors), ``explained`` (each direction's share of the variance) and ``identity_error``.
    Rows whose vector is null, empty or not finite throughout are left out; columns with these names
    are replaced.  Repeated rows stay repeated.  Equal vectors only leave no direction.
    """
    added = T.StructType().add("n", "long").add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    kept = rows.drop(*[c for c in (*added.names, "explained", "identity_error") if c != vector])
    place = "_rounded"
    while place in kept.columns:
        place = "_" + place
    usable = kept.withColumn(place, rounded(F.col(vector), scale)).where(F.col(place).isNotNull())
    fit = materialize(usable.select(F.col(place).alias("x")).distinct())
    model = fit_whitening(fit, most)
    if model is None:
        model = Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 1.0)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, x = shared.value, matrix(batch.column(place))
                white = own.apply(x)
                offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                out = [
                    pa.array(np.full(len(x), own.count)), pa.array(own.deviations(x).tolist(), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
                ]
                at = batch.schema.get_field_index(place)
                columns = [c for i, c in enumerate(batch.columns) if i != at]
                names = [c for i, c in enumerate(batch.schema.names) if i != at]
                yield pa.RecordBatch.from_arrays([*columns, *out], names=[*names, *added.names])

    out = usable.mapInArrow(project, T.StructType(kept.schema.fields + added.fields))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return out.withColumn("explained", shares).withColumn("identity_error", F.lit(identity_error(fit, model)))
