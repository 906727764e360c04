"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Each task keeps the eigenvectors and eigenvalues of the vectors that it has seen.  A new
vector, taken from the mean, is a rank-one update of them: the new eigenvalues are the
roots of the secular equation, and directions that the vector does not touch stay as they
are (deflation).  The spectra of the tasks are put together in the same way, eigenvector
by eigenvector, a few at a time.  What comes out is a basis close to the eigenvectors of
all vectors; a last pass over the data projects the covariance on it and solves that
small problem exactly (Rayleigh-Ritz), which takes away the rounding of many updates.

Vectors are whole numbers, so their sum is exact and each is centred without rounding
before anything is multiplied, however far the mean lies from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlayer.llm.storage import stored

EPS = np.finfo(float).eps
# So many spectra are put together in one task.
FAN_IN = 8
SPECTRUM = "part long, width int, roots binary, vectors binary"


def secular_roots(poles: np.ndarray, weights: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))`` and the table ``poles[j] - root[i]``.

    ``poles`` rise strictly and ``weights`` are positive, so a root lies above each pole.
    A root is kept as its distance from the nearer of the poles around it: next to a pole,
    the difference keeps its digits.  The poles on each side of a root are replaced by one,
    which gives its next guess.
    """
    n = len(poles)
    own, after = np.diag_indices(n), (np.arange(1, n), np.arange(n - 1))
    width = np.append(np.diff(poles), weights.sum() * (1 + 64 * EPS))
    gaps = poles[:, None] - poles  # from the pole of root i to pole j, in row j
    early = 1 + (weights[:, None] / (gaps - width / 2)).sum(axis=0) < 0  # the root lies in the upper half
    early[-1] = False  # no pole lies above the last root
    nearest = np.arange(n) + early
    gaps = poles[:, None] - poles[nearest]
    low, high = np.where(early, -width / 2, 0.0), np.where(early, 0.0, width / 2)
    high[-1] = width[-1]
    at = (low + high) / 2
    below = np.tri(n).T  # 1 for the poles up to the root's own
    for _ in range(steps):
        apart = gaps - at
        parts = weights[:, None] / apart
        slopes = parts / apart
        left = np.einsum("ji,ji->i", below, slopes)
        right = slopes.sum(axis=0) - left
        value = 1 + parts.sum(axis=0)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        near, far = apart[own], np.append(apart[after], 1.0)
        p, q = left * near**2, right * far**2
        rest = value - left * near - right * far
        a, b = rest * (near + far) + p + q, near * far * value
        root = np.sqrt(np.maximum(a * a - 4 * b * rest, 0))
        step = np.where(a > 0, 2 * b / np.where(a > 0, a + root, 1), (a - root) / np.where(rest == 0, np.inf, 2 * rest))
        step[-1] = near[-1] + p[-1] / rest[-1] if rest[-1] > 0 else np.inf
        new = at + step
        settled = np.abs(step) <= 1e-8 * np.abs(at)  # the next guess is then right to the last digits
        at = np.where(settled | (new > low) & (new < high), new, (low + high) / 2)
        if settled.all():
            break
    return poles[nearest] + at, gaps - at


def add_rank_one(roots: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``new`` times its transpose."""
    parts = new @ vectors
    size = parts @ parts
    if not size > 0:
        return roots, vectors
    small = 8 * EPS * max(roots[-1], size)
    # Equal eigenvalues leave their eigenvectors free: turn them so that the update touches one.
    close = np.diff(roots) <= small
    if close.any():
        vectors, parts = vectors.copy(), parts.copy()
        starts = np.flatnonzero(np.append(True, ~close))
        for a, b in zip(starts, np.append(starts[1:], len(roots))):
            length = np.linalg.norm(parts[a:b])
            if b - a > 1 and length > 0:
                mirror, length = parts[a:b].copy(), -length if parts[b - 1] >= 0 else length
                mirror[-1] -= length
                mirror /= np.linalg.norm(mirror)
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, 2 * mirror)
                parts[a : b - 1], parts[b - 1] = 0, length
    touched = np.abs(parts) * np.sqrt(size) > small
    if not touched.any():
        return roots, vectors
    poles = roots[touched]
    found, apart = secular_roots(poles, parts[touched] ** 2)
    # The weights for which these roots are exact: their eigenvectors are orthogonal.
    ratio = -apart
    between = poles - poles[:, None]
    n = len(poles)
    upto = np.arange(n)[:, None] > np.arange(n)  # roots below pole j are divided by the pole of the same place
    ratio[upto] /= between[upto]
    over = np.arange(n)[:, None] <= np.arange(n) - 1
    shifted = -apart[:, :-1] / np.where(over[:, 1:], between[:, 1:], 1)
    weight = np.prod(np.where(upto, ratio, 1), axis=1) * np.prod(np.where(over[:, 1:], shifted, 1), axis=1) * ratio[:, -1]
    turn = np.sqrt(np.abs(weight))[:, None] * np.sign(parts[touched])[:, None] / apart
    turn /= np.linalg.norm(turn, axis=0)
    roots, vectors = roots.copy(), vectors.copy()
    roots[touched], vectors[:, touched] = found, vectors[:, touched] @ turn
    order = np.argsort(roots, kind="stable")
    return roots[order], vectors[:, order]


def whole_numbers(vector: str, scale: float = 64, shift: int = 1_000_000) -> Column:
    """``floor(scale * x) + shift`` for each component x; null for a vector that is null,
    empty, or holds null, non-finite or huge components (over 2^52 once scaled)."""
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: F.coalesce(F.abs(x * scale) <= 2.0**52, F.lit(False))) & (F.size(value) > 0)
    return F.when(sound, F.transform(value, lambda x: F.floor(x * scale).cast("long") + shift))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _sums(rows: DataFrame, make, width: int) -> np.ndarray:
    """The sum over all rows of ``make(rows)``, a table that does not grow with the data."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = make(_rows(batch.column(0), width)) if len(batch) else None
            total = part if total is None else total if part is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "value": total.ravel()})

    kind = "long" if make(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    cells = rows.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in cells.orderBy("cell").collect()])


@dataclass
class Whitening:
    """What ``fit`` learnt: ``n`` vectors with the sums ``sums``; ``axes`` (columns) with the
    variances ``roots``, falling; ``total``, the variance of all dimensions; ``error``, the
    largest entry by which the covariance of the whitened vectors misses the identity."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    roots: np.ndarray
    total: float
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, rounded only once."""
        return (self.n * x - self.sums) / self.n

    def apply(self, vectors: DataFrame, x: str = "x") -> DataFrame:
        """``vectors`` with ``deviation`` (the squared distance from the mean, times n squared,
        exact; null where it needs more than 64 bits) and ``whitened``, a number for each axis.

        Rows whose ``x`` is null or of another length than the fitted ones are left out."""
        learnt, width, keep = self, len(self.sums), [c for c in vectors.columns if c != x]
        schema = vectors.drop(x).withColumns({"deviation": F.lit(0).cast("long"), "whitened": F.array(F.lit(0.0))}).schema

        def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = learnt.n * _rows(batch.column(x), width) - learnt.sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                squares = pa.array((away * away).sum(axis=1), mask=~fits)
                whitened = (away / learnt.n) @ learnt.axes / np.sqrt(learnt.roots)
                lists = pa.ListArray.from_arrays(np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), squares, lists], schema.names)

        return vectors.where(F.size(x) == width).mapInArrow(turn, schema)


def fit(x: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the whitening of the distinct vectors in column ``x`` (arrays of longs).

    At most ``components`` axes are kept, and none without variance.  Null vectors and
    those of another length than most are left out; ``None`` if there is none at all.
    Memory and the driver hold tables of ``width`` squared numbers, whatever the corpus has.
    """
    x = x.select("x").where("x is not null")
    width = x.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return None
    width = width["width"]
    x = stored(x.where(F.size("x") == width).distinct(), "distinct-vectors")
    learnt = Whitening(x.count(), _sums(x, lambda rows: rows.sum(axis=0), width), np.eye(width), np.ones(width), 0.0)

    basis = _basis(x, learnt.centred, width)
    products = _sums(x, lambda rows: (y := learnt.centred(rows) @ basis).T @ y, width).reshape(width, width) / learnt.n
    if not np.isfinite(products).all():
        raise ArithmeticError("the spectrum of the vectors is not finite")
    roots, turn = np.linalg.eigh(products)
    keep = [i for i in range(width - 1, -1, -1) if roots[i] > 64 * EPS * width * roots[-1] and roots[i] > 0][:components]
    learnt.axes, learnt.roots, learnt.total = basis @ turn[:, keep], roots[keep], float(np.trace(products))
    if keep:
        white = _sums(x, lambda rows: (y := learnt.centred(rows) @ learnt.axes / np.sqrt(learnt.roots)).T @ y, width) / learnt.n
        learnt.error = float(np.abs(white.reshape(len(keep), -1) - np.eye(len(keep))).max())
    return learnt


def _basis(x: DataFrame, centred, width: int) -> np.ndarray:
    """Nearly the eigenvectors of the covariance of ``x``, from rank-one updates alone."""

    def packed(part: int, roots: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        own = roots > 0
        values = [[part], np.array([width], np.int32), [roots[own].tobytes()], [np.ascontiguousarray(vectors[:, own]).tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["part", "width", "roots", "vectors"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, vectors, seen = np.zeros(width), np.eye(width), False
        for batch in batches:
            for row in centred(_rows(batch.column(0), width)):
                roots, vectors = add_rank_one(roots, vectors, row)
                seen = True
        if seen:
            yield packed(TaskContext.get().partitionId(), roots, vectors)

    def together(spectra: pa.Table) -> pa.Table:
        roots, vectors = np.zeros(width), np.eye(width)
        for old, columns in zip(spectra["roots"].to_pylist(), spectra["vectors"].to_pylist()):
            old = np.frombuffer(old)
            for row in (np.frombuffer(columns).reshape(width, len(old)) * np.sqrt(old)).T:
                roots, vectors = add_rank_one(roots, vectors, row)
        return pa.Table.from_batches([packed(spectra["part"][0].as_py(), roots, vectors)])

    spectra = stored(x.mapInArrow(learn, SPECTRUM), "spectra")
    left = (spectra.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        left = -(-left // FAN_IN)
        spectra = spectra.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part").applyInArrow(together, SPECTRUM)
    last = spectra.first()
    own = np.frombuffer(last["vectors"]).reshape(width, -1)
    return np.linalg.qr(np.hstack([own, np.eye(width)]))[0]  # directions without variance fill the basis up
