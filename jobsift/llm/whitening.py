"""Whitening of embeddings by their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  A block of vectors Q
is multiplied by the covariance through passes over the data, each task adding up
``X'(XQ)`` of its own centred rows, so no covariance matrix is formed and only a matrix
of Q's size leaves a task.  A Chebyshev polynomial of the covariance, built up by its
recurrence, damps the part of the spectrum below the block; QR and a Rayleigh-Ritz step
then sort out the components.  This repeats until every component asked for satisfies
its eigenvalue equation to within ``tolerance``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.sinks.files import snapshot

BLOCK_ROWS = 4096           # vectors stored as one matrix
SUMMING_TASKS = 2           # that add up the matrices of all tasks, and send one each to the driver


class Whitening(NamedTuple):
    """What ``fit`` learned; ``components[:, j]`` is a unit vector with variance ``variances[j]``."""

    n: int
    sums: np.ndarray        # of each dimension over all vectors
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray   # each component's share of the total variance
    identity_error: float   # largest entry of the whitened vectors' covariance minus the identity


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, with all its components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, width)


def _stored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), BLOCK_ROWS):
            values = batch.column(0).slice(i, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array([values.astype(float, copy=False).tobytes()])], names=["block"])


def _summed(blocks: DataFrame, shape: tuple[int, int], of) -> np.ndarray:
    """The sum over all stored matrices of ``of(matrix)``, which has the given shape."""
    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column(0):
                total += of(np.frombuffer(block.as_buffer(), dtype=float))
        yield pa.record_batch([pa.array([total.tobytes()])], names=["total"])

    def of_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for other in batch.column(0):
                total += np.frombuffer(other.as_buffer(), dtype=float).reshape(shape)
        yield pa.record_batch([pa.array([total.tobytes()])], names=["total"])

    totals = blocks.mapInArrow(of_task, "total binary").repartition(SUMMING_TASKS)
    rows = totals.mapInArrow(of_totals, "total binary").collect()
    return sum((np.frombuffer(r.total, dtype=float).reshape(shape) for r in rows), np.zeros(shape))


def _filtered(times, block: np.ndarray, product: np.ndarray, top: float, cut: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small between 0 and ``cut``, times ``block``.

    ``product`` is the covariance times ``block``; the polynomial is scaled to 1 at ``top``.
    """
    half = cut / 2
    first = scale = half / (top - half)
    before, now = block, (product - half * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - half * now) - scale * following * before
        scale = following
    return now


def fit(vectors: DataFrame, components: int = 8, vector: str = "vector", degree: int = 8,
        tolerance: float = 1e-13, max_rounds: int = 100, seed: int = 1) -> Whitening:
    """Learn the leading ``components`` of the array column ``vector`` from all of its rows.

    Vectors that are null, hold a null or a non-finite number, or have another length than most
    take no part.  Fewer components are returned if the vectors vary in fewer directions, none for
    an empty table.  ``tolerance`` bounds ``|Vq - eq|`` of every component, relative to the
    greatest variance; an error is raised if it is not reached in ``max_rounds`` rounds.
    """
    rows = vectors.select(F.col(vector).alias("vector")).where(is_usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    width, n = most["width"], most["count"]
    blocks = snapshot(rows.where(F.size("vector") == width).mapInArrow(_stored, "block binary"), "vectors")
    sums = _summed(blocks, (1, width), lambda x: x.reshape(-1, width).sum(axis=0, keepdims=True))[0]
    mean = sums / n

    def times(q: np.ndarray) -> np.ndarray:
        def of(x):
            x = x.reshape(-1, width) - mean
            return x.T @ (x @ q)
        return _summed(blocks, q.shape, of) / n

    total = _summed(blocks, (1, 1), lambda x: np.square(x.reshape(-1, width) - mean).sum())[0, 0] / n
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(width, 6 * components))))[0]
    for _ in range(max_rounds):
        product = times(q)
        variances, turn = np.linalg.eigh(q.T @ product)
        variances, turn = variances[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        wanted = np.flatnonzero(variances[:components] > 1e-12 * max(total, 0.0))
        errors = np.linalg.norm(product - q * variances, axis=0)[wanted]
        if not len(wanted) or errors.max() <= tolerance * variances[0]:
            break
        cut = max(variances[-1], 1e-3 * variances[0]) if q.shape[1] < width else 0
        q = np.linalg.qr(_filtered(times, q, product, variances[0], cut, degree) if cut else product)[0]
    else:
        raise RuntimeError(f"components still off by {errors.max() / variances[0]:.1e} after {max_rounds} rounds")
    q, variances = q[:, wanted], variances[wanted]
    spread = np.sqrt(variances)
    covariance = q.T @ product[:, wanted] / np.outer(spread, spread)
    error = np.abs(covariance - np.eye(len(wanted))).max() if len(wanted) else 0.0
    return Whitening(n, sums, q, variances, variances / total, float(error))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector", to: str = "whitened") -> DataFrame:
    """Add the column ``to``: the vector's place along each component, in standard deviations.

    It is null for vectors that take no part in ``fit``, and replaces a column of that name.
    """
    width = len(model.sums)
    mean, turn = model.sums / max(model.n, 1), model.components / np.sqrt(model.variances)

    def projected(batch: pa.Array) -> pa.Array:
        found = (_matrix(batch.drop_null(), width) - mean) @ turn
        offsets = np.append(0, np.cumsum(np.asarray(batch.is_valid()))) * turn.shape[1]
        values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel()))
        return pa.compute.if_else(batch.is_valid(), values, pa.scalar(None, values.type))

    taking_part = is_usable(F.col(vector)) & (F.size(vector) == width) & F.lit(width > 0)
    usable = F.when(taking_part, F.col(vector).cast("array<double>"))
    return vectors.withColumn(to, F.arrow_udf(projected, "array<double>")(usable))
