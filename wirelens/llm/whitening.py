"""Whitening of embedding vectors by a distributed shifted Cholesky QR.

The centred vectors are never brought together. Each pass adds up their Gram
matrix over all tasks, takes its Cholesky factor (with a small shift, so that
directions without variance do no harm) and lets the next pass solve the rows
by it. After three passes the solved rows are orthonormal, and the product of
the factors is the triangular factor of the vectors. Its singular value
decomposition gives the components without squaring their condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import BATCH_BYTES, map_batches, staged
from wirelens.sources.tables import read_table

#: Entries are rounded down to whole steps of 1/64 and lifted by a million.
STEPS, LIFT = 64, 1_000_000
#: Larger entries count as this many steps.
MOST_STEPS = 1 << 46
PASSES = 3


class Whitening(NamedTuple):
    """A fitted transformation.

    ``centre + rest / n`` is the mean of the ``n`` fitted vectors, ``axes`` has a
    scaled component in each column, ``explained`` their shares of the variance.
    ``identity_error`` is the largest entry in which the covariance of the
    whitened vectors departs from the identity.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector, the exact sum of ``(n x - sum of x) ** 2`` over its dimensions."""
        off, rest = x - self.centre, self.rest
        most = int(np.abs(off).max(initial=1))
        if max(most, self.n) * most * x.shape[1] >= 1 << 62:  # beyond 64-bit integers
            off, rest = off.astype(object), rest.astype(object)
        squares, mixed, last = (off * off).sum(1).tolist(), (off @ rest).tolist(), sum(r * r for r in self.rest.tolist())
        return [self.n * (self.n * a - 2 * b) + last for a, b in zip(squares, mixed, strict=True)]


def _whole_steps(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and rounded vectors of the rows with ``width`` finite entries, a bounded part of the batch at a time."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), width))
    for first in range(0, batch.num_rows, rows := max(1, BATCH_BYTES // (8 * width))):
        part = batch.slice(first, rows)
        entries = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
        finite = np.isfinite(entries).all(axis=1)
        steps = np.clip(np.floor(STEPS * entries[finite]), -MOST_STEPS, MOST_STEPS)
        yield part.column("id").filter(pa.array(finite)), steps.astype(np.int64) + LIFT


def _rounded(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("x").to_pylist()), "<i8").reshape(-1, width)


def _totals(fitted: DataFrame, width: int) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, [0] * width
        for batch in batches:
            for first in range(0, batch.num_rows, 1 << 12):
                x = _rounded(batch.slice(first, 1 << 12), width)
                n, total = n + len(x), [a + b for a, b in zip(total, x.sum(0).tolist(), strict=True)]
        sums = pa.array(map(Decimal, total), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), sums, pa.array([n] * width)], ["dimension", "total", "n"])

    parts = map_batches(fitted, add, "dimension int, total decimal(38,0), n bigint")
    rows = parts.groupBy("dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect()
    return (rows[0]["n"], [int(r["total"]) for r in rows]) if rows else (0, [0] * width)


def _gram(fitted: DataFrame, width: int, solved: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``y y^T`` over all vectors, each turned into ``y`` by ``solved``.

    Tasks add up their own rows, so what is shuffled and returned depends on
    the vectors' width, not on their number.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, 1 << 12):
                y = solved(_rounded(batch.slice(first, 1 << 12), width))
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            cell = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel())], ["cell", "value"])

    cells = map_batches(fitted, add, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    size = round(len(cells) ** 0.5)
    return cells.sort_values("cell")["value"].to_numpy().reshape(size, size)


def fit_whitening(fitted: DataFrame, width: int, components: int) -> Whitening:
    """Fit on a stored table of distinct rounded vectors ``x``, as :func:`distinct_vectors` gives them.

    There are at most ``components`` of them, and none for directions in which
    the vectors don't vary.
    """
    n, total = _totals(fitted, width)
    centre = np.array([s // max(1, n) for s in total], np.int64)
    rest = np.array([s - n * c for s, c in zip(total, centre.tolist(), strict=True)], np.int64)
    model = Whitening(n, centre, rest, np.zeros((width, 0)), np.zeros(0), 0.0)
    if n < 2:
        return model
    factors: list[np.ndarray] = []

    def solved(x: np.ndarray) -> np.ndarray:
        y = model.centred(x).T
        for factor in factors:
            y = np.linalg.solve(factor.T, y)
        return y.T

    variance, composed = 0.0, np.eye(width)
    for _ in range(PASSES):
        gram = _gram(fitted, width, solved)
        variance = variance or float(np.trace(gram))
        if not variance:
            return model
        shift = 4 * width * np.finfo(float).eps * np.linalg.norm(gram, 2)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
        composed = factors[-1] @ composed
    # The solved rows have length one in each direction in which the vectors vary, and else none.
    kept = min(components, round(float(np.trace(gram))))
    _, scale, axes = np.linalg.svd(composed)
    scale, axes = scale[:kept], axes[:kept].T
    model = model._replace(axes=axes / (scale / n**0.5), explained=scale**2 / variance)
    spread = _gram(fitted, width, lambda x: model.centred(x) @ model.axes) / n
    return model._replace(identity_error=float(np.abs(spread - np.eye(kept)).max()))


def distinct_vectors(rows: DataFrame, width: int) -> DataFrame:
    """Each distinct rounded vector of ``id, vector`` once, as ``x``: its entries as little-endian 64-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _whole_steps(batch, width):
                raw = x.astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([raw[k : k + 8 * width] for k in range(0, len(raw), 8 * width)], pa.binary())], ["x"])

    return staged(map_batches(rows, encode, "x binary").distinct(), "distinct_vectors")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of every vector.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored. Entries are rounded down to 1/64. Each distinct rounded
    vector counts once in the fit. Returns ``vec_id, n, deviation, whitened,
    explained, identity_error``: the number of fitted vectors, the exact sum of
    ``(n x - sum of x) ** 2`` over dimensions in units of 1/64, the coordinates on
    the first components, and the components' shares of the variance. A deviation of
    over 38 digits is null.

    Rows whose vector is null, has a null or non-finite entry, or another length
    than most are left out. Repeated rows all get a result. Directions without
    variance have no component, so vectors that are all equal get empty arrays. An
    empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).where("vector is not null")
    usual = rows.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 1
    model = fit_whitening(distinct_vectors(rows, width), width, components)
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            for ids, x in _whole_steps(batch, width):
                y = m.centred(x) @ m.axes
                ends = pa.array(np.arange(len(x) + 1) * y.shape[1], pa.int32())
                deviation = pa.array([Decimal(d) if d < 10**38 else None for d in m.deviations(x)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([ids, deviation, pa.ListArray.from_arrays(ends, pa.array(y.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the first 16 whitening components, one row for each.

    ``deviation`` is null where it doesn't fit 64 bits.
    """
    found = whiten(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    rows = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        "at.whitened", "at.explained", "identity_error",
    )
