"""Whitening of embeddings, with the covariance taken over distinct vectors and their multiplicities.

Embeddings are first rounded down to an integer grid, so that equal vectors are
exactly equal and sums are exact.  Each distinct vector then costs one row in
every step, however often it occurs; the results are joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kairos.llm.tables import keep

SCALE, SHIFT = 1024, 100_000
# Larger grid values than this would make products inexact.
MOST = 2 ** 50
# Tasks among which partial sums are added up before the last few are read.
ADDERS = 16
_LONG = np.iinfo(np.int64).max


class Axes(NamedTuple):
    """What the fit gives: vectors less ``sums / n``, times ``project``, are white."""

    n: int
    sums: np.ndarray       # exact, per dimension
    project: np.ndarray    # dimensions x components
    explained: np.ndarray  # each component's share of the variance


def grid_vector(embedding: Column) -> Column:
    """``floor(SCALE * c) + SHIFT`` of every entry; null for null vectors and those with null, non-finite or huge entries."""
    entries = F.transform(embedding, lambda c: c.cast("double") * SCALE)
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float(MOST), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c) + SHIFT))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _total(table: DataFrame, summand: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``summand`` over all batches of the table, added up in the tasks; None without rows.

    ``kind`` is the type of the entries, ``long`` or ``double``.
    """

    def add(of: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    total = of(batch) if total is None else total + of(batch)
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])
        return partial

    def merged(batch: pa.RecordBatch) -> np.ndarray:
        return _matrix(batch, "total").sum(axis=0)

    schema = f"total array<{kind}>"
    partial = table.mapInArrow(add(summand), schema).repartition(ADDERS).mapInArrow(add(merged), schema)
    rows = partial.toArrow()["total"].to_pylist()
    return np.sum(np.array(rows), axis=0) if rows else None


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``vectors - sums / n``, with the difference taken in integers so that no digit is lost."""
    whole, rest = np.divmod(sums, n)
    return (vectors - whole) - rest / n


def fit_axes(distinct: DataFrame, most: int) -> Axes | None:
    """Principal axes of the table's vectors ``x``, each counting ``weight`` times; None without rows.

    Axes along which nothing varies, up to rounding, are left out.
    """
    def first(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch.column("weight").to_numpy()
        return np.append(weight @ _matrix(batch, "x"), weight.sum())

    total = _total(distinct, first, "long")
    if total is None:
        return None
    n, sums = int(total[-1]), total[:-1]

    def product(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centred(_matrix(batch, "x"), n, sums)
        return centred.T @ (centred * batch.column("weight").to_numpy()[:, None])

    covariance = _total(distinct, product, "double").reshape(len(sums), len(sums)) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    kept = np.flatnonzero(values > max(values[0], 0) * len(values) * 1e-14)[:most]
    largest = np.abs(axes[:, kept]).argmax(axis=0)
    axes = axes[:, kept] * np.sign(axes[largest, kept])
    return Axes(n, sums, axes / np.sqrt(values[kept]), values[kept] / values.sum())


def _deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """``sum((n * x - sums) ** 2)`` per vector, exactly; null where that is no 64-bit integer."""
    bound = np.abs(n * vectors.astype(np.float64) - sums).max(initial=0)
    if bound ** 2 * max(len(sums), 1) < _LONG / 2:
        return pa.array(((n * vectors - sums) ** 2).sum(axis=1), pa.int64())
    exact = ((n * vectors.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v <= _LONG else None for v in exact], pa.int64())


def _whitened(distinct: DataFrame, axes: Axes) -> DataFrame:
    """Each distinct vector's ``key``, ``weight``, ``deviation`` and ``whitened`` coordinates."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, "x")
                white = _centred(x, axes.n, axes.sums) @ axes.project
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("weight"), _deviation(x, axes.n, axes.sums), lists],
                                                 ["key", "weight", "deviation", "whitened"])

    return distinct.mapInArrow(apply, "key struct<a:long,b:long>, weight long, deviation long, whitened array<double>")


def whiten_vectors(table: DataFrame, embedding: str = "embedding", columns: tuple[str, ...] = ("*",), most: int = 8,
                   by_count: bool = True) -> DataFrame:
    """Whiten the embeddings of a table: uncorrelated coordinates with variance 1, along at most ``most`` principal axes.

    Returns ``row`` (the named columns, all by default) and ``result`` with

    * ``whitened``: the coordinates, by falling variance of their axis,
    * ``explained``: the share of the whole variance along each axis,
    * ``deviation``: the vector's squared distance from the mean, times n squared, exactly, or null beyond 64 bits,
    * ``n``: vectors in the fit,
    * ``identity_error``: by how much the covariance of all whitened vectors differs from the identity, at most.

    A repeated vector weighs in the fit as often as it occurs, or once if
    ``by_count`` is false.  Rows are left out if their vector is null or empty,
    has a null, non-finite or huge entry, or isn't as long as most vectors are
    (of two equally frequent lengths, the longer counts).  If all vectors are
    equal there is no axis, and the lists are empty.
    """
    x = grid_vector(F.col(embedding))
    rows = table.select(F.struct(*columns).alias("row"), x.alias("x")).where("x is not null and size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    rows = rows.where(F.size("x") == (lengths[0].length if lengths else 0))
    # 128 bits that stand for the vector, so that rows needn't carry it through the join.
    key = F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b")).alias("key")
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = keep(rows.groupBy("x").agg(weight.alias("weight")).select(key, "x", "weight"))
    axes = fit_axes(distinct, most)
    if axes is None:
        axes = Axes(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    white = keep(_whitened(distinct, axes))

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        own = _matrix(batch, "whitened")  # their mean is 0
        return own.T @ (own * batch.column("weight").to_numpy()[:, None])

    k, error = len(axes.explained), 0.0
    if k:
        spread = _total(white, moments, "double").reshape(k, k) / axes.n
        error = float(np.abs(spread - np.eye(k)).max())
    result = F.struct("whitened", F.lit(axes.explained.tolist()).cast("array<double>").alias("explained"), "deviation",
                      F.lit(axes.n).cast("long").alias("n"), F.lit(error).alias("identity_error"))
    return rows.select("row", key).join(white, "key").select("row", result.alias("result"))
