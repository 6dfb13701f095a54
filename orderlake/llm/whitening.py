"""Whitening of vectors: principal components of unit variance, by mixed-precision refinement.

The covariance of all distinct vectors is summed up on the executors. Its eigenvectors are
found quickly in single precision, then corrected by a few matrix multiplications in
higher precision (the refinement of Ogita and Aishima), which doubles the number of right
digits each time. Eigenvalues too close together for this are told apart by small
eigenproblems of their own, within the space that they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

# Rows multiplied at once.
ROWS = 4096


class Whitening(NamedTuple):
    """What is learnt from the distinct vectors: their number, sums and leading components."""

    count: int
    sums: list[int]
    mean: np.ndarray
    components: np.ndarray  # one column each, by falling variance
    variances: np.ndarray
    total: float


def whole_units(vector: Column, units: int = 256) -> Column:
    """The entries of a vector as whole numbers of 1/units, rounded down; null where one is null or not finite."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda c: F.floor(c * units).cast("long")))


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors in double precision.

    Starts from single precision. Every round compares the vectors with what they should
    fulfil (to be orthonormal, and to make the matrix diagonal) and corrects both at once.
    """
    size = max(np.abs(matrix).max(initial=0.0), np.finfo(float).tiny)
    exact = matrix.astype(np.longdouble) / size
    vectors = np.linalg.eigh(exact.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    for turn in range(rounds):
        skewed = one - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skewed))
        off = turned - np.diag(values)
        # Gaps below this are not known well enough to divide by, or only rounding in the matrix.
        unsure = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(skewed.astype(float)))
        unsure = max(unsure, len(matrix) * np.finfo(float).eps)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        # One half makes the vectors orthonormal, the other turns them, which keeps angles.
        middle = (values[None, :] + values[:, None]) / 2
        change = skewed / 2 + np.where(apart, (turned + middle * skewed) / np.where(apart, gap, 1), 0)
        vectors = vectors + vectors @ change
        if np.abs(change).max(initial=0) < 1e-17:
            break
        if turn < rounds - 2:
            vectors = _split_clusters(exact, vectors, values, unsure)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order].astype(float)
    return values[order].astype(float) * size, vectors / np.linalg.norm(vectors, axis=0)


def _split_clusters(exact: np.ndarray, vectors: np.ndarray, values: np.ndarray, unsure: float) -> np.ndarray:
    """Solve the eigenproblem anew within the space of each cluster of close eigenvalues."""
    order = np.argsort(-values, kind="stable")
    vectors, values = vectors[:, order], values[order]
    for cluster in np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > unsure) + 1):
        if len(cluster) > 1:
            own = vectors[:, cluster]
            # Less their common size, the small differences fill the whole precision.
            inner = own.T @ exact @ own - values[cluster].mean() * (own.T @ own)
            scale = np.abs(inner).max()
            if scale > 0:
                turned = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1][:, ::-1]
                vectors[:, cluster] = own @ turned.astype(np.longdouble)
    return vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(rows: DataFrame, column: str = "x", most: int = 4) -> Whitening | None:
    """Learn up to `most` components from a table of distinct whole-number vectors of one length.

    Products are summed around whole numbers near the means, so that the sums are
    exact whole numbers, whatever the order in which tasks end. Components without variance
    are left out. None for an empty table.
    """
    entries = rows.select(F.posexplode(column).alias("i", "value")).groupBy("i").agg(F.count("value").alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("sum"))
    found = sorted(entries.collect())
    if not found:
        return None
    count, sums = found[0].n, [int(r["sum"]) for r in found]
    near = np.array([round(s / count) for s in sums], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(near), len(near)))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = (_matrix(batch.column(0)[at : at + ROWS]) - near).astype(float)
                total += part.T @ part
        yield pa.record_batch({"i": pa.array(range(len(near)), pa.int32()), "row": pa.array(total.tolist(), pa.list_(pa.float64()))})

    parts = rows.select(column).mapInArrow(products, "i int, row array<double>")
    summed = parts.select("i", F.posexplode("row").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    covariance = np.zeros((len(near), len(near)))
    for i, j, value in summed.collect():
        covariance[i, j] = value
    rest = np.array([(s - count * int(m)) / count for s, m in zip(sums, near, strict=True)])
    covariance = covariance / count - np.outer(rest, rest)
    values, vectors = refined_eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = [k for k in range(min(most, len(values))) if values[k] > 1e-12 * total]
    return Whitening(count, sums, near + rest, vectors[:, kept], values[kept], total)


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int]:
    """Sum of the squares of count * x - sums per row, exactly."""
    reach = count * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    kind = np.int64 if reach * reach * max(len(sums), 1) < 1 << 63 else object
    return ((x.astype(kind) * count - np.array(sums, kind)) ** 2).sum(1).tolist()


def transform(rows: DataFrame, learnt: Whitening, column: str = "x") -> DataFrame:
    """Add `deviation`, the exact squared distance from the mean in units of 1/n, and the `whitened` coordinates.

    A deviation beyond 38 digits is null.
    """

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def found(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        whitened = (x - learnt.mean) @ (learnt.components / np.sqrt(learnt.variances))
        far = [d if d < 10**38 else None for d in _deviations(x, learnt.count, learnt.sums)]
        return pa.StructArray.from_arrays([pa.array(far, pa.decimal128(38, 0)), pa.array(whitened.tolist(), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return rows.withColumn("_found", found(column)).withColumns({"deviation": F.col("_found.deviation"), "whitened": F.col("_found.whitened")}).drop("_found")


def identity_error(distinct: DataFrame, components: int) -> float:
    """Largest entry by which the covariance of `whitened` differs from the identity."""
    if not components:
        return 0.0
    at = lambda k: F.element_at("whitened", k + 1)
    pairs = [F.abs(F.covar_pop(at(i), at(j)) - float(i == j)) for i in range(components) for j in range(i, components)]
    return distinct.agg(F.array_max(F.array(*pairs))).first()[0]


def whiten(vectors: DataFrame, column: str = "embedding", most: int = 4, units: int = 256) -> DataFrame:
    """Whitened coordinates of vectors in whole units: one row per vector and component.

    Adds to the columns given but the vector: `component` from 1 by falling variance, `n`, the
    number of distinct vectors learnt from, `deviation`, `whitened`, `explained`, the
    component's share of all variance, and `identity_error`, how far the covariance of the
    result is from the identity. Each distinct vector counts once, however many rows have it.

    Rows whose vector is null, empty, or has a null or non-finite entry are left out.
    Vectors of several lengths are whitened length by length. Repeated rows stay, and columns of
    the result's names are replaced. Where all vectors are equal there is no
    variance, hence no component and no row.
    """
    names = [c for c in vectors.columns if c not in (column, "component", "n", "deviation", "whitened", "explained", "identity_error")]
    usable = vectors.select(*names, whole_units(F.col(column), units).alias("_x")).where("size(_x) > 0")
    distinct = stored(usable.select(F.col("_x").alias("x")).distinct(), "whitening")
    result = None
    for (length,) in sorted(distinct.select(F.size("x")).distinct().collect()):
        own = distinct.where(F.size("x") == length)
        learnt = fit(own, "x", most)
        error = identity_error(transform(own, learnt), len(learnt.variances))
        shares = F.array(*(F.lit(float(v / learnt.total)) for v in learnt.variances)).cast("array<double>")
        found = transform(usable.where(F.size("_x") == length), learnt, "_x")
        found = found.select(*names, "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
            *names,
            (F.col("_at") + 1).alias("component"),
            F.lit(learnt.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("_at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
        result = found if result is None else result.unionByName(found)
    if result is None:
        empty = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        added = vectors.sparkSession.createDataFrame([], empty)
        return usable.select(*names).limit(0).join(added, F.lit(False))
    return result
