"""Embeddings turned and stretched so that their components are uncorrelated, each with a variance of one.

Entries are rounded down to a grid, so sums over all vectors are exact integers
and do not depend on how Spark deals the rows. From them follow the exact
scatter matrix and its eigenvectors, on the driver: the matrix has as many rows
as a vector has entries, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.exact_eigen import PLACES, characteristic_polynomial, eigenvectors, largest_roots
from cellmeter.llm.storage import stored

#: Steps of the grid in a unit, and what is added to make ordinary entries positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this size have no place on the grid.
LARGEST = 2.0**40
#: Rows multiplied together, and up to where doubles hold every integer.
BLOCK, EXACT = 1 << 14, 2**53


def usable(embedding: Column) -> Column:
    """Whether all entries are there, finite and no larger than LARGEST."""
    return F.coalesce(F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) <= LARGEST)), F.lit(False))


def on_grid(embedding: Column) -> Column:
    """array<long>: the entries as whole numbers."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)


def _rows(vectors: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Blocks (row, entry) of an array of lists, without the shift."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) - SHIFT
    for a in range(0, len(flat), BLOCK):
        yield flat[a : a + BLOCK]


def _products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows, exactly."""
    exact = int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < EXACT
    rows = rows.astype(float if exact else object)
    found = rows.T @ rows
    return found.astype(np.int64).astype(object) if exact else found


def _added(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, width: int, kind: str) -> np.ndarray:
    """The sum over all rows of `vectors` (x) of the matrix (width, width) that `of` gives for a block of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object if kind == "decimal(38,0)" else float)
        for batch in batches:
            for rows in _rows(batch.column(0), size):
                total = total + of(rows)
        i, j = np.triu_indices(width)
        values = total[i, j].tolist()
        values = pa.array(list(map(Decimal, values)), pa.decimal128(38, 0)) if kind == "decimal(38,0)" else pa.array(values, pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "v"])

    out = np.zeros((width, width), object if kind == "decimal(38,0)" else float)
    for i, j, v in vectors.select("x").mapInArrow(add, f"i int, j int, v {kind}").groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v if isinstance(v, float) else int(v)
    return out


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten `vectors` (vec_id, embedding) along the directions in which they differ most.

    The directions are fitted to each distinct vector once, so copies weigh
    nothing. One row per vector: vec_id, n (distinct vectors), deviation (the
    exact sum over entries of (n * x - sum of x) squared), whitened (one number
    for each direction, by falling variance), explained (each direction's share
    of the variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity at most).

    Left out are null and empty vectors, those with a null, infinite or
    not-a-number entry or one beyond LARGEST, and those whose length is not the
    most frequent one (of equally frequent ones, the shortest). Directions
    without variance are left out too, so equal vectors have none. A repeated
    row gives a row each time; other columns are ignored.
    """
    kept = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0)).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    lengths = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    kept = kept.where(F.size("x") == size)
    fit = stored(kept.select("x").distinct(), "distinct-vectors")

    # A leading one in each row gives the number of rows and the sums with the products.
    sums = _added(fit, lambda rows: _products(np.insert(rows, 0, 1, axis=1)), size, size + 1, "decimal(38,0)")
    n, total = int(sums[0, 0]), sums[0, 1:]
    scatter = [[int(n * sums[i + 1, j + 1] - total[i] * total[j]) for j in range(size)] for i in range(size)]
    roots = largest_roots(characteristic_polynomial(scatter), components)
    turn = eigenvectors(scatter, roots)
    variance = np.array([r / 2**PLACES for r in roots]) / max(n, 1) ** 2
    turn = turn / np.sqrt(variance)[:, None]

    def apart(rows: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, exactly."""
        fits = n * int(np.abs(rows).max(initial=0)) + max(map(abs, total.tolist()), default=0) < 2**63
        return rows * n - total.astype(np.int64) if fits else rows.astype(object) * n - total

    def deviations(rows: np.ndarray) -> list[Decimal]:
        far = apart(rows)
        fits = int(np.abs(far).max(initial=0)) ** 2 * size < 2**63
        return list(map(Decimal, ((far if fits else far.astype(object)) ** 2).sum(axis=1).tolist()))

    def whitened(rows: np.ndarray) -> np.ndarray:
        return apart(rows).astype(float) / n @ turn.T

    width = len(roots)
    means = _added(fit, lambda rows: np.diag(whitened(rows).sum(axis=0)), size, width, "double").diagonal() / max(n, 1)
    covariance = _added(fit, lambda rows: (z := whitened(rows) - means).T @ z, size, width, "double") / max(n, 1)
    error = float(np.abs(covariance - np.eye(width)).max(initial=0.0))
    trace = sum(scatter[i][i] for i in range(size)) / max(n, 1) ** 2

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def turned(x: pa.Array) -> pa.Array:
        deviation, z = [], [np.zeros((0, width))]
        for rows in _rows(x, size):
            deviation += deviations(rows)
            z.append(whitened(rows))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(np.concatenate(z).ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation, pa.decimal128(38, 0)), lists], ["deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / trace)) for v in variance]).cast("array<double>")
    return kept.select("vec_id", turned("x").alias("t")).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "t.deviation", "t.whitened", shares.alias("explained"), F.lit(error).alias("identity_error")
    )
