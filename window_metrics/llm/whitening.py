"""Embedding whitening from exact, bit-sliced cross-products.

Entries become whole numbers on a fixed grid.  For the scatter matrix, each
dimension of a block of rows is shifted to start at zero and cut into bit
planes, and each plane is packed across the rows into 64-bit words.  The
product of two dimensions is the sum over their planes of the common ones,
counted by AND and popcount and weighted by the planes' powers of two.  All sums
stay whole numbers until the covariance is centred, so they do not depend on
how rows are dealt out.  Only sums the size of the scatter matrix reach the
driver, which finds the principal components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_metrics.llm.common import written

#: Steps of the grid in one unit, and the number that stands for zero.
STEPS, ZERO = 1024, 100_000
#: Rows whose bit planes are packed together.
BLOCK_ROWS = 1 << 14
#: The largest absolute entry; sums of squares of larger ones would not fit 38 digits.
LARGEST = float(1 << 40)


def usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector has only finite entries, none beyond ``LARGEST``, and the length that most such vectors have."""
    vector = F.col(vector_column)
    sound = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) <= LARGEST, F.lit(False)))
    rows = vectors.filter((F.size(vector) > 0) & sound)
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size(vector) == (lengths["length"] if lengths else 0))


def gridded(column: pa.Array) -> np.ndarray:
    """The whole numbers of a column of vectors of one length, a row each."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(len(column), -1) + ZERO


def planes(shifted: np.ndarray) -> np.ndarray:
    """Bit planes of numbers from 0: by dimension and bit, 64 rows to a word."""
    bits = max(1, int(shifted.max()).bit_length())
    rows = -len(shifted) % 64
    columns = np.pad(shifted, ((0, rows), (0, 0))).T
    packed = [np.packbits((columns >> bit & 1).astype(np.uint8), axis=1) for bit in range(bits)]
    return np.ascontiguousarray(np.stack(packed, axis=1)).view(np.uint64)


def cross_products(values: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Sums of every dimension, and of the products of every two, as exact integers."""
    low = values.min(axis=0)
    sliced = planes(values - low)
    dimensions, bits, _ = sliced.shape
    weights = [1 << bit for bit in range(bits)]
    rows, low = len(values), low.tolist()
    ones = np.bitwise_count(sliced).sum(axis=2, dtype=np.int64).tolist()
    sums = [sum(weight * count for weight, count in zip(weights, row, strict=True)) for row in ones]
    products = [[0] * dimensions for _ in range(dimensions)]
    for a in range(dimensions):
        counted = np.zeros((dimensions - a, 2 * bits - 1), np.int64)
        for bit in range(bits):
            counted[:, bit : bit + bits] += np.bitwise_count(sliced[a:] & sliced[a, bit]).sum(axis=2, dtype=np.int64)
        for b, counts in enumerate(counted.tolist(), a):
            shifted = sum(count << bit for bit, count in enumerate(counts))
            products[a][b] = products[b][a] = shifted + low[a] * sums[b] + low[b] * sums[a] + rows * low[a] * low[b]
    return [total + rows * least for total, least in zip(sums, low, strict=True)], products


def _scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of rows: the sums and products of its dimensions; place -1 holds the number of rows."""
    waiting: list[np.ndarray] = []

    def summed() -> pa.RecordBatch:
        values = np.concatenate(waiting)
        sums, products = cross_products(values)
        numbers = [len(values), *sums, *(products[a][b] for a in range(len(sums)) for b in range(a, len(sums)))]
        waiting.clear()
        return pa.RecordBatch.from_pydict({"place": range(len(numbers)), "total": pa.array(map(str, numbers))})

    for batch in batches:
        if len(batch):
            waiting.append(gridded(batch.column(0)))
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            yield summed()
    if waiting:
        yield summed()


@dataclass(frozen=True)
class Fit:
    """What all vectors have in common: their number, sums, and largest principal components, one in a row."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fitted(numbers: list[int], most: int) -> Fit:
    """The principal components from the number of rows, the sums, and the upper half of the products."""
    rows, dimensions = numbers[0], (math.isqrt(8 * len(numbers) + 1) - 3) // 2
    sums, upper = numbers[1 : 1 + dimensions], iter(numbers[1 + dimensions :])
    covariance = np.zeros((dimensions, dimensions))
    for a in range(dimensions):
        for b in range(a, dimensions):
            # Centred as a whole number, and divided only then.
            covariance[a, b] = covariance[b, a] = (rows * next(upper) - sums[a] * sums[b]) / rows**2
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:most], vectors.T[::-1][:most]
    real = variances > dimensions * np.finfo(float).eps * variances[0]
    return Fit(rows, sums, vectors[real], variances[real], variances[real] / np.trace(covariance))


def projected(column: pa.Array, fit: Fit) -> tuple[list[int], np.ndarray]:
    """For every vector: its squared distance from the mean times the squared number of rows, and its whitened entries."""
    middle = [round(total / fit.rows) for total in fit.sums]
    rest = [total - fit.rows * near for total, near in zip(fit.sums, middle, strict=True)]
    apart, rest_row = gridded(column) - np.array(middle), np.array(rest)
    top = int(np.abs(apart).max(initial=0))
    whole = apart if len(rest) * top * max(top, fit.rows) < 1 << 62 else apart.astype(object)
    squares, crossed = (whole * whole).sum(axis=1).astype(object), (whole * rest_row).sum(axis=1).astype(object)
    deviations = squares * fit.rows**2 - 2 * fit.rows * crossed + sum(part * part for part in rest)
    return deviations.tolist(), (apart - rest_row / fit.rows) @ fit.components.T / np.sqrt(fit.variances)


def whitened(vectors: DataFrame, *, most: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for every usable vector and each of the ``most`` largest principal components, numbered from 1.

    Besides the id and ``component``: ``n``, the number of vectors; ``deviation``,
    the vector's exact squared distance from the mean on the grid, times n
    squared; ``whitened``, its entry along the component, with variance 1;
    ``explained``, the component's share of the variance; ``identity_error``,
    how far the covariance of all whitened entries is from the identity.
    Null vectors, those with null, infinite or huge entries, and those of another
    length than most are left out.  Components without variance are left out, so
    vectors that are all equal give no rows.  Repeated and null ids stay.
    """
    rows = usable(vectors, vector_column).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    scatter = rows.select("vector").mapInArrow(_scatter, "place long, total string")
    totals = scatter.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    fit = fitted([int(row["total"]) for row in totals], most) if totals else Fit(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))

    @F.arrow_udf("deviation string, whitened array<double>")
    def project(column: pa.Array) -> pa.Array:
        deviations, entries = projected(column, fit)
        return pa.StructArray.from_arrays([pa.array(map(str, deviations), pa.string()), pa.array(list(entries), pa.list_(pa.float64()))], ["deviation", "whitened"])

    if not len(fit.variances):
        rows = rows.limit(0)
    entries = written(rows.select("id", project("vector").alias("found")).select("id", "found.*"), "whitened")
    count = len(fit.variances)
    errors = [
        F.abs(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) - float(a == b))
        for a in range(count)
        for b in range(a, count)
    ]
    error = entries.agg(F.greatest(*errors, F.lit(0.0), F.lit(0.0))).first()[0]
    return entries.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
