"""Whitening of embeddings, with exact cross-products from bit planes.

Entries become integers, so sums and products have no rounding at all.  A task lays its vectors
out as bits: each dimension, shifted to start at zero, is a few bit planes across the rows, packed
into 64-bit words.  The product of two dimensions is then a weighted count of common bits.
Tasks send one small matrix of exact sums each; the driver centres the total as integers and
only then takes eigenvectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS_PER_UNIT = 256
ROWS = 1 << 14
_LOW = 1 << 60
_LONGEST = 10**38


def grid_vector(vector: str | Column, steps: int = STEPS_PER_UNIT) -> Column:
    """Entries rounded down to ``steps`` levels a unit; NULL for a vector with missing or non-finite entries.

    Entries beyond the range of a long become its ends.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns of a matrix of longs, as Python integers.

    Bit ``a`` of one column and bit ``b`` of another add ``2 ** (a + b)`` for every row that has
    both.  The shift of each column to zero is taken back at the end.
    """
    least = rows.min(axis=0)
    shifted = (rows.view(np.uint64) - least.view(np.uint64)).T
    bits = max(1, int(shifted.max()).bit_length())
    size, count = len(shifted), len(rows)
    planes = np.zeros((bits, size, -(-count // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1)
        planes[bit, :, :packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    exact = np.int64 if 2 * bits + count.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], dtype=exact)
    products = np.zeros((size, size), exact)
    for i in range(size):
        for bit in range(bits):
            common = np.bitwise_count(planes[:, i:] & planes[bit, i]).sum(axis=2, dtype=np.int64)
            products[i, i:] += weights[bit] * (weights @ common.astype(exact))
        products[i:, i] = products[i, i:]
    products = products.astype(object)
    sums = (weights @ np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(exact)).astype(object)
    least = least.astype(object)
    return products + np.outer(sums, least) + np.outer(least, sums) + count * np.outer(least, least)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's exact sums per vector length: of products ``(i, j)``, of entries ``(-1, j)`` and rows ``(-1, -1)``.

    A constant last column of ones gives sums and counts by the same rule as products.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.column(0).slice(start, ROWS)
            sizes = np.diff(part.offsets.to_numpy())
            flat = part.flatten().to_numpy()
            owner = np.repeat(sizes, sizes)
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = flat[owner == size].reshape(-1, size)
                found = cross_products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
                totals[size] = totals[size] + found if size in totals else found
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        values = total[i, j]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), pa.array([Decimal(v // _LOW) for v in values], pa.decimal128(38, 0)),
             pa.array([v % _LOW for v in values], pa.int64())], ["size", "i", "j", "high", "low"])


@dataclass
class Whitening:
    """What is known of the vectors of one length: ``n`` of them, their sums, and the leading components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def of(cls, total: np.ndarray, keep: int) -> Whitening:
        """From exact sums of products, whose last row holds the sums of entries and the count."""
        n, sums = total[-1, -1], total[-1, :-1]
        centred = n * total[:-1, :-1] - np.outer(sums, sums)
        # Python divides integers of any length with one rounding.
        covariance = np.array([[v / (n * n) for v in row] for row in centred], float).reshape(len(sums), -1)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:keep], vectors[:, ::-1][:, :keep]
        spread = np.trace(covariance)
        real = values > max(spread, 0) * len(sums) * np.finfo(float).eps
        values, vectors = values[real], vectors[:, real]
        scaled = vectors / np.sqrt(values)
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max() if len(values) else 0.0
        return cls(n, sums, vectors, values, values / spread if spread else values, float(error))


def fit(vectors: DataFrame, column: str, keep: int = 4) -> dict[int, Whitening]:
    """Fit on each distinct vector once; vectors of different lengths are fitted apart.

    Only matrices of sums reach the driver, whose size depends on the vectors' lengths and not
    on how many there are.
    """
    sums = (vectors.select(column).where(F.col(column).isNotNull()).distinct()
            .mapInArrow(_scatter, "size long, i long, j long, high decimal(38,0), low long")
            .groupBy("size", "i", "j").agg(F.sum("high").alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low")))
    totals: dict[int, np.ndarray] = {}
    for size, i, j, high, low in sums.collect():
        total = totals.setdefault(size, np.zeros((size + 1, size + 1), object))
        total[i, j] = total[j, i] = int(high) * _LOW + int(low)
    return {size: Whitening.of(total, keep) for size, total in totals.items()}


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: int = 4,
           steps: int = STEPS_PER_UNIT) -> DataFrame:
    """The leading whitened components of every vector, one row each.

    Columns ``vec_id, component`` (from 1 by falling variance), ``n`` (distinct vectors fitted),
    ``deviation`` (n squared times the squared distance from the mean, exact; NULL beyond 38 digits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of the whitened fit is from the identity, at most).  Vectors that are NULL or hold
    missing or non-finite entries are left out, and so are components without variance: equal or
    empty vectors have no rows.  Repeated ids keep their rows.  Other columns are ignored.
    """
    grid = vectors.select(F.col(id_column).alias("vec_id"), grid_vector(vector_column, steps).alias("x"))
    fits = fit(grid, "x", keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            flat, owner = batch.column(1).flatten().to_numpy(), np.repeat(sizes, sizes)
            for size in np.unique(sizes[sizes > 0]).tolist():
                fitted, ids = fits[size], batch.column(0).filter(pa.array(sizes == size))
                kept = len(fitted.variances)
                rows = flat[owner == size].reshape(-1, size)
                largest = fitted.n * max(abs(int(rows.min())), abs(int(rows.max()))) + max(map(abs, fitted.sums))
                exact = np.int64 if size * largest * largest < 1 << 63 else object
                offsets = rows.astype(exact) * fitted.n - fitted.sums.astype(exact)
                deviation = [Decimal(int(v)) if v < _LONGEST else None for v in (offsets * offsets).sum(axis=1).tolist()]
                white = (offsets / fitted.n).astype(float) @ (fitted.components / np.sqrt(fitted.variances))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.repeat(np.arange(len(rows)), kept))), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(rows) * kept, fitted.n, np.int64)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(rows)), kept))),
                     pa.array(white.ravel()), pa.array(np.tile(fitted.explained, len(rows))), pa.array(np.full(len(rows) * kept, fitted.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    id_type = grid.schema["vec_id"].dataType.simpleString()
    return grid.where(F.col("x").isNotNull()).mapInArrow(
        run, f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding of ``folder``."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
