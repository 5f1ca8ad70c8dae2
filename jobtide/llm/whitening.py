"""Embedding whitening: principal components with unit variance, from exact statistics.

Components are whole numbers, so that the scatter matrix of any number of
vectors is exact. Its characteristic polynomial gives the eigenvalues and, by
inverse iteration, the components (see :mod:`.eigen`). The matrix has the size
of a vector, squared, whatever the number of rows; everything else runs in tasks
that hold one batch of vectors.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.eigen import principal_components
from jobtide.llm.store import stored
from jobtide.llm.vectors import complete, integers, matrix, products, summed

COLUMNS = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): a row for each vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``. Each component c becomes
    x = floor(scale * c) + offset. The fit uses every distinct x vector once: ``n``
    vectors with the sums S. ``deviation`` is the exact sum of (n * x - S)^2 over all
    dimensions, ``whitened`` the centred vector's share in the component over its
    standard deviation, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the fitted vectors' whitened
    values is from the identity at most.

    Vectors that are null, empty, or hold null or non-finite entries are left out,
    and so are those with another number of dimensions than most (of two equally
    frequent numbers the larger counts). Repeated rows are whitened each time.
    Components without variance have no rows; an empty table or one distinct vector gives
    no rows at all.
    """
    spark = vectors.sparkSession
    points = stored(vectors.filter(complete(F.col("embedding")) & (F.size("embedding") > 0))
                    .select("vec_id", integers(F.col("embedding"), scale, offset).alias("x")), "points")
    lengths = points.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], COLUMNS)
    size = usual["size"]
    points = points.filter(F.size("x") == size)
    fit = stored(points.select("x").distinct(), "distinct-points")
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    # Whole numbers next to the means; what is left of the sums is below n.
    middle = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])

    def scatter(batches):
        total = np.zeros((size, size), np.int64).astype(object)
        for batch in batches:
            near = matrix(batch, "x") - middle
            total += products(near.T, near)
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         ["key", "sums"])

    found = summed(fit.mapInArrow(scatter, "key long, sums array<long>"), size)
    exact = [[n * int(v) - int(rest[i]) * int(rest[j]) for j, v in enumerate(found[i])] for i in range(size)]
    values, directions = principal_components(exact, components)
    if not values:
        return spark.createDataFrame([], COLUMNS)
    trace = sum(exact[i][i] for i in range(size))
    explained = np.array([float(v / Decimal(trace)) for v in values])
    # Eigenvalues are those of the covariance times n squared.
    scaled = directions / np.array([float((v / n / n).sqrt()) for v in values])

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return (matrix(batch, "x") - middle - rest / n) @ scaled

    def spread(batches):
        total = np.zeros((len(values) + 1, len(values)))
        for batch in batches:
            rows = whitened(batch)
            total += np.vstack([rows.T @ rows, rows.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["key", "sums"])

    sums_of = summed(fit.mapInArrow(spread, "key long, sums array<double>"), len(values), "double")
    moments = np.array([sums_of[i] for i in range(len(values) + 1)]) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    left = sum(int(r) ** 2 for r in rest)

    def place(batches):
        for batch in batches:
            near = matrix(batch, "x") - middle
            wide = near.astype(object) if np.abs(near).max(initial=0) > 1 << 28 else near
            squares = (wide * wide).sum(axis=1)
            crossed = products(near, rest[:, None])[:, 0]
            deviation = [Decimal(n * n * int(a) - 2 * n * int(b) + left) for a, b in zip(squares, crossed)]
            row, component = np.divmod(np.arange(len(near) * len(values)), len(values))
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(at), pa.array((component + 1).astype(np.int32)),
                 pa.array(np.full(len(row), n)), pa.array(deviation, pa.decimal128(38, 0)).take(at),
                 pa.array(whitened(batch).ravel()), pa.array(explained[component]), pa.array(np.full(len(row), error))],
                [field.split()[0] for field in COLUMNS.split(", ")])

    return points.mapInArrow(place, COLUMNS)
