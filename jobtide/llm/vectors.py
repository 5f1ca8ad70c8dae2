"""Vectors with integer components, and exact sums over them.

Whole numbers add up to the same result in every order, so statistics of
these vectors do not depend on how the rows are spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """True for vectors that are not null and hold neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def integers(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * x) + offset`` for each component, computed from doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))) + F.lit(offset))


def matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of lists of one length, as an array with a row for each."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact matrix product of integers: in doubles while these hold every sum, else in Python's whole numbers."""
    peak = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if peak < 1 << 53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left.astype(object) @ right.astype(object)


def summed(partials: DataFrame, size: int, kind: str = "decimal(38,0)") -> dict[int, list]:
    """For each ``key`` the sums, place by place, of its lists in ``sums``; one row a key reaches the driver.

    Tasks hand in one list a key for all their rows, so little is shuffled.
    """
    places = [F.sum(F.col("sums")[i].cast(kind)) for i in range(size)]
    return {row[0]: list(row[1:]) for row in partials.groupBy("key").agg(*places).collect()}
