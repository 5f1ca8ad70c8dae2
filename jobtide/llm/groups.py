"""Comparing the members of groups without emitting, or holding, all their pairs.

A group (rows that share a candidate key) may hold a large part of the data.
:func:`split_groups` cuts such a group into parts and forms one task group per
pair of parts, so no task sees more than two parts and no pair is missed.
:func:`forest` then reports only as many links as are needed to connect what
belongs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.store import stored


def split_groups(rows: DataFrame, key: str, node: str, part_rows: int) -> DataFrame:
    """Members of groups of two or more, once per pair of parts, sorted by group.

    ``rows`` holds distinct (``key``, ``node``) pairs. Adds ``part_a`` and
    ``part_b``; rows with equal (key, part_a, part_b) are adjacent.
    """
    sizes = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
             .select(key, F.ceil(F.col("_n") / part_rows).cast("int").alias("_parts")))
    mine = F.pmod(F.xxhash64(node), F.col("_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    paired = (rows.join(sizes, key).withColumn("_mine", mine).withColumn("_other", other)
              .withColumn("part_a", F.least("_mine", "_other")).withColumn("part_b", F.greatest("_mine", "_other")))
    keys = [key, "part_a", "part_b"]
    return (paired.drop("_n", "_parts", "_mine", "_other")
            .repartition(*keys).sortWithinPartitions(*keys))


def join_hot(rows: DataFrame, others: DataFrame, key: str, most: int = 512) -> DataFrame:
    """Inner join of ``rows`` with ``others``, which has one row for each ``key``, however many rows share a key.

    Keys with more than one in ``most`` of all rows, of which there are fewer than
    ``most``, are joined by broadcast, so their rows stay where they are.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = rows.count() / most
    hot = stored(others.join(sizes.filter(F.col("_n") > max(limit, 1)).select(key), key, "left_semi"), "hot-keys")
    here = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(others, key)
    return here.unionByName(rest)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of adjacent rows with equal keys, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            now = tuple(c[a] for c in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def forest(n: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
           width: int = 256) -> list[tuple[int, int]]:
    """Links that join every item of ``range(n)`` to all it can reach through near items.

    ``near(a, b)`` returns the boolean matrix of which items of ``a`` are near
    which of ``b``. An item that already has its link is compared only with
    items that have none, so alike items cost one pass, not all pairs.
    """
    links: list[tuple[int, int]] = []
    left, front = np.arange(1, n), np.array([0])
    while left.size:
        reached = []
        for at in range(0, front.size, width):
            some = front[at:at + width]
            hits = near(some, left)
            found = hits.any(axis=0)
            if found.any():
                links += zip(some[hits[:, found].argmax(axis=0)].tolist(), left[found].tolist())
                reached.append(left[found])
                left = left[~found]
                if not left.size:
                    break
        if reached:
            front = np.concatenate(reached)
        else:
            front, left = left[:1], left[1:]
    return links
