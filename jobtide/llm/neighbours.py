"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes a vector to a long string of bits, the sides it takes of
random planes, and keeps the strings in a sorted array. A query descends every
tree to its longest matching prefix, then all trees ascend together, a bit at
a time, until the vectors under the matched prefixes are enough candidates.
They are scored exactly.

The index is cut into shards of a set number of rows; queries stream past each
shard in blocks, so neither side is ever held whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class PrefixForest:
    """The trees of one shard: unit directions hashed to ``bits`` bits in each of ``trees`` sorted arrays."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int = 5):
        planes = np.random.default_rng(seed).standard_normal((trees, bits, vectors.shape[1]))
        self.planes, self.bits = planes, bits
        self.weights = np.uint64(1) << np.arange(bits - 1, -1, -1, dtype=np.uint64)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, a row per tree."""
        return np.stack([((vectors @ tree.T) > 0) @ self.weights for tree in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the positions of at least ``wanted`` vectors (or all), by synchronous ascent."""
        strings, n = self.strings(queries), self.order.shape[1]
        pending, masks = np.arange(len(queries)), np.zeros((len(queries), n), bool)
        for depth in range(self.bits, -1, -1):
            shift = np.uint64(self.bits - depth)
            for tree, order in enumerate(self.order):
                prefixes = self.sorted[tree] >> shift
                mine = strings[tree, pending] >> shift
                low, high = np.searchsorted(prefixes, mine), np.searchsorted(prefixes, mine, side="right")
                for q, a, b in zip(pending.tolist(), low.tolist(), high.tolist()):
                    if a < b:
                        masks[q, order[a:b]] = True
            pending = pending[masks[pending].sum(axis=1) < wanted]
            if not pending.size:
                break
        return masks


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.6, trees: int = 24,
            bits: int = 24, shard_rows: int = 4096, block_rows: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of the other vectors by inner product, found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows of ``is_query`` are the
    queries. Trees ascend until ``share`` of a shard are candidates: vectors
    without clusters need a large share for high recall, clustered ones little.
    Equal scores go to the smaller id; null, zero and non-finite vectors take
    no part; fewer than ``k`` others give fewer rows. Vectors have one length.
    """
    good = (vectors.filter(usable(F.col("embedding")))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    shards = max(1, -(-good.count() // shard_rows))
    index = good.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                        F.lit(0).alias("kind"), "vec_id", "embedding")
    queries = good.filter("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                         F.lit(1).alias("kind"), "vec_id", "embedding")

    def search(batches):
        shard, ids, rows, forest, matrix = None, [], [], None, None
        for batch in batches:
            for row in _blocks(batch, block_rows):
                number, kind, row_ids, values = row
                if number != shard:
                    shard, ids, rows, forest = number, [], [], None
                if kind == 0:
                    ids.append(row_ids)
                    rows.append(values)
                    continue
                if not ids:
                    continue
                if forest is None:
                    all_ids, matrix = np.concatenate(ids), np.concatenate(rows)
                    forest = PrefixForest(matrix, trees, bits)
                found = forest.candidates(values, max(k + 1, int(share * len(all_ids))))
                found &= row_ids[:, None] != all_ids[None, :]
                out = []
                for query, vector, mask in zip(row_ids.tolist(), values, found):
                    at = np.flatnonzero(mask)
                    scores = (matrix[at] * vector).sum(axis=1)
                    best = np.lexsort((all_ids[at], -scores))[:k]
                    out += [(query, i, s) for i, s in zip(all_ids[at[best]].tolist(), scores[best].tolist())]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    found = (index.unionByName(queries).repartition(shards, "shard").sortWithinPartitions("shard", "kind")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _blocks(batch: pa.RecordBatch, rows: int):
    """Runs of one shard and kind, at most ``rows`` long: (shard, kind, ids, matrix)."""
    if not batch.num_rows:
        return
    shard, kind = batch.column("shard").to_numpy(), batch.column("kind").to_numpy()
    ids, lists = batch.column("vec_id").to_numpy(), batch.column("embedding")
    cuts = [0, *(np.flatnonzero((shard[1:] != shard[:-1]) | (kind[1:] != kind[:-1])) + 1).tolist(), len(ids)]
    for a, b in zip(cuts, cuts[1:]):
        for at in range(a, b, rows):
            end = min(b, at + rows)
            values = lists.slice(at, end - at).flatten().to_numpy().reshape(end - at, -1)
            yield int(shard[at]), int(kind[at]), ids[at:end], values
