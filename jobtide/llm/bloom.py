"""A blocked Bloom filter whose size is set beforehand, built on the executors.

Each key sets four bits inside one 64-bit block, so a probe touches one place
in memory. The filter lets every key of its set pass, and a few others: it
only spares later joins rows that cannot match, and a filter that is too small
for its set costs time, never rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 4


def _mix(keys: np.ndarray) -> np.ndarray:
    x = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def block_and_mask(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each 64-bit key (``blocks`` is a power of two) and the bits it sets there."""
    mixed = _mix(keys)
    mask = np.zeros(keys.size, np.uint64)
    for i in range(BITS_PER_KEY):
        mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (mixed >> np.uint64(24)) & np.uint64(blocks - 1), mask


def build_filter(rows: DataFrame, key: Column, blocks: int) -> np.ndarray:
    """The filter of all values of ``key`` (long, nulls left out): an array of ``blocks`` 64-bit blocks."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            block, mask = block_and_mask(batch.column(0).to_numpy(), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(mask.view(np.int64))],
                                             ["block", "mask"])

    keys = rows.select(key.alias("key")).filter("key is not null")
    found = (keys.mapInArrow(run, "block long, mask long")
             .groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow())
    filled = np.zeros(blocks, np.uint64)
    filled[found["block"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return filled


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter's set; never false for a key that is."""
    block, mask = block_and_mask(keys, filled.size)
    return filled[block] & mask == mask
