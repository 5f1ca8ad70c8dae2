"""The words of many texts at once, as arrays of places and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that does not depend on where the run stands."""
    global _powers, _inverses
    if values.size >= _powers.size:
        size = values.size + values.size // 4 + 1
        _powers, _inverses = (np.full(size, n, np.uint64) for n in (BASE, pow(BASE, -1, 1 << 64)))
        for table in (_powers, _inverses):
            table[0] = 1
            np.multiply.accumulate(table, out=table)
    sums = np.zeros(values.size + 1, np.uint64)
    np.cumsum(values * _powers[:values.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words (runs of bytes above the space), A-Z lower-cased. Places are byte offsets into ``data``."""

    data: np.ndarray      # all texts, each followed by a line feed
    text: np.ndarray      # which text each word is in
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text_start: np.ndarray  # where each text begins


def split_words(texts: list[str]) -> Words:
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded).lower() + b"\n", np.uint8)
    lengths = np.array([len(e) + 1 for e in encoded], np.int64)
    text_start = np.cumsum(lengths) - lengths
    inside = np.concatenate(([False], data > 32))
    change = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = change[::2], change[1::2]
    hashes = span_hash(data.astype(np.uint64) + np.uint64(1), start, end)
    return Words(data, np.searchsorted(text_start, start, side="right") - 1, start, end, hashes, text_start)
