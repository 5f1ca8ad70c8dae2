"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of all word shingles. Two documents are linked when their fingerprints differ
in at most ``max_bits`` bits; a component is everything reachable over links.

Candidates come from tables of Hamming distances to reference fingerprints
(pivots). One family of pivots differs from a base pivot in a single bit each:
whether such a distance is above or below the base's tells that bit, so the
distances to the pivots of a block of bits are equal exactly when the block
is. With five blocks and at most three differing bits, two blocks at least
agree, and joining on the distances of each pair of blocks finds every link.
Inside a candidate group, a second table of distances to random pivots
discards pairs whose largest coordinate difference exceeds the limit (the
triangle inequality), and the survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.components import components
from jobtide.llm.groups import forest, runs, split_groups
from jobtide.llm.store import stored, text_batches

HASH_SEED = 42
BASE_PIVOT = np.uint64(0x9E3779B97F4A7C15)
RANDOM_PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
PART_ROWS = 2048


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text; texts without words have fingerprint zero.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    a text of fewer words than a shingle counts as one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, hashes.size, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > hashes.size, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; null texts read as empty. fp is the signed 64-bit value."""
    def run(batches):
        for batch, texts in text_batches(batches):
            fps = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def pivot_keys(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Candidate keys, one column per table: equal keys for every two fingerprints within ``max_bits``."""
    pivots = BASE_PIVOT ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    base = np.bitwise_count(fps ^ BASE_PIVOT)
    nearer = np.empty((fps.size, 64), bool)
    for i, pivot in enumerate(pivots):
        nearer[:, i] = np.bitwise_count(fps ^ pivot) < base
    blocks = np.array_split(np.arange(64), max_bits + 2)
    keys = []
    for table, pair in enumerate(combinations(blocks, 2)):
        bits = np.concatenate(pair)
        packed = nearer[:, bits] @ (np.int64(1) << np.arange(bits.size, dtype=np.int64))
        keys.append(packed | np.int64(table << 52))
    return np.stack(keys, axis=1)


def _near(fps: np.ndarray, max_bits: int):
    table = np.bitwise_count(fps[:, None] ^ RANDOM_PIVOTS[None, :]).astype(np.int8)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keep = np.ones((a.size, b.size), bool)
        for pivot in range(table.shape[1]):
            keep &= np.abs(table[a, pivot][:, None] - table[b, pivot][None, :]) <= max_bits
        rows, columns = np.nonzero(keep)
        keep[rows, columns] = np.bitwise_count(fps[a[rows]] ^ fps[b[columns]]) <= max_bits
        return keep

    return near


def fingerprint_links(fps: DataFrame, max_bits: int = 3, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within ``max_bits`` (1 to 10) of each other."""
    def keyed(batches):
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            keys = pivot_keys(fp.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(fp, keys.shape[1]))], ["key", "fp"])

    def link(batches):
        for group in runs(batches, ["key", "part_a", "part_b"]):
            fp = group.column("fp").to_numpy()
            links = forest(fp.size, _near(fp.view(np.uint64), max_bits))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], ["a", "b"])

    rows = fps.select("fp").distinct().mapInArrow(keyed, "key long, fp long")
    return split_groups(rows, "key", "fp", part_rows).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every document; component_id is the smallest doc_id reachable.

    Null and empty texts have fingerprint zero and are linked like any other.
    A repeated doc_id keeps one row per input row. No documents give no rows.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fp")
    labelled = smallest.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = labelled.join(first, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
