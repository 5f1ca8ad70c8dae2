"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For each of
``samples`` draws, every weighted word gets a value from gamma and uniform
variates that depend on the word and the draw alone, and the smallest value
wins. Two documents draw the same winner with a probability equal to their
generalised Jaccard similarity (sum of lesser weights over sum of greater
ones), so the share of equal draws estimates it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.store import text_batches
from jobtide.llm.wordspans import mix, split_words

SAMPLES = 64
#: Rows of draws worked on at a time (so few that they stay in the processor's cache), and documents in a task.
SLICE, TASK_ROWS = 1 << 11, 4096


def _draws(terms: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """For each weighted term and draw its value (high 32 bits, in order) and what identifies the sample (low)."""
    draw = mix(np.arange(1, samples + 1, dtype=np.uint64))
    one = mix(terms[:, None] ^ draw[None, :])
    two = mix(one + np.uint64(0x9E3779B97F4A7C15))

    def uniform(bits: np.ndarray, shift: int, width: int) -> np.ndarray:
        part = (bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        return (part.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -width)

    r = -np.log(uniform(one, 40, 23) * uniform(one, 17, 23))
    log_c = np.log(-np.log(uniform(two, 40, 23) * uniform(two, 17, 23)))
    beta = uniform(one, 0, 17)
    t = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
    value = (log_c - r * (t - beta) - r).astype(np.float32).view(np.int32).astype(np.int64)
    ordered = np.where(value < 0, ~value & 0xFFFFFFFF, value | 0x80000000).astype(np.uint64)
    sample = (one + t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (ordered << np.uint64(32)) | sample


def signatures(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """A row of ``samples`` 16-bit draws for each text; texts without words draw zeros only."""
    words = split_words(texts)
    lowest = np.full((len(texts), samples), np.iinfo(np.uint64).max)
    if words.hash.size:
        terms, term = np.unique(words.hash, return_inverse=True)
        pairs, weights = np.unique(words.text * terms.size + term, return_counts=True)
        text, term = np.divmod(pairs, terms.size)
        kinds, kind = np.unique((term << 32) | weights, return_inverse=True)
        table = np.concatenate([_draws(terms[k >> 32], k & 0xFFFFFFFF, samples)
                                for k in np.array_split(kinds, -(-kinds.size // SLICE))])
        for at in range(0, pairs.size, SLICE):
            own = text[at:at + SLICE]
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            part = np.minimum.reduceat(table[kind[at:at + SLICE]], first, axis=0)
            lowest[own[first]] = np.minimum(lowest[own[first]], part)
    return np.where(lowest == np.iinfo(np.uint64).max, 0, lowest & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal draws, row by row: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=-1)


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """(doc_id, fingerprint) for every document, as hexadecimal text; null texts read as empty."""
    def run(batches):
        for batch, texts in text_batches(batches):
            prints = [row.tobytes().hex() for row in signatures(texts, samples)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _beside_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, extra), partitioned so that the row after each document is the next one by doc_id.

    Partitions are ranges of doc_id. Each also holds, marked ``extra``, the
    first document of the following range; the last one holds the first of all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    count, first = docs.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    parts = min(10_000, -(-max(count, 1) // TASK_ROWS))
    places = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", places, 100_000)).first()[0] if places and count else []
    cuts = np.array(sorted(set(found) - {first}), np.int64)

    @F.pandas_udf("int")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, doc_id.to_numpy(), side="right").astype(np.int32))

    own = docs.select("doc_id", "text", F.lit(False).alias("extra"), range_of("doc_id").alias("range"))
    before = F.when(F.col("doc_id") == F.lit(first), F.lit(int(cuts.size))).otherwise(range_of("doc_id") - 1)
    extra = (docs.filter(F.col("doc_id").isin([*cuts.tolist(), first]))
             .select("doc_id", "text", F.lit(True).alias("extra"), before.alias("range")))
    return (own.unionByName(extra).repartitionById(int(cuts.size) + 1, F.col("range"))
            .sortWithinPartitions("range", "extra", "doc_id").drop("range"))


def compare_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last quarter is the next document's beginning.

    The next document is the one with the next larger doc_id; after the last
    comes the first. Null texts read as empty, rows without a doc_id are left
    out. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited copy
    and to the next document).
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(rows: list[tuple[int, str, bool]]) -> pa.RecordBatch | None:
        own = [i for i, row in enumerate(rows[:-1]) if not row[2]]
        texts = [row[1] for row in rows]
        edited = []
        for i in own:
            keep = len(texts[i]) - len(texts[i]) // 4
            edited.append(texts[i][:keep] + texts[i + 1][:len(texts[i]) // 4])
        prints = signatures(texts + edited, samples)
        mine, changed = prints[own], prints[len(texts):]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (
            [rows[i][0] for i in own], [len(texts[i]) for i in own],
            [hashlib.sha256(e.encode()).hexdigest() for e in edited],
            [p.tobytes().hex() for p in mine], [p.tobytes().hex() for p in changed],
            likeness(mine, changed), likeness(mine, prints[[i + 1 for i in own]]))], names) if own else None

    def run(batches):
        held: list[tuple[int, str, bool]] = []
        for batch, texts in text_batches(batches, max_bytes=1 << 20):
            rows = held + list(zip(batch.column("doc_id").to_pylist(), texts, batch.column("extra").to_pylist()))
            if (result := compare(rows)) is not None:
                yield result
            held = rows[-1:]

    return _beside_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
