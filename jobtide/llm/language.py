"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes, counted on a
bounded sample of labelled texts and then frozen. A byte's probability comes
from the longest context its language has seen; where that context has not
seen the byte, an escape probability (one count for each distinct byte seen)
passes to the next shorter context, without the bytes already ruled out. A
text is scored by the exact length, in bits, of its code under each language,
and the shortest code wins.

As the statistics do not change while scoring, all conditional code lengths
are laid out in one table: a text costs one lookup a byte for all languages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.store import drop_kept, slices

UNKNOWN = "und"
ORDER = 3
#: What stands before a text.
START = b"\n" * ORDER
LETTER = regex.compile(r"\p{L}")


def _windows(data: np.ndarray) -> np.ndarray:
    """Each byte after the first three, packed behind its three predecessors."""
    d = data.astype(np.uint32)
    return (d[:-3] << 24) | (d[1:-2] << 16) | (d[2:-1] << 8) | d[3:]


class ContextTrees:
    """Frozen statistics of all languages, from counts of four-byte windows: (language, window, n) arrays."""

    def __init__(self, language: np.ndarray, window: np.ndarray, n: np.ndarray):
        self.languages = sorted(set(language.tolist()))
        own = np.searchsorted(self.languages, language)
        seen = np.unique(np.concatenate([window >> 24, (window >> 16) & 255, (window >> 8) & 255, window & 255]))
        self.width = seen.size + 1  # the last symbol stands for every byte never seen
        self.symbol = np.full(256, seen.size, np.int64)
        self.symbol[seen] = np.arange(seen.size)
        shape = (len(self.languages), self.width)
        many = np.ones(self.width)
        many[-1] = 256 - seen.size

        symbols = [self.symbol[(window >> s) & 255] for s in (24, 16, 8, 0)]
        tables = [np.full((1, *shape), 1 / 256)]
        contexts = np.zeros(1, np.int64)
        rows = np.zeros(self.width ** ORDER, np.int32)
        total = 0
        for order in range(ORDER + 1):
            context = np.zeros(window.size, np.int64)
            for s in symbols[ORDER - order:ORDER]:
                context = context * self.width + s
            found, at = np.unique(context, return_inverse=True)
            counts = np.zeros((found.size, *shape))
            np.add.at(counts, (at, own, symbols[ORDER]), n)
            shorter = np.searchsorted(contexts, found % self.width ** max(order - 1, 0)) if order else np.zeros(1, int)
            table = self._escape(counts, tables[-1][shorter], many)
            tables.append(table)
            contexts = found
            tail = rows.reshape(-1, self.width ** order)
            tail[:, found] = total + np.arange(found.size)
            total += found.size
        self.rows = rows
        bits = -np.log2(np.concatenate(tables[1:]))
        self.bits = np.ascontiguousarray(bits.transpose(0, 2, 1).reshape(-1, len(self.languages)), np.float32)

    @staticmethod
    def _escape(counts: np.ndarray, lower: np.ndarray, many: np.ndarray) -> np.ndarray:
        total = counts.sum(axis=2, keepdims=True)
        kinds = (counts > 0).sum(axis=2, keepdims=True)
        rest = (np.where(counts > 0, 0, lower) * many).sum(axis=2, keepdims=True)
        escaped = kinds / np.maximum(total + kinds, 1) * lower / np.maximum(rest, 1e-300)
        return np.where(total == 0, lower, np.where(counts > 0, counts / np.maximum(total + kinds, 1), escaped))

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text (a row) under each language (a column)."""
        encoded = [START + t.encode() for t in texts]
        symbols = self.symbol[np.frombuffer(b"".join(encoded), np.uint8)]
        context = (symbols[:-3] * self.width + symbols[1:-2]) * self.width + symbols[2:-1]
        cost = self.bits[self.rows[context].astype(np.int64) * self.width + symbols[3:]]
        ends = np.cumsum([len(e) for e in encoded])
        sums = np.zeros((len(texts), len(self.languages)))
        for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
            sums[i] = cost[a:b - ORDER].sum(axis=0, dtype=np.float64)
        return sums


def train(labelled: DataFrame, texts_per_language: int = 500) -> ContextTrees | None:
    """Context trees from at most ``texts_per_language`` texts of each language; None without any.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or
    language are not used. Which texts are taken is fixed by a hash of their id.
    """
    usable = labelled.filter("text is not null and lang is not null").select("doc_id", "lang", "text")
    # A share of the texts that holds enough of each language: a common one is never brought together. The trees
    # hold every language anyway, so one row for each may be broadcast.
    sizes = usable.groupBy("lang").agg((3 * texts_per_language / F.count(F.lit(1))).alias("share"))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    some = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").filter(lot <= F.col("share"))
    order = Window.partitionBy("lang").orderBy(lot, "doc_id")
    chosen = (some.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= texts_per_language)
              .select("doc_id").distinct())

    def count(batches):
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                window, n = np.unique(_windows(np.frombuffer(START + text.encode(), np.uint8)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()),
                                                  pa.array(window.astype(np.int64)), pa.array(n)],
                                                 ["lang", "window", "n"])

    # The chosen ids are at most texts_per_language for each language, so they are safe to broadcast.
    counts = (usable.join(F.broadcast(chosen), "doc_id").select("lang", "text")
              .mapInArrow(count, "lang string, window long, n long")
              .groupBy("lang", "window").agg(F.sum("n").alias("n")).orderBy("lang", "window").toArrow())
    if not counts.num_rows:
        return None
    return ContextTrees(np.array(counts["lang"].to_pylist()), counts["window"].to_numpy(), counts["n"].to_numpy())


def language_of(spark: SparkSession, trees: ContextTrees | None):
    """A column function from a text to (lang_pred, score), see :func:`identify`."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def judge(text: pd.Series) -> pd.DataFrame:
        drop_kept()
        model, parts = shared.value, []
        for texts in slices([t or "" for t in text]):
            if model is None:
                parts.append(([UNKNOWN] * len(texts), [0.0] * len(texts)))
                continue
            bits = model.code_lengths(texts)
            least = bits.min(axis=1, keepdims=True)
            share = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
            known = [LETTER.search(t) is not None for t in texts]
            parts.append(([model.languages[i] if k else UNKNOWN for i, k in zip(bits.argmin(axis=1), known)],
                          np.where(known, share, 0.0)))
        return pd.DataFrame({"lang_pred": [n for names, _ in parts for n in names],
                             "score": [float(s) for _, scores in parts for s in scores]})

    return judge.asNondeterministic()  # so that a later filter does not run it twice


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every document.

    ``score`` is the probability of the language given the text, if all were
    equally likely before. Null texts and texts without a letter are ``und``
    with score 0, as is everything when there are no trees. Equal codes go to
    the first language in alphabetical order.
    """
    judge = language_of(docs.sparkSession, trees)
    return docs.select("doc_id", judge("text").alias("found")).select("doc_id", "found.lang_pred", "found.score")
