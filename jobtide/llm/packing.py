"""Packing tokenized documents into fixed-length training sequences.

Documents become pieces of at most ``size`` tokens. Only the histogram of
piece lengths decides the packing, and it has ``size`` entries however large
the corpus is:

1. Patterns of up to three length classes that fill a sequence are enumerated,
   and non-negative least squares fits how often each should be repeated to
   use up the histogram.
2. Repeat counts are rounded down, and each pattern is filled with the longest
   lengths of its classes and, last, the length that leaves the least space.
3. What remains is packed by best fit, longest first.

The resulting plan (lengths per sequence, times repeated) is small, and every
piece finds its place in it from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable
from itertools import count
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobtide.llm.bpe import byte_symbols
from jobtide.llm.store import kept_by_worker, stored, text_batches

#: Width of a length class, in parts of a sequence, when patterns are fitted.
CLASSES = 256
#: Words whose ids a worker remembers.
CACHED_WORDS = 800_000
#: Longer words are encoded anew each time, so that the cache stays small.
CACHED_LENGTH = 100
#: A stop behind anything but a letter or digit, which belongs to the same token run. To the library,
#: the separators U+001C to U+001F are not white space.
GLUED = re.compile(r"[^\w\s][.,]|[_\u0130\x1c-\x1f][.,]")
END = b"\x00\x00\x00\x00"


class Encoder(dict):
    """Ids of whole texts, exactly as the tokenizers library gives them, at one lookup a word.

    For BPE tokenizers with word ends that normalise by NFC, ignore case, drop
    white space and split stops from letters. New words of letters only skip
    the library's normalising and splitting, which would leave them as they are. The mapping holds the
    little-endian 32-bit ids of the words seen so far.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.symbols = {b: c for c, b in byte_symbols().items()}

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = text.replace("\n", " ")
        if is_normalized("NFC", text) and not GLUED.search(text):
            text = text.replace(". ", " . ").replace(", ", " , ")
        return b"".join(map(self.__getitem__, text.split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?")
        if stem != word and stem and stem[-1].lower().isalnum() and is_normalized("NFC", word):
            ids = self[stem] + self[word[len(stem):]]
        elif "A" <= word[:1] <= "Z":
            ids = self[word[0].lower() + word[1:]]
        else:
            ids = array("I", self._library_ids(word)).tobytes()
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def _library_ids(self, word: str) -> list[int]:
        if word.isalpha() and word.islower() and is_normalized("NFC", word):
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
            return [token.id for token in self.model.tokenize(symbols)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int = 2048,
                 content: tuple[str, str, Callable[[np.ndarray], object]] = ("ids", "array<int>", np.asarray)
                 ) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document: its ids and a closing 0, cut every ``size`` tokens.

    A null text reads as empty and gives one piece that holds the closing 0.
    ``content`` names the last of these columns, its type and the function that
    makes it of a piece's ids, for callers that need a digest instead of the ids.
    Two more columns number the pieces for :func:`pack`: ``part`` is the task
    that made a piece, ``nth`` its rank among those of its length in the task.
    """
    name, kind, make = content
    schema = f"doc_id long, piece int, start long, length long, {name} {kind}, part int, nth long"
    kinds = to_arrow_schema(T._parse_datatype_string(schema)).types

    def run(batches):
        encoder = kept_by_worker(hash(tokenizer_json), lambda: Encoder(tokenizer_json))
        part, ranks = TaskContext.get().partitionId(), defaultdict(count)
        for batch, texts in text_batches(batches, keep=hash(tokenizer_json)):
            doc_ids = batch.column("doc_id").to_pylist()
            rows: list[tuple] = []
            for doc_id, text in zip(doc_ids, texts):
                ids = np.frombuffer(encoder.encode(text) + END, "<i4")
                for n, at in enumerate(range(0, ids.size, size)):
                    length = min(size, ids.size - at)
                    rows.append((doc_id, n, at, length, make(ids[at:at + size]), part, next(ranks[length])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", name, "part", "nth"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def patterns(size: int) -> list[tuple[int, ...]]:
    """Sets of one to three length classes (1 to ``size``) that together fill a sequence."""
    pairs = [(a, size - a) for a in range((size + 1) // 2, size)]
    triples = [(a, b, size - a - b) for a in range((size + 2) // 3, size - 1)
               for b in range((size - a + 1) // 2, min(a, size - a - 1) + 1)]
    return [(size,), *pairs, *triples]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method; few entries are positive."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = np.where(active, -np.inf, (b - a @ x) @ a)
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, b.sum()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (fit > 0).all():
                x[:] = 0
                x[chosen] = fit
                break
            down = fit <= 0
            old = x[chosen]
            step = np.min(old[down] / np.maximum(old[down] - fit[down], 1e-300))
            x[chosen] = old + step * (fit - old)
            active[chosen[down & (x[chosen] <= 1e-12)]] = False
            active[chosen[x[chosen] <= 1e-12]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


class _Lengths:
    """Counts of the lengths still to be packed, with the longest length up to a limit."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: n for k, n in counts.items() if n}
        self.order = sorted(self.counts)

    def longest(self, most: int, least: int = 1) -> int | None:
        at = bisect_left(self.order, most + 1) - 1
        return self.order[at] if at >= 0 and self.order[at] >= least else None

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.order.remove(length)


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, times repeated) that hold every piece of the histogram ``counts`` once."""
    width = max(1, -(-size // CLASSES))
    classes = -(-size // width)
    left, plan = _Lengths(counts), []
    histogram = np.zeros(classes)
    for length, n in counts.items():
        histogram[-(-length // width) - 1] += n
    shapes = patterns(classes)
    uses = np.zeros((classes, len(shapes)))
    for column, shape in enumerate(shapes):
        for part in shape:
            uses[part - 1, column] += 1
    repeats = np.floor(nonnegative_least_squares(uses, histogram)).astype(int) if counts else []
    for column in np.flatnonzero(repeats):
        shape, times = shapes[column], int(repeats[column])
        while times:
            room, lengths = size, []
            for i, part in enumerate(shape):
                last = i == len(shape) - 1 and i > 0
                least = 1 if last else (part - 1) * width + 1
                length = left.longest(room if last else min(room, part * width), least)
                if length is None or left.counts[length] <= lengths.count(length):
                    break
                lengths.append(length)
                room -= length
            if len(lengths) < len(shape):
                break
            n = min(times, *(left.counts[k] // lengths.count(k) for k in lengths))
            for k in lengths:
                left.take(k, n)
            plan.append((tuple(lengths), n))
            times -= n
    return plan + _best_fit(left, size)


def _best_fit(left: _Lengths, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what is left, longest first, each into the open sequences with the least room that suffices."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], n: int) -> None:
        room = size - sum(lengths)
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room].append((lengths, n))

    for length in reversed(left.order):
        n = left.counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                if n >= each:
                    put((length,) * each, n // each)
                if n % each:
                    put((length,) * (n % each), 1)
                break
            room = rooms[at]
            lengths, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del rooms[at]
            used = min(n, times)
            if used < times:
                put(lengths, times - used)
            put((*lengths, length), used)
            n -= used
    return [group for room in rooms for group in open_by_room[room]]


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces as :func:`token_pieces` makes them, in place of their numbers.

    All pieces are placed; within a sequence offsets start at 0 and leave no
    gap. Which of several pieces of equal length goes where is arbitrary but
    fixed once computed. No pieces give no rows.
    """
    ranked = stored(pieces, "pieces")
    by_part = ranked.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).persist()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    slots, sequence = defaultdict(list), 0
    for lengths, times in packing_plan(counts, size):
        offset = 0
        for length in lengths:
            slots[length].append((times, sequence, offset))
            offset += length
        sequence += times
    keys, first, base, offsets = [], [], [], []
    for length in sorted(slots):
        rank = 0
        for times, sequence, offset in slots[length]:
            keys.append((length << 44) + rank)
            first.append(rank)
            base.append(sequence)
            offsets.append(offset)
            rank += times
    table = [np.array(x, np.int64) for x in (keys, first, base, offsets)]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first, base, offsets = table
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": base[at] + rank.to_numpy() - first[at], "offset": offsets[at]})

    return (ranked.join(starts, ["length", "part"])
            .withColumn("place", place("length", F.col("nth") + F.col("earlier")))
            .select(*pieces.drop("part", "nth").columns, "place.sequence_id", "place.offset"))
