"""Byte-level BPE as a streaming transducer, and decoding as a state machine.

Whether two neighbouring symbols merge can depend on text to their right: the
right symbol may be taken earlier by its own right neighbour, whose fate may
depend on the next, and so on. Along such a chain each merge has a better rank
than the one before it, so chains are finite, and the longest one that the
merge list allows (:attr:`Codec.lookahead`, in bytes) is all a token ever has
to wait for. The encoder keeps a window of the text, emits each token once its
end lies that far from the end of the window, and continues behind it; memory
does not grow with the length of a word.

Special tokens of the tokenizer file are recognised in the text and have their
own ids, as the tokenizers library treats them when encoding.
"""

from __future__ import annotations

import codecs
import heapq
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.store import kept_by_worker, text_batches

#: How byte-level BPE splits text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts are split this many characters at a time, at a place where every split ends.
SLICE = 1 << 16
CUT = regex.compile(r"(?<=\S)\s")
#: Words whose tokens a worker remembers, and the longest of them, in characters.
CACHED_WORDS, CACHED_LENGTH = 1_500_000, 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merges:
    """A merge list: the rank of each pair of symbols, and the symbol it becomes."""

    def __init__(self, pairs: Iterable[tuple[int, int, int]]):
        self.rank: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for left, right, made in pairs:
            self.rank.setdefault((left, right), len(self.made))
            self.made.append(made)

    def apply(self, ids: list[int]) -> list[int]:
        """All merges of a run of symbols, best rank first and from the left; ``ids`` is used up."""
        rank, made, never = self.rank.get, self.made, len(self.made)
        if len(ids) > 64:
            return self._apply_long(ids)
        found = [rank(pair, never) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != never:
            i = found.index(best)
            ids[i] = made[best]
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(found):
                found[i] = rank((ids[i], ids[i + 1]), never)
        return ids

    def _apply_long(self, ids: list[int]) -> list[int]:
        rank, n = self.rank, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rank]
        heapq.heapify(queue)
        while queue:
            best, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = self.made[best], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n and (pair := (ids[left], ids[right])) in rank:
                    heapq.heappush(queue, (rank[pair], left, *pair))
        return [i for i in ids if i >= 0]


class Codec:
    """Encoder and decoder of one tokenizer file (the JSON text of a byte-level BPE tokenizer)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        vocab = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in symbols for c in token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.start = [vocab.get(bytes([b])) for b in range(256)]
        self.bytes_of = {i: token for token, i in vocab.items()}
        parts = ([bytes(symbols[c] for c in part) for part in pair] for pair in merges)
        self.merges = Merges((vocab[a], vocab[b], vocab[a + b]) for a, b in parts)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.lookahead = self._sufficient_lookahead()
        self.cache: dict[str, bytes] = {}

    def _sufficient_lookahead(self) -> int:
        """The longest stretch, in bytes, over which a change in the text can still move a token boundary.

        A merge (x, y) can be upset by an earlier merge (s, ...) of any symbol
        s that y may begin with while it is being built. Walking the merges in
        rank order, the reach of each is the length of x plus the furthest
        reach of those.
        """
        first: dict[int, int] = {}
        furthest: dict[int, int] = {}
        most = 0
        for (x, y), rank in self.merges.rank.items():
            made = self.merges.made[rank]
            first.setdefault(made, x)
            reach, begins = 0, y
            while begins is not None:
                reach = max(reach, furthest.get(begins, 0))
                begins = first.get(begins)
            reach += len(self.bytes_of[x])
            furthest[x] = max(furthest.get(x, 0), reach)
            most = max(most, reach)
        return most + max(map(len, self.bytes_of.values()))

    def _merge(self, data: bytes) -> list[int]:
        start = self.start
        return self.merges.apply([start[b] for b in data])

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one word that arrives in chunks, each as soon as it is stable."""
        window = b""
        for chunk in chunks:
            window += chunk
            if len(window) <= 2 * self.lookahead:
                continue
            done = 0
            for token in self._merge(window):
                if done + len(self.bytes_of[token]) > len(window) - self.lookahead:
                    break
                yield token
                done += len(self.bytes_of[token])
            window = window[done:]
        yield from self._merge(window)

    def _word(self, word: str) -> bytes:
        data = word.encode()
        step = 2 * self.lookahead  # a whole word, nearly always
        ids = array("I", self.stream(data[i:i + step] for i in range(0, len(data), step))).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = ids
        return ids

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text as little-endian 32-bit integers, a slice of the text at a time."""
        parts = self.find_special.split(text) if self.find_special else [text]
        for part in parts:
            if part in self.special:
                yield np.array([self.special[part]], "<u4").tobytes()
                continue
            at = 0
            while at < len(part):
                cut = CUT.search(part, at + SLICE) if at + SLICE < len(part) else None
                end = cut.start() if cut else len(part)
                known, word = self.cache.get, self._word
                yield b"".join([known(w) or word(w) for w in SPLIT.findall(part, at, end)])
                at = end

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of ids that arrive in chunks; a character split between chunks waits for its last byte."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.bytes_of
        for chunk in chunks:
            yield machine.decode(b"".join([token.get(i, b"") for i in np.frombuffer(chunk, "<u4").tolist()]))
        yield machine.decode(b"", True)


def codec(tokenizer_json: str) -> Codec:
    """The codec of a tokenizer, built once per worker process."""
    return kept_by_worker(hash(tokenizer_json), lambda: Codec(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids) for every row; a null text reads as empty and has no ids."""
    def run(batches):
        coder = codec(tokenizer_json)
        for batch, texts in text_batches(batches, keep=hash(tokenizer_json)):
            ids = pa.array([np.frombuffer(b"".join(coder.encode(t)), "<u4").astype(np.int32) for t in texts],
                           pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids read as none, ids outside the vocabulary have no text."""
    def run(batches):
        coder = codec(tokenizer_json)
        for batch in batches:
            texts = ["".join(coder.decode([np.array(ids or [], "<u4").tobytes()]))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")
