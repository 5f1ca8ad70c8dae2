"""Passages that repeat across documents, found by paragraph MinHash banding.

Texts are cut into short paragraphs, at ends of sentences and lines if there are
any nearby. Where a cut falls depends on the ``REACH`` words on each side alone,
so a passage copied into the middle of another text is cut there as in its
source, with or without punctuation. Then:

1. Paragraphs get MinHash bands over five-word shingles, tuned so that nearly
   every pair at the similarity threshold shares a band.
2. Paragraphs that share a band with another are candidates; only these are
   kept with their shingles, picked by a Bloom filter of fixed size.
3. Candidates of a band are verified by exact Jaccard similarity, and verified
   links are clustered into connected components.
4. The first paragraph of a component (by document and place) stays. Runs of
   later ones are compared with it word by word beyond their ends, and joined
   across changed words while the whole passage keeps the similarity. What
   reaches ``min_run`` words is a repeated passage; shorter runs, such as a
   licence line, are left alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.bloom import build_filter, may_hold
from jobtide.llm.components import components
from jobtide.llm.groups import forest, join_hot, runs, split_groups
from jobtide.llm.store import stored, text_batches
from jobtide.llm.wordspans import mix, span_hash, split_words

SHINGLE = 5
#: A cut is the best place for one among so many words on each side; paragraphs have more words than this.
REACH = 4
#: Blocks of the candidate filter: at most 64 MB on each worker.
MAX_BLOCKS = 1 << 23
PART_ROWS = 256
#: Words on either side by which the ends of a run are compared.
AROUND = 32


def tune_bands(similarity: float, recall: float, max_bands: int = 4) -> tuple[int, int]:
    """(bands, rows a band): the most selective bands that find a pair of this similarity with this chance."""
    best = (max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity))), 1)
    for rows in range(2, 9):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands <= max_bands:
            best = (bands, rows)
    return best


class Paragraphs:
    """The paragraphs of several texts as arrays; ``start`` and ``end`` count characters in the text."""

    def __init__(self, texts: list[str]):
        words = split_words(texts)
        n = words.hash.size
        stop = np.isin(words.data[words.end - 1], np.frombuffer(b".!?:;", np.uint8))
        lines = np.concatenate(([0], np.cumsum(words.data == 10)))
        text_end = np.ones(n, bool)
        if n:
            stop[:-1] |= lines[words.start[1:]] != lines[words.end[:-1]]
            text_end[:-1] = words.text[1:] != words.text[:-1]
        # The lowest rank around is the cut. Ranks come from two words, as single ones recur too often.
        rank = words.hash.copy()
        rank[1:] += words.hash[:-1] * np.uint64(3)
        rank = mix(rank) >> np.where(stop, 32, 0).astype(np.uint64)
        cut = np.ones(n, bool)
        for step in range(1, REACH + 1):
            near = words.text[step:] == words.text[:-step]
            lower = rank[step:] < rank[:-step]
            cut[:-step] &= near & ~lower
            cut[step:] &= near & lower
            cut[:step] = cut[max(n - step, 0):] = False
        self.last = np.flatnonzero(cut | text_end)
        self.first = np.concatenate(([0], self.last[:-1] + 1)) if n else np.zeros(0, int)
        self.words = self.last - self.first + 1
        self.text = words.text[self.first]
        self.number = np.arange(self.first.size) - np.searchsorted(self.text, self.text)
        self.content = span_hash(words.hash, self.first, self.last + 1).view(np.int64)
        characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        origin = characters[words.text_start[self.text]]
        self.start = characters[words.start[self.first]] - origin
        self.end = characters[words.end[self.last]] - origin
        self.at = self.first - np.searchsorted(words.text, self.text)  # words before it in its text
        self.word = (words.hash.astype(np.uint32) | 1, words.text, characters[words.start], characters[words.end])

        # Shingles: all runs of five words, or the whole paragraph if it is shorter.
        self.shingle_count = np.maximum(self.words - SHINGLE + 1, 1)
        self.shingle_from = np.cumsum(self.shingle_count) - self.shingle_count
        self.all_words = words.hash

    @cached_property
    def shingles(self) -> np.ndarray:
        place = (np.arange(self.shingle_count.sum()) - np.repeat(self.shingle_from, self.shingle_count)
                 + np.repeat(self.first, self.shingle_count))
        ends = np.repeat(self.last + 1, self.shingle_count)
        return span_hash(self.all_words, place, np.minimum(place + SHINGLE, ends))

    def around(self, which: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The words before (``side`` 0) or behind (1) some paragraphs, nearest first, a row for each: hashes, and how many
        characters lie between a paragraph and the far end of each word. Beyond the text, hashes are 0."""
        hashes, text, start, end = self.word
        edge = (self.last if side else self.first)[which, None]
        place = edge + np.arange(1, AROUND + 1) * (1 if side else -1)
        inside = np.clip(place, 0, max(hashes.size - 1, 0))
        there = (place == inside) & (text[inside] == self.text[which, None])
        far = end[inside] - end[edge] if side else start[edge] - start[inside]
        return np.where(there, hashes[inside], 0).astype(np.uint32), np.where(there, far, 0).astype(np.uint32)

    def bands(self, bands: int, rows: int) -> np.ndarray:
        """A 64-bit key for each paragraph (row) and band (column)."""
        keys = np.zeros((self.first.size, bands), np.uint64)
        seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)
        for band in range(bands if self.first.size else 0):
            key = np.full(self.first.size, band, np.uint64)
            for seed in seeds[band]:
                key = mix(key + np.minimum.reduceat(mix(self.shingles ^ seed), self.shingle_from))
            keys[:, band] = key
        return keys.view(np.int64)


def _banded(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(key, content) for each band of each distinct paragraph in small batches, twice if it recurs in its batch."""
    def run(batches):
        for _, texts in text_batches(batches):
            found = Paragraphs(texts)
            content, at, copies = np.unique(found.content, return_index=True, return_counts=True)
            times = np.minimum(copies, 2)
            keys = found.bands(bands, rows)[np.repeat(at, times)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(content, times * bands))], ["key", "content"])

    return docs.select("text").mapInArrow(run, "key long, content long")


def _shared(batches):
    """Rows of keys that occur more than once, from rows sorted by key. A row at a batch's end may come twice."""
    held = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            key = table["key"].to_numpy()
            same = np.concatenate(([False], key[1:] == key[:-1], [False]))
            yield from table.filter(pa.array(same[1:] | same[:-1])).to_batches()
            held = table.slice(table.num_rows - 1).to_batches()


def _candidates(docs: DataFrame, contents: DataFrame) -> DataFrame:
    """Every paragraph of ``docs`` whose content is (or, rarely, may be) in ``contents``."""
    n = contents.count()
    blocks = min(MAX_BLOCKS, 1 << max(10, (n // 4).bit_length()))
    filled = docs.sparkSession.sparkContext.broadcast(build_filter(contents, F.col("content"), blocks))

    def run(batches):
        for batch, texts in text_batches(batches):
            found = Paragraphs(texts)
            keep = np.flatnonzero(may_hold(filled.value, found.content))
            counts = found.shingle_count[keep]
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            place = np.arange(counts.sum()) + np.repeat(found.shingle_from[keep] - offsets[:-1], counts)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.shingles[place].view(np.int64)))
            ids = batch.column("doc_id").take(pa.array(found.text[keep]))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c[keep].astype(np.int64)) for c in
                        (found.number, found.at, found.start, found.end, found.words, found.content)), shingles],
                ["doc_id", "number", "at", "start", "end", "words", "content", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, number long, at long, start long, end long, words long, content long, shingles array<long>")


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(place, near, far): the words on one side of the ``wanted`` paragraphs (``doc_id``, ``number``, ``side``), and of few others."""
    key = F.shiftleft("doc_id", 18).bitwiseXOR(F.col("number") * 2 + F.col("side"))
    blocks = min(MAX_BLOCKS, 1 << max(10, (wanted.count() // 4).bit_length()))
    filled = docs.sparkSession.sparkContext.broadcast(build_filter(wanted, key, blocks))

    def run(batches):
        for batch, texts in text_batches(batches):
            found = Paragraphs(texts)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[found.text].astype(np.int64)
            for side in (0, 1):
                keep = np.flatnonzero(may_hold(filled.value, (ids << 18) ^ (found.number * 2 + side)))
                near, far = found.around(keep, side)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[keep]), pa.array(found.number[keep].astype(np.int64)), pa.array(np.full(keep.size, side, np.int32)),
                     *(pa.array([row.tobytes() for row in words], pa.binary()) for words in (near, far))],
                    ["doc_id", "number", "side", "near", "far"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, number long, side int, near binary, far binary")
            .select(F.struct("doc_id", "number", "side").alias("place"), "near", "far"))


def _verify(similarity: float):
    def run(batches):
        for group in runs(batches, ["key", "part_a", "part_b"]):
            content, sets = group["content"].to_numpy(), group["shingles"].combine_chunks()
            flat = sets.flatten().to_numpy()
            owner = np.repeat(np.arange(len(content)), sets.value_lengths().to_numpy())
            names, name = np.unique(flat, return_inverse=True)
            holds = np.zeros((len(content), names.size), np.float32)
            holds[owner, name] = 1
            sizes = holds.sum(axis=1)

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                both = holds[a] @ holds[b].T
                return both >= similarity * (sizes[a][:, None] + sizes[b][None, :] - both)

            links = forest(len(content), near)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(content[a]), pa.array(content[b])], ["a", "b"])

    return run


def equal_words(mine: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words next to two paragraphs are the same, and how many there are up to the end of what is the same again
    behind one changed, added or missing word. That part must have at least four words, or the second number is 0.

    Each row holds the words beside a paragraph, nearest first, and 0 beyond its text.
    """
    def same(skip: np.ndarray, skip_kept: np.ndarray) -> np.ndarray:
        a, b = (s[:, None] + np.arange(AROUND + 1) for s in (skip, skip_kept))
        x, y = (np.take_along_axis(w, np.minimum(at, AROUND - 1), 1) for w, at in ((mine, a), (kept, b)))
        return np.argmin((np.maximum(a, b) < AROUND) & (x == y) & (x != 0), axis=1)

    none = np.zeros(len(mine), int)
    exact = same(none, none)
    again = np.max([same(exact + i, exact + j) * 2 + i for i, j in ((1, 1), (1, 0), (0, 1))], axis=0)
    return exact, np.where(again // 2 > 3, exact + again % 2 + again // 2, 0)


def _beside(batches):
    """For each end of a run, how far the kept copy's words go on: exactly, and up to one change, in words and characters."""
    for batch in batches:
        near, kept, far = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, AROUND)
                           for c in ("near", "kept_near", "far"))
        exact, changed = equal_words(near, kept)
        exact = np.minimum(exact, batch.column("most").to_numpy())
        changed = np.where(batch.column("other_text").to_numpy(zero_copy_only=False), changed, 0)
        columns = [batch.column(c) for c in ("doc_id", "run", "side")]
        for words in (exact, changed):
            characters = np.where(words > 0, far[np.arange(len(far)), np.maximum(words - 1, 0)], 0)
            columns += [pa.array(words.astype(np.int64)), pa.array(characters.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "side", "more", "more_far", "changed", "changed_far"])


@dataclass
class Run:
    """Words ``first`` to ``last`` of a text, characters ``start`` to ``end``, and where the same words are kept."""
    first: int
    last: int
    start: int
    end: int
    kept: tuple[int, int]  # the document and word at which the first paragraph's copy begins
    kept_end: tuple[int, int]
    documents: set[int]
    reach: list[tuple[int, int] | None]  # word and character up to which each end goes on behind one changed word
    changed: int = 0  # shingles that differ, at most

    def joined(self, later: Run, changed: int = 0) -> Run:
        """This run up to the end of one that follows or overlaps."""
        return Run(self.first, max(self.last, later.last), self.start, max(self.end, later.end), self.kept, later.kept_end,
                   self.documents | later.documents, [self.reach[0], later.reach[1]], self.changed + later.changed + changed)


def _run(row: dict) -> Run:
    """A run of repeated paragraphs with the equal words beyond its ends."""
    head, tail, before, behind = row["head"], row["tail"], row[0], row[1]
    last = tail["at"] + tail["words"]
    return Run(head["at"] - before["more"], last + behind["more"], head["start"] - before["more_far"], tail["end"] + behind["more_far"],
               (head["kept_doc"], head["kept_at"] - before["more"]),
               (tail["kept_doc"], tail["kept_at"] + tail["kept_words"] + behind["more"]), set(row["documents"]),
               [(head["at"] - before["changed"], head["start"] - before["changed_far"]) if before["changed"] else None,
                (last + behind["changed"], tail["end"] + behind["changed_far"]) if behind["changed"] else None])


def join_runs(runs_in_order: list[Run], similarity: float) -> list[Run]:
    """Passages of one document from its runs of repeated paragraphs.

    Two runs that are kept in one document become one passage if, with all words between them counted as
    changed, its Jaccard similarity to what is kept is still reached. So do words behind a single changed one.
    """
    def alike(size: int, changed: int) -> bool:
        shingles = size - SHINGLE + 1
        return shingles - changed >= similarity * (shingles + changed)

    exact: list[Run] = []
    for run in runs_in_order:
        if exact and run.first <= exact[-1].last:
            exact[-1] = exact[-1].joined(run)
        else:
            exact.append(run)
    found: list[Run] = []
    for run in exact:
        if found and run.kept[0] == found[-1].kept_end[0] and run.kept[1] >= found[-1].kept_end[1]:
            gap = max(run.first - found[-1].last, run.kept[1] - found[-1].kept_end[1])
            both = found[-1].joined(run, gap + SHINGLE - 1)
            if alike(both.last - both.first, both.changed):
                found[-1] = both
                continue
        found.append(run)
    for i, run in enumerate(found):
        before, behind = run.reach
        if before:
            beyond = run.first - before[0]
            if 0 < beyond <= run.first - (found[i - 1].last if i else 0) and alike(run.last - before[0], run.changed + SHINGLE):
                run.first, run.start = before
                run.changed += SHINGLE
        if behind:
            beyond = behind[0] - run.last
            free = found[i + 1].first - run.last if i + 1 < len(found) else beyond
            if 0 < beyond <= free and alike(behind[0] - run.first, run.changed + SHINGLE):
                run.last, run.end = behind
                run.changed += SHINGLE
    return found


def repeated_passages(docs: DataFrame, similarity: float = 0.8, recall: float = 0.98,
                      min_run: int = 20) -> DataFrame:
    """(doc_id, start, end, words, kept_doc_ids): passages that stand in an earlier place too, up to a few changed words.

    ``start`` and ``end`` count characters of the text, ``kept_doc_ids`` lists
    the documents with the first copies of its paragraphs. Paragraphs and passages are
    compared by their five-word shingles. Null and empty texts and texts without a doc_id have no
    passages; documents that share a doc_id are taken for one text.
    """
    docs = docs.filter("doc_id is not null")
    shared = stored(_banded(docs, *tune_bands(similarity, recall)).repartition("key").sortWithinPartitions("key")
                    .mapInArrow(_shared, "key long, content long").distinct(), "bands")
    found = stored(_candidates(docs, shared.select("content").distinct()), "paragraphs")

    contents = stored(found.groupBy("content").agg(F.any_value("shingles").alias("shingles"),
                                                   F.min(F.struct("doc_id", "number", "at", "words")).alias("first")), "contents")
    groups = split_groups(shared, "key", "content", PART_ROWS).join(contents.select("content", "shingles"), "content")
    keys = ["key", "part_a", "part_b"]
    links = groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verify(similarity), "a long, b long")
    clustered = (contents.select("content", "first").join(components(links).withColumnRenamed("node", "content"), "content", "left")
                 .withColumn("component", F.coalesce("component", "content")))
    names = {"doc_id": "kept_doc", "number": "kept_number", "at": "kept_at", "words": "kept_words"}
    firsts = (clustered.groupBy("component").agg(F.min("first").alias("first"))
              .select("component", *[F.col(f"first.{c}").alias(name) for c, name in names.items()]))
    copies = join_hot(clustered.select("content", "component"), firsts, "component").drop("component")
    later = (join_hot(found.drop("shingles"), copies, "content").drop("content")
             .filter("doc_id != kept_doc or number != kept_number"))

    # Neighbouring paragraphs form a run. From here on only its first and last one matter.
    rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("number"))
    whole = F.struct("number", "at", "start", "end", "words", *names.values())
    repeats = stored(later.withColumn("run", F.col("number") - rank).groupBy("doc_id", "run").agg(
        F.min(whole).alias("head"), F.max(whole).alias("tail"), F.collect_set("kept_doc").alias("documents")), "repeats")

    # What surrounds the ends of runs is compared with what surrounds the kept copies.
    def end_of_run(side: int, row: str) -> DataFrame:
        other_text = F.col(f"{row}.kept_doc") != F.col("doc_id")
        apart = F.greatest(F.expr(f"{row}.at - {row}.kept_at - {row}.kept_words"), F.lit(0))  # from a copy in the same text
        return repeats.select(
            "doc_id", "run", F.lit(side).alias("side"), other_text.alias("other_text"),
            (F.lit(AROUND) if side else F.when(other_text, AROUND).otherwise(apart)).cast("long").alias("most"),
            F.struct("doc_id", F.col(f"{row}.number").alias("number"), F.lit(side).alias("side")).alias("place"),
            F.struct(F.col(f"{row}.kept_doc").alias("doc_id"), F.col(f"{row}.kept_number").alias("number"), F.lit(side).alias("side")).alias("copy"))

    ends = end_of_run(0, "head").union(end_of_run(1, "tail"))
    around = stored(_surroundings(docs, ends.select("place.*").union(ends.select("copy.*")).distinct()), "surroundings")
    kept = around.select(F.col("place").alias("copy"), F.col("near").alias("kept_near")).dropDuplicates(["copy"])
    beside = join_hot(ends, kept, "copy").drop("copy").join(around.dropDuplicates(["place"]), "place").mapInArrow(
        _beside, "doc_id long, run long, side int, more long, more_far long, changed long, changed_far long")
    rows = repeats.unionByName(beside, allowMissingColumns=True)

    def passages(batches):
        for group in runs(batches, ["doc_id"]):
            by_run: dict[int, dict] = {}
            for row in group.to_pylist():  # a run, or what is beside one of its ends
                place = by_run.setdefault(row["run"], {})
                if row["side"] is None:
                    place.update(row)
                else:
                    place[row["side"]] = row
            joined = [r for r in join_runs([_run(row) for row in by_run.values()], similarity) if r.last - r.first >= min_run]
            if joined:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group["doc_id"][0].as_py()] * len(joined)), pa.array([r.start for r in joined]),
                     pa.array([r.end for r in joined]), pa.array([r.last - r.first for r in joined]),
                     pa.array([sorted(r.documents) for r in joined])], ["doc_id", "start", "end", "words", "kept_doc_ids"])

    return rows.repartition("doc_id").sortWithinPartitions("doc_id", "run").mapInArrow(
        passages, "doc_id long, start long, end long, words long, kept_doc_ids array<long>")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given character ranges cut out of ``text`` and ``n_chars`` counted anew; all columns stay."""
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    # What stays lies between the end of one cut and the start of the next.
    text = F.col("doc.text")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.length(text).cast("long")))
    left = F.array_join(F.transform(F.arrays_zip(begins.alias("b"), ends.alias("e")), lambda x: F.substring(
        text, (x["b"] + 1).cast("int"), (x["e"] - x["b"]).cast("int"))), "")
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(cuts, F.col("doc.doc_id") == F.col("doc_id"), "left")
    changed = {"text": left, "n_chars": F.length(left).cast("long")}
    return joined.select(*[(F.when(F.col("cuts").isNull(), F.col("doc")[c]).otherwise(changed[c]) if c in changed
                            else F.col("doc")[c]).alias(c) for c in docs.columns])
