"""Conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, one for each level. The
passages of every level are normalised and hashed, as are those of each
message's own text: the whole, blocks between other levels, paragraphs, lines
and sentences, so that a reply may quote parts, or answer part by part. The
message quoted at the lowest level is the one replied to. Conversations come
out in reply order and without quotes.

Everything is DataFrame operations. Where many messages have the same text, a
quotation belongs to the nearest one before it. That one is found by a running
maximum over the messages with a passage, in order of time, so a text that many
messages share adds no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.store import stored

#: Passages that hold more than one in ``RARE`` of a sample of rows are spread over ``CELLS`` ranges of messages.
SAMPLE, RARE, CELLS = 200_000, 1000, 256
#: Stands for lines of other levels; counts as white space in messages.
GAP = "\x01"
#: Where the text of one level is cut into blocks, paragraphs, lines and sentences.
BLOCKS, PARTS = GAP, (rf"\n\n+|{GAP}", rf"[\n{GAP}]", rf"(?<=[.!?。！？])[ \n]|\n\n+|{GAP}")
#: A part of a quoted block counts from this many characters, as shorter ones ("Hello,") say little about their source.
MIN_PART = 20


def _lines(text: Column) -> Column:
    """Each line as its quote level, its text without the marks, and that without regard to case and white space."""
    marks = r"^((?:[ \t]*>)*)[ \t]?"
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, marks, 1), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, marks, "").alias("words")))
    return F.transform(lines, lambda x: F.struct(x["level"].alias("level"), x["words"].alias("words"), F.trim(
        F.regexp_replace(F.lower(x["words"]), rf"[\s{GAP}]{{2,}}|[^\S ]|{GAP}", " ")).alias("plain")))


def _levels(lines: Column) -> Column:
    """Each quote level with its normalised lines; a gap stands for every line of another level."""
    return F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), lambda n: F.struct(
        n.alias("level"), F.array_join(F.transform(lines, lambda x: F.when(x["level"] == n, x["plain"])
                                                   .otherwise(GAP)), "\n").alias("text")))


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, rf"[ \n{GAP}]{{2,}}|[\n{GAP}]", " "))


def _passages(levels: Column) -> Column:
    """(level, passage, size) of the text of each level, alone and together with what it quotes itself, and its parts."""
    def cut(text: Column, at: str) -> Column:
        return F.transform(F.split(text, at), _joined)

    def of_level(one: Column) -> Column:
        whole = _joined(one["text"])
        below = F.filter(levels, lambda x: x["level"] == one["level"] + 1)
        quoting = F.transform(below, lambda x: F.concat(whole, F.lit(GAP), _joined(x["text"])))
        parts = F.filter(F.concat(*(cut(one["text"], at) for at in PARTS)),
                         lambda t: (one["level"] == 0) | (F.length(t) >= MIN_PART))
        texts = F.when(whole != "", F.concat(F.array(whole), quoting, cut(one["text"], BLOCKS), parts))
        some = F.filter(F.array_distinct(F.coalesce(texts, F.array().cast("array<string>"))), lambda t: t != "")
        return F.transform(some, lambda t: F.struct(
            one["level"].alias("level"), F.xxhash64(t).alias("passage"), F.length(t).alias("size")))

    return F.flatten(F.transform(levels, of_level))


def _nearest_before(passages: DataFrame) -> DataFrame:
    """(message_id, level, size, parent_id): each quoted passage and the last message before with it as its own text.

    A passage that very many messages share is spread over ranges of messages;
    the last message of each range is then enough to continue from one to the next.
    """
    n = passages.count()
    some = passages.sample(min(1.0, SAMPLE / max(n, 1)), seed=1)
    common = [r.passage for r in some.groupBy("passage").count()
              .filter(F.col("count") > min(n, SAMPLE) / RARE).orderBy(F.desc("count")).limit(RARE).collect()]
    bounds = some.approxQuantile("message_id", [i / CELLS for i in range(1, CELLS)], 0.001) if common else []
    ranges = F.array(*(F.lit(int(b)) for b in sorted(set(bounds)))).cast("array<long>")
    placed = passages.withColumn("cell", F.when(F.col("passage").isin(common), F.size(
        F.filter(ranges, lambda b: b <= F.col("message_id")))).otherwise(0))

    own = F.when(F.col("level") == 0, F.col("message_id"))
    # A message's own text comes after what it quotes, so that it is never its own parent.
    so_far = (Window.partitionBy("passage", "size", "cell").orderBy("message_id", F.desc("level"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = placed.withColumn("near", F.max(own).over(so_far)).filter("level > 0")
    lasts = (placed.filter((F.col("level") == 0) & F.col("passage").isin(common))
             .groupBy("passage", "size", "cell").agg(F.max("message_id").alias("last"))
             .groupBy("passage", "size").agg(F.collect_list("last").alias("lasts")))
    before = F.array_max(F.filter("lasts", lambda x: x < F.col("message_id")))
    return (found.join(F.broadcast(lasts), ["passage", "size"], "left")
            .select("message_id", "level", "size", F.coalesce("near", before).alias("parent_id"))
            .filter("parent_id is not null"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, level, text): each message without quotes, and the message it answers.

    ``messages`` has ``message_id``, which orders messages in time, and
    ``text``. The parent is a message before it whose own text is quoted, whole
    or in part, at the lowest level that has one; null if there is none. Of several, the one
    with the longest passage in common is taken, where what it quotes itself
    counts too, and then the nearest. Null texts read as empty. Rows with a
    null or repeated id count once.
    """
    one = messages.groupBy("message_id").agg(F.min("text").alias("text")).filter("message_id is not null")
    parsed = stored(one.select("message_id", _lines(F.col("text")).alias("lines"))
                    .select("message_id", "lines", _levels(F.col("lines")).alias("levels"))
                    .select("message_id", F.trim(F.array_join(F.transform(F.filter(
                        "lines", lambda x: x["level"] == 0), lambda x: x["words"]), "\n")).alias("text"),
                        _passages(F.col("levels")).alias("passages")), "messages")
    parents = (_nearest_before(parsed.select("message_id", F.inline("passages")))
               .groupBy("message_id").agg(F.min(F.struct("level", -F.col("size"), -F.col("parent_id"), "parent_id"))
                                          .alias("found"))
               .select("message_id", "found.parent_id", "found.level"))
    return parsed.drop("passages").join(parents, "message_id", "left").select(
        "message_id", "parent_id", "level", "text")


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text), every message once, in reply order.

    ``conversation_id`` is the first message of the conversation and ``depth``
    the number of replies between. Rows are sorted by conversation, depth and
    message, so each message follows the one it answers. Chains are followed
    by doubling: the number of joins grows with the logarithm of the depth.
    """
    linked = stored(link_quotations(messages), "replies")
    above = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                          F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    total = -1
    while (now := above.agg(F.sum("depth")).first()[0] or 0) != total:
        total = now
        higher = above.filter("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"),
                                                  F.col("depth").alias("more"))
        above = stored(above.join(higher, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "ancestors")
    return (linked.join(above, "message_id")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
            .orderBy("conversation_id", "depth", "message_id"))
