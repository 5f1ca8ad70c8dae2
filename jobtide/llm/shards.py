"""Sharding by vector bin packing: bytes, tokens and rows balanced together.

Rows of one group (copies of one text, say) go to the same shard. Every group is
a vector of its bytes, tokens and rows. Large vectors are placed first, each in
the shard where the dot product with the capacity left is highest, among those
whose bytes it does not overfill; so bytes end nearly equal.

What is placed is bounded by the number of shards, not by the data:

* A group that holds a noticeable share of a shard is placed by itself. Only so
  many groups can.
* A group beyond a whole shard is split evenly by a hash of its rows.
* The many small groups are dealt by hash into bundles of three sizes. Large
  bundles come early, and small ones fill the gaps at the end.

Sizes are exact sums by groups and bundles; only these few sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.store import stored

SIZES = ["bytes", "tokens", "rows"]
#: A group is placed by itself from this part of a shard on, and a split one has pieces of about a quarter shard.
OWN_PART, PIECES = 1 / 64, 4
#: Bundles of each size; one in sixteen groups goes to the next smaller size.
BUNDLES, FEWER = 2048, 16
#: Rows numbered by one task.
BLOCK_ROWS = 500_000


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every item; ``sizes`` has a row for each with its shares of a shard, the first not to be overfilled."""
    left, chosen = np.ones((shards, sizes.shape[1])), np.zeros(len(sizes), np.int64)
    # Some of the smaller items wait for the end, to fill the gaps that the others leave.
    fill = (sizes[:, 0] <= np.median(sizes[:, 0])) & (np.arange(len(sizes)) % FEWER == 0) if len(sizes) else []
    for item in np.lexsort((np.where(fill, -sizes[:, 0], 0), np.where(fill, 0, -sizes.max(axis=1)))):
        size = sizes[item]
        fits = left[:, 0] >= size[0]
        chosen[item] = shard = np.where(fits, left @ size, -np.inf).argmax() if fits.any() else left[:, 0].argmax()
        left[shard] -= size
    return chosen


def _placed_as_one() -> dict[str, Column]:
    """``item`` and ``piece``: the bundle of a small group, or a large group and one of its ``pieces``."""
    bits = F.pmod(F.xxhash64("group"), F.lit(1 << 40))
    level = F.when(bits % FEWER != 0, 0).when(F.floor(bits / FEWER) % FEWER != 0, 1).otherwise(2)
    small = F.col("pieces").isNull()
    return {"item": F.when(small, F.floor(bits / FEWER ** 2) % BUNDLES + level * BUNDLES).otherwise(F.col("group")),
            "piece": F.when(small, -1).otherwise(F.pmod(F.xxhash64("doc_id", F.lit("piece")), "pieces")).cast("int")}


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16,
                    carried: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, size, tokens, shard, slot) of every document: its shard, and its place there, gapless from 0.

    ``size`` is the text's bytes in UTF-8 plus ``overhead``, ``tokens`` its words. Documents
    with equal texts form a group and stay together unless they hold more bytes, tokens
    or rows than an average shard. ``carried`` names further values to return, computed
    from ``docs``. Null texts read as empty, repeated rows are placed each time, and an
    empty table stays empty.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    named = carried or {}
    kept = stored(docs.select("doc_id", F.xxhash64(text).alias("group"), (F.octet_length(text) + overhead).cast("long").alias("bytes"),
                              F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
                              F.struct(F.lit(True).alias("_"), *[c.alias(n) for n, c in named.items()]).alias("carried")),
                  "document-sizes")
    sums = [F.sum(c).alias(c) for c in SIZES]
    totals = kept.agg(*sums).first()
    average = [max(totals[c] or 0, 1) / shards for c in SIZES]
    part = F.greatest(*[F.col(c) / F.lit(a) for c, a in zip(SIZES, average)])
    # At most shards / OWN_PART groups for each of the three sizes.
    large = stored(kept.groupBy("group").agg(*sums).filter(part >= OWN_PART).select(
        "group", F.when(part > 1, F.ceil(part * PIECES)).otherwise(1).cast("int").alias("pieces")), "large-groups")
    marked = (kept.join(F.broadcast(large), "group", "left").withColumns(_placed_as_one()))
    items = marked.groupBy("item", "piece").agg(*sums).orderBy("item", "piece").collect()
    chosen = place(np.array([[r[c] / a for c, a in zip(SIZES, average)] for r in items]).reshape(-1, len(SIZES)), shards)
    plan = spark.createDataFrame([(r["item"], r["piece"], int(s)) for r, s in zip(items, chosen)],
                                 "item long, piece int, shard int")

    # The rows of a shard are numbered in blocks, each behind the rows of the blocks before it.
    blocks = max(1, -(-(totals["rows"] or 0) // BLOCK_ROWS))
    placed = (marked.join(F.broadcast(plan), ["item", "piece"])
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("size"))
              .select("shard", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "block").orderBy("doc_id")
    return (placed.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "block"])
            .select("doc_id", F.col("bytes").alias("size"), "tokens", *[F.col("carried")[n].alias(n) for n in named],
                    "shard", (F.col("start") + F.col("place")).alias("slot")))
