"""URL lists: allow and block rules for hosts, their subdomains and path prefixes.

A rule is a listed canonical URL: host, then path. Each page URL is taken
apart into every canonical URL that could cover it (host suffixes times path
prefixes). A blocked Bloom filter of the list, of fixed size and so safe to
broadcast, passes the possible hits, and an exact hash join with the list
removes the false ones. The longest rule that remains decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.bloom import build_filter, may_hold

#: Blocks of the filter: 8 MB, good for some millions of rules.
BLOCKS = 1 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the page's path starts with the rule's; of several, the
    longest host and path together wins (then the longer host). ``rule`` is
    null and the verdict is ``default`` where none fits, as for null URLs and
    texts without ``://``. Rules listed twice count once, ``block`` first.
    """
    listed = (rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                           F.length("path").alias("path_length"), "verdict")
              .groupBy("rule", "host_length", "path_length").agg(F.max("verdict").alias("verdict")))
    lengths = [r[0] for r in listed.select("path_length").distinct().collect()]
    filled = pages.sparkSession.sparkContext.broadcast(build_filter(listed, F.xxhash64("rule"), blocks))

    @F.pandas_udf("boolean")
    def possible(key: pd.Series) -> pd.Series:
        return pd.Series(may_hold(filled.value, key.to_numpy(np.int64)))

    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    prefixes = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"),
                        lambda n: n <= F.length("path"))
    covers = (parsed.select("host", "path").distinct()
              .withColumn("suffix", F.explode(suffixes)).withColumn("path_length", F.explode(prefixes))
              .withColumn("rule", F.concat("suffix", F.expr("substring(path, 1, path_length)")))
              .withColumn("host_length", F.length("suffix")))
    hits = covers.filter(possible(F.xxhash64("rule"))).join(listed, ["rule", "host_length", "path_length"])
    order = F.struct(F.length("rule"), "host_length")
    best = hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
