"""Bronze to silver: keys, scrape times, latest-sighting deduplication, cleaning.

A posting is sighted on most days it stays listed, so bronze holds many rows
per posting and the board key ``("vacancynet", "")`` alone holds about a
tenth of all rows. Deduplication therefore runs as a top-1-per-key window:
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so
each map task forwards at most one row per posting and the hot key arrives
at its reducer already reduced to one row per map task. The text rules run
after deduplication, on one row per posting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import functions as J
from jobtide.schemas import RAW_RECORD, RAW_VALUES, RECORD_FIELDS, SILVER_COLUMNS, STORED_SILVER

# A posting's winning raw sighting: its key, the raw record, the parsed time.
WINNERS = T.StructType(
    [T.StructField("job_id", T.StringType(), True)]
    + list(RAW_RECORD.fields)
    + [T.StructField("scraped_ts", T.TimestampType(), True)]
)

# Raw payload columns that break ties between sightings with the same time.
TIE_BREAK_COLUMNS = ["title", "company", "location", "job_url", "category", "functional_area_id"]


def latest_first_order(ts: str = "scraped_ts") -> list[Column]:
    """Order that puts the winning sighting first.

    Latest parsed time first with NULL times last, then the raw payload
    ascending with NULLs first, then the raw time text, so the winner is
    deterministic even among exact copies.
    """
    return ([F.col(ts).desc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS]
            + [F.col("scraped_at").asc_nulls_first()])


def with_keys(bronze: DataFrame) -> DataFrame:
    """Add ``job_id`` and the parsed ``scraped_ts`` to raw sightings."""
    return bronze.select(
        J.job_id("source", "source_job_id").alias("job_id"),
        *RECORD_FIELDS,
        J.parse_scraped_at("scraped_at").alias("scraped_ts"),
    )


def keep_latest(keyed: DataFrame, key: str = "job_id", ts: str = "scraped_ts") -> DataFrame:
    """Keep one row per ``key``: the latest sighting by :func:`latest_first_order`."""
    w = Window.partitionBy(key).orderBy(*latest_first_order(ts))
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def dedup_latest(bronze: DataFrame) -> DataFrame:
    """Newest raw sighting of each posting, raw values untouched.

    Columns: ``job_id`` and the nine raw record columns, ``scraped_at`` as
    its original text.
    """
    return keep_latest(with_keys(bronze)).select("job_id", *RECORD_FIELDS)


def clean_and_normalize(df: DataFrame, compat: bool = False) -> DataFrame:
    """Trim title, company and location; add their normalized forms.

    Expects the trimmed raw columns to be named as in bronze. Trimming
    removes U+0020 spaces only; the normalized columns follow the text rules
    in :mod:`jobtide.functions.text`.
    """
    return (df
            .withColumns({
                "title": J.trim_spaces("title"),
                "company": J.trim_spaces("company"),
                "location": J.trim_spaces("location"),
            })
            .withColumns({
                "title_normalized": J.normalize_title("title", compat=compat),
                "company_normalized": J.normalize_company("company", compat=compat),
                "district": J.extract_district("location"),
            }))


def _clock(now) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, (dt.datetime, dt.date)):
        now = now.isoformat()
    return F.lit(now).cast("timestamp")


def build_silver(bronze: DataFrame, date: str | None = None, now=None,
                 compat: bool = False) -> DataFrame:
    """Silver postings: one row per ``job_id``, its latest sighting, cleaned.

    ``date`` keeps only bronze rows of that ``_ingestion_date`` (a partition
    filter when bronze is read from partitioned storage). ``now`` fixes
    ``processed_at``; by default it is the query's clock time.
    """
    if date is not None:
        bronze = bronze.filter(F.col("_ingestion_date") == F.lit(date))
    winners = keep_latest(with_keys(bronze))
    return silver_from_winners(winners, now=now, compat=compat)


def silver_from_winners(winners: DataFrame, now=None, compat: bool = False) -> DataFrame:
    """Project deduplicated, keyed sightings into the silver shape."""
    cleaned = clean_and_normalize(winners, compat=compat)
    return cleaned.select(
        *[c for c in SILVER_COLUMNS if c not in ("scraped_at", "processed_at")],
        F.col("scraped_ts").alias("scraped_at"),
        _clock(now).alias("processed_at"),
    ).select(*SILVER_COLUMNS)


def stored_silver(winners: DataFrame, now=None) -> DataFrame:
    """Silver rows as stored: each with the ``raw`` values of the sighting it was made from."""
    cleaned = clean_and_normalize(winners.withColumn("raw", F.struct(*RAW_VALUES)))
    return cleaned.withColumns({"scraped_at": F.col("scraped_ts"), "processed_at": _clock(now)}).select(*STORED_SILVER.names)


def latest_stored(stored: DataFrame) -> DataFrame:
    """Of stored rows of the same posting, the one made from the winning sighting; of equal ones, the first processed."""
    ties = [F.col(f"raw.{c}" if c in RAW_VALUES else c).asc_nulls_first() for c in [*TIE_BREAK_COLUMNS, "scraped_at"]]
    w = Window.partitionBy("job_id").orderBy(F.col("scraped_at").desc_nulls_last(), *ties, "processed_at")
    return stored.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def winners_of(stored: DataFrame) -> DataFrame:
    """The winning raw sightings that stored silver rows were made from."""
    raw = {name: F.col(f"raw.{name}") for name in RAW_VALUES}
    return stored.select("job_id", *[raw.get(name, F.col(name)).alias(name) for name in RECORD_FIELDS],
                         F.col("scraped_at").alias("scraped_ts"))
