"""What silver's latest-only view leaves out: versions of postings, and adverts listed again.

One board key holds a tenth of all sightings, and a few employers hold many. So
both reports first work within short stretches of time, where every stretch of a
key is a group of its own, and then join the stretches at their borders on a row
or two for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import functions as J
from jobtide.operators.silver import TIE_BREAK_COLUMNS, with_keys

VERSION_COLUMNS = ["job_id", "version", *TIE_BREAK_COLUMNS, "valid_from", "valid_to"]
MICROS_PER_DAY = 86_400_000_000


def posting_history(bronze: DataFrame, stretch_days: int = 14) -> DataFrame:
    """Every version of each posting: its raw values, and the time from which and until which they held.

    A version is an unbroken run of scrape times with equal values, NULL equal to
    NULL; values that return later open a new version. Of rows with the same
    time the one that sorts first counts, as in silver. ``valid_to`` is NULL for a
    posting's last version. Rows without a valid scrape time are left out.

    ``stretch_days`` only decides how the work is split: runs are found within
    stretches of that length, then the first run of a stretch is dropped if it
    goes on from the stretch before.
    """
    timed = with_keys(bronze).select(
        "job_id", F.col("scraped_ts").alias("valid_from"), F.struct(*TIE_BREAK_COLUMNS).alias("state"),
        F.floor(F.unix_micros("scraped_ts") / F.lit(stretch_days * MICROS_PER_DAY)).alias("stretch")).filter("stretch is not null")
    # Sightings are shuffled once: every step within a stretch has the same groups and order.
    sorted_rows = Window.partitionBy("job_id", "stretch").orderBy("valid_from", "state")
    states = (timed.withColumn("previous", F.lag("valid_from").over(sorted_rows))
              .filter("previous is null or previous != valid_from").drop("previous"))
    within = Window.partitionBy("job_id", "stretch").orderBy("valid_from")
    starts = (states.withColumn("before", F.lag(F.struct("state")).over(within))
              .filter(~F.col("before").eqNullSafe(F.struct("state")))
              .withColumns({"number": F.row_number().over(within), "valid_to": F.lead("valid_from").over(within)}))

    # One row for each stretch; whether it opens with a new version, and where the next one after it starts.
    in_order = Window.partitionBy("job_id").orderBy("stretch")
    borders = (starts.groupBy("job_id", "stretch")
               .agg(F.min_by("state", "valid_from").alias("opens"), F.max_by("state", "valid_from").alias("ends"),
                    F.min("valid_from").alias("first"), F.min(F.when(F.col("number") == 2, F.col("valid_from"))).alias("second"),
                    F.count(F.lit(1)).alias("runs"))
               .withColumn("goes_on", F.lag("ends").over(in_order).eqNullSafe(F.col("opens")).cast("int"))
               .withColumn("starts", F.when(F.col("goes_on") == 1, F.col("second")).otherwise(F.col("first")))
               .select("job_id", "stretch", "goes_on",
                       F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("earlier"),
                       F.first("starts", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("next")))
    return (starts.join(borders, ["job_id", "stretch"]).filter("number > goes_on")
            .withColumns({"version": F.col("earlier") + F.col("number") - F.col("goes_on"),
                          "valid_to": F.coalesce("valid_to", "next")})
            .select("job_id", "version", "state.*", "valid_from", "valid_to").select(*VERSION_COLUMNS))


def openings(bronze: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Adverts of one employer and title merged into openings, however often and under whatever id they are listed.

    An opening lasts until its next sighting is more than ``max_gap_days`` times 24
    hours later. ``postings`` counts its distinct board ids. Rows without an
    employer, a title or a valid scrape time are left out; '' is a value.

    Sightings within one stretch as long as the gap always belong together. So
    each posting is reduced to its first and last sighting of a stretch, and only
    stretches are put in order.
    """
    if max_gap_days < 1:
        raise ValueError(f"max_gap_days must be at least 1, got {max_gap_days}")
    gap = max_gap_days * MICROS_PER_DAY
    first_last = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    # Raw texts are grouped first: text rules then run once for all sightings of a posting.
    # Texts that the rules turn into NULL are left out before, and so are rows without a time, by their stretch:
    # both sides of the join below then read the same rows, which are prepared once.
    raw = (with_keys(bronze.filter("trim(company) != '' and trim(title) != ''"))
           .withColumn("stretch", F.floor(F.unix_micros("scraped_ts") / F.lit(gap))).filter("stretch is not null")
           .groupBy("title", "company", "job_id", "stretch")
           .agg(F.min("scraped_ts").alias("first_seen"), F.max("scraped_ts").alias("last_seen")))
    key = ["company_normalized", "title_normalized"]
    # No name is NULL by now. Said so, a join on them needs no test for it, which would run the text rules on every sighting.
    seen = (raw.select(F.coalesce(J.normalize_company(J.trim_spaces("company")), F.lit("")).alias(key[0]),
                       F.coalesce(J.normalize_title(J.trim_spaces("title")), F.lit("")).alias(key[1]),
                       "job_id", "stretch", "first_seen", "last_seen")
            .groupBy(*key, "stretch", "job_id").agg(*first_last))
    in_order = Window.partitionBy(*key).orderBy("stretch")
    pause = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_order))
    stretches = (seen.groupBy(*key, "stretch").agg(*first_last)
                 .withColumn("new", F.when(pause <= gap, 0).otherwise(1))
                 .select(*key, "stretch", F.sum("new").over(in_order).alias("opening")))
    return (seen.join(stretches, [*key, "stretch"]).groupBy(*key, "opening")
            .agg(*first_last, F.count_distinct("job_id").alias("postings")).drop("opening"))
