"""Job-market reports: who is hiring, what is asked for where, and how many postings are open.

Each reads its input once. Rows are reduced to one per posting (and week)
before any window, so neither a busy board key nor a large employer reaches
a task as all its sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import functions as J
from jobtide import rules
from jobtide.operators.serving import recent_rows
from jobtide.operators.silver import with_keys


def employer_activity(bronze: DataFrame) -> DataFrame:
    """Per employer and week: postings first seen under that employer, and further sightings.

    Sightings at the same time count once. Rows without an employer or a
    valid scrape time are left out.
    """
    sightings = with_keys(bronze).select(
        J.normalize_company("company").alias("company_normalized"), "job_id", "scraped_ts",
        F.to_date(J.week_start("scraped_ts")).alias("week_start"))
    weekly = (sightings.filter("company_normalized is not null and scraped_ts is not null")
              .groupBy("company_normalized", "job_id", "week_start")
              .agg(F.count_distinct("scraped_ts").alias("seen")))
    first_week = F.min("week_start").over(Window.partitionBy("company_normalized", "job_id"))
    return (weekly.withColumn("new", (F.col("week_start") == first_week).cast("long"))
            .groupBy("company_normalized", "week_start")
            .agg(F.sum("new").alias("new_postings"), F.sum(F.col("seen") - F.col("new")).alias("resightings")))


def daily_open_postings(bronze: DataFrame) -> DataFrame:
    """Per board and day, gaps included: postings open, newly opened, and closed since the day before.

    A posting is open from its first to its last sighting. Only days on which
    something changes are counted; the days up to the next change repeat them.
    """
    spans = (with_keys(bronze).filter("scraped_ts is not null").groupBy("source", "job_id")
             .agg(F.to_date(F.min("scraped_ts")).alias("first"), F.to_date(F.max("scraped_ts")).alias("last")))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    changes = (spans.select("source", F.inline(F.array(
        F.struct(F.col("first").alias("change"), one.alias("opened"), none.alias("closed")),
        F.struct(F.date_add("last", 1).alias("change"), none.alias("opened"), one.alias("closed")))))
        .groupBy("source", "change").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    by_day = Window.partitionBy("source").orderBy("change")
    # The last change of a board is the day after its last sighting, which has no row.
    steps = (changes.withColumn("open_jobs", F.sum(F.col("opened") - F.col("closed")).over(by_day))
             .withColumn("next", F.lead("change").over(by_day)).filter("next is not null"))
    days = steps.withColumn("day", F.explode(F.sequence("change", F.date_sub("next", 1))))
    changed = F.col("day") == F.col("change")
    return days.select("source", "day", "open_jobs", F.when(changed, F.col("opened")).otherwise(none).alias("opened_jobs"),
                       F.when(changed, F.col("closed")).otherwise(none).alias("closed_jobs"))


def district_skill_demand(skilled: DataFrame, as_of, days: int = rules.RECENT_DAYS) -> DataFrame:
    """Per district (NULL included) and skill: postings of the last ``days`` days that name the skill."""
    return (recent_rows(skilled, "scraped_at", as_of, days)
            .select("district", F.explode("skills").alias("skill_name"))
            .groupBy("district", "skill_name").agg(F.count(F.lit(1)).alias("job_count")))


def skill_pairs(skilled: DataFrame) -> DataFrame:
    """Per two skills that a posting names together: how many do, and the lift over unrelated skills.

    Every posting also counts for the pair ('', ''), and for ('', skill) with
    each of its skills, which gives the totals in the same pass. The windows
    see at most one row per pair of skills of the taxonomy.
    """
    marked = skilled.select(F.concat(F.array(F.lit("")), "skills").alias("names"))
    pairs = (marked.select("names", F.explode("names").alias("skill_a"))
             .select("skill_a", F.explode(F.expr("filter(names, x -> x > skill_a or x = '')")).alias("skill_b"))
             .filter("skill_b != '' or skill_a = ''")
             .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("job_count")))
    totals = (F.map_from_entries(F.collect_list(F.when(F.col("skill_a") == "", F.struct("skill_b", "job_count")))
                                 .over(Window.partitionBy())))
    return (pairs.withColumn("totals", totals).filter("skill_a != ''")
            .select("skill_a", "skill_b", "job_count",
                    F.expr("job_count * totals[''] / (totals[skill_a] * totals[skill_b])").alias("lift")))


def listing_survival(bronze: DataFrame, skilled: DataFrame) -> DataFrame:
    """Per skill and length in days at which postings closed: the share of postings still open after it.

    A posting is listed from its first to its last sighting. If its board has no later date,
    it may go on: it counts as at risk up to its length, but not as closed (Kaplan-Meier
    estimate). Postings are counted by skill and length before the windows, which
    see at most one row for each day.
    """
    sightings = with_keys(bronze).filter("scraped_ts is not null").withColumn("day", F.to_date("scraped_ts"))
    boards = sightings.groupBy("source").agg(F.max("day").alias("board_last"))
    spans = sightings.groupBy("source", "job_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    lengths = (spans.join(boards, "source").join(skilled.filter("size(skills) > 0").select("job_id", "skills"), "job_id")
               .select(F.explode("skills").alias("skill_name"), (F.date_diff("last", "first") + 1).cast("long").alias("days"),
                       (F.col("last") < F.col("board_last")).alias("has_closed"))
               .groupBy("skill_name", "days").agg(F.count(F.lit(1)).alias("postings"), F.count_if("has_closed").alias("closed")))
    by_skill = Window.partitionBy("skill_name")
    at_risk = F.sum("postings").over(by_skill.orderBy(F.desc("days")))
    open_after = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_skill.orderBy("days"))
    return (lengths.withColumn("at_risk", at_risk).filter("closed > 0")
            .select("skill_name", "days", "at_risk", "closed", open_after.alias("share_open")))
