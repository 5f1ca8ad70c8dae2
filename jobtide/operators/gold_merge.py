"""Which gold rows change with a few postings, and what they become.

A posting that changes leaves the groups it was in and joins others. Only these
groups are counted anew, from the postings that are in them now, so distinct
counts and latest times stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import functions as J
from jobtide.operators import gold as G
from jobtide.sources.layers import matching


def changed_groups(silver: DataFrame, changed: DataFrame,
                   gold: Callable[[str], DataFrame]) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """For each gold table: its name, the new rows of the groups that changed, and the keys of these groups.

    ``silver`` holds the postings before, ``changed`` the new rows of those that
    change. ``gold`` reads a table by name; ``skill_trends`` must be up to date
    when the table after it is asked for, as skills are counted from their weeks.
    """
    after = silver.join(changed.select("job_id"), "job_id", "left_anti").unionByName(changed)
    before = silver.join(changed.select("job_id"), "job_id", "left_semi")
    moved = G.with_skills(before.unionByName(changed))

    yield "job_skills", G.job_skills(G.with_skills(changed)), moved.select("job_id").distinct()

    employers = moved.select("company_normalized").filter("company_normalized is not null").distinct()
    yield "dim_companies", G.dim_companies(matching(after, employers, employers.columns)), employers

    day = {"post_date": J.post_date("scraped_at")}
    groups = moved.withColumns(day).select("post_date", "source", "district", "category").distinct()
    yield "fact_daily_jobs", G.fact_daily_jobs(matching(after.withColumns(day), groups, groups.columns)), groups

    week = {"week": J.week_start("scraped_at")}
    named = moved.withColumns(week).select("week", F.explode("skills").alias("skill")).distinct()
    # Titles are searched for skills in the weeks concerned only.
    weeks = named.select("week").distinct()
    trends = G.skill_trends(G.with_skills(matching(after.withColumns(week), weeks, ["week"])))
    yield "skill_trends", matching(trends, named, ["week", "skill"]), named

    # A skill was last seen in the latest week that names it.
    skills = named.select("skill").distinct()
    totals = (matching(gold("skill_trends"), skills, ["skill"]).groupBy("skill")
              .agg(F.sum("job_count").alias("job_count"), F.max("week").alias("week")))
    latest = G.with_skills(matching(after.withColumns(week), totals.select("week").distinct(), ["week"]))
    seen = (latest.select("week", "scraped_at", F.explode("skills").alias("skill"))
            .groupBy("week", "skill").agg(F.max("scraped_at").alias("last_seen")))
    fresh = (totals.join(seen.select(F.col("week").alias("_week"), F.col("skill").alias("_skill"), "last_seen"),
                         F.col("week").eqNullSafe(F.col("_week")) & (F.col("skill") == F.col("_skill")), "left")
             .select("skill", "job_count", F.col("job_count").alias("unique_jobs"), "last_seen"))
    yield "dim_skills", fresh, skills


def differences(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """(kind, row) for each key whose row is ``inserted``, ``deleted`` or ``updated`` between two versions of a table."""
    row = F.struct(*old.columns)
    none = F.lit(None)
    sides = old.select(*key, row.alias("old"), none.alias("new")).union(new.select(*key, none, row))
    pairs = sides.groupBy(*key).agg(F.any_value("old", F.lit(True)).alias("old"), F.any_value("new", F.lit(True)).alias("new"))
    kind = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
            .when(~F.col("old").eqNullSafe(F.col("new")), "updated"))
    return pairs.select(kind.alias("kind"), F.coalesce("new", "old").alias("row")).filter("kind is not null")
