"""Silver to gold: the posting-skill bridge and the four reporting tables.

Skill tagging is a native expression over the title, evaluated once per
posting (``with_skills``) and shared by every table built from it.

Scale notes:

* ``dim_skills`` and ``skill_trends`` group by at most (weeks x skills)
  keys, so partial aggregation leaves a handful of rows per map task.
* ``unique_jobs`` equals ``job_count`` by construction (silver holds one row
  per ``job_id`` and each posting's skills are distinct), so it is counted
  with the same partial count rather than a distinct count that would
  shuffle every (skill, job_id) pair.
* Distinct employer and role counts are exact; Spark shuffles on
  (group, value) first, which spreads the large NULL-district group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import functions as J


def with_skills(silver: DataFrame, compat: bool = False, taxonomy=None) -> DataFrame:
    """Silver plus ``skills``: ascending, distinct skills named in the title."""
    kwargs = {"compat": compat}
    if taxonomy is not None:
        kwargs["taxonomy"] = taxonomy
    return silver.withColumn("skills", J.extract_skills("title", **kwargs))


def job_skills(skilled: DataFrame) -> DataFrame:
    """One row per (job_id, skill_name); postings without skills give none."""
    return skilled.select("job_id", F.explode("skills").alias("skill_name"))


def _skill_rows(skilled: DataFrame) -> DataFrame:
    return skilled.select("job_id", "scraped_at", F.explode("skills").alias("skill"))


def dim_skills(skilled: DataFrame) -> DataFrame:
    """Per skill: postings naming it, distinct postings, latest scrape time."""
    return (_skill_rows(skilled)
            .groupBy("skill")
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.max("scraped_at").alias("last_seen"))
            .select("skill", "job_count", F.col("job_count").alias("unique_jobs"), "last_seen"))


def fact_daily_jobs(silver: DataFrame) -> DataFrame:
    """Per UTC day, board, district and category: postings and distinct employers.

    NULL keys form their own groups; NULL employers are not counted, ''
    counts as an employer.
    """
    return (silver
            .select(J.post_date("scraped_at").alias("post_date"), "source", "district",
                    "category", "job_id", "company_normalized")
            .groupBy("post_date", "source", "district", "category")
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.count_distinct("company_normalized").alias("unique_companies")))


def dim_companies(silver: DataFrame) -> DataFrame:
    """Per normalized employer: postings, distinct roles and its postings newest first.

    ``recent_jobs`` holds (title, district, scraped_at) for every posting,
    ordered by time descending with NULL times last, then title and district
    ascending with NULLs first.
    """
    companies = silver.filter(F.col("company_normalized").isNotNull())
    # Sort key: non-NULL times first, then newest first, then title, district.
    entry = F.struct(
        F.col("scraped_at").isNull().alias("k0"),
        (-F.unix_micros("scraped_at")).alias("k1"),
        F.col("title").alias("title"),
        F.col("district").alias("district"),
        F.col("scraped_at").alias("scraped_at"),
    )
    companies = companies.withColumn("_entry", entry)
    out = (companies
           .groupBy("company_normalized")
           .agg(F.count(F.lit(1)).alias("total_jobs"),
                F.count_distinct("title_normalized").alias("unique_roles"),
                F.sort_array(F.collect_list("_entry")).alias("_entries")))
    return out.select(
        "company_normalized", "total_jobs", "unique_roles",
        F.transform("_entries", lambda e: F.struct(
            e["title"].alias("title"), e["district"].alias("district"),
            e["scraped_at"].alias("scraped_at"))).alias("recent_jobs"))


def skill_trends(skilled: DataFrame) -> DataFrame:
    """Postings naming each skill per week (Monday 00:00 UTC); NULL times form a NULL week."""
    return (_skill_rows(skilled)
            .select(J.week_start("scraped_at").alias("week"), "skill")
            .groupBy("week", "skill")
            .agg(F.count(F.lit(1)).alias("job_count")))


# Report orders of the gold tables, each ending in the table key.
def order_dim_skills(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("job_count"), F.asc("skill"))


def order_fact_daily_jobs(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_first("post_date"), F.asc_nulls_first("source"),
                      F.asc_nulls_first("district"), F.asc_nulls_first("category"))


def order_dim_companies(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("total_jobs"), F.asc("company_normalized"))


def order_skill_trends(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_first("week"), F.desc("job_count"), F.asc("skill"))
