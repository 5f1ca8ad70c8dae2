"""Serving lookups: search, paging, posting detail, trends and district summary.

These answer the questions the API serves: which skills are in demand, how
demand moves week to week, who is hiring and where. Each is a DataFrame
function over silver or gold.

Design points:

* A posting's skills are a projection of its title (``jobs_with_skills``),
  so search never joins silver to the bridge table. A skill filter is
  applied as that one skill's rule before the full skill list is computed.
* Paging is ``orderBy(...).offset(o).limit(n)``, which Spark runs as a
  per-partition top-k (``TakeOrderedAndProject``), never a global sort. To go
  deep, ``next_jobs`` continues after the last posting of a page.
* Trend windows run over at most one row per (skill, week); ranking runs
  over at most one row per skill of the taxonomy, a proven small bound.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import functions as J
from jobtide import rules

JOB_VIEW_COLUMNS = ["job_id", "title", "company", "district", "job_url", "scraped_at"]


def _check_range(name: str, value: int, low: int, high: int | None = None) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if value < low or (high is not None and value > high):
        bound = f"between {low} and {high}" if high is not None else f"at least {low}"
        raise ValueError(f"{name} must be {bound}, got {value}")
    return value


def recent_rows(df: DataFrame, column: str, as_of, days: int) -> DataFrame:
    """Rows whose ``column`` is at or after 00:00 UTC of ``as_of - days``; NULL times drop out."""
    return df.filter(F.col(column) >= J.day_floor(as_of, days))


def jobs_with_skills(silver: DataFrame, compat: bool = False) -> DataFrame:
    """Every posting with the ascending list of skills its title names ([] when none)."""
    return silver.select(*JOB_VIEW_COLUMNS, J.extract_skills("title", compat=compat).alias("skills"))


def like_pattern(search: str) -> str:
    """Containment pattern for a search text.

    ``%`` and ``_`` keep their wildcard meaning and a backslash escapes the
    next character; a backslash before an ordinary character is dropped and
    a trailing lone backslash is taken literally.
    """
    def fix(m: re.Match) -> str:
        ch = m.group(1)
        if ch == "":
            return "\\\\"
        return m.group(0) if ch in "%_\\" else ch
    return "%" + re.sub(r"\\(.?)", fix, search, flags=re.S) + "%"


def _given(value) -> bool:
    return value is not None and value != ""


def filter_jobs(silver: DataFrame, district: str | None = None, skill: str | None = None,
                search: str | None = None, compat: bool = False) -> DataFrame:
    """Silver rows passing the optional filters, ANDed.

    ``district`` is exact and case-sensitive (a partition filter on stored
    silver); ``skill`` is exact and tested with that skill's rule only;
    ``search`` matches the raw title ignoring case. NULL or '' means no filter.
    """
    out = silver
    if _given(district):
        out = out.filter(F.col("district") == F.lit(district))
    if _given(skill):
        out = out.filter(J.skill_matches("title", skill, compat=compat))
    if _given(search):
        out = out.filter(F.col("title").ilike(like_pattern(search)))
    return out


def matching_jobs(silver: DataFrame, district=None, skill=None, search=None,
                  compat: bool = False) -> DataFrame:
    """Postings matching the filters, each with all of its skills."""
    return jobs_with_skills(filter_jobs(silver, district, skill, search, compat), compat)


def count_matching_jobs(silver: DataFrame, district=None, skill=None, search=None,
                        per_page: int = rules.DEFAULT_PER_PAGE, compat: bool = False) -> DataFrame:
    """One row: matching postings, page size and number of pages (0 when none).

    Silver holds one row per ``job_id``, so the row count is the distinct
    posting count.
    """
    _check_range("per_page", per_page, 1, rules.MAX_PER_PAGE)
    total = filter_jobs(silver, district, skill, search, compat).agg(F.count(F.lit(1)).alias("total"))
    n = F.lit(per_page).cast("long")
    return total.select(
        F.col("total").cast("long").alias("total"),
        n.alias("per_page"),
        F.ceil(F.col("total") / n).cast("long").alias("pages"),
    )


def newest_first(df: DataFrame) -> DataFrame:
    """Newest postings first, NULL times first, then ``job_id``: a total order."""
    return df.orderBy(F.col("scraped_at").desc_nulls_first(), F.col("job_id").asc())


def list_jobs(silver: DataFrame, page: int = 1, per_page: int = rules.DEFAULT_PER_PAGE,
              district=None, skill=None, search=None, compat: bool = False) -> DataFrame:
    """One page of the filtered search, newest first."""
    _check_range("page", page, 1)
    _check_range("per_page", per_page, 1, rules.MAX_PER_PAGE)
    ordered = newest_first(filter_jobs(silver, district, skill, search, compat)
                           .select(*JOB_VIEW_COLUMNS))
    return jobs_with_skills(ordered.offset((page - 1) * per_page).limit(per_page), compat)


def next_jobs(silver: DataFrame, scraped_at, job_id: str, per_page: int = rules.DEFAULT_PER_PAGE,
              district=None, skill=None, search=None, compat: bool = False) -> DataFrame:
    """The page of the filtered search that follows a given posting, by its time (or None) and ``job_id``.

    Rows before it are filtered out where they are read, so a deep page costs as
    much as the first; :func:`list_jobs` has to keep all rows that it skips. The
    posting itself need not exist any more.
    """
    _check_range("per_page", per_page, 1, rules.MAX_PER_PAGE)
    time, at = F.col("scraped_at"), F.lit(scraped_at).cast("timestamp")
    if scraped_at is None:  # NULL times come first
        later = time.isNotNull() | (F.col("job_id") > job_id)
    else:
        later = (time < at) | ((time == at) & (F.col("job_id") > job_id))
    matching = filter_jobs(silver.filter(later), district, skill, search, compat)
    return jobs_with_skills(newest_first(matching.select(*JOB_VIEW_COLUMNS)).limit(per_page), compat)


def get_job(silver: DataFrame, job_id: str, compat: bool = False) -> DataFrame:
    """The posting with this exact ``job_id`` and all its skills; no row when absent."""
    return jobs_with_skills(silver.filter(F.col("job_id") == F.lit(job_id)), compat)


def jobs_for_skill(silver: DataFrame, skill: str, compat: bool = False) -> DataFrame:
    """Postings whose title names ``skill`` (exact, case-sensitive name)."""
    return (silver.filter(J.skill_matches("title", skill, compat=compat))
            .select(*JOB_VIEW_COLUMNS))


def latest_jobs_for_skill(silver: DataFrame, skill: str, limit: int = rules.DEFAULT_PER_PAGE,
                          compat: bool = False) -> DataFrame:
    """The newest ``limit`` postings naming ``skill``."""
    _check_range("limit", limit, 1, rules.MAX_PER_PAGE)
    return newest_first(jobs_for_skill(silver, skill, compat)).limit(limit)


def trending_skills(dim_skills: DataFrame, as_of, days: int = rules.RECENT_DAYS) -> DataFrame:
    """Skills seen since ``as_of - days`` (00:00 UTC), ranked by all-time posting count.

    Ties share a rank and leave gaps. The window has no partition key: it
    sees one row per skill of the taxonomy, a bound fixed by the rule set.
    """
    recent = recent_rows(dim_skills, "last_seen", as_of, days)
    ranked = recent.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("job_count").desc())).cast("long"))
    return ranked.select(F.col("skill").alias("skill_name"), "job_count", "unique_jobs",
                         "last_seen", "rank")


def order_trending(df: DataFrame) -> DataFrame:
    return df.orderBy("rank", "skill_name")


def top_trending_skills(dim_skills: DataFrame, as_of, limit: int = rules.DEFAULT_TRENDING,
                        days: int = rules.RECENT_DAYS) -> DataFrame:
    """First ``limit`` rows of the trending ranking, cutting through ties."""
    _check_range("limit", limit, 1, rules.MAX_TRENDING)
    return (order_trending(trending_skills(dim_skills, as_of, days))
            .limit(limit)
            .select("skill_name", "job_count", "rank"))


def skill_demand_trend(skill_trends: DataFrame) -> DataFrame:
    """Weekly count per skill, previous observed week's count and growth percentage.

    Missing weeks are not filled: the previous week is the latest earlier
    week with a row.
    """
    weekly = (skill_trends.filter(F.col("week").isNotNull())
              .select(F.col("skill").alias("skill_name"),
                      F.to_date("week").alias("week_start"), "job_count"))
    prev = F.lag("job_count").over(Window.partitionBy("skill_name").orderBy("week_start"))
    return (weekly.withColumn("prev_week", prev)
            .withColumn("growth_pct", J.growth_pct("job_count", "prev_week")))


def order_demand_trend(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("week_start"), F.desc("job_count"), F.asc("skill_name"))


def skill_trend(demand: DataFrame, skill: str, weeks: int = rules.TREND_WEEKS) -> DataFrame:
    """The latest ``weeks`` observed weeks of one skill, growth taken before the cut."""
    return (demand.filter(F.col("skill_name") == F.lit(skill))
            .orderBy(F.desc("week_start"))
            .limit(weeks)
            .select("week_start", "job_count", "growth_pct"))


def jobs_by_district(silver: DataFrame, as_of, days: int = rules.RECENT_DAYS) -> DataFrame:
    """Per district (NULL included) over the last ``days`` days: postings, employers, categories."""
    recent = recent_rows(silver, "scraped_at", as_of, days)
    return (recent.groupBy("district")
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.count_distinct("company_normalized").alias("companies"),
                 F.sort_array(F.collect_set("category")).alias("categories")))


def order_by_district(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("job_count"), F.asc_nulls_first("district"))


def register_views(silver: DataFrame, dim_skills: DataFrame, skill_trends: DataFrame, as_of,
                   compat: bool = False) -> list[str]:
    """Offer the serving views to SQL in the session under their names, replacing earlier ones."""
    views = {
        "v_trending_skills": order_trending(trending_skills(dim_skills, as_of)),
        "v_jobs_with_skills": jobs_with_skills(silver, compat),
        "v_jobs_by_district": order_by_district(jobs_by_district(silver, as_of)),
        "v_skill_demand_trend": order_demand_trend(skill_demand_trend(skill_trends)),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
