"""Serving lookups: paging, ranking, trends, search patterns and argument checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.operators import serving as V
from jobtide.schemas import SILVER


def _silver(spark, n, ts=dt.datetime(2024, 5, 2, 2, 0), title="Python Dev", district="Colombo"):
    rows = [(f"{i:032x}", "adbazaar", str(i), title, None, "", None, "x", district, "u", "sales", ts, ts)
            for i in range(n)]
    return spark.createDataFrame(rows, SILVER)


def test_pages_are_disjoint_and_complete(spark):
    silver = _silver(spark, 41)
    count = V.count_matching_jobs(silver, per_page=20).first()
    assert (count.total, count.per_page, count.pages) == (41, 20, 3)
    pages = [[r.job_id for r in V.list_jobs(silver, page=p, per_page=20).collect()] for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 1, 0]
    ids = [i for p in pages for i in p]
    assert len(ids) == len(set(ids)) == 41
    assert ids == sorted(ids)


def test_pages_continue_after_their_last_posting(spark):
    times = [None, dt.datetime(2024, 5, 2, 2, 0), dt.datetime(2024, 5, 1, 2, 0)]
    parts = [_silver(spark, 7, ts=t).withColumn("job_id", F.concat("job_id", F.lit(str(i)))) for i, t in enumerate(times)]
    silver = parts[0].unionByName(parts[1]).unionByName(parts[2]).repartition(5)
    seen, last = [], (None, "")
    while rows := V.next_jobs(silver, *last, per_page=4, search="dev").collect():
        seen += [r.job_id for r in rows]
        last = rows[-1].scraped_at, rows[-1].job_id
    assert seen == [r.job_id for r in V.newest_first(silver).collect()] and len(seen) == 21
    plan = V.next_jobs(silver, *last)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=20" in plan


def test_null_times_first_and_zero_pages(spark):
    silver = _silver(spark, 2).unionByName(_silver(spark, 1, ts=None).withColumn("job_id", F.lit("z")))
    assert V.list_jobs(silver, per_page=1).first().job_id == "z"
    assert V.count_matching_jobs(silver, district="Nowhere").first().pages == 0


def test_arguments_are_checked(spark):
    silver = _silver(spark, 1)
    for bad in (0, 101):
        with pytest.raises(ValueError):
            V.list_jobs(silver, per_page=bad)
    with pytest.raises(ValueError):
        V.list_jobs(silver, page=0)
    with pytest.raises(ValueError):
        V.latest_jobs_for_skill(silver, "python", limit=101)
    with pytest.raises(ValueError):
        V.top_trending_skills(silver, "2024-07-01", limit=51)


def test_like_pattern():
    assert V.like_pattern("dev") == "%dev%"
    assert V.like_pattern("50\\%") == "%50\\%%"
    assert V.like_pattern("a\\b") == "%ab%"
    assert V.like_pattern("end\\") == "%end\\\\%"


def test_search_and_skill_filters(spark):
    silver = _silver(spark, 1, title="Senior C# DEV").unionByName(
        _silver(spark, 1, title="Cook").withColumn("job_id", F.lit("c")))
    got = V.matching_jobs(silver, search="c#_d").collect()
    assert [r.skills for r in got] == [["csharp"]]
    assert V.matching_jobs(silver, skill="Python").count() == 0
    assert V.matching_jobs(silver, district="", skill=None, search="").count() == 2


def test_trending_ranks(spark):
    dim = spark.createDataFrame([
        ("a", 5, 5, dt.datetime(2024, 6, 20)), ("b", 5, 5, dt.datetime(2024, 6, 20)),
        ("c", 3, 3, dt.datetime(2024, 6, 2)), ("stale", 9, 9, dt.datetime(2024, 5, 31, 23, 59)),
        ("never", 1, 1, None)], "skill string, job_count long, unique_jobs long, last_seen timestamp")
    rows = V.order_trending(V.trending_skills(dim, "2024-07-01")).collect()
    assert [(r.skill_name, r.rank) for r in rows] == [("a", 1), ("b", 1), ("c", 3)]
    top = V.top_trending_skills(dim, "2024-07-01", limit=1).collect()
    assert [(r.skill_name, r.rank) for r in top] == [("a", 1)]


def test_demand_trend_skips_missing_weeks(spark):
    trends = spark.createDataFrame([
        (dt.datetime(2024, 1, 1), "rust", 160), (dt.datetime(2024, 1, 15), "rust", 183),
        (None, "rust", 4)], "week timestamp, skill string, job_count long")
    rows = V.order_demand_trend(V.skill_demand_trend(trends)).collect()
    assert [(r.week_start, r.prev_week, r.growth_pct) for r in rows] == [
        (dt.date(2024, 1, 15), 160, 14.38), (dt.date(2024, 1, 1), None, None)]
    one = V.skill_trend(V.skill_demand_trend(trends), "rust", weeks=1).collect()
    assert [(r.week_start, r.growth_pct) for r in one] == [(dt.date(2024, 1, 15), 14.38)]
    assert V.skill_trend(V.skill_demand_trend(trends), "Rust").count() == 0
