"""Reports on a few made-up sightings and postings, against rows worked out by hand."""

import datetime as dt

import pytest

from jobtide.operators import gold as G
from jobtide.operators import market as M
from jobtide.operators import quality as Q
from jobtide.operators import serving as V
from jobtide.operators.silver import build_silver
from jobtide.schemas import BRONZE, SILVER

MONDAY = dt.datetime(2024, 6, 3, 2, 0)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def silver(spark):
    def posting(job_id, title, company, district, day, category="it"):
        at = None if day is None else MONDAY + dt.timedelta(days=day)
        return (job_id, "adbazaar", job_id, title, title.lower(), company, company, None, district, "u", category, at, at)

    return spark.createDataFrame([
        posting("a", "Java SQL", "acme", "Kandy", 0), posting("b", "Java", "acme", "Kandy", 1),
        posting("c", "SQL", "", None, 8, None), posting("d", "Cook", None, None, 8),
        posting("e", "Java SQL", "acme", "Kandy", None)], SILVER)


@pytest.fixture(scope="module")
def bronze(spark):
    def seen(board, job_id, company, at):
        return (board, job_id, "t", company, None, "u", None, None, at, MONDAY, "2024-06-03")

    rows = [seen("vacancynet", "1", "Acme Ltd", f"2024-06-{day}T02:00:00") for day in ("03", "04", "10")]
    return spark.createDataFrame(rows + rows[:1] + [
        seen("vacancynet", "", "ACME", "2024-06-13T02:00:00"), seen("vacancynet", "2", "Acme", "yesterday"),
        seen("adbazaar", "x", "", "2024-06-05")], BRONZE)


def test_gold_tables(silver):
    skilled = G.with_skills(silver)
    assert _rows(G.fact_daily_jobs(silver)) == sorted([
        (None, "adbazaar", "Kandy", "it", 1, 1), (dt.date(2024, 6, 3), "adbazaar", "Kandy", "it", 1, 1),
        (dt.date(2024, 6, 4), "adbazaar", "Kandy", "it", 1, 1), (dt.date(2024, 6, 11), "adbazaar", None, None, 1, 1),
        (dt.date(2024, 6, 11), "adbazaar", None, "it", 1, 0)], key=repr)
    companies = {r.company_normalized: r for r in G.dim_companies(silver).collect()}
    assert companies.keys() == {"acme", ""} and (companies["acme"].total_jobs, companies["acme"].unique_roles) == (3, 2)
    assert [(j.title, j.scraped_at and j.scraped_at.day) for j in companies["acme"].recent_jobs] == [
        ("Java", 4), ("Java SQL", 3), ("Java SQL", None)]
    weeks = _rows(G.skill_trends(skilled).selectExpr("cast(week as date) week", "skill", "job_count"))
    assert weeks == sorted([(dt.date(2024, 6, 3), "java", 2), (dt.date(2024, 6, 3), "sql", 1), (dt.date(2024, 6, 10), "sql", 1),
                            (None, "java", 1), (None, "sql", 1)], key=repr)


def test_serving_rows(silver, spark):
    assert _rows(V.jobs_by_district(silver, "2024-07-04")) == sorted(
        [("Kandy", 1, 1, ["it"]), (None, 2, 1, ["it"])], key=repr)
    assert _rows(V.get_job(silver, "a"), "job_id", "district", "skills") == [("a", "Kandy", ["java", "sql"])]
    assert V.get_job(silver, "A").count() == 0
    skilled = G.with_skills(silver)
    names = V.register_views(silver, G.dim_skills(skilled), G.skill_trends(skilled), "2024-07-04")
    assert [spark.sql(f"SELECT * FROM {n}").count() for n in names] == [2, 5, 2, 3]


def test_stage_counts(bronze, silver):
    assert _rows(Q.stage_counts(bronze, silver)) == [
        ("bronze", "adbazaar", 1), ("bronze", "vacancynet", 6), ("bronze_empty_id", "vacancynet", 1), ("silver", "adbazaar", 5)]


def test_market_reports(bronze, silver):
    assert _rows(M.employer_activity(bronze)) == [("acme", dt.date(2024, 6, 10), 1, 1), ("acme", dt.date(2024, 6, 3), 1, 1)]
    days = {(r.source, r.day.day): tuple(r)[2:] for r in M.daily_open_postings(bronze).collect()}
    assert days == {("adbazaar", 5): (1, 1, 0), ("vacancynet", 3): (1, 1, 0), **{("vacancynet", d): (1, 0, 0) for d in range(4, 11)},
                    ("vacancynet", 11): (0, 0, 1), ("vacancynet", 12): (0, 0, 0), ("vacancynet", 13): (1, 1, 0)}
    skilled = G.with_skills(silver)
    assert _rows(M.skill_pairs(skilled)) == [("java", "sql", 2, 2 * 5 / (3 * 3))]
    assert _rows(M.district_skill_demand(skilled, "2024-07-03")) == [
        ("Kandy", "java", 2), ("Kandy", "sql", 1), (None, "sql", 1)]


def test_listing_survival(spark):
    def seen(job_id, title, *days):
        return [("adbazaar", job_id, title, "c", None, "u", None, None, f"2024-06-{day:02}T02:00:00", MONDAY, "2024-06-03")
                for day in days]

    # Lengths 1 (closed), 2 (open) and 3 (closed); the board is last seen on the 9th.
    rows = seen("a", "Java", 3) + seen("b", "Java", 8, 9) + seen("c", "Java", 4, 6) + seen("d", "Cook", 4)
    bronze = spark.createDataFrame(rows + rows[:2], BRONZE)
    skilled = G.with_skills(build_silver(bronze))
    found = _rows(M.listing_survival(bronze, skilled))
    assert [r[:4] for r in found] == [("java", 1, 3, 1), ("java", 3, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([2 / 3, 0])
