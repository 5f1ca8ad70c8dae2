"""Posting versions, openings and rows refused by the serving tables, on made-up sightings with rows worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import oracle
from jobtide.operators import gold as G
from jobtide.operators import history as H
from jobtide.operators import silver as S
from jobtide.plans import jobs, reports
from jobtide.schemas import BRONZE
from jobtide.sources import jdbc as X
from jobtide.sources import layers as Y

AT = dt.datetime(2024, 1, 1, 2, 0)


def _bronze(spark, rows):
    """Made-up sightings from (board id, title, days after 1 January 2024, company)."""
    return spark.createDataFrame(
        [("vacancynet", i, title, company, None, "u", None, None,
          day if isinstance(day, str) else (AT + dt.timedelta(days=day)).isoformat(), AT, "2024-01-01")
         for i, title, day, company in rows], BRONZE)


def _versions(df):
    return [(r.version, r.title, (r.valid_from - AT).days, r.valid_to and (r.valid_to - AT).days)
            for r in df.orderBy("job_id", "version").collect()]


@pytest.mark.parametrize("stretch_days", [1, 3, 14, 1000])
def test_versions_join_at_the_borders_of_stretches(spark, stretch_days):
    titles = {0: "Cook", 1: "Cook", 2: "Chef", 5: "Chef", 20: "Chef", 21: "cook", 22: "Cook", 60: None, 61: None}
    rows = [("1", title, day, "A") for day, title in titles.items()]
    rows += rows[:3] + [("1", "Dean", 2, "A"), ("1", "Bard", "yesterday", "A")]  # a repeat, a later sort, no valid time
    found = H.posting_history(_bronze(spark, rows), stretch_days)
    assert _versions(found) == [(1, "Cook", 0, 2), (2, "Chef", 2, 21), (3, "cook", 21, 22), (4, "Cook", 22, 60), (5, None, 60, None)]
    assert H.posting_history(_bronze(spark, rows).limit(0)).count() == 0


def test_last_version_is_the_latest_sighting(spark, data_root, workdir):
    bronze = reports.bronze(spark, f"{data_root}/odd")
    jobs.build_posting_history(spark, bronze.limit(10), f"{workdir}/history")
    history = jobs.build_posting_history(spark, bronze, f"{workdir}/history")  # replaces the first
    columns = ["job_id", *S.TIE_BREAK_COLUMNS]
    last = oracle.rows_of_spark(history.filter("valid_to is null").select(*columns))
    latest = S.keep_latest(S.with_keys(bronze).filter("scraped_ts is not null")).select(*columns)
    assert oracle.diff(last, oracle.rows_of_spark(latest)) == ([], [])
    assert oracle.diff(oracle.rows_of_spark(history), oracle.rows_of_spark(H.posting_history(bronze, 1))) == ([], [])


def test_openings_end_after_the_gap(spark):
    rows = [("1", "Cook", 0, "Acme Ltd"), ("2", "COOK", 30, "acme"), ("2", "Cook", 61, "Acme"), ("2", "Cook", 61, "Acme"),
            ("", "Clerk", 3, ""), ("", None, 3, "Acme"), ("3", "Cook", 5, None), ("4", "Cook", "yesterday", "Acme")]
    found = {(r.company_normalized, r.title_normalized, (r.first_seen - AT).days, (r.last_seen - AT).days, r.postings)
             for r in H.openings(_bronze(spark, rows)).collect()}
    assert found == {("acme", "cook", 0, 30, 2), ("acme", "cook", 61, 61, 1)}
    with pytest.raises(ValueError):
        H.openings(_bronze(spark, rows), 0)


def test_refused_and_loadable_rows_are_all_candidates(spark, workdir):
    long = "Java " + "x" * 595
    bronze = _bronze(spark, [("1", long, 0, "A"), ("2", "Java Dev", 1, "B" * 501), ("3", "Java SQL", 2, "C")])
    skilled = G.with_skills(S.build_silver(bronze)).persist()
    silver, gold = skilled.drop("skills"), jobs.gold_frames(skilled)
    refused = jobs.split_serving_rows(spark, silver, gold, workdir).collect()
    ids = {r.source_job_id: r.job_id for r in silver.collect()}
    assert {(r.table_name, r.job_id, r.skill_name, tuple(r.broken_rules)) for r in refused if r.job_id} == {
        ("jobs", ids["1"], None, ("jobs.title.max_length", "jobs.title_normalized.max_length")),
        ("job_skills", ids["1"], "java", ("job_skills.job_id.references",)),
        ("jobs", ids["2"], None, ("jobs.company.max_length", "jobs.company_normalized.max_length")),
        ("job_skills", ids["2"], "java", ("job_skills.job_id.references",))}
    assert {(r.table_name, r.company_normalized) for r in refused if not r.job_id} == {("dim_companies", "b" * 501)}
    whole = next(json.loads(r.row) for r in refused if r.table_name == "jobs" and r.job_id == ids["1"])
    assert whole["title"] == long and whole["location"] is None and whole["scraped_at"] == "2024-01-01T02:00:00.000000Z"
    for name, table in X.serving_tables(silver, gold).items():
        loadable = Y.scan_table(spark, f"{workdir}/{name}", table.schema)
        assert loadable.count() + sum(r.table_name == name for r in refused) == table.count()
    assert Y.scan_table(spark, f"{workdir}/job_skills", gold["job_skills"].schema).filter(
        F.col("job_id") != ids["3"]).count() == 0
    skilled.unpersist()
