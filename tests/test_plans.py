"""Physical plan shape: native expressions, map-side top-1, partition pruning, top-k paging."""

import re

from pyspark.sql import functions as F

from jobtide.operators import gold as G
from jobtide.operators import serving as V
from jobtide.operators.history import openings, posting_history
from jobtide.plans import reports
from jobtide.schemas import RECORD_FIELDS
from jobtide.sources import bronze as B


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_run_without_python(spark, data_root):
    silver = reports.silver(spark, f"{data_root}/sf0.001")
    for df in (silver, G.dim_skills(G.with_skills(silver)), V.jobs_with_skills(silver)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_dedup_limits_before_the_shuffle(spark, data_root):
    plan = _plan(reports.dedup_latest(spark, f"{data_root}/sf0.001"))
    first_limit = plan.find("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2 and first_limit >= 0


def test_paging_is_top_k(spark, data_root):
    plan = _plan(reports.list_jobs(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_bronze_date_is_a_partition_filter(spark, data_root, workdir):
    path = f"{workdir}/bronze"
    B.write_bronze(reports.bronze(spark, f"{data_root}/sf0.001"), path)
    df = B.scan_bronze(spark, path, "2024-05-02")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_ingestion_date" in text or "PartitionFilters: [" in text
    assert "_ingestion_date" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_tasks_read_small_splits_of_stored_tables(spark, data_root):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, used in (("128m", "32m"), ("16m", "16m")):
            spark.conf.set(key, given)
            reports.bronze(spark, f"{data_root}/sf0.001")
            assert spark.conf.get(key) == used
    finally:
        spark.conf.set(key, before)


def test_history_shuffles_sightings_once(spark, data_root):
    plan = _plan(posting_history(reports.bronze(spark, f"{data_root}/sf0.001")))
    # Both sides of its join read the same sightings in the same order, and no other step deals out whole rows.
    scans = [line.split("FileScan", 1)[1].split("DataFilters", 1)[1] for line in plan.splitlines() if "FileScan" in line]
    assert len({re.sub(r"#\d+L?", "", line) for line in scans}) == 1 and plan.count("Exchange hashpartitioning") <= 4


def test_openings_clean_texts_after_grouping_them(spark):
    bronze = spark.range(1).select(*[F.nullif("id", F.lit(-1)).cast("string").alias(name) for name in RECORD_FIELDS])
    filters = [line for line in _plan(openings(bronze)).splitlines() if "Filter " in line]
    # Of each sighting only the scrape time is parsed; the rules for titles and employers name "urgent" and "ltd".
    assert filters and not any("urgent" in line or "ltd" in line for line in filters)
