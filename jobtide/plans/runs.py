"""Batch jobs run over a data folder of stored tables, writing to scratch locations.

Each function takes ``(spark, data_dir, ...)``, runs one job of
:mod:`jobtide.plans.jobs` on the stored tables, and returns what the job
wrote, read back from storage. Output locations default to fresh folders
under the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import gold as G
from jobtide.operators.serving import jobs_with_skills
from jobtide.plans import jobs
from jobtide.plans.reports import _as_of, load_table, silver
from jobtide.schemas import RECORD_FIELDS
from jobtide.session import configure, scratch_path
from jobtide.sources import bronze as B
from jobtide.sources import layers as Y
from jobtide.sources import raw as R


def ingest_bronze(spark: SparkSession, data_dir: str, run_date: str = "2024-05-02",
                  bronze_path: str | None = None) -> DataFrame:
    """Ingest one date of the stored envelopes into bronze; returns that date's bronze rows."""
    configure(spark)
    bronze_path = bronze_path or scratch_path(spark, "bronze")
    files = load_table(spark, data_dir, "raw_envelopes")
    jobs.ingest_bronze(spark, files, run_date, bronze_path)
    return B.scan_bronze(spark, bronze_path, run_date)


def backfill_bronze(spark: SparkSession, data_dir: str, start_date: str = "2024-01-01",
                    end_date: str = "2024-06-30", bronze_path: str | None = None,
                    progress_path: str | None = None) -> DataFrame:
    """Ingest every stored envelope date in a range; returns each date's status."""
    configure(spark)
    bronze_path = bronze_path or scratch_path(spark, "bronze")
    progress_path = progress_path or scratch_path(spark, "backfill-progress")
    files = load_table(spark, data_dir, "raw_envelopes")
    return jobs.backfill_bronze(spark, files, start_date, end_date, bronze_path, progress_path)


def land_raw_listings(spark: SparkSession, data_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land the stored pages as envelopes; returns the landed records read back from the files."""
    configure(spark)
    raw_root = raw_root or scratch_path(spark, "raw")
    jobs.land_raw_listings(spark, load_table(spark, data_dir, "listing_pages"), raw_root)
    files = R.scan_raw_envelopes(spark, raw_root)
    return R.unnest_records(R.parse_envelopes(files)).select(*RECORD_FIELDS)


def build_silver(spark: SparkSession, data_dir: str, silver_path: str | None = None,
                 date: str | None = None) -> DataFrame:
    """Rebuild silver from all stored bronze (or one ingestion date); returns silver as written."""
    configure(spark)
    silver_path = silver_path or scratch_path(spark, "silver")
    jobs.build_silver(spark, load_table(spark, data_dir, "bronze_sightings"), silver_path, date)
    return Y.scan_silver(spark, silver_path)


def build_posting_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Every version of each stored posting, as written."""
    configure(spark)
    return jobs.build_posting_history(spark, load_table(spark, data_dir, "bronze_sightings"),
                                      history_path or scratch_path(spark, "history"))


def build_gold(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Build the gold tables from silver; returns rows written per table."""
    configure(spark)
    gold_root = gold_root or scratch_path(spark, "gold")
    return jobs.build_gold(spark, silver(spark, data_dir), gold_root)


def rebuild_from_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all layers from the stored pages under ``root``; returns the new postings with their skills."""
    configure(spark)
    root = root or scratch_path(spark, "rebuilt")
    jobs.rebuild_from_pages(spark, load_table(spark, data_dir, "listing_pages"), scratch_path(spark, "raw"),
                            f"{root}/bronze", f"{root}/silver", f"{root}/gold")
    return jobs_with_skills(Y.scan_silver(spark, f"{root}/silver"))


def split_serving_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split what the serving tables would hold; returns the refused rows with the rules they break."""
    configure(spark)
    skilled = G.with_skills(silver(spark, data_dir)).persist()
    try:
        refused = jobs.split_serving_rows(spark, skilled.drop("skills"), jobs.gold_frames(skilled),
                                          root or scratch_path(spark, "serving"))
    finally:
        skilled.unpersist()
    return refused.drop("row")


def run_quality_checks(spark: SparkSession, data_dir: str, as_of=None, min_rows: int = 0,
                       fail: bool = True) -> DataFrame:
    """Quality report on silver and dim_skills built from the stored bronze."""
    as_of = _as_of(spark, data_dir, as_of)
    jobs_df = silver(spark, data_dir).persist()
    dim = G.dim_skills(G.with_skills(jobs_df))
    try:
        return jobs.run_quality_checks(spark, jobs_df, dim, as_of, min_rows, fail=fail)
    finally:
        jobs_df.unpersist()
