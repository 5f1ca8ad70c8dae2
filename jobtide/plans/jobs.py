"""Batch jobs of the daily flow: land, ingest, backfill, build, merge, export, check.

Each job takes its inputs as DataFrames or paths and writes to paths given
by the caller; nothing is hard-wired to a folder. Row counts come from
``DataFrame.observe`` on the write itself, so no table is scanned twice just
to be counted.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import functions as J
from jobtide import rules
from jobtide.operators import gold as G
from jobtide.operators import gold_merge as M
from jobtide.operators import quality as Q
from jobtide.operators import silver as S
from jobtide.operators.history import posting_history
from jobtide.schemas import GOLD_KEYS, GOLD_SCHEMAS, RECORD_FIELDS, SERVING_CONSTRAINTS, SILVER_COLUMNS
from jobtide.sources import bronze as B
from jobtide.sources import files as FS
from jobtide.sources import jdbc as X
from jobtide.sources import layers as Y
from jobtide.sources import listings as L
from jobtide.sources import raw as R
from jobtide.session import checkpoint_root, metrics, scratch_path

log = logging.getLogger(__name__)

GOLD_TABLES = ["dim_skills", "fact_daily_jobs", "dim_companies", "skill_trends", "job_skills"]
COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

# Refused rows of the serving tables: the keys of all six, and the whole row as JSON.
REFUSED = T.StructType([T.StructField(name, kind) for name, kind in [
    ("table_name", T.StringType()), ("job_id", T.StringType()), ("skill_name", T.StringType()),
    ("company_normalized", T.StringType()), ("post_date", T.DateType()), ("source", T.StringType()),
    ("district", T.StringType()), ("category", T.StringType()), ("broken_rules", T.ArrayType(T.StringType())),
    ("row", T.StringType())]])
UNCUT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


# Landing ----------------------------------------------------------------

def land_raw_listings(spark: SparkSession, pages: DataFrame, raw_root: str,
                      max_pages: int = rules.MAX_PAGES, pages_per_envelope: int = 64,
                      table_host: str = rules.TABLE_BOARD_HOST,
                      card_host: str = rules.CARD_BOARD_HOST) -> int:
    """Extract postings from in-scope stored pages and land them as JSON envelopes.

    Envelopes go to ``<raw_root>/<source>/<YYYY-MM-DD>/``, in one folder for each
    board and run, which appears there at once. A run landed again takes the
    place of its earlier landing. A run without records gets one empty
    envelope; runs without a valid time go to the folder ``undated``. Returns
    the number of envelopes landed.
    """
    kept = L.kept_pages(pages, max_pages, table_host, card_host).persist()
    obs = Observation("envelopes")
    try:
        env = R.envelopes(L.landed_records(kept), L.landed_runs(kept), pages_per_envelope)
        ts = J.parse_scraped_at("scraped_at")
        out = env.select(
            F.col("source").alias("_source"),
            F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit("undated")).alias("_date"),
            # Runs of one second differ in the hash of their full time.
            F.concat_ws("_", "source", F.date_format(ts, "HHmmss"),
                        F.substring(F.md5("scraped_at"), 1, 8)).alias("_run"),
            "source", "scraped_at", "record_count", "records")
        staging = f"{raw_root.rstrip('/')}/_landing-{uuid.uuid4().hex[:12]}"
        (out.observe(obs, F.count(F.lit(1)).alias("rows")).repartition("_source", "_date", "_run")
            .write.option("ignoreNullFields", "false").option("maxRecordsPerFile", 1)
            .partitionBy("_source", "_date", "_run").json(staging))
    finally:
        kept.unpersist()
    FS.publish_runs(spark, staging, raw_root, ["_source", "_date", "_run"])
    return metrics(obs).get("rows") or 0


# Bronze -----------------------------------------------------------------

def bronze_rows(files: DataFrame, run_date: str, now=None) -> DataFrame:
    """Bronze rows of one date's files; the plan raises if any file is invalid."""
    parsed = R.fail_on_invalid(R.parse_envelopes(R.select_date(files, run_date)))
    return B.stamp_ingestion(B.conform_bronze(R.unnest_records(parsed)), run_date, now)


def ingest_bronze(spark: SparkSession, files: DataFrame, run_date: str, bronze_path: str, now=None) -> int:
    """Load one date's landed envelopes into bronze, replacing that date.

    ``files`` is (file_path, body), e.g. from :func:`raw.scan_raw_envelopes`.
    Invalid JSON, or a record without ``source`` or ``source_job_id``, fails
    the job inside the write, before anything is committed. Without new rows
    bronze stays as it is. Returns rows written.
    """
    return B.write_bronze(bronze_rows(files, run_date, now), bronze_path)


BACKFILL_SCHEMA = T.StructType([
    T.StructField("run_date", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


def _dates(start: str, end: str) -> list[str]:
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def backfill_bronze(spark: SparkSession, files: DataFrame, start_date: str, end_date: str,
                    bronze_path: str, progress_path: str, dates_per_job: int = 16,
                    now=None) -> DataFrame:
    """Ingest every landed date in a range, date by date, resumable.

    The files of all dates still to do are read and parsed once, into a table
    partitioned by date. One aggregate finds each date's status (no files,
    invalid, or its row count). Dates are then written in groups of
    ``dates_per_job``, each from its own partitions, and recorded in
    ``progress_path`` after each group. A restart skips dates recorded as
    written; a group that was written but not recorded is replaced by itself.
    Returns the status of every date in the range.
    """
    done = set()
    if FS.exists(spark, progress_path):
        prior = spark.read.schema(BACKFILL_SCHEMA).parquet(progress_path)
        done = {r["run_date"] for r in prior.filter(F.col("status") == "written")
                .select("run_date").distinct().collect()}
    todo = [d for d in _dates(start_date, end_date) if d not in done]
    dated = files.withColumn("_date", R.file_date(F.col("file_path"))).filter(F.col("_date").isin(todo))
    parsed_path = scratch_path(spark, "backfill")
    parsed = R.parse_envelopes(dated).select("valid", "envelope", "_date")
    parsed.write.partitionBy("_date").parquet(parsed_path)
    parsed = spark.read.schema(parsed.schema).parquet(parsed_path)
    summary = {r["_date"]: r for r in parsed.groupBy("_date").agg(
        F.bool_and("valid").alias("valid"),
        F.sum(F.coalesce(F.size("envelope.records"), F.lit(0))).alias("rows")).collect()}
    for i in range(0, len(todo), dates_per_job):
        group = todo[i:i + dates_per_job]
        good = [d for d in group if d in summary and summary[d]["valid"]]
        if good:
            rows = R.unnest_records(parsed.filter(F.col("_date").isin(good)), extra=["_date"])
            B.write_bronze(B.conform_bronze(rows, extra=["_date"]).withColumnRenamed("_date", "_ingestion_date")
                           .withColumn("_ingested_at", B.clock(now)), bronze_path)
        statuses = [(d, "no_files", 0) if d not in summary else
                    (d, "written", int(summary[d]["rows"] or 0)) if summary[d]["valid"] else (d, "failed", 0)
                    for d in group]
        spark.createDataFrame(statuses, BACKFILL_SCHEMA).write.mode("append").parquet(progress_path)
    progress = spark.read.schema(BACKFILL_SCHEMA).parquet(progress_path)
    in_range = progress.filter(F.col("run_date").between(start_date, end_date))
    # The latest record of a date wins: written beats an earlier failure.
    rank = F.when(F.col("status") == "written", 2).when(F.col("status") == "failed", 1).otherwise(0)
    return (in_range.withColumn("_r", rank).groupBy("run_date")
            .agg(F.max_by(F.struct("status", "rows_written"), F.col("_r")).alias("s"))
            .select("run_date", "s.status", "s.rows_written"))


# Silver -----------------------------------------------------------------

def build_silver(spark: SparkSession, bronze: DataFrame, silver_path: str, date: str | None = None,
                 now=None) -> int:
    """Rebuild silver from bronze, replacing all of it. Returns postings written.

    Each posting is written together with the raw values of its winning
    sighting, so that later merges break ties exactly as a rebuild would. As that
    is one write, a rebuild that stops leaves the old silver whole.
    """
    if date is not None:
        bronze = bronze.filter(F.col("_ingestion_date") == F.lit(date))
    obs = Observation("silver")
    silver = S.stored_silver(S.keep_latest(S.with_keys(bronze)), now)
    Y.write_silver(silver.observe(obs, F.count(F.lit(1)).alias("rows")), silver_path)
    return metrics(obs).get("rows") or 0


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def silver_changes(spark: SparkSession, new_rows: DataFrame, silver_path: str, now=None) -> DataFrame:
    """The stored silver rows, cleaned and raw, of the postings that new sightings insert or change.

    The new rows compete with the stored winning sightings of the same postings
    under the same order as a rebuild; nothing is written to silver.
    """
    new = _materialize(spark, S.keep_latest(S.with_keys(new_rows)).select(*S.WINNERS.names))
    stored = S.winners_of(Y.scan_stored_silver(spark, silver_path))
    old = stored.join(new.select("job_id"), "job_id", "left_semi").select(*S.WINNERS.names)
    merged = S.keep_latest(old.unionByName(new)).alias("m")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"o.{c}")) for c in S.WINNERS.names]
    return _materialize(spark, S.stored_silver(merged.join(old.alias("o"), on=same, how="left_anti"), now))


def merge_into_silver(spark: SparkSession, new_rows: DataFrame, silver_path: str, now=None) -> int:
    """Upsert raw sightings into silver; returns the number of postings inserted or changed.

    Only these are written; rows of other postings keep their ``processed_at``.
    Merging rows that are merged already writes nothing.
    """
    changed = silver_changes(spark, new_rows, silver_path, now)
    n_changed = changed.count()
    if n_changed:
        Y.upsert_silver(changed, silver_path)
    return n_changed


def add_to_silver(new_rows: DataFrame, silver_path: str, now=None) -> None:
    """Upsert raw sightings into silver without reading it, so that the cost is that of the new rows.

    The latest of the new sightings of each posting is stored beside what is there, and
    readers take the latest of all. Adding rows again changes nothing for them.
    """
    Y.upsert_silver(S.stored_silver(S.keep_latest(S.with_keys(new_rows)), now), silver_path)


def merge_silver_day(spark: SparkSession, bronze: DataFrame, silver_path: str, run_date: str,
                     now=None) -> int:
    """Upsert one ingestion date of bronze into silver."""
    day = bronze.filter(F.col("_ingestion_date") == F.lit(run_date))
    return merge_into_silver(spark, day, silver_path, now)


def build_posting_history(spark: SparkSession, bronze: DataFrame, history_path: str) -> DataFrame:
    """Write every version of each posting as a table, replacing its previous contents, and return it."""
    history = posting_history(bronze)
    Y.write_table(history, history_path)
    return Y.scan_table(spark, history_path, history.schema)


# Gold -------------------------------------------------------------------

def gold_frames(skilled: DataFrame) -> dict[str, DataFrame]:
    """The gold tables, from silver with the skills of each posting."""
    return {
        "dim_skills": G.dim_skills(skilled),
        "fact_daily_jobs": G.fact_daily_jobs(skilled),
        "dim_companies": G.dim_companies(skilled),
        "skill_trends": G.skill_trends(skilled),
        "job_skills": G.job_skills(skilled),
    }


def build_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Write the five gold tables from silver, replacing them; returns rows written per table.

    Skills are tagged once and shared by every table.
    """
    skilled = G.with_skills(silver).persist()
    counts = []
    try:
        for name, df in gold_frames(skilled).items():
            obs = Observation(name)
            Y.write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{gold_root.rstrip('/')}/{name}")
            counts.append((name, metrics(obs).get("rows") or 0))
    finally:
        skilled.unpersist()
    return spark.createDataFrame(counts, COUNT_SCHEMA)


MERGED_SCHEMA = "table_name string, row_count long, inserted long, deleted long, updated long"


def merge_gold_day(spark: SparkSession, bronze: DataFrame, silver_path: str, gold_root: str, run_date: str,
                   now=None) -> DataFrame:
    """Merge one ingestion date into silver and bring the gold tables up to date with it.

    Only groups that a changed posting leaves or joins are counted anew, and only
    rows that differ are written. Returns for each table its rows, and how many
    were inserted, deleted and updated. Gold is written first and holds whole
    values, not sums of differences: a merge that stops is repeated in full, and
    repeating a finished one changes nothing.
    """
    day = bronze.filter(F.col("_ingestion_date") == F.lit(run_date))
    changed = silver_changes(spark, day, silver_path, now)
    report = []
    for name, fresh, touched in M.changed_groups(Y.scan_silver(spark, silver_path), changed.select(*SILVER_COLUMNS),
                                                 lambda name: Y.scan_gold(spark, gold_root, name)):
        path, key = f"{gold_root.rstrip('/')}/{name}", GOLD_KEYS[name]
        current = Y.scan_gold(spark, gold_root, name)
        old = Y.matching(current, touched, touched.columns)
        rows = _materialize(spark, M.differences(old, fresh, key))
        kinds = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
        if kinds:
            Y.upsert_table(rows.select("row.*", (F.col("kind") == "deleted").alias("_gone")), path)
            Y.fold_changes(spark, path, GOLD_SCHEMAS[name], key)
        report.append((name, Y.scan_gold(spark, gold_root, name).count(),
                       *[kinds.get(kind, 0) for kind in ("inserted", "deleted", "updated")]))
    if not changed.isEmpty():
        Y.upsert_silver(changed, silver_path)
    return spark.createDataFrame(report, MERGED_SCHEMA)


def rebuild_from_pages(spark: SparkSession, pages: DataFrame, raw_root: str, bronze_path: str, silver_path: str,
                       gold_root: str, now=None) -> int:
    """Rebuild every layer from stored listing pages alone, as after a mended extraction rule. Returns postings written.

    The pages are landed as envelopes and every envelope is ingested under the date it
    is landed under (``undated`` for runs without a valid time), in one pass over all dates.
    Bronze, silver and gold are replaced whole. ``raw_root`` must be a new folder, and no stream may have
    added to ``bronze_path``, as their rows would outlive the rebuild.
    """
    for path in (raw_root, B.streamed_path(bronze_path)):
        if FS.exists(spark, path):
            raise ValueError(f"{path} holds rows that do not come from the pages; choose new folders")
    land_raw_listings(spark, pages, raw_root)
    parsed = R.fail_on_invalid(R.parse_envelopes(R.scan_raw_envelopes(spark, raw_root)))
    date = ["_ingestion_date"]
    records = R.unnest_records(parsed.withColumn(*date, R.file_date(F.col("file_path"))), date)
    B.write_bronze(B.conform_bronze(records, date).withColumn("_ingested_at", B.clock(now)), bronze_path, every_date=True)
    rows = build_silver(spark, B.scan_bronze(spark, bronze_path), silver_path, now=now)
    build_gold(spark, Y.scan_silver(spark, silver_path), gold_root)
    return rows


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    return {name: Y.scan_gold(spark, gold_root, name) for name in GOLD_TABLES}


# Export -----------------------------------------------------------------

def split_serving_rows(spark: SparkSession, silver: DataFrame, gold: dict[str, DataFrame], root: str,
                       now=None) -> DataFrame:
    """Separate what the serving tables would refuse from what can be loaded; returns the refused rows.

    The loadable rows of each table go to ``<root>/<table>``, in its serving shape.
    Refused rows go to one side table, ``<root>/refused``: table name, key, broken
    rules, and the whole row, uncut, as JSON. Together they are all candidates.
    Each write replaces the previous contents.
    """
    marked = Q.mark_refused(X.serving_tables(silver, gold, now))
    refused = []
    for name, df in marked.items():
        loadable = df.filter(F.size("broken_rules") == 0).drop("broken_rules")
        Y.write_table(loadable, f"{root.rstrip('/')}/{name}")
        spec = SERVING_CONSTRAINTS[name]
        key = spec.get("primary_key") or spec["unique"]
        columns = [c for c in df.columns if c != "broken_rules"]
        refused.append(df.filter(F.size("broken_rules") > 0).select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in key else F.lit(None)).cast(REFUSED[c].dataType).alias(c) for c in REFUSED.names[1:-2]],
            "broken_rules", F.to_json(F.struct(*columns), UNCUT).alias("row")))
    Y.write_table(reduce(DataFrame.unionByName, refused), f"{root.rstrip('/')}/refused")
    return Y.scan_table(spark, f"{root.rstrip('/')}/refused", REFUSED)


def export_serving_tables(spark: SparkSession, silver: DataFrame, gold: dict[str, DataFrame],
                          url: str, properties: dict | None = None, now=None,
                          cascade_truncate: bool = False, split_root: str | None = None) -> DataFrame:
    """Load the six serving tables over JDBC, truncating each, parents first, and set aside refused rows.

    ``split_root`` is where :func:`split_serving_rows` keeps loadable and refused
    rows, by default a fresh folder under the session's checkpoint folder. Returns
    (table_name, row_count, rejected_count); rows are counted in the database.
    """
    root = split_root or scratch_path(spark, "export")
    refused = split_serving_rows(spark, silver, gold, root, now).groupBy("table_name").count()
    rejected = {r["table_name"]: r["count"] for r in refused.collect()}
    counts = []
    for name, df in X.serving_tables(silver, gold, now).items():
        X.export_table(Y.scan_table(spark, f"{root}/{name}", df.schema), url, name, properties, cascade_truncate)
        counts.append((name, X.read_table(spark, url, name, properties).count(), rejected.get(name, 0)))
    return spark.createDataFrame(counts, "table_name string, row_count long, rejected_count long")


# Quality ----------------------------------------------------------------

def run_quality_checks(spark: SparkSession, jobs: DataFrame, dim_skills: DataFrame, as_of,
                       min_rows: int = 0, report_path: str | None = None,
                       fail: bool = True) -> DataFrame:
    """Run every check, write the report when a path is given, then fail if any check failed."""
    report = Q.run_quality_checks(spark, jobs, dim_skills, as_of, min_rows, fail=False)
    if report_path:
        Y.write_table(report, report_path)
    failed = report.filter(~F.col("passed")).count()
    if fail and failed:
        raise Q.QualityCheckFailed([tuple(r) for r in report.collect()])
    return report


# Daily run --------------------------------------------------------------

def daily_run(spark: SparkSession, pages: DataFrame, raw_root: str, bronze_path: str,
              silver_path: str, gold_root: str, run_date: str, as_of=None,
              export: dict | None = None, report_path: str | None = None,
              fail: bool = True, now=None) -> DataFrame:
    """One nightly run over stored pages.

    Lands the pages scraped on ``run_date``, ingests that date's envelopes
    into bronze (replacing the date's partitions when there are new rows),
    rebuilds silver from all of bronze and gold from silver, exports when
    ``export`` holds ``url`` (and ``properties``), and returns the quality
    report, failing after writing it when a check failed.
    """
    day_pages = pages.filter(F.to_date(J.parse_scraped_at("scraped_at")) == F.lit(run_date).cast("date"))
    land_raw_listings(spark, day_pages, raw_root)
    files = R.scan_raw_envelopes(spark, raw_root, run_date)
    ingest_bronze(spark, files, run_date, bronze_path, now=now)
    build_silver(spark, B.scan_bronze(spark, bronze_path), silver_path, now=now)
    silver = Y.scan_silver(spark, silver_path)
    build_gold(spark, silver, gold_root)
    gold = read_gold(spark, gold_root)
    if export:
        export_serving_tables(spark, silver, gold, export["url"], export.get("properties"), now)
    return run_quality_checks(spark, silver, gold["dim_skills"], as_of or run_date,
                              report_path=report_path, fail=fail)
