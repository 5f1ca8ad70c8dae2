"""Data-quality checks and stage counts, each returned as a DataFrame.

Every check is evaluated separately, so an error in one does not hide the
others; the report has one (check, observed, passed) row per check.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import functions as J
from jobtide import rules
from jobtide.schemas import SERVING_CONSTRAINTS

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("observed", T.LongType(), True),
    T.StructField("passed", T.BooleanType(), False),
])


class QualityCheckFailed(RuntimeError):
    """Raised after the report is produced when at least one check failed."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failed = [r[0] for r in report_rows if not r[2]]
        super().__init__(f"data-quality checks failed: {', '.join(failed)}")


def quality_checks(jobs: DataFrame, dim_skills: DataFrame, as_of,
                   min_rows: int = 0, days: int = rules.FRESHNESS_DAYS) -> dict:
    """The four checks as name -> (aggregate DataFrame of one ``observed`` value, predicate)."""
    return {
        "jobs_not_empty": (jobs.agg(F.count(F.lit(1)).alias("observed")), lambda n: n > 0),
        "no_duplicate_job_ids": (
            jobs.groupBy("job_id").count().filter(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("observed")),
            lambda n: n == 0),
        "skills_extracted": (dim_skills.agg(F.count(F.lit(1)).alias("observed")), lambda n: n > 0),
        "recent_data": (
            jobs.agg(F.count_if(F.col("scraped_at") >= J.day_floor(as_of, days)).alias("observed")),
            lambda n: n >= min_rows),
    }


def run_quality_checks(spark: SparkSession, jobs: DataFrame, dim_skills: DataFrame, as_of,
                       min_rows: int = 0, days: int = rules.FRESHNESS_DAYS,
                       fail: bool = False) -> DataFrame:
    """Evaluate every check and return the report.

    Each check runs as its own small aggregate; a check that raises is
    reported with ``observed`` NULL and ``passed`` false. With ``fail=True``
    a :class:`QualityCheckFailed` carrying the report rows is raised when any
    check failed.
    """
    rows = []
    for name, (agg, predicate) in quality_checks(jobs, dim_skills, as_of, min_rows, days).items():
        try:
            observed = agg.first()["observed"]
            observed = int(observed) if observed is not None else None
            passed = observed is not None and bool(predicate(observed))
        except Exception as exc:  # a failing check must not hide the others
            log.error("quality check %s errored: %s", name, exc)
            observed, passed = None, False
        rows.append((name, observed, passed))
    if fail and not all(r[2] for r in rows):
        raise QualityCheckFailed(rows)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _row_rules(table: str, constraints=SERVING_CONSTRAINTS) -> dict[str, Column]:
    """Constraint name -> whether a row of ``table`` breaks it, for lengths and NOT NULL."""
    spec = constraints[table]
    return ({f"{table}.{c}.max_length": F.coalesce(F.length(c) > limit, F.lit(False))
             for c, limit in spec.get("max_length", {}).items()}
            | {f"{table}.{c}.not_null": F.col(c).isNull() for c in spec.get("not_null", [])})


def mark_refused(tables: dict[str, DataFrame], constraints=SERVING_CONSTRAINTS) -> dict[str, DataFrame]:
    """The serving tables with ``broken_rules``: the ascending names of the constraints for which a row is refused.

    These are lengths, NOT NULL, and references to a row that is itself refused.
    Repeated keys are not refused here; silver and gold have none. Rows that can
    be loaded have an empty list.
    """
    marked = {}
    for table, df in tables.items():
        names = [F.when(broken, F.lit(name)) for name, broken in _row_rules(table, constraints).items()]
        marked[table] = df.withColumn("broken_rules", F.array_sort(F.array_compact(F.array(*names))))
    for table in tables:
        for column, (parent, parent_column) in constraints[table].get("references", {}).items():
            gone = (marked[parent].filter(F.size("broken_rules") > 0)
                    .select(F.col(parent_column).alias(column), F.array(F.lit(f"{table}.{column}.references")).alias("_more"))
                    .distinct())
            more = F.coalesce("_more", F.array().cast("array<string>"))
            marked[table] = (marked[table].join(gone, column, "left")
                             .withColumn("broken_rules", F.array_sort(F.concat("broken_rules", more)))
                             .select(*tables[table].columns, "broken_rules"))
    return marked


def check_constraints(tables: dict[str, DataFrame], constraints=SERVING_CONSTRAINTS) -> DataFrame:
    """Violation counts of every serving-table constraint, met ones included.

    ``<table>.<column>.max_length`` counts non-NULL values longer than the
    limit; ``<table>.<column>.not_null`` counts NULLs; ``<table>.primary_key``
    and ``<table>.unique`` count rows beyond the first of each repeated key,
    ignoring keys with a NULL part; ``<table>.<column>.references`` counts
    child rows whose key is absent from the parent.

    Each table is computed once: its rows are grouped by key with their
    violations, and everything else is counted on the groups. A table that
    references another is grouped on by the reference and joined to its parent.
    """
    grouped = {}
    for table, spec in constraints.items():
        kind = "primary_key" if "primary_key" in spec else "unique"
        broken = [F.count_if(rule).alias(name) for name, rule in _row_rules(table, constraints).items()]
        whole_key = F.lit(True)
        for column in spec[kind]:
            whole_key = whole_key & F.col(column).isNotNull()
        groups = tables[table].groupBy(*spec[kind]).agg(F.count(F.lit(1)).alias("_rows"), *broken)
        grouped[table] = groups.withColumn(f"{table}.{kind}", F.when(whole_key, F.col("_rows") - 1).otherwise(0))

    def counts(df: DataFrame) -> list[str]:
        return [name for name in df.columns if "." in name]

    for table, spec in constraints.items():
        for column, (parent, parent_column) in spec.get("references", {}).items():
            child = grouped.pop(table)
            links = (child.groupBy(F.col(column).alias("_reference"))
                     .agg(*[F.sum(f"`{name}`").alias(name) for name in counts(child)], F.sum("_rows").alias("_links")))
            both = grouped[parent].join(links, F.col(parent_column) == F.col("_reference"), "full")
            orphans = F.when(F.col("_rows").isNull() & F.col("_reference").isNotNull(), F.col("_links")).otherwise(0)
            grouped[parent] = both.withColumn(f"{table}.{column}.references", orphans).drop("_reference", "_links")
    reports = []
    for df in grouped.values():
        totals = df.agg(*[F.coalesce(F.sum(f"`{name}`"), F.lit(0)).alias(name) for name in counts(df)])
        reports.append(totals.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("constraint_name"), F.col(f"`{name}`").cast("long").alias("violations"))
            for name in totals.columns]))))
    return reduce(DataFrame.unionByName, reports)


def stage_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows per stage and board: bronze sightings, bronze rows without a board id, silver postings."""
    b = (bronze.groupBy("source")
         .agg(F.count(F.lit(1)).alias("bronze"),
              F.count_if(F.col("source_job_id") == F.lit("")).alias("bronze_empty_id")))
    b = b.select("source", F.explode(F.array(
        F.struct(F.lit("bronze").alias("stage"), F.col("bronze").alias("rows")),
        F.struct(F.lit("bronze_empty_id").alias("stage"), F.col("bronze_empty_id").alias("rows")),
    )).alias("s")).select("s.stage", "source", "s.rows")
    s = silver.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("silver").alias("stage"), "source", "rows")
    return b.unionByName(s).filter(F.col("rows") > 0).select(
        "stage", "source", F.col("rows").cast("long").alias("rows"))
