"""Serving shape of silver and gold, and export to a database over JDBC.

Target tables are truncated, never dropped, so keys, foreign keys and views
defined on them survive a reload; ``jobs`` loads before ``job_skills``,
whose rows reference it. Connection details come from the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clock(now) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, (dt.datetime, dt.date)):
        now = now.isoformat()
    return F.lit(now).cast("timestamp")


def serving_tables(silver: DataFrame, gold: dict[str, DataFrame], now=None) -> dict[str, DataFrame]:
    """The six serving tables, parents before children: serving column names, audit times, no nested columns.

    ``dim_skills.skill`` becomes ``skill_name``; ``skill_trends`` gets a
    ``week_start`` date and ``skill_name`` and loses rows without a week;
    ``dim_companies`` loses ``recent_jobs``, which has no SQL column type.
    """
    clock = _clock(now)
    return {
        "jobs": silver.withColumn("created_at", clock),
        "dim_skills": gold["dim_skills"].select(
            F.col("skill").alias("skill_name"), "job_count", "unique_jobs", "last_seen",
            clock.alias("updated_at")),
        "job_skills": gold["job_skills"].select("job_id", "skill_name"),
        "dim_companies": gold["dim_companies"].select(
            "company_normalized", "total_jobs", "unique_roles", clock.alias("updated_at")),
        "fact_daily_jobs": gold["fact_daily_jobs"].select(
            "post_date", "source", "district", "category", "job_count", "unique_companies"),
        "skill_trends": gold["skill_trends"].filter(F.col("week").isNotNull()).select(
            F.to_date("week").alias("week_start"), F.col("skill").alias("skill_name"), "job_count"),
    }


def export_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 cascade_truncate: bool = False) -> None:
    """Replace a table's rows over JDBC by truncating it, keeping its definition."""
    writer = (df.write.mode("overwrite")
              .option("truncate", "true")
              .option("cascadeTruncate", "true" if cascade_truncate else "false"))
    writer.jdbc(url, table, properties=dict(properties or {}))


def read_table(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
