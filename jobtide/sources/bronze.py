"""Bronze storage: conform raw records, stamp ingestion, write and scan.

Bronze is Parquet partitioned by ``_ingestion_date`` and ``source``. A rerun of
a date replaces that date instead of appending to it, and other dates are
untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobtide.schemas import BRONZE, RECORD_FIELDS
from jobtide.session import metrics
from jobtide.sources import files as FS

PARTITION_COLUMNS = ["_ingestion_date", "source"]


def conform_bronze(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The nine record fields as strings, in schema order; missing fields are NULL.

    Rows without ``source`` or ``source_job_id`` fail the job: file readers do
    not enforce nullability, so the check is an expression of the plan.
    """
    present = set(records.columns)
    cols = [F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in RECORD_FIELDS]
    checked = records.select(*cols, *(extra or []))
    bad = F.col("source").isNull() | F.col("source_job_id").isNull()
    return checked.filter(F.when(bad, F.raise_error(F.lit("record without source or source_job_id")))
                          .otherwise(F.lit(True)))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Concatenate record frames of different extractors, duplicates kept.

    Columns are matched by name; a column one source lacks is NULL in its
    rows, so any frame that passes :func:`conform_bronze` can be added.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def clock(now) -> Column:
    """The run's clock: the query's current time, or a fixed ``now``."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, (dt.datetime, dt.date)):
        now = now.isoformat()
    return F.lit(now).cast("timestamp")


def stamp_ingestion(records: DataFrame, run_date: str, now=None) -> DataFrame:
    """Add ``_ingested_at`` (one clock value for the run) and ``_ingestion_date``."""
    return records.withColumns({"_ingested_at": clock(now), "_ingestion_date": F.lit(run_date)})


def write_bronze(df: DataFrame, path: str, every_date: bool = False) -> int:
    """Write bronze rows partitioned by ingestion date and source; returns the rows written.

    The rows of every ingestion date present in ``df`` are replaced, also those
    of sources that are absent now; other dates, and all of them when there
    are no new rows, stay as they are. With ``every_date`` the new rows take the
    place of the whole table, and dates without any end up empty.
    """
    spark = df.sparkSession
    written = Observation("bronze")
    (df.select(*BRONZE.names)
       .observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("parts"))
       .hint("rebalance", *PARTITION_COLUMNS)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*PARTITION_COLUMNS)
       .parquet(path))
    found = metrics(written)
    parts = {tuple(part) for part in found.get("parts") or []}
    dates = {date for date, _ in parts}
    nothing = spark.createDataFrame([], BRONZE).drop(*PARTITION_COLUMNS)
    for part, folder in FS.partition_folders(spark, path, PARTITION_COLUMNS).items():
        if (every_date or part[0] in dates) and part not in parts:
            nothing.write.mode("overwrite").parquet(folder)
    return found.get("rows") or 0


def streamed_path(path: str) -> str:
    """Where streams add bronze rows: beside the table, in a folder for each batch."""
    return path.rstrip("/") + "_streamed"


def scan_bronze(spark: SparkSession, path: str, date: str | None = None) -> DataFrame:
    """Bronze rows of batch jobs and streams, optionally of one ingestion date (a partition filter).

    Folders hold an empty source as NULL. It is read back as '', as no row has a NULL source.
    """
    rows = spark.createDataFrame([], BRONZE)
    streamed = streamed_path(path)
    batches = [f"{streamed}/{folder}" for folder in FS.complete_folders(spark, streamed)]
    for places in ([path] if FS.exists(spark, path) else [], batches):
        if places:
            found = spark.read.schema(BRONZE).option("basePath", streamed if places is batches else path).parquet(*places)
            if date is not None:
                found = found.filter(F.col("_ingestion_date") == F.lit(date))
            rows = rows.unionByName(found.select(*BRONZE.names))
    return rows.withColumn("source", F.coalesce("source", F.lit("")))
