"""Landed JSON envelopes: landing, scanning, parsing and unnesting.

An envelope is one JSON object ``{source, scraped_at, record_count,
records[]}`` per board and scrape run, stored under
``<root>/<source>/<YYYY-MM-DD>/``. Files are read on the executors as whole
texts and parsed with ``from_json``; nothing passes through the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.schemas import RAW_FILES, RAW_RECORD, RECORD_FIELDS
from jobtide.sources import files as FS

log = logging.getLogger(__name__)

# Parse schema of a body. record_count is kept as text: a count of the wrong
# type must not make an otherwise valid file unreadable, and it is never
# trusted anyway (the records array is).
PARSE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("scraped_at", T.StringType(), True),
    T.StructField("record_count", T.StringType(), True),
    T.StructField("records", T.ArrayType(RAW_RECORD, True), True),
    T.StructField("_corrupt_record", T.StringType(), True),
])
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", **STRICT}


def file_date(file_path: Column) -> Column:
    """The date segment (second of the last three) of a landed file's path."""
    return F.regexp_extract(file_path, r"([^/]+)/[^/]+$", 1)


def scan_raw_envelopes(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """Landed files under ``root`` as (file_path, body), one row per file.

    Reads ``<root>/<source>/<date>/*.json`` and, of each run landed there as a
    folder of envelopes, the newest landing. ``date`` limits the scan. No file
    gives an empty frame, not an error.
    """
    day = f"{root.rstrip('/')}/*/{date or '*'}"
    paths = ([f"{day}/*.json"] if FS.any_match(spark, f"{day}/*.json") else []) + FS.latest_runs(spark, f"{day}/*")
    if not paths:
        log.warning("no raw files match %s", day)
        return spark.createDataFrame([], RAW_FILES)
    files = spark.read.text(paths, wholetext=True)
    # The envelopes of a run folder are named by folder and file, so that the date stays second to last.
    path = F.regexp_replace(F.col("_metadata.file_path"), r"(\.landed-\d+)/", "$1-")
    return files.select(F.regexp_extract(path, r"([^/]+/[^/]+/[^/]+)$", 1).alias("file_path"),
                        F.col("value").alias("body"))


def select_date(files: DataFrame, run_date: str) -> DataFrame:
    """Files whose path has ``run_date`` as its date segment."""
    return files.filter(file_date(F.col("file_path")) == F.lit(run_date))


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Parse each file's body; adds ``envelope`` and ``valid``.

    A file is invalid when its body is not a JSON object of the envelope
    shape, or when any record lacks ``source`` or ``source_job_id``.
    """
    parsed = files.withColumn("envelope", F.from_json("body", PARSE_SCHEMA, PARSE_OPTIONS))
    # The parser stops behind the first object; as the only element of a list, nothing may follow it.
    alone = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>", STRICT)) == 1
    missing_key = F.exists(F.col("envelope.records"),
                           lambda r: r["source"].isNull() | r["source_job_id"].isNull())
    valid = (F.col("envelope").isNotNull()
             & F.col("envelope._corrupt_record").isNull()
             & F.coalesce(alone, F.lit(False))
             & ~F.coalesce(missing_key, F.lit(False)))
    return parsed.withColumn("valid", valid)


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Keep the plan as is but raise inside the job if any file is invalid.

    Used by batch ingest: the error surfaces while the output is still staged,
    so the write is aborted and nothing is committed.
    """
    return parsed.filter(F.when(F.col("valid"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid raw envelope: "), F.col("file_path")))))


def unnest_records(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of each file's records array, as nine string columns.

    A body without records, or with records NULL or empty, gives no rows;
    missing keys are NULL and extra keys are dropped.
    """
    extra = extra or []
    return (parsed.select(*extra, F.explode("envelope.records").alias("r"))
            .select(*extra, *[F.col(f"r.{name}").alias(name) for name in RECORD_FIELDS]))


# Landing ------------------------------------------------------------------

def envelopes(records: DataFrame, runs: DataFrame, pages_per_envelope: int = 64) -> DataFrame:
    """Group extracted records into envelopes, one or more per board and run.

    ``records`` carries ``page_id`` and the nine record fields; ``runs``
    lists every (source, scraped_at) to land, so a run without records still
    gets one envelope with an empty list. Records are split by page-id range
    (``pages_per_envelope`` ids per envelope), which bounds the size of any
    one envelope without a per-run sort. Within an envelope, records keep
    page order and their order on the page (``ordinal``).
    """
    keyed = records.withColumn("part", F.floor(F.col("page_id") / F.lit(pages_per_envelope)))
    grouped = (keyed.groupBy("source", "scraped_at", "part")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "page_id", "ordinal", F.struct(*RECORD_FIELDS).alias("record")))).alias("_r")))
    grouped = grouped.select("source", "scraped_at", "part",
                             F.transform("_r", lambda x: x["record"]).alias("records"))
    empty_runs = (runs.select("source", "scraped_at").distinct()
                  .join(grouped.select("source", "scraped_at"), ["source", "scraped_at"], "left_anti")
                  .select("source", "scraped_at", F.lit(0).cast("long").alias("part"),
                          F.array().cast(T.ArrayType(RAW_RECORD)).alias("records")))
    return grouped.unionByName(empty_runs).select(
        "source", "scraped_at", "part",
        F.size("records").cast("long").alias("record_count"), "records")
