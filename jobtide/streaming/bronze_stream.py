"""Continuous ingest of landed envelopes into bronze, with a quarantine for bad files.

The input is a stream of landed files, one row per file (``file_path``,
``body``): for example ``readStream.text(..., wholetext=True)`` over the
landing folder, or a stream over a table of landed files. Each micro-batch is
parsed once:

* valid files are unnested into bronze rows, partitioned by ``_ingestion_date``
  (the date segment of the file's path) and ``source``;
* invalid files (not JSON, or a record without ``source`` or
  ``source_job_id``) go whole to the quarantine table with their path.

Every batch has a folder of its own in both tables, named by the stream and the
batch's number. A batch that is repeated after a stop replaces its own folders,
so files are neither lost nor repeated, wherever the stream stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.schemas import BRONZE
from jobtide.sources import bronze as B
from jobtide.sources import raw as R


def bronze_from_files(parsed: DataFrame) -> DataFrame:
    """Bronze rows of the valid ones among parsed files."""
    rows = R.unnest_records(parsed.filter("valid"), extra=["file_path"])
    return rows.withColumns({"_ingested_at": F.current_timestamp(),
                             "_ingestion_date": R.file_date(F.col("file_path"))}).select(*BRONZE.names)


def quarantine_from_files(parsed: DataFrame) -> DataFrame:
    """The invalid ones among parsed files, whole, with their path and the time they were set aside."""
    return parsed.filter("not valid").select("file_path", "body", F.current_timestamp().alias("_quarantined_at"))


def start_bronze_ingest(files: DataFrame, bronze_path: str, quarantine_path: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest; ``checkpoint`` keeps its progress and names its batches."""
    stream = hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={stream}-{batch_id:012d}"
        parsed = R.parse_envelopes(batch).persist()
        try:
            (bronze_from_files(parsed).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(*B.PARTITION_COLUMNS).parquet(f"{B.streamed_path(bronze_path)}/{folder}"))
            quarantine_from_files(parsed).write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/{folder}")
        finally:
            parsed.unpersist()

    return (files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
