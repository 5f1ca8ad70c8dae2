"""Silver and gold storage: tables whose contents are replaced or upserted safely.

A table is a folder of versions. Replacing it writes a new ``base-*`` folder
and upserting it adds a small ``changes-*`` folder with the changed rows only;
nothing that was there is touched. A folder counts once Spark has marked it
complete, so a write that fails leaves the table as it was. Readers take the
latest complete base and, for keyed tables, the last change of each key; of
silver, the row made from each posting's latest sighting, so sightings can be added
to it unseen. After a
set number of changes the current rows become a new base, so a reader never has
to open more. Folders older than the latest base are no longer read and may be
removed by whoever keeps the storage.

Silver bases are partitioned by ``district``. The table board has no
locations, so about half of all postings sit in the NULL district; writes
use a ``rebalance`` hint on the partition column, which lets adaptive
execution split that partition into right-sized files instead of sending it
to one task.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators.silver import latest_stored
from jobtide.schemas import GOLD_KEYS, GOLD_SCHEMAS, SILVER_COLUMNS, STORED_SILVER
from jobtide.sources import files as FS


def _new_folder(path: str, kind: str) -> str:
    return f"{path.rstrip('/')}/{kind}-{time.time_ns():020d}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table; the previous contents stay readable until the new ones are complete."""
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*(partition_by or [])).parquet(_new_folder(path, "base"))


def upsert_table(rows: DataFrame, path: str) -> None:
    """Add changed rows (whole rows, one per key) to a keyed table; rows with a true ``_gone`` are removed from it."""
    rows.write.parquet(_new_folder(path, "changes"))


def _current_folders(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The latest base of a table and the changes made since."""
    folders = FS.complete_folders(spark, path)
    bases = [f for f in folders if f.startswith("base-")]
    if not bases:
        raise FileNotFoundError(f"no complete table at {path}")
    stamp = bases[-1].removeprefix("base-")
    return bases[-1], [f for f in folders if f.startswith("changes-") and f.removeprefix("changes-") > stamp]


def scan_table(spark: SparkSession, path: str, schema: T.StructType, key: list[str] | None = None) -> DataFrame:
    """The current rows of a table; ``key`` names the columns by which it is upserted, NULL equal to NULL."""
    latest, changes = _current_folders(spark, path)
    base = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{latest}").select(*schema.names)
    if not changes:
        return base
    changed = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_gone", T.BooleanType())]))
               .parquet(*[f"{path.rstrip('/')}/{f}" for f in changes])
               .select(F.regexp_extract("_metadata.file_path", r"/changes-(\d+)/", 1).alias("_at"),
                       F.struct(*key).alias("_key"), F.struct(*schema.names, "_gone").alias("_row"))
               .groupBy("_key").agg(F.max_by("_row", "_at").alias("_row")).select("_row.*"))
    rest = matching(base, changed, key, "left_anti")
    return rest.unionByName(changed.filter("_gone is not true").drop("_gone"))


def fold_changes(spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                 after: int = 16) -> None:
    """Make a table's current rows its new base once ``after`` changes have been added to the old one."""
    if len(_current_folders(spark, path)[1]) >= after:
        write_table(scan_table(spark, path, schema, key), path)


def matching(rows: DataFrame, others: DataFrame, key: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is (or, with ``left_anti``, is not) among those of ``others``, NULL equal to NULL."""
    keys = others.select(*[F.col(c).alias(f"_other_{c}") for c in key])
    return rows.join(keys, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in key], how)


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace silver, partitioned by district; rows carry their raw values (``STORED_SILVER``)."""
    write_table(silver.select(*STORED_SILVER.names), path, ["district"])


def upsert_silver(rows: DataFrame, path: str) -> None:
    """Add postings, one row per ``job_id``; each counts if no stored row was made from a later sighting."""
    upsert_table(rows.select(*STORED_SILVER.names), path)
    spark = rows.sparkSession
    if len(_current_folders(spark, path)[1]) >= 16:
        write_silver(scan_stored_silver(spark, path), path)


def scan_stored_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver with the raw values that each row was made from; a NULL district reads back as NULL."""
    latest, changes = _current_folders(spark, path)
    read = spark.read.schema(STORED_SILVER)
    base = read.parquet(f"{path.rstrip('/')}/{latest}").select(*STORED_SILVER.names)
    if not changes:
        return base
    return latest_stored(base.unionByName(read.parquet(*[f"{path.rstrip('/')}/{f}" for f in changes])))


def scan_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver with its declared schema."""
    return scan_stored_silver(spark, path).select(*SILVER_COLUMNS)


def scan_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One gold table by name, with its declared schema."""
    return scan_table(spark, f"{root.rstrip('/')}/{name}", GOLD_SCHEMAS[name], GOLD_KEYS[name])
