"""File layout helpers built on the Hadoop FileSystem of the session.

Only names are handled here; no data passes through the driver.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _glob(spark: SparkSession, pattern: str) -> Iterator:
    fs, jvm = _fs(spark, pattern)
    return (status.getPath() for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or [])


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def any_match(spark: SparkSession, pattern: str) -> bool:
    return next(_glob(spark, pattern), None) is not None


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that a finished Spark write has marked, sorted."""
    return sorted(p.getParent().getName() for p in _glob(spark, f"{path.rstrip('/')}/*/_SUCCESS"))


def partition_folders(spark: SparkSession, path: str, keys: list[str]) -> dict[tuple[str, ...], str]:
    """The innermost ``key=value`` folders under ``path`` by their values; an empty value has Spark's name for NULL."""
    found = {}
    for innermost in _glob(spark, "/".join([path.rstrip("/"), *(f"{k}=*" for k in keys)])):
        values, folder = [], innermost
        for _ in keys:
            values.append(_unescape(folder.getName().split("=", 1)[1]))
            folder = folder.getParent()
        found[tuple(reversed(values))] = innermost.toString()
    return found


def publish_runs(spark: SparkSession, staging: str, root: str, keys: list[str]) -> None:
    """Move each ``staging/k1=v1/../kn=vn`` folder to ``root/v1/../vn.landed-<time>``.

    One move per folder, whatever it holds. Earlier landings of the same run
    stay beside it; :func:`latest_runs` lists the newest. The staging folder,
    made by the caller in the same run, is removed.
    """
    fs, jvm = _fs(spark, staging)
    stamp = f"{time.time_ns():020d}"
    for values, folder in sorted(partition_folders(spark, staging, keys).items()):
        target = jvm.org.apache.hadoop.fs.Path("/".join([root.rstrip("/"), *values]) + f".landed-{stamp}")
        fs.mkdirs(target.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(folder), target):
            raise OSError(f"could not move {folder} to {target}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


def latest_runs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the newest landing of each run among the folders that match ``pattern``."""
    newest: dict[str, str] = {}
    for path in sorted(p.toString() for p in _glob(spark, f"{pattern}.landed-*")):
        newest[path.rsplit(".landed-", 1)[0]] = path
    return sorted(newest.values())


def _unescape(value: str) -> str:
    # Partition values are path-escaped as %XX by the writer.
    if value == "__HIVE_DEFAULT_PARTITION__":
        return ""
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), value)
