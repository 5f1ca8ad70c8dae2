"""Intermediate tables in the cluster's shared folder, and batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.session import scratch_path

Value = TypeVar("Value")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: later stages reread committed files, so a lost
    executor costs one task and not the whole history of the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What this worker process keeps between tasks: at most one value, as Spark reuses workers for other work.
_kept: dict[object, object] = {}


def kept_by_worker(key: object, build: Callable[[], Value]) -> Value:
    """A value that is built once in each worker process and dropped when the process turns to other texts."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def drop_kept(keep: object = None) -> None:
    """Forget what this worker process keeps for other work."""
    if keep not in _kept:
        _kept.clear()


def slices(texts: list[str], max_bytes: int = 1 << 19) -> Iterator[list[str]]:
    """Texts in lists of about ``max_bytes`` characters; a single longer text stays whole in a list of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > max_bytes:
            yield texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield texts[start:]


def text_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 19,
                 keep: object = None) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches as :func:`slices` cuts their texts, and return both; null texts read as empty.

    ``keep`` is the key of the :func:`kept_by_worker` value that the caller uses, if any.
    """
    drop_kept(keep)
    for batch in batches:
        start = 0
        for texts in slices([t or "" for t in batch.column("text").to_pylist()], max_bytes):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)
