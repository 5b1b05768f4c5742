"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources import storage

BROADCAST_ROWS = 500_000
BATCH_BYTES = 16 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    A lost executor then costs a reread, not the work before it.
    """
    return stored_at(df, storage.new_run_dir(df.sparkSession, purpose))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """As ``stored``, in a given folder. Shuffle files of the work go once the table is written."""
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are removed at the end of the block."""
    paths = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        paths.append(storage.new_run_dir(spark, purpose))
        return stored_at(df, paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            storage.delete_own(spark, path)


def light_slices(batch: pa.RecordBatch, weights: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose rows weigh at most ``most`` together; a heavier row comes alone."""
    ends = np.cumsum(np.concatenate([[0], weights]).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` have at most so many bytes together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        yield from light_slices(batch, sizes.to_numpy(zero_copy_only=False), most_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Marks a stored table of short rows for broadcasting if it has few; otherwise joins with it shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
