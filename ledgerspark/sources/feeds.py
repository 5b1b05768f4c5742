"""Typed scans of the landed feeds.

Each feed is one Parquet table under a landed root, ``<root>/<feed>.parquet``.
Scans always use the explicit schema of :mod:`.schemas`, so a column that a
landing left out reads as typed NULLs and a missing feed reads as an empty
typed table instead of failing the run.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .schemas import FEED_SCHEMAS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str, required: bool = False) -> DataFrame:
    schema = FEED_SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(feed_path(root, name))
    except AnalysisException as exc:
        if required:
            raise
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def in_file_order(table: DataFrame) -> DataFrame:
    """Adds ``position``, which sorts rows by file name and place in the file.

    Spark reads large files first and splits them, so the order in which rows
    come says nothing once a table has several files. An absent feed has no
    rows and gets no ``position``.
    """
    if not table.inputFiles():
        return table
    return table.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("position"))


class Feeds:
    """Lazy accessor for the feeds of one landed root: ``Feeds(spark, root).receivables``.

    A feed named in ``required`` raises an error if it is missing.
    """

    def __init__(self, spark: SparkSession, root: str, required: Collection[str] = ()):
        self.spark = spark
        self.root = root
        self.required = required

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_SCHEMAS:
            return read_feed(self.spark, self.root, name, name in self.required)
        raise AttributeError(name)


def read_feed_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a file stream: its folder of part files, or the single landed file.

    A micro-batch takes all files that are new, or at most ``files_per_trigger``.
    """
    from . import storage

    path = feed_path(root, name)
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
