"""Export of the report tables to a relational warehouse, and loading them back.

Nested columns (arrays, structs) travel as JSON text that keeps non-ASCII
characters and null fields; dates and numbers keep their types. Two targets:

- a JDBC URL (``jdbc:...``): each non-empty table replaces its warehouse table
  with ``write.jdbc(mode="overwrite")`` in batches;
- a folder: each table is a versioned Parquet table with its Spark schema
  beside it, published through an atomic ``_current`` pointer.

An empty table is skipped and the warehouse keeps its previous rows.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from . import storage

JDBC_BATCH_SIZE = 500


def _is_nested(t) -> bool:
    return isinstance(t, (ArrayType, StructType, MapType))


def to_warehouse_rows(df: DataFrame) -> DataFrame:
    """Nested columns to JSON text (null fields kept); other columns unchanged."""
    return df.select(*[
        F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name) if _is_nested(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ])


def from_warehouse_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Inverse of :func:`to_warehouse_rows` given the original schema."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if _is_nested(f.dataType):
            c = F.from_json(c, f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                  jdbc_properties: dict | None = None) -> DataFrame:
    """Replace each non-empty table in ``target``; returns (name, rows_written, skipped)."""
    from ..plans.parallel import run_all

    written = run_all({name: (lambda n=name, d=df: _export_one(spark, n, d, target, jdbc_properties or {}))
                       for name, df in tables.items()})
    report = [(name, rows, rows == 0) for name, rows in written.items()]
    return spark.createDataFrame(report, "name string, rows_written bigint, skipped boolean").select(
        "name", F.when(F.col("skipped"), F.lit(0)).otherwise(F.col("rows_written")).alias("rows_written"),
        "skipped",
    )


def _export_one(spark, name, df, target, props) -> int:
    out = to_warehouse_rows(df)
    if target.startswith("jdbc:"):
        if out.isEmpty():
            return 0
        obs = Observation(name)
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.jdbc(
            target, name, mode="overwrite", properties={"batchsize": str(JDBC_BATCH_SIZE), **props}
        )
        return int(obs.get["rows"])
    table_dir = f"{target.rstrip('/')}/{name}"
    version = storage.unique_name()
    obs = Observation(name)
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{table_dir}/{version}")
    rows = int(obs.get["rows"])
    if rows == 0:
        storage.delete_own(spark, f"{table_dir}/{version}")
        return 0
    storage.write_text_atomic(spark, f"{table_dir}/{version}/_schema.json", df.schema.json())
    storage.publish(spark, f"{table_dir}/_current", version)
    return rows


def load_table(spark: SparkSession, source: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """One table back with its nested columns and types restored; None when absent."""
    if source.startswith("jdbc:"):
        if schema is None:
            raise ValueError("loading from JDBC needs the table schema")
        try:
            return from_warehouse_rows(spark.read.jdbc(source, name), schema)
        except Exception as error:
            if re.search(r"(relation|table|object).*(not found|does not exist|doesn't exist)|no such table", str(error), re.IGNORECASE):
                return None
            raise
    table_dir = f"{source.rstrip('/')}/{name}"
    version = storage.read_published(spark, f"{table_dir}/_current")
    if version is None:
        return None
    path = f"{table_dir}/{version.strip()}"
    if schema is None:
        schema = StructType.fromJson(json.loads(storage.read_text(spark, f"{path}/_schema.json")))
    return from_warehouse_rows(spark.read.parquet(path), schema)


def load_tables(spark: SparkSession, source: str, names: list[str],
                schemas: dict[str, StructType] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the named tables; also returns a report (name, present, rows) with missing ones."""
    loaded, report = {}, []
    for name in names:
        df = load_table(spark, source, name, (schemas or {}).get(name))
        if df is None:
            report.append((name, False, None))
        else:
            loaded[name] = df
            report.append((name, True, df.count()))
    return loaded, spark.createDataFrame(report, "name string, present boolean, rows bigint")
