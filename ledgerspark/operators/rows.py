"""Assembling one-row reports from one-row aggregates without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*parts: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row DataFrames.

    Each part becomes exactly one scalar subquery returning a struct; its
    fields are expanded in a second projection, which the optimizer does not
    merge into the first because that would duplicate the subquery. The parts
    are independent aggregates and no join is planned.
    """
    spark = parts[0].sparkSession
    structs = [
        p.select(F.struct(*p.columns).alias("_s")).scalar().alias(f"_p{i}") for i, p in enumerate(parts)
    ]
    fields = [F.col(f"_p{i}.{c}").alias(c) for i, p in enumerate(parts) for c in p.columns]
    return spark.range(1).select(*structs).select(*fields)
