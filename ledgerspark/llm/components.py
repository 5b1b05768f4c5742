"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node with a link to another.

    ``links`` has two columns of one type, in any direction; repeated links,
    links of a node with itself and links with a null end add nothing. Each
    step ties the neighbours of a node to the smallest of them, first those
    above it and then those below it, until only stars around the roots are
    left. Steps are joins and partial aggregates; a node with very many links
    is never gathered in one place.
    """
    a, b = (F.col(c) for c in links.columns)
    tied = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components")
    before = None
    while (state := _state(tied)) != before:
        before = state
        both = tied.union(tied.select(F.col("root"), F.col("node"))).toDF("node", "other")
        upper = _towards_smallest(both).where(F.col("other") > F.col("node")).select("other", "smallest").toDF("node", "other")
        below = _towards_smallest(upper.distinct())
        moved = below.select("other", "smallest").union(below.select("node", "smallest")).toDF("node", "root")
        tied = stored(moved.where("node != root").distinct(), "components")
    return tied


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("node").agg(F.min("other").alias("smallest"))
    return pairs.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def _state(tied: DataFrame) -> tuple:
    return tuple(tied.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
