"""Keyed de-duplication shared by the ingest, upsert and streaming paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(updated_at: str = "updated_at", created_at: str = "created_at") -> list[Column]:
    """Newest first: latest updated_at (NULL oldest), then latest created_at."""
    return [F.col(updated_at).desc_nulls_last(), F.col(created_at).desc_nulls_last()]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    Written as ``row_number() = 1`` so Spark plans a partial group limit on the
    map side before the shuffle; a key with very many versions is reduced to
    one row per input partition before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Places that key hashes are marked at, 64 to a row; they bound what is sent to every task.
MARKS = 2**25


def _marked(df: DataFrame, key: str, hashes: DataFrame) -> DataFrame:
    """Adds ``_marked``: false only where the hash of ``key`` is surely not among ``hashes`` (one column, ``_hash``)."""
    place = f"pmod(_hash, {MARKS}L)"
    marks = hashes.groupBy(F.expr(f"shiftright({place}, 6)").alias("_block")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 AS int)))").alias("_bits"))
    hashed = df.withColumn("_hash", F.xxhash64(key))
    found = hashed.join(F.broadcast(marks), F.expr(f"shiftright({place}, 6)") == F.col("_block"), "left")
    return found.select(*df.columns, F.expr(f"coalesce(getbit(_bits, cast({place} % 64 AS int)), 0) = 1").alias("_marked"))


def _key_hashes(keys: DataFrame, key: str) -> DataFrame:
    return keys.select(F.xxhash64(key).alias("_hash"))


def with_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in the same column of ``keys``; most others are left out before the join moves any."""
    near = _marked(df, key, _key_hashes(keys, key)).where("_marked").select(*df.columns)
    return near.join(keys.select(key), key, "left_semi").select(*df.columns)


def without_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in the same column of ``keys``; most of them stay where they are."""
    marked = _marked(df, key, _key_hashes(keys, key))
    near = marked.where("_marked").join(keys.select(key), key, "left_anti")
    return marked.where("NOT _marked").select(*df.columns).unionByName(near.select(*df.columns))


def with_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Adds ``_marked``: false only on rows that are surely alone with their ``key``, so that they need no ranking."""
    counts = _key_hashes(df, key).groupBy("_hash").agg(F.count("*").alias("_n"))
    return _marked(df, key, counts.where("_n > 1").select("_hash"))


def rank_by_amount(df: DataFrame, amount: str, rank: str) -> DataFrame:
    """Adds ``rank``: 1 plus the number of rows with a larger ``amount``, which is never null.

    Rows are counted per distinct amount, and amounts are ordered within bands
    of like size only; the rows in higher bands come from the few band totals.
    No task ever sorts the whole table, as one window over all rows would.
    """
    size = F.log1p(F.abs(F.col(amount).cast("double")))
    band = F.floor(F.signum(F.col(amount).cast("double")) * size * 16)
    amounts = df.groupBy(F.col(amount).alias("_a"), band.alias("_band")).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = amounts.groupBy("_band").agg(F.sum("_n").alias("_t")).select(
        F.col("_band").alias("_b"), F.coalesce(F.sum("_t").over(larger), F.lit(0)).alias("_above")
    )
    within = Window.partitionBy("_band").orderBy(F.col("_a").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = amounts.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(
        F.broadcast(bands), F.col("_band") == F.col("_b")
    ).select("_a", (F.col("_above") + F.col("_before") + 1).alias(rank))
    return df.join(ranked, F.col(amount) == F.col("_a")).drop("_a")
