"""Daily realized cash by settlement type, maintained from settlements read as a stream.

Repeated settlement ids are dropped by streaming de-duplication (state keyed
by id), then rows are aggregated per (paid_date, event_type) with no
watermark, so a row arriving weeks after its payment day still updates that
day. All files that landed since the last run are one micro-batch, so the tasks
and their reports to the driver don't grow with the number of files. Each
micro-batch publishes the complete aggregate as a new snapshot;
a batch replayed after a restart overwrites nothing and re-publishes the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.settlements import type_settlements
from ..sources import storage
from ..sources.feeds import read_feed_stream


def daily_realized_aggregate(settlements_stream: DataFrame) -> DataFrame:
    typed = type_settlements(settlements_stream.dropDuplicates(["id"]))
    return (
        typed.where(F.col("paid_date").isNotNull())
        .groupBy("paid_date", "event_type")
        .agg(
            F.count(F.lit(1)).alias("settlements"),
            F.sum("gross").cast("decimal(18,2)").alias("gross"),
            F.sum("net").cast("decimal(18,2)").alias("net"),
        )
    )


def run_realized_stream(spark: SparkSession, landed_root: str, output_root: str, checkpoint: str) -> str:
    """Process everything landed so far; returns the folder of the latest snapshot."""
    src = read_feed_stream(spark, landed_root, "settlements")

    def publish(batch: DataFrame, epoch: int) -> None:
        snap = f"{output_root}/snapshots/{epoch:020d}-{storage.unique_name()}"
        batch.write.parquet(snap)
        storage.publish(spark, f"{output_root}/_current", snap)

    q = (
        daily_realized_aggregate(src)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return storage.read_published(spark, f"{output_root}/_current")


def read_realized_daily(spark: SparkSession, output_root: str) -> DataFrame:
    snap = storage.read_published(spark, f"{output_root}/_current")
    return spark.read.parquet(snap.strip())
