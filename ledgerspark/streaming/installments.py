"""Current-state installments maintained from landed versions read as a stream.

Each micro-batch is merged into a :class:`CurrentStateTable` by
(kind, id), newest version winning. Progress is checkpointed by Structured
Streaming; a micro-batch replayed after a restart carries the same epoch id,
which the table recognises as applied, so nothing is lost or counted twice.
Late rows older than the stored version never replace it. All that landed since
the last run is one micro-batch unless a number of files is given: each batch
rewrites the buckets it touches, so many small ones would write the table anew
each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from .. import settings as S
from ..operators.installments import landed_versions, type_installments
from ..sources.feeds import read_feed_stream
from ..sources.schemas import FEED_SCHEMAS
from ..sources.state_table import CurrentStateTable

OUTPUT_COLUMNS = ["kind", "id", "status", "due_date", "paid_date", "updated_at", "total", "paid", "unpaid"]


def installment_versions_stream(spark: SparkSession, landed_root: str, files_per_trigger: int | None = None) -> DataFrame:
    def side(name, kind):
        return landed_versions(read_feed_stream(spark, landed_root, name, files_per_trigger), kind)

    return side("receivables", S.RECEIVABLE).unionByName(side("payables", S.PAYABLE))


def run_installment_stream(spark: SparkSession, landed_root: str, state_root: str, checkpoint: str,
                           stream_name: str = "installments") -> CurrentStateTable:
    """Process everything landed so far (available-now trigger) into the state table."""
    table = CurrentStateTable(spark, state_root)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.apply(batch, f"{stream_name}:{epoch}")

    q = (
        installment_versions_stream(spark, landed_root)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table


def current_state(table: CurrentStateTable) -> DataFrame:
    """The table's current rows in the report columns (empty typed table before any batch)."""
    cur = table.current()
    if cur is None:
        empty = type_installments(
            table.spark.createDataFrame([], FEED_SCHEMAS["receivables"]), S.RECEIVABLE
        )
        return empty.select(*OUTPUT_COLUMNS)
    return cur.select(*OUTPUT_COLUMNS)
