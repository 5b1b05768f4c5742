"""How well past cash outlooks foretold the cash that came."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY
from ..functions.dates import as_date

HORIZONS = 4


def forecast_accuracy(installments: DataFrame, settlements: DataFrame, realized: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """The outlook made on the first of every past month for that month and the next three, beside what came.

    An installment counts in an outlook if it was entered before that day, with
    what its settlements had not paid by then. Settlements are summed per
    installment and month first, and each installment's open amounts on the four
    days come from one pass over those sums.
    """
    as_of = as_date(as_of)
    paid = settlements.where("paid_date IS NOT NULL").groupBy("installment_id", F.trunc("paid_date", "month").alias("paid_month")).agg(F.sum("gross").alias("gross"))
    due = installments.where("due_date IS NOT NULL").select("kind", "id", "total", "created_at", F.trunc("due_date", "month").alias("month"))
    made = [F.add_months("month", -h) for h in range(HORIZONS)]
    settled = [F.coalesce(F.sum(F.when(F.col("paid_month") < day, F.col("gross"))), F.lit(0)).alias(f"_s{h}") for h, day in enumerate(made)]
    per_item = due.join(paid, F.col("id") == F.col("installment_id"), "left").groupBy("kind", "id", "total", "created_at", "month").agg(*settled)
    outlooks = F.explode(F.array(*(F.struct(day.alias("made_on"), F.greatest(F.col("total") - F.col(f"_s{h}"), F.lit(0)).alias("open")) for h, day in enumerate(made))))
    expected = per_item.select("kind", "month", "created_at", outlooks.alias("_o")).select("kind", "month", "created_at", "_o.*")
    expected = expected.where(F.col("created_at") < F.col("made_on").cast("timestamp_ntz")).groupBy("made_on", "month").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("open"))).alias(n) for k, n in ((S.RECEIVABLE, "expected_in"), (S.PAYABLE, "expected_out"))))
    actual = realized.groupBy(F.trunc("flow_date", "month").alias("month")).agg(
        *(F.sum(F.when(F.col("origin_kind") == k, F.col("net"))).alias(n) for k, n in ((S.RECEIVABLE, "actual_in"), (S.PAYABLE, "actual_out"))))

    first = realized.agg(F.trunc(F.min("flow_date"), "month").alias("first")).where(F.col("first") <= F.lit(as_of))
    days = first.select(F.explode(F.sequence("first", F.lit(as_of.replace(day=1)), F.expr("interval 1 month"))).alias("made_on"))
    spine = days.select("made_on", F.explode(F.sequence(F.lit(0), F.lit(HORIZONS - 1))).alias("horizon")).withColumn("month", F.add_months("made_on", F.col("horizon")))
    rows = spine.where(F.last_day("month") < F.lit(as_of)).join(expected, ["made_on", "month"], "left").join(actual, "month", "left")
    amounts = {c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in ("expected_in", "expected_out", "actual_in", "actual_out")}
    error = (F.col("actual_in") - F.col("actual_out") - F.col("expected_in") + F.col("expected_out")).cast(MONEY)
    return rows.withColumns(amounts).select("made_on", "month", "horizon", *amounts, error.alias("error"))
