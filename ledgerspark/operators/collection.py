"""Who owes what and for how long, and when open items are likely to be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY, sum_when
from ..functions.dates import as_date
from .cash import _open, balance_scalar
from .keys import rank_by_amount

LATE_BUCKETS = ["days_1_30", "days_31_60", "days_61_90", "days_over_90"]


def customer_aging(installments: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Open receivables per customer id by days overdue, largest overdue amount first.

    Receivables without a customer id share one row. Customers with equal
    overdue amounts share a position; those with nothing overdue are listed too.
    """
    as_of = as_date(as_of)
    late = F.datediff(F.lit(as_of), F.col("due_date"))
    unpaid = F.col("unpaid")
    per = (
        installments.where((F.col("kind") == S.RECEIVABLE) & _open())
        .groupBy(F.col("party_id").alias("customer_id"))
        .agg(
            F.max("party_name").alias("customer_name"),
            sum_when(late <= 0, unpaid).alias("not_due"),
            sum_when(late.between(1, 30), unpaid).alias("days_1_30"),
            sum_when(late.between(31, 60), unpaid).alias("days_31_60"),
            sum_when(late.between(61, 90), unpaid).alias("days_61_90"),
            sum_when(late > 90, unpaid).alias("days_over_90"),
            sum_when(F.col("due_date").isNull(), unpaid).alias("no_due_date"),
            F.count(F.lit(1)).alias("installments"),
            F.min(F.when(late > 0, F.col("due_date"))).alias("oldest_due"),
        )
    )
    overdue = sum((F.col(c) for c in LATE_BUCKETS[1:]), F.col(LATE_BUCKETS[0]))
    per = per.withColumn("overdue", overdue.cast(MONEY))
    return rank_by_amount(per, "overdue", "position").select(
        "position", "customer_id", "customer_name", "not_due", *LATE_BUCKETS, "no_due_date", "overdue",
        (F.col("not_due") + F.col("overdue") + F.col("no_due_date")).cast(MONEY).alias("total"),
        "installments", "oldest_due",
    )


def delay_adjusted_forecast(installments: DataFrame, balances: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Monthly cash with each open item expected as late as its party usually pays.

    The usual delay is the lower median of paid minus due days. Open items are
    summed per party and due day before they meet the delays, so a party with
    very many items brings at most one row per day into the join.
    """
    as_of = as_date(as_of)
    party = ["kind", "party_id"]
    delays = (
        installments.where(F.col("party_id").isNotNull() & F.col("paid_date").isNotNull() & F.col("due_date").isNotNull())
        .withColumn("days", F.datediff("paid_date", "due_date"))
        .groupBy(*party).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("delay"))
    )
    items = (
        installments.where(_open() & (F.col("due_date") >= F.lit(as_of)))
        .groupBy(*party, "due_date").agg(F.sum("unpaid").alias("unpaid"))
    )
    expected = F.greatest(F.date_add("due_date", F.coalesce(F.col("delay"), F.lit(0))), F.lit(as_of))
    months = (
        items.join(delays, party, "left")
        .groupBy(F.trunc(expected, "month").alias("month"))
        .agg(
            sum_when(F.col("kind") == S.RECEIVABLE, F.col("unpaid")).alias("inflow"),
            sum_when(F.col("kind") == S.PAYABLE, F.col("unpaid")).alias("outflow"),
        )
    )
    net = F.col("inflow") - F.col("outflow")
    running = F.sum(net).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select(
        "month", "inflow", "outflow", net.cast(MONEY).alias("net"),
        (balance_scalar(balances) + running).cast(MONEY).alias("balance"),
    )
