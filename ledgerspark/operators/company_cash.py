"""The cash page's headline figures for every company of a group in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY, sum_when
from ..functions.dates import as_date, month_end, month_start
from .cash import _between, _flows, _open, _signed, hybrid_sums, open_realized_overdue_sums
from .pnl import pnl_shares
from .revenue import is_operating

FIGURES = [
    "balance", "last_paid_date", "inflow", "outflow", "net", "receivable_open", "payable_open",
    "receivable_realized", "payable_realized", "receivable_overdue", "payable_overdue",
    "operating_expense", "non_operating_expense", "runway_days",
]


def with_company(df: DataFrame, companies: DataFrame, installment_id: str) -> DataFrame:
    """Adds the ``company_id`` that owns the installment; null where none is known."""
    owner = companies.select(F.col("installment_id").alias("_owned"), "company_id")
    return df.join(owner, df[installment_id] == owner["_owned"], "left").drop("_owned")


def cash_summary_by_company(installments: DataFrame, realized: DataFrame, companies: DataFrame,
                            accounts: DataFrame, category_dim: DataFrame, as_of=S.DEFAULT_AS_OF,
                            year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH) -> DataFrame:
    """One row per company, the null one included, that owns an account, installment or settlement.

    Flows are summed per company, day and payment state before anything else,
    so the running balance behind the runway sees a calendar's worth of rows
    per company however many installments it has.
    """
    as_of = as_date(as_of)
    inst = with_company(installments, companies, "id")
    real = with_company(realized, companies, "installment_id")
    state = F.when(F.col("status").isin(S.PENDING_STATUS, S.SETTLED_STATUS), F.col("status"))
    opening = accounts.select(
        "company_id", F.lit("B").alias("basis"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("date").alias("date"),
        F.col("balance").alias("amount"),
    )
    days = (
        _flows(inst, real, carry=("company_id",)).unionByName(opening)
        .groupBy("company_id", "basis", "kind", state.alias("status"), "date")
        .agg(F.sum("amount").alias("amount"))
    )
    # Opening balances have no date and sort first; all flows of one day count together.
    to_come = (F.col("basis") == "S") & _open() & (F.col("date") >= F.lit(as_of))
    moved = F.when(F.col("basis") == "B", F.col("amount")).when(to_come, _signed("amount"))
    running = F.sum(moved).over(Window.partitionBy("company_id").orderBy(F.col("date").asc_nulls_first()))
    figures = days.withColumn("_running", running).groupBy("company_id").agg(
        sum_when(F.col("basis") == "B", F.col("amount")).alias("balance"),
        F.max(F.when(F.col("basis") == "R", F.col("date"))).alias("last_paid_date"),
        *hybrid_sums(as_of, year, month),
        *open_realized_overdue_sums(as_of, year, month, overdue_basis="S"),
        F.min(F.when(to_come & (F.col("_running") < 0), F.col("date"))).alias("_funding"),
    )
    due = inst.where((F.col("kind") == S.PAYABLE) & _between("due_date", month_start(year, month), month_end(year, month)))
    expenses = pnl_shares(due, category_dim, carry=("company_id",)).groupBy(F.col("company_id").alias("_company")).agg(
        F.sum(F.when(is_operating(), F.col("share"))).cast("double").alias("_operating"),
        F.sum(F.when(~is_operating(), F.col("share"))).cast("double").alias("_other"),
    )
    return figures.join(expenses, F.col("company_id").eqNullSafe(F.col("_company")), "left").select(
        "*",
        (F.col("inflow") - F.col("outflow")).cast(MONEY).alias("net"),
        F.coalesce("_operating", F.lit(0.0)).alias("operating_expense"),
        F.coalesce("_other", F.lit(0.0)).alias("non_operating_expense"),
        F.coalesce(F.datediff("_funding", F.lit(as_of)), F.lit(S.NO_RUNWAY_DAYS)).cast("int").alias("runway_days"),
    ).select("company_id", *FIGURES)
