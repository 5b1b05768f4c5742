"""Recurring revenue, sales series, rankings and expense structure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY, zero, sum_money, sum_when
from ..functions.dates import month_end, month_start, parse_date
from .cash import _between, _month_spine

R, P = S.RECEIVABLE, S.PAYABLE


def typed_sales(sales: DataFrame) -> DataFrame:
    return sales.select(
        "id", "contract_id", parse_date("sale_date").alias("sale_date"),
        F.coalesce(F.col("total"), F.lit(0)).cast(MONEY).alias("total"),
        F.col("customer.id").alias("customer_id"), F.col("customer.name").alias("customer_name"),
    )


def recurring_revenue(sales: DataFrame, installments: DataFrame,
                      year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH) -> DataFrame:
    """MRR, ARR, distinct paying client names, average ticket and non-recurring revenue.

    One aggregate over the month's sales and the receivables accrued in it.
    """
    ms, me = month_start(year, month), month_end(year, month)
    s = typed_sales(sales).where(_between("sale_date", ms, me)).select(
        F.lit("S").alias("_src"), F.col("total").alias("_v"), "customer_name"
    )
    acc = installments.where((F.col("kind") == R) & _between("accrual_date", ms, me)).select(
        F.lit("A").alias("_src"), F.col("total").alias("_v"), F.lit(None).cast("string").alias("customer_name")
    )
    r = s.unionByName(acc).agg(
        sum_when(F.col("_src") == "S", F.col("_v")).alias("mrr"),
        F.count_distinct(F.when(F.col("_src") == "S", F.col("customer_name"))).alias("clients"),
        sum_when(F.col("_src") == "A", F.col("_v")).alias("_acc"),
    )
    return r.select(
        "mrr",
        (F.col("mrr") * 12).cast(MONEY).alias("arr"),
        F.col("clients").cast("bigint").alias("clients"),
        F.when(F.col("clients") > 0, F.col("mrr").cast("double") / F.col("clients")).otherwise(0.0).alias(
            "ticket"
        ),
        F.greatest(F.col("_acc") - F.col("mrr"), zero()).cast(MONEY).alias("non_recurring"),
    )


def mrr_series(sales: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Sales per month of the year, zero-filled."""
    y0 = dt.date(year, 1, 1)
    per = (
        typed_sales(sales).where(_between("sale_date", y0, dt.date(year, 12, 31)))
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("total").alias("_m"))
    )
    return _month_spine(sales.sparkSession, y0, 12).join(F.broadcast(per), "month", "left").select(
        "month", F.coalesce(F.col("_m"), F.lit(0)).cast(MONEY).alias("mrr")
    )


def _ranked(df: DataFrame, n: int) -> DataFrame:
    """Top ``n`` by amount (ties by label), numbered from 1 after the limit."""
    top = df.orderBy(F.col("amount").desc(), F.col("label").asc()).limit(n)
    w = Window.orderBy(F.col("amount").desc(), F.col("label").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_customers(installments: DataFrame, year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH,
                  n: int = 5) -> DataFrame:
    """Receivables due in the month by customer label, top ``n``, with share of the total."""
    ms, me = month_start(year, month), month_end(year, month)
    rec = installments.where((F.col("kind") == R) & _between("due_date", ms, me))
    label = F.coalesce(F.col("party_name"), F.col("party_id"), F.lit(S.NO_CUSTOMER_LABEL))
    per = rec.groupBy(label.alias("label")).agg(F.sum("total").cast(MONEY).alias("amount"))
    total = rec.agg(sum_money(F.col("total"))).scalar()
    return _ranked(per, n).select(
        "rank", "label", "amount",
        F.when(total > 0, F.col("amount").cast("double") / total.cast("double") * 100).otherwise(0.0).alias("pct"),
    )


def category_label_shares(payables: DataFrame) -> DataFrame:
    """Payables split equally over categories with a non-blank name (trimmed)."""
    named = F.filter(
        F.transform("categories", lambda x: F.trim(x["name"])), lambda nm: nm.isNotNull() & (nm != "")
    )
    e = payables.select("total", F.coalesce(F.size(named), F.lit(0)).alias("_n"), F.explode_outer(named).alias("_l"))
    return e.select(
        F.coalesce(F.col("_l"), F.lit(S.NO_CATEGORY_LABEL)).alias("label"),
        (F.col("total") / F.greatest(F.col("_n"), F.lit(1))).alias("share"),
    )


def top_expense_categories(installments: DataFrame, year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH,
                           n: int = 10) -> DataFrame:
    """Expense categories of the month by payables due, top ``n``, with shares."""
    ms, me = month_start(year, month), month_end(year, month)
    due = installments.where(_between("due_date", ms, me))
    pay = due.where(F.col("kind") == P)
    per = category_label_shares(pay).groupBy("label").agg(F.sum("share").cast("double").alias("amount"))
    bases = due.agg(
        sum_when(F.col("kind") == P, F.col("total")).alias("_p"),
        sum_when(F.col("kind") == R, F.col("total")).alias("_r"),
    ).select(F.struct("_p", "_r")).scalar()
    pb, rb = bases["_p"].cast("double"), bases["_r"].cast("double")
    return _ranked(per, n).select(
        "rank", "label", "amount",
        F.when(pb > 0, F.col("amount") / pb * 100).otherwise(0.0).alias("pct_expenses"),
        F.when(rb > 0, F.col("amount") / rb * 100).otherwise(0.0).alias("pct_receivables"),
    )


def is_operating() -> Column:
    """True for shares in an operating expense group; unmapped shares are non-operating."""
    return F.coalesce(F.col("pnl_group").isin(list(S.OPERATING_EXPENSE_GROUPS)), F.lit(False))


def expense_structure(shares: DataFrame, realized: DataFrame, year: int = S.DEFAULT_YEAR,
                      month: int = S.DEFAULT_MONTH) -> DataFrame:
    """Month's payables (any status) as operating and non-operating expense, vs realized revenue.

    ``shares`` is the output of ``pnl.pnl_shares``. One conditional aggregate
    over the payable shares and the realized revenue rows of the month.
    """
    ms, me = month_start(year, month), month_end(year, month)
    pay = shares.where((F.col("kind") == P) & _between("due_date", ms, me)).select(
        F.lit("P").alias("_src"), "pnl_group", "share", F.lit(None).cast(MONEY).alias("_net")
    )
    rev = realized.where((F.col("origin_kind") == R) & _between("flow_date", ms, me)).select(
        F.lit("R").alias("_src"), F.lit(None).cast("string").alias("pnl_group"),
        F.lit(None).cast(pay.schema["share"].dataType).alias("share"), F.col("net").alias("_net"),
    )
    op = is_operating()
    is_pay = F.col("_src") == "P"
    r = pay.unionByName(rev).agg(
        F.coalesce(F.sum(F.when(is_pay & op, F.col("share"))), F.lit(0)).cast("double").alias("operating"),
        F.coalesce(F.sum(F.when(is_pay & ~op, F.col("share"))), F.lit(0)).cast("double").alias("non_operating"),
        sum_money(F.col("_net")).alias("realized_revenue"),
    )
    base = F.col("realized_revenue").cast("double")
    return r.select(
        "operating", "non_operating", "realized_revenue",
        F.when(base != 0, F.col("operating") / base * 100).alias("operating_pct"),
        F.when(base != 0, F.col("non_operating") / base * 100).alias("non_operating_pct"),
    )


def customer_monthly_unpaid(installments: DataFrame) -> DataFrame:
    """Unpaid receivables per customer id and due month (months with receivables only)."""
    return (
        installments.where(
            (F.col("kind") == R) & F.col("party_id").isNotNull() & F.col("due_date").isNotNull()
        )
        .groupBy(F.col("party_id").alias("customer_id"), F.trunc("due_date", "month").alias("month"))
        .agg(F.sum("unpaid").cast(MONEY).alias("unpaid"), F.count(F.lit(1)).alias("installments"))
    )


def approx_monthly_clients(installments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per due month, exact row counts."""
    return (
        installments.where((F.col("kind") == R) & F.col("due_date").isNotNull())
        .groupBy(F.trunc("due_date", "month").alias("month"))
        .agg(
            F.approx_count_distinct("party_id", rsd).cast("bigint").alias("clients"),
            F.count(F.lit(1)).alias("installments"),
        )
    )


def revenue_movement(sales: DataFrame) -> DataFrame:
    """Each month's sales against the month before, split by what its customers did.

    Sales are summed per customer and month first. Each active month then gives
    one movement for itself and, when the customer is not active in the next
    month, one loss there, so no customer list is ever compared with another.
    Months without any sale between the first and the last are listed as well.
    """
    month = F.trunc("sale_date", "month")
    per = (
        typed_sales(sales).where(F.col("sale_date").isNotNull())
        .groupBy("customer_id", month.alias("month")).agg(F.sum("total").alias("v"))
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    seen = per.select(
        "month", "v", F.lag("month").over(w).alias("before"), F.lag("v").over(w).alias("v_before"),
        F.lead("month").over(w).alias("after"),
    )
    next_month = F.add_months("month", 1)
    stayed = F.col("before") == F.add_months("month", -1)
    kind = F.when(F.col("before").isNull(), "new").when(~stayed, "returning").otherwise("kept")
    none = F.lit(None).cast(per.schema["v"].dataType)
    active = F.struct(F.col("month").alias("month"), kind.alias("kind"), F.col("v").alias("v"),
                      F.when(stayed, F.col("v") - F.col("v_before")).alias("rise"))
    lost = F.struct(next_month.alias("month"), F.lit("lost").alias("kind"), F.col("v").alias("v"), none.alias("rise"))
    moves = seen.select(F.explode(
        F.when(F.col("after").eqNullSafe(next_month), F.array(active)).otherwise(F.array(active, lost))
    ).alias("m")).select("m.*")

    def total(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("v"))), F.lit(0))

    months = moves.groupBy("month").agg(
        total("new", "returning", "kept").alias("revenue"),
        F.count_if(F.col("kind") != "lost").alias("clients"),
        total("new").alias("new_revenue"), total("returning").alias("returning_revenue"),
        F.coalesce(F.sum(F.when(F.col("rise") > 0, F.col("rise"))), F.lit(0)).alias("expansion"),
        F.coalesce(F.sum(F.when(F.col("rise") < 0, -F.col("rise"))), F.lit(0)).alias("contraction"),
        total("lost").alias("churned_revenue"),
        F.count_if(F.col("kind") == "new").alias("new_clients"),
        F.count_if(F.col("kind") == "lost").alias("churned_clients"),
    )
    # From here on there is one row per month.
    figures = [c for c in months.columns if c != "month"]
    calendar = Window.orderBy("month")
    last_sale = F.max(F.when(F.col("clients") > 0, F.col("month"))).over(
        calendar.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    listed = months.select("*", last_sale.alias("_last")).where(F.col("month") <= F.col("_last"))
    until = F.coalesce(F.add_months(F.lead("month").over(calendar), -1), F.col("month"))
    filled = listed.select("*", until.alias("_until")).select(
        *figures, F.posexplode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_gap", "month")
    ).select("month", *[F.when(F.col("_gap") == 0, F.col(c)).otherwise(F.lit(0)).alias(c) for c in figures])
    clients_before = F.lag("clients").over(calendar)
    counts = ("clients", "new_clients", "churned_clients")
    return filled.select(
        "month", *[F.col(c).cast("bigint" if c in counts else MONEY).alias(c) for c in figures],
        F.when(clients_before > 0, F.col("churned_clients") / clients_before * 100).alias("churn_pct"),
    )
