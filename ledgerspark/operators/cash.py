"""Cash position, month figures, runway, balance anchors and cash series.

All figures are conditional sums over two inputs: current-state installments
(scheduled flows on their due day) and the realized flow (settlements on their
payment day). Series are aggregated to one row per day or month *before* any
running sum, so windows only ever see a calendar's worth of rows.

Inputs:
- ``installments``: output of ``installment_ingest`` (optionally filtered);
- ``realized``: output of ``realized_flow`` (optionally filtered);
- ``balances``: landed ``account_balances``;
- ``settlements``: output of ``settlement_ingest``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY, zero, sum_money, sum_when
from ..functions.dates import add_months, as_date, month_end, month_start
from .rows import one_row

R, P = S.RECEIVABLE, S.PAYABLE


def _whole() -> Window:
    return Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _between(c: str, lo: dt.date, hi: dt.date) -> Column:
    return F.col(c).between(F.lit(lo), F.lit(hi))


def _open() -> Column:
    return F.col("status").isNull() | (F.col("status") != S.SETTLED_STATUS)


def _pending() -> Column:
    return F.col("status") == S.PENDING_STATUS


def _signed(amount: str) -> Column:
    return F.when(F.col("kind") == R, F.col(amount)).when(F.col("kind") == P, -F.col(amount))


def _signed_unpaid() -> Column:
    return _signed("unpaid")


def _cum(c: str, order: str) -> Column:
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(c).over(w)


# --------------------------------------------------------------------------- position


def cash_position(balances: DataFrame, settlements: DataFrame) -> DataFrame:
    """Sum of known account balances, their count, and the latest payment date."""
    b = balances.select(F.col("balance"), F.lit(None).cast("date").alias("_paid"))
    s = settlements.select(F.lit(None).cast(MONEY).alias("balance"), F.col("paid_date").alias("_paid"))
    return b.unionByName(s).agg(
        sum_money(F.col("balance")).alias("balance"),
        F.count("balance").alias("accounts"),
        F.max("_paid").alias("last_paid_date"),
    )


def balance_scalar(balances: DataFrame) -> Column:
    return balances.agg(sum_money(F.col("balance"))).scalar()


def last_paid_scalar(settlements: DataFrame) -> Column:
    return settlements.agg(F.max("paid_date")).scalar()


# --------------------------------------------------------------------------- month figures


def hybrid_sums(as_of: dt.date, year: int, month: int) -> list[Column]:
    """Aggregates over :func:`_flows`: the month's inflow and outflow, realized then pending."""
    ms, me = month_start(year, month), month_end(year, month)
    real_window = _between("date", ms, min(as_of - dt.timedelta(days=1), me))
    pend_window = _pending() & _between("date", max(ms, as_of), me)
    return [
        (_side_sum("R", kind, real_window) + _side_sum("S", kind, pend_window)).cast(MONEY).alias(name)
        for kind, name in ((R, "inflow"), (P, "outflow"))
    ]


def hybrid_month_cash(installments: DataFrame, realized: DataFrame, as_of=S.DEFAULT_AS_OF,
                      year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH) -> DataFrame:
    """Realized before ``as_of`` plus pending due from ``as_of``, both within the month.

    One conditional aggregate over the union of realized and scheduled rows.
    """
    r = _flows(installments, realized).agg(*hybrid_sums(as_date(as_of), year, month))
    return r.select("inflow", "outflow", (F.col("inflow") - F.col("outflow")).cast(MONEY).alias("net"))


def open_realized_overdue_sums(as_of: dt.date, year: int, month: int, overdue_basis: str = "U") -> list[Column]:
    """Aggregates over :func:`_flows`: per side open to month end, realized in the month, overdue."""
    ms, me = month_start(year, month), month_end(year, month)
    open_window = _open() & _between("date", as_of, me)
    past_due = _open() & (F.col("date") < F.lit(as_of))
    month_window = _between("date", ms, me)
    sides = ((R, "receivable"), (P, "payable"))
    return [
        *[_side_sum("S", kind, open_window).alias(f"{side}_open") for kind, side in sides],
        *[_side_sum("R", kind, month_window).alias(f"{side}_realized") for kind, side in sides],
        *[_side_sum(overdue_basis, kind, past_due).alias(f"{side}_overdue") for kind, side in sides],
    ]


def _open_realized_overdue_wide(installments: DataFrame, realized: DataFrame, overdue_base: DataFrame,
                                as_of, year, month) -> DataFrame:
    overdue = overdue_base.select(
        F.lit("U").alias("basis"), "kind", "status", F.col("due_date").alias("date"), F.col("unpaid").alias("amount")
    )
    return _flows(installments, realized).unionByName(overdue).agg(
        *open_realized_overdue_sums(as_date(as_of), year, month)
    )


def open_realized_overdue(installments: DataFrame, realized: DataFrame, as_of=S.DEFAULT_AS_OF,
                          year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH,
                          overdue_base: DataFrame | None = None) -> DataFrame:
    """Per side: open from ``as_of`` to month end, realized in the month, overdue.

    ``overdue_base`` is the unfiltered installment table (overdue is never
    filtered); it defaults to ``installments``.
    """
    wide = _open_realized_overdue_wide(
        installments, realized, installments if overdue_base is None else overdue_base, as_of, year, month
    )
    return wide.select(
        F.expr(
            "stack(2, 'RECEITA', receivable_open, receivable_realized, receivable_overdue, "
            "'DESPESA', payable_open, payable_realized, payable_overdue) "
            "as (kind, open_to_month_end, realized, overdue)"
        )
    )


# --------------------------------------------------------------------------- runway


def daily_open_running(installments: DataFrame, balances: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Per due day from ``as_of``: net of open items and the running projected balance."""
    as_of = as_date(as_of)
    days = (
        installments.where(_open() & (F.col("due_date") >= F.lit(as_of)))
        .groupBy(F.col("due_date").alias("date"))
        .agg(F.coalesce(F.sum(_signed_unpaid()), F.lit(0)).alias("day_net"))
    )
    return days.select(
        "date", "day_net", (balance_scalar(balances) + _cum("day_net", "date")).alias("running")
    )


def cash_runway(installments: DataFrame, balances: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Balance, first day the projection goes negative, and days until then (999 if never)."""
    as_of = as_date(as_of)
    days = daily_open_running(installments, balances, as_of)
    funding = days.agg(F.min(F.when(F.col("running") < 0, F.col("date"))).alias("funding_date"))
    return one_row(balances.agg(sum_money(F.col("balance")).alias("balance")), funding).select(
        "balance",
        "funding_date",
        F.coalesce(F.datediff("funding_date", F.lit(as_of)), F.lit(S.NO_RUNWAY_DAYS)).cast("int").alias(
            "runway_days"
        ),
    )


def projected_month_end(installments: DataFrame, balances: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Running balance on each month's last flow day; no rows unless cash goes negative."""
    days = daily_open_running(installments, balances, as_of)
    funding = days.agg(F.min(F.when(F.col("running") < 0, F.col("date")))).scalar()
    return (
        days.where(funding.isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.max_by("running", "date").cast(MONEY).alias("balance"))
    )


# --------------------------------------------------------------------------- anchors


def _realized_net(c: Column) -> Column:
    return sum_money(F.when(c, F.col("realized_net")))


def _pending_net(c: Column) -> Column:
    return sum_money(F.when(_pending() & c, _signed_unpaid()))


def month_anchor(balances: DataFrame, settlements: DataFrame, realized: DataFrame, installments: DataFrame,
                 as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH) -> DataFrame:
    """Opening balance of a month's line, bridged from today's balance (unfiltered inputs)."""
    as_of = as_date(as_of)
    ms, me = month_start(year, month), month_end(year, month)
    B, L = balance_scalar(balances), last_paid_scalar(settlements)
    if me < as_of:
        bridge = realized.agg(_realized_net(F.col("flow_date") > F.lit(me)).alias("_x"))
        anchor = B - F.col("_x")
    elif ms > as_of:
        bridge = installments.agg(
            _pending_net((F.col("due_date") > L) & (F.col("due_date") < F.lit(ms))).alias("_x")
        )
        anchor = B + F.col("_x")
    else:
        return realized.sparkSession.range(1).select(B.cast(MONEY).alias("anchor"))
    return bridge.select(F.when(L.isNull(), B).otherwise(anchor).cast(MONEY).alias("anchor"))


def year_anchor(balances: DataFrame, settlements: DataFrame, realized: DataFrame, installments: DataFrame,
                as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Opening balance of a year's monthly line, bridged from today's balance."""
    as_of = as_date(as_of)
    B, L = balance_scalar(balances), last_paid_scalar(settlements)
    if year < as_of.year:
        start = dt.date(year + 1, 1, 1)
        bridge = realized.agg(
            _realized_net((F.col("flow_date") >= F.lit(start)) & (F.col("flow_date") <= L)).alias("_x")
        )
        anchor = B - F.col("_x")
    elif year > as_of.year:
        end = dt.date(year - 1, 12, 31)
        bridge = installments.agg(
            _pending_net((F.col("due_date") > L) & (F.col("due_date") <= F.lit(end))).alias("_x")
        )
        anchor = B + F.col("_x")
    else:
        return realized.sparkSession.range(1).select(B.cast(MONEY).alias("anchor"))
    return bridge.select(F.when(L.isNull(), B).otherwise(anchor).cast(MONEY).alias("anchor"))


# --------------------------------------------------------------------------- series


def _day_spine(spark, start: dt.date, end: dt.date) -> DataFrame:
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def _month_spine(spark, first: dt.date, n: int) -> DataFrame:
    return spark.range(n).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))


def _flows(installments: DataFrame, realized: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Realized and scheduled rows in one narrow shape for single-pass aggregation."""
    real = realized.select(
        *carry, F.lit("R").alias("basis"), F.col("origin_kind").alias("kind"), F.lit(None).cast("string").alias("status"),
        F.col("flow_date").alias("date"), F.col("net").alias("amount"),
    )
    sched = installments.select(
        *carry, F.lit("S").alias("basis"), "kind", "status", F.col("due_date").alias("date"),
        F.col("unpaid").alias("amount"),
    )
    return real.unionByName(sched)


def _side_sum(basis: str, kind: str, extra: Column | None = None) -> Column:
    c = (F.col("basis") == basis) & (F.col("kind") == kind)
    if extra is not None:
        c = c & extra
    return sum_when(c, F.col("amount"))


def daily_cash_series(balances: DataFrame, settlements: DataFrame, realized: DataFrame, installments: DataFrame,
                      as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH,
                      flow_realized: DataFrame | None = None, flow_installments: DataFrame | None = None,
                      ) -> DataFrame:
    """Every day of the month: realized up to the last payment, pending after it.

    The anchor uses the unfiltered ``realized``/``installments``; flows use
    ``flow_realized``/``flow_installments`` when a filter is applied.
    """
    as_of = as_date(as_of)
    ms, me = month_start(year, month), month_end(year, month)
    fr = realized if flow_realized is None else flow_realized
    fi = installments if flow_installments is None else flow_installments
    spark = realized.sparkSession
    anchor = month_anchor(balances, settlements, realized, installments, as_of, year, month).scalar()
    per_day = (
        _flows(fi, fr)
        .where(_between("date", ms, me) & ((F.col("basis") == "R") | _pending()))
        .groupBy("date")
        .agg(
            _side_sum("R", R).alias("r_in"), _side_sum("R", P).alias("r_out"),
            F.count_if(F.col("basis") == "R").alias("r_rows"),
            _side_sum("S", R).alias("p_in"), _side_sum("S", P).alias("p_out"),
        )
    )
    d = _day_spine(spark, ms, me).join(F.broadcast(per_day), "date", "left").na.fill(
        0, ["r_in", "r_out", "r_rows", "p_in", "p_out"]
    )
    d = d.withColumn("_k", F.lit(0)).withColumn(
        "cut",
        F.coalesce(
            F.max(F.when(F.col("r_rows") > 0, F.col("date"))).over(_whole()),
            F.lit(ms - dt.timedelta(days=1)),
        ),
    )
    after = F.col("date") > F.col("cut")
    d = d.select(
        "date", "cut",
        F.when(after, F.col("p_in")).otherwise(F.col("r_in")).alias("inflow"),
        F.when(after, F.col("p_out")).otherwise(F.col("r_out")).alias("outflow"),
        (F.col("r_in") - F.col("r_out")).alias("_rn"),
        F.when(after, F.col("p_in") - F.col("p_out")).otherwise(F.lit(0)).alias("_pn"),
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    balance = anchor + F.sum("_rn").over(w) - F.sum("_rn").over(tot) + F.sum("_pn").over(w)
    return d.select(
        "date",
        F.col("inflow").cast(MONEY).alias("inflow"),
        F.col("outflow").cast(MONEY).alias("outflow"),
        (F.col("inflow") - F.col("outflow")).cast(MONEY).alias("net"),
        balance.cast(MONEY).alias("balance"),
    )


def monthly_cash_series(balances: DataFrame, settlements: DataFrame, realized: DataFrame, installments: DataFrame,
                        as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR,
                        flow_realized: DataFrame | None = None, flow_installments: DataFrame | None = None,
                        ) -> DataFrame:
    """Twelve months: realized flows, pending after the last payment, month-end balance."""
    as_of = as_date(as_of)
    y0, y1 = dt.date(year, 1, 1), dt.date(year, 12, 31)
    fr = realized if flow_realized is None else flow_realized
    fi = installments if flow_installments is None else flow_installments
    spark = realized.sparkSession
    anchor = year_anchor(balances, settlements, realized, installments, as_of, year).scalar()
    L = last_paid_scalar(settlements)
    after_l = F.coalesce(F.col("date") > L, F.lit(True))
    per_month = (
        _flows(fi, fr)
        .where(_between("date", y0, y1) & ((F.col("basis") == "R") | (_pending() & after_l)))
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            _side_sum("R", R).alias("r_in"), _side_sum("R", P).alias("r_out"),
            _side_sum("S", R).alias("p_in"), _side_sum("S", P).alias("p_out"),
        )
    )
    m = _month_spine(spark, y0, 12).join(F.broadcast(per_month), "month", "left").na.fill(
        0, ["r_in", "r_out", "p_in", "p_out"]
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rn = F.col("r_in") - F.col("r_out")
    pn = F.col("p_in") - F.col("p_out")
    balance = anchor + F.sum(rn).over(w) - F.sum(rn).over(tot) + F.sum(pn).over(w)
    return m.select(
        "month",
        (F.col("r_in") + F.col("p_in")).cast(MONEY).alias("inflow"),
        (F.col("r_out") + F.col("p_out")).cast(MONEY).alias("outflow"),
        balance.cast(MONEY).alias("balance"),
    )


def committed_monthly_series(installments: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Totals due per month on each side (any status) with a running net from zero."""
    y0 = dt.date(year, 1, 1)
    per_month = (
        installments.where(_between("due_date", y0, dt.date(year, 12, 31)))
        .groupBy(F.trunc("due_date", "month").alias("month"))
        .agg(
            sum_when(F.col("kind") == R, F.col("total")).alias("inflow"),
            sum_when(F.col("kind") == P, F.col("total")).alias("outflow"),
        )
    )
    m = _month_spine(installments.sparkSession, y0, 12).join(F.broadcast(per_month), "month", "left")
    m = m.select(
        "month",
        F.coalesce("inflow", zero()).alias("inflow"),
        F.coalesce("outflow", zero()).alias("outflow"),
    ).withColumn("net", (F.col("inflow") - F.col("outflow")).cast(MONEY))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("running_net", F.sum("net").over(w).cast(MONEY))


def four_month_outlook(installments: DataFrame, realized: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Net cash of the ``as_of`` month (hybrid) and the three months after it (pending)."""
    as_of = as_date(as_of)
    m0 = as_of.replace(day=1)
    last = month_end(add_months(m0, 3).year, add_months(m0, 3).month)
    yesterday = as_of - dt.timedelta(days=1)
    real = realized.where(_between("flow_date", m0, yesterday)).select(
        F.lit(m0).alias("month"), F.col("realized_net").alias("_v")
    )
    pend = installments.where(_pending() & _between("due_date", as_of, last)).select(
        F.trunc("due_date", "month").alias("month"), _signed_unpaid().alias("_v")
    )
    per_month = real.unionByName(pend).groupBy("month").agg(F.sum("_v").alias("_net"))
    return _month_spine(installments.sparkSession, m0, 4).join(F.broadcast(per_month), "month", "left").select(
        "month", F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY).alias("net")
    )


AGING_BUCKETS = [(0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90")]


def aging_buckets(installments: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Open items per side by days overdue at ``as_of``: not due, 1-30, 31-60, 61-90, 90+.

    Open means status is not ACQUITTED (NULL status is open); items without a
    due date form their own bucket.
    """
    as_of = as_date(as_of)
    late = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = F.when(F.col("due_date").isNull(), F.lit("no_due_date"))
    for limit, label in AGING_BUCKETS:
        bucket = bucket.when(late <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit("90+"))
    return (
        installments.where(_open())
        .groupBy("kind", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("installments"), F.sum("unpaid").cast(MONEY).alias("unpaid"))
    )
