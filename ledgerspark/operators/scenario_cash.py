"""Cash figures with scenario projections and contract renewals layered on top.

Scenarios never change today's balance or the runway, and they only move the
balance line from the ``as_of`` month on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY
from ..functions.dates import as_date, month_end, month_start
from .rows import one_row
from .scenario import month_extras


def scenario_summary(hybrid: DataFrame, runway: DataFrame, scenario: DataFrame, intervals: DataFrame,
                     year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH) -> DataFrame:
    """The month's hybrid cash plus scenario extras; balance and runway unchanged."""
    ms = month_start(year, month)
    extras = month_extras(scenario, intervals, year).where(F.col("month") == F.lit(ms)).select(
        "extra_in", "extra_out"
    )
    r = one_row(hybrid.select("inflow", "outflow"), extras, runway.select("balance", "runway_days"))
    inflow = (F.col("inflow") + F.col("extra_in")).cast(MONEY)
    outflow = (F.col("outflow") + F.col("extra_out")).cast(MONEY)
    return r.select(
        inflow.alias("inflow"), outflow.alias("outflow"), (inflow - outflow).cast(MONEY).alias("net"),
        F.col("extra_in").alias("extra_inflow"), F.col("extra_out").alias("extra_outflow"),
        "balance", "runway_days",
    )


def scenario_outlook(outlook: DataFrame, scenario: DataFrame, intervals: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Four-month outlook plus each month's extras, using that month's own year."""
    as_of = as_date(as_of)
    years = sorted({as_of.year, (as_of.replace(day=1) + dt.timedelta(days=100)).year})
    extras = None
    for y in years:
        e = month_extras(scenario, intervals, y)
        extras = e if extras is None else extras.unionByName(e)
    j = outlook.join(F.broadcast(extras), "month", "left")
    return j.select(
        "month",
        (F.col("net") + F.coalesce(F.col("extra_in") - F.col("extra_out"), F.lit(0))).cast(MONEY).alias("net"),
    ).orderBy("month")


def scenario_monthly_series(base: DataFrame, scenario: DataFrame, intervals: DataFrame,
                            as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Monthly series with extras in the flows and their running effect from the ``as_of`` month."""
    as_of = as_date(as_of)
    m0 = as_of.replace(day=1)
    j = base.join(F.broadcast(month_extras(scenario, intervals, year)), "month", "left")
    delta = F.when(F.col("month") >= F.lit(m0), F.col("extra_in") - F.col("extra_out")).otherwise(F.lit(0))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "month",
        (F.col("inflow") + F.col("extra_in")).cast(MONEY).alias("inflow"),
        (F.col("outflow") + F.col("extra_out")).cast(MONEY).alias("outflow"),
        (F.col("balance") + F.sum(delta).over(w)).cast(MONEY).alias("balance"),
    )


def scenario_daily_series(base: DataFrame, scenario: DataFrame, intervals: DataFrame,
                          as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR, month: int = S.DEFAULT_MONTH) -> DataFrame:
    """Daily series with the month's extras spread evenly over the days after ``as_of``."""
    as_of = as_date(as_of)
    ms, me = month_start(year, month), month_end(year, month)
    first = max(ms, as_of + dt.timedelta(days=1))
    k = max(0, (me - first).days + 1)
    extras = month_extras(scenario, intervals, year).where(F.col("month") == F.lit(ms)).select(
        F.struct(F.col("extra_in").cast("double").alias("i"), F.col("extra_out").cast("double").alias("o"))
    ).scalar()
    base = base.select("*", extras.alias("_ex"))
    ex = F.col("_ex")
    spread = (F.col("date") > F.lit(as_of)) & F.lit(k > 0) & ((ex["i"] != 0) | (ex["o"] != 0))
    add_in = F.when(spread, ex["i"] / F.lit(max(k, 1))).otherwise(F.lit(0.0))
    add_out = F.when(spread, ex["o"] / F.lit(max(k, 1))).otherwise(F.lit(0.0))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return base.select(
        "date",
        (F.col("inflow").cast("double") + add_in).alias("inflow"),
        (F.col("outflow").cast("double") + add_out).alias("outflow"),
        (F.col("balance").cast("double") + F.sum(add_in - add_out).over(w)).alias("balance"),
    )
