"""What-if scenario: edit log replay, projection expansion and monthly extras."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY, zero
from ..functions.dates import parse_date

SCENARIO_COLUMNS = ["item", "id", "name", "type", "start_month", "end_month", "monthly_value", "renewal_active"]


def scenario_state(changes: DataFrame) -> DataFrame:
    """Final scenario after applying the ordered edits to the default one.

    The default has no projections, renewal on and no exclusions. Each entity's
    final state is decided by its last effective edit (by ``change_id``):
    valid upserts and deletes for a projection id, exclude/include for a
    contract id, set_renewal for the switch, where null means off. Invalid upserts
    change nothing.
    """
    p = F.col("projection")
    start, end = parse_date(p["start_month"]), parse_date(p["end_month"])
    valid = (F.trim(p["name"]) != "") & start.isNotNull() & end.isNotNull() & (start <= end)
    proj_edits = changes.where(
        ((F.col("action") == "upsert") & F.coalesce(valid, F.lit(False))) | (F.col("action") == "delete")
    ).where(p["id"].isNotNull())
    last_proj = proj_edits.groupBy(p["id"].alias("id")).agg(
        F.max_by(F.struct("action", "projection"), "change_id").alias("_e")
    ).where(F.col("_e.action") == "upsert")
    projections = last_proj.select(
        F.lit("PROJECTION").alias("item"), "id",
        F.col("_e.projection.name").alias("name"), F.col("_e.projection.type").alias("type"),
        parse_date(F.col("_e.projection.start_month")).alias("start_month"),
        parse_date(F.col("_e.projection.end_month")).alias("end_month"),
        F.col("_e.projection.monthly_value").alias("monthly_value"),
        F.lit(None).cast("boolean").alias("renewal_active"),
    )
    excl = (
        changes.where(F.col("action").isin("exclude_contract", "include_contract") & F.col("contract_id").isNotNull())
        .groupBy(F.col("contract_id").alias("id"))
        .agg(F.max_by("action", "change_id").alias("_a"))
        .where(F.col("_a") == "exclude_contract")
    )
    excluded = excl.select(
        F.lit("EXCLUDED").alias("item"), "id",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("name", "string"), ("type", "string"), ("start_month", "date"), ("end_month", "date"),
            ("monthly_value", "decimal(18,2)"), ("renewal_active", "boolean")]],
    )
    switch = changes.where(F.col("action") == "set_renewal").agg(
        F.max_by("renewal_active", "change_id").alias("_r"), F.count(F.lit(1)).alias("_n")
    )
    renewal = switch.select(
        F.lit("RENEWAL").alias("item"), F.lit(None).cast("string").alias("id"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("name", "string"), ("type", "string"), ("start_month", "date"), ("end_month", "date"),
            ("monthly_value", "decimal(18,2)")]],
        F.when(F.col("_n") > 0, F.coalesce("_r", F.lit(False))).otherwise(F.lit(True)).alias("renewal_active"),
    )
    return projections.unionByName(excluded).unionByName(renewal).select(*SCENARIO_COLUMNS)


def projections_of(scenario: DataFrame) -> DataFrame:
    return scenario.where(F.col("item") == "PROJECTION")


def projection_months(scenario: DataFrame) -> DataFrame:
    """One row per projection and covered month, with duration and total."""
    p = projections_of(scenario)
    first, last = F.trunc("start_month", "month"), F.trunc("end_month", "month")
    dur = (F.months_between(last, first).cast("int") + 1)
    return p.select(
        F.col("id").alias("projection_id"), "type", "monthly_value",
        dur.alias("duration_months"),
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"),
    ).select(
        "projection_id", "month", F.date_format("month", "yyyy-MM").alias("year_month"), "type",
        "monthly_value", "duration_months",
        (F.col("monthly_value") * F.col("duration_months")).cast(MONEY).alias("projection_total"),
    )


def monthly_interval_sum(intervals: DataFrame, start: str, end: str, amount: Column, year: int) -> DataFrame:
    """Twelve months of ``year``: sum of ``amount`` over intervals covering each month.

    Each interval is clipped to the year and expanded to its months (at most
    12 rows each), then equi-joined to the 12-month spine: no range join.
    """
    y0, y11 = dt.date(year, 1, 1), dt.date(year, 12, 1)
    lo = F.greatest(F.trunc(F.col(start), "month"), F.lit(y0))
    hi = F.least(F.trunc(F.col(end), "month"), F.lit(y11))
    clipped = intervals.select(lo.alias("_lo"), hi.alias("_hi"), amount.alias("_a")).where(
        F.col("_lo") <= F.col("_hi")
    )
    per = (
        clipped.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month"), "_a")
        .groupBy("month")
        .agg(F.sum("_a").alias("_s"))
    )
    spine = intervals.sparkSession.range(12).select(F.add_months(F.lit(y0), F.col("id").cast("int")).alias("month"))
    return spine.join(F.broadcast(per), "month", "left").select(
        "month", F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY).alias("amount")
    )


def projection_series(scenario: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Monthly projected inflow (type exactly 'entrada') and outflow (any other type)."""
    p = projections_of(scenario)
    v = F.coalesce(F.col("monthly_value"), zero())
    is_in = F.coalesce(F.col("type") == S.PROJECTION_INFLOW_TYPE, F.lit(False))
    inflow = monthly_interval_sum(p.where(is_in), "start_month", "end_month", v, year)
    outflow = monthly_interval_sum(p.where(~is_in), "start_month", "end_month", v, year)
    return inflow.withColumnRenamed("amount", "inflow").join(
        outflow.withColumnRenamed("amount", "outflow"), "month"
    )


def month_extras(scenario: DataFrame, intervals: DataFrame, year: int) -> DataFrame:
    """Per month of ``year``: projection inflow + renewal inflow, and projection outflow."""
    from .contracts import renewal_series

    ps = projection_series(scenario, year)
    rs = renewal_series(intervals, year).withColumnRenamed("inflow", "renewal_inflow")
    return ps.join(rs, "month").select(
        "month",
        (F.col("inflow") + F.col("renewal_inflow")).cast(MONEY).alias("extra_in"),
        F.col("outflow").alias("extra_out"),
    )


