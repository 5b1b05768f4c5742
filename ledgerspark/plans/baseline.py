"""Headline figures of all report pages, kept to show that later changes leave them alone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.dates import as_date, month_start
from ..sources import storage
from . import reports
from .model import FinanceModel
from .parallel import run_all

log = logging.getLogger(__name__)
COLUMNS = ["page", "item", "month", "value"]


def _columns_as_rows(row: DataFrame, page: str, month) -> DataFrame:
    """One (page, item, month, value) row per column of a one-row report; nulls keep their row."""
    items = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in row.columns])
    return row.select(F.explode(items).alias("i")).select(
        F.lit(page).alias("page"), "i.item", F.lit(month).alias("month"), "i.value")


def _outlook(df: DataFrame, page: str) -> DataFrame:
    return df.select(F.lit(page).alias("page"), F.lit("outlook").alias("item"), "month",
                     F.col("net").cast("double").alias("value"))


def headline_figures(spark: SparkSession, root: str, as_of=S.DEFAULT_AS_OF, year: int = S.DEFAULT_YEAR,
                     month: int = S.DEFAULT_MONTH) -> dict[str, DataFrame]:
    """Every headline figure of the cash, scenario, revenue and statement pages, unfiltered, by report.

    All reports share one model, so landed versions are ranked once for them.
    """
    as_of, first = as_date(as_of), month_start(year, month)
    model = FinanceModel(spark, root, as_of)
    model.keep_sums(storage.new_run_dir(spark, "baseline_sums"))
    return {
        "cash_summary": _columns_as_rows(
            reports.cash_summary(spark, root, as_of, year, month, model=model).drop("last_paid_date"), "CASH", first),
        "cash_outlook": _outlook(reports.four_month_outlook(spark, root, as_of, model=model), "CASH"),
        "scenario_summary": _columns_as_rows(
            reports.scenario_summary(spark, root, as_of, year, month, model=model), "SCENARIO", first),
        "scenario_outlook": _outlook(reports.scenario_outlook(spark, root, as_of, model=model), "SCENARIO"),
        "recurring_revenue": _columns_as_rows(
            reports.recurring_revenue(spark, root, year, month, model=model), "REVENUE", first),
        "statement": reports.statement_lines(spark, root, year, model=model).select(
            F.lit("STATEMENT").alias("page"), "item", F.lit(month_start(year, 1)).alias("month"), "value"),
    }


def changed_figures(before: DataFrame, after: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Figures that differ by ``tolerance`` or more, or stand in one baseline only."""
    keys = ["page", "item", "month"]
    old = before.select(*keys, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = after.select(*keys, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    a, b = F.col("old_value"), F.col("new_value")
    moved = (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) >= tolerance, F.lit(False))
    return old.join(new, keys, "full").where(
        F.col("_old").isNull() | F.col("_new").isNull() | moved
    ).select(*keys, "old_value", "new_value")


def record_baseline(spark: SparkSession, root: str, output_root: str, **period) -> DataFrame:
    """Write the figures as the new baseline and report what changed against the one before.

    The changed figures are written beside the baseline as ``changes`` and each
    is logged as a warning. Returns the new baseline.
    """
    pointer = f"{output_root}/CURRENT"
    previous = storage.read_published(spark, pointer)
    run_id = storage.unique_name()
    run = f"{output_root}/runs/{run_id}"
    parts = headline_figures(spark, root, **period)
    run_all({name: (lambda n=name, d=df: d.write.parquet(f"{run}/figures/report={n}")) for name, df in parts.items()})

    def figures_of(folder: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/figures").select(*COLUMNS)

    figures = figures_of(run)
    before = figures if previous is None else figures_of(f"{output_root}/runs/{previous}")
    changed_figures(before, figures).write.parquet(f"{run}/changes")
    for c in spark.read.parquet(f"{run}/changes").collect():
        log.warning("%s %s %s changed from %s to %s", c.page, c.item, c.month, c.old_value, c.new_value)
    storage.publish(spark, pointer, run_id)
    return figures
