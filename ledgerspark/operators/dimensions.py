"""Calendar, balance, transfer and pick-list dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.dates import parse_date


def calendar_dimension(installments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Every day between the smallest and largest business date of installments and settlements."""
    dates = installments.select(F.array("due_date", "accrual_date", "paid_date").alias("_d")).unionByName(
        settlements.select(F.array("paid_date").alias("_d"))
    )
    bounds = dates.agg(F.min(F.array_min("_d")).alias("lo"), F.max(F.array_max("_d")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.quarter("date").alias("quarter"),
        F.weekofyear("date").alias("iso_week"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("weekday"),
    )


def account_balance_lookup(balances: DataFrame) -> DataFrame:
    """Accounts whose balance lookup succeeded, one row per account id."""
    return (
        balances.where(F.col("balance").isNotNull() & F.col("account_id").isNotNull())
        .dropDuplicates(["account_id"])
        .select("account_id", "account_name", "account_type", "active", "balance")
    )


def transfer_slice_merge(transfers: DataFrame) -> DataFrame:
    """Union of overlapping yearly slices without the boundary duplicates."""
    return (
        transfers.drop("slice_start")
        .distinct()
        .select(
            "id",
            parse_date("transfer_date").alias("transfer_date"),
            "amount",
            F.col("from_account.id").alias("from_account_id"),
            F.col("from_account.name").alias("from_account_name"),
            F.col("to_account.id").alias("to_account_id"),
            F.col("to_account.name").alias("to_account_name"),
            "description",
        )
    )


def filter_domains(installments: DataFrame, cost_centers: DataFrame, search: str = "") -> DataFrame:
    """Pick lists: category names, receivable due years (descending), cost center names."""
    cats = installments.select(F.explode("categories.name").alias("value")).where(F.col("value").isNotNull())
    if search:
        cats = cats.where(F.lower("value").contains(search.lower()))
    years = installments.where((F.col("kind") == S.RECEIVABLE) & F.col("due_date").isNotNull()).select(
        F.year("due_date").cast("string").alias("value")
    )
    centers = cost_centers.where(F.col("name").isNotNull()).select(F.col("name").alias("value"))
    vals = (
        cats.select(F.lit("CATEGORY").alias("domain"), "value")
        .unionByName(years.select(F.lit("YEAR").alias("domain"), "value"))
        .unionByName(centers.select(F.lit("COST_CENTER").alias("domain"), "value"))
        .distinct()
    )
    order = F.when(F.col("domain") == "YEAR", F.col("value")).desc_nulls_last()
    w = Window.partitionBy("domain").orderBy(order, F.col("value").asc())
    return vals.withColumn("position", F.row_number().over(w).cast("int"))
