"""Cost-center and category selection applied by every filtered report.

An installment is kept when any of its cost centers and any of its categories
is selected; a realized row only looks at its first cost center and first
category. An empty selection keeps everything. Matching keeps the whole
amount and all of the installment's categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nested import any_name_in


def filter_installments(installments: DataFrame, centers=(), categories=()) -> DataFrame:
    out = installments
    if centers:
        out = out.where(any_name_in(F.col("cost_centers"), list(centers)))
    if categories:
        out = out.where(any_name_in(F.col("categories"), list(categories)))
    return out


def filter_realized(realized: DataFrame, centers=(), categories=()) -> DataFrame:
    out = realized
    if centers:
        out = out.where(F.col("first_cost_center_name").isin(list(centers)))
    if categories:
        out = out.where(F.col("first_category_name").isin(list(categories)))
    return out


def filtered_items(installments: DataFrame, realized: DataFrame, centers=(), categories=()) -> DataFrame:
    """Which installments and realized rows a selection keeps."""
    inst = filter_installments(installments, centers, categories).select(
        F.lit("INSTALLMENT").alias("source"), "kind", "id"
    )
    real = filter_realized(realized, centers, categories).select(
        F.lit("REALIZED").alias("source"), F.col("origin_kind").alias("kind"), "id"
    )
    return inst.unionByName(real)
