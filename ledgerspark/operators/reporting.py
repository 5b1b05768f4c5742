"""Formatted report columns for exports and printed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import short_money, whole_money


def money_labels(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Adds ``short`` ('1,23 Mi', '-1,50 Mil', '12,50') and ``whole`` ('R$ 1.235') labels."""
    return df.withColumn("short", short_money(F.col(amount))).withColumn("whole", whole_money(F.col(amount)))
