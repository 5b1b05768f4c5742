"""Money expressions: amounts stay DECIMAL(18,2) end to end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
def zero() -> Column:
    return F.lit(0).cast(MONEY)


def money(c: Column) -> Column:
    """Round half-up to cents and fit the money type."""
    return F.round(c, 2).cast(MONEY)


def money_or_zero(c: Column) -> Column:
    return F.coalesce(c.cast(MONEY), zero())


def sum_money(c: Column) -> Column:
    """Sum that is 0.00 for no rows, cast back to money."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def sum_when(cond: Column, value: Column) -> Column:
    return sum_money(F.when(cond, value))


def signed(kind: Column, value: Column, negative_kind: str = "DESPESA") -> Column:
    return F.when(kind == negative_kind, -value).otherwise(value)
