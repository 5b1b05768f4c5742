"""Report formatting: Brazilian money text and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .amounts import MONEY


def _br(number_text: Column) -> Column:
    """Swap ',' and '.' so 1,234.56 reads 1.234,56."""
    return F.translate(number_text, ",.", ".,")


def short_money(amount: Column) -> Column:
    """Scaled money: '1,23 Mi' from 1e6, '1,50 Mil' from 1e3, else '12,50'.

    Rounding is half-up on the scaled value; negatives get a leading '-'.
    """
    v = F.abs(amount.cast(MONEY))
    mi = F.lit(1000000).cast("decimal(7,0)")
    mil = F.lit(1000).cast("decimal(4,0)")
    scaled = (
        F.when(v >= mi, F.round(v / mi, 2))
        .when(v >= mil, F.round(v / mil, 2))
        .otherwise(F.round(v, 2))
    )
    suffix = F.when(v >= mi, F.lit(" Mi")).when(v >= mil, F.lit(" Mil")).otherwise(F.lit(""))
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        amount.isNotNull(), F.concat(sign, _br(F.format_number(scaled, 2)), suffix)
    )


def whole_money(amount: Column) -> Column:
    """'R$ 1.235' : rounded absolute amount with '.' thousands separators."""
    v = F.round(F.abs(amount.cast(MONEY)), 0)
    return F.when(
        amount.isNotNull(), F.concat(F.lit("R$ "), F.translate(F.format_number(v, 0), ",", "."))
    )


def percent_text(value: Column) -> Column:
    """One-decimal percentage with a decimal comma, e.g. '12,5%'."""
    return F.when(
        value.isNotNull(), F.concat(_br(F.format_number(F.round(value, 1), 1)), F.lit("%"))
    )


PT_MONTHS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]


def month_label(month_number: Column) -> Column:
    """Portuguese three-letter month name for 1-12."""
    return F.get(F.array(*[F.lit(m) for m in PT_MONTHS]), month_number - 1)
