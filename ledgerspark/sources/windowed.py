"""Date-windowed scans of the dated feeds, as the daily extraction requests them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.dates import as_date, date_text_between, parse_date, shift_years


def extraction_window(as_of=S.DEFAULT_AS_OF, years: int = 1):
    as_of = as_date(as_of)
    return shift_years(as_of, -years), shift_years(as_of, years)


def windowed_feed_scan(installments: DataFrame, sales: DataFrame, as_of=S.DEFAULT_AS_OF, years: int = 1) -> DataFrame:
    """Installments due, and sales dated, within ``as_of`` ± ``years`` (inclusive)."""
    lo, hi = extraction_window(as_of, years)
    inst = installments.where(F.col("due_date").between(F.lit(lo), F.lit(hi))).select(
        F.when(F.col("kind") == S.RECEIVABLE, "receivables").otherwise("payables").alias("source"),
        "id", F.col("due_date").alias("date"), F.col("total").alias("amount"),
    )
    d = parse_date("sale_date")
    sl = sales.where(date_text_between("sale_date", lo, hi)).where(d.between(F.lit(lo), F.lit(hi))).select(
        F.lit("contract_sales").alias("source"), "id", d.alias("date"), F.col("total").alias("amount"),
    )
    return inst.unionByName(sl)
