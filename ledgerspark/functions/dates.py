"""Lenient date parsing and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business date is text starting with yyyy-MM-dd, optionally followed by
# 'T' or a space and a time of day.
DATE_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Date from text such as ``2024-05-01`` or ``2024-05-01T10:00:00``.

    Anything else (empty text, ``0000-00-00``, ``2024-02-30``, words) is NULL.
    """
    c = col(c)
    return F.when(
        c.rlike(DATE_TEXT_PATTERN),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def bad_date_text(c: str | Column) -> Column:
    """True when the text is non-empty but does not parse as a date."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "") & parse_date(c).isNull()


def date_text_between(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Text range test that a Parquet scan can use to skip row groups.

    Valid date text sorts like its date, so ``start <= date <= end`` implies
    this test; combine it with the exact test on the parsed date.
    """
    c = col(c)
    return (c >= F.lit(start.isoformat())) & (c < F.lit((end + dt.timedelta(days=1)).isoformat()))


def lit_date(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def month_start(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def month_end(year: int, month: int) -> dt.date:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift of a first-of-month date."""
    total = d.year * 12 + (d.month - 1) + n
    return dt.date(total // 12, total % 12 + 1, 1)


def shift_years(d: dt.date, years: int) -> dt.date:
    """Same day ``years`` later or earlier, 29 February becoming 28 February."""
    day = 28 if (d.month == 2 and d.day == 29) else d.day
    return dt.date(d.year + years, d.month, day)
