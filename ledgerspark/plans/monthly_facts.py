"""Facts kept by month and brought up to date from newly landed rows.

A landed batch is traced to what it changes: installments whose newest version
differs from the stored one, settlements not stored yet, and realized flows of
either. Only the months of those rows are read in full and written anew. All
facts are published together, and equal what a rebuild from all rows would give.
Installments are kept as they landed and typed when read. Only rows that share
an id with others are moved to be ranked; all others are copied where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import money_or_zero
from ..functions.dates import parse_date
from ..operators import installments as I
from ..operators import pnl
from ..operators import settlements as ST
from ..operators.keys import first_per_key, with_keys, with_repeated_keys, without_keys
from ..sources import storage
from ..sources.monthly_tables import MonthlyTables, month_date, month_key
from ..sources.schemas import FEED_SCHEMAS
from .parallel import run_all

# Date that gives a row's month, and the amount that is summed as a control.
FACTS = {
    "fact_receivables": ("due_date", "total"),
    "fact_payables": ("due_date", "total"),
    "fact_settlements": ("paid_date", "gross"),
    "fact_realized_flow": ("flow_date", "gross"),
}
_SIDES = {"fact_receivables": S.RECEIVABLE, "fact_payables": S.PAYABLE}


def _columns(name: str) -> tuple[Column, Column]:
    """Date and amount of the stored rows of a fact; those of installments lie in their landed values."""
    date, amount = FACTS[name]
    if name in _SIDES:
        return parse_date(f"tie_break.{date}"), money_or_zero(F.col(f"tie_break.{amount}"))
    return F.col(date), F.col(amount)


def _months(rows: DataFrame, date: Column | str) -> set[str]:
    return {r[0] for r in rows.select(month_key(date)).distinct().collect()}


def _row_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hash", F.xxhash64(*rows.columns))


class _Refresh:
    """One attempt to bring the facts up to date with a batch."""

    def __init__(self, spark: SparkSession, root: str, batch: dict[str, DataFrame]):
        self.spark, self.tables, self.batch = spark, MonthlyTables(spark, root), batch
        self.stage = storage.new_run_dir(spark, "monthly_facts")
        self.changed: dict[str, tuple[set[str], dict[str, dict]]] = {}
        versions = I.landed_versions(self._no_rows("receivables"), S.RECEIVABLE)
        settlements = ST.settlement_ingest(self._no_rows("settlements"))
        self.schemas = {
            "fact_receivables": versions.schema, "fact_payables": versions.schema, "fact_settlements": settlements.schema,
            "fact_realized_flow": ST.realized_flow(settlements, I.typed_versions(versions)).select(*ST.REALIZED_COLUMNS).schema,
        }

    def _no_rows(self, feed: str) -> DataFrame:
        return self.spark.createDataFrame([], FEED_SCHEMAS[feed])

    def _staged(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.stage}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.stage}/{name}")

    def stored(self, name: str, months: set[str] | None = None) -> DataFrame:
        return self.tables.read(name, self.schemas[name], months)

    def fill(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a fact that has no rows yet; returns what was written."""
        written = self.tables.write(name, rows, *_columns(name))
        self.changed[name] = set(written), written
        return self.tables.rows_of(written, self.schemas[name])

    def replace(self, name: str, gone: DataFrame | None, rows: DataFrame, months: set[str]) -> None:
        """Rewrite some months without the ids in ``gone`` and with ``rows``."""
        date, amount = _columns(name)
        content = rows.where(month_key(date).isin(*months))
        if months & self.tables.months(name).keys():
            left = self.stored(name, months)
            content = (left if gone is None else without_keys(left, "id", gone)).unionByName(content)
        self.changed[name] = months, self.tables.write(name, content, date, amount) if months else {}

    def installments(self, name: str, feed: str) -> DataFrame:
        """Newest versions of one side that differ from what is stored."""
        due = _columns(name)[0]
        landed = I.landed_versions(self.batch[feed], _SIDES[name])
        if not self.tables.months(name):
            marked = with_repeated_keys(landed, "id")
            newest = I.current_installments(marked.where("_marked"))
            return self.fill(name, marked.where("NOT _marked").unionByName(newest).select(*landed.columns))
        # A landed version counts only if it ranks before the stored one; equal rows leave that in place.
        both = self.stored(name).withColumn("_known", F.lit(True)).unionByName(landed.withColumn("_known", F.lit(False)))
        marked = with_repeated_keys(both, "id")
        newest = first_per_key(marked.where("_marked"), ["kind", "id"], [*I.version_keys(), F.col("_known").desc()])
        news = marked.where("NOT _marked").unionByName(newest).where("NOT _known")
        changed = self._staged(f"changed_{feed}", news.select(*landed.columns, "_marked"))
        replaced = changed.where("_marked").select("id")
        months = _months(changed, due) | _months(with_keys(self.stored(name).select("id", due.alias("_date")), "id", replaced), "_date")
        self.replace(name, replaced, changed.select(*landed.columns), months)
        return changed.select(*landed.columns)

    def settlements(self) -> DataFrame:
        """Settlements that are not stored yet; rows with equal ids are copies."""
        name = "fact_settlements"
        landed = ST.settlement_ingest(self.batch["settlements"]).select(*self.schemas[name].names)
        if not self.tables.months(name):
            return self.fill(name, landed)
        new = self._staged("new_settlements", landed.join(self.stored(name).select("id"), "id", "left_anti").select(*landed.columns))
        self.replace(name, None, new, _months(new, "paid_date"))
        return new

    def realized(self, installments: DataFrame, settlements: DataFrame) -> None:
        """Flows of new settlements, and of stored ones whose installment changed."""
        name = "fact_realized_flow"
        if not self.tables.tables:
            self.fill(name, ST.realized_flow(settlements, I.typed_versions(installments)).select(*ST.REALIZED_COLUMNS))
            return
        changed = installments.select(F.col("id").alias("installment_id"))
        concerned = with_keys(self.stored("fact_settlements"), "installment_id", changed)
        touched = self._staged("touched_settlements", settlements.unionByName(concerned))
        ids = touched.select(F.col("installment_id").alias("id"))
        now = with_keys(installments, "id", ids)
        stored = with_keys(self.stored("fact_receivables").unionByName(self.stored("fact_payables")), "id", ids)
        origins = stored.join(now.select("kind", "id"), ["kind", "id"], "left_anti").select(*now.columns).unionByName(now)
        flows = self._staged("flows", ST.realized_flow(touched, I.typed_versions(origins)).select(*ST.REALIZED_COLUMNS))
        before = with_keys(self.stored(name, _months(touched, "paid_date")), "id", touched)
        old, new = (_row_hash(rows).select("id", "_hash", "flow_date") for rows in (before, flows))
        differ = new.join(old, ["id", "_hash"], "left_anti").select("flow_date").union(old.join(new, ["id", "_hash"], "left_anti").select("flow_date"))
        self.replace(name, touched, flows, _months(differ, "flow_date"))

    def report(self) -> DataFrame:
        rows = []
        for name in FACTS:
            months, written = self.changed[name]
            for key in sorted({*self.tables.months(name), *written}):
                now = written.get(key, {"rows": 0, "amount": "0"}) if key in months else self.tables.months(name)[key]
                rows.append((name, month_date(key), now["rows"], now["amount"], key in months))
        return self.spark.createDataFrame(rows, "name string, month date, rows bigint, amount string, changed boolean").select(
            "name", "month", "rows", F.col("amount").cast("decimal(18,2)").alias("amount"), "changed")


def update_facts(spark: SparkSession, root: str, receivables: DataFrame, payables: DataFrame, settlements: DataFrame) -> DataFrame:
    """Bring the facts below ``root`` up to date with landed rows; the first call fills them.

    Returns a row per fact and month with rows before or after: ``name``,
    ``month`` (null for rows without a date), ``rows`` and ``amount`` after the
    update, and whether any row of the month was added, removed or altered.
    Landing rows again changes nothing. If another update is published
    meanwhile, this one starts again from its result.
    """
    batch = {"receivables": receivables, "payables": payables, "settlements": settlements}
    while True:
        refresh = _Refresh(spark, root, batch)
        changed = run_all({
            "receivables": lambda: refresh.installments("fact_receivables", "receivables"),
            "payables": lambda: refresh.installments("fact_payables", "payables"),
            "settlements": refresh.settlements,
        })
        refresh.realized(changed["receivables"].unionByName(changed["payables"]), changed["settlements"])
        if refresh.tables.publish(refresh.changed):
            return refresh.report()


def read_fact(spark: SparkSession, root: str, name: str, months: set[str] | None = None, number: int | None = None) -> DataFrame:
    """A published fact, or the given months (``yyyy-MM-01``) of it, as of one refresh (from 0) or the latest."""
    refresh = _Refresh(spark, root, {})
    rows = MonthlyTables(spark, root, number).read(name, refresh.schemas[name], months)
    return I.typed_versions(rows).select(*I.INSTALLMENT_COLUMNS) if name in _SIDES else rows


def _month_figures(spark: SparkSession, root: str, category_dim: DataFrame, number: int) -> DataFrame:
    """Income statement by accrual month and realized cash by payment month, one row per month and figure."""
    sides = [read_fact(spark, root, name, number=number) for name in _SIDES]
    installments = sides[0].unionByName(sides[1])
    statement = pnl.statement_by_month(pnl.pnl_shares(installments, category_dim))
    flows = read_fact(spark, root, "fact_realized_flow", number=number).where("flow_date IS NOT NULL")
    cash = flows.groupBy(F.trunc("flow_date", "month").alias("month")).agg(*(
        F.sum(F.when(F.col("origin_kind") == kind, F.col("net"))).cast("double").alias(name) for kind, name in ((S.RECEIVABLE, "inflow"), (S.PAYABLE, "outflow"))))
    wide = statement.join(cash, "month", "full_outer").fillna(0.0)
    return wide.unpivot("month", [c for c in wide.columns if c != "month"], "figure", "value")


def compare_months(spark: SparkSession, root: str, category_dim: DataFrame, closed_before, old: int, new: int) -> DataFrame:
    """What moved between two published refreshes, month by month and figure by figure.

    A figure has moved if it differs by a cent or more; ``closed`` months ended
    before ``closed_before``. Figures are 0 where a refresh has no rows.
    """
    figures = _month_figures(spark, root, category_dim, old).withColumn("old", F.lit(True)).union(
        _month_figures(spark, root, category_dim, new).withColumn("old", F.lit(False)))
    both = figures.groupBy("month", "figure").agg(*(
        F.coalesce(F.sum(F.when(F.col("old") == side, F.col("value"))), F.lit(0.0)).alias(name) for side, name in ((True, "old_value"), (False, "new_value"))))
    difference = F.col("new_value") - F.col("old_value")
    moved = F.round(F.abs(difference), 6) >= 0.01
    return both.select("month", "figure", "old_value", "new_value", F.when(moved, difference).otherwise(0.0).alias("difference"),
                       moved.alias("moved"), (F.last_day("month") < F.lit(closed_before).cast("date")).alias("closed"))
