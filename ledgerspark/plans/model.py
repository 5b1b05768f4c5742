"""Shared lazy building blocks of the reports over one landed root."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.dates import as_date
from ..operators import contracts as C
from ..operators import installments as I
from ..operators import pnl, revenue
from ..operators import settlements as ST
from ..operators.filters import filter_installments, filter_realized
from ..operators.scenario import scenario_state
from ..sources import storage
from ..sources.feeds import Feeds, in_file_order
from .parallel import run_all


def prepare_session(spark: SparkSession) -> None:
    """Session settings the report plans need.

    Constraint propagation is switched off: the version-ranking expressions
    reuse each landed column in several aliases, and inferring constraints
    across them costs seconds of planning per report while adding nothing
    these plans use (their filters and join keys are explicit).
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


# What the reports use of an installment, without its text, audit times and landed values.
REPORT_COLUMNS = [
    "kind", "id", "status", "due_date", "accrual_date", "total", "unpaid", "party_id", "party_name",
    "categories", "cost_centers",
]


# Where a published run keeps its ``report_sums``.
SUMS_FOLDER = "_sums"
SUMS = ["daily_installments", "daily_realized", "daily_shares", "customer_unpaid"]


def daily_installments(installments: DataFrame) -> DataFrame:
    """Unpaid amounts per side, status and due day."""
    return installments.groupBy("kind", "status", "due_date").agg(F.sum("unpaid").alias("unpaid"))


def daily_realized(realized: DataFrame) -> DataFrame:
    """Net settlements per origin side and payment day."""
    return realized.groupBy("origin_kind", "flow_date").agg(
        F.sum("net").alias("net"), F.sum("realized_net").alias("realized_net"))


def daily_shares(shares: DataFrame) -> DataFrame:
    """Category shares per side, statement group and due day."""
    return shares.groupBy("kind", "pnl_group", "due_date").agg(F.sum("share").alias("share"))


def report_sums(installments: DataFrame, realized: DataFrame, category_dim: DataFrame) -> dict[str, DataFrame]:
    """All that unfiltered cash and scenario reports need of the facts; a mart keeps it beside them."""
    return dict(zip(SUMS, [
        daily_installments(installments),
        daily_realized(realized),
        daily_shares(pnl.pnl_shares(installments, category_dim)),
        revenue.customer_monthly_unpaid(installments),
    ]))


@dataclass
class DailyFlows:
    """Daily sums of all flows, of the selected flows, and the scenario where one is asked for."""

    installments: DataFrame
    realized: DataFrame
    flow_installments: DataFrame
    flow_realized: DataFrame
    scenario: DataFrame | None = None
    renewal_intervals: DataFrame | None = None

    @property
    def settlements(self) -> DataFrame:
        """Payment days of all settlements, those without an installment included."""
        return self.realized.select(F.col("flow_date").alias("paid_date"))


class FinanceModel:
    """Lazily composed DataFrames of one company's landed feeds at ``as_of``.

    Nothing is computed until an action; each property is a plan that later
    reports reuse, so Spark can share exchanges between them.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=S.DEFAULT_AS_OF):
        prepare_session(spark)
        self.spark = spark
        self.root = root
        self.as_of = as_date(as_of)
        self.feeds = Feeds(spark, root)
        self.mart = self._published_run(root)
        # Whether versions are ranked and sums stored already, so that reports only read them.
        self.sums_kept = self.mart is not None
        if self.mart is not None:
            self._load_mart(self.mart)

    def _published_run(self, root: str) -> str | None:
        """The current run folder when ``root`` is a published star schema, else None."""
        run_id = storage.read_published(self.spark, f"{root.rstrip('/')}/CURRENT")
        return None if run_id is None else f"{root.rstrip('/')}/runs/{run_id}"

    def _load_mart(self, run: str) -> None:
        """Read the typed facts of a published star schema instead of re-ingesting feeds.

        Overdue flags are recomputed for this model's ``as_of``; raw feeds the
        star schema does not hold come from the landed folder that the run was
        built from; one that was there then and is missing now raises an error.
        """
        from ..operators.installments import INSTALLMENT_COLUMNS, overdue_flag

        read = self.spark.read.parquet
        inst = read(f"{run}/fact_receivables").unionByName(read(f"{run}/fact_payables"))
        self.__dict__["installments"] = inst.select(*INSTALLMENT_COLUMNS, overdue_flag(self.as_of).alias("overdue"))
        self.__dict__["settlements"] = read(f"{run}/fact_settlements")
        self.__dict__["realized"] = read(f"{run}/fact_realized_flow")
        self.__dict__["category_dim"] = read(f"{run}/dim_category")
        # A run published without sums has them taken from its facts.
        for name in SUMS if storage.exists(self.spark, f"{run}/{SUMS_FOLDER}") else []:
            self.__dict__[name] = read(f"{run}/{SUMS_FOLDER}/{name}")
        landed = storage.read_json(self.spark, f"{run}/manifest.json")["landed"]
        self.feeds = Feeds(self.spark, landed["root"], required=landed["feeds"])

    @cached_property
    def installments(self) -> DataFrame:
        return I.installment_ingest(self.feeds.receivables, self.feeds.payables, self.as_of)

    @cached_property
    def settlements(self) -> DataFrame:
        return ST.settlement_ingest(self.feeds.settlements)

    @cached_property
    def realized(self) -> DataFrame:
        return ST.realized_flow(self.settlements, self.installments)

    def rank_versions_once(self, folder: str) -> None:
        """Write the newest installment versions and take everything from them that is asked for later.

        A report that uses installments in several ways would otherwise rank all
        landed versions for each. A mart holds them ranked, so nothing is written.
        """
        if not self.sums_kept:
            self.installments.select(*REPORT_COLUMNS).write.parquet(f"{folder}/installments_current")
            self.__dict__["installments"] = self.spark.read.parquet(f"{folder}/installments_current")
            for name in ("realized", "shares", "renewal_intervals", *SUMS):
                self.__dict__.pop(name, None)

    def keep_sums(self, folder: str) -> None:
        """Write the newest installment versions and the ``report_sums`` once, for several reports that share this model."""
        self.rank_versions_once(folder)
        if not self.sums_kept:
            sums = report_sums(self.installments, self.realized, self.category_dim)
            self.__dict__.update(run_all({name: (lambda n=name, d=df: self._staged(f"{folder}/{n}", d)) for name, df in sums.items()}))
            self.sums_kept = True

    def _staged(self, path: str, df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def by_day(self, scenario: bool = False, centers=(), categories=()) -> "DailyFlows":
        """The flows that composite cash reports need, summed per day and written once.

        A composite report takes a dozen figures from the same flows. They are
        reduced to a few rows per calendar day first, whose size does not grow
        with the number of installments, and every figure then reads those. A
        mart, or a model that keeps its sums, has those of all flows already.
        """
        stage = storage.new_run_dir(self.spark, "daily_flows")
        self.rank_versions_once(stage)
        tables = {"installments": self.daily_installments, "realized": self.daily_realized}
        ready = {}
        if self.sums_kept:
            ready, tables = tables, {}
        if centers or categories:
            tables["flow_installments"] = daily_installments(
                filter_installments(self.installments, centers, categories))
            tables["flow_realized"] = daily_realized(filter_realized(self.realized, centers, categories))
        if scenario:
            tables |= {"scenario": self.scenario, "renewal_intervals": self.renewal_intervals}

        written = ready | run_all({name: (lambda n=name, d=df: self._staged(f"{stage}/{n}", d)) for name, df in tables.items()})
        return DailyFlows(**{"flow_installments": written["installments"], "flow_realized": written["realized"]} | written)

    @cached_property
    def daily_installments(self) -> DataFrame:
        return daily_installments(self.installments)

    @cached_property
    def daily_realized(self) -> DataFrame:
        return daily_realized(self.realized)

    @cached_property
    def daily_shares(self) -> DataFrame:
        return daily_shares(self.shares)

    @cached_property
    def customer_unpaid(self) -> DataFrame:
        return revenue.customer_monthly_unpaid(self.installments)

    @property
    def balances(self) -> DataFrame:
        return self.feeds.account_balances

    @cached_property
    def category_dim(self) -> DataFrame:
        return pnl.category_dimension(self.feeds.categories, in_file_order(self.feeds.pnl_tree))

    @cached_property
    def shares(self) -> DataFrame:
        return pnl.pnl_shares(self.installments, self.category_dim)

    @cached_property
    def scenario(self) -> DataFrame:
        return scenario_state(self.feeds.scenario_changes)

    @cached_property
    def contract_terms(self) -> DataFrame:
        back = C.contract_backfill(self.feeds.contracts, self.feeds.contract_sales, self.as_of)
        return C.contract_renewal_terms(back, C.contract_sales_metrics(self.feeds.contract_sales))

    @cached_property
    def renewal_intervals(self) -> DataFrame:
        elig = C.eligible_contracts(self.contract_terms, self.scenario)
        return C.renewal_gap_detection(elig, self.customer_unpaid)
