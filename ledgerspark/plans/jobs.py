"""Jobs that write: star-schema refresh, mart export, scenario snapshot, streams, page refreshes.

Each job takes ``(spark, root)`` plus parameters, writes into a fresh folder
under the cluster's shared folder (``spark.checkpoint.dir``) unless an output
root is given, and returns a DataFrame describing what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..operators import cash, client_summaries, pnl, revenue
from ..operators.filters import filter_installments, filter_realized
from ..operators.scenario import scenario_state
from ..sources import storage, warehouse
from ..sources.feeds import Feeds
from ..streaming import installments as stream_inst
from ..streaming import realized as stream_real
from . import baseline, raw_layer, reports, star_schema
from .model import FinanceModel, prepare_session
from .parallel import run_all

AS_OF, YEAR, MONTH = S.DEFAULT_AS_OF, S.DEFAULT_YEAR, S.DEFAULT_MONTH

MART_TABLES = [
    "fact_receivables", "fact_payables", "fact_realized_flow", "fact_balances",
    "fact_contracts", "fact_sales", "dim_category", "dim_cost_center",
]


def star_schema_refresh(spark: SparkSession, root: str, as_of=AS_OF, output_root: str | None = None) -> DataFrame:
    """Rebuild and publish the sixteen star-schema tables; returns (name, rows)."""
    prepare_session(spark)
    out = output_root or storage.new_run_dir(spark, "star_schema")
    return star_schema.refresh_star_schema(spark, root, out, as_of).select("name", "rows")


def run_manifest(spark: SparkSession, root: str, as_of=AS_OF, output_root: str | None = None) -> DataFrame:
    """Refresh, then read back the published manifest: (name, rows, empty)."""
    prepare_session(spark)
    out = output_root or storage.new_run_dir(spark, "star_schema")
    star_schema.refresh_star_schema(spark, root, out, as_of)
    return star_schema.read_manifest(spark, out)


def raw_layer_refresh(spark: SparkSession, root: str, as_of=AS_OF, output_root: str | None = None) -> DataFrame:
    """Write the flat raw tables of every extracted feed; returns (name, rows)."""
    return raw_layer.write_raw_layer(spark, root, output_root or storage.new_run_dir(spark, "raw_layer"), as_of)


def kpi_baseline(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                 output_root: str | None = None) -> DataFrame:
    """Record the headline figures of all pages and report those that changed since the last record."""
    out = output_root or storage.new_run_dir(spark, "baseline")
    return baseline.record_baseline(spark, root, out, as_of=as_of, year=year, month=month)


def client_retention(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Store a summary of each month's clients, then compare all pairs of months from the summaries alone."""
    path = f"{output_root or storage.new_run_dir(spark, 'client_summaries')}/{storage.unique_name()}"
    client_summaries.monthly_client_summaries(Feeds(spark, root).contract_sales).write.parquet(path)
    return client_summaries.client_retention(spark.read.parquet(path))


def mart_tables(spark: SparkSession, root: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """The eight tables the reports read, as exported to the warehouse."""
    m = FinanceModel(spark, root, as_of)
    inst = m.installments
    return {
        "fact_receivables": inst.where(F.col("kind") == S.RECEIVABLE),
        "fact_payables": inst.where(F.col("kind") == S.PAYABLE),
        "fact_realized_flow": reports.realized_flow(spark, root, as_of),
        "fact_balances": reports.account_balance_lookup(spark, root),
        "fact_contracts": m.contract_terms,
        "fact_sales": m.feeds.contract_sales,
        "dim_category": m.category_dim,
        "dim_cost_center": m.feeds.cost_centers,
    }


def mart_export(spark: SparkSession, root: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Replace each non-empty report table in the warehouse; (name, rows_written, skipped)."""
    target = target or storage.new_run_dir(spark, "warehouse")
    return warehouse.export_tables(spark, mart_tables(spark, root, as_of), target)


def mart_load(spark: SparkSession, source: str, schemas: dict | None = None) -> DataFrame:
    """Load the report tables from a warehouse; (name, present, rows).

    A folder keeps the tables' schemas; a JDBC source needs them in ``schemas``,
    as ``{name: df.schema}`` of :func:`mart_tables` gives them.
    """
    _, report = warehouse.load_tables(spark, source, MART_TABLES, schemas)
    return report


def scenario_state_upsert(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Replay the scenario edit log and write the result as a new snapshot; returns it.

    If another writer publishes meanwhile, the log is read again, so the latest
    snapshot never lacks an edit that an earlier one has.
    """
    out = snapshot_root or storage.new_run_dir(spark, "scenario")
    while True:
        before = storage.published_number(spark, f"{out}/_current")
        snap = f"{out}/snapshots/{storage.unique_name()}"
        scenario_state(Feeds(spark, root).scenario_changes).write.parquet(snap)
        if storage.publish(spark, f"{out}/_current", snap, after=before):
            return spark.read.parquet(snap)


def installment_stream_current_state(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream landed installment versions into the current-state table; returns its rows."""
    prepare_session(spark)
    work = work or storage.new_run_dir(spark, "installment_stream")
    table = stream_inst.run_installment_stream(spark, root, f"{work}/state", f"{work}/checkpoint")
    return stream_inst.current_state(table)


def realized_daily_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream settlements into daily realized cash per type; returns the latest snapshot."""
    work = work or storage.new_run_dir(spark, "realized_stream")
    stream_real.run_realized_stream(spark, root, f"{work}/output", f"{work}/checkpoint")
    return stream_real.read_realized_daily(spark, f"{work}/output")


def _materialize(spark, outputs: dict[str, DataFrame], out: str, page: str) -> DataFrame:
    def write(name: str, df: DataFrame) -> int:
        obs = Observation(f"{page}:{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/{name}")
        return int(obs.get["rows"])

    counts = run_all({name: (lambda n=name, d=df: write(n, d)) for name, df in outputs.items()})
    rows = [(page, name, n, f"{out}/{name}") for name, n in counts.items()]
    return spark.createDataFrame(rows, "page string, name string, rows bigint, path string")


def _staged_model(spark, root, as_of, out) -> FinanceModel:
    """Model whose installments and realized flow are written once and read back.

    Every figure of a page reuses the two materialized tables, so the
    de-duplication and the settlement join run once per refresh. Over a
    published mart, which has both, nothing is written.
    """
    m = FinanceModel(spark, root, as_of)
    if m.mart is None:
        m.rank_versions_once(f"{out}/_staging")
        m.realized.write.parquet(f"{out}/_staging/realized")
        m.__dict__["realized"] = spark.read.parquet(f"{out}/_staging/realized")
        m.__dict__["settlements"] = m.realized.select(F.col("flow_date").alias("paid_date"))
    return m


def cash_page_refresh(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                      centers=(), categories=(), output_root: str | None = None) -> DataFrame:
    """Materialize every figure and series of the cash page; returns what was written."""
    out = output_root or storage.new_run_dir(spark, "cash_page")
    m = _staged_model(spark, root, as_of, out)
    inst = filter_installments(m.installments, centers, categories)
    real = filter_realized(m.realized, centers, categories)
    outputs = {
        "position": cash.cash_position(m.balances, m.settlements),
        "hybrid_month": cash.hybrid_month_cash(inst, real, as_of, year, month),
        "open_realized_overdue": cash.open_realized_overdue(inst, real, as_of, year, month, m.installments),
        "runway": cash.cash_runway(m.installments, m.balances, as_of),
        "projected_month_end": cash.projected_month_end(m.installments, m.balances, as_of),
        "month_anchor": cash.month_anchor(m.balances, m.settlements, m.realized, m.installments, as_of, year, month),
        "year_anchor": cash.year_anchor(m.balances, m.settlements, m.realized, m.installments, as_of, year),
        "daily_series": cash.daily_cash_series(
            m.balances, m.settlements, m.realized, m.installments, as_of, year, month, real, inst
        ),
        "monthly_series": cash.monthly_cash_series(
            m.balances, m.settlements, m.realized, m.installments, as_of, year, real, inst
        ),
        "four_month_outlook": cash.four_month_outlook(inst, real, as_of),
        "expense_structure": revenue.expense_structure(pnl.pnl_shares(inst, m.category_dim), real, year, month),
        "top_expense_categories": revenue.top_expense_categories(inst, year, month),
    }
    return _materialize(spark, outputs, out, "cash")


def revenue_page_refresh(spark: SparkSession, root: str, year=YEAR, month=MONTH,
                         centers=(), categories=(), output_root: str | None = None) -> DataFrame:
    """Materialize the revenue page: recurring revenue, monthly sales, customer ranking."""
    out = output_root or storage.new_run_dir(spark, "revenue_page")
    m = FinanceModel(spark, root, AS_OF)
    m.rank_versions_once(f"{out}/_staging")
    inst = filter_installments(m.installments, centers, categories)
    sales = m.feeds.contract_sales
    outputs = {
        "recurring_revenue": revenue.recurring_revenue(sales, inst, year, month),
        "mrr_series": revenue.mrr_series(sales, year),
        "top_customers": revenue.top_customers(inst, year, month),
    }
    return _materialize(spark, outputs, out, "revenue")
