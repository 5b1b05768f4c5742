"""Report jobs over a landed root: ``job(spark, root, **parameters) -> DataFrame``.

Each job reads the landed feeds under ``root`` and returns a lazy DataFrame;
parameters default to the landing date of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..operators import cash, collection, company_cash, contracts as C, dimensions as D, forecast_history, installments as I
from ..operators import pnl, revenue, scenario as SC, scenario_cash as SCC, settlements as ST
from ..operators.filters import filter_installments, filter_realized, filtered_items
from ..operators.rows import one_row
from ..sources import pages, windowed
from ..sources.feeds import in_file_order
from .model import FinanceModel

AS_OF, YEAR, MONTH = S.DEFAULT_AS_OF, S.DEFAULT_YEAR, S.DEFAULT_MONTH


def _m(spark, root, as_of=AS_OF) -> FinanceModel:
    """The model of one report. Some reports take a ``model`` instead, so that several share what it has written."""
    return FinanceModel(spark, root, as_of)


# ---------------------------------------------------------------- ingest and facts

def installment_ingest(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _m(spark, root, as_of).installments


def settlement_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).settlements.select(*ST.SETTLEMENT_COLUMNS)


def realized_flow(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _m(spark, root, as_of).realized.select(*ST.REALIZED_COLUMNS)


def committed_flow(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return I.committed_flow(_m(spark, root, as_of).installments)


def consolidated_ledger(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return I.consolidated_ledger(_m(spark, root, as_of).installments)


def nested_ref_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.nested_ref_summary(_m(spark, root).installments)


def settlement_candidates(spark: SparkSession, root: str) -> DataFrame:
    f = _m(spark, root).feeds
    return I.settlement_candidates(f.receivables, f.payables)


def settlement_lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return ST.settlement_lookup_outcomes(
        I.settlement_candidates(m.feeds.receivables, m.feeds.payables), m.settlements
    )


def recent_installments(spark: SparkSession, root: str, as_of=AS_OF, months: int = 3) -> DataFrame:
    return I.recent_installments(_m(spark, root, as_of).installments, as_of, months)


def windowed_feed_scan(spark: SparkSession, root: str, as_of=AS_OF, years: int = 1) -> DataFrame:
    m = _m(spark, root, as_of)
    return windowed.windowed_feed_scan(m.installments, m.feeds.contract_sales, as_of, years)


def settlement_sign_check(spark: SparkSession, root: str) -> DataFrame:
    return ST.settlement_sign_check(_m(spark, root).realized)


def realized_monthly_by_side(spark: SparkSession, root: str) -> DataFrame:
    return ST.realized_monthly_by_side(_m(spark, root).realized)


def customer_monthly_unpaid(spark: SparkSession, root: str) -> DataFrame:
    return revenue.customer_monthly_unpaid(_m(spark, root).installments)


def approx_monthly_clients(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_monthly_clients(_m(spark, root).installments)


# ---------------------------------------------------------------- dimensions

def pnl_tree_flatten(spark: SparkSession, root: str) -> DataFrame:
    return pnl.pnl_tree_flatten(in_file_order(_m(spark, root).feeds.pnl_tree))


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).category_dim


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return D.calendar_dimension(m.installments, m.settlements)


def account_balance_lookup(spark: SparkSession, root: str) -> DataFrame:
    return D.account_balance_lookup(_m(spark, root).balances)


def transfer_slice_merge(spark: SparkSession, root: str) -> DataFrame:
    return D.transfer_slice_merge(_m(spark, root).feeds.transfers)


def filter_domains(spark: SparkSession, root: str, search: str = "") -> DataFrame:
    m = _m(spark, root)
    return D.filter_domains(m.installments, m.feeds.cost_centers, search)


def feed_page_items(spark: SparkSession, root: str) -> DataFrame:
    return pages.feed_page_items(_m(spark, root).feeds.feed_pages)


def feed_page_audit(spark: SparkSession, root: str) -> DataFrame:
    return pages.feed_page_audit(_m(spark, root).feeds.feed_pages)


def people_dimension(spark: SparkSession, root: str) -> DataFrame:
    return pages.people_dimension(_m(spark, root).feeds.feed_pages)


def financial_accounts_dimension(spark: SparkSession, root: str) -> DataFrame:
    return pages.financial_accounts_dimension(_m(spark, root).feeds.feed_pages)


def nested_items_repair(spark: SparkSession, root: str) -> DataFrame:
    return pages.nested_items_repair(_m(spark, root).feeds.feed_pages)


# ---------------------------------------------------------------- cash

def cash_position(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return cash.cash_position(m.balances, m.settlements)


def hybrid_month_cash(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                      centers=(), categories=()) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.hybrid_month_cash(
        filter_installments(m.installments, centers, categories),
        filter_realized(m.realized, centers, categories), as_of, year, month,
    )


def open_realized_overdue(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                          centers=(), categories=()) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.open_realized_overdue(
        filter_installments(m.installments, centers, categories),
        filter_realized(m.realized, centers, categories), as_of, year, month,
        overdue_base=m.installments,
    )


def cash_runway(spark: SparkSession, root: str, as_of=AS_OF, centers=(), categories=()) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.cash_runway(filter_installments(m.installments, centers, categories), m.balances, as_of)


def projected_month_end(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.projected_month_end(m.installments, m.balances, as_of)


def month_anchor(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.month_anchor(m.balances, m.settlements, m.realized, m.installments, as_of, year, month)


def year_anchor(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.year_anchor(m.balances, m.settlements, m.realized, m.installments, as_of, year)


def daily_cash_series(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                      centers=(), categories=()) -> DataFrame:
    m = _m(spark, root, as_of)
    d = m.by_day(centers=centers, categories=categories)
    return cash.daily_cash_series(
        m.balances, d.settlements, d.realized, d.installments, as_of, year, month,
        flow_realized=d.flow_realized, flow_installments=d.flow_installments,
    )


def monthly_cash_series(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR,
                        centers=(), categories=()) -> DataFrame:
    m = _m(spark, root, as_of)
    d = m.by_day(centers=centers, categories=categories)
    return cash.monthly_cash_series(
        m.balances, d.settlements, d.realized, d.installments, as_of, year,
        flow_realized=d.flow_realized, flow_installments=d.flow_installments,
    )


def committed_monthly_series(spark: SparkSession, root: str, year=YEAR) -> DataFrame:
    return cash.committed_monthly_series(_m(spark, root).installments, year)


def four_month_outlook(spark: SparkSession, root: str, as_of=AS_OF, centers=(), categories=(),
                       model: FinanceModel | None = None) -> DataFrame:
    m = model or _m(spark, root, as_of)
    if m.sums_kept and not (centers or categories):
        return cash.four_month_outlook(m.daily_installments, m.daily_realized, as_of)
    return cash.four_month_outlook(
        filter_installments(m.installments, centers, categories),
        filter_realized(m.realized, centers, categories), as_of,
    )


def expense_structure(spark: SparkSession, root: str, year=YEAR, month=MONTH,
                      centers=(), categories=()) -> DataFrame:
    m = _m(spark, root)
    from ..operators.pnl import pnl_shares

    shares = pnl_shares(filter_installments(m.installments, centers, categories), m.category_dim)
    return revenue.expense_structure(shares, filter_realized(m.realized, centers, categories), year, month)


def cash_summary(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                 centers=(), categories=(), model: FinanceModel | None = None) -> DataFrame:
    """The cash page's fourteen headline figures in one row."""
    m = model or _m(spark, root, as_of)
    d = m.by_day(centers=centers, categories=categories)
    shares = m.daily_shares
    if centers or categories:
        shares = pnl.pnl_shares(filter_installments(m.installments, centers, categories), m.category_dim)
    pos = cash.cash_position(m.balances, d.settlements).select("balance", "last_paid_date")
    hyb = cash.hybrid_month_cash(d.flow_installments, d.flow_realized, as_of, year, month)
    oro = cash._open_realized_overdue_wide(d.flow_installments, d.flow_realized, d.installments, as_of, year, month)
    exp = revenue.expense_structure(shares, d.flow_realized, year, month).select(
        F.col("operating").alias("operating_expense"), F.col("non_operating").alias("non_operating_expense")
    )
    run = cash.cash_runway(d.installments, m.balances, as_of).select("runway_days")
    return one_row(pos, hyb, oro, exp, run).select(
        "balance", "last_paid_date", "inflow", "outflow", "net",
        "receivable_open", "payable_open", "receivable_realized", "payable_realized",
        "receivable_overdue", "payable_overdue", "operating_expense", "non_operating_expense",
        "runway_days",
    )


def filtered_installments(spark: SparkSession, root: str, centers=("Support",),
                          categories=("Payroll", "Cloud Hosting")) -> DataFrame:
    m = _m(spark, root)
    return filtered_items(m.installments, m.realized, centers, categories)


# ---------------------------------------------------------------- revenue and rankings

def recurring_revenue(spark: SparkSession, root: str, year=YEAR, month=MONTH, centers=(), categories=(),
                      model: FinanceModel | None = None) -> DataFrame:
    m = model or _m(spark, root)
    return revenue.recurring_revenue(
        m.feeds.contract_sales, filter_installments(m.installments, centers, categories), year, month
    )


def mrr_series(spark: SparkSession, root: str, year=YEAR) -> DataFrame:
    return revenue.mrr_series(_m(spark, root).feeds.contract_sales, year)


def top_customers(spark: SparkSession, root: str, year=YEAR, month=MONTH, n: int = 5,
                  centers=(), categories=()) -> DataFrame:
    m = _m(spark, root)
    return revenue.top_customers(filter_installments(m.installments, centers, categories), year, month, n)


def top_expense_categories(spark: SparkSession, root: str, year=YEAR, month=MONTH, n: int = 10,
                           centers=(), categories=()) -> DataFrame:
    m = _m(spark, root)
    return revenue.top_expense_categories(filter_installments(m.installments, centers, categories), year, month, n)


# ---------------------------------------------------------------- income statement

def pnl_allocation(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return pnl.pnl_allocation(m.installments, m.category_dim)


def income_statement(spark: SparkSession, root: str, year=YEAR, centers=(), categories=()) -> DataFrame:
    m = _m(spark, root)
    shares = pnl.pnl_shares(filter_installments(m.installments, centers, categories), m.category_dim)
    return pnl.income_statement(shares, year)


def pnl_history_by_year(spark: SparkSession, root: str) -> DataFrame:
    return pnl.pnl_history_by_year(_m(spark, root).shares)


def statement_lines(spark: SparkSession, root: str, year=YEAR, model: FinanceModel | None = None) -> DataFrame:
    return pnl.statement_lines(pnl.income_statement((model or _m(spark, root)).shares, year))


def rule_of_40(spark: SparkSession, root: str, year=YEAR) -> DataFrame:
    m = _m(spark, root)
    return pnl.rule_of_40(m.feeds.contract_sales, pnl.income_statement(m.shares, year), year)


# ---------------------------------------------------------------- contracts

def contract_backfill(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    f = _m(spark, root).feeds
    return C.contract_backfill(f.contracts, f.contract_sales, as_of)


def contract_sales_metrics(spark: SparkSession, root: str) -> DataFrame:
    return C.contract_sales_metrics(_m(spark, root).feeds.contract_sales)


def contract_renewal_terms(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _m(spark, root, as_of).contract_terms


def eligible_contracts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, root, as_of)
    return C.eligible_contracts(m.contract_terms, m.scenario)


def renewal_gap_detection(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _m(spark, root, as_of).renewal_intervals


def renewal_series(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR) -> DataFrame:
    return C.renewal_series(_m(spark, root, as_of).renewal_intervals, year)


# ---------------------------------------------------------------- scenarios

def projection_months(spark: SparkSession, root: str) -> DataFrame:
    return SC.projection_months(_m(spark, root).scenario)


def projection_series(spark: SparkSession, root: str, year=YEAR) -> DataFrame:
    return SC.projection_series(_m(spark, root).scenario, year)


def scenario_summary(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH,
                     model: FinanceModel | None = None) -> DataFrame:
    m = model or _m(spark, root, as_of)
    d = m.by_day(scenario=True)
    hyb = cash.hybrid_month_cash(d.installments, d.realized, as_of, year, month)
    run = cash.cash_runway(d.installments, m.balances, as_of)
    return SCC.scenario_summary(hyb, run, d.scenario, d.renewal_intervals, year, month)


def scenario_outlook(spark: SparkSession, root: str, as_of=AS_OF, model: FinanceModel | None = None) -> DataFrame:
    m = model or _m(spark, root, as_of)
    d = m.by_day(scenario=True)
    base = cash.four_month_outlook(d.installments, d.realized, as_of)
    return SCC.scenario_outlook(base, d.scenario, d.renewal_intervals, as_of)


def scenario_monthly_series(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR) -> DataFrame:
    m = _m(spark, root, as_of)
    d = m.by_day(scenario=True)
    base = cash.monthly_cash_series(m.balances, d.settlements, d.realized, d.installments, as_of, year)
    return SCC.scenario_monthly_series(base, d.scenario, d.renewal_intervals, as_of, year)


def scenario_daily_series(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH) -> DataFrame:
    m = _m(spark, root, as_of)
    d = m.by_day(scenario=True)
    base = cash.daily_cash_series(m.balances, d.settlements, d.realized, d.installments, as_of, year, month)
    return SCC.scenario_daily_series(base, d.scenario, d.renewal_intervals, as_of, year, month)


def aging_buckets(spark: SparkSession, root: str, as_of=AS_OF, centers=(), categories=()) -> DataFrame:
    m = _m(spark, root, as_of)
    return cash.aging_buckets(filter_installments(m.installments, centers, categories), as_of)


def customer_aging(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return collection.customer_aging(_m(spark, root, as_of).installments, as_of)


def delay_adjusted_forecast(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, root, as_of)
    return collection.delay_adjusted_forecast(m.installments, m.balances, as_of)


def revenue_movement(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_movement(_m(spark, root).feeds.contract_sales)


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return ST.settlement_reconciliation(m.installments, m.settlements)


def cash_summary_by_company(spark: SparkSession, root: str, as_of=AS_OF, year=YEAR, month=MONTH) -> DataFrame:
    m = _m(spark, root, as_of)
    return company_cash.cash_summary_by_company(
        m.installments, m.realized, m.feeds.installment_companies, m.feeds.company_accounts,
        m.category_dim, as_of, year, month,
    )


def billing_gaps(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Running contracts that were not billed for a month or longer."""
    m = _m(spark, root, as_of)
    return C.billing_gaps(m.contract_terms, m.feeds.contract_sales, as_of)


def forecast_accuracy(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Past cash outlooks beside the cash that came."""
    m = _m(spark, root, as_of)
    return forecast_history.forecast_accuracy(m.installments, m.settlements, m.realized, as_of)
