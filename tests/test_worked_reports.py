"""Small landed tables with results worked out by hand from what each report promises."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import client_summaries
from ledgerspark.plans import jobs, reports

from .builders import balances, installment, land, money, settlement
from .test_business_cases import change, contract, projection, sale

D = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def ledger(spark):
    """A few installments of both sides around June 2025; ``both`` is the id of one on each side."""
    return land(
        spark,
        receivables=[
            installment("r1", " acquitted", "2025-06-03", "2025-06-01", "2025-06-04", 100, 100, party=("c1", " Ann ")),
            installment("r2", "PENDING", "2025-06-20", "2025-05-31", total=60, party=("c2", "Bob")),
            installment("r3", "PENDING", "2025-07-01", "2025-06-30", total=30, party=("c3", "")),
            installment("r4", None, "2023-01-05", "2023-01-05", total=8, party=None),
            installment("both", "PAGO", "2025-06-05", total=10, party=("c1", "Ann")),
        ],
        payables=[
            installment("p1", "PARTIAL", "2025-06-10", "2025-06-02", total=50, paid=20, categories=[("k1", "Rent"), ("k9", "Other")]),
            installment("p2", "PENDING", "pendente", total=7),
            installment("both", "PENDING", "2025-06-06", total=4, categories=[("k1", "Rent")]),
        ],
        settlements=[
            settlement("r1", "2025-06-04", 95, 100, " receita", id="s1"), settlement("r1", "2025-06-04", 95, 100, " receita", id="s1"),
            settlement("p1", "2025-06-11", 20, event_type="DESPESA", id="s2"), settlement("both", "2025-06-12", 3, id="s3"),
            settlement("gone", None, 5, event_type="RECEITA", id="s4") | {"settlement_date": "2025-06-01T10:00:00"},
        ],
        categories=[{"id": "k1", "name": "Rent", "kind": "DESPESA", "pnl_entry": None}],
        pnl_tree=[{"description": "Operating Expenses", "subitems": [{"description": "Office", "categories": [{"id": "k1"}]}]}],
        cost_centers=[{"id": "x", "name": "Support", "active": True}],
        account_balances=[*balances(500, None), balances(1, -20)[1] | {"account_id": "card", "active": False}],
    )


def test_extraction_window_and_balances(spark, ledger):
    assert rows(reports.windowed_feed_scan(spark, ledger), "source", "id") == [
        ("payables", "both"), ("payables", "p1"), ("receivables", "both"), ("receivables", "r1"), ("receivables", "r2"), ("receivables", "r3")]
    assert rows(reports.windowed_feed_scan(spark, ledger, years=3).where("id = 'r4'"), "date", "amount") == [(D(2023, 1, 5), money(8))]
    assert rows(reports.account_balance_lookup(spark, ledger), "account_id", "active", "balance") == [("a0", True, money(500)), ("card", False, money(-20))]


def test_settlement_lookups(spark, ledger):
    assert rows(reports.settlement_candidates(spark, ledger)) == [("both",), ("p1",), ("r1",)]
    assert rows(reports.settlement_lookup_outcomes(spark, ledger)) == [
        ("both", "FOUND", 1, money(3)), ("p1", "FOUND", 1, money(20)), ("r1", "FOUND", 1, money(100)), (None, "ORPHAN", 1, money(5))]


def test_settlement_aliases_in_order(spark):
    made = settlement("r1", "2025-01-02", 9, 10, id="all") | {"settlement_date": "2025-01-03", "value": money(11)}
    bare = {"composition": {"gross": None, "net": None}, "paid_date": "junk", "settlement_date": "2025-01-03", "value": money(11)}
    root = land(spark, settlements=[made, made | bare | {"id": "second", "event_type": "DESPESA"}, made | bare | {"id": "none", "value": None, "settlement_date": ""}])
    assert rows(reports.settlement_ingest(spark, root), "id", "paid_date", "gross", "net", "signed_gross") == [
        ("all", D(2025, 1, 2), money(10), money(9), money(10)), ("none", None, money(0), money(0), money(0)),
        ("second", D(2025, 1, 3), money(11), money(0), money(-11))]


def test_flows_of_both_sides(spark, ledger):
    assert rows(reports.realized_flow(spark, ledger), "id", "origin_kind", "flow_date", "flow_value", "realized_net") == [
        ("s1", "RECEITA", D(2025, 6, 4), money(100), money(95)), ("s2", "DESPESA", D(2025, 6, 11), money(-20), money(-20)),
        ("s3", "DESPESA", D(2025, 6, 12), money(3), money(-3)), ("s3", "RECEITA", D(2025, 6, 12), money(3), money(3)),
        ("s4", None, D(2025, 6, 1), money(5), money(0))]
    committed = reports.committed_flow(spark, ledger).where("id IN ('r4', 'p1', 'p2')")
    assert rows(committed, "id", "status", "flow_date", "flow_value", "unpaid") == [
        ("p1", "PARTIAL", D(2025, 6, 10), money(-50), money(30)), ("p2", "PENDING", None, money(-7), money(7)), ("r4", None, D(2023, 1, 5), money(8), money(8))]
    assert rows(reports.settlement_sign_check(spark, ledger), "id", "origin_kind", "issue") == [
        ("s3", "DESPESA", "NO_TYPE"), ("s3", "RECEITA", "NO_TYPE"), ("s4", None, "ORPHAN")]
    assert rows(reports.realized_monthly_by_side(spark, ledger), "origin_kind", "settlements", "gross", "net") == [
        ("DESPESA", 2, money(23), money(23)), ("RECEITA", 2, money(103), money(98)), (None, 1, money(5), money(5))]


def test_ledger_and_recent_installments(spark, ledger):
    ledger_rows = reports.consolidated_ledger(spark, ledger)
    assert ledger_rows.count() == 8
    assert rows(ledger_rows.where("id IN ('r2', 'p2')"), "id", "accrual_month", "due_month", "signed_document") == [
        ("p2", "2025-06", None, money(-7)), ("r2", "2025-05", "2025-06", money(60))]
    recent = reports.recent_installments(spark, ledger)
    assert rows(recent, "id", "kind") == [("both", "RECEITA"), ("p1", "DESPESA"), ("r1", "RECEITA"), ("r2", "RECEITA"), ("r3", "RECEITA")]
    overdue = reports.installment_ingest(spark, ledger).where("overdue")
    assert rows(overdue, "id", "kind") == [("both", "DESPESA"), ("p1", "DESPESA"), ("r1", "RECEITA"), ("r4", "RECEITA")]


def test_expenses_and_customers_of_a_month(spark, ledger):
    row = reports.expense_structure(spark, ledger).first()
    assert (row.operating, row.non_operating, row.realized_revenue) == (29.0, 25.0, money(98))
    assert row.operating_pct == pytest.approx(29 / 98 * 100) and row.non_operating_pct == pytest.approx(25 / 98 * 100)
    top = rows(reports.top_customers(spark, ledger))
    assert [t[:3] for t in top] == [(1, "Ann", money(110)), (2, "Bob", money(60))] and top[1][3] == pytest.approx(60 / 170 * 100)
    assert rows(reports.customer_monthly_unpaid(spark, ledger).where("customer_id = 'c1'")) == [("c1", D(2025, 6, 1), money(10), 2)]


def test_monthly_series_of_a_year(spark, ledger):
    committed = {r.month.month: tuple(r)[1:] for r in reports.committed_monthly_series(spark, ledger).collect()}
    assert committed[5] == (0, 0, 0, 0)
    assert committed[6] == (money(170), money(54), money(116), money(116)) and committed[7] == (money(30), 0, money(30), money(146))
    # The bank holds 480 after June's net payments of 75; what is pending after 12 June comes on top.
    monthly = {r.month.month: tuple(r)[1:] for r in reports.monthly_cash_series(spark, ledger).collect()}
    assert monthly[6][:2] == (money(158), money(23)) and monthly[7][:2] == (money(30), 0)
    assert monthly[7][2] - monthly[6][2] == money(30) and monthly[12][2] == monthly[7][2]


def test_filter_values(spark, ledger):
    assert rows(reports.filter_domains(spark, ledger)) == [
        ("CATEGORY", "Other", 1), ("CATEGORY", "Rent", 2), ("COST_CENTER", "Support", 1), ("YEAR", "2023", 2), ("YEAR", "2025", 1)]


def test_calendar_covers_all_dates(spark, ledger):
    days = reports.calendar_dimension(spark, ledger)
    assert days.agg(F.min("date"), F.max("date"), F.count("*")).first() == (D(2023, 1, 5), D(2025, 7, 1), 909)
    assert rows(days.where("date = DATE '2024-12-30'")) == [(D(2024, 12, 30), 2024, 12, "2024-12", 4, 1, 30, "Monday")]


def test_transfers_land_twice_at_new_year(spark):
    one = {"id": "t1", "transfer_date": "2025-01-01", "amount": money(5), "from_account": {"id": "a", "name": "A"}, "to_account": {"id": "b", "name": None},
           "description": "move", "slice_start": "2024-01-01"}
    root = land(spark, transfers=[one, one | {"slice_start": "2025-01-01"}, one | {"description": "Move"}])
    assert rows(reports.transfer_slice_merge(spark, root)) == [
        ("t1", D(2025, 1, 1), money(5), "a", "A", "b", None, "Move"), ("t1", D(2025, 1, 1), money(5), "a", "A", "b", None, "move")]


def test_recurring_revenue(spark):
    sales = [sale("1", "k1", "2025-06-01", 100, ("c1", "Ann")), sale("2", None, "2025-06-30", 50, ("c2", "Ann")), sale("3", "k1", "2025-06-15", None, ("c3", "ann")),
             sale("4", "k1", "2025-05-31", 999), sale("5", "k1", "2025-06-09", 6, ("c9", None))]
    root = land(spark, contract_sales=sales, receivables=[installment(accrual="2025-06-30", total=200), installment(accrual="2025-07-01", total=9)])
    assert rows(reports.recurring_revenue(spark, root)) == [(money(156), money(1872), 2, 78.0, money(44))]
    series = [r.mrr for r in reports.mrr_series(spark, root).orderBy("month").collect()]
    assert series == [0, 0, 0, 0, money(999), money(156), 0, 0, 0, 0, 0, 0]


def renewable(n=4):
    return [sale(f"s{i}", "k1", f"2025-0{i}-05", 100) for i in range(1, n + 1)]


def test_a_null_renewal_switch_is_off(spark):
    feeds = {"contracts": [contract("k1")], "contract_sales": renewable()}
    on = land(spark, scenario_changes=[change(1, "set_renewal", renewal=False), change(2, "set_renewal", renewal=True)], **feeds)
    null = land(spark, scenario_changes=[change(1, "set_renewal", renewal=True), change(2, "set_renewal")], **feeds)
    assert rows(reports.eligible_contracts(spark, on), "id", "renewal_start", "renewal_base") == [("k1", D(2025, 5, 1), money(100))]
    assert reports.eligible_contracts(spark, null).isEmpty()
    assert rows(jobs.scenario_state_upsert(spark, null).where("item = 'RENEWAL'"), "renewal_active") == [(False,)]


def test_scenario_adds_to_cash(spark):
    changes = [change(1, "set_renewal", renewal=False), change(2, "upsert", projection("a", "Grant", "entrada", "2025-06-01", "2025-07-01", 40)),
               change(3, "upsert", projection("b", "Hire", "saida", "2025-07-01", "2026-01-01", 15))]
    root = land(spark, scenario_changes=changes, account_balances=balances(100), receivables=[installment(due="2025-06-20", total=10)])
    summary = reports.scenario_summary(spark, root).first()
    assert (summary.inflow, summary.outflow, summary.extra_inflow, summary.extra_outflow, summary.balance) == (money(50), 0, money(40), 0, money(100))
    assert [r.net for r in reports.scenario_outlook(spark, root).orderBy("month").collect()] == [money(50), money(25), money(-15), money(-15)]
    base, series = ({r.month.month: r for r in job(spark, root).collect()} for job in (reports.monthly_cash_series, reports.scenario_monthly_series))
    assert [series[m].balance - base[m].balance for m in (5, 6, 7, 12)] == [0, money(40), money(65), money(-10)]


def test_months_without_a_bill(spark):
    dates = [("2025-01-05", 100), ("2025-02-05", 60), ("2025-02-20", 40), ("2025-04-05", 100)]
    root = land(spark, contracts=[contract("k1"), contract("off", status="INATIVO")],
                contract_sales=[sale(f"{c}{i}", c, d, t) for c in ("k1", "off") for i, (d, t) in enumerate(dates)])
    assert rows(reports.billing_gaps(spark, root).drop("customer_id")) == [
        ("k1", D(2025, 3, 1), D(2025, 3, 1), 1, money(100), money(100), True), ("k1", D(2025, 5, 1), D(2025, 5, 1), 1, money(100), money(100), False)]


def test_past_outlooks(spark):
    root = land(spark, receivables=[installment("r", due="2025-04-10", total=100)], settlements=[settlement("r", "2025-02-10", 30), settlement("r", "2025-04-12", 70)])
    got = {(r.made_on.month, r.horizon): (r.expected_in, r.actual_in, r.error) for r in reports.forecast_accuracy(spark, root).collect()}
    assert len(got) == 4 + 3 + 2 + 1
    assert got[2, 2] == (money(100), money(70), money(-30)) and got[3, 1] == got[4, 0] == (money(70), money(70), 0)


def test_clients_that_two_months_share(spark):
    """Estimates of 90,000 made-up clients, beyond the number that a summary holds exactly."""
    pick = random.Random(3)
    months = {m: set(pick.sample(range(90_000), n)) for m, n in ((1, 80_000), (2, 70_000), (3, 500))}
    sales = spark.createDataFrame([(m, c) for m, clients in months.items() for c in clients], "m int, c int").select(
        F.lit("s").alias("id"), F.lit(None).cast("string").alias("contract_id"), F.format_string("2025-%02d-07", "m").alias("sale_date"),
        F.lit(Decimal(1)).alias("total"), F.struct(F.lit("x").alias("id"), F.concat(F.lit("n"), "c").alias("name")).alias("customer"))
    summaries = client_summaries.monthly_client_summaries(sales)
    got = {(r.month.month, r.later_month.month): (r.shared_clients, r.all_clients) for r in client_summaries.client_retention(summaries).collect()}
    assert len(got) == 6 and got[3, 3] == (500, 500)
    for (a, b), (shared, either) in got.items():
        exact = len(months[a] | months[b])
        assert abs(shared - len(months[a] & months[b])) <= 0.02 * exact and abs(either - exact) <= 0.02 * exact
    ever = client_summaries.clients_between(summaries, D(2025, 1, 1), D(2025, 3, 1)).first()[0]
    assert abs(ever - len(set.union(*months.values()))) <= 0.02 * 90_000


def test_a_long_quoted_page_is_junk_only(spark):
    """A made-up error page with a very long stretch between apostrophes."""
    page = {"feed": "people", "batch_id": "b", "page": 1, "fetched_at": dt.datetime(2025, 1, 1), "payload": "<p>can't" + "x " * 100_000 + "won't</p>"}
    literal = page | {"page": 2, "payload": "[{'id': 'a', 'ativo': True, 'perfis': [{'tipo_perfil': 'Cliente'}], 'endereco': None}]"}
    got = {r.page: r for r in reports.nested_items_repair(spark, land(spark, feed_pages=[page, literal])).collect()}
    assert got[1].items == [] and got[1].rewritten
    (item,) = got[2].items
    assert (item.id, item.ativo, item.perfis[0].tipo_perfil, item.endereco, item.valor) == ("a", True, "Cliente", None, None)


def test_pages_hold_what_their_reports_give(spark, ledger, tmp_path):
    """Over landed feeds and over a published mart."""
    mart = str(tmp_path / "mart")
    jobs.star_schema_refresh(spark, ledger, output_root=mart).collect()
    for root in (ledger, mart):
        written = [*jobs.cash_page_refresh(spark, root).collect(), *jobs.revenue_page_refresh(spark, root).collect()]
        stored = {r.name: spark.read.parquet(r.path) for r in written}
        for name, report in {"position": "cash_position", "hybrid_month": "hybrid_month_cash", "monthly_series": "monthly_cash_series",
                             "expense_structure": "expense_structure", "top_customers": "top_customers", "recurring_revenue": "recurring_revenue"}.items():
            assert rows(stored[name]) == rows(getattr(reports, report)(spark, ledger)), name
