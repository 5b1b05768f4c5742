"""Worked examples for contracts, scenarios, the income statement and labels."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators.reporting import money_labels
from ledgerspark.plans import jobs, reports

from .builders import installment, land, money

D = dt.date


def sale(id, contract, date, total, customer=("c1", "Customer One")):
    return {"id": id, "contract_id": contract, "sale_date": date, "total": money(total),
            "customer": {"id": customer[0], "name": customer[1]}}


def contract(id, status="ATIVO", next_due="2024-07-01", customer=("c1", "Customer One")):
    return {"id": id, "number": 1, "status": status, "start_date": "2023-01-01", "next_due_date": next_due,
            "customer": {"id": customer[0], "name": customer[1]}}


def change(n, action, projection=None, renewal=None, contract_id=None):
    return {"change_id": n, "changed_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=n), "action": action,
            "projection": projection, "renewal_active": renewal, "contract_id": contract_id}


def projection(id, name, type, start, end, value):
    return {"id": id, "name": name, "type": type, "start_month": start, "end_month": end, "monthly_value": money(value)}


def test_contract_metrics_and_renewal_terms(spark):
    sales = [sale("s1", "k1", "2024-01-05", 100), sale("s2", "k1", "2024-01-20", 100),
             sale("s3", "k1", "2024-02-03", 100), sale("s4", "k1", "2024-05-09", 300),
             sale("s5", "k1", "pendente", 999), sale("s6", None, "2024-03-01", 5)]
    root = land(spark, contract_sales=sales, contracts=[contract("k1", status=" ativo")])
    m = reports.contract_sales_metrics(spark, root).collect()
    assert len(m) == 1
    m = m[0]
    assert (m.sales, m.months_billed, m.recurring, m.renewal_base, m.last_amount) == (
        4, 5, True, Decimal("100.00"), Decimal("300.00"))
    t = reports.contract_renewal_terms(spark, root, as_of="2024-06-15").collect()[0]
    assert (t.status, t.renewal_start, t.renewal_end, t.eligible) == ("ATIVO", D(2024, 6, 1), D(2025, 5, 1), True)


def test_backfill_from_sales(spark):
    sales = [sale("a", "new", "2025-03-01", 10, ("c1", "Old Name")), sale("b", "new", "2025-07-01", 10, ("c2", "Late")),
             sale("c", "new", None, 10, ("c3", "Undated")), sale("d", "gone", "2024-01-01", 5)]
    root = land(spark, contract_sales=sales, contracts=[contract("k1")])
    rows = {r.id: r for r in reports.contract_backfill(spark, root).collect()}
    assert rows["k1"].source == "LANDED"
    new = rows["new"]
    assert (new.source, new.status, new.start_date, new.next_due_date, new.customer_id, new.number) == (
        "SALES", "ATIVO", D(2025, 3, 1), D(2025, 7, 1), "c3", 0)
    assert rows["gone"].status == "INATIVO" and rows["gone"].next_due_date is None


def test_renewal_gap_detection(spark):
    sales = [sale(f"s{m}", "k1", f"2025-0{m}-10", 100) for m in range(1, 6)]
    unpaid = [installment(status="PENDING", total=t, due=d, party=("c1", "Customer One"))
              for t, d in ((300, "2025-05-10"), (250, "2025-06-10"), (199, "2025-07-10"))]
    root = land(spark, contract_sales=sales, contracts=[contract("k1", next_due="2025-06-01")], receivables=unpaid)
    got = reports.renewal_gap_detection(spark, root).collect()
    assert [(r.id, r.renew_from) for r in got] == [("k1", D(2025, 7, 1))]
    series = {r.month: r.inflow for r in reports.renewal_series(spark, root).collect()}
    assert series[D(2025, 6, 1)] == 0 and series[D(2025, 7, 1)] == Decimal("100.00")
    root2 = land(spark, contract_sales=sales, contracts=[contract("k1", next_due="2025-06-01")], receivables=unpaid[1:])
    assert reports.renewal_gap_detection(spark, root2).collect()[0].renew_from == D(2025, 6, 1)


def test_scenario_replay_and_projection_months(spark):
    changes = [
        change(1, "upsert", projection("p1", "Loan", "entrada", "2024-11-01", "2025-02-01", 10)),
        change(2, "upsert", projection("p2", "Hire", "saida", "2025-01-01", "2025-03-01", 7)),
        change(3, "upsert", projection("p2", "  ", "saida", "2025-01-01", "2025-03-01", 99)),
        change(4, "upsert", projection("p3", "Bad", "saida", "2025-05-01", "2025-04-01", 1)),
        change(5, "upsert", projection("p4", "Gone", "Entrada", "2025-01-01", "2025-01-01", 1)),
        change(6, "delete", {"id": "p4", "name": None, "type": None, "start_month": None, "end_month": None,
                             "monthly_value": None}),
        change(7, "exclude_contract", contract_id="k9"),
        change(8, "exclude_contract", contract_id="k8"),
        change(9, "include_contract", contract_id="k9"),
        change(10, "set_renewal", renewal=False),
    ]
    root = land(spark, scenario_changes=changes)
    state = {(r.item, r.id): r for r in jobs.scenario_state_upsert(spark, root).collect()}
    assert set(state) == {("PROJECTION", "p1"), ("PROJECTION", "p2"), ("EXCLUDED", "k8"), ("RENEWAL", None)}
    assert state[("PROJECTION", "p2")].monthly_value == Decimal("7.00")
    assert state[("RENEWAL", None)].renewal_active is False
    months = reports.projection_months(spark, root).where(F.col("projection_id") == "p1").collect()
    assert len(months) == 4 and {m.projection_total for m in months} == {Decimal("40.00")}
    series = {r.month: (r.inflow, r.outflow) for r in reports.projection_series(spark, root).collect()}
    assert series[D(2025, 2, 1)] == (Decimal("10.00"), Decimal("7.00"))
    assert series[D(2025, 4, 1)] == (0, 0)


def test_scenario_daily_spreads_extras_after_as_of(spark):
    changes = [change(1, "upsert", projection("p1", "Extra", "entrada", "2025-07-01", "2025-07-01", 31))]
    root = land(
        spark,
        account_balances=[{"account_id": "a", "account_name": "A", "account_type": "CHECKING", "active": True,
                           "balance": money(100), "fetched_at": dt.datetime(2025, 6, 15)}],
        receivables=[installment(status="PENDING", total=50, due="2025-07-10")],
        scenario_changes=changes,
    )
    days = {r.date.day: r.balance for r in reports.scenario_daily_series(spark, root, year=2025, month=7).collect()}
    assert round(days[1], 6) == 101.0 and round(days[31], 6) == 181.0
    base = {r.date.day: r.balance for r in reports.daily_cash_series(spark, root, year=2025, month=7).collect()}
    assert base[1] == Decimal("100.00") and base[31] == Decimal("150.00")


def _category(id, name, kind, entry=None):
    return {"id": id, "name": name, "kind": kind, "pnl_entry": entry}


def test_income_statement_and_rule_of_40(spark):
    tree = [
        {"description": g, "subitems": [{"description": f"{g} sub", "categories": [{"id": c}]}]}
        for g, c in [("Operating Revenue", "rev"), ("Revenue Deductions", "ded"), ("Operating Costs", "cos"),
                     ("Operating Expenses", "exp"), ("Financial Income and Expenses", "fin")]
    ]
    cats = [_category(c, c, k) for c, k in [("rev", "RECEITA"), ("ded", "DESPESA"), ("cos", "DESPESA"),
                                             ("exp", "DESPESA"), ("fin", "DESPESA")]]
    rec = [installment(total=1000, accrual="2025-03-01", categories=[("rev", "rev")])]
    pay = [installment(total=t, accrual="2025-03-01", categories=[(c, c)])
           for t, c in ((100, "ded"), (300, "cos"), (200, "exp"), (50, "fin"))]
    sales = [sale("a", None, "2025-02-01", 1200), sale("b", None, "2024-02-01", 1000)]
    root = land(spark, receivables=rec, payables=pay, categories=cats, pnl_tree=tree, contract_sales=sales)
    st = reports.income_statement(spark, root).collect()[0]
    assert (st.ebitda, st.net_income, st.financial_result) == (400.0, 350.0, -50.0)
    r = reports.rule_of_40(spark, root).collect()[0]
    assert (round(r.growth, 9), round(r.margin, 9), round(r.score, 9), r.passes) == (20.0, 40.0, 60.0, True)
    lines = reports.statement_lines(spark, root).collect()
    assert [x.item for x in lines][:3] == ["gross_revenue", "deductions", "net_revenue"]
    assert [x.line for x in lines if x.subtotal] == [3, 5, 7, 10]


def test_allocation_preserves_totals_and_fills_entries(spark):
    tree = [{"description": "Operating Costs", "subitems": [
        {"description": "Staff", "categories": [{"id": "z1"}, {"id": "z2"}, {"id": "a"}, {"id": "n"}, {"id": None}]},
        {"description": "Dup", "categories": [{"id": "z1"}]},
        {"description": "Nothing", "categories": None}]}]
    cats = [_category("z1", "Z1", "DESPESA", "Z"), _category("z2", "Z2", "DESPESA", "Z"),
            _category("a", "A", "DESPESA", "A"), _category("n", "N", "DESPESA", None),
            _category("out", "Out", "DESPESA", None)]
    pay = [installment(id="p", total=100, categories=[("z1", "Z1"), (None, "no id"), ("a", "A"), ("z1", "Z1")]),
           installment(id="q", total=7, categories=[])]
    root = land(spark, payables=pay, categories=cats, pnl_tree=tree)
    dim = {r.id: r for r in reports.category_dimension(spark, root).collect()}
    assert dim["n"].pnl_entry == "A" and dim["out"].pnl_group is None and dim["z1"].pnl_subgroup == "Staff"
    shares = reports.pnl_allocation(spark, root).collect()
    by_id = {}
    for s in shares:
        by_id.setdefault(s.id, []).append(s)
    assert [s.position for s in sorted(by_id["p"], key=lambda s: s.position)] == [0, 1, 2]
    assert abs(sum(s.amount for s in by_id["p"]) - 100) < 1e-9
    assert [(s.position, s.category_id, s.amount) for s in by_id["q"]] == [(0, None, 7.0)]


def test_money_labels(spark):
    df = spark.createDataFrame([(Decimal("1234567.89"),), (Decimal("-1500"),), (Decimal("12.5"),), (None,)],
                               "amount decimal(18,2)")
    got = [(r.short, r.whole) for r in money_labels(df).collect()]
    assert got == [("1,23 Mi", "R$ 1.234.568"), ("-1,50 Mil", "R$ 1.500"), ("12,50", "R$ 13"), (None, None)]
