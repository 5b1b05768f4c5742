"""Worked cash examples, with the dirty rows the landed feeds carry."""

import datetime as dt
from decimal import Decimal

from ledgerspark.plans import reports

from .builders import balances, installment, land, settlement

D = dt.date


def test_hybrid_month_and_open_realized(spark):
    r1 = installment(id="r1", status="ACQUITTED", total=10, paid=10, due="2025-06-14")
    r2 = installment(id="r2", status="ACQUITTED", total=20, paid=20, due="2025-06-15")
    pending = installment(id="r3", status=" pending", total=40, due="2025-06-15")
    partial = installment(id="r4", status="PARTIAL", total=15, paid=10, due="2025-06-20T10:00:00")
    settled_past = installment(id="r5", status="ACQUITTED", total=70, paid=0, unpaid=70, due="2025-06-01")
    junk_due = installment(id="r6", status="PENDING", total=99, due="2025-02-30")
    root = land(
        spark,
        receivables=[r1, r2, pending, partial, settled_past, junk_due],
        payables=[],
        settlements=[settlement("r1", "2025-06-14", 10), settlement("r2", "2025-06-15", 20)],
    )
    h = reports.hybrid_month_cash(spark, root).collect()[0]
    assert h.inflow == Decimal("50.00") and h.outflow == 0 and h.net == Decimal("50.00")
    rows = {r.kind: r for r in reports.open_realized_overdue(spark, root).collect()}
    assert rows["RECEITA"].realized == Decimal("30.00")
    assert rows["RECEITA"].open_to_month_end == Decimal("45.00")
    assert rows["RECEITA"].overdue == 0
    assert rows["DESPESA"].open_to_month_end == 0


def test_runway_and_projected_month_end(spark):
    root = land(
        spark,
        account_balances=balances(100, None),
        payables=[
            installment(status="PENDING", total=500, due="2025-06-01"),
            installment(status="PENDING", total=80, due="2025-06-20"),
            installment(status="PENDING", total=60, due="2025-07-01"),
        ],
        receivables=[installment(status="PENDING", total=30, due="2025-06-25")],
    )
    r = reports.cash_runway(spark, root).collect()[0]
    assert (r.balance, r.funding_date, r.runway_days) == (Decimal("100.00"), D(2025, 7, 1), 16)
    months = {m.month: m.balance for m in reports.projected_month_end(spark, root).collect()}
    assert months == {D(2025, 6, 1): Decimal("50.00"), D(2025, 7, 1): Decimal("-10.00")}
    pos = reports.cash_position(spark, root).collect()[0]
    assert pos.accounts == 1 and pos.last_paid_date is None


def test_no_runway_when_cash_never_negative(spark):
    root = land(spark, account_balances=balances(1000), payables=[installment(total=10, due="2025-07-01")])
    r = reports.cash_runway(spark, root).collect()[0]
    assert r.funding_date is None and r.runway_days == 999
    assert reports.projected_month_end(spark, root).count() == 0


def test_daily_series_example(spark):
    rec = installment(id="r", status="ACQUITTED", total=50, paid=50, due="2025-06-03")
    pay = installment(id="p", status="ACQUITTED", total=20, paid=20, due="2025-06-10")
    root = land(
        spark,
        account_balances=balances(100),
        receivables=[rec, installment(status="PENDING", total=7, due="2025-06-05")],
        payables=[pay, installment(status="PENDING", total=40, due="2025-06-12")],
        settlements=[settlement("r", "2025-06-03", 50), settlement("p", "2025-06-10", 20)],
    )
    days = {r.date.day: r.balance for r in reports.daily_cash_series(spark, root).collect()}
    assert len(days) == 30
    assert [days[d] for d in (1, 2, 3, 9, 10, 11, 12, 30)] == [Decimal(x) for x in
                                                                (70, 70, 120, 120, 100, 100, 60, 60)]


def test_month_anchor_bridges_past_and_future(spark):
    root = land(
        spark,
        account_balances=balances(1000),
        receivables=[
            installment(id="r", status="ACQUITTED", total=300, paid=300, due="2025-04-10"),
            installment(status="PENDING", total=40, due="2025-07-10"),
            installment(status="PENDING", total=5, due="2025-08-10"),
        ],
        settlements=[settlement("r", "2025-05-02", 300)],
    )
    past = reports.month_anchor(spark, root, year=2025, month=4).collect()[0].anchor
    assert past == Decimal("700.00")
    future = reports.month_anchor(spark, root, year=2025, month=8).collect()[0].anchor
    assert future == Decimal("1040.00")
    assert reports.year_anchor(spark, root, year=2024).collect()[0].anchor == Decimal("700.00")
    assert reports.year_anchor(spark, root, year=2026).collect()[0].anchor == Decimal("1045.00")


def test_four_month_outlook_is_not_cumulative(spark):
    root = land(
        spark,
        receivables=[installment(status="PENDING", total=10, due="2025-07-05"),
                     installment(status="PENDING", total=3, due="2025-09-30")],
        payables=[installment(status="PENDING", total=4, due="2025-07-06")],
    )
    got = {r.month: r.net for r in reports.four_month_outlook(spark, root).collect()}
    assert got == {D(2025, 6, 1): 0, D(2025, 7, 1): Decimal("6.00"), D(2025, 8, 1): 0, D(2025, 9, 1): Decimal("3.00")}


def test_filters_keep_whole_installment(spark):
    pay = installment(id="p", total=90, due="2025-06-10",
                      categories=[("A", "A"), ("B", "B"), ("C", "C")], cost_centers=[("x", "Support")])
    root = land(spark, payables=[pay], settlements=[settlement("p", "2025-06-10", 90)])
    kept_b = reports.filtered_installments(spark, root, centers=(), categories=("B",)).collect()
    assert [(r.source, r.id) for r in kept_b] == [("INSTALLMENT", "p")]
    kept_a = reports.filtered_installments(spark, root, centers=("Support",), categories=("A",)).collect()
    assert sorted(r.source for r in kept_a) == ["INSTALLMENT", "REALIZED"]
    top = reports.top_expense_categories(spark, root).collect()
    assert sorted((r.label, r.amount) for r in top) == [("A", 30.0), ("B", 30.0), ("C", 30.0)]
