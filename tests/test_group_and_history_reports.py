"""Company figures, the raw layer, baselines and changes between refreshes, on worked inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators.installments import installment_changes, installment_ingest
from ledgerspark.operators.keys import rank_by_amount
from ledgerspark.plans import jobs, reports
from ledgerspark.plans.baseline import changed_figures, headline_figures
from ledgerspark.sources.feeds import Feeds

from .builders import balances, installment, land, money, settlement
from .compare import norm, same
from .conftest import data_dir


def test_company_row_equals_the_summary_of_its_tables_alone(spark, tmp_path):
    root = data_dir("sf0.001")
    f = Feeds(spark, root)
    rows = {r.company_id: r for r in reports.cash_summary_by_company(spark, root).collect()}
    whole = reports.cash_summary(spark, root).first()
    sums = [c for c in whole.asDict() if c not in ("balance", "last_paid_date", "runway_days")]
    for c in sums:
        assert same(float(sum(r[c] for r in rows.values())), float(whole[c]), 0.011), c
    owned = f.installment_companies
    for company in (None, 1):
        def of(df, key):
            j = df.join(owned.withColumnRenamed("installment_id", "_i"), F.col(key) == F.col("_i"), "left")
            return j.where(F.col("company_id").eqNullSafe(F.lit(company))).select(*df.columns)

        folder = str(tmp_path / str(company))
        for name, key in (("receivables", "id"), ("payables", "id"), ("settlements", "installment_id")):
            of(getattr(f, name), key).write.parquet(f"{folder}/{name}.parquet")
        f.company_accounts.where(F.col("company_id").eqNullSafe(F.lit(company))).select(
            "account_id", F.lit("x").alias("account_name"), F.lit("x").alias("account_type"),
            F.lit(True).alias("active"), "balance").write.parquet(f"{folder}/account_balances.parquet")
        for name in ("categories", "pnl_tree"):
            getattr(f, name).write.parquet(f"{folder}/{name}.parquet")
        alone = reports.cash_summary(spark, folder).first().asDict()
        assert all(same(norm(rows[company][c]), norm(v), 0.011) for c, v in alone.items()), (rows[company], alone)


def test_company_with_an_account_only(spark):
    root = land(spark, receivables=[installment(id="r", due="2025-06-20", total=10)],
                payables=[installment(id="p", due="2025-06-18", total=30)],
                installment_companies=[{"installment_id": "r", "company_id": 7}, {"installment_id": "p", "company_id": 7}],
                company_accounts=[{"account_id": "a", "company_id": 7, "balance": money(25)},
                                  {"account_id": "b", "company_id": 8, "balance": None}])
    rows = {r.company_id: r for r in reports.cash_summary_by_company(spark, root).collect()}
    assert rows.keys() == {7, 8}
    assert (rows[7].balance, rows[7].runway_days, rows[7].net) == (25, 3, -20)
    assert (rows[8].balance, rows[8].runway_days, rows[8].last_paid_date) == (0, 999, None)


def test_aging_days_and_shared_positions(spark):
    root = land(spark, receivables=[
        installment(due="2025-05-16", total=5, party=("a", "A")), installment(due="2025-06-15", total=9, party=("a", "A")),
        installment(due="2025-01-01", total=5, party=("b", None)), installment(due=None, total=4, party=None),
        installment(due="2025-01-01", total=5, status="ACQUITTED", party=("d", "D")),
    ])
    rows = {r.customer_id: r for r in reports.customer_aging(spark, root).collect()}
    assert {k: r.position for k, r in rows.items()} == {"a": 1, "b": 1, None: 3}
    assert (rows["a"].days_1_30, rows["a"].not_due, rows["a"].total) == (5, 9, 14)
    assert rows["a"].oldest_due == dt.date(2025, 5, 16) and rows[None].no_due_date == 4


def test_positions_with_negative_equal_and_large_amounts(spark):
    amounts = [Decimal(x) for x in ("-5", "-5", "0", "0.01", "3", "3", "1000000", "999999.99", "-0.01")]
    df = spark.createDataFrame([(a,) for a in amounts], "a decimal(18,2)")
    got = sorted((r.a, r.p) for r in rank_by_amount(df, "a", "p").collect())
    assert got == sorted((a, 1 + sum(b > a for b in amounts)) for a in amounts)


def test_items_are_expected_after_the_partys_usual_delay(spark):
    paid = [installment(due="2025-01-01", paid_date=f"2025-{d}", status="ACQUITTED") for d in
            ("01-04", "01-11", "01-21", "02-10")]
    root = land(spark, receivables=[*paid, installment(due="2025-06-25", total=8)], account_balances=balances(100))
    assert [tuple(r) for r in reports.delay_adjusted_forecast(spark, root).collect()] == [
        (dt.date(2025, 7, 1), 8, 0, 8, 108)]


def test_paid_amounts_against_settlements(spark):
    root = land(spark, receivables=[installment(id=i, total=100, paid=p) for i, p in
                                    (("full", 100), ("part", 100), ("none", 100), ("over", 0), ("idle", 0))],
                settlements=[settlement("full", "2025-06-01", 60), settlement("full", "2025-06-03", 40),
                             settlement("part", "2025-06-01", 60), settlement("over", None, 1),
                             settlement("unknown", "2025-06-01", 1)])
    got = {r.id: (r.result, r.difference, r.settlements) for r in reports.settlement_reconciliation(spark, root).collect()}
    assert got == {"full": ("MATCHED", 0, 2), "part": ("UNDER", 40, 1), "none": ("MISSING", 100, 0), "over": ("OVER", -1, 1)}


def test_sales_movement_with_an_empty_month(spark):
    def sale(i, date, total, customer):
        return {"id": f"s{i}", "contract_id": None, "sale_date": date, "total": money(total),
                "customer": {"id": customer, "name": None}}

    root = land(spark, contract_sales=[sale(1, "2025-01-05", 10, "a"), sale(2, "2025-02-05", 15, "a"),
                                       sale(3, "2025-02-06", 7, None), sale(4, "2025-05-01", 4, "a")])
    rows = [tuple(r)[1:] for r in reports.revenue_movement(spark, root).orderBy("month").collect()]
    assert rows == [
        (10, 1, 10, 0, 0, 0, 0, 1, 0, None), (22, 2, 7, 0, 5, 0, 0, 1, 0, 0.0), (0, 0, 0, 0, 0, 0, 22, 0, 2, 100.0),
        (0, 0, 0, 0, 0, 0, 0, 0, 0, None), (4, 1, 0, 4, 0, 0, 0, 0, 0, None)]


def test_changes_are_new_or_moved_installments(spark):
    old = [installment(id="same", total=5, description="a"), installment(id="paid", total=5), installment(id="null", due=None)]
    new = [installment(id="same", total=5, description="b"), installment(id="paid", total=5, paid=5, status="ACQUITTED"),
           installment(id="null", due=None), installment(id="new", total=9)]
    states = [installment_ingest(*(getattr(Feeds(spark, land(spark, receivables=rows)), n) for n in ("receivables", "payables")))
              for rows in (old, new)]
    got = {r.id: (r.change, r.old_status, r.paid_change, r.unpaid_change) for r in installment_changes(*states).collect()}
    assert got == {"paid": ("CHANGED", "PENDING", 5, -5), "new": ("NEW", None, 0, 9)}


def test_raw_layer_is_flat_and_complete(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    counts = {r.name: r.rows for r in jobs.raw_layer_refresh(spark, root, output_root=out).collect()}
    assert len(counts) == 14
    run = next(p for p in (tmp_path / "runs").iterdir())
    tables = {name: spark.read.parquet(f"{run}/{name}") for name in counts}
    assert all(t.count() == counts[n] for n, t in tables.items())
    assert not [f for t in tables.values() for f in t.schema.fields if f.dataType.typeName() == "struct"]
    assert {"customer_id", "composition_gross", "categories"} <= set(tables["receivables"].columns)
    assert {"id", "nome", "endereco_cidade", "perfis"} <= set(tables["people"].columns)
    assert tables["people"].where("id IS NULL").count() == 0
    assert counts["receivables"] == Feeds(spark, root).receivables.count()
    assert counts["installments"] == reports.recent_installments(spark, root).count()
    ids = {r.id for r in tables["installments"].collect()} & {r.id for r in reports.settlement_candidates(spark, root).collect()}
    assert counts["settlements"] == sum(r.installment_id in ids for r in reports.settlement_ingest(spark, root).collect())


def test_raw_layer_of_nothing_has_empty_tables(spark, tmp_path):
    counts = jobs.raw_layer_refresh(spark, str(tmp_path / "none"), output_root=str(tmp_path / "out")).collect()
    assert len(counts) == 14 and not any(r.rows for r in counts)


def test_baseline_lists_every_figure_and_reports_changes(spark, tmp_path):
    figures = jobs.kpi_baseline(spark, data_dir("sf0.001"), output_root=str(tmp_path))
    assert figures.count() == 43 == figures.select("page", "item", "month").distinct().count()
    moved = figures.withColumn("value", F.when(F.col("item") == "mrr", F.col("value") + 1).otherwise(F.col("value")))
    assert [r.item for r in changed_figures(figures, moved).collect()] == ["mrr"]
    jobs.kpi_baseline(spark, data_dir("sf0.001"), output_root=str(tmp_path))
    changes = [spark.read.parquet(f"{run}/changes").count() for run in (tmp_path / "runs").iterdir()]
    assert changes == [0, 0]


def test_baseline_reports_share_the_ranked_versions(spark):
    """No report reads and ranks the landed installments again."""
    root = land(spark, receivables=[installment(total=5)], payables=[installment(total=2)], contract_sales=[])
    for name, figures in headline_figures(spark, root).items():
        assert not [f for f in figures.inputFiles() if "receivables.parquet" in f or "payables.parquet" in f], name
