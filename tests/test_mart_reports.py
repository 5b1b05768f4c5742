"""Reports over a published star schema equal the same reports over the landed feeds."""

import tempfile

import pytest

from ledgerspark.plans import jobs, model, reports
from ledgerspark.sources.schemas import FEED_SCHEMAS

from .compare import norm
from .conftest import data_dir

SAME_OVER_MART = [
    "cash_summary", "daily_cash_series", "monthly_cash_series", "income_statement", "top_customers",
    "scenario_monthly_series", "realized_flow", "contract_renewal_terms", "aging_buckets",
    "settlement_sign_check", "settlement_reconciliation", "cash_summary_by_company",
]


@pytest.fixture(scope="module")
def mart(spark):
    out = tempfile.mkdtemp(prefix="mart-")
    jobs.star_schema_refresh(spark, data_dir("sf0.001"), output_root=out).collect()
    return out


@pytest.mark.parametrize("name", SAME_OVER_MART)
def test_report_over_mart_equals_landed(spark, mart, name):
    landed = getattr(reports, name)(spark, data_dir("sf0.001"))
    published = getattr(reports, name)(spark, mart)
    assert landed.columns == published.columns
    a = sorted((repr(norm(list(r))) for r in landed.collect()))
    b = sorted((repr(norm(list(r))) for r in published.collect()))
    assert a == b


@pytest.mark.parametrize("name", ["cash_summary", "daily_cash_series", "scenario_summary"])
def test_unfiltered_cash_reports_over_a_mart_need_no_facts(spark, mart, name, monkeypatch):
    expected = getattr(reports, name)(spark, mart).collect()

    def without_facts(*args):
        m = model.FinanceModel(*args)
        m.installments = m.settlements = m.realized = None
        return m

    monkeypatch.setattr(reports, "_m", without_facts)
    assert getattr(reports, name)(spark, mart).collect() == expected


def test_mart_without_sums_gives_the_same_summary(spark, mart, monkeypatch):
    expected = reports.cash_summary(spark, mart).collect()
    monkeypatch.setattr(model, "SUMS_FOLDER", "absent")
    assert reports.cash_summary(spark, mart).collect() == expected


def test_filtered_summary_over_mart_equals_landed(spark, mart):
    landed, published = (reports.cash_summary(spark, root, categories=("Payroll",)).collect() for root in (data_dir("sf0.001"), mart))
    assert norm(list(landed[0])) == norm(list(published[0]))


def test_statement_tree_keeps_its_order_in_several_files(spark, tmp_path):
    """Made-up tree: the second file is the larger one, which Spark reads first."""
    schema = FEED_SCHEMAS["pnl_tree"]
    for n, (group, more) in enumerate([("First", 0), ("Second", 500)]):
        categories = [{"id": "shared"}] + [{"id": f"{group}{i}"} for i in range(more)]
        rows = [{"description": group, "subitems": [{"description": "Sub", "categories": categories}]}]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"pnl_tree.parquet/part={n}"))
    flat = reports.pnl_tree_flatten(spark, str(tmp_path))
    assert flat.where("category_id = 'shared'").first().pnl_group == "First" and flat.count() == 501
