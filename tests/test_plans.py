"""Plan shape: built-in expressions only, no cartesian joins, filters at the scan."""

import inspect

import pytest

from ledgerspark.plans import reports

from .conftest import data_dir

BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
REPORTS = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
                 if f.__module__ == reports.__name__ and not n.startswith("_"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_join(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert not [b for b in BANNED if b in plan]


def test_sale_window_reaches_the_scan(spark):
    plan = plan_text(reports.windowed_feed_scan(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(sale_date,2024-06-15)" in plan and "LessThan(sale_date,2026-06-16)" in plan


def test_ingest_prunes_columns(spark):
    df = reports.cash_position(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<balance:decimal(18,2)>" in plan or "struct<balance:decimal(18,2)>" in plan


def test_results_do_not_depend_on_partitioning(spark):
    from ledgerspark.operators.installments import installment_ingest
    from ledgerspark.sources.feeds import Feeds

    f = Feeds(spark, data_dir("sf0.001"))
    a = installment_ingest(f.receivables, f.payables).select("kind", "id", "status", "unpaid").collect()
    b = installment_ingest(f.receivables.repartition(7), f.payables.repartition(3)).select(
        "kind", "id", "status", "unpaid").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
