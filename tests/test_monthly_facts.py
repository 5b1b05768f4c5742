"""Facts by month: updates equal a rebuild, rewrite only what changed, and never lose a writer's work."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.installments import VERSION_COLUMNS
from ledgerspark.operators.keys import with_keys, with_repeated_keys, without_keys
from ledgerspark.operators.pnl import category_dimension
from ledgerspark.plans import reports
from ledgerspark.plans.monthly_facts import FACTS, compare_months, read_fact, update_facts
from ledgerspark.sources import storage
from ledgerspark.sources.feeds import Feeds
from ledgerspark.sources.monthly_tables import MonthlyTables

from .builders import installment, land, settlement
from .conftest import data_dir


def land_feeds(spark, root, folder, keep="true"):
    f = Feeds(spark, folder)
    return update_facts(spark, root, *(feed.where(keep) for feed in (f.receivables, f.payables, f.settlements)))


def fact_rows(spark, folder):
    full = reports.installment_ingest(spark, folder).drop("overdue")
    return {
        "fact_receivables": full.where("kind = 'RECEITA'"), "fact_payables": full.where("kind = 'DESPESA'"),
        "fact_settlements": reports.settlement_ingest(spark, folder), "fact_realized_flow": reports.realized_flow(spark, folder),
    }


def as_json(rows):
    return sorted(r[0] for r in rows.select(F.to_json(F.struct(*sorted(rows.columns)))).collect())


def test_updates_equal_a_rebuild(spark):
    folder, root = data_dir("odd"), tempfile.mkdtemp(prefix="facts-")
    early = "updated_at IS NULL OR updated_at < TIMESTAMP_NTZ '2025-03-01'"
    land_feeds(spark, root, folder, early)
    report = land_feeds(spark, root, folder, f"NOT ({early})").collect()
    for name, want in fact_rows(spark, folder).items():
        assert as_json(read_fact(spark, root, name)) == as_json(want), name
        date, amount = FACTS[name]
        months = want.groupBy(F.trunc(date, "month")).agg(F.count("*"), F.sum(amount)).collect()
        assert {tuple(r) for r in months} == {(r.month, r.rows, r.amount) for r in report if r.name == name and r.rows}
    assert not any(r.changed for r in land_feeds(spark, root, folder).collect())


def small(spark, *receivables, settled=()):
    return land(spark, receivables=list(receivables), payables=[], settlements=list(settled))


def test_only_touched_months_change(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    first = small(spark, installment("a", due="2025-01-10", total=100), installment("b", due="2025-02-10", total=50),
                  installment("c", due="2025-03-10", total=7), settled=[settlement("a", "2025-01-12", 40, id="s1"), settlement("b", "2025-02-12", 50, id="s2")])
    land_feeds(spark, root, first)
    later = dt.datetime(2025, 5, 1)
    second = small(spark, installment("a", due="2025-04-10", total=100, updated=later), installment("b", due="2025-02-10", total=50))
    report = {(r.name, str(r.month)): (r.rows, float(r.amount), r.changed) for r in land_feeds(spark, root, second).collect()}
    assert report == {
        ("fact_receivables", "2025-01-01"): (0, 0.0, True), ("fact_receivables", "2025-02-01"): (1, 50.0, False),
        ("fact_receivables", "2025-03-01"): (1, 7.0, False), ("fact_receivables", "2025-04-01"): (1, 100.0, True),
        ("fact_settlements", "2025-01-01"): (1, 40.0, False), ("fact_settlements", "2025-02-01"): (1, 50.0, False),
        ("fact_realized_flow", "2025-01-01"): (1, 40.0, True), ("fact_realized_flow", "2025-02-01"): (1, 50.0, False),
    }
    files = read_fact(spark, root, "fact_receivables", months={"2025-02-01"}).inputFiles()
    assert files and all("_month=2025-02-01" in f for f in files)


def test_installments_are_stored_once_as_they_landed(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    land_feeds(spark, root, small(spark, installment("a", due="2025-01-10", total=100)))
    rows = read_fact(spark, root, "fact_receivables")
    assert spark.read.parquet(rows.inputFiles()[0]).columns == VERSION_COLUMNS
    assert [(r.id, r.due_date, float(r.total)) for r in rows.collect()] == [("a", dt.date(2025, 1, 10), 100.0)]


def rows_moved(rows):
    """How many rows Spark shuffles to give ``rows``."""
    rows.collect()
    nodes, moved = [rows._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            moved += node.metrics().apply("shuffleRecordsWritten").value()
        inner = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan"}.get(kind)
        children = node.children()
        nodes += [getattr(node, inner)()] if inner else [children.apply(i) for i in range(children.size())]
    return moved


@pytest.fixture
def large_joins(spark):
    """Joins as Spark plans them for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_a_changed_row_does_not_move_its_month(spark, large_joins, monkeypatch):
    root, moved, write = tempfile.mkdtemp(prefix="facts-"), {}, MonthlyTables.write

    def counted(tables, name, rows, *args):
        moved[name] = rows_moved(rows)
        return write(tables, name, rows, *args)

    land_feeds(spark, root, small(spark, *(installment(f"i{n}", due="2025-01-10", total=1) for n in range(300))))
    monkeypatch.setattr(MonthlyTables, "write", counted)
    report = land_feeds(spark, root, small(spark, installment("i7", due="2025-01-10", total=5, updated=dt.datetime(2025, 5, 1))))
    assert [(r.rows, float(r.amount)) for r in report.collect()] == [(300, 304.0)]
    assert moved["fact_receivables"] < 20


def test_joins_on_few_keys_are_exact(spark, large_joins):
    rows = spark.range(1000).selectExpr("if(id % 50 = 0, NULL, concat('k', id % 700)) AS key", "id AS n")
    keys = spark.range(600, 2000, 3).selectExpr("if(id % 2 = 0, NULL, concat('k', id)) AS key")
    for quick, how in ((with_keys, "left_semi"), (without_keys, "left_anti")):
        assert sorted(r.n for r in quick(rows, "key", keys).collect()) == sorted(r.n for r in rows.join(keys, "key", how).collect())
    alone = {r.n for r in with_repeated_keys(rows, "key").where("NOT _marked").collect()}
    once = {r.n for r in rows.groupBy("key").agg(F.count("*").alias("c"), F.min("n").alias("n")).where("c = 1").collect()}
    assert alone <= once and len(alone) > 0.9 * len(once)


def test_moved_figures_of_closed_months(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    paid = settlement("a", "2025-01-12", 40, id="s1")
    land_feeds(spark, root, small(spark, installment("a", accrual="2025-01-05", total=100, categories=[("k1", "Sales")])))
    land_feeds(spark, root, small(spark, settled=[paid]))
    tree = [{"description": "Operating Revenue", "subitems": [{"description": "Sales", "categories": [{"id": "k1"}]}]}]
    f = Feeds(spark, land(spark, categories=[{"id": "k1", "name": "Sales", "kind": "RECEITA", "pnl_entry": "1"}], pnl_tree=tree))
    dim = category_dimension(f.categories, f.pnl_tree)
    rows = {r.figure: r for r in compare_months(spark, root, dim, "2025-02-01", old=0, new=1).collect()}
    assert len(rows) == 12 and rows["gross_revenue"].old_value == rows["gross_revenue"].new_value == 100.0
    moved = [tuple(r) for r in rows.values() if r.moved]
    assert moved == [(dt.date(2025, 1, 1), "inflow", 0.0, 40.0, 40.0, True, True)]
    assert compare_months(spark, root, dim, "2025-01-31", old=1, new=1).where("moved OR closed").isEmpty()


def test_writers_at_once_lose_nothing(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    folders = [small(spark, installment(i, due="2025-01-10", total=1)) for i in "abc"]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda folder: land_feeds(spark, root, folder), folders))
    assert {r.id for r in read_fact(spark, root, "fact_receivables").collect()} == {"a", "b", "c"}


def test_published_numbers_are_used_once(spark):
    pointer = tempfile.mkdtemp(prefix="pointer-") + "/current"
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: storage.publish(spark, pointer, str(i)), range(24)))
    assert storage.published_number(spark, pointer) == 24
    assert {storage.read_published(spark, pointer, n) for n in range(24)} == {str(i) for i in range(24)}
    assert not storage.publish(spark, pointer, "late", after=23) and storage.publish(spark, pointer, "next", after=24)
    assert storage.read_published(spark, pointer) == "next"


@pytest.mark.parametrize("name", list(FACTS))
def test_facts_of_nothing(spark, name):
    assert read_fact(spark, tempfile.mkdtemp(prefix="facts-"), name).count() == 0
