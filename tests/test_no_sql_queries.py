"""Checks for queries without a DuckDB statement: accuracy, round trips and brute-force counts."""

import json
import tempfile

from pyspark.sql import functions as F

from ledgerspark.plans import jobs, reports
from ledgerspark.sources.feeds import Feeds
from ledgerspark.sources.pages import coerce_nested_items

from .builders import land
from .conftest import data_dir
from .test_feeds_and_state import PAGES


def test_approx_clients_within_allowed_error(spark):
    for folder in ("sf0.1", "odd"):
        root = data_dir(folder)
        inst = reports.installment_ingest(spark, root).where("kind = 'RECEITA' AND due_date IS NOT NULL")
        exact = {r.month: (r.n, r.rows) for r in inst.groupBy(F.trunc("due_date", "month").alias("month")).agg(
            F.count_distinct("party_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
        approx = {r.month: (r.clients, r.installments) for r in reports.approx_monthly_clients(spark, root).collect()}
        assert approx.keys() == exact.keys()
        errors = [abs(approx[m][0] - exact[m][0]) / max(exact[m][0], 1) for m in exact]
        assert all(approx[m][1] == exact[m][1] for m in exact)
        assert max(errors) <= 0.05
        assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_item_repair_round_trips_json_and_literal_text(spark):
    root = land(spark, feed_pages=PAGES)
    as_json = F.transform(coerce_nested_items(F.col("payload")), lambda x: F.to_json(x)).alias("items")
    repaired = {(r.batch_id, r.page): r.items for r in Feeds(spark, root).feed_pages.select("batch_id", "page", as_json).collect()}
    typed = {(r.batch_id, r.page): [x.id for x in r.items] for r in reports.nested_items_repair(spark, root).collect()}
    items = {}
    for r in reports.feed_page_items(spark, root).collect():
        items.setdefault((r.batch_id, r.page), []).append(json.loads(r.item))
    for key, objs in items.items():
        assert [json.loads(x) for x in repaired[key]] == objs
        assert typed[key] == [None if x.get("id") is None else str(x["id"]) for x in objs]
    # Literal-style text below is made up for the test.
    df = spark.createDataFrame([("[{'id': 1, 'ok': True, 'x': None}]",), ("{'id': 'a'}",), ("junk",)], "t string")
    got = [[json.loads(x) for x in r.v] for r in df.select(F.transform(coerce_nested_items(F.col("t")),
                                                                     lambda v: F.to_json(v)).alias("v")).collect()]
    assert got == [[{"id": 1, "ok": True, "x": None}], [{"id": "a"}], []]


def test_manifest_counts_equal_component_queries(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="mart-")
    manifest = {r.name: r.rows for r in jobs.run_manifest(spark, root, output_root=out).collect()}
    inst = reports.installment_ingest(spark, root)
    expected = {
        "dim_category": reports.category_dimension(spark, root).count(),
        "dim_calendar": reports.calendar_dimension(spark, root).count(),
        "dim_person": reports.people_dimension(spark, root).count(),
        "dim_financial_account": reports.financial_accounts_dimension(spark, root).count(),
        "fact_balances": reports.account_balance_lookup(spark, root).count(),
        "fact_receivables": inst.where("kind = 'RECEITA'").count(),
        "fact_payables": inst.where("kind = 'DESPESA'").count(),
        "fact_transfers": reports.transfer_slice_merge(spark, root).count(),
        "fact_contracts": reports.contract_renewal_terms(spark, root).count(),
        "fact_settlements": reports.settlement_ingest(spark, root).count(),
        "fact_realized_flow": reports.realized_flow(spark, root).count(),
        "fact_committed_flow": reports.committed_flow(spark, root).count(),
        "fact_consolidated": reports.consolidated_ledger(spark, root).count(),
    }
    assert len(manifest) == 16
    assert {k: manifest[k] for k in expected} == expected
