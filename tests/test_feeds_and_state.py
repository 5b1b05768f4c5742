"""Paged payloads, upserts, streams and the warehouse round trip."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from ledgerspark.operators.installments import VERSION_COLUMNS, installment_ingest, landed_versions
from ledgerspark.plans import jobs, reports
from ledgerspark.sources import storage, warehouse
from ledgerspark.sources.feeds import Feeds
from ledgerspark.sources.state_table import CurrentStateTable, newest_by_bucket
from ledgerspark.streaming import installments as stream_inst
from ledgerspark.streaming import realized as stream_real

from .builders import installment, land, settlement


def page(feed, batch, n, payload, fetched=0):
    return {"feed": feed, "batch_id": batch, "page": n, "fetched_at": dt.datetime(2025, 6, 15, 0, fetched),
            "payload": payload}


# Payloads below are made up for the tests, including an HTML error page and junk.
PAGES = [
    page("people", "b1", 1, json.dumps({"itens": [{"id": "p1", "nome": "Ana Ção", "perfis": [{"tipo_perfil": "Cliente"}],
                                                   "endereco": {"cidade": "Rio", "uf": "RJ"}, "ativo": True}, 3, "x"],
                                        "itens_totais": "5"})),
    page("people", "b1", 2, json.dumps([{"id": "p1", "nome": "Ana Newer"}, {"id": 7, "documento": 123}]), fetched=5),
    page("people", "b1", 2, json.dumps([{"id": "p1", "nome": "Ana Newer"}, {"id": 7, "documento": 123}]), fetched=5),
    page("people", "b2", 1, "{}"),
    page("invoices", "b3", 1, "<html>502 Bad Gateway</html>"),
    page("financial_accounts", "b4", 1, json.dumps({"itens": [{"id": "f1", "nome": "Main", "tipo": "CHECKING",
                                                              "ativo": False}], "paginacao": {"total_itens": 120}})),
]


def test_feed_items_unwrap_and_audit(spark):
    root = land(spark, feed_pages=PAGES)
    items = reports.feed_page_items(spark, root).orderBy("feed", "batch_id", "page", "item_index").collect()
    assert [(r.batch_id, r.page, r.item_index, r.item_id) for r in items] == [
        ("b4", 1, 0, "f1"), ("b1", 1, 0, "p1"), ("b1", 2, 0, "p1"), ("b1", 2, 1, "7")]
    assert json.loads(items[1].item)["nome"] == "Ana Ção"
    audit = {(r.feed, r.batch_id): r for r in reports.feed_page_audit(spark, root).collect()}
    b1 = audit[("people", "b1")]
    assert (b1.pages_landed, b1.items_landed, b1.declared_total, b1.expected_pages, b1.truncated) == (2, 3, 5, 1, True)
    b2 = audit[("people", "b2")]
    assert (b2.declared_missing, b2.declared_total, b2.expected_pages, b2.bad_pages) == (True, 0, 1, 1)
    fa = audit[("financial_accounts", "b4")]
    assert (fa.declared_total, fa.expected_pages, fa.missing_pages) == (120, 3, 2)
    people = {r.id: r for r in reports.people_dimension(spark, root).collect()}
    assert people["p1"].name == "Ana Newer" and people["7"].document == "123"
    acc = reports.financial_accounts_dimension(spark, root).collect()
    assert [(a.id, a.active) for a in acc] == [("f1", False)]


def _versions():
    return [
        installment(id="a", status="PENDING", total=10, updated=dt.datetime(2025, 6, 1)),
        installment(id="a", status="ACQUITTED", total=10, paid=10, updated=dt.datetime(2025, 6, 20)),
        installment(id="b", status="PENDING", total=5, updated=None),
        installment(id="b", status="OVERDUE", total=5, updated=dt.datetime(2025, 6, 2)),
        installment(id="c", status="PENDING", total=3, updated=dt.datetime(2025, 6, 30)),
    ]


def test_upsert_any_split_equals_full_ingest_and_rerun_is_noop(spark):
    root = land(spark, receivables=_versions(), payables=[])
    f = Feeds(spark, root)
    expected = sorted(tuple(r) for r in installment_ingest(f.receivables, f.payables)
                      .select("kind", "id", "status", "total").collect())
    rec = f.receivables
    late_first = rec.where(F.col("updated_at") >= F.lit("2025-06-14").cast("timestamp_ntz"))
    rest = rec.subtract(late_first)
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-"))
    assert table.apply_landed(late_first, f.payables, "batch-late")
    assert table.apply_landed(rest, f.payables, "batch-early")
    assert not table.apply_landed(rest, f.payables, "batch-early")
    got = sorted(tuple(r) for r in table.current().select("kind", "id", "status", "total").collect())
    assert got == expected


def test_installment_stream_restart_gives_same_rows(spark):
    root = land(spark, receivables=_versions(), payables=[installment(id="p", total=1)])
    work = tempfile.mkdtemp(prefix="stream-")
    first = jobs.installment_stream_current_state(spark, root, work=work)
    rows1 = sorted(tuple(r) for r in first.collect())
    again = stream_inst.run_installment_stream(spark, root, f"{work}/state", f"{work}/checkpoint")
    rows2 = sorted(tuple(r) for r in stream_inst.current_state(again).collect())
    assert rows1 == rows2 and len(rows1) == 4


def test_realized_stream_counts_repeats_once(spark):
    s1 = settlement("a", "2025-06-01", 10, event_type=" receita", id="s1")
    rows = [s1, dict(s1), settlement("b", "2025-06-01", 5, event_type="RECEITA"),
            settlement("c", None, 7, event_type=None), settlement("d", "2025-06-02", 1, event_type=None)]
    root = land(spark, settlements=rows)
    got = {(r.paid_date, r.event_type): (r.settlements, float(r.net))
           for r in jobs.realized_daily_stream(spark, root).collect()}
    assert got == {(dt.date(2025, 6, 1), "RECEITA"): (2, 15.0), (dt.date(2025, 6, 2), None): (1, 1.0)}


def test_warehouse_round_trip_and_skip_empty(spark):
    root = land(spark, receivables=[installment(categories=[("c", "Cloud Hosting")], cost_centers=[("x", "Ops")])],
                payables=[])
    target = tempfile.mkdtemp(prefix="wh-")
    tables = jobs.mart_tables(spark, root)
    report = {r.name: r for r in warehouse.export_tables(spark, tables, target).collect()}
    assert report["fact_receivables"].rows_written == 1 and report["fact_payables"].skipped
    loaded, present = warehouse.load_tables(spark, target, list(tables))
    flags = {r.name: (r.present, r.rows) for r in present.collect()}
    assert flags["fact_payables"] == (False, None) and flags["fact_receivables"] == (True, 1)
    back = loaded["fact_receivables"]
    assert back.schema.simpleString() == tables["fact_receivables"].schema.simpleString()
    assert back.collect() == tables["fact_receivables"].collect()


def test_small_batch_rewrites_only_its_bucket(spark):
    root = land(spark, receivables=[installment(id=f"x{i}", total=i) for i in range(40)], payables=[])
    f = Feeds(spark, root)
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-"), buckets=8)
    table.apply_landed(f.receivables, f.payables, "all")
    before = table._commits()[-1]["buckets"]
    late = land(spark, receivables=[installment(id="x3", total=99, updated=dt.datetime(2026, 1, 1))], payables=[])
    table.apply_landed(Feeds(spark, late).receivables, f.payables, "one")
    after = table._commits()[-1]["buckets"]
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1
    rows = {r.id: r.total for r in table.current().collect()}
    assert len(rows) == 40 and float(rows["x3"]) == 99.0


def test_state_rows_move_once_and_are_stored_as_they_landed(spark):
    root = land(spark, receivables=_versions(), payables=[])
    versions = landed_versions(Feeds(spark, root).receivables, "RECEITA")
    plan = newest_by_bucket(versions, 8)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-"), buckets=8)
    table.apply(versions, "all")
    folder = next(iter(table._commits()[-1]["buckets"].values()))
    assert spark.read.parquet(f"{table.root}/{folder}").columns == VERSION_COLUMNS


def test_stream_writes_the_table_once_however_many_files_landed(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for n in range(3):
        part = land(spark, receivables=[installment(id="a", total=n, updated=dt.datetime(2025, 6, n + 1))], payables=[])
        for name in ("receivables", "payables"):
            getattr(Feeds(spark, part), name).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    table = stream_inst.run_installment_stream(spark, root, f"{root}/state", f"{root}/checkpoint")
    assert len(table._commits()) == 1
    assert [float(r.total) for r in stream_inst.current_state(table).collect()] == [2.0]


def test_realized_stream_publishes_once_however_many_files_landed(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for day in ("2025-06-01", "2025-06-02", "2025-06-01"):
        part = land(spark, settlements=[settlement("a", day, 10, event_type="RECEITA")])
        Feeds(spark, part).settlements.coalesce(1).write.mode("append").parquet(f"{root}/settlements.parquet")
    stream_real.run_realized_stream(spark, root, f"{root}/output", f"{root}/checkpoint")
    assert storage.published_number(spark, f"{root}/output/_current") == 1
    got = {r.paid_date.day: r.settlements for r in stream_real.read_realized_daily(spark, f"{root}/output").collect()}
    assert got == {1: 2, 2: 1}
