"""Inputs with hand-worked results for parsing, projections, past months, audits and publishing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_date
from ledgerspark.operators.cash import hybrid_month_cash
from ledgerspark.operators.pnl import category_dimension
from ledgerspark.operators.scenario import projection_months
from ledgerspark.plans import jobs, reports
from ledgerspark.sources import storage
from ledgerspark.sources.pages import feed_page_audit, literal_to_json

from .conftest import data_dir


def test_time_part_of_a_date_is_checked(spark):
    texts = ["2024-05-01", "2024-05-01T10:00:00", "2024-05-01 23:59", "2024-05-01T10:00:00.123Z", "2024-05-01 abc", "2024-05-01T99:99", "2024-05-01T"]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 5, 1)] * 4 + [None] * 3


def test_projection_from_mid_month_to_mid_month(spark):
    row = ("PROJECTION", "p", "entrada", dt.date(2025, 1, 15), dt.date(2025, 3, 10), Decimal(10))
    scenario = spark.createDataFrame([row], "item string, id string, type string, start_month date, end_month date, monthly_value decimal(18,2)")
    rows = sorted(projection_months(scenario).collect())
    assert [r.month for r in rows] == [dt.date(2025, m, 1) for m in (1, 2, 3)]
    assert {(r.duration_months, r.projection_total) for r in rows} == {(3, Decimal(30))}


def test_past_month_leaves_out_later_payments(spark):
    inst = spark.createDataFrame([], reports.installment_ingest(spark, data_dir("sf0.001")).schema)
    full = reports.realized_flow(spark, data_dir("sf0.001"))
    paid = [(dt.date(2025, 5, 20), Decimal(10)), (dt.date(2025, 6, 3), Decimal(7))]
    rows = spark.createDataFrame(paid, "flow_date date, net decimal(18,2)").withColumn("origin_kind", F.lit("RECEITA"))
    real = rows.select(*[rows[f.name] if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in full.schema.fields])
    assert hybrid_month_cash(inst, real, "2025-06-15", 2025, 5).first().inflow == Decimal(10)


def test_audit_bears_a_total_beyond_any_integer(spark):
    page = ("people", "b", 1, None, '{"itens": [{"id": "1"}], "total_itens": "99999999999999999999"}')
    pages = spark.createDataFrame([page], "feed string, batch_id string, page int, fetched_at timestamp_ntz, payload string")
    row = feed_page_audit(pages).first()
    assert (row.items_landed, row.declared_total, row.declared_missing) == (1, 1, True)


def test_literals_are_rewritten_outside_quotes_only(spark):
    # The names are made up for the test.
    text = """[{'name': 'None Such', "owner": "O'True North", 'size': None, 'say': 'a "b"', 'it': 'is\\'nt'}]"""
    got = spark.createDataFrame([(text,)], "t string").select(literal_to_json(F.col("t")).alias("t")).first().t
    assert got == '[{"name": "None Such", "owner": "O\'True North", "size": null, "say": "a \\"b\\"", "it": "is\'nt"}]'


def test_missing_entries_come_from_the_callers_map(spark):
    categories = spark.createDataFrame([("c1", "Tax", "DESPESA", None)], "id string, name string, kind string, pnl_entry string")
    tree = spark.createDataFrame(
        [("Group", [("Sub", [("c1",)])])],
        "description string, subitems array<struct<description:string,categories:array<struct<id:string>>>>",
    )
    assert category_dimension(categories, tree).first().pnl_entry is None
    assert category_dimension(categories, tree, {"Sub": "ENTRY"}).first().pnl_entry == "ENTRY"


def test_publishing_twice_never_meets_an_existing_file(spark, tmp_path, monkeypatch):
    written = []
    write = storage.write_text_atomic

    def refusing(session, path, text):
        assert not storage.exists(session, path)
        written.append(path)
        write(session, path, text)

    monkeypatch.setattr(storage, "write_text_atomic", refusing)
    for value in ("first", "second"):
        storage.publish(spark, str(tmp_path / "pointer"), value)
        assert storage.read_published(spark, str(tmp_path / "pointer")) == value
    assert len(written) == 2


@pytest.mark.parametrize("name", ["settlement_candidates", "settlement_lookup_outcomes", "windowed_feed_scan"])
def test_landed_versions_are_kept_with_a_published_mart(spark, tmp_path_factory, name):
    out = str(tmp_path_factory.mktemp("mart"))
    jobs.star_schema_refresh(spark, data_dir("sf0.001"), output_root=out).collect()
    landed, published = (getattr(reports, name)(spark, root) for root in (data_dir("sf0.001"), out))
    assert landed.count() == published.count() > 1 and landed.exceptAll(published).isEmpty()
