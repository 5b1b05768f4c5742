"""Column helpers on dirty values."""

import datetime as dt
from decimal import Decimal

from ledgerspark.functions.dates import bad_date_text, parse_date, shift_years
from ledgerspark.functions.labels import month_label, percent_text
from ledgerspark.functions.nested import count_elements, first_field, first_present, flatten_structs


def test_parse_date_is_strict_about_shape_and_calendar(spark):
    texts = ["2024-05-01", "2024-05-01T10:20:30", "2024-05-01 08:00", "", "0000-00-00", "2024-02-30",
             "pendente", "null", "01/05/2024", " 2024-05-01", "2024-05-01X", None, "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.bad) for r in df.select(parse_date("t").alias("d"), bad_date_text("t").alias("bad")).collect()]
    d = dt.date(2024, 5, 1)
    assert [g[0] for g in got] == [d, d, d, None, None, None, None, None, None, None, None, None, dt.date(2024, 2, 29)]
    assert [g[1] for g in got] == [False, False, False, False, True, True, True, True, True, True, True, False, False]


def test_shift_years_maps_leap_day():
    assert shift_years(dt.date(2024, 2, 29), 1) == dt.date(2025, 2, 28)
    assert shift_years(dt.date(2024, 2, 29), -1) == dt.date(2023, 2, 28)


def test_nested_helpers(spark):
    df = spark.createDataFrame(
        [([{"id": None, "name": "First name"}, {"id": "b", "name": None}],), (None,), ([],)],
        "refs array<struct<id:string,name:string>>",
    )
    got = df.select(first_field(df.refs, "id").alias("i"), first_field(df.refs, "name").alias("n"),
                    count_elements(df.refs).alias("c")).collect()
    assert [tuple(r) for r in got] == [("b", "First name", 2), (None, None, 0), (None, None, 0)]


def test_flatten_and_first_present(spark):
    df = spark.createDataFrame([({"id": "x", "geo": {"uf": "RJ"}}, None, Decimal("5.00"))],
                               "party struct<id:string,geo:struct<uf:string>>, a decimal(18,2), b decimal(18,2)")
    assert flatten_structs(df).columns == ["party_id", "party_geo_uf", "a", "b"]
    assert df.select(first_present(df, ["missing", "a", "b"]).alias("v")).first().v == Decimal("5.00")


def test_percent_and_month_labels(spark):
    df = spark.createDataFrame([(12.345, 3), (None, 12)], "p double, m int")
    got = [tuple(r) for r in df.select(percent_text(df.p), month_label(df.m)).collect()]
    assert got == [("12,3%", "Mar"), (None, "Dez")]
