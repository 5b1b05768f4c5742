"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "receivables", "payables", "settlements", "contract_sales", "contracts", "transfers", "feed_pages",
    "categories", "pnl_tree", "cost_centers", "account_balances", "scenario_changes",
    "installment_companies", "company_accounts",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, Row):
        return {k: norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if isinstance(v, float):
        return "n" if math.isnan(v) else f"{round(v, 1):.1f}"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_key(x)}" for k, x in sorted(v.items())) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_key(x) for x in v) + "]"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return f"{float(v):.1f}"
    return repr(v)


def same(a, b, tol: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, tol: float = 0.011) -> None:
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [[norm(v) for v in r] for r in spark_df.collect()]
    exp = [[norm(v) for v in r] for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=lambda r: [_key(v) for v in r])
    exp.sort(key=lambda r: [_key(v) for v in r])
    for g, e in zip(got, exp):
        assert all(same(x, y, tol) for x, y in zip(g, e)), f"\n got {g}\n exp {e}"
