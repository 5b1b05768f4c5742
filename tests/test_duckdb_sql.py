"""Each report job agrees with its DuckDB statement on clean and on dirty tables."""

import pytest

from ledgerspark.plans import jobs, reports
from ledgerspark.duckdb_sql import duckdb_statements

from .compare import assert_same_rows
from .conftest import data_dir

SQL = duckdb_statements()


def job(name):
    return getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_statement(spark, name, folder):
    root = data_dir(folder)
    assert_same_rows(job(name)(spark, root), root, SQL[name])
