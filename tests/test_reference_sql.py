"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from touchline.plans import queries
from touchline.plans.reference_sql import reference_queries

from tests.comparison import difference, duckdb_connection, duckdb_rows, spark_rows

REFERENCE = reference_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    got = spark_rows(getattr(queries, name)(spark, path))
    want = duckdb_rows(con, REFERENCE[name])
    assert got == want, difference(got, want)
