"""Loan queries against their reference SQL on three table sets."""

from __future__ import annotations

import pytest

from pulsekit.plans.loans import queries
from pulsekit.plans.loans.reference_sql import BY_QUERY

from .compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("table_set", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, table_set):
    data_dir = request.getfixturevalue(table_set)
    result = getattr(queries, name)(spark, data_dir)
    assert_same_rows(result, duckdb_rows(data_dir, BY_QUERY[name]))
