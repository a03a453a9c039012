"""Bonus-system reports against independent DuckDB SQL, on plain and on odd rows."""

from __future__ import annotations

import pytest

from larder.plans import bonus_reports as B

from oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("name", ["rank_of_bonus_users", "order_bonus_reconciliation", "bonus_liability"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reports_equal_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(getattr(B, name)(spark, source), duckdb_over(source), getattr(B, name.upper() + "_SQL"))
