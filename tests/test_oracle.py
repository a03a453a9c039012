"""Model and mart jobs against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import pytest

from larder.plans import reference_sql as Q
from larder.plans import reports as R

from oracle import assert_same_rows, duckdb_over

ALL = ["dds_users", "dds_restaurants", "dds_products", "dds_timestamps", "dds_couriers", "dds_orders",
       "dds_product_sales", "dds_deliveries", "restaurant_settlement", "settlement_order_count",
       "settlement_natural_key", "courier_ledger", "courier_ledger_gross_commission", "courier_month_tier",
       "delivery_payouts", "join_sales_snowflake", "join_deliveries_snowflake", "agg_daily_sales",
       "lookup_last_wins", "filter_closed_orders"]
# In the odd tables one fetch can return a delivery twice with different values, and either may win,
# so results built on deliveries are checked by their properties instead (test_incremental).
DETERMINISTIC_ON_ODD = [n for n in ALL if "deliver" not in n and "courier" not in n]


@pytest.mark.parametrize("name", ALL)
def test_small_scale_matches_reference_sql(spark, small, name):
    df = getattr(R, name)(spark, small)
    assert_same_rows(df, duckdb_over(small), getattr(Q, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", DETERMINISTIC_ON_ODD)
def test_odd_rows_match_reference_sql(spark, odd, name):
    df = getattr(R, name)(spark, odd)
    assert_same_rows(df, duckdb_over(odd), getattr(Q, name.upper() + "_SQL"))


def test_small_scale_couriers_on_odd_rows(spark, odd):
    assert_same_rows(R.dds_couriers(spark, odd), duckdb_over(odd), Q.DDS_COURIERS_SQL)
