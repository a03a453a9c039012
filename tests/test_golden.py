"""The hand-worked warehouse: two runs, a late parent, and a third run that changes nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from larder import schemas as S
from larder.plans import marts as MT
from larder.plans import model as M
from larder.plans.bookkeeping import all_pending
from larder.plans.pipeline import fresh_warehouse, run_warehouse
from larder.store import Warehouse

from frames import rows
from golden import golden_sources


def settlement(wh):
    return {(r["restaurant_id"], r["settlement_date"]): r for r in rows(wh.table(MT.SETTLEMENT, S.SETTLEMENT))}


def ledger(wh):
    return {(r["courier_id"], r["settlement_year"], r["settlement_month"]): r
            for r in rows(wh.table(MT.LEDGER, S.LEDGER))}


@pytest.fixture(scope="module")
def runs(spark):
    wh = fresh_warehouse(spark, "golden")
    run_warehouse(wh, golden_sources(spark, with_late_user=False))
    first = Warehouse(spark, wh.root)
    run_warehouse(wh, golden_sources(spark, with_late_user=True))
    second = Warehouse(spark, wh.root)
    version = second.state_version()
    run_warehouse(wh, golden_sources(spark, with_late_user=True))
    return first, second, Warehouse(spark, wh.root), version


def test_first_run_loads_and_holds_back(runs):
    first = runs[0]
    counts = {name: M.table(first, name).count() for name in M.TABLE_SCHEMAS}
    assert counts == {"dm_users": 2, "dm_restaurants": 2, "dm_products": 3, "dm_timestamps": 6, "dm_orders": 6,
                      "dm_couriers": 3, "fct_product_sales": 5, "dm_deliveries": 5}
    pending = {(r["target"], r["record_id"], r["missing"]) for r in rows(all_pending(first))}
    assert pending == {("dm_orders", "o5", "user"), ("fct_product_sales", "6", "order"),
                       ("fct_product_sales", "7", "product"), ("dm_deliveries", "d4", "order")}


def test_first_run_marts(runs):
    s = settlement(runs[0])
    assert set(s) == {("1", dt.date(2022, 5, 31)), ("2", dt.date(2022, 6, 1))}
    r1 = s[("1", dt.date(2022, 5, 31))]
    assert (r1["orders_count"], r1["orders_total_sum"], r1["orders_bonus_payment_sum"], r1["orders_bonus_granted_sum"],
            r1["order_processing_fee"], r1["restaurant_reward_sum"]) == (4, D("550.50"), D("20.00"), D("26.53"),
                                                                        D("137.63"), D("392.88"))
    r2 = s[("2", dt.date(2022, 6, 1))]
    assert (r2["orders_count"], r2["orders_total_sum"], r2["order_processing_fee"], r2["restaurant_reward_sum"]) == (
        3, D("1200.00"), D("300.00"), D("800.00"))
    led = ledger(runs[0])
    expect = {("c1", 2022, 5): (2, D("4000.00"), D("4.50"), D("1000.00"), D("415.00"), D("100.01"), D("510.01")),
              ("c1", 2022, 6): (1, D("1200.00"), D("3.00"), D("300.00"), D("100.00"), D("50.00"), D("147.50")),
              ("c2", 2022, 6): (1, D("2500.00"), D("5.00"), D("625.00"), D("250.00"), D("0.00"), D("250.00")),
              ("c3", 2022, 6): (1, D("2500.00"), D("4.00"), D("625.00"), D("175.00"), D("10.00"), D("184.50"))}
    assert {k: tuple(v[m] for m in S.LEDGER_MEASURES) for k, v in led.items()} == expect


def test_gross_commission_variant(runs):
    got = {(r["courier_id"], r["settlement_month"]): r["courier_reward_sum"]
           for r in rows(MT.ledger_from_model(runs[0], commission_on="total"))}
    assert got == {("c1", 5): D("489.25"), ("c1", 6): D("142.50"), ("c2", 6): D("237.50"), ("c3", 6): D("175.75")}


def test_second_run_changes_exactly_two_mart_rows(runs):
    first, second = runs[0], runs[1]
    s1, s2 = settlement(first), settlement(second)
    l1, l2 = ledger(first), ledger(second)
    changed = [k for k in s2 if s1.get(k) != s2[k]] + [k for k in l2 if l1.get(k) != l2[k]]
    assert sorted(map(str, changed)) == sorted(map(str, [("2", dt.date(2022, 6, 1)), ("c2", 2022, 6)]))
    r2 = s2[("2", dt.date(2022, 6, 1))]
    assert (r2["orders_count"], r2["orders_total_sum"], r2["orders_bonus_granted_sum"], r2["order_processing_fee"],
            r2["restaurant_reward_sum"], r2["id"]) == (4, D("1600.00"), D("75.00"), D("400.00"), D("1100.00"),
                                                        s1[("2", dt.date(2022, 6, 1))]["id"])
    c2 = l2[("c2", 2022, 6)]
    assert tuple(c2[m] for m in S.LEDGER_MEASURES) == (2, D("3500.00"), D("4.50"), D("875.00"), D("375.00"),
                                                        D("0.00"), D("375.00"))
    pending = {(r["target"], r["record_id"], r["missing"]) for r in rows(all_pending(second))}
    assert pending == {("fct_product_sales", "7", "product")}


def test_third_run_changes_nothing(runs):
    second, third, version = runs[1], runs[2], runs[3]
    assert third.state_version() == version
    for name in M.TABLE_SCHEMAS:
        assert rows(M.table(third, name)) == rows(M.table(second, name))
