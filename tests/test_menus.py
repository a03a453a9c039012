"""Periods of names and prices on menus, on made-up versions and against SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from larder import schemas as S
from larder.plans import menus

from golden import restaurant
from oracle import assert_same_rows, duckdb_over

END = dt.datetime(2099, 12, 31)


@pytest.mark.parametrize("name", ["menu_history", "menu_price_effect"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reports_equal_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(getattr(menus, name)(spark, source), duckdb_over(source), getattr(menus, name.upper() + "_SQL"))


def test_items_that_leave_return_and_change(spark):
    day = [dt.datetime(2022, 1, d) for d in range(1, 9)]
    soup, tea = ("s", "Soup", "10"), ("t", "Tea", "3")
    docs = [restaurant("r", "R", menu, ts) for menu, ts in (
        ([soup, tea], day[0]), ([soup], day[1]), ([soup, tea, ("t", "Tea", "99")], day[3]), ([("s", "Soup", "12"), tea], day[4]))]
    docs += [docs[0], ("r", day[2], "{not json"), ("r", day[5], json.dumps({"_id": "r"})), ("r", day[6], json.dumps({"menu": 5}))]
    odd = [{"_id": 5, "name": "x", "price": 1}, {"_id": "a", "name": None, "price": 1}, {"_id": "b", "name": "b", "price": -1}, 7, {"_id": "c", "name": "c", "price": 0}]
    docs += [("q", day[7], json.dumps({"menu": odd})), ("empty", day[0], json.dumps({"menu": []}))]
    found = menus.menu_periods(spark.createDataFrame(docs, S.DOCUMENTS)).collect()
    assert {(r.restaurant_id, r.product_id, int(r.product_price), r.active_from, r.active_to) for r in found} == {
        ("r", "s", 10, day[0], day[4]), ("r", "s", 12, day[4], END),
        ("r", "t", 3, day[0], day[1]), ("r", "t", 3, day[3], END), ("q", "c", 0, day[7], END)}
    assert len(found) == 5
