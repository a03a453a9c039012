"""Column functions: canonical JSON, strict and ISO times, exact money and tiers."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions.json_text import canonical_json, json_object
from larder.functions.money import money, round_ratio, tier_index, tier_value, trunc2
from larder.functions.times import calendar_parts, cut_to_seconds, parse_ts_iso, parse_ts_strict


def test_canonical_json_sorts_keys_unwraps_and_keeps_text(spark):
    doc = ('{"z": 1, "menu": [{"price": 150, "_id": {"$oid": "61cfa790fffff20000000001"}, "name": "Пирог"}],'
           ' "_id": {"$oid": "abc"}, "update_ts": {"$date": "2022-01-06T15:04:58.530Z"}, "n": null}')
    df = spark.createDataFrame([(doc,), ("not json {",)], "doc string")
    out = [r[0] for r in df.select(canonical_json("doc")).collect()]
    parsed = json.loads(out[0])
    assert parsed == {"z": 1, "menu": [{"price": 150, "_id": "61cfa790fffff20000000001", "name": "Пирог"}],
                      "_id": "abc", "update_ts": "2022-01-06 15:04:58", "n": None}
    assert list(parsed) == sorted(parsed) and list(parsed["menu"][0]) == sorted(parsed["menu"][0])
    assert "Пирог" in out[0]
    assert out[1] == "not json {"


def test_canonical_json_ignores_wrapper_text_inside_strings(spark):
    doc = json.dumps({"comment": '{"$oid": "x"}', "a": 1})
    out = spark.createDataFrame([(doc,)], "doc string").select(canonical_json("doc")).first()[0]
    assert json.loads(out) == {"a": 1, "comment": '{"$oid": "x"}'}


def test_json_object_keeps_nulls_and_sorts(spark):
    df = spark.createDataFrame([("c1", None)], "_id string, name string")
    assert df.select(json_object("name", "_id")).first()[0] == '{"_id":"c1","name":null}'


def test_strict_and_iso_times(spark):
    values = ["2022-01-01 10:00:00", "2022-01-01 10:00:00.5", "2022-13-01 10:00:00", "2022-01-01T10:00:00",
              "2023-06-01 00:20:00.250", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_ts_strict("s").alias("a"), parse_ts_iso("s").alias("b")).collect()
    assert [r.a for r in got] == [dt.datetime(2022, 1, 1, 10), None, None, None, None, None]
    assert [r.b for r in got] == [dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 1, 10, 0, 0, 500000), None,
                                  dt.datetime(2022, 1, 1, 10), dt.datetime(2023, 6, 1, 0, 20, 0, 250000), None]


def test_cut_to_seconds_and_calendar_parts(spark):
    df = spark.createDataFrame([("2022-05-31 23:50:07.999",)], "s string").select(parse_ts_iso("s").alias("t"))
    row = df.select(cut_to_seconds("t").alias("c"), *[c.alias(n) for n, c in calendar_parts("t").items()]).first()
    assert row.c == dt.datetime(2022, 5, 31, 23, 50, 7)
    assert (row.year, row.month, row.day, row.time, row.date) == (2022, 5, 31, "23:50:07", dt.date(2022, 5, 31))


def test_money_rounds_half_away_from_zero_and_truncates(spark):
    df = spark.createDataFrame([(Decimal("137.625"),), (Decimal("-0.005"),), (Decimal("489.2595"),)],
                               "x decimal(20,4)")
    got = df.select(money(F.col("x")).alias("m"), trunc2(F.col("x")).alias("t")).collect()
    assert [r.m for r in got] == [Decimal("137.63"), Decimal("-0.01"), Decimal("489.26")]
    assert [r.t for r in got] == [Decimal("137.62"), Decimal("0.00"), Decimal("489.25")]


def test_round_ratio_is_exact_at_halves(spark):
    cases = [(Decimal("979.00"), 200, Decimal("4.90")),   # 179 fives and 21 fours: 4.895
             (Decimal("13.00"), 3, Decimal("4.33")), (Decimal("9.00"), 2, Decimal("4.50")),
             (Decimal("-9.00"), 4, Decimal("-2.25")), (Decimal("1.00"), 8, Decimal("0.13"))]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s decimal(14,2), n bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [e for _, _, e in cases]


def test_tiers_compare_the_exact_mean(spark):
    cases = [(Decimal("49.00"), 10, 4),     # nine fives and a four: exactly 4.9, top tier
             (Decimal("979.00"), 200, 3),   # 4.895 shows as 4.90 but is below 4.9
             (Decimal("8.00"), 2, 2), (Decimal("7.98"), 2, 1), (Decimal("9.00"), 2, 3), (None, 0, 4)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s decimal(14,2), n bigint")
    out = df.select(tier_index(F.col("s"), F.col("n")).alias("t")).select(
        "t", tier_value(F.col("t"), "share").alias("share"), tier_value(F.col("t"), "minimum").alias("m")).collect()
    assert [r.t for r in out] == [e for _, _, e in cases]
    assert [(r.share, r.m) for r in out[:4]] == [(Decimal("0.10"), Decimal("200")), (Decimal("0.08"), Decimal("175")),
                                                 (Decimal("0.07"), Decimal("150")), (Decimal("0.05"), Decimal("100"))]
