"""Payload parsing: wrong types, text after the value, and one bad element among good ones."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from larder import schemas as S
from larder.functions.json_text import canonical_json
from larder.operators.payloads import parse_payload
from larder.plans import reports as R
from larder.streaming import jobs as ST


def parsed(spark, text, schema):
    row = parse_payload(spark.createDataFrame([(text,)], "t string"), "t", schema).first()
    return row["p_malformed"], row["p"] and row["p"].asDict(recursive=True)


@pytest.mark.parametrize("value", ["5", '{"z": 1}', "[1]", "null", "true"])
def test_text_fields_take_text_only(spark, value):
    malformed, p = parsed(spark, f'{{"_id": "a", "name": {value}, "login": "l"}}', S.USER_PAYLOAD)
    assert (malformed, p) == (False, {"_id": "a", "name": None, "login": "l"})


def test_a_bad_menu_item_leaves_the_rest(spark):
    # The prices are broken on purpose.
    text = '{"_id":"r","name":"n","update_ts":"2022-01-01 00:00:00","menu":[{"_id":"1","name":"x","price":"abc"},{"_id":"2","name":"y","price":12.5},{"_id":"3","name":"z","price":"12"}]}'
    malformed, p = parsed(spark, text, S.RESTAURANT_PAYLOAD)
    assert not malformed and p["name"] == "n"
    assert [m["price"] and float(m["price"]) for m in p["menu"]] == [None, 12.5, None]


def test_odd_fields_of_an_event_keep_its_lines(spark):
    text = '{"user_id":"u","order_id":"o","order_date":"d","product_payments":[{"product_id":"p","quantity":1.5,"price":3},{"quantity":2}]}'
    malformed, p = parsed(spark, text, S.SALES_EVENT)
    assert not malformed and p["user_id"] is None
    assert [(x["product_id"], x["quantity"]) for x in p["product_payments"]] == [("p", None), (None, 2)]


def test_an_element_that_is_no_object_leaves_the_others(spark):
    text = '{"user_id":1,"order_id":"o","order_date":"d","product_payments":[{"product_cost":5},7,null]}'
    malformed, p = parsed(spark, text, S.SALES_EVENT)
    assert not malformed and [x["product_cost"] and int(x["product_cost"]) for x in p["product_payments"]] == [5, None, None]


@pytest.mark.parametrize("text", ['{"_id":"a"}] junk', '{"_id":"a"}, 1] x', '{"_id": "a"', '{"_id": "a"} x', '{"_id": "a"}, {"_id": "b"}', "", None, "not json"])
def test_only_whole_json_counts(spark, text):
    assert parsed(spark, text, S.USER_PAYLOAD)[0] is True
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(canonical_json("t")).first()[0] == text


def test_streams_read_tables_stored_as_part_files(spark, small):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = spark.read.parquet(f"{small}/bonus_outbox.parquet")
    whole.repartition(3).write.parquet(os.path.join(landing, "bonus_outbox.parquet"))
    assert ST.stream_stage_outbox(spark, landing).count() == whole.count()
    shutil.copy(f"{small}/bonus_outbox.parquet", os.path.join(landing, "bonus_outbox-2.parquet"))
    assert ST.stream_stage_outbox(spark, landing).count() == whole.count()


def bonus_outbox(spark, *lines):
    """A landed folder with one bonus transaction of the given lines, made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = '{"user_id":1,"order_id":"o","order_date":"2022-02-02 10:00:00","product_payments":[%s]}' % ",".join(lines)
    data = spark.sql("SELECT 1L AS id, TIMESTAMP_NTZ '2022-02-02' AS event_ts, 'bonus_transaction' AS event_type").withColumn("event_value", F.lit(text))
    data.write.parquet(f"{folder}/bonus_outbox.parquet")
    return folder


def test_every_line_of_an_event_is_listed_and_checked(spark):
    whole = '{"product_id":"p","product_name":"n","price":1,"quantity":1.5,"product_cost":2,"bonus_payment":0,"bonus_grant":-1}'
    folder = bonus_outbox(spark, whole, "7", '{"product_cost":3.25}')
    lines = R.json_explode(spark, folder).orderBy("position").collect()
    assert [(r.position, r.product_id, r.quantity, r.product_cost and float(r.product_cost)) for r in lines] == [
        (0, "p", None, 2.0), (1, None, None, None), (2, None, None, 3.25)]
    broken = {r.position: r.violations for r in R.check_row_constraints(spark, folder).collect()}
    assert broken[0] == ["check:bonus_grant >= 0"]      # a quantity of 1.5 is there
    assert len(broken[1]) == 7 and "not_null:product_cost" not in broken[2] and len(broken[2]) == 6
