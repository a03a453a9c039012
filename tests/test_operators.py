"""Generic operators: surrogate keys, merges, cursors, lookups and constraints."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.keys import (
    all_resolved_per_group, append_surrogate_keys, join_side, lookup_surrogate, restrict_to_keys,
)
from larder.operators.merge import merge_insert_if_absent, merge_update_measures, merge_upsert, reduce_latest
from larder.operators.quality import check_rule, duplicate_keys, not_null_rule, orphans, violations
from larder.operators.watermark import high_water_marks, next_cursor
from larder.sources.cursors import bounded_batch, read_in_batches, scan_typed_events

from frames import rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="abcxyz09", min_size=1, max_size=6), unique=True, max_size=60),
       st.integers(min_value=0, max_value=50))
def test_surrogate_keys_equal_row_number(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = {r.k: r.id for r in append_surrogate_keys(df, ["k"], start).collect()}
    want = {r.k: r.rn + start for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("rn")).collect()}
    assert got == want


def test_surrogate_keys_over_several_columns_with_nulls(spark):
    data = [(g, k) for g in (None, 1, 2, 3) for k in (None, "a", "b", "c", "d", "e", "f", "g", "h", "i", "j")]
    df = spark.createDataFrame(data, "g int, k string").repartition(6)
    got = {(r.g, r.k): r.id for r in append_surrogate_keys(df, ["g", "k"], 100).collect()}
    order = Window.orderBy(F.col("g").asc_nulls_first(), F.col("k").asc_nulls_first())
    want = {(r.g, r.k): r.rn + 100 for r in df.select("g", "k", F.row_number().over(order).alias("rn")).collect()}
    assert got == want and len(got) == len(data)


def test_numbering_is_dense_and_ordered_over_many_tasks(spark):
    rows_in = spark.range(20_000).repartition(8).select((F.col("id") * 7 % 20_011).alias("k"))
    numbered = append_surrogate_keys(rows_in, ["k"])
    assert numbered.where("id > 0").agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (1, 20_000, 20_000)
    assert numbered.join(numbered.select(F.col("k").alias("k2"), (F.col("id") + 1).alias("id")), "id").where("k <= k2").isEmpty()


def test_a_hot_key_is_split_in_a_lookup(spark):
    """Most rows ask for one key; Spark must be free to share them out."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = spark.range(0, 60_000, 1, 8).select(
            F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(7)).cast("string").alias("pk"), F.uuid().alias("filler"))
        dim = spark.range(60_000).select(F.col("id"), F.col("id").cast("string").alias("k"))
        found = lookup_surrogate(facts, dim, "pk", "k", "found")
        assert found.select(F.sum("found"), F.count("filler")).first()[1] == 60_000
        rows_out = found.where(F.length("filler") > 0)
        rows_out.collect()
        assert "skew=true" in rows_out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_upsert_last_wins_nulls_overwrite_ids_kept(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 4)], "id long, k string, rate int")
    batch = spark.createDataFrame([("b", None), ("c", 3)], "k string, rate int")
    out = rows(merge_upsert(target, batch, "k", id_col="id"), "k")
    assert out == [{"id": 1, "k": "a", "rate": 5}, {"id": 2, "k": "b", "rate": None}, {"id": 3, "k": "c", "rate": 3}]


def test_reduce_latest_keeps_newest_version(spark):
    df = spark.createDataFrame([("x", 1, "old"), ("x", 3, "new"), ("y", 2, "only"), ("x", 2, "mid")],
                               "k string, ts int, v string")
    assert rows(reduce_latest(df, "k", "ts"), "k") == [{"k": "x", "ts": 3, "v": "new"}, {"k": "y", "ts": 2, "v": "only"}]


def test_insert_if_absent_first_wins_and_replay_adds_nothing(spark):
    target = spark.createDataFrame([(1, "a", "first")], "id long, k string, v string")
    batch = spark.createDataFrame([("a", "second"), ("b", "new")], "k string, v string")
    fresh = merge_insert_if_absent(target, batch, "k", id_col="id")
    assert rows(fresh) == [{"k": "b", "v": "new", "id": 2}]
    assert merge_insert_if_absent(target.unionByName(fresh.select(*target.columns)), batch, "k").count() == 0


def test_update_measures_keeps_name_and_rows(spark):
    target = spark.createDataFrame([(1, "r1", "old", 10), (2, "r2", "old", 20)], "id long, k string, name string, m int")
    result = spark.createDataFrame([("r2", "new", 25), ("r3", "new", 30)], "k string, name string, m int")
    out = rows(merge_update_measures(target, result, ["k"], ["m"]), "k")
    assert out == [{"id": 1, "k": "r1", "name": "old", "m": 10}, {"id": 2, "k": "r2", "name": "old", "m": 25},
                   {"id": 3, "k": "r3", "name": "new", "m": 30}]


def test_bounded_batch_keeps_ties_at_the_edge(spark):
    t0 = dt.datetime(2022, 1, 1)
    times = [t0, t0 + dt.timedelta(seconds=5), t0 + dt.timedelta(seconds=5), t0 + dt.timedelta(seconds=5),
             t0 + dt.timedelta(seconds=9)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, ts timestamp_ntz")
    got = sorted(r.i for r in bounded_batch(df, "ts", t0, 2).collect())
    assert got == [1, 2, 3]          # the cursor row is excluded; three tied rows all load
    assert bounded_batch(df, "ts", t0 + dt.timedelta(seconds=9), 2).count() == 0
    assert bounded_batch(df, "ts", t0, None).count() == 4


def test_id_cursor_calls_and_typed_scan(spark):
    df = spark.createDataFrame([(i, "bonus_transaction" if i % 2 else "user_rank") for i in range(1, 26)],
                               "id long, event_type string")
    third = sorted(r.id for r in read_in_batches(df, "id", 10, calls=3).collect())
    assert third == list(range(21, 26))
    assert read_in_batches(df, "id", 10, calls=4).count() == 0
    assert sorted(r.id for r in scan_typed_events(df, "bonus_transaction", 20).collect()) == [21, 23, 25]


def test_high_water_marks(spark):
    t = dt.datetime(2022, 6, 30, 12)
    df = spark.createDataFrame([("a", t), ("a", t + dt.timedelta(1)), ("a", t + dt.timedelta(1)), ("b", t)],
                               "c string, ts timestamp_ntz")
    got = {r.c: (r.next_cursor, r.rows_read) for r in high_water_marks(df, "c", "ts", F.lit(t)).collect()}
    assert got == {"a": (t + dt.timedelta(1), 2)}
    assert next_cursor(5, None) == 5 and next_cursor(5, 9) == 9


def test_lookups_do_not_fan_out(spark):
    facts = spark.createDataFrame([("p1",), ("p9",)], "pk string")
    dim = spark.createDataFrame([(1, "p1"), (4, "p1"), (2, "p2")], "id long, product_id string")
    got = {r.pk: r.pid for r in lookup_surrogate(facts, dim, "pk", "product_id", "pid", pick="max").collect()}
    assert got == {"p1": 4, "p9": None}


def test_one_miss_rejects_the_group(spark):
    df = spark.createDataFrame([(1, True), (1, False), (2, True)], "e int, ok boolean")
    got = {(r.e, r.all) for r in df.select("e", all_resolved_per_group(F.col("ok"), ["e"]).alias("all")).collect()}
    assert got == {(1, False), (2, True)}


def test_row_rules_and_key_constraints(spark):
    df = spark.createDataFrame([(1, None, -2), (2, "p", 3), (3, "q", None)], "k int, name string, qty int")
    rules = [not_null_rule("name", "not_null:name"), not_null_rule("qty", "not_null:qty"),
             check_rule(F.col("qty") >= 0, "check:qty >= 0")]
    got = {r.k: r.v for r in df.select("k", violations(rules).alias("v")).collect()}
    assert got == {1: ["check:qty >= 0", "not_null:name"], 2: [], 3: ["not_null:qty"]}
    dup = spark.createDataFrame([(1, "d"), (1, "d"), (2, "d")], "f int, k string")
    assert rows(duplicate_keys(dup, ["f", "k"])) == [{"f": 1, "k": "d"}]
    parents = spark.createDataFrame([("o1",)], "id string")
    child = spark.createDataFrame([("d1", "o1"), ("d2", "o2")], "k string, order_id string")
    assert [r.k for r in orphans(child, parents, "order_id", "id").collect()] == ["d2"]


def test_large_batches_of_keys_do_not_pass_through_the_driver(spark):
    big = spark.range(10).withColumnRenamed("id", "k")
    assert restrict_to_keys(big, big, ["k"], 200_000) is big
    assert restrict_to_keys(big, big.where("k < 3"), ["k"], 3).count() == 3


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_what_is_known_to_be_small_is_broadcast(spark):
    target, batch = (spark.range(n).withColumn("name", F.lit("a")) for n in (5, 9))
    assert "Broadcast" not in plan_of(merge_insert_if_absent(target, batch, "id"))
    assert "Broadcast" not in plan_of(merge_upsert(target, batch, "id"))
    assert "Broadcast" in plan_of(merge_insert_if_absent(target, batch, "id", batch_rows=9))
    assert "Broadcast" not in plan_of(batch.join(join_side(target, 10_001), "id"))
    assert "Broadcast" in plan_of(batch.join(join_side(target, 5), "id"))
