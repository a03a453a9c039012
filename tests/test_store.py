"""How the warehouse lays out its tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.plans.pipeline import fresh_warehouse


def test_several_tasks_find_work_in_one_large_file(spark):
    wh = fresh_warehouse(spark, "store")
    wh.append("texts", spark.range(0, 300_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("text")))
    held = wh.table("texts", "text string")
    rows = held.groupBy(F.spark_partition_id()).count().collect()
    assert len(held.inputFiles()) == 1 and len(rows) > 1 and sum(r["count"] for r in rows) == 300_000


def test_a_join_with_a_table_not_yet_written_is_left_out(spark):
    rows = spark.range(3)
    known = fresh_warehouse(spark, "store").table("ids", "id bigint")
    assert known.schema.simpleString() == "struct<id:bigint>" and known.count() == 0
    fresh = rows.join(known, "id", "left_anti")
    assert "Join" not in fresh._jdf.queryExecution().executedPlan().toString() and fresh.count() == 3
