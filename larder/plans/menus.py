"""What each dish has been called and has cost, over all versions of its restaurant's menu."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import config as C
from larder import schemas as S
from larder.functions.json_text import whole_json
from larder.functions.times import ntz, parse_ts_iso
from larder.operators.merge import reduce_latest
from larder.operators.payloads import elements, member, read_as
from larder.sources.tables import read_source


def plain_id(value: Column) -> Column:
    """A document id as text: it is stored as text or as an ObjectId."""
    text = S.T.StringType()
    return F.coalesce(read_as(value, text), read_as(member(value, "$oid"), text))


def menu_periods(docs: DataFrame) -> DataFrame:
    """One row for each time that a dish kept its name and price: restaurant, dish, and from when to when.

    A version of a restaurant holds until its next one. Versions that are not JSON
    or have no menu are passed over. A dish without a text id, a text name and a
    price of at least 0 counts as not listed; of dishes with one id in a menu the
    first counts. A dish that leaves the menu and returns has two periods. The
    last version's dishes stay open (until 2099-12-31).
    """
    versions = docs.dropDuplicates(["object_id", "update_ts"]).withColumn("_menu", elements(member(whole_json(F.col("doc")), "menu")))
    versions = versions.where(F.col("_menu").isNotNull()).select("object_id", "update_ts", "_menu")
    # Versions are numbered without their menus, which would all go through one task for a busy restaurant.
    by_time = Window.partitionBy("object_id").orderBy("update_ts")
    numbered = versions.select("object_id", "update_ts").withColumns({
        "_version": F.row_number().over(by_time), "_until": F.lead("update_ts").over(by_time)})
    lines = versions.join(numbered, ["object_id", "update_ts"]).select(
        F.col("object_id").alias("restaurant_id"), "update_ts", "_version", "_until", F.posexplode("_menu").alias("_position", "_item"))
    items = lines.select(
        "restaurant_id", "update_ts", "_version", "_until", "_position", plain_id(member(F.col("_item"), "_id")).alias("product_id"),
        read_as(member(F.col("_item"), "name"), S.T.StringType()).alias("product_name"), read_as(member(F.col("_item"), "price"), S.WIDE).alias("price"))
    items = items.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & (F.col("price") >= 0))
    listed = items.groupBy("restaurant_id", "product_id", "_version", "update_ts", "_until").agg(
        F.min(F.struct("_position", "product_name", "price")).alias("_first"))
    listed = listed.select("restaurant_id", "product_id", "_version", "update_ts", "_until", "_first.product_name", "_first.price")

    history = Window.partitionBy("restaurant_id", "product_id").orderBy("_version")
    goes_on = ((F.lag("_version").over(history) == F.col("_version") - 1) & (F.lag("product_name").over(history) == F.col("product_name"))
               & (F.lag("price").over(history) == F.col("price")))
    starts = listed.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    periods = starts.withColumn("_period", F.sum("_starts").over(history)).groupBy("restaurant_id", "product_id", "_period").agg(
        F.first("product_name").alias("product_name"), F.first("price").cast(S.MONEY).alias("product_price"),
        F.min("update_ts").alias("active_from"), F.max_by(F.struct("_until"), "_version").alias("_last"))
    return periods.select("restaurant_id", "product_id", "product_name", "product_price", "active_from",
                          F.coalesce("_last._until", ntz(C.ACTIVE_TO)).alias("active_to"))


def menu_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name and price that each menu item has had, with the time it was in force."""
    return menu_periods(read_source(spark, source_dir, "restaurant_docs"))


def plain_time(value: Column) -> Column:
    """A time stored as text or as a wrapped date, fractions kept."""
    text = S.T.StringType()
    found = F.coalesce(read_as(value, text), read_as(member(value, "$date"), text))
    return parse_ts_iso(F.regexp_replace(found, "Z$", ""))


def charged_lines(docs: DataFrame) -> DataFrame:
    """Lines of closed orders, from each order's newest version: restaurant, dish, time, quantity and price charged.

    Lines without a whole-number quantity and a numeric price are left out.
    """
    latest = reduce_latest(docs.select("object_id", "update_ts", "doc"), "object_id", "update_ts")
    orders = latest.select("object_id", whole_json(F.col("doc")).alias("_order"))
    closed = orders.where(read_as(member(F.col("_order"), "final_status"), S.T.StringType()) == C.CLOSED_STATUS)
    lines = closed.select(
        F.col("object_id").alias("order_id"), plain_id(member(member(F.col("_order"), "restaurant"), "id")).alias("restaurant_id"),
        plain_time(member(F.col("_order"), "date")).alias("ordered_at"), F.explode(elements(member(F.col("_order"), "order_items"))).alias("_item"))
    return lines.select(
        "order_id", "restaurant_id", "ordered_at", plain_id(member(F.col("_item"), "id")).alias("product_id"),
        read_as(member(F.col("_item"), "quantity"), S.T.LongType()).alias("quantity"),
        read_as(member(F.col("_item"), "price"), S.WIDE).cast("decimal(20,4)").alias("price")).where("quantity IS NOT NULL AND price IS NOT NULL")


def sales_by_period(periods: DataFrame, lines: DataFrame) -> DataFrame:
    """For each period in which a dish kept its price, what was sold of it; all zero without sales.

    Lines are summed for each order, dish and price first, so that a dish in great
    demand is small when it meets its periods.
    """
    sold = lines.groupBy("restaurant_id", "product_id", "order_id", "ordered_at", "price").agg(F.sum("quantity").alias("quantity"))
    inside = (sold["restaurant_id"] == periods["restaurant_id"]) & (sold["product_id"] == periods["product_id"]) & (
        sold["ordered_at"] >= periods["active_from"]) & (sold["ordered_at"] < periods["active_to"])
    key = ["restaurant_id", "product_id", "active_from", "product_price"]
    met = periods.join(sold, inside, "left").select(*(periods[k] for k in key), "order_id", "price", "quantity")
    by_order = met.groupBy(*key, "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("sales"),
        F.sum(F.when(F.col("price") != F.col("product_price"), F.col("quantity"))).alias("other"))
    return by_order.groupBy(*key).agg(
        F.count("order_id").alias("orders_count"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(S.MONEY).alias("sales_sum"), F.coalesce(F.sum("other"), F.lit(0)).alias("other_price_units"))


def menu_price_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was sold of each dish while it kept its price, to see what a price change did to its sales."""
    return sales_by_period(menu_history(spark, source_dir), charged_lines(read_source(spark, source_dir, "order_docs")))


# The same history stated in DuckDB SQL, to compare with.
MENU_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT object_id, update_ts, CASE WHEN json_valid(doc) THEN doc::JSON END AS v FROM restaurant_docs),
v AS (SELECT object_id, update_ts, v, row_number() OVER w AS n, lead(update_ts) OVER w AS until
      FROM d WHERE json_type(v, '$.menu') = 'ARRAY' WINDOW w AS (PARTITION BY object_id ORDER BY update_ts)),
i AS (SELECT object_id, update_ts, n, until, unnest((v->'$.menu')::JSON[]) AS x, generate_subscripts((v->'$.menu')::JSON[], 1) AS p FROM v),
t AS (SELECT *, CASE WHEN json_type(x, '$._id') = 'VARCHAR' THEN x->>'_id' WHEN json_type(x, '$._id."$oid"') = 'VARCHAR' THEN x->>'$._id."$oid"' END AS item,
             CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN x->>'name' END AS name,
             CASE WHEN json_type(x, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (x->>'price')::DECIMAL(28, 10) END AS price FROM i),
f AS (SELECT * FROM t WHERE item IS NOT NULL AND name IS NOT NULL AND price >= 0
      QUALIFY row_number() OVER (PARTITION BY object_id, n, item ORDER BY p) = 1),
s AS (SELECT *, CASE WHEN lag(n) OVER h = n - 1 AND lag(name) OVER h = name AND lag(price) OVER h = price THEN 0 ELSE 1 END AS starts
      FROM f WINDOW h AS (PARTITION BY object_id, item ORDER BY n)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY object_id, item ORDER BY n) AS period FROM s)
SELECT object_id AS restaurant_id, item AS product_id, any_value(name) AS product_name, any_value(price)::DECIMAL(14, 2) AS product_price,
       min(update_ts) AS active_from, coalesce(CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END, TIMESTAMP '2099-12-31') AS active_to
FROM g GROUP BY object_id, item, period
"""

MENU_PRICE_EFFECT_SQL = f"""
WITH h AS ({MENU_HISTORY_SQL}),
o AS (SELECT object_id, arg_max(doc, update_ts)::JSON AS d FROM order_docs GROUP BY 1),
l AS (SELECT object_id, coalesce(d->>'$.restaurant.id."$oid"', d->>'$.restaurant.id') AS r,
             try_cast(replace(coalesce(d->>'$.date."$date"', d->>'date'), 'Z', '') AS TIMESTAMP) AS t, unnest((d->'$.order_items')::JSON[]) AS x
      FROM o WHERE d->>'final_status' = 'CLOSED'),
s AS (SELECT object_id, r, t, coalesce(x->>'$.id."$oid"', x->>'id') AS i, (x->>'quantity')::BIGINT AS q, (x->>'price')::DECIMAL(20, 4) AS p
      FROM l WHERE json_type(x, '$.quantity') IN ('UBIGINT', 'BIGINT') AND json_type(x, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT h.restaurant_id, h.product_id, h.active_from, h.product_price, count(DISTINCT s.object_id) AS orders_count, coalesce(sum(q), 0)::BIGINT AS units,
       coalesce(sum(q * p), 0)::DECIMAL(14, 2) AS sales_sum, coalesce(sum(q) FILTER (p <> h.product_price), 0)::BIGINT AS other_price_units
FROM h LEFT JOIN s ON s.r = h.restaurant_id AND s.i = h.product_id AND s.t >= h.active_from AND s.t < h.active_to
GROUP BY 1, 2, 3, 4
"""
