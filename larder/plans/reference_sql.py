"""Independent DuckDB SQL stating what the model and mart jobs must return.

Each query runs over the landed source tables registered as views under their
own names. It computes a first load from empty state directly from the raw
documents (extended-JSON wrappers read in place), without the staging
envelopes, cursors or versioned folders the jobs use, so agreement is a real
check. Tier edges are compared as `sum < edge * count`, and rounded means use
integer arithmetic, so neither side depends on a float or a pre-rounded mean.
"""

from __future__ import annotations

_STRICT = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$'"


def _oid(doc: str, path: str) -> str:
    return f"coalesce(json_extract_string({doc}, '{path}.\"$oid\"'), json_extract_string({doc}, '{path}'))"


def _time_text(doc: str, path: str) -> str:
    wrapped = f"json_extract_string({doc}, '{path}.\"$date\"')"
    return f"CASE WHEN {wrapped} IS NOT NULL THEN replace(substr({wrapped}, 1, 19), 'T', ' ') " \
           f"ELSE json_extract_string({doc}, '{path}') END"


def _strict(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_STRICT}) THEN try_cast({text} AS TIMESTAMP) END"


# First load of the snowflake model, as common table expressions.
SNOWFLAKE_CTES = f"""
WITH
s_restaurants AS (
  SELECT object_id, arg_max(doc, update_ts) AS doc FROM restaurant_docs
  WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' GROUP BY object_id),
s_users AS (
  SELECT object_id, arg_max(doc, update_ts) AS doc FROM user_docs
  WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' GROUP BY object_id),
s_orders AS (
  SELECT object_id, arg_max(doc, update_ts) AS doc FROM order_docs
  WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' GROUP BY object_id),
r AS (
  SELECT object_id, doc, {_oid('doc', '$._id')} AS restaurant_id, json_extract_string(doc, '$.name') AS name,
         {_strict(_time_text('doc', '$.update_ts'))} AS active_from
  FROM s_restaurants WHERE json_valid(doc)),
dm_restaurants AS (
  SELECT row_number() OVER (ORDER BY restaurant_id) AS id, restaurant_id, name AS restaurant_name, active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM r WHERE restaurant_id IS NOT NULL AND name IS NOT NULL AND active_from IS NOT NULL),
menu AS (
  SELECT dr.id AS restaurant_id, r.active_from, t.i AS position,
         json_extract(r.doc, '$.menu[' || t.i || ']') AS item
  FROM r JOIN dm_restaurants dr ON dr.restaurant_id = r.restaurant_id,
       range(CAST(coalesce(json_array_length(r.doc, '$.menu'), 0) AS BIGINT)) AS t(i)),
menu_ok AS (
  SELECT restaurant_id, {_oid('item', '$._id')} AS product_id, json_extract_string(item, '$.name') AS product_name,
         CAST(CAST(json_extract_string(item, '$.price') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS product_price,
         active_from, position
  FROM menu),
dm_products AS (
  SELECT row_number() OVER (ORDER BY restaurant_id, product_id) AS id, restaurant_id, product_id, product_name,
         product_price, active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM menu_ok
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND product_price IS NOT NULL AND product_price >= 0
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY position) = 1),
o AS (
  SELECT object_id, doc, {_oid('doc', '$._id')} AS order_key, json_extract_string(doc, '$.final_status') AS status,
         {_time_text('doc', '$.date')} AS date_text, {_oid('doc', '$.restaurant.id')} AS rest_key,
         {_oid('doc', '$.user.id')} AS user_key
  FROM s_orders WHERE json_valid(doc)),
ts_ok AS (
  SELECT DISTINCT {_strict('date_text')} AS ts FROM o
  WHERE {_strict('date_text')} IS NOT NULL AND year({_strict('date_text')}) BETWEEN 2022 AND 2499),
dm_timestamps AS (
  SELECT row_number() OVER (ORDER BY ts) AS id, ts, CAST(year(ts) AS INTEGER) AS year,
         CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
         strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
  FROM ts_ok),
u AS (
  SELECT {_oid('doc', '$._id')} AS user_id, json_extract_string(doc, '$.name') AS user_name,
         json_extract_string(doc, '$.login') AS user_login
  FROM s_users WHERE json_valid(doc)),
dm_users AS (
  SELECT row_number() OVER (ORDER BY user_id) AS id, user_id, user_name, user_login FROM u
  WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND user_login IS NOT NULL),
o_ok AS (
  SELECT o.*,
         (SELECT min(id) FROM dm_restaurants d WHERE d.restaurant_id = o.rest_key) AS rid,
         (SELECT min(id) FROM dm_timestamps d WHERE d.ts = {_strict('o.date_text')}) AS tid,
         (SELECT min(id) FROM dm_users d WHERE d.user_id = o.user_key) AS uid
  FROM o
  WHERE order_key IS NOT NULL AND status IS NOT NULL AND date_text IS NOT NULL
    AND rest_key IS NOT NULL AND user_key IS NOT NULL),
dm_orders AS (
  SELECT row_number() OVER (ORDER BY order_key) AS id, uid AS user_id, rid AS restaurant_id, tid AS timestamp_id,
         order_key, status AS order_status
  FROM o_ok WHERE rid IS NOT NULL AND tid IS NOT NULL AND uid IS NOT NULL),
c_first AS (
  SELECT _id, name, fetched_at FROM courier_feed
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at) = 1),
dm_couriers AS (
  SELECT row_number() OVER (ORDER BY _id) AS id, _id AS courier_id, name AS courier_name,
         date_trunc('second', fetched_at) AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM c_first WHERE _id IS NOT NULL AND name IS NOT NULL),
ev AS (
  SELECT id, json_extract_string(event_value, '$.user_id') AS user_id,
         json_extract_string(event_value, '$.order_id') AS order_key,
         json_extract_string(event_value, '$.order_date') AS order_date,
         json_extract(event_value, '$.product_payments') AS pp
  FROM bonus_outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
ev_lines AS (
  SELECT ev.id, t.i AS position, json_extract(ev.pp, '$[' || t.i || ']') AS x
  FROM ev, range(CAST(CASE WHEN json_type(ev.pp) = 'ARRAY' THEN json_array_length(ev.pp) ELSE 0 END AS BIGINT)) AS t(i)),
line_vals AS (
  SELECT id, position, json_extract_string(x, '$.product_id') AS product_id,
         json_extract_string(x, '$.product_name') AS product_name,
         CAST(json_extract_string(x, '$.price') AS DECIMAL(38,10)) AS price,
         CAST(json_extract_string(x, '$.quantity') AS BIGINT) AS quantity,
         CAST(json_extract_string(x, '$.product_cost') AS DECIMAL(38,10)) AS cost,
         CAST(json_extract_string(x, '$.bonus_payment') AS DECIMAL(38,10)) AS paid,
         CAST(json_extract_string(x, '$.bonus_grant') AS DECIMAL(38,10)) AS granted
  FROM ev_lines),
bad_events AS (
  SELECT id FROM ev
  WHERE user_id IS NULL OR order_key IS NULL OR order_date IS NULL OR pp IS NULL OR json_type(pp) <> 'ARRAY'
     OR {_strict('order_date')} IS NULL
  UNION
  SELECT id FROM line_vals
  WHERE product_id IS NULL OR product_name IS NULL OR price IS NULL OR quantity IS NULL OR cost IS NULL
     OR paid IS NULL OR granted IS NULL OR price < 0 OR quantity < 0 OR cost < 0 OR paid < 0 OR granted < 0),
good_events AS (
  SELECT ev.id, (SELECT min(d.id) FROM dm_orders d WHERE d.order_key = ev.order_key) AS oid
  FROM ev WHERE id NOT IN (SELECT id FROM bad_events)),
good_lines AS (
  SELECT l.*, g.oid, (SELECT max(p.id) FROM dm_products p WHERE p.product_id = l.product_id) AS pid
  FROM line_vals l JOIN good_events g ON g.id = l.id),
loadable AS (
  SELECT id FROM good_events WHERE oid IS NOT NULL AND id NOT IN (SELECT id FROM good_lines WHERE pid IS NULL)),
fct_product_sales AS (
  SELECT row_number() OVER (ORDER BY id, position) AS id, pid AS product_id, oid AS order_id,
         CAST(quantity AS INTEGER) AS count, CAST(price AS DECIMAL(14,2)) AS price,
         CAST(cost AS DECIMAL(14,2)) AS total_sum, CAST(paid AS DECIMAL(14,2)) AS bonus_payment,
         CAST(granted AS DECIMAL(14,2)) AS bonus_grant, id AS event_id, position
  FROM good_lines WHERE id IN (SELECT id FROM loadable)),
dl AS (
  SELECT * FROM delivery_feed
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1),
dl_ok AS (
  SELECT dl.*, CASE WHEN regexp_matches(delivery_ts, {_ISO}) THEN try_cast(delivery_ts AS TIMESTAMP) END AS ts
  FROM dl),
dm_deliveries AS (
  SELECT row_number() OVER (ORDER BY delivery_id) AS id, delivery_id AS delivery_key, c.cid AS courier_id,
         ts AS delivery_ts, od.oid AS order_id, address, CAST(rate AS DECIMAL(14,2)) AS rate, sum, tip_sum
  FROM dl_ok
  JOIN (SELECT courier_id, min(id) AS cid FROM dm_couriers GROUP BY courier_id) c ON c.courier_id = dl_ok.courier_id
  JOIN (SELECT order_key, min(id) AS oid FROM dm_orders GROUP BY order_key) od ON od.order_key = dl_ok.order_id
  WHERE delivery_id IS NOT NULL AND dl_ok.order_id IS NOT NULL AND dl_ok.courier_id IS NOT NULL AND ts IS NOT NULL
    AND address IS NOT NULL AND rate IS NOT NULL AND sum IS NOT NULL AND tip_sum IS NOT NULL),
sales_lines AS (
  SELECT f.*, o.restaurant_id AS rid, t.date AS settlement_date
  FROM fct_product_sales f JOIN dm_orders o ON o.id = f.order_id JOIN dm_timestamps t ON t.id = o.timestamp_id
  WHERE o.order_status = 'CLOSED'),
delivery_months AS (
  SELECT d.*, t.year AS settlement_year, t.month AS settlement_month
  FROM dm_deliveries d JOIN dm_orders o ON o.id = d.order_id JOIN dm_timestamps t ON t.id = o.timestamp_id),
month_stats AS (
  SELECT courier_id AS cid, settlement_year, settlement_month, count(*) AS n, sum(sum) AS total,
         sum(rate) AS rs, count(rate) AS rc, sum(tip_sum) AS tips
  FROM delivery_months GROUP BY ALL),
month_tier AS (
  SELECT *, CASE WHEN rs < 4 * rc THEN 1 WHEN rs < 4.5 * rc THEN 2 WHEN rs < 4.9 * rc THEN 3 ELSE 4 END AS tier,
         CAST((CAST(rs * 200 AS HUGEINT) + rc) // (2 * rc) AS DECIMAL(18,0)) * 0.01 AS rate_avg_exact
  FROM month_stats),
tier_terms AS (
  SELECT * FROM (VALUES (1, 0.05, 100.00), (2, 0.07, 150.00), (3, 0.08, 175.00), (4, 0.10, 200.00))
  AS v(tier, share, minimum)),
priced AS (
  SELECT d.*, m.tier, tt.share, tt.minimum, greatest(d.sum * tt.share, tt.minimum) AS payout
  FROM delivery_months d
  JOIN month_tier m ON m.cid = d.courier_id AND m.settlement_year = d.settlement_year
                   AND m.settlement_month = d.settlement_month
  JOIN tier_terms tt ON tt.tier = m.tier),
ledger_base AS (
  SELECT m.cid, c.courier_id, c.courier_name, m.settlement_year, m.settlement_month, m.n, m.total, m.tips,
         m.rate_avg_exact, (SELECT sum(p.payout) FROM priced p WHERE p.courier_id = m.cid
            AND p.settlement_year = m.settlement_year AND p.settlement_month = m.settlement_month) AS paid
  FROM month_tier m JOIN dm_couriers c ON c.id = m.cid)
"""

_SETTLEMENT_MEASURES = """
       CAST(sum(total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum"""

_NON_NEGATIVE_SETTLEMENT = """
WHERE orders_count >= 0 AND orders_total_sum >= 0 AND orders_bonus_payment_sum >= 0
  AND orders_bonus_granted_sum >= 0 AND order_processing_fee >= 0 AND restaurant_reward_sum >= 0"""


def _settlement(restaurant_id: str, count: str) -> str:
    return SNOWFLAKE_CTES + f"""
SELECT * FROM (
  SELECT {restaurant_id} AS restaurant_id, r.restaurant_name, s.settlement_date,
         CAST({count} AS BIGINT) AS orders_count, {_SETTLEMENT_MEASURES}
  FROM sales_lines s JOIN dm_restaurants r ON r.id = s.rid
  GROUP BY r.id, r.restaurant_id, r.restaurant_name, s.settlement_date)
{_NON_NEGATIVE_SETTLEMENT}
"""


RESTAURANT_SETTLEMENT_SQL = _settlement("CAST(r.id AS VARCHAR)", "sum(count)")
SETTLEMENT_ORDER_COUNT_SQL = _settlement("CAST(r.id AS VARCHAR)", "count(DISTINCT order_id)")
SETTLEMENT_NATURAL_KEY_SQL = _settlement("r.restaurant_id", "sum(count)")


def _ledger(reward: str) -> str:
    return SNOWFLAKE_CTES + f"""
SELECT courier_id, courier_name, CAST(settlement_year AS INTEGER) AS settlement_year,
       CAST(settlement_month AS INTEGER) AS settlement_month, CAST(n AS BIGINT) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum, CAST(rate_avg_exact AS DECIMAL(14,2)) AS rate_avg,
       CAST(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(paid AS DECIMAL(14,2)) AS courier_order_sum, CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       {reward} AS courier_reward_sum
FROM ledger_base
"""


COURIER_LEDGER_SQL = _ledger("CAST(paid + tips * 0.95 AS DECIMAL(14,2))")
COURIER_LEDGER_GROSS_COMMISSION_SQL = _ledger(
    "CAST(CAST(trunc((paid + tips) * 0.95 * 100) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))")

COURIER_MONTH_TIER_SQL = SNOWFLAKE_CTES + """
SELECT c.courier_id, CAST(m.settlement_year AS INTEGER) AS settlement_year,
       CAST(m.settlement_month AS INTEGER) AS settlement_month, CAST(m.n AS BIGINT) AS ratings,
       CAST(m.rs AS DECIMAL(14,2)) AS rate_sum, CAST(m.rate_avg_exact AS DECIMAL(14,2)) AS rate_avg,
       CAST(m.tier AS INTEGER) AS tier
FROM month_tier m JOIN dm_couriers c ON c.id = m.cid
"""

DELIVERY_PAYOUTS_SQL = SNOWFLAKE_CTES + """
SELECT p.delivery_key, c.courier_id, CAST(p.settlement_year AS INTEGER) AS settlement_year,
       CAST(p.settlement_month AS INTEGER) AS settlement_month, CAST(p.share AS DECIMAL(3,2)) AS share,
       CAST(p.minimum AS DECIMAL(14,2)) AS minimum, CAST(p.payout AS DECIMAL(14,2)) AS payout
FROM priced p JOIN dm_couriers c ON c.id = p.courier_id
"""

DDS_USERS_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_users"
DDS_RESTAURANTS_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_restaurants"
DDS_PRODUCTS_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_products"
DDS_TIMESTAMPS_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_timestamps"
DDS_COURIERS_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_couriers"
DDS_ORDERS_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_orders"
DDS_PRODUCT_SALES_SQL = SNOWFLAKE_CTES + (
    "SELECT id, product_id, order_id, count, price, total_sum, bonus_payment, bonus_grant FROM fct_product_sales")
DDS_DELIVERIES_SQL = SNOWFLAKE_CTES + "SELECT * FROM dm_deliveries"


# ---------------------------------------------------------------- staging and source-level reports
STAGED_OUTBOX_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox"
STAGED_BONUS_USERS_SQL = "SELECT id, order_user_id FROM bonus_users"
STAGED_RANKS_SQL = "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks WHERE bonus_percent >= 0"

USER_VERSIONS_AFTER_MARCH_SQL = """
SELECT object_id, update_ts, doc FROM user_docs WHERE update_ts > TIMESTAMP '2022-03-01 00:00:00'
"""

THIRD_OUTBOX_BATCH_SQL = """
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
WHERE id IN (SELECT id FROM bonus_outbox ORDER BY id LIMIT 1000 OFFSET 2000)
"""

TYPED_EVENTS_PAST_CURSOR_SQL = """
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
WHERE event_type = 'bonus_transaction' AND id > (SELECT min(id) + 100 FROM bonus_outbox)
"""

NEXT_ORDER_BATCH_SQL = """
WITH past AS (SELECT * FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'),
edge AS (SELECT max(update_ts) AS b FROM (SELECT update_ts FROM past ORDER BY update_ts LIMIT 1000))
SELECT object_id, update_ts, doc FROM past WHERE update_ts <= (SELECT b FROM edge)
"""

COLLECTION_HIGH_WATER_MARKS_SQL = """
WITH docs AS (
  SELECT 'restaurant_docs' AS collection, update_ts FROM restaurant_docs
  UNION ALL SELECT 'user_docs', update_ts FROM user_docs
  UNION ALL SELECT 'order_docs', update_ts FROM order_docs),
names AS (SELECT * FROM (VALUES ('restaurant_docs'), ('user_docs'), ('order_docs')) AS v(collection))
SELECT n.collection,
       coalesce(max(d.update_ts), TIMESTAMP '2022-06-30 12:00:00') AS next_cursor,
       CAST(count(d.update_ts) AS BIGINT) AS rows_read
FROM names n LEFT JOIN docs d ON d.collection = n.collection AND d.update_ts > TIMESTAMP '2022-06-30 12:00:00'
GROUP BY n.collection
"""

_SALES_LINES = """
WITH ev AS (
  SELECT id, json_extract(event_value, '$.product_payments') AS pp FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
lines AS (
  SELECT ev.id AS event_id, CAST(t.i AS INTEGER) AS position, json_extract(ev.pp, '$[' || t.i || ']') AS x
  FROM ev, range(CAST(CASE WHEN json_type(ev.pp) = 'ARRAY' THEN json_array_length(ev.pp) ELSE 0 END AS BIGINT)) AS t(i))
"""

SALES_LINES_SQL = _SALES_LINES + """
SELECT event_id, position, json_extract_string(x, '$.product_id') AS product_id,
       CAST(json_extract_string(x, '$.quantity') AS INTEGER) AS quantity,
       CAST(CAST(json_extract_string(x, '$.product_cost') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS product_cost
FROM lines
"""

_LINE_FIELDS = ("product_id", "product_name", "price", "quantity", "product_cost", "bonus_payment", "bonus_grant")
_NON_NEGATIVE = ("price", "quantity", "product_cost", "bonus_payment", "bonus_grant")
_RULES = ", ".join(
    [f"CASE WHEN json_extract_string(x, '$.{f}') IS NULL THEN 'not_null:{f}' END" for f in _LINE_FIELDS]
    + [f"CASE WHEN CAST(json_extract_string(x, '$.{f}') AS DECIMAL(38,10)) < 0 THEN 'check:{f} >= 0' END"
       for f in _NON_NEGATIVE])

SALES_LINE_VIOLATIONS_SQL = _SALES_LINES + f"""
SELECT * FROM (
  SELECT event_id, position, list_sort(list_filter([{_RULES}], lambda v: v IS NOT NULL)) AS violations FROM lines)
WHERE len(violations) > 0
"""

DELIVERY_KEY_VIOLATIONS_SQL = """
SELECT DISTINCT 'pk' AS "constraint", delivery_id FROM delivery_feed
GROUP BY fetched_at, delivery_id HAVING count(*) > 1
UNION
SELECT 'fk_order', delivery_id FROM delivery_feed WHERE order_id NOT IN (SELECT object_id FROM order_docs)
UNION
SELECT 'fk_courier', delivery_id FROM delivery_feed WHERE courier_id NOT IN (SELECT _id FROM courier_feed)
"""

LATE_DELIVERIES_SQL = f"""
WITH feed AS (
  SELECT *, CASE WHEN regexp_matches(delivery_ts, {_ISO}) THEN try_cast(delivery_ts AS TIMESTAMP) END AS t
  FROM delivery_feed),
first AS (
  SELECT delivery_id, fetched_at AS first_fetched_at, t AS delivery_ts FROM feed
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at) = 1)
SELECT f.delivery_id, f.delivery_ts, f.first_fetched_at, c.cursor_then
FROM first f
JOIN (SELECT a.fetched_at, (SELECT max(t) FROM feed b WHERE b.fetched_at < a.fetched_at) AS cursor_then
      FROM (SELECT DISTINCT fetched_at FROM feed) a) c ON c.fetched_at = f.first_fetched_at
WHERE f.delivery_ts < c.cursor_then
"""

ORDER_DELIVERY_ISSUES_SQL = """
WITH latest AS (
  SELECT object_id, arg_max(doc, update_ts) AS doc FROM order_docs GROUP BY object_id),
orders AS (
  SELECT object_id AS order_id,
         CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.final_status') END AS status FROM latest),
feed AS (SELECT DISTINCT delivery_id, order_id FROM delivery_feed)
SELECT 'closed_without_delivery' AS issue, order_id AS record_id FROM orders
WHERE status = 'CLOSED' AND order_id NOT IN (SELECT order_id FROM feed)
UNION
SELECT 'delivery_of_unclosed', f.delivery_id FROM feed f JOIN orders o ON o.order_id = f.order_id
WHERE o.status IS DISTINCT FROM 'CLOSED'
UNION
SELECT 'delivery_without_order', delivery_id FROM feed WHERE order_id NOT IN (SELECT order_id FROM orders)
"""

DELIVERY_UPSERT_SQL = """
WITH target AS (
  SELECT * FROM delivery_feed WHERE fetched_at < TIMESTAMP '2023-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1),
batch AS (
  SELECT * FROM delivery_feed WHERE fetched_at >= TIMESTAMP '2023-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1)
SELECT * FROM batch
UNION ALL
SELECT * FROM target WHERE delivery_id NOT IN (SELECT delivery_id FROM batch)
"""

FIRST_USER_VERSIONS_SQL = """
SELECT object_id, update_ts, doc FROM user_docs
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts) = 1
"""

USER_IDS_IN_TWO_LOADS_SQL = """
WITH firsts AS (SELECT object_id, min(update_ts) AS first_ts FROM user_docs GROUP BY object_id),
load1 AS (
  SELECT object_id, row_number() OVER (ORDER BY object_id) AS id FROM firsts
  WHERE first_ts < TIMESTAMP '2022-07-01 00:00:00'),
load2 AS (
  SELECT object_id, (SELECT count(*) FROM load1) + row_number() OVER (ORDER BY object_id) AS id FROM firsts
  WHERE first_ts >= TIMESTAMP '2022-07-01 00:00:00')
SELECT object_id AS user_id, CAST(id AS BIGINT) AS id, 1 AS load FROM load1
UNION ALL
SELECT object_id, CAST(id AS BIGINT), 2 FROM load2
"""

OUTBOX_ABOVE_MEDIAN_SQL = """
WITH ranked AS (SELECT id, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM bonus_outbox)
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
WHERE id > (SELECT id FROM ranked WHERE rn = (n + 1) // 2)
"""

STAGING_CURSORS_SQL = f"""
SELECT 'bonus_system_ranks_origin_to_stg_workflow' AS workflow_key, 'last_loaded_id' AS cursor_name,
       CAST(coalesce(max(id), -1) AS VARCHAR) AS cursor_value FROM bonus_ranks
UNION ALL SELECT 'bonus_system_users_origin_to_stg_workflow', 'last_loaded_id', CAST(coalesce(max(id), -1) AS VARCHAR)
FROM bonus_users
UNION ALL SELECT 'bonus_system_outbox_origin_to_stg_workflow', 'last_loaded_id', CAST(coalesce(max(id), -1) AS VARCHAR)
FROM bonus_outbox
UNION ALL SELECT 'ordersystem_restaurants_origin_to_stg_workflow', 'last_loaded_ts',
       strftime(greatest(coalesce(max(update_ts), TIMESTAMP '2022-01-01'), TIMESTAMP '2022-01-01'), '%Y-%m-%d %H:%M:%S.%f')
FROM restaurant_docs
UNION ALL SELECT 'ordersystem_users_origin_to_stg_workflow', 'last_loaded_ts',
       strftime(greatest(coalesce(max(update_ts), TIMESTAMP '2022-01-01'), TIMESTAMP '2022-01-01'), '%Y-%m-%d %H:%M:%S.%f')
FROM user_docs
UNION ALL SELECT 'ordersystem_orders_origin_to_stg_workflow', 'last_loaded_ts',
       strftime(greatest(coalesce(max(update_ts), TIMESTAMP '2022-01-01'), TIMESTAMP '2022-01-01'), '%Y-%m-%d %H:%M:%S.%f')
FROM order_docs
UNION ALL SELECT 'api_deliveries_origin_to_stg_workflow', 'last_loaded_ts',
       strftime(greatest(coalesce(max(CASE WHEN regexp_matches(delivery_ts, {_ISO})
                THEN try_cast(delivery_ts AS TIMESTAMP) END), TIMESTAMP '2022-01-01'), TIMESTAMP '2022-01-01'),
                '%Y-%m-%d %H:%M:%S.%f')
FROM delivery_feed
"""

LATEST_COURIER_SNAPSHOT_SQL = """
SELECT _id, name FROM courier_feed WHERE fetched_at = (SELECT max(fetched_at) FROM courier_feed)
"""

DELIVERIES_SINCE_JUNE_SQL = """
SELECT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum FROM delivery_feed
WHERE try_cast(delivery_ts AS TIMESTAMP) >= TIMESTAMP '2023-06-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1
"""

STREAMED_FACTS_SQL = SNOWFLAKE_CTES + """
SELECT f.event_id, CAST(f.position AS INTEGER) AS position, p.product_id AS product_key, o.order_key, f.count,
       f.price, f.total_sum, f.bonus_payment, f.bonus_grant
FROM fct_product_sales f JOIN dm_products p ON p.id = f.product_id JOIN dm_orders o ON o.id = f.order_id
"""


# ---- analyst views
JOIN_SALES_SNOWFLAKE_SQL = SNOWFLAKE_CTES + """
SELECT f.id, o.order_key, o.order_status, r.restaurant_id, r.restaurant_name, t.date, p.product_id,
       p.product_name, f.count, f.price, f.total_sum, f.bonus_payment, f.bonus_grant
FROM fct_product_sales f JOIN dm_orders o ON o.id = f.order_id JOIN dm_timestamps t ON t.id = o.timestamp_id
JOIN dm_restaurants r ON r.id = o.restaurant_id JOIN dm_products p ON p.id = f.product_id
"""

JOIN_DELIVERIES_SNOWFLAKE_SQL = SNOWFLAKE_CTES + """
SELECT d.id, d.delivery_key, c.courier_id, c.courier_name, o.order_key, o.order_status,
       CAST(t.year AS INTEGER) AS settlement_year, CAST(t.month AS INTEGER) AS settlement_month,
       d.delivery_ts, d.rate, d.sum, d.tip_sum
FROM dm_deliveries d JOIN dm_orders o ON o.id = d.order_id JOIN dm_timestamps t ON t.id = o.timestamp_id
JOIN dm_couriers c ON c.id = d.courier_id
"""

AGG_DAILY_SALES_SQL = SNOWFLAKE_CTES + """
SELECT r.restaurant_id, r.restaurant_name, s.settlement_date AS date, CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders,
       CAST(sum(s.count) AS BIGINT) AS units, sum(s.total_sum) AS total_sum, sum(s.bonus_payment) AS bonus_payment,
       sum(s.bonus_grant) AS bonus_grant
FROM sales_lines s JOIN dm_restaurants r ON r.id = s.rid
GROUP BY r.id, r.restaurant_id, r.restaurant_name, s.settlement_date
"""

LOOKUP_LAST_WINS_SQL = SNOWFLAKE_CTES + """
SELECT p.product_id, CAST(g.listings AS BIGINT) AS listings, p.id AS resolved_id, r.restaurant_id,
       p.product_name, p.product_price
FROM (SELECT product_id, count(*) AS listings, max(id) AS top FROM dm_products GROUP BY product_id) g
JOIN dm_products p ON p.id = g.top JOIN dm_restaurants r ON r.id = p.restaurant_id
"""

FILTER_CLOSED_ORDERS_SQL = SNOWFLAKE_CTES + """
SELECT o.order_key, r.restaurant_id, u.user_id, t.ts AS order_ts
FROM dm_orders o JOIN dm_timestamps t ON t.id = o.timestamp_id JOIN dm_restaurants r ON r.id = o.restaurant_id
JOIN dm_users u ON u.id = o.user_id
WHERE o.order_status = 'CLOSED'
"""
