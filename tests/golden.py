"""A small hand-made warehouse whose marts are worked out by hand.

Names, logins, addresses and ids are made up for the test. Users u1, u2 (u9
arrives late); couriers c1-c3; restaurant r1 sells p1 (100.00) and p2
(250.50), r2 sells p3 (400.00).
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from larder import schemas as S
from larder.sources.tables import Sources

T0 = dt.datetime(2022, 1, 2, 0, 0, 0)


def _date(t: dt.datetime) -> dict:
    return {"$date": t.strftime("%Y-%m-%dT%H:%M:%S.000Z")}


def restaurant(rid, name, menu, ts=T0):
    doc = {"_id": {"$oid": rid}, "name": name, "update_ts": _date(ts),
           "menu": [{"_id": {"$oid": p}, "name": n, "price": float(pr), "category": "x"} for p, n, pr in menu]}
    return (rid, ts, json.dumps(doc, ensure_ascii=False))


def user(uid, ts=T0):
    return (uid, ts, json.dumps({"_id": {"$oid": uid}, "name": f"Name {uid}", "login": uid, "update_ts": _date(ts)}))


def order(oid, rid, uid, when, status, ts=None):
    ts = ts or when
    doc = {"_id": {"$oid": oid}, "date": _date(when), "final_status": status, "restaurant": {"id": {"$oid": rid}},
           "user": {"id": {"$oid": uid}}, "update_ts": _date(ts), "order_items": []}
    return (oid, ts, json.dumps(doc))


def event(eid, order_id, when, lines, kind="bonus_transaction"):
    payments = [{"product_id": p, "product_name": p.upper(), "price": float(c) / q, "quantity": q,
                 "product_cost": float(c), "bonus_payment": float(bp), "bonus_grant": float(bg)}
                for p, q, c, bp, bg in lines]
    value = {"user_id": 1, "order_id": order_id, "order_date": when.strftime("%Y-%m-%d %H:%M:%S"),
             "product_payments": payments}
    return (eid, when, kind, json.dumps(value))


def delivery(did, cid, oid, order_ts, delivery_ts, rate, amount, tip, fetched):
    return (oid, order_ts.strftime("%Y-%m-%d %H:%M:%S.%f"), did, cid, "street 1", delivery_ts, rate,
            Decimal(amount), Decimal(tip), fetched)


def golden_sources(spark, with_late_user: bool) -> Sources:
    d = dt.datetime
    o1 = d(2022, 5, 31, 23, 50)
    o3 = d(2022, 5, 31, 12, 0)
    o4, o5, o6, o7 = d(2022, 6, 1, 10), d(2022, 6, 1, 11), d(2022, 6, 1, 12), d(2022, 6, 2, 9)
    restaurants = [restaurant("r1", "R1", [("p1", "P1", "100.00"), ("p2", "P2", "250.50")]),
                   restaurant("r2", "R2", [("p3", "P3", "400.00")])]
    users = [user("u1"), user("u2")] + ([user("u9", d(2022, 7, 1))] if with_late_user else [])
    orders = [order("o1", "r1", "u1", o1, "CLOSED"), order("o2", "r1", "u2", o1, "CLOSED"),
              order("o3", "r1", "u1", o3, "CANCELLED"), order("o4", "r2", "u2", o4, "CLOSED"),
              order("o5", "r2", "u9", o5, "CLOSED"), order("o6", "r2", "u1", o6, "CLOSED"),
              order("o7", "r2", "u2", o7, "CLOSED")]
    outbox = [event(1, "o1", o1, [("p1", 2, "200.00", "20.00", "9.00"), ("p2", 1, "250.50", "0", "12.53")]),
              (2, o1, "user_balance", json.dumps({"user_id": 1, "balance": 10})),
              event(3, "o2", o1, [("p1", 1, "100.00", "0", "5.00")]),
              event(4, "o3", o3, [("p1", 1, "100.00", "0", "0")]),
              event(5, "o4", o4, [("p3", 3, "1200.00", "100.00", "55.00")]),
              event(6, "o5", o5, [("p3", 1, "400.00", "0", "20.00")]),
              event(7, "o6", o6, [("p3", 1, "400.00", "0", "0"), ("p9", 1, "50.00", "0", "0")])]
    fetched = d(2022, 6, 4, 0, 10)
    deliveries = [delivery("d1", "c1", "o1", o1, "2022-06-01 00:20:00.250", 5, "3000.00", "100.01", fetched),
                  delivery("d2", "c1", "o2", o1, "2022-06-01 00:30:00", 4, "1000.00", "0", fetched),
                  delivery("d3", "c1", "o4", o4, "2022-06-01 10:40:00", 3, "1200.00", "50.00", fetched),
                  delivery("d4", "c2", "o5", o5, "2022-06-01 11:40:00", 4, "1000.00", "0", fetched),
                  delivery("d5", "c2", "o6", o6, "2022-06-01 12:40:00", 5, "2500.00", "0", fetched),
                  delivery("d6", "c3", "o7", o7, "2022-06-02 09:40:00", 4, "2500.00", "10.00", fetched)]
    couriers = [("c1", "Courier One", d(2022, 1, 1, 0, 10)), ("c2", "Courier Two", d(2022, 1, 1, 0, 10)),
                ("c3", "Courier Three", d(2022, 1, 1, 0, 10))]
    ranks = [(1, "Bronze", Decimal("0.01"), Decimal("0"))]
    return Sources(
        restaurant_docs=spark.createDataFrame(restaurants, S.DOCUMENTS),
        user_docs=spark.createDataFrame(users, S.DOCUMENTS),
        order_docs=spark.createDataFrame(orders, S.DOCUMENTS),
        bonus_outbox=spark.createDataFrame(outbox, S.OUTBOX),
        bonus_ranks=spark.createDataFrame(ranks, S.RANKS),
        bonus_users=spark.createDataFrame([(1, "u1"), (2, "u2")], S.BONUS_USERS),
        courier_feed=spark.createDataFrame(couriers, S.FEED_ITEMS),
        restaurant_feed=spark.createDataFrame([("r1", "R1", d(2022, 1, 1, 0, 10))], S.FEED_ITEMS),
        delivery_feed=spark.createDataFrame(deliveries, S.DELIVERY_FEED),
    )
