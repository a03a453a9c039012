"""The delivery feed as a job and as a stream, served from made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from larder import config as C
from larder import schemas as S
from larder.plans import staging as stg
from larder.plans.pipeline import fresh_warehouse
from larder.sources.page_stream import count_pages
from larder.streaming import jobs as ST

RUN = dt.datetime(2022, 3, 10, 15, 30)


def row(key, when, rate=5, courier="c1"):
    return {"order_id": f"o{key}", "order_ts": when, "delivery_id": key, "courier_id": courier, "address": "street 1",
            "delivery_ts": when, "rate": rate, "sum": 100.5, "tip_sum": None}


class Feed:
    """Serves the deliveries from the requested time on; can fail at an offset."""

    def __init__(self, items, fail_at=None):
        self.items, self.fail_at = items, fail_at

    def __call__(self, offset, limit, sort_field, params):
        if offset == self.fail_at:
            raise RuntimeError("HTTP 500")
        served = [i for i in self.items if i["delivery_ts"] >= params["from"]]
        return sorted(served, key=lambda i: i[sort_field])[offset : offset + limit]


def staged(wh):
    return {r.delivery_id: r.rate for r in stg.staged_delivery_fields(wh).collect()}


def test_each_run_starts_at_the_saved_bound(spark):
    wh = fresh_warehouse(spark, "feed-job")
    version = wh.state_version()
    assert stg.stage_delivery_feed(wh, Feed([row("a", "2022-03-02 23:59:59")]), RUN) == 0
    assert (wh.state_version(), wh.cursor(C.WF_DELIVERIES)) == (version, None)      # served nothing, changed nothing

    first = [row("a", "2022-03-02 23:59:59"), row("b", "2022-03-03 00:00:00"), row("c", "2022-03-09 10:00:00.75")]
    assert stg.stage_delivery_feed(wh, Feed(first), RUN) == 2
    assert stg.feed_bound(wh, RUN) == "2022-03-09 10:00:00"
    later = [row("b", "2022-03-03 00:00:00", rate=1), row("c", "2022-03-09 10:00:00.75", rate=None), row("d", "2022-03-11 10:00:00")]
    stg.stage_delivery_feed(wh, Feed(later), RUN + dt.timedelta(days=7))
    assert staged(wh) == {"b": 5, "c": None, "d": 5}


def test_a_failed_page_changes_neither_staging_nor_cursor(spark):
    wh = fresh_warehouse(spark, "feed-fails")
    items = [row(f"k{i:03d}", "2022-03-09 10:00:00") for i in range(120)]
    stg.stage_delivery_feed(wh, Feed(items[:5]), RUN)
    version = wh.state_version()
    with pytest.raises(Exception):
        stg.stage_delivery_feed(wh, Feed(items, fail_at=100), RUN)
    assert wh.state_version() == version and len(staged(wh)) == 5
    stg.stage_delivery_feed(wh, Feed(items), RUN)
    assert len(staged(wh)) == 120


class Readings:
    """Readings of a feed, in pages of 2; a page can fail."""

    def __init__(self, readings, fails=None):
        self.held, self.fails = readings, fails

    def readings(self):
        return sorted(self.held)

    def page(self, reading, number):
        if (reading, number) == self.fails:
            raise RuntimeError("HTTP 500")
        return self.held[reading][2 * number : 2 * number + 2]


def test_pages_are_counted_with_few_requests():
    for n in (0, 1, 2, 3, 7, 64, 99):
        assert count_pages(Readings({"r": list(range(2 * n))}), "r") == n


def test_a_restarted_stream_goes_on_at_the_next_page(spark):
    first, second, third = ("2022-03-05 00:10:00.000000", "2022-03-12 00:10:00.000000", "2022-03-19 00:10:00.000000")
    items = [row(k, "2022-03-04 10:00:00") for k in "abcdefg"]
    wh = fresh_warehouse(spark, "page-stream")
    log = ST.follow_delivery_pages(wh, Readings({first: items[:3], second: items[:2]}))
    assert sorted((str(r.fetched_at)[:10], r.page, r["items"]) for r in log.collect()) == [
        ("2022-03-05", 0, 2), ("2022-03-05", 1, 1), ("2022-03-12", 0, 2)]
    grown = {first: items[:3], second: items[:6], third: [row("a", "2022-03-04 10:00:00", rate=2)] * 2}
    version = wh.state_version()
    with pytest.raises(Exception):
        ST.follow_delivery_pages(wh, Readings(grown, fails=(second, 2)))
    assert wh.state_version() == version
    for _ in range(2):
        log = ST.follow_delivery_pages(wh, Readings(grown)).collect()
        assert sorted((str(r.fetched_at)[:10], r.page, r["items"], r.first_delivery_id, r.last_delivery_id) for r in log) == [
            ("2022-03-05", 0, 2, "a", "b"), ("2022-03-05", 1, 1, "c", "c"), ("2022-03-12", 0, 2, "a", "b"),
            ("2022-03-12", 1, 2, "c", "d"), ("2022-03-12", 2, 2, "e", "f"), ("2022-03-19", 0, 2, "a", "a")]
    assert staged(wh) == {"a": 2, **dict.fromkeys("bcdef", 5)}
    assert wh.table(stg.STG_DELIVERIES, S.ENVELOPE).count() == 6
