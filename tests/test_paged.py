"""The paged feed source: every item once whatever the readers; a failed page fails the read."""

from __future__ import annotations

import pytest

from larder import schemas as S
from larder.sources.paged import read_paged_feed

SCHEMA = S.struct(("_id", S.T.StringType()), ("name", S.T.StringType()))


class ListPages:
    """A feed served from a list, sorted by _id, by offset; names are made up for the test."""

    def __init__(self, n: int, fail_at: int | None = None):
        self.items = [{"_id": f"c{i:04d}", "name": f"courier {i}"} for i in range(n)]
        self.fail_at = fail_at

    def __call__(self, offset, limit, sort_field, params):
        if self.fail_at is not None and offset == self.fail_at:
            raise RuntimeError("HTTP 500")
        ordered = sorted(self.items, key=lambda x: x[sort_field])
        return ordered[offset:offset + limit]


@pytest.mark.parametrize("n,readers", [(0, 3), (50, 1), (50, 4), (51, 3), (173, 4)])
def test_every_item_exactly_once(spark, n, readers):
    df = read_paged_feed(spark, ListPages(n), SCHEMA, "_id", readers=readers, page_size=50, name=f"pages_{n}_{readers}")
    got = sorted(r["_id"] for r in df.collect())
    assert got == [f"c{i:04d}" for i in range(n)]


def test_a_failed_page_fails_the_read(spark):
    df = read_paged_feed(spark, ListPages(120, fail_at=50), SCHEMA, "_id", readers=2, name="pages_failing")
    with pytest.raises(Exception):
        df.collect()
