"""Each job equals its reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from tidings.plans import feed, posts, tables


def test_customer_follow_ids(spark, sf_dir, duck):
    # Compared as plain rows: pandas would round ids in a column with nulls.
    got = [tuple(r) for r in feed.customer_follow_ids(spark, sf_dir).collect()]
    expected = duck.execute(feed.CUSTOMER_FOLLOW_IDS_SQL).fetchall()
    assert len(got) == len(expected) and set(got) == set(expected)
