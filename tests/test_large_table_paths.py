"""The plans taken when the dimension tables are too large to broadcast.

With the broadcast limit at zero, customers are joined by a salted shuffle
(the busy author of the feed is a real hot key here), the dictionary by thin
word rows, and the point-in-time and feed joins by shuffles; every result must
still equal its reference SQL.
"""

import pytest

import tidings.operators.joins as joins
from tidings.operators.joins import hot_keys
from tidings.plans import matches, posts
from tidings.plans.inputs import posts as read_posts


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)


def test_busy_author_is_found_hot(spark, sf_dir):
    from pyspark.sql import functions as F
    hot = hot_keys(read_posts(spark, sf_dir), F.col("user.screen_name"))
    assert "tavrino_dispatch" in hot
    assert len(hot) <= 100


def test_salted_plan_shuffles_with_salt(spark, sf_dir, no_broadcast):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = matches.matches_of(spark, sf_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin" in plan and "_fsalt" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
