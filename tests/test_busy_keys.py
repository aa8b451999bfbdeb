"""Point-in-time joins of keys with many versions."""

import datetime as dt
import random

import pytest
from golden import BASE
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators import asof, changelog, joins
from tidings.operators.asof import as_of_intervals, join_as_of
from tidings.operators.matching import match_keywords

FACTS = "id long, k string, at timestamp"


def seconds(s):
    return BASE + dt.timedelta(seconds=s)


def current(log, key, at):
    """The value that the record with the highest seq gives ``key`` at an instant."""
    seen = [(seq, value) for k, value, seq, ts in log if k == key and ts <= at]
    return max(seen, key=lambda r: r[0])[1] if seen else None


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows", [0, 2_000_000])
def test_levels_of_the_index_find_the_current_version(spark, monkeypatch, how, rows):
    monkeypatch.setattr(changelog, "UNNUMBERED", 3)
    monkeypatch.setattr(asof, "INDEX_BITS", 2)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", rows)
    rng = random.Random(8)
    # Times out of order, bursts at one instant, deletes; "few" stays below the limit.
    log = [("busy", None if rng.random() < 0.2 else f"v{i}", i, seconds(max(0, i + rng.choice([0, 0, 0, -9, 9, 30]))))
           for i in range(200)]
    log += [("burst", f"b{i}", 300 + i, seconds(50)) for i in range(20)] + [("few", "one", 400, seconds(10))]
    facts = [(i, rng.choice(["busy", "burst", "few", "none", None]), seconds(rng.uniform(-5, 260))) for i in range(400)]
    got = join_as_of(spark.createDataFrame(facts, FACTS).repartition(3), spark.createDataFrame(log, schemas.CHANGELOG),
                     "k", "at", how=how)
    assert got.columns == ["id", "k", "at", "value"]
    expected = {i: current(log, k, at) for i, k, at in facts}
    if how == "inner":
        expected = {i: v for i, v in expected.items() if v is not None}
    found = [(r.id, r.value) for r in got.collect()]
    assert len(found) == len(expected) and dict(found) == expected


def test_facts_of_a_busy_key_meet_one_candidate_each(spark):
    n = 10_000
    log = spark.range(n).select(F.lit("busy").alias("key"), F.col("id").cast("string").alias("value"),
                                F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * 60).alias("ts"))
    facts = spark.range(n).select("id", F.lit("busy").alias("k"), F.timestamp_seconds(F.col("id") * 60 + 30).alias("at"))
    intervals = as_of_intervals(log).cache()
    slots = intervals.agg(F.count("*"), F.countDistinct("slot"), F.min("slot")).first()
    assert tuple(slots) == (n, n, 1)  # the key and the number name one version
    got = join_as_of(facts, None, "k", "at", intervals=intervals)
    assert got.where(F.col("value") == F.col("id").cast("string")).count() == got.count() == n


def test_words_see_a_busy_dictionary_key_as_of_their_time(spark, monkeypatch):
    monkeypatch.setattr(changelog, "UNNUMBERED", 3)
    log = spark.createDataFrame([("solar", f"t{i}", i, seconds(i)) for i in range(50)], schemas.CHANGELOG)
    dictionary = changelog.winner_intervals(log).withColumnRenamed("value", "topic")
    posts = spark.createDataFrame([(0, i, f"solar and Solar {i}", seconds(i + 0.5)) for i in range(50)],
                                  "log_partition int, log_offset long, tweet string, at timestamp")
    for small in (True, False):
        got = match_keywords(posts, dictionary, at="at", broadcast_ok=small)
        assert sorted((r.log_offset, r.pos, r.topic) for r in got.collect()) == [
            (i, p, f"t{i}") for i in range(50) for p in (1, 3)]
