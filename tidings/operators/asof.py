"""Point-in-time joins: each fact row sees a changelog table as it stood at the
row's own time.

The table at instant ``t`` holds, per key, the record with the highest ``seq``
among those with ``ts <= t``; a null value means the key is absent. A change
and a fact at the same instant: the change is already visible.

Sorting facts together with the changelog per key would put every fact of a
busy key into one task. Instead the changelog becomes non-overlapping *winner
intervals* (``changelog.winner_intervals``), and facts are equi-joined on the
key with an interval test. That join is ``joins.join_dimension``: broadcast
when the interval table is proven small, otherwise a shuffle join with the hot
fact keys salted. Each fact finds at most one interval, so the output never
has more rows than the input.

A key with many versions would make every one of its facts test them all. The records of
such keys are numbered (``slot``), and facts first look up the number of the record that
had begun last at their instant, in an index of time ranges: each entry holds the starts
of up to 64 ranges, which the level below splits again. They then join on key and number
and meet one candidate each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.changelog import winner_intervals
from tidings.operators.joins import join_dimension

# Key column of an interval table made by ``as_of_intervals``.
INTERVAL_KEY = "_asof_key"


# Every level of the index of a key's records splits a range of them into 2**6.
INDEX_BITS = 6


def as_of_intervals(changelog: DataFrame, value_name: str = "value") -> DataFrame:
    """``(_asof_key, <value_name>, valid_from, valid_to, slot)`` of a changelog.

    Store the result once when it is joined more than once (its windows and
    shuffles are not free); ``join_as_of`` takes it through ``intervals``.
    """
    return winner_intervals(changelog).select(
        F.col("key").alias(INTERVAL_KEY), F.col("value").alias(value_name),
        "valid_from", "valid_to", "slot")


def index_level(intervals: DataFrame, key: str, shift: int) -> DataFrame:
    """``(_key, _range, _parts)``: the parts of each range of a key's numbered records.

    A range is a slot without its last ``shift + INDEX_BITS`` bits, a part one without its
    last ``shift``. ``_parts`` holds each part's first instant and number, in order.
    """
    slot = F.col("slot")
    parts = intervals.where(slot > 0).groupBy(F.col(key).alias("_key"), F.shiftright(slot, shift).alias("_part")).agg(
        F.min("valid_from").alias("_start"))
    return parts.groupBy("_key", F.shiftright("_part", INDEX_BITS).alias("_range")).agg(
        F.sort_array(F.collect_list(F.struct("_start", "_part"))).alias("_parts"))


def join_intervals(facts: DataFrame, intervals: DataFrame, key: str, interval_key: str, ts: str, how: str = "inner",
                   **join) -> DataFrame:
    """Join ``facts`` to the interval that holds their instant column ``ts``.

    ``intervals`` has ``interval_key``, ``valid_from``, ``valid_to`` and ``slot``, which the
    result loses again. ``join`` holds settings of ``join_dimension``.
    """
    last = intervals.agg(F.max("slot")).first()[0] or 0
    found = facts
    if last:
        found = facts.withColumn("_slot", F.lit(0).cast("bigint"))
        top = (last.bit_length() - 1) // INDEX_BITS * INDEX_BITS
        for shift in range(top, -1, -INDEX_BITS):
            begun = F.filter("_parts", lambda part: part["_start"] <= F.col(ts))
            found = join_dimension(
                found, index_level(intervals, interval_key, shift), key, "_key", how="left",
                extra=lambda f, d: f["_slot"] == d["_range"], hot=join.get("hot"), salt_cols=join.get("salt_cols")
            ).withColumn("_slot", F.try_element_at(begun, F.lit(-1))["_part"]).drop("_key", "_range", "_parts")
        # Keys with few records are not in the index.
        found = found.withColumn("_slot", F.coalesce("_slot", F.lit(0)))

    def holds(f: DataFrame, d: DataFrame) -> Column:
        inside = (d["valid_from"] <= f[ts]) & (d["valid_to"].isNull() | (f[ts] < d["valid_to"]))
        return inside & (f["_slot"] == d["slot"]) if last else inside

    return join_dimension(found, intervals, key, interval_key, how=how, extra=holds, **join).drop(
        "_slot", "valid_from", "valid_to", "slot")


def join_as_of(facts: DataFrame, changelog: DataFrame | None, key: str, ts: str,
               value_name: str = "value", how: str = "inner",
               intervals: DataFrame | None = None,
               broadcast_ok: bool | None = None,
               hot: Sequence | None = None,
               salt_cols: Sequence[str] | None = None) -> DataFrame:
    """``facts`` with column ``value_name``: the changelog's value for ``key``
    as of each row's instant ``ts``.

    ``how="inner"`` drops facts whose key is absent at that instant;
    ``how="left"`` keeps them with a null value. ``intervals`` may replace the
    changelog with a stored ``as_of_intervals`` table. ``broadcast_ok``,
    ``hot`` and ``salt_cols`` are passed to ``join_dimension`` (salting hashes
    ``salt_cols``, which should identify a fact row).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if intervals is None:
        intervals = as_of_intervals(changelog, value_name)
    return join_intervals(facts, intervals, key, INTERVAL_KEY, ts, how, broadcast_ok=broadcast_ok, hot=hot,
                          salt_cols=salt_cols).drop(INTERVAL_KEY)
