"""Changelog tables: a log of ``(key, value, seq, ts)`` records read as a table.

A changelog describes a table: per key the record with the highest ``seq`` is
current, a null value deletes the key, a null key is skipped. Records equal in
``seq`` are verbatim copies and count once. ``ts`` is the record time; it
matters only for point-in-time questions (``winner_intervals``).

Reductions use grouped aggregation (``max_by``), which Spark combines
map-side, so a key holding a large share of the log does not gather in one
task. Per-key orderings (``history``) split each key into fixed-width ``seq``
ranges first; because ``seq`` is unique, a range never holds more than
``SEQ_CHUNK`` rows, whatever the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a per-key seq range when ordering a key's records (2**16 seq values).
SEQ_CHUNK_BITS = 16
# Records of a key beyond which each gets a number of its own (``slot``) to be joined by.
UNNUMBERED = 64


def _keyed(changelog: DataFrame) -> DataFrame:
    return changelog.where(F.col("key").isNotNull())


def compact(changelog: DataFrame) -> DataFrame:
    """Last record per non-null key, deletes kept as tombstones (null value)."""
    last = F.max_by(F.struct("value", "seq", "ts"), F.col("seq"))
    return (_keyed(changelog).groupBy("key").agg(last.alias("r"))
            .select("key", "r.value", "r.seq", "r.ts"))


def latest_by_key(changelog: DataFrame) -> DataFrame:
    """The current table: last record per key, deleted keys removed."""
    return compact(changelog).where(F.col("value").isNotNull())


def map_values(changelog: DataFrame, fn: Callable[[Column], Column] = F.lower) -> DataFrame:
    """Apply the column function ``fn`` to every value, leaving keys, ``seq``,
    ``ts`` and deletes alone: a null value stays null whatever ``fn`` does."""
    v = F.col("value")
    return changelog.withColumn("value", F.when(v.isNotNull(), fn(v)))


def lowercase_values(changelog: DataFrame) -> DataFrame:
    """Lower-case values, leaving keys, order and deletes (null values) alone."""
    return map_values(changelog, F.lower)


def as_of(changelog: DataFrame, instant) -> DataFrame:
    """The records that existed at ``instant`` (``ts <= instant``)."""
    t = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")
    return changelog.where(F.col("ts") <= t)


def ordered_records(changelog: DataFrame) -> DataFrame:
    """The distinct records of non-null keys with their neighbours: ``next_ts`` (ts of the key's next record in seq order),
    ``later_min_ts`` (smallest ts among the key's records with a higher seq) and
    ``slot`` (the record's number within its key from 1, or 0 for a key with at most
    ``UNNUMBERED`` records).

    Two-level scan: a window inside each (key, seq range), then a window over
    the per-range summaries of each key, which are few.
    """
    rows = _keyed(changelog).select("key", "value", "seq", "ts").distinct() \
        .withColumn("_chunk", F.shiftright(F.col("seq"), SEQ_CHUNK_BITS))
    w_in = Window.partitionBy("key", "_chunk").orderBy("seq")
    rows = rows.withColumn("_next_in", F.lead("ts").over(w_in)) \
        .withColumn("_later_in", F.min("ts").over(
            w_in.rowsBetween(1, Window.unboundedFollowing))) \
        .withColumn("_number", F.row_number().over(w_in))
    chunks = rows.groupBy("key", "_chunk").agg(
        F.min_by("ts", "seq").alias("_first_ts"), F.min("ts").alias("_min_ts"),
        F.count(F.lit(1)).alias("_size"))
    w_ch = Window.partitionBy("key").orderBy("_chunk")
    chunks = chunks.select(
        "key", "_chunk",
        F.lead("_first_ts").over(w_ch).alias("_next_ch"),
        F.min("_min_ts").over(w_ch.rowsBetween(1, Window.unboundedFollowing)).alias("_later_ch"),
        F.coalesce(F.sum("_size").over(w_ch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_size").over(w_ch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))
    return rows.join(chunks, ["key", "_chunk"]).select(
        "key", "value", "seq", "ts",
        F.coalesce("_next_in", "_next_ch").alias("next_ts"),
        F.least("_later_in", "_later_ch").alias("later_min_ts"),
        F.when(F.col("_all") > UNNUMBERED, F.col("_before") + F.col("_number")).otherwise(F.lit(0)).alias("slot"))


def history(changelog: DataFrame) -> DataFrame:
    """Each assignment of a value with its validity interval.

    One row per record with a non-null value: ``valid_from`` is its ``ts``,
    ``valid_to`` the ``ts`` of the key's next record in seq order (null if it
    is the last). Clock skew can make ``valid_to`` earlier than
    ``valid_from``; it is kept as is.
    """
    n = ordered_records(changelog)
    return n.where(F.col("value").isNotNull()).select(
        "key", "value", "seq", F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"))


def winner_intervals(changelog: DataFrame) -> DataFrame:
    """When each record is the current one, for point-in-time lookups.

    The table at instant ``t`` holds, per key, the record with the highest seq
    among those with ``ts <= t``. A record is that winner exactly for
    ``valid_from <= t < valid_to`` with ``valid_from = ts`` and ``valid_to``
    the smallest ts of any later-seq record of the key. Records that never
    win (a later-seq record has an earlier or equal ts) and deletes are
    dropped. A key's intervals never overlap, so an equi-join on the key plus
    the interval test finds at most one row per lookup. ``slot`` numbers the records of
    keys that have many, in the order of their ``valid_from``, so that a lookup can find
    its record without testing all of them (``operators.asof``).
    """
    return winners(ordered_records(changelog))


def winners(records: DataFrame) -> DataFrame:
    """``winner_intervals`` from the ``ordered_records`` of a changelog."""
    return records.where(F.col("value").isNotNull() & (
        F.col("later_min_ts").isNull() | (F.col("ts") < F.col("later_min_ts")))
    ).select("key", "value", "seq", F.col("ts").alias("valid_from"),
             F.col("later_min_ts").alias("valid_to"), "slot")


def increment_changes(increment: DataFrame) -> DataFrame:
    """Last record ``(key, value, seq)`` per key within one increment, tombstones kept."""
    last = F.max_by(F.struct("value", "seq"), F.col("seq"))
    return _keyed(increment).groupBy("key").agg(last.alias("r")).select("key", "r.value", "r.seq")


def merge_increment(target: DataFrame, increment: DataFrame) -> DataFrame:
    """Apply one changelog increment to a stored table ``(key, value, seq)``.

    Keys whose last record in the increment has a higher seq than the stored
    one are upserted, or deleted when that record's value is null; records not
    above the stored seq are ignored, so re-applying an increment is harmless.
    The target keeps deleted keys as tombstones (null value) so that their seq
    is remembered; ``live(target)`` gives the visible rows.
    """
    changes = increment_changes(increment).select(
        "key", F.col("value").alias("_nv"), F.col("seq").alias("_ns"))
    merged = target.join(changes, "key", "full_outer")
    take_new = F.col("_ns").isNotNull() & (F.col("seq").isNull() | (F.col("_ns") > F.col("seq")))
    return merged.select(
        "key",
        F.when(take_new, F.col("_nv")).otherwise(F.col("value")).alias("value"),
        F.when(take_new, F.col("_ns")).otherwise(F.col("seq")).alias("seq"))


def live(target: DataFrame) -> DataFrame:
    """Visible rows of a merged table (tombstones removed)."""
    return target.where(F.col("value").isNotNull())
