"""Stored current tables maintained by merging changelog increments.

The target is a table ``(key, value, seq)`` in buckets by key (``sources.keyed``); a merge
writes the buckets of its keys anew and leaves the others. A target that exists already is
continued from its latest complete version, so a failed merge leaves the last good version
in place and a repeated merge is harmless
(records whose seq is not above the stored one are ignored). Deleted keys stay
in the stored table as tombstones, so their seq is remembered; readers take
the visible rows.

Increments are ranges of seq taken in ascending order; by default the log is
cut into a few ranges of about equal size at approximate seq quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import changelog as cl
from tidings.plans import inputs, reference_sql as R
from tidings.session import new_work_dir
from tidings.streaming.tables import current_table


def seq_boundaries(changelog: DataFrame, increments: int) -> list[int]:
    """Upper seq bounds of ``increments`` ranges of roughly equal size.

    Uses ``approx_quantile`` over seq (a bounded sketch), so no step gathers the
    log.
    """
    qs = [i / increments for i in range(1, increments)]
    bounds = changelog.approxQuantile("seq", qs, 0.001) if qs else []
    return sorted(set(int(b) for b in bounds))


def merge_log_into(spark: SparkSession, changelog: DataFrame, target_dir: str,
                   increments: int = 4) -> DataFrame:
    """Merge the changelog into a stored table, increment by increment, and read it."""
    log = changelog.where(F.col("key").isNotNull())
    bounds = seq_boundaries(log, increments)
    ranges, lo = [], None
    for b in bounds + [None]:
        ranges.append((lo, b))
        lo = b
    target = current_table(spark, target_dir)
    for i, (lo, hi) in enumerate(ranges, start=max(target.versions(), default=-1) + 1):
        part = log
        if lo is not None:
            part = part.where(F.col("seq") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("seq") <= F.lit(hi))
        target.update(i, cl.increment_changes(part), cl.merge_increment)
    return target.read()


def merge_customer_snapshot(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The current customer table maintained by merging changelog increments into
    ``target_dir`` (default: a new folder)."""
    final = merge_log_into(spark, inputs.customer_log(spark, data_dir),
                           target_dir or new_work_dir(spark, "customer-snapshot"))
    return cl.live(final)


def merge_keyword_snapshot(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The current dictionary (lower-cased topics), maintained in the same way."""
    final = merge_log_into(spark, cl.lowercase_values(inputs.keyword_log(spark, data_dir)),
                           target_dir or new_work_dir(spark, "keyword-snapshot"))
    return cl.live(final).withColumnRenamed("value", "topic")


MERGE_CUSTOMER_SNAPSHOT_SQL = f"SELECT key, value, seq FROM {R.LIVE_CUSTOMERS}"
MERGE_KEYWORD_SNAPSHOT_SQL = f"SELECT key, topic, seq FROM {R.LIVE_KEYWORDS}"
