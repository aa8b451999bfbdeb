"""Joins of a large fact side (posts, words) to a dimension table.

Both dimension tables of this domain -- customers and the keyword dictionary --
grow with the data, so a join never broadcasts blindly:

1. ``fits_broadcast`` measures the dimension (reading at most ``limit + 1``
   rows) and broadcasts it only under ``BROADCAST_MAX_ROWS`` rows and
   ``BROADCAST_MAX_BYTES`` of content. Facts are then never shuffled.
2. Otherwise the join shuffles. A single key can hold a large share of the
   facts (one author writes a tenth of all posts), so the hot keys are found
   first, in one pass with a frequent-items sketch that returns every key with
   at least ``HOT_KEY_SHARE`` of the rows -- at most ``1 / HOT_KEY_SHARE``
   keys, so that list has a proven bound. Fact rows of hot keys are spread over
   ``SALT_BUCKETS`` salts by a deterministic hash of the row (so a retried task
   computes the same salt), and the dimension rows of hot keys are replicated
   once per salt. Cold keys keep salt 0.

Adaptive query execution (skew-join splitting) stays on as a second line of
defence for batch plans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
# And in bytes of its values as text.
BROADCAST_MAX_BYTES = 256 << 20
# A fact key with at least this share of the fact rows is salted.
HOT_KEY_SHARE = 0.01
# Number of salts a hot key is spread over.
SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default ``BROADCAST_MAX_ROWS``;
    reads at most max_rows + 1) and ``BROADCAST_MAX_BYTES``. Pass the columns that
    the join will send."""
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES


def hot_keys(facts: DataFrame, key: Column, share: float | None = None) -> list:
    """Keys that may hold at least ``share`` of the fact rows.

    One pass with Spark's frequent-items sketch (``stat.freqItems``): each task
    keeps at most ``1 / share`` counters, so the answer is bounded by that many
    keys and contains every key at or above the share; the few false positives
    only get salted without need.
    """
    share = HOT_KEY_SHARE if share is None else share
    items = facts.select(key.alias("_k")).stat.freqItems(["_k"], support=share).first()
    return [k for k in (items[0] if items else []) if k is not None]


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner",
                   extra: Callable[[DataFrame, DataFrame], Column] | None = None,
                   salt_cols: Sequence[str] | None = None,
                   broadcast_ok: bool | None = None,
                   hot: Sequence | None = None,
                   max_rows: int | None = None,
                   share: float | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Equi-join ``facts.fact_key = dim.dim_key`` (plus ``extra(facts, dim)``).

    Column names other than the keys must differ between the sides; the
    result keeps both key columns unless they share a name. ``salt_cols`` name
    fact columns whose hash spreads a hot key's rows (default: all columns).
    ``max_rows``, ``share`` and ``buckets`` default to the module settings.
    ``hot`` may give the hot keys directly (for instance found on a cheaper,
    column-pruned scan of the same source); otherwise they are sketched from
    ``facts``.
    """
    buckets = SALT_BUCKETS if buckets is None else buckets
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(dim, max_rows)
    if broadcast_ok:
        d = F.broadcast(dim)
        cond = facts[fact_key] == d[dim_key]
        if extra is not None:
            cond = cond & extra(facts, d)
        out = facts.join(d, cond, how)
        return out.drop(d[dim_key]) if fact_key == dim_key else out
    # A stream cannot be counted ahead of time; its micro-batches are joined
    # with AQE off, so jobs that need salting run per batch (foreachBatch).
    if hot is None:
        hot = [] if facts.isStreaming else hot_keys(facts, F.col(fact_key), share)
    hot = list(hot)
    if not hot:
        cond = facts[fact_key] == dim[dim_key]
        if extra is not None:
            cond = cond & extra(facts, dim)
        out = facts.join(dim, cond, how)
        return out.drop(dim[dim_key]) if fact_key == dim_key else out
    hot_arr = F.array(*[F.lit(k) for k in hot])
    cols = list(salt_cols) if salt_cols else facts.columns
    f = facts.withColumn("_fsalt", F.when(
        F.array_contains(hot_arr, F.col(fact_key)),
        F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))).otherwise(F.lit(0)))
    d = dim.withColumn("_dsalt", F.explode(F.when(
        F.array_contains(hot_arr, F.col(dim_key)),
        F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    cond = (f[fact_key] == d[dim_key]) & (f["_fsalt"] == d["_dsalt"])
    if extra is not None:
        cond = cond & extra(f, d)
    out = f.join(d, cond, how).drop("_fsalt", "_dsalt")
    return out.drop(d[dim_key]) if fact_key == dim_key else out
