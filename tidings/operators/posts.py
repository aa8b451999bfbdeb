"""Post projection and validation.

A post is valid when it has an author (``user.screen_name``), a text and a
creation time that parses (``tidings.functions.event_time``). An empty text is
valid; so is an author who is no customer. Invalid posts are not dropped: they
go to a reject output with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import event_time

REASONS = ["null_user", "null_text", "null_created_at", "bad_created_at"]


def project_posts(posts: DataFrame) -> DataFrame:
    """The three fields the matching job uses, keyed by author; nothing filtered."""
    return posts.select(F.col("id").alias("post_id"),
                        F.col("user.screen_name").alias("user"),
                        F.col("text").alias("tweet"), "created_at")


def with_reason(posts: DataFrame) -> DataFrame:
    """Add ``timestamp`` (parsed post time) and ``reason`` (null when valid)."""
    ts = event_time(F.col("created_at"))
    df = posts.withColumn("timestamp", ts)
    reason = (F.when(F.col("user.screen_name").isNull(), F.lit("null_user"))
              .when(F.col("text").isNull(), F.lit("null_text"))
              .when(F.col("created_at").isNull(), F.lit("null_created_at"))
              .when(F.col("timestamp").isNull(), F.lit("bad_created_at")))
    return df.withColumn("reason", reason)


def split_valid(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: valid posts with ``timestamp``; rejects with ``reason``."""
    tagged = with_reason(posts)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull())
    return valid, rejects


def reject_rows(rejects: DataFrame) -> DataFrame:
    """Quarantine layout of rejected posts."""
    return rejects.select(F.col("id").alias("post_id"), "log_partition", "log_offset",
                          F.col("user.screen_name").alias("user"), "created_at", "reason")
