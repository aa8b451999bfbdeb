"""The feed filter: keep posts by followed authors or containing tracked terms.

A follow rule keeps posts whose ``user.id`` equals its ``user_id``. A term rule
keeps posts whose words (``tidings.functions.words``, lower-cased) include all
of the term's words, in any order or case; a term with no words keeps nothing.
The rules combine with OR. With no rules at all, everything is kept.

Follow rules are a left join flag on the author id (a size-checked broadcast,
else salted). Each term is posted under one of its words, the one that the fewest
terms have: a post looks up each of its distinct words once and checks the whole
term where one meets. Only the positions of kept posts are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import words
from tidings.operators.joins import join_dimension

POSITION = ["log_partition", "log_offset"]


def term_postings(rules: DataFrame) -> DataFrame:
    """``(rule_id, term_words, _word)`` for every term rule with at least one word: its
    distinct words, and the one that the fewest terms have (ties: the longest)."""
    terms = rules.where(F.col("kind") == "term").select(
        "rule_id", F.array_distinct(words(F.col("term"))).alias("term_words"))
    each = terms.select("rule_id", "term_words", F.explode("term_words").alias("_word"))
    terms_with = each.groupBy(F.col("_word").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    rarity = F.struct("_n", -F.length("_word"), "_word")
    return each.join(terms_with, F.col("_word") == F.col("_of")).groupBy("rule_id", "term_words").agg(
        F.min_by("_word", rarity).alias("_word"))


def term_hits(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(log_partition, log_offset, rule_id)`` for every posts row and term that keeps it."""
    looked_up = posts.where(F.col("text").isNotNull()).select(
        *POSITION, "text", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    met = join_dimension(looked_up, term_postings(rules), "word", "_word", salt_cols=POSITION + ["word"])
    # Only texts that meet a term of several words are split again.
    rest = (F.size("term_words") == 1) | (F.size(F.array_except("term_words", words(F.col("text")))) == 0)
    return met.where(rest).select(*POSITION, "rule_id")


def follow_ids(rules: DataFrame) -> DataFrame:
    return rules.where((F.col("kind") == "follow") & F.col("user_id").isNotNull()) \
        .select(F.col("user_id").alias("_fid")).distinct()


def flag_feed(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """``posts`` with ``followed`` and ``has_term``: whether a follow rule, or a term
    rule, keeps the row."""
    cols = posts.columns
    flagged = join_dimension(posts.withColumn("_uid", F.col("user.id")), follow_ids(rules),
                             "_uid", "_fid", how="left", salt_cols=POSITION)
    followed = F.col("_fid").isNotNull().alias("followed")
    kept = term_hits(posts, rules).select(*POSITION).distinct() \
        .withColumn("_term", F.lit(True))
    return flagged.join(kept, POSITION, "left").select(*cols, followed, F.col("_term").isNotNull().alias("has_term"))


def filter_feed(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Posts rows kept by any rule (all rows when there are no rules); copies kept."""
    if rules.limit(1).count() == 0:
        return posts
    return flag_feed(posts, rules).where("followed or has_term").select(*posts.columns)


def rule_hits(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the number of posts rows (copies counted) it keeps on its own."""
    per_author = posts.groupBy(F.col("user.id").alias("_uid")).agg(F.count(F.lit(1)).alias("_n"))
    follow = rules.where(F.col("kind") == "follow").select("rule_id", "user_id")
    follow_hits = follow.join(per_author, follow["user_id"] == per_author["_uid"], "left") \
        .groupBy("rule_id").agg(F.sum("_n").alias("hits"))
    term = term_hits(posts, rules).groupBy("rule_id").agg(F.count(F.lit(1)).alias("hits"))
    hits = follow_hits.unionByName(term)
    return rules.select("rule_id", "kind").join(hits, "rule_id", "left").select(
        "rule_id", "kind", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def rules_frame(spark, follow=(), terms=()) -> DataFrame:
    """Feed rules from plain lists of followed author ids and tracked terms."""
    import datetime as dt

    from tidings import schemas
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(i, "follow", int(u), None, now) for i, u in enumerate(follow)]
    rows += [(len(rows) + i, "term", None, t, now) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, schemas.FEED_RULES)
