"""Choosing what the feed should deliver: which accounts to follow, which filter to use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.feed import flag_feed, follow_ids
from tidings.operators.matching import match_keywords
from tidings.operators.posts import split_valid
from tidings.plans import inputs, reference_sql as R
from tidings.plans.matches import join_customers, live_customers, live_keywords

SETTINGS = ("follow", "terms", "both", "none")


def alerts_by_feed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each filter setting (followed authors, tracked terms, both, none): the posts it
    takes in and the matches won from them, to choose one within the feed's quota."""
    flags = ["followed", "has_term"]
    posts = flag_feed(inputs.posts(spark, data_dir), inputs.feed_rules(spark, data_dir))
    valid, _ = split_valid(posts)
    matches = match_keywords(join_customers(valid, live_customers(inputs.customer_log(spark, data_dir)), extra=flags),
                             live_keywords(inputs.keyword_log(spark, data_dir)))
    none = F.lit(0).cast("long")
    # At most four rows each: one for every combination of the two flags.
    counts = posts.groupBy(*flags).agg(F.count(F.lit(1)).alias("posts")).withColumn("matches", none).unionByName(
        matches.groupBy(*flags).agg(F.count(F.lit(1)).alias("matches")).withColumn("posts", none))
    keeps = (F.col("followed"), F.col("has_term"), F.col("followed") | F.col("has_term"), F.lit(True))
    total = lambda column, kept: F.coalesce(F.sum(F.when(kept, F.col(column))), none)
    return counts.agg(F.array(*(
        F.struct(F.lit(name).alias("setting"), total("posts", kept).alias("posts"), total("matches", kept).alias("matches"))
        for name, kept in zip(SETTINGS, keeps))).alias("rows")).select(F.inline("rows"))


def customer_follow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric ids of the current customers, as far as posts name them (as author or in a
    mention), and whether the feed follows them already."""
    def person(user: Column) -> Column:
        return F.struct(user["id"].alias("user_id"), user["screen_name"].alias("name"))

    author = F.array(person(F.col("user")))
    people = F.coalesce(F.concat(author, F.transform("entities.user_mentions", person)), author)
    known = inputs.posts(spark, data_dir).select(F.inline(people)).dropna().distinct()
    customers = live_customers(inputs.customer_log(spark, data_dir)).select(
        F.col("key").alias("screen_name"), F.col("value").alias("customer"))
    return customers.join(known, F.col("screen_name") == F.col("name"), "left") \
        .join(follow_ids(inputs.feed_rules(spark, data_dir)), F.col("user_id") == F.col("_fid"), "left") \
        .select("screen_name", "user_id", "customer", F.col("_fid").isNotNull().alias("followed"))


_FOLLOWED = "SELECT user_id FROM feed_rules WHERE kind = 'follow' AND user_id IS NOT NULL"
_TERMS = (f"SELECT list_distinct({R.words_sql('term')}) AS tw FROM feed_rules "
          f"WHERE kind = 'term' AND len({R.words_sql('term')}) > 0")
_BY_AUTHOR = f"coalesce(\"user\".id IN ({_FOLLOWED}), false)"
_BY_TERM = (f"(text IS NOT NULL AND EXISTS (SELECT 1 FROM ({_TERMS}) "
            f"WHERE list_has_all(list_distinct({R.words_sql('text')}), tw)))")
ALERTS_BY_FEED_FILTER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS setting, (SELECT count(*) FROM posts WHERE {kept}) AS posts, "
    f"(SELECT count(*) FROM {R.MATCHES.replace('FROM posts)', f'FROM posts WHERE {kept})')}) AS matches"
    for name, kept in zip(SETTINGS, (_BY_AUTHOR, _BY_TERM, f"({_BY_AUTHOR} OR {_BY_TERM})", "true")))

CUSTOMER_FOLLOW_IDS_SQL = (
    f"SELECT c.key AS screen_name, k.id AS user_id, c.value AS customer, coalesce(k.id IN ({_FOLLOWED}), false) AS followed "
    f"FROM {R.LIVE_CUSTOMERS} c LEFT JOIN (SELECT DISTINCT id, screen_name FROM ("
    f"SELECT \"user\".id AS id, \"user\".screen_name AS screen_name FROM posts UNION ALL "
    f"SELECT m.id, m.screen_name FROM (SELECT unnest(entities.user_mentions) AS m FROM posts)) "
    f"WHERE id IS NOT NULL) k ON k.screen_name = c.key")
