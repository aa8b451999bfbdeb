"""Jobs over single posts: projection, validation, time parsing, words,
the two lookups, quarantine and delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import event_time, words
from tidings.operators.joins import join_dimension
from tidings.operators.matching import explode_words, match_keywords
from tidings.operators.posts import project_posts as _project, split_valid, with_reason
from tidings.plans import inputs, reference_sql as R
from tidings.plans.matches import join_customers as _join_customers, live_customers, live_keywords
from tidings.session import new_work_dir
from tidings.sources.sinks import write_table


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, text and creation-time text of every post, keyed by author."""
    return _project(inputs.posts(spark, data_dir))


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the posts into the outputs ``valid`` and ``rejects`` of one stored table,
    and return every post with the reason it is rejected (null when valid)."""
    checked = with_reason(inputs.posts(spark, data_dir)).select(
        F.col("id").alias("post_id"), "log_partition", "log_offset", "reason")
    out = new_work_dir(spark, "validated-posts")
    write_table(checked.withColumn("output", F.when(F.col("reason").isNull(), "valid").otherwise("rejects")), out,
                partition_by=["output"])
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-time text and its UTC instant in whole milliseconds."""
    return inputs.posts(spark, data_dir).select(
        F.col("id").alias("post_id"), "created_at", event_time("created_at").alias("timestamp"))


def post_words(posts: DataFrame) -> DataFrame:
    """``(post_id, log_partition, log_offset, pos, word)`` for every post with text."""
    p = posts.where(F.col("text").isNotNull()).select(
        F.col("id").alias("post_id"), "log_partition", "log_offset", "text")
    return explode_words(p, "text", ["post_id", "log_partition", "log_offset"])


def post_word_lists(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables for counts of words and of the posts that have them.

    The first has each row with text as ``(post_id, words, distinct)``: all its words and,
    for a post that came only once, the distinct ones. The second has ``(post_id, word)``,
    once each, for the posts that came more often. So only these are sorted out word by
    word, and no task holds a pair for every word of its posts.
    """
    path = new_work_dir(posts.sparkSession, "repeated-posts")
    write_table(posts.where("text is not null and id is not null").groupBy(F.col("id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id"), path)
    texts = posts.where("text is not null").select(F.col("id").alias("post_id"), "text", "log_partition", "log_offset")
    marked = join_dimension(texts, posts.sparkSession.read.schema("_id bigint").parquet(path), "post_id", "_id", how="left",
                            salt_cols=["log_partition", "log_offset"])
    once = F.col("_id").isNull() & F.col("post_id").isNotNull()
    every = marked.select("post_id", once.alias("_once"), words("text").alias("words")).select(
        "post_id", "words", F.when(F.col("_once"), F.array_distinct("words")).alias("distinct"))
    return every, marked.where(~once).select("post_id", F.explode(words("text")).alias("word")).distinct()


def explode_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased Unicode words of every post, one row per occurrence."""
    return post_words(inputs.posts(spark, data_dir))


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts of live customers with their current company."""
    valid, _ = split_valid(inputs.posts(spark, data_dir))
    pc = _join_customers(valid, live_customers(inputs.customer_log(spark, data_dir)))
    return pc.select("post_id", "user", "customer", "tweet", "timestamp")


def join_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of every post with text that are live dictionary keys."""
    p = inputs.posts(spark, data_dir).where(F.col("text").isNotNull()).select(
        F.col("id").alias("post_id"), "log_partition", "log_offset", "text")
    m = match_keywords(p, live_keywords(inputs.keyword_log(spark, data_dir)), text_col="text")
    return m.select("post_id", "log_partition", "log_offset", "pos", "keyword", "topic")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected posts per reason: rows and distinct post ids."""
    _, rejects = split_valid(inputs.posts(spark, data_dir))
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("id").alias("posts"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that reached the log more than once: copies, positions, arrivals."""
    p = inputs.posts(spark, data_dir)
    # Two grouped stages rather than a distinct aggregate: per log position
    # first (copies collapse map-side), then per id.
    per_position = p.groupBy("id", "log_partition", "log_offset").agg(
        F.count(F.lit(1)).alias("_n"), F.min("log_time").alias("_first"),
        F.max("log_time").alias("_last"))
    return (per_position.groupBy("id").agg(
        F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("positions"),
        F.min("_first").alias("first_arrival"), F.max("_last").alias("last_arrival"))
        .where(F.col("deliveries") > 1))


PROJECT_POSTS_SQL = "SELECT id AS post_id, \"user\".screen_name AS \"user\", text AS tweet, created_at FROM posts"
VALIDATE_POSTS_SQL = (
    f"SELECT id AS post_id, log_partition, log_offset, CASE WHEN sn IS NULL THEN 'null_user' "
    f"WHEN text IS NULL THEN 'null_text' WHEN created_at IS NULL THEN 'null_created_at' "
    f"WHEN t IS NULL THEN 'bad_created_at' END AS reason FROM {R.POSTS_TIMED}")
PARSE_POST_TIMES_SQL = f"SELECT id AS post_id, created_at, {R.event_time_sql('created_at')} AS \"timestamp\" FROM posts"
EXPLODE_POST_WORDS_SQL = (
    f"SELECT id AS post_id, log_partition, log_offset, CAST(unnest(range(1, len(w) + 1)) AS INTEGER) AS pos, "
    f"unnest(w) AS word FROM (SELECT *, {R.words_sql('text')} AS w FROM posts WHERE text IS NOT NULL)")
JOIN_CUSTOMERS_SQL = (f"SELECT id AS post_id, sn AS \"user\", company AS customer, text AS tweet, t AS \"timestamp\" "
                      f"FROM {R.CUSTOMER_POSTS}")
JOIN_KEYWORDS_SQL = (f"SELECT w.post_id, w.log_partition, w.log_offset, w.pos, w.word AS keyword, k.topic "
                     f"FROM ({EXPLODE_POST_WORDS_SQL}) w JOIN {R.LIVE_KEYWORDS} k ON w.word = k.key")
REJECT_COUNTS_SQL = (f"SELECT reason, count(*) AS rows, count(DISTINCT post_id) AS posts "
                     f"FROM ({VALIDATE_POSTS_SQL}) WHERE reason IS NOT NULL GROUP BY reason")
REDELIVERY_REPORT_SQL = (
    "SELECT id, count(*) AS deliveries, count(DISTINCT (log_partition, log_offset)) AS positions, "
    "min(log_time) AS first_arrival, max(log_time) AS last_arrival FROM posts GROUP BY id HAVING count(*) > 1")
