"""The matching job: which known customers mention which dictionary topics.

For each valid post whose author is a live customer, one match per occurrence
of a live dictionary key among the post's words, carrying the author, their
company, the whole text, the key's lower-cased topic and the post time.
Invalid posts go to a reject output with their reason.

Plan shape with both tables under the broadcast limit::

    scan posts (pruned to 7 leaves) -> validate -> broadcast join customers
      -> explode words -> broadcast join dictionary -> project

and with larger tables, salted shuffle joins (see ``tidings.operators.joins``
and ``tidings.operators.matching``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import words
from tidings.operators import changelog as cl
from tidings.operators.joins import fits_broadcast, hot_keys, join_dimension
from tidings.operators.matching import match_keywords, match_phrase_keys
from tidings.operators.posts import reject_rows, split_valid, with_reason
from tidings.plans import inputs, reference_sql as R
from tidings.session import new_work_dir
from tidings.sources.sinks import write_table

MATCH_COLUMNS = schemas.MATCH_COLUMNS
# Columns of a post carried through the customer join.
POST_COLUMNS = ["post_id", "user", "tweet", "timestamp", "log_partition", "log_offset"]


class InvalidPostError(RuntimeError):
    """Raised in strict mode when the post log holds an invalid post."""


def live_customers(customer_log: DataFrame) -> DataFrame:
    """Current customer table ``(key, value, seq, ts)``: screen name -> company."""
    return cl.latest_by_key(customer_log)


def live_keywords(keyword_log: DataFrame, lower_keys: bool = False) -> DataFrame:
    """Current dictionary ``(key, topic, seq, ts)`` with lower-cased topics.

    With ``lower_keys`` the keys are lower-cased before the reduction, so keys
    differing only in case become one key and the highest seq among them wins.
    """
    log = cl.lowercase_values(keyword_log)
    if lower_keys:
        log = log.withColumn("key", F.lower("key"))
    return cl.latest_by_key(log).withColumnRenamed("value", "topic")


def post_rows(valid: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    return valid.select(F.col("id").alias("post_id"), F.col("user.screen_name").alias("user"),
                        F.col("text").alias("tweet"), "timestamp", "log_partition", "log_offset",
                        *extra)


def hot_authors(posts: DataFrame) -> list:
    """Screen names that may hold a large share of the posts, sketched on the
    author column alone (validity does not matter for spreading load)."""
    return hot_keys(posts, F.col("user.screen_name"))


def join_customers(valid: DataFrame, customers: DataFrame, hot: list | None = None,
                   broadcast_ok: bool | None = None, extra: list[str] | tuple = ()) -> DataFrame:
    """Valid posts of live customers with ``customer`` (company as stored) and the
    ``extra`` columns of the posts.

    ``hot`` lists authors to salt when the customer table is too large to
    broadcast; it is sketched from the posts when not given.
    """
    c = customers.select(F.col("key").alias("_ckey"), F.col("value").alias("customer"))
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(c)
    return join_dimension(post_rows(valid, extra), c, "user", "_ckey", broadcast_ok=broadcast_ok,
                          hot=hot, salt_cols=["log_partition", "log_offset"]).drop("_ckey")


def match_posts(posts: DataFrame, customers: DataFrame, keywords: DataFrame,
                phrases: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(matches, rejects)`` for posts against fixed customer and keyword tables.

    ``customers`` is a live table ``(key, value)``; ``keywords`` a live
    dictionary ``(key, topic)``. With ``phrases`` multi-word keys match as
    consecutive words and ``keyword`` is the key as stored.
    """
    valid, rejects = split_valid(posts)
    broadcast_ok = fits_broadcast(customers.select("key", "value"))
    hot = None if broadcast_ok or posts.isStreaming else hot_authors(posts)
    pc = join_customers(valid, customers, hot=hot, broadcast_ok=broadcast_ok)
    dic = keywords.select("key", "topic")
    m = match_phrase_keys(pc, dic) if phrases else match_keywords(pc, dic)
    return m.select(*MATCH_COLUMNS), reject_rows(rejects)


def matches_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match DataFrame of the data folder's posts and live tables (no writes)."""
    m, _ = match_posts(inputs.posts(spark, data_dir),
                       live_customers(inputs.customer_log(spark, data_dir)),
                       live_keywords(inputs.keyword_log(spark, data_dir)))
    return m


def match_and_quarantine(posts: DataFrame, customers: DataFrame, keywords: DataFrame) -> DataFrame:
    """Matches and rejects from one pass over the posts, for broadcast-sized tables.

    Every post gets its reject reason; valid posts take a broadcast left join to
    the customers and, for live customers, the word split and a broadcast join
    to the dictionary; a rejected post passes through as one row. ``output`` is
    ``matches`` or ``rejects``; the other columns are the union of the match and
    reject layouts (columns of the other layout are null). Reading the posts once
    instead of once per output halves the job's scan.
    """
    # Keep only the author name of the user struct, so the scan reads that leaf.
    slim = posts.select("id", "created_at", "text", "log_partition", "log_offset",
                        F.struct(F.col("user.screen_name").alias("screen_name")).alias("user"))
    rows = with_reason(slim).select(
        F.col("id").alias("post_id"), F.col("user.screen_name").alias("user"),
        F.col("text").alias("tweet"), "timestamp", "log_partition", "log_offset", "created_at",
        "reason")
    valid = F.col("reason").isNull()
    c = F.broadcast(customers.select(F.col("key").alias("_ckey"), F.col("value").alias("customer")))
    pc = rows.join(c, (rows["user"] == c["_ckey"]) & rows["reason"].isNull(), "left") \
        .where(F.col("reason").isNotNull() | F.col("customer").isNotNull()).drop("_ckey")
    # A rejected post explodes into one row with no word.
    no_word = F.array(F.lit(None).cast("string"))
    w = pc.select(*pc.columns, F.explode(F.when(valid, words(F.col("tweet"))).otherwise(no_word))
                  .alias("keyword"))
    d = F.broadcast(keywords.select(F.col("key").alias("_key"), "topic"))
    hits = w.join(d, w["keyword"] == d["_key"], "left") \
        .where(F.col("reason").isNotNull() | F.col("topic").isNotNull())
    return hits.select(
        F.when(valid, F.lit("matches")).otherwise(F.lit("rejects")).alias("output"),
        "post_id", "keyword", "user", "customer", F.when(valid, F.col("tweet")).alias("tweet"),
        "topic", "timestamp", "log_partition", "log_offset", "created_at", "reason")


# The table a batch job writes: match and reject columns, partitioned by output.
RECORDS_SCHEMA = ("post_id bigint, keyword string, user string, customer string, tweet string, "
                  "topic string, timestamp timestamp, log_partition int, log_offset bigint, "
                  "created_at string, reason string, output string")
REJECT_COLUMNS = ["post_id", "log_partition", "log_offset", "user", "created_at", "reason"]


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Output ``matches`` or ``rejects`` of a job written by ``run_match_job``;
    an output with no rows reads as empty."""
    cols = MATCH_COLUMNS if name == "matches" else REJECT_COLUMNS
    return (spark.read.schema(RECORDS_SCHEMA).parquet(f"{out_dir}/records")
            .where(F.col("output") == name).select(*cols))


def run_match_job(posts: DataFrame, customers: DataFrame, keywords: DataFrame,
                  out_dir: str, on_invalid: str = "quarantine") -> None:
    """Write outputs ``matches`` and ``rejects`` under ``out_dir`` (``read_output``
    reads them back).

    Both go to one table ``records`` partitioned by ``output``. When both tables
    fit the broadcast limit, one pass over the posts gives both outputs
    (``match_and_quarantine``); otherwise each output is its own pass, with the
    salted shuffle joins of ``match_posts``.
    ``on_invalid="fail"`` checks every post first and raises
    ``InvalidPostError`` naming the first reason found, writing nothing.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    target = f"{out_dir}/records"
    if on_invalid == "quarantine" and fits_broadcast(customers.select("key", "value")) and \
            fits_broadcast(keywords.select("key", "topic")):
        write_table(match_and_quarantine(posts, customers, keywords), target, mode="overwrite",
                    partition_by=["output"])
        return
    matches, rejects = match_posts(posts, customers, keywords)
    if on_invalid == "fail":
        require_valid(posts)
    write_table(matches.withColumn("output", F.lit("matches")), target, mode="overwrite",
                partition_by=["output"])
    if on_invalid == "quarantine":
        write_table(rejects.withColumn("output", F.lit("rejects")), target, mode="append",
                    partition_by=["output"])


def require_valid(posts: DataFrame) -> None:
    """Raise ``InvalidPostError`` with the first reason found, if any post is invalid."""
    first = split_valid(posts)[1].select("reason").limit(1).collect()
    if first:
        raise InvalidPostError(f"invalid post in the post log: {first[0]['reason']}; no matches written")


def store_live_tables(spark: SparkSession, customer_log: DataFrame, keyword_log: DataFrame,
                      out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reduce both changelogs once and store the live tables under ``out_dir``.

    The stored tables cut the lineage: the main plan reads them instead of
    re-running the reductions, their row counts (for the broadcast check) come
    from file metadata, and a retried stage never reaches back to the logs.
    """
    write_table(live_customers(customer_log).select("key", "value"), f"{out_dir}/tables/customers",
                mode="overwrite")
    write_table(live_keywords(keyword_log).select("key", "topic"), f"{out_dir}/tables/keywords",
                mode="overwrite")
    return live_tables(spark, out_dir)


def live_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The tables that ``store_live_tables`` stored."""
    return (spark.read.schema("key string, value string").parquet(f"{out_dir}/tables/customers"),
            spark.read.schema("key string, topic string").parquet(f"{out_dir}/tables/keywords"))


def run_batch_job(spark: SparkSession, data_dir: str, out: str, on_invalid: str) -> DataFrame:
    if on_invalid == "fail":
        require_valid(inputs.posts(spark, data_dir))
    customers, keywords = store_live_tables(spark, inputs.customer_log(spark, data_dir),
                                            inputs.keyword_log(spark, data_dir), out)
    run_match_job(inputs.posts(spark, data_dir), customers, keywords, out, on_invalid=on_invalid)
    return read_output(spark, out, "matches")


def match_posts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job into a fresh folder and return the written matches."""
    return run_batch_job(spark, data_dir, new_work_dir(spark, "matches"), "quarantine")


def match_posts_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict mode: any invalid post stops the job before anything is written."""
    return run_batch_job(spark, data_dir, new_work_dir(spark, "matches-strict"), "fail")


def match_case_insensitive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with dictionary keys lower-cased before reduction."""
    m, _ = match_posts(inputs.posts(spark, data_dir),
                       live_customers(inputs.customer_log(spark, data_dir)),
                       live_keywords(inputs.keyword_log(spark, data_dir), lower_keys=True))
    return m


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with multi-word keys matched as consecutive words."""
    m, _ = match_posts(inputs.posts(spark, data_dir),
                       live_customers(inputs.customer_log(spark, data_dir)),
                       live_keywords(inputs.keyword_log(spark, data_dir)), phrases=True)
    return m


def alerts(matches: DataFrame) -> DataFrame:
    """One alert per (post, topic): repeats and redelivered copies collapse.

    All other columns depend only on the post and the fixed tables, so any
    representative serves; the grouping combines map-side.
    """
    return matches.groupBy("post_id", "topic").agg(
        F.first("user").alias("user"), F.first("customer").alias("customer"),
        F.first("tweet").alias("tweet"), F.first("timestamp").alias("timestamp")
    ).select("post_id", "user", "customer", "tweet", "topic", "timestamp")


def alerts_per_post_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts(matches_of(spark, data_dir))


MATCH_POSTS_BATCH_SQL = f"SELECT * FROM {R.MATCHES}"

MATCH_CASE_INSENSITIVE_KEYS_SQL = MATCH_POSTS_BATCH_SQL.replace(
    "FROM keyword_log WHERE key IS NOT NULL",
    f"FROM (SELECT {R.lower_sql('key')} AS key, value, seq, ts FROM keyword_log) WHERE key IS NOT NULL")

ALERTS_PER_POST_TOPIC_SQL = (
    f"SELECT post_id, any_value(\"user\") AS \"user\", any_value(customer) AS customer, "
    f"any_value(tweet) AS tweet, topic, any_value(\"timestamp\") AS \"timestamp\" "
    f"FROM {R.MATCHES} GROUP BY post_id, topic")


TAP_REPORT_SCHEMA = "tap string, records bigint"


def tap_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job with a tap that counts the match records passing through.

    The matches are written unchanged; the tap's count is stored beside them as
    a one-row report (``taps``), filled by the same write, with no second pass
    over the data.
    """
    from tidings.sources.sinks import tap

    out = new_work_dir(spark, "tapped-matches")
    tapped, observation = tap(matches_of(spark, data_dir), "matches")
    write_table(tapped, f"{out}/matches", mode="overwrite")
    records = observation.get.get("records", 0)
    write_table(spark.createDataFrame([("matches", int(records))], TAP_REPORT_SCHEMA),
                f"{out}/taps", mode="append")
    return spark.read.schema(schemas.MATCH).parquet(f"{out}/matches")


def tap_report(spark: SparkSession, job_dir: str) -> DataFrame:
    """The tap counts written by ``tap_matches`` under ``job_dir``."""
    return spark.read.schema(TAP_REPORT_SCHEMA).parquet(f"{job_dir}/taps")


TAP_MATCHES_SQL = MATCH_POSTS_BATCH_SQL


# Phrase keys: a live key's own words (case kept) equal the post's words from a position on.
_KEY_WORDS = f"regexp_extract_all(key, '{R.WORD_CLASS}')"
MATCH_PHRASES_SQL = (
    f"SELECT p.id AS post_id, k.key AS keyword, p.sn AS \"user\", p.company AS customer, p.text AS tweet, "
    f"k.topic, p.t AS \"timestamp\" FROM "
    f"(SELECT *, unnest(range(1, len(w) + 1)) AS pos FROM "
    f"(SELECT *, {R.words_sql('text')} AS w FROM {R.CUSTOMER_POSTS})) p "
    f"JOIN (SELECT key, topic, {_KEY_WORDS} AS kw FROM {R.LIVE_KEYWORDS} WHERE len({_KEY_WORDS}) > 0) k "
    f"ON p.w[p.pos] = k.kw[1] AND p.w[p.pos:p.pos + len(k.kw) - 1] = k.kw")


REJECT_SCHEMA = ("post_id bigint, log_partition int, log_offset bigint, user string, "
                 "created_at string, reason string")


def quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return its reject output as written: every invalid
    post with its log position, author, creation-time text and reason."""
    out = new_work_dir(spark, "matches")
    run_batch_job(spark, data_dir, out, "quarantine")
    return read_output(spark, out, "rejects")


QUARANTINED_POSTS_SQL = (
    f"SELECT id AS post_id, log_partition, log_offset, sn AS \"user\", created_at, reason FROM ("
    f"SELECT *, CASE WHEN sn IS NULL THEN 'null_user' WHEN text IS NULL THEN 'null_text' "
    f"WHEN created_at IS NULL THEN 'null_created_at' WHEN t IS NULL THEN 'bad_created_at' END AS reason "
    f"FROM {R.POSTS_TIMED}) WHERE reason IS NOT NULL")
