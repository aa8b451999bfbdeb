"""Jobs over the changelogs alone: current tables, compaction, histories and
dictionary health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import WORD_PATTERN
from tidings.operators import changelog as cl
from tidings.plans import inputs, reference_sql as R
from tidings.plans.matches import live_customers, live_keywords
from tidings.session import new_work_dir
from tidings.sources.sinks import changelog_lines, export_text, write_table


def lowercase_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword changelog with lower-cased topics; keys, order and deletes kept."""
    return cl.lowercase_values(inputs.keyword_log(spark, data_dir)).select("key", "value", "seq", "ts")


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer table: latest company per screen name, deletes honoured."""
    return live_customers(inputs.customer_log(spark, data_dir)).select("key", "value", "seq", "ts")


def latest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dictionary: latest lower-cased topic per key, deletes honoured."""
    return live_keywords(inputs.keyword_log(spark, data_dir)).select("key", "topic", "seq", "ts")


def compact_customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the customer changelog to its last record per key, tombstones kept,
    write it, and return the written log."""
    out = new_work_dir(spark, "customer-log-compacted")
    write_table(cl.compact(inputs.customer_log(spark, data_dir)), out, mode="overwrite")
    return spark.read.schema(schemas.CHANGELOG).parquet(out)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company assignment of a screen name with its validity interval."""
    return cl.history(inputs.customer_log(spark, data_dir))


def keyword_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic assignment of a dictionary key with its validity interval."""
    h = cl.history(cl.lowercase_values(inputs.keyword_log(spark, data_dir)))
    return h.select("key", F.col("value").alias("topic"), "seq", "valid_from", "valid_to")


def company_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current companies with their number of screen names."""
    return live_customers(inputs.customer_log(spark, data_dir)).groupBy(
        F.col("value").alias("customer")).agg(F.count(F.lit(1)).alias("screen_names"))


def keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys that collide once case is ignored, with their number of topics."""
    k = live_keywords(inputs.keyword_log(spark, data_dir))
    return (k.groupBy(F.lower("key").alias("folded_key"))
            .agg(F.count(F.lit(1)).alias("keys"), F.countDistinct("topic").alias("topics"))
            .where(F.col("keys") > 1))


def unmatchable_reason(key):
    """Why a dictionary key can never equal a word, or null if it can."""
    one_word = key.rlike(f"^{WORD_PATTERN}\\z")
    return (F.when(key == "", F.lit("empty"))
            .when(~one_word, F.lit("not_one_word"))
            .when(F.lower(key) != key, F.lit("not_lowercase")))


def unmatchable_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live dictionary keys that no word can equal, with the reason."""
    k = live_keywords(inputs.keyword_log(spark, data_dir))
    return k.select("key", "topic", unmatchable_reason(F.col("key")).alias("reason")) \
        .where(F.col("reason").isNotNull())


def export_changelog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer changelog as ``key<TAB>value`` text lines (nulls as ``null``).

    The lines are written as text files; the returned rows carry ``seq`` so the
    lines can be put in log order.
    """
    lines = changelog_lines(inputs.customer_log(spark, data_dir))
    export_text(lines, new_work_dir(spark, "customer-log-text"))
    return lines


def _history_sql(table: str, value: str, value_name: str) -> str:
    return (f"SELECT key, {value} AS {value_name}, seq, valid_from, valid_to FROM ("
            f"SELECT key, value, seq, ts AS valid_from, lead(ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to "
            f"FROM (SELECT DISTINCT key, value, seq, ts FROM {table} WHERE key IS NOT NULL)) "
            f"WHERE value IS NOT NULL")


LOWERCASE_TOPICS_SQL = f"SELECT key, {R.lower_sql('value')} AS value, seq, ts FROM keyword_log"
LATEST_CUSTOMERS_SQL = f"SELECT key, value, seq, ts FROM {R.LIVE_CUSTOMERS}"
LATEST_KEYWORDS_SQL = f"SELECT key, topic, seq, ts FROM {R.LIVE_KEYWORDS}"
COMPACT_CUSTOMER_LOG_SQL = f"SELECT key, value, seq, ts FROM {R.latest_sql('customer_log')}"
CUSTOMER_HISTORY_SQL = _history_sql("customer_log", "value", "value")
KEYWORD_HISTORY_SQL = _history_sql("keyword_log", R.lower_sql("value"), "topic")
COMPANY_ROSTER_SQL = (f"SELECT value AS customer, count(*) AS screen_names FROM {R.LIVE_CUSTOMERS} "
                      f"GROUP BY value")
KEYWORD_CONFLICTS_SQL = (f"SELECT {R.lower_sql('key')} AS folded_key, count(*) AS keys, "
                         f"count(DISTINCT topic) AS topics FROM {R.LIVE_KEYWORDS} GROUP BY 1 HAVING count(*) > 1")
UNMATCHABLE_KEYWORDS_SQL = (
    f"SELECT key, topic, CASE WHEN key = '' THEN 'empty' "
    f"WHEN NOT regexp_full_match(key, '{R.WORD_CLASS}') THEN 'not_one_word' "
    f"WHEN {R.lower_sql('key')} <> key THEN 'not_lowercase' END AS reason "
    f"FROM {R.LIVE_KEYWORDS} WHERE key = '' OR NOT regexp_full_match(key, '{R.WORD_CLASS}') "
    f"OR {R.lower_sql('key')} <> key")
EXPORT_CHANGELOG_TEXT_SQL = ("SELECT seq, coalesce(key, 'null') || chr(9) || coalesce(value, 'null') AS line "
                             "FROM customer_log")
