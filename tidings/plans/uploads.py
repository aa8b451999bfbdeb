"""Bulk loads of raw upload files into changelog records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators.matching import match_keywords
from tidings.operators.posts import split_valid
from tidings.plans import inputs, reference_sql as R
from tidings.plans.matches import join_customers, live_customers, live_keywords
from tidings.plans.replay import store_table
from tidings.session import new_work_dir
from tidings.sources.sinks import write_table
from tidings.sources.tables import read_changelog
from tidings.sources.uploads import clean_line, load_key_values

CUSTOMER_UPLOADS = "uploads/customers/"
KEYWORD_UPLOADS = "uploads/keywords/"


def next_seq(spark: SparkSession, changelog_dir: str) -> int:
    """The first ``seq`` above all records of a stored changelog, which may not exist yet."""
    try:
        top = spark.read.schema(schemas.CHANGELOG).parquet(changelog_dir).agg(F.max("seq")).first()[0]
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        top = None
    return 0 if top is None else top + 1


def append_uploads(spark: SparkSession, lines: DataFrame, prefix: str, changelog_dir: str) -> DataFrame:
    """Append the upload lines of files under ``prefix`` to a stored changelog, behind the
    records that it holds. Lines without a separator go to ``<changelog_dir>-rejects``.
    Returns the appended records with the path and number of their lines."""
    first = next_seq(spark, changelog_dir)
    records, rejects = load_key_values(lines, prefix, seq_base=first)
    write_table(rejects, f"{changelog_dir}-rejects", mode="append")
    write_table(records, changelog_dir, mode="append")
    return spark.read.schema(records.schema).parquet(changelog_dir).where(F.col("seq") >= first)


def load_customer_uploads(spark: SparkSession, data_dir: str, changelog_dir: str | None = None) -> DataFrame:
    """Customer upload lines appended to a customer changelog (default: a new one)."""
    return append_uploads(spark, inputs.upload_lines(spark, data_dir), CUSTOMER_UPLOADS,
                          changelog_dir or new_work_dir(spark, "customer-uploads"))


def load_keyword_uploads(spark: SparkSession, data_dir: str, changelog_dir: str | None = None) -> DataFrame:
    """Keyword upload lines appended to a keyword changelog (default: a new one)."""
    return append_uploads(spark, inputs.upload_lines(spark, data_dir), KEYWORD_UPLOADS,
                          changelog_dir or new_work_dir(spark, "keyword-uploads"))


def upload_rollout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the bulk uploads change: every keyword of a post whose company or topic
    differs once they are appended to the changelogs, or that matches only before or
    only after.

    Each table holds a key's old and new value side by side, so that the posts are read
    and matched once for both.
    """
    out, lines = new_work_dir(spark, "upload-rollout"), inputs.upload_lines(spark, data_dir)

    def old_and_new(log: DataFrame, prefix: str, live: Callable[[DataFrame], DataFrame], column: str) -> DataFrame:
        path = f"{out}/{column}"
        write_table(log, path)
        old = live(log).select("key", F.col(column).alias("old"))
        append_uploads(spark, lines, prefix, path)
        new = live(read_changelog(spark, path)).select("key", F.col(column).alias("new"))
        return store_table(spark, old.join(new, "key", "full_outer").select(
            "key", F.struct("old", "new").alias(column)), f"{path}-old-and-new")

    customers = old_and_new(inputs.customer_log(spark, data_dir), CUSTOMER_UPLOADS, live_customers, "value")
    keywords = old_and_new(inputs.keyword_log(spark, data_dir), KEYWORD_UPLOADS, live_keywords, "topic")
    valid, _ = split_valid(inputs.posts(spark, data_dir))
    found = match_keywords(join_customers(valid, customers), keywords)

    def side(when: str, column: str) -> Column:
        both = F.col(f"customer.{when}").isNotNull() & F.col(f"topic.{when}").isNotNull()
        return F.when(both, F.col(f"{column}.{when}")).alias(f"{when}_{column}")

    return found.select("log_partition", "log_offset", "keyword", "post_id", "user", side("old", "customer"),
                        side("new", "customer"), side("old", "topic"), side("new", "topic")) \
        .where("not (old_customer <=> new_customer and old_topic <=> new_topic)") \
        .dropDuplicates(["log_partition", "log_offset", "keyword"])


def upload_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines of any file that hold no separator, blank lines included."""
    lines = inputs.upload_lines(spark, data_dir)
    return lines.where(F.instr(clean_line(F.col("line")), "\t") == 0).select(
        "path", "line_no", "line", F.lit("no_separator").alias("reason"))


UPLOAD_LINE_REJECTS_SQL = (
    "SELECT path, line_no, line, 'no_separator' AS reason FROM upload_lines "
    "WHERE strpos(regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', ''), chr(9)) = 0")


def _loaded_sql(prefix: str) -> str:
    clean = "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')"
    return (f"SELECT path, line_no, split_part(c, chr(9), 1) AS key, substr(c, strpos(c, chr(9)) + 1) AS value "
            f"FROM (SELECT path, line_no, {clean} AS c FROM upload_lines WHERE starts_with(path, '{prefix}')) "
            f"WHERE strpos(c, chr(9)) > 0")


# Keys and values of the loaded records; seq and ts are assigned at load time.
LOADED_CUSTOMER_PAIRS_SQL = _loaded_sql(CUSTOMER_UPLOADS)
LOADED_KEYWORD_PAIRS_SQL = _loaded_sql(KEYWORD_UPLOADS)


def _appended_sql(log: str, pairs: str) -> str:
    return (f"FROM (SELECT key, value, seq, ts FROM {log} UNION ALL SELECT key, value, (SELECT max(seq) FROM {log}) "
            f"+ row_number() OVER (ORDER BY path, line_no), NULL FROM ({pairs})) WHERE")


_OLD = R.MATCHES.replace("SELECT w.id AS", "SELECT DISTINCT w.log_partition, w.log_offset, w.id AS")
_NEW = _OLD.replace("FROM customer_log WHERE", _appended_sql("customer_log", LOADED_CUSTOMER_PAIRS_SQL)) \
    .replace("FROM keyword_log WHERE", _appended_sql("keyword_log", LOADED_KEYWORD_PAIRS_SQL))
UPLOAD_ROLLOUT_CHANGES_SQL = (
    f"SELECT log_partition, log_offset, keyword, coalesce(o.post_id, n.post_id) AS post_id, "
    f"coalesce(o.\"user\", n.\"user\") AS \"user\", o.customer AS old_customer, n.customer AS new_customer, "
    f"o.topic AS old_topic, n.topic AS new_topic FROM {_OLD} o FULL JOIN {_NEW} n "
    f"USING (log_partition, log_offset, keyword) "
    f"WHERE o.customer IS DISTINCT FROM n.customer OR o.topic IS DISTINCT FROM n.topic")
