"""The matching job as a service between message logs.

Raw post messages come in, keyed match messages go out, and the customer and keyword
tables change meanwhile. Every micro-batch of posts first takes in the changes that have
arrived; a post then sees the tables as of its own arrival, so how the posts are cut into
micro-batches changes nothing. Undecodable messages and invalid posts are put aside with
their reason under the job's folder.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas
from tidings.operators.posts import reject_rows, split_valid
from tidings.plans import inputs
from tidings.plans.replay import match_posts_at
from tidings.session import new_work_dir
from tidings.sources.sinks import write_table
from tidings.sources.wire import (append_messages, decode_records, keyed_messages, land_post_records,
                                  landed_posts, read_messages)
from tidings.streaming.live import LiveTable, company_intervals, topic_intervals
from tidings.streaming.runner import DEFAULT_TRIGGER, batch_folder, finish, limit_options


def start_match_service(spark: SparkSession, messages: DataFrame, customer_log: DataFrame, keyword_log: DataFrame,
                        job_dir: str, log: str, trigger: dict | None = None) -> StreamingQuery:
    """Match a stream of raw post messages and append the matches to the log in folder ``log``.

    The three inputs are streams. With ``trigger={"processingTime": "10 seconds"}`` the
    service runs until it is stopped; by default it ends once it has caught up. Started
    again with the same ``job_dir`` it goes on where it stopped. Each micro-batch has its
    own part of the log, which a repeated one replaces, so no match is lost or doubled.

    ``job_dir`` gets ``landed`` (decoded posts and, with their reason, messages that
    don't decode) and ``rejects`` (invalid posts), by micro-batch.
    """
    customers, keywords = (LiveTable(spark, changes, side, job_dir)
                           for side, changes in (("customer", customer_log), ("keyword", keyword_log)))
    writer = f"job-{zlib.crc32(job_dir.encode()):08x}"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch_folder(f"{job_dir}/landed", batch_id)
        land_post_records(batch, landed)
        posts = landed_posts(spark, landed)
        _, invalid = split_valid(posts)
        write_table(reject_rows(invalid), batch_folder(f"{job_dir}/rejects", batch_id), mode="overwrite")
        matches = match_posts_at(posts, None, None, "log_time", company_intervals(customers.intervals()),
                                 topic_intervals(keywords.intervals()))
        append_messages(keyed_messages(matches), log, f"{writer}-{batch_id}")

    return (messages.writeStream.foreachBatch(run_batch).option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def matches_in(messages: DataFrame) -> DataFrame:
    """Match messages as rows: the matched word and the five fields of the record."""
    return decode_records(messages, schemas.MATCH_RECORD).select(
        F.col("key").cast("string").alias("keyword"), "user", "customer", "tweet", "topic",
        F.timestamp_millis("timestamp").alias("timestamp"))


def match_log_to_log(spark: SparkSession, data_dir: str, job_dir: str | None = None, log: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the service over all post messages that have arrived and read the output log."""
    job_dir, options = job_dir or new_work_dir(spark, "match-service"), limit_options(max_files_per_trigger)
    log = log or f"{job_dir}/matches"
    finish(start_match_service(
        spark, inputs.post_wire(spark, data_dir, streaming=True, options=options),
        inputs.customer_log(spark, data_dir, streaming=True, options=options),
        inputs.keyword_log(spark, data_dir, streaming=True, options=options), job_dir, log))
    return matches_in(read_messages(spark, log))
