"""Jobs on message logs in Avro, the form in which registry-based consumers read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.plans import inputs
from tidings.plans.matches import read_output, run_match_job, store_live_tables
from tidings.session import new_work_dir
from tidings.sources import avro
from tidings.sources.wire import (append_messages, avro_messages, commit_messages, decode_reason, land_avro_records,
                                  landed_posts, registry_framed)

STRICT_POST_AVRO = avro.avro_schema_of(schemas.STRICT_POST, "post")


def match_avro_messages(messages: DataFrame, customer_log: DataFrame, keyword_log: DataFrame, job_dir: str,
                        log: str | None = None, schema_id: int = 1) -> DataFrame:
    """The matching job from Avro post messages to Avro match messages.

    ``messages`` have the message-log layout. They are decoded once into
    ``<job_dir>/landed``, which also holds those that don't decode with their reason; the
    batch job then matches the posts and puts invalid ones aside (``read_output``). The
    match messages of this run are appended to the log in folder ``log`` (by default under
    ``job_dir``) and returned; ``schema_id`` is the registry's number of their schema.
    """
    spark = messages.sparkSession
    land_avro_records(messages, f"{job_dir}/landed")
    customers, keywords = store_live_tables(spark, customer_log, keyword_log, job_dir)
    run_match_job(landed_posts(spark, f"{job_dir}/landed"), customers, keywords, job_dir)
    return append_messages(avro_messages(read_output(spark, job_dir, "matches"), schema_id),
                           log or f"{job_dir}/messages", f"run-{uuid.uuid4().hex[:12]}")


CONVERTED_SCHEMA = ("key binary, value binary, partition int, offset bigint, timestamp timestamp, reason string, "
                    "converted boolean")


def convert_messages(wire: DataFrame, out_dir: str, schema_id: int = 1) -> DataFrame:
    """Turn JSON post messages into Avro ones, one per log position, and read the result.

    One pass writes the new message log in folder ``out_dir`` (``read_messages`` reads it)
    and, as ``<out_dir>/converted=false``, the messages left out: the ``reason`` is that of
    ``decode_reason``, or ``no_fit`` for a post that lacks a required field or has a value of
    another type or range.
    """
    text = F.col("value").cast("string")
    rows = wire.dropDuplicates(["partition", "offset"]).withColumn("reason", decode_reason(F.col("value")))
    # Only messages that decode are handed to the converter.
    rows = rows.withColumn("record", avro.encode_json(F.when(F.col("reason").isNull(), text), STRICT_POST_AVRO))
    rows = rows.select("key", registry_framed(F.col("record"), schema_id).alias("value"), "partition", "offset",
                       "timestamp", F.coalesce("reason", F.when(F.col("record").isNull(), F.lit("no_fit"))).alias("reason"),
                       F.col("record").isNotNull().alias("converted"))
    rows.write.mode("overwrite").partitionBy("converted").parquet(out_dir)
    commit_messages(wire.sparkSession, out_dir, "converted", "converted=true")
    return wire.sparkSession.read.schema(CONVERTED_SCHEMA).parquet(out_dir)


def convert_post_log_to_avro(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The JSON post log as Avro messages with their log position."""
    done = convert_messages(inputs.post_wire(spark, data_dir), out_dir or new_work_dir(spark, "avro-posts"))
    return done.where("converted").select("partition", "offset", "value")
