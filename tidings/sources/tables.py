"""Readers for the landed logs and tables.

A *source* is either a folder/file path (parquet by default, or ``fmt="json"``)
or, for message logs, ``fmt="kafka"`` with reader options. Batch readers prune
columns and push filters down to parquet; streaming readers take the same
schema, so a job's transforms are shared between the two modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _reader(spark: SparkSession, streaming: bool, options: dict | None):
    r = spark.readStream if streaming else spark.read
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def read_source(spark: SparkSession, source: str, schema: StructType,
                streaming: bool = False, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """Read ``source`` with a fixed schema; never infer one."""
    r = _reader(spark, streaming, options).schema(schema)
    return r.format(fmt).load(source)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None, streaming: bool = False,
               options: dict | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    path = table_path(data_dir, name)
    if schema is None and not streaming:
        return spark.read.parquet(path)
    return read_source(spark, path, schema, streaming, "parquet", options)


def read_posts(spark: SparkSession, source: str, streaming: bool = False,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The post log as typed nested rows with log position and arrival time.

    With ``fmt="kafka"`` the records are decoded from JSON payloads (see
    ``tidings.sources.wire``); the Kafka partition, offset and timestamp become
    ``log_partition``, ``log_offset`` and ``log_time``.
    """
    if fmt == "kafka":
        from tidings.sources.wire import decode_post_records
        raw = _reader(spark, streaming, options).format("kafka").load()
        decoded, _ = decode_post_records(raw)
        return decoded
    return read_source(spark, source, schemas.POST_LOG, streaming, fmt, options)


def read_changelog(spark: SparkSession, source: str, streaming: bool = False,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A string key/value changelog as ``(key, value, seq, ts)``.

    From Kafka, key and value are cast to strings, the offset becomes ``seq``
    and the record timestamp ``ts``; offsets order a key's records as long as
    the key stays in one partition, which keyed producers guarantee.
    """
    if fmt == "kafka":
        raw = _reader(spark, streaming, options).format("kafka").load()
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("offset").alias("seq"),
            F.col("timestamp").alias("ts"))
    return read_source(spark, source, schemas.CHANGELOG, streaming, fmt, options)


def read_wire(spark: SparkSession, source: str, streaming: bool = False,
              options: dict | None = None) -> DataFrame:
    """Raw message records ``(key, value, topic, partition, offset, timestamp, timestampType)``."""
    return read_source(spark, source, schemas.WIRE, streaming, "parquet", options)


def read_upload_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, schemas.UPLOAD_LINES)


def read_feed_rules(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, schemas.FEED_RULES)


def spread_scan(df: DataFrame, *cols: str) -> DataFrame:
    """Spread a batch scan that yields fewer partitions than the session has
    cores over that many partitions, by a hash of ``cols``.

    A small table stored as one file with one row group is read by a single
    task, which would then do all of the downstream work alone. A large input
    already has at least as many splits as cores and is returned unchanged, so
    it is never shuffled here. The hash is deterministic, so a retried task
    gets the same rows. Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(c) for c in cols])
