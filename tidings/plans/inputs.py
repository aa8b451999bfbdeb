"""Reading a job's inputs from a data folder holding one parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas
from tidings.session import in_utc
from tidings.sources.tables import (read_changelog, read_posts, read_source, spread_scan,
                                    table_path as _table_path)


def table_path(data_dir: str, name: str, streaming: bool = False) -> str:
    """Path of table ``name``; for a stream, a one-entry glob so that a table
    stored as a single file can be watched like a folder."""
    if streaming:
        return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return _table_path(data_dir, name)


def posts(spark: SparkSession, data_dir: str, streaming: bool = False,
          options: dict | None = None) -> DataFrame:
    return spread_scan(read_posts(in_utc(spark), table_path(data_dir, "posts", streaming), streaming,
                                  options=options), "log_partition", "log_offset")


def customer_log(spark: SparkSession, data_dir: str, streaming: bool = False,
                 options: dict | None = None) -> DataFrame:
    return read_changelog(in_utc(spark), table_path(data_dir, "customer_log", streaming), streaming, options=options)


def keyword_log(spark: SparkSession, data_dir: str, streaming: bool = False,
                options: dict | None = None) -> DataFrame:
    return read_changelog(in_utc(spark), table_path(data_dir, "keyword_log", streaming), streaming, options=options)


def post_wire(spark: SparkSession, data_dir: str, streaming: bool = False,
              options: dict | None = None) -> DataFrame:
    return spread_scan(read_source(in_utc(spark), table_path(data_dir, "post_wire", streaming), schemas.WIRE,
                                   streaming, options=options), "partition", "offset")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(in_utc(spark), table_path(data_dir, "upload_lines"), schemas.UPLOAD_LINES)


def feed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(in_utc(spark), table_path(data_dir, "feed_rules"), schemas.FEED_RULES)
