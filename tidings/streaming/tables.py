"""Keeping the current customer table up to date from its changelog stream.

Each micro-batch is merged into the stored table (``sources.keyed``), which rewrites only
the buckets of its keys, with ``operators.changelog.merge_increment``: a change applies
only if its seq is above the stored seq of its key, deletes leave a tombstone that
remembers the seq. A replayed batch writes its own version again from the previous one, so
restarts are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import changelog as cl
from tidings.plans import inputs, reference_sql as R
from tidings.session import new_work_dir
from tidings.sources.keyed import KeyedTable
from tidings.streaming.runner import DEFAULT_TRIGGER, finish, limit_options

TARGET_SCHEMA = "key string, value string, seq bigint"


def current_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored current table of a changelog, deletes kept, under ``root``."""
    return KeyedTable(spark, root, TARGET_SCHEMA)


def start_snapshot_stream(spark: SparkSession, changelog: DataFrame, job_dir: str,
                          trigger: dict | None = None):
    table = current_table(spark, f"{job_dir}/snapshot")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, cl.increment_changes(batch), cl.merge_increment)

    return (changelog.writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def customer_snapshot_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the snapshot stream until caught up and return the current table."""
    job_dir = job_dir or new_work_dir(spark, "customer-snapshot-stream")
    log = inputs.customer_log(spark, data_dir, streaming=True,
                              options=limit_options(max_files_per_trigger))
    finish(start_snapshot_stream(spark, log, job_dir))
    return cl.live(current_table(spark, f"{job_dir}/snapshot").read())


CUSTOMER_SNAPSHOT_STREAM_SQL = f"SELECT key, value, seq FROM {R.LIVE_CUSTOMERS}"
