"""The matching service between message logs."""

import pytest
from pyspark.sql import functions as F
from tidings.session import new_work_dir
from tidings.sources.wire import append_messages
from tidings.streaming.messages import match_log_to_log


@pytest.fixture(scope="module")
def arriving(spark, small_dir):
    """The message log in three files, and the changelogs."""
    path = new_work_dir(spark, "arriving")
    for name in ("customer_log", "keyword_log"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    wire = spark.read.parquet(f"{small_dir}/post_wire.parquet")
    for k in range(3):
        wire.where(F.col("offset") % 3 == k).coalesce(1).write.mode("append").parquet(f"{path}/post_wire.parquet")
    return path


def test_stopped_service_goes_on_in_a_log_that_holds_messages(spark, small_dir, arriving):
    job_dir, log = new_work_dir(spark, "service"), new_work_dir(spark, "log")
    # A made-up message that another writer left.
    append_messages(spark.createDataFrame([(b"k", b"{}")], "key binary, value binary"), log, "earlier")
    once = match_log_to_log(spark, arriving, job_dir, log).count()
    assert match_log_to_log(spark, arriving, job_dir, log).count() == once
    spark.read.parquet(f"{small_dir}/post_wire.parquet").write.mode("append").parquet(f"{arriving}/post_wire.parquet")
    assert match_log_to_log(spark, arriving, job_dir, log).count() - 1 == 2 * (once - 1)
