"""Results that must not depend on micro-batches, restarts or earlier runs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tidings.plans.matches import quarantined_posts
from tidings.plans.snapshots import merge_log_into
from tidings.plans.uploads import load_customer_uploads
from tidings.session import new_work_dir
from tidings.sources.uploads import lines_of_files
from tidings.sources.wire import decode_reason


@pytest.fixture(scope="module")
def split_tables(spark, small_dir):
    """The small tables in four files each, cut by their own time."""
    path = new_work_dir(spark, "split")
    for name, time in (("posts", "log_time"), ("customer_log", "ts"), ("keyword_log", "ts")):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        cuts = rows.select(F.percentile_approx(F.col(time).cast("double"), [0.25, 0.5, 0.75])).first()[0]
        part = sum((F.when(F.col(time).cast("double") > c, 1).otherwise(0) for c in cuts), F.lit(0))
        for k in range(4):
            rows.where(part == k).coalesce(1).write.mode("append").parquet(f"{path}/{name}.parquet")
    return path


def test_only_whole_json_objects_decode(spark):
    texts = ['{"id":1} x', '{"id":1}{"id":2}', '{"id":1}]', "{'id':1}", '{"id":1,"t":"a\tb"}', '{"id":1},0]']
    rows = spark.createDataFrame([(t.encode(),) for t in [*texts, ' {"id":1,"t":"]}"} ']], "value binary")
    assert [r[0] for r in rows.coalesce(1).select(decode_reason(F.col("value"))).collect()] == ["not_object"] * 6 + [None]


def test_file_end_is_not_a_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ty\n\nz\n")
    (tmp_path / "b.txt").write_text("")
    assert [(r.line_no, r.line) for r in lines_of_files(spark, str(tmp_path)).orderBy("line_no").collect()] == [
        (1, "x\ty"), (2, ""), (3, "z")]


def test_lines_of_a_file_read_in_many_splits(spark, tmp_path):
    rng = random.Random(9)
    texts = {f"{name}.txt": ["x" * rng.choice([0, 1, 5, 300]) + f"{i}\r" * rng.randint(0, 1) for i in range(900)] + ["end"]
             for name in "abc"}
    for name, rows in texts.items():
        (tmp_path / name).write_text("\n".join(rows), newline="")
    keys = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        lines = lines_of_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 20
        got = {(r.path.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == {(name, i): line for name, rows in texts.items() for i, line in enumerate(rows, 1)}


def test_loads_and_merges_continue_their_targets(spark, small_dir):
    target = new_work_dir(spark, "log")
    first = load_customer_uploads(spark, small_dir, target)
    n, top = first.agg(F.count("*"), F.max("seq")).first()
    second = load_customer_uploads(spark, small_dir, target)
    assert (second.count(), spark.read.parquet(target).count()) == (n, 2 * n)
    assert second.agg(F.min("seq")).first()[0] > top

    # Made-up changes: one key more, in a later merge.
    table = new_work_dir(spark, "table")
    kind = "key string, value string, seq long, ts timestamp"
    merge_log_into(spark, spark.createDataFrame([("ada", "Acme", 1, None), ("bo", "Bolt", 2, None)], kind), table)
    last = merge_log_into(spark, spark.createDataFrame([("cy", "Cog", 3, None), ("bo", None, 4, None)], kind), table)
    assert sorted(r.key for r in last.where("value is not null").collect()) == ["ada", "cy"]
