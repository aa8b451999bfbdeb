"""Readers, writers and codecs: write to a fresh folder, read back, compare."""

import json
import os
import tempfile

from golden import frames
from helpers import assert_same_rows
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators.feed import filter_feed, rules_frame
from tidings.sources.sinks import changelog_lines, export_log
from tidings.sources.tables import read_changelog, read_posts
from tidings.sources.uploads import load_key_value_files
from tidings.sources.wire import decode_post_records, decode_records, encode_posts, encode_records


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _posts(spark, sf_dir):
    return read_posts(spark, f"{sf_dir}/posts.parquet")


def test_posts_through_json_files(spark, sf_dir):
    out = _scratch()
    posts = _posts(spark, sf_dir)
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    posts.write.mode("overwrite").options(**micros).json(out)
    back = read_posts(spark, out, fmt="json", options=micros)
    flat = [F.to_json(F.struct("user")).alias("user_json"), F.to_json(F.struct("entities")).alias("ent_json")]
    cols = ["id", "created_at", "text", "lang", "is_retweet", "log_partition", "log_offset", "log_time"]
    assert_same_rows(back.select(*cols, *flat), posts.select(*cols, *flat).toPandas())


def test_posts_encode_decode_round_trip(spark, sf_dir):
    posts = _posts(spark, sf_dir)
    msgs = encode_posts(posts)
    wire = msgs.select("key", "value", F.lit("posts").alias("topic"),
                       F.lit(0).alias("partition"),
                       F.monotonically_increasing_id().alias("offset"),
                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded, failures = decode_post_records(wire)
    assert failures.count() == posts.where(F.col("id").isNull()).count()
    fields = [f.name for f in schemas.POST.fields]
    cmp = [F.to_json(F.struct(*fields)).alias("j")]
    assert_same_rows(decoded.select(*cmp), posts.where(F.col("id").isNotNull()).select(*cmp).toPandas())


def test_generic_records_round_trip(spark):
    df = spark.createDataFrame([("ada", 1, None), ("bo", None, "x\ny")], "user string, n long, note string")
    enc = encode_records(df, key=F.col("user").cast("binary"))
    back = decode_records(enc, df.schema)
    assert sorted(map(tuple, back.select("user", "n", "note").collect()), key=str) == \
        sorted(map(tuple, df.collect()), key=str)
    assert [bytes(r.key).decode() for r in enc.orderBy("key").collect()] == ["ada", "bo"]


def test_export_log_json_and_text(spark, sf_dir):
    log = read_changelog(spark, f"{sf_dir}/customer_log.parquet")
    out_json, out_text = _scratch() + "/j", _scratch() + "/t"
    export_log(log, out_json, "json")
    export_log(log, out_text, "text")
    lines = [r.value for r in spark.read.text(out_json).collect()]
    assert len(lines) == log.count()
    keys = sorted(str(json.loads(x).get("key")) for x in lines)
    assert keys == sorted(str(r.key) for r in log.collect())
    text = sorted(r.value for r in spark.read.text(out_text).collect())
    assert text == sorted(r.line for r in changelog_lines(log).collect())


def test_load_key_value_files(spark):
    folder = _scratch()
    # Made-up upload files.
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("﻿ada\tAcme\r\nbo\tBirch Co\tLtd\n\nno separator\ncy\t")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write("di\tDelta")
    recs, rejects = load_key_value_files(spark, folder)
    got = sorted((os.path.basename(r.path), r.line_no, r.key, r.value) for r in recs.collect())
    assert got == [("a.txt", 1, "ada", "Acme"), ("a.txt", 2, "bo", "Birch Co\tLtd"),
                   ("a.txt", 5, "cy", ""), ("b.txt", 1, "di", "Delta")]
    assert sorted(r.line_no for r in rejects.collect()) == [3, 4]
    seqs = [r.seq for r in sorted(recs.collect(), key=lambda r: (r.path, r.line_no))]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


def test_feed_filter_from_lists(spark):
    p, _, _ = frames(spark)
    kept = sorted(r.id for r in filter_feed(p, rules_frame(spark, follow=[2], terms=["wind solar"])).collect())
    assert kept == [1, 2, 8]
