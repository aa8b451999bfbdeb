"""Bulk uploads: pairs equal the reference SQL; seq is unique and follows (path, line_no)."""

import datetime as dt

from helpers import assert_same_rows
from pyspark.sql import functions as F

from tidings import schemas
from tidings.plans import uploads
from tidings.sources.uploads import dense_path_rank, parse_upload_lines


def _check_seq(df):
    rows = sorted(df.select("path", "line_no", "seq").collect())
    seqs = [r.seq for r in rows]
    assert len(set(seqs)) == len(seqs)
    assert seqs == sorted(seqs)


def test_customer_uploads(spark, sf_dir, duck):
    got = uploads.load_customer_uploads(spark, sf_dir)
    assert_same_rows(got.select("path", "line_no", "key", "value"),
                     duck.execute(uploads.LOADED_CUSTOMER_PAIRS_SQL).df())
    _check_seq(got)


def test_keyword_uploads(spark, sf_dir, duck):
    got = uploads.load_keyword_uploads(spark, sf_dir)
    assert_same_rows(got.select("path", "line_no", "key", "value"),
                     duck.execute(uploads.LOADED_KEYWORD_PAIRS_SQL).df())
    _check_seq(got)


def test_odd_lines(spark):
    # Made-up upload lines: BOM, CR ends, blank lines, extra tabs, empty values.
    lines = [("uploads/keywords/b.txt", 1, "\ufeffsolar\tEnergy\r"),
             ("uploads/keywords/b.txt", 2, "\r"),
             ("uploads/keywords/b.txt", 3, "heat pump Heating"),
             ("uploads/keywords/b.txt", 4, "wind\tEnergy\t2\r"),
             ("uploads/keywords/b.txt", 5, " x \t "),
             ("uploads/keywords/b.txt", 6, "empty\t"),
             ("uploads/keywords/a.txt", 1, "first\tA"),
             ("uploads/keywords/a.txt", 2, ""),
             ("uploads/keywords/a.txt", 3, "a\r\r")]
    df = spark.createDataFrame(lines, schemas.UPLOAD_LINES)
    recs, rejects = parse_upload_lines(df, seq_base=1000, load_time=F.lit(dt.datetime(2026, 1, 1)))
    got = {(r.path[-5:], r.line_no): (r.key, r.value) for r in recs.collect()}
    assert got == {("b.txt", 1): ("solar", "Energy"), ("b.txt", 4): ("wind", "Energy\t2"),
                   ("b.txt", 5): (" x ", " "), ("b.txt", 6): ("empty", ""),
                   ("a.txt", 1): ("first", "A")}
    assert sorted((r.path[-5:], r.line_no) for r in rejects.collect()) == [
        ("a.txt", 2), ("a.txt", 3), ("b.txt", 2), ("b.txt", 3)]
    _check_seq(recs)
    assert min(r.seq for r in recs.collect()) > 1000


def test_dense_path_rank_over_many_partitions(spark):
    paths = spark.createDataFrame([(f"p{i:04d}",) for i in range(500)] * 2, "path string").repartition(7)
    ranks = sorted((r.path, r.path_rank) for r in dense_path_rank(paths).collect())
    assert ranks == [(f"p{i:04d}", i) for i in range(500)]


def test_space_separated_files(spark):
    # Made-up customer lines separated by a space.
    df = spark.createDataFrame([("u/c.txt", 1, "ada Acme Corp"), ("u/c.txt", 2, "bo")],
                               schemas.UPLOAD_LINES)
    recs, rejects = parse_upload_lines(df, sep=" ")
    assert [(r.key, r.value) for r in recs.collect()] == [("ada", "Acme Corp")]
    assert [r.line_no for r in rejects.collect()] == [2]
