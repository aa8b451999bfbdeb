import os
import tempfile

from tidings.cli import JOBS, main


def test_every_job_is_listed():
    assert len(JOBS) == 67
    assert "match_posts_batch" in JOBS


def test_cli_writes_a_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "roster")
    assert main(["company_roster", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
