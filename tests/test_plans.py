"""Physical plans of the flagship job: pruned scans, no Python, and no shuffle
of posts beyond spreading a scan with fewer splits than cores."""

import tempfile

from tidings.plans import inputs
from tidings.plans.matches import match_and_quarantine, match_posts, store_live_tables
from tidings.sources.tables import spread_scan


def _flagship_plan(spark, sf_dir, one_pass=False):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    customers, keywords = store_live_tables(spark, inputs.customer_log(spark, sf_dir),
                                            inputs.keyword_log(spark, sf_dir), out)
    if one_pass:
        m = match_and_quarantine(inputs.posts(spark, sf_dir), customers, keywords)
    else:
        m, _ = match_posts(inputs.posts(spark, sf_dir), customers, keywords)
    m.collect()
    plan = m._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_flagship_plan(spark, sf_dir):
    plan = _flagship_plan(spark, sf_dir)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 2
    _only_broadcasts_and_spread(plan)
    # Pruned to four leaves, plus the log position when the scan is spread.
    assert "ReadSchema: struct<id:bigint,created_at:string,user:struct<screen_name:string>,text:string" in plan
    assert "IsNotNull(user.screen_name)" in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def _only_broadcasts_and_spread(plan):
    # The two broadcasts of the stored tables, plus at most one exchange that
    # spreads a scan with fewer splits than cores by log position.
    assert plan.count("BroadcastExchange") == 2
    spread = plan.count("Exchange hashpartitioning(log_partition")
    assert spread <= 1 and plan.count("Exchange") == 2 + spread


def test_one_pass_job_plan_reads_posts_once(spark, sf_dir):
    plan = _flagship_plan(spark, sf_dir, one_pass=True)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == plan.count("LeftOuter, BuildRight") == 2
    _only_broadcasts_and_spread(plan)
    assert plan.count("posts.parquet]") == 1


def test_spread_scan_leaves_large_scans_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, cores).withColumnRenamed("id", "k")
    assert spread_scan(wide, "k") is wide
    narrow = spark.range(0, 1000, 1, 1).withColumnRenamed("id", "k")
    spread = spread_scan(narrow, "k")
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.k for r in spread.collect()) == list(range(1000))
