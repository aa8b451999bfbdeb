"""tidings: find out which known customers talk about which topics in a feed of short posts.

The library is a set of DataFrame -> DataFrame functions on Apache Spark. The same
transforms serve batch backfills, point-in-time replays and Structured Streaming
queries:

* ``tidings.sources``   -- read post logs, changelogs, raw message records and
  bulk-upload text; write match logs and exports.
* ``tidings.functions`` -- column expressions: post-time parsing, word splitting.
* ``tidings.operators`` -- changelog reduction, validation, skew-aware joins,
  keyword and phrase matching, feed filtering.
* ``tidings.plans``     -- whole jobs and reports built from the operators, each
  with a ``(spark, data_dir)`` entry point.
* ``tidings.streaming`` -- continuous forms of the jobs, with checkpointed state.
"""

__version__ = "0.1.0"
