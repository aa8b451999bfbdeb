"""Command line: run one job over a data folder and store or show its result.

    python -m tidings JOB DATA_DIR [--out PATH] [--format parquet|json|csv] [--show N]

DATA_DIR holds one parquet table per name (posts, customer_log, keyword_log,
post_wire, upload_lines, feed_rules). Without --out the first rows are shown.
Intermediate tables and streaming checkpoints go under spark.checkpoint.dir,
which must be set (to shared storage on a cluster).
"""

from __future__ import annotations

import argparse

from tidings.plans import backfill, feed, matches, posts, replay, reports, snapshots, tables, uploads, wire
from tidings.streaming import live, matching as stream_matching, tables as stream_tables

JOBS = {
    f.__name__: f for f in [
        matches.match_posts_batch, matches.match_posts_fail_fast, matches.match_case_insensitive_keys,
        matches.match_phrases, matches.alerts_per_post_topic, matches.tap_matches,
        tables.lowercase_topics, tables.latest_customers, tables.latest_keywords,
        tables.compact_customer_log, tables.customer_history, tables.keyword_history,
        tables.company_roster, tables.keyword_conflicts, tables.unmatchable_keywords,
        tables.export_changelog_text,
        posts.project_posts, posts.validate_posts, posts.parse_post_times, posts.explode_post_words,
        posts.join_customers, posts.join_keywords, posts.reject_counts, posts.redelivery_report,
        reports.topic_mentions_by_customer, reports.topic_mentions_daily, reports.keyword_match_counts,
        reports.top_keywords_per_topic, reports.customer_post_activity, reports.silent_customer_posts,
        reports.topic_reach, reports.keyword_coverage, reports.word_frequencies,
        reports.author_case_mismatches, reports.approx_distinct_authors_by_topic, reports.approx_top_words,
        replay.join_customers_as_of, replay.match_posts_as_of, replay.replay_matches_at_instant,
        wire.decode_post_records, wire.decode_failures, wire.match_wire_records,
        wire.publish_keyed_matches, wire.export_matches_json, wire.ingest_filtered_posts,
        wire.feed_rule_hits,
        uploads.load_customer_uploads, uploads.load_keyword_uploads, uploads.upload_line_rejects,
        snapshots.merge_customer_snapshot, snapshots.merge_keyword_snapshot,
        backfill.backfill_matches_by_day, backfill.match_posts_incremental,
        stream_matching.match_posts_stream, stream_matching.topic_counts_hourly_stream,
        stream_matching.alerts_per_post_topic_stream, stream_tables.customer_snapshot_stream,
        live.join_customers_live, live.match_posts_live,
        matches.quarantined_posts, reports.topic_counts_hourly, wire.feed_kept_posts,
        feed.alerts_by_feed_filter, feed.customer_follow_ids, uploads.upload_rollout_changes,
        replay.keyword_match_history, stream_matching.match_posts_stream_rejects,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidings", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="store the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)

    from tidings.session import build_session
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0
