"""Readers and writers at the edges of the jobs.

Every reader returns a DataFrame with a fixed schema, for batch or streaming
use; every writer takes one. Logs can be parquet/JSON folders or a message log
(Kafka) when its connector is on the classpath.
"""

from tidings.sources.tables import read_table, read_posts, read_changelog, read_wire, read_upload_lines, read_feed_rules
from tidings.sources.wire import decode_post_records, encode_json, keyed_messages
from tidings.sources.uploads import parse_upload_lines, load_key_values
from tidings.sources.sinks import write_table, write_matches, export_text, export_json_lines, tap

__all__ = [
    "read_table", "read_posts", "read_changelog", "read_wire", "read_upload_lines",
    "read_feed_rules", "encode_json", "keyed_messages",
    "parse_upload_lines", "load_key_values", "write_table", "write_matches",
    "export_text", "export_json_lines", "tap",
]
