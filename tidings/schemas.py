"""Fixed record schemas.

Posts keep the feed's nested layout; every job reads them with this schema
rather than inferring one, so a stray field or type change in the landed data
cannot silently change the plan.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

USER = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("screen_name", StringType()),
    StructField("location", StringType()),
    StructField("verified", BooleanType()),
    StructField("friends_count", IntegerType()),
    StructField("followers_count", IntegerType()),
    StructField("statuses_count", IntegerType()),
])

ENTITIES = StructType([
    StructField("hashtags", ArrayType(StructType([StructField("text", StringType())]))),
    StructField("media", ArrayType(StructType([
        StructField("display_url", StringType()),
        StructField("expanded_url", StringType()),
        StructField("id", LongType()),
        StructField("type", StringType()),
        StructField("url", StringType()),
    ]))),
    StructField("urls", ArrayType(StructType([
        StructField("display_url", StringType()),
        StructField("expanded_url", StringType()),
        StructField("url", StringType()),
    ]))),
    StructField("user_mentions", ArrayType(StructType([
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("screen_name", StringType()),
    ]))),
])

# The post record as the feed delivers it.
POST = StructType([
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("user", USER),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("is_retweet", BooleanType()),
    StructField("entities", ENTITIES),
])

# A post as landed in the post log: the record plus its log position and arrival.
POST_LOG = StructType(POST.fields + [
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("log_time", TimestampType()),
])

# A string key/value changelog; ``seq`` is the log order, ``ts`` the record time.
CHANGELOG = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
])

# Raw message records as a message-log reader returns them.
WIRE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

UPLOAD_LINES = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

FEED_RULES = StructType([
    StructField("rule_id", LongType()),
    StructField("kind", StringType()),
    StructField("user_id", LongType()),
    StructField("term", StringType()),
    StructField("added_at", TimestampType()),
])

# One record per keyword occurrence in a customer's post.
MATCH = StructType([
    StructField("post_id", LongType()),
    StructField("keyword", StringType()),
    StructField("user", StringType()),
    StructField("customer", StringType()),
    StructField("tweet", StringType()),
    StructField("topic", StringType()),
    StructField("timestamp", TimestampType()),
])

MATCH_COLUMNS = [f.name for f in MATCH.fields]

# Matches with their post day, the partition column of the match table.
MATCH_BY_DAY = StructType(MATCH.fields + [StructField("day", DateType())])

# Value of a published match message; the time is in milliseconds since 1970 (UTC).
MATCH_RECORD = StructType([
    StructField("user", StringType()),
    StructField("customer", StringType()),
    StructField("tweet", StringType()),
    StructField("topic", StringType()),
    StructField("timestamp", LongType()),
])

# Raw post messages once decoded: the post, or the reason why there is none.
LANDED = StructType([
    StructField("post", POST),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("reason", StringType()),
    StructField("decoded", BooleanType()),
])


def required(kind: StructType, but: frozenset[str] = frozenset()) -> StructType:
    """``kind`` with no field or list element null, except for the fields named in ``but``."""
    def inside(t):
        if isinstance(t, ArrayType):
            return ArrayType(inside(t.elementType), False)
        return required(t, but) if isinstance(t, StructType) else t

    return StructType([StructField(f.name, inside(f.dataType), f.name in but) for f in kind.fields])


# Posts as their consumers read them: texts and lists may be missing, all else is there.
STRICT_POST = required(POST, frozenset(
    ["created_at", "name", "screen_name", "location", "text", "lang", "hashtags", "media", "urls", "user_mentions",
     "display_url", "expanded_url", "type", "url"]))
