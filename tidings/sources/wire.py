"""Raw message records <-> typed rows.

Message logs carry a binary key and a binary value. Post payloads are UTF-8
JSON objects; matches and ingested posts are published the same way. Decoding
is entirely built-in (``is_valid_utf8``, ``json_object_keys``, ``from_json``),
so it runs vectorised on the executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidings import schemas
from tidings.schemas import required
from tidings.sources import avro
from tidings.sources.records import Records

# Parsing only the id, with a corrupt-record column, tells a JSON integer apart
# from a string, a float or a number too large for a long.
_ID_PROBE = StructType([StructField("id", LongType()),
                        StructField("_corrupt", StringType())])
_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

POST_FIELDS = [f.name for f in schemas.POST.fields]
# Avro schema of post messages in which every field and list element may be null.
POST_AVRO = avro.avro_schema_of(schemas.POST, "post")
# Avro schema of match messages.
MATCH_AVRO = avro.avro_schema_of(required(schemas.MATCH_RECORD), "match")


def is_one_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's JSON functions stop after the first value. As a member of a list and of an
    object that both go on behind it, the text has to end where its value ends.
    """
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", strict)
    inside = F.from_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":1}')), "b int", strict)
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(listed) == 2) & (inside["b"] == 1), F.lit(False))


def decode_reason(value: Column) -> Column:
    """Why a payload cannot become a post, or null when it can.

    The first that applies of: ``null_value`` (a tombstone), ``not_utf8``,
    ``not_object`` (not one JSON object: truncated text, an array, a scalar)
    and ``bad_id`` (id missing, null or not a JSON integer).
    """
    text = value.cast("string")
    probe = F.from_json(text, _ID_PROBE, _JSON_OPTS)
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(value), F.lit("not_utf8"))
            .when(~is_one_object(text), F.lit("not_object"))
            .when(probe["id"].isNull(), F.lit("bad_id")))


def decode_post_records(wire: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw post messages into decoded posts and quarantined failures.

    ``wire`` has the message-log layout (``value``, ``partition``, ``offset``,
    ``timestamp``, ...). Decoded rows have the post-log layout: the payload's
    post fields under the fixed schema, plus ``log_partition``,
    ``log_offset`` and ``log_time`` from the message position. Every message
    counts, redeliveries included. Failures keep ``partition``, ``offset``,
    ``timestamp`` and ``reason``.
    """
    tagged = wire.withColumn("_reason", decode_reason(F.col("value")))
    good = tagged.where(F.col("_reason").isNull())
    parsed = good.select(
        F.from_json(F.col("value").cast("string"), schemas.POST).alias("p"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"))
    decoded = parsed.select(*[F.col("p")[n].alias(n) for n in POST_FIELDS],
                            "log_partition", "log_offset", "log_time")
    failures = (tagged.where(F.col("_reason").isNotNull())
                .select("partition", "offset", "timestamp",
                        F.col("_reason").alias("reason")))
    return decoded, failures


def avro_reason(value: Column, post: Column) -> Column:
    """Why an Avro payload didn't become ``post``, or null when it did: ``null_value``,
    ``not_framed`` (no registry header) or ``bad_record``."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when((F.octet_length(value) < REGISTRY_HEADER_BYTES) | (F.substring(value, 1, 1) != F.lit(b"\0")),
                  F.lit("not_framed"))
            .when(post.isNull(), F.lit("bad_record")))


def land_avro_records(wire: DataFrame, out_dir: str, avro_schema: str = POST_AVRO) -> None:
    """``land_post_records`` for Avro messages behind a registry header."""
    rows = wire.withColumn("post", decode_avro(F.col("value"), avro_schema)).withColumn(
        "reason", avro_reason(F.col("value"), F.col("post")))
    rows.select(F.when(F.col("reason").isNull(), F.col("post")).alias("post"), "partition", "offset", "timestamp",
                "reason", F.col("reason").isNull().alias("decoded")).write.mode("overwrite").partitionBy(
        "decoded").parquet(out_dir)


def land_post_records(wire: DataFrame, out_dir: str) -> None:
    """Decode raw post messages once and store the result under ``out_dir``.

    One pass writes a table partitioned by ``decoded`` (true/false): decoded
    rows hold the post record, failed rows their reason. ``landed_posts`` and
    ``landed_failures`` read the two halves back.
    """
    tagged = wire.withColumn("_reason", decode_reason(F.col("value")))
    ok = F.col("_reason").isNull()
    rows = tagged.select(
        F.when(ok, F.from_json(F.col("value").cast("string"), schemas.POST)).alias("post"),
        "partition", "offset", "timestamp", F.col("_reason").alias("reason"),
        ok.alias("decoded"))
    rows.write.mode("overwrite").partitionBy("decoded").parquet(out_dir)


def landed_posts(spark, out_dir: str) -> DataFrame:
    """Decoded posts of a landed table, in the post-log layout."""
    t = spark.read.schema(schemas.LANDED).parquet(out_dir).where("decoded")
    return t.select(*[F.col("post")[n].alias(n) for n in POST_FIELDS],
                    F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                    F.col("timestamp").alias("log_time"))


def landed_failures(spark, out_dir: str) -> DataFrame:
    """Failed messages of a landed table: partition, offset, timestamp, reason."""
    return spark.read.schema(schemas.LANDED).parquet(out_dir).where("not decoded").select(
        "partition", "offset", "timestamp", "reason")


def encode_json(*cols, keep_nulls: bool = True) -> Column:
    """UTF-8 JSON bytes of a struct of ``cols``; nulls written as JSON null."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), opts).cast("binary")


def encode_posts(posts: DataFrame, key: Column | None = None) -> DataFrame:
    """Posts as messages: value is the post record as a JSON object."""
    k = key if key is not None else F.col("id").cast("string").cast("binary")
    return posts.select(k.alias("key"),
                        encode_json(*[F.col(n) for n in POST_FIELDS]).alias("value"))


def keyed_messages(matches: DataFrame) -> DataFrame:
    """Matches as output-log messages keyed by the matched word.

    The value holds the five fields of a match record: ``user``, ``customer``,
    ``tweet``, ``topic`` and ``timestamp`` as integer epoch milliseconds.
    """
    return matches.select(
        F.col("keyword").cast("binary").alias("key"),
        encode_json(F.col("user"), F.col("customer"), F.col("tweet"), F.col("topic"),
                    F.unix_millis(F.col("timestamp")).alias("timestamp")).alias("value"))


def avro_messages(matches: DataFrame, schema_id: int = 1) -> DataFrame:
    """``keyed_messages`` with the five fields as an Avro record behind a registry header."""
    record = F.struct("user", "customer", "tweet", "topic", F.unix_millis("timestamp").alias("timestamp"))
    return matches.select(F.col("keyword").cast("binary").alias("key"),
                          encode_avro(record, MATCH_AVRO, schema_id).alias("value"))


MESSAGE_SCHEMA = "key binary, value binary"


def append_messages(messages: DataFrame, log: str, part: str) -> DataFrame:
    """Add ``(key, value)`` messages to the log in folder ``log``, whatever it holds, and
    give them back as written.

    Readers see all messages of a part at once, when its commit record names their folder.
    Writing the same ``part`` again replaces it in the same way, so that a writer that
    repeats its work after a failure leaves each message once.
    """
    folder = f"{part}-{uuid.uuid4().hex[:12]}"
    messages.select("key", "value").write.parquet(f"{log}/{folder}")
    commit_messages(messages.sparkSession, log, part, folder)
    return messages.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(f"{log}/{folder}")


def commit_messages(spark, log: str, part: str, folder: str) -> None:
    """Let readers of a log see the messages in one of its folders, as ``part``."""
    Records(spark, f"{log}/_commits").put(part, {"folder": folder})


def read_messages(spark, log: str) -> DataFrame:
    """All committed messages of a log folder."""
    commits = Records(spark, f"{log}/_commits")
    folders = [f"{log}/{c['folder']}" for c in map(commits.get, commits.names()) if c]
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], MESSAGE_SCHEMA)


# Payloads framed for a schema registry start with a magic byte and a 4-byte
# schema id; the Avro body follows.
REGISTRY_HEADER_BYTES = 5


def decode_avro(value: Column, avro_schema: str, framed: bool = True) -> Column:
    """Avro payloads as a column; corrupt ones give null.

    ``framed`` payloads carry the registry header, which is dropped first; the
    writer schema is the caller's (fetched from the registry by id, outside
    the data path).
    """
    if framed:
        value = F.when(F.substring(value, 1, 1) == F.lit(b"\0"), F.substring(value, REGISTRY_HEADER_BYTES + 1, 1 << 30))
    return avro.decode(value, avro_schema)


def registry_framed(body: Column, schema_id: int) -> Column:
    """Avro records behind the registry header."""
    return F.concat(F.lit(b"\0" + schema_id.to_bytes(REGISTRY_HEADER_BYTES - 1, "big")), body)


def encode_avro(data: Column, avro_schema: str, schema_id: int | None = None) -> Column:
    """Encode a struct as Avro, behind a registry header when an id is given."""
    body = avro.encode(data, avro_schema)
    return body if schema_id is None else registry_framed(body, schema_id)


def decode_records(records: DataFrame, schema: StructType, fmt: str = "json",
                   avro_schema: str | None = None, framed: bool = True) -> DataFrame:
    """Turn ``(key, value, ...)`` message records into typed columns.

    ``fmt="json"`` parses UTF-8 JSON values with ``from_json``; ``fmt="avro"``
    reads Avro records of the writer schema ``avro_schema`` (and
    drops the registry header when ``framed``). The record's other columns
    (``key``, ``partition``, ``offset``, ``timestamp``, ...) are kept.
    Unparseable values give a null ``record``; the decoded fields are the
    columns of ``schema``.
    """
    if fmt == "json":
        parsed = F.from_json(F.col("value").cast("string"), schema)
    elif fmt == "avro":
        if avro_schema is None:
            raise ValueError("avro decoding needs the writer schema")
        parsed = decode_avro(F.col("value"), avro_schema, framed)
    else:
        raise ValueError(f"unknown record format {fmt!r}")
    keep = [c for c in records.columns if c != "value"]
    return records.select(*keep, parsed.alias("record")).select(
        *keep, *[F.col("record")[f.name].alias(f.name) for f in schema.fields])


def encode_records(df: DataFrame, key: Column | None = None, fmt: str = "json",
                   avro_schema: str | None = None, schema_id: int | None = None) -> DataFrame:
    """Pack every row into a ``(key, value)`` message; the value holds all columns.

    ``fmt="json"`` writes UTF-8 JSON (nulls kept); ``fmt="avro"`` writes
    Avro records of ``avro_schema``, behind a registry header when
    ``schema_id`` is given. ``key`` defaults to null.
    """
    cols = [F.col(c) for c in df.columns]
    if fmt == "json":
        value = encode_json(*cols)
    elif fmt == "avro":
        if avro_schema is None:
            raise ValueError("avro encoding needs a schema")
        value = encode_avro(F.struct(*cols), avro_schema, schema_id)
    else:
        raise ValueError(f"unknown record format {fmt!r}")
    k = key if key is not None else F.lit(None).cast("binary")
    return df.select(k.cast("binary").alias("key"), value.alias("value"))
