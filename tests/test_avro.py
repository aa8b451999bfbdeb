"""Avro messages: known bytes, round trips, corrupt payloads and the conversion of JSON posts."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidings.sources.wire import decode_avro, encode_avro

SCHEMA = '{"type":"record","name":"M","fields":[{"name":"user","type":"string"},{"name":"n","type":"long"}]}'
ALL_TYPES = json.dumps({"type": "record", "name": "R", "fields": [
    {"name": "b", "type": "boolean"}, {"name": "i", "type": "int"}, {"name": "l", "type": ["long", "null"]},
    {"name": "f", "type": "double"}, {"name": "s", "type": ["null", "string"]}, {"name": "x", "type": "bytes"},
    {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A", "B"]}}, {"name": "e2", "type": "E"},
    {"name": "a", "type": {"type": "array", "items": ["null", "int"]}},
    {"name": "m", "type": {"type": "map", "values": "long"}},
    {"name": "next", "type": ["null", "R"]}]})


def test_avro_round_trip_with_registry_header(spark):
    df = spark.createDataFrame([("ada", 1), ("bo", 2)], "user string, n long")
    enc = df.select(encode_avro(F.struct("user", "n"), SCHEMA, schema_id=7).alias("value"))
    assert sorted(bytes(r.value) for r in enc.collect()) == [b"\0\0\0\0\x07\x04bo\x04", b"\0\0\0\0\x07\x06ada\x02"]
    back = enc.select(decode_avro(F.col("value"), SCHEMA).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect())) == [("ada", 1), ("bo", 2)]


values = st.fixed_dictionaries({
    "b": st.booleans(), "i": st.integers(-(1 << 31), (1 << 31) - 1), "l": st.none() | st.integers(-(1 << 63), (1 << 63) - 1),
    "f": st.floats(allow_nan=False), "s": st.none() | st.text(), "x": st.binary(), "e": st.sampled_from("AB"),
    "e2": st.sampled_from("AB"), "a": st.lists(st.none() | st.integers(-9, 9)),
    "m": st.lists(st.tuples(st.text(), st.integers(-9, 9)))})


KINDS = pa.struct([("i", pa.int32()), ("l", pa.int64()), ("b", pa.bool_()), ("s", pa.string()), ("x", pa.binary()),
                   ("f", pa.float64()), ("a", pa.list_(pa.struct([("t", pa.string()), ("n", pa.list_(pa.int64()))])))])


USER = {"id": 7, "verified": False, "friends_count": 1, "followers_count": 2, "statuses_count": 3, "screen_name": "ada"}
POST = {"id": 5, "user": USER, "text": "häh", "is_retweet": True, "entities": {"hashtags": [{"text": "x"}]}, "more": 1}
