"""Avro binary records written from whole Arrow columns.

A column becomes the bytes of all its values, one after another, and the size of each.
Records and lists put those of their parts together. This writes the same bytes as
``avro.to_bytes`` for records, lists, texts, bytes, numbers and unions of one type with
null. For anything else, and for columns with values that don't fit, it raises
``ValueError``, and the caller writes value by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Coded = tuple[np.ndarray, np.ndarray]  # bytes of all values, size of each
WIDTHS = {"int": pa.int32(), "long": pa.int64()}
PLAIN = {"boolean": (pa.bool_(), np.uint8), "float": (pa.float32(), "<f4"), "double": (pa.float64(), "<f8")}


def numbers(values: np.ndarray) -> Coded:
    """Numbers in Avro's variable length."""
    values = values.astype(np.int64)
    rest = ((values << 1) ^ (values >> 63)).view(np.uint64)
    size, parts = np.ones(len(rest), np.int64), []
    while True:
        more = rest > 127
        parts.append((rest & np.uint64(127)).astype(np.uint8) | more.astype(np.uint8) << 7)
        if not more.any():
            break
        size += more
        rest = rest >> np.uint64(7)
    table = np.stack(parts, 1)
    return table[np.arange(table.shape[1]) < size[:, None]], size


def beside(parts: list[Coded]) -> Coded:
    """Values made of one value of each part."""
    sizes = np.stack([size for _, size in parts], 1)
    starts = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    out = np.empty(sizes.sum(), np.uint8)
    for k, (data, size) in enumerate(parts):
        out[np.repeat(starts[:, k] - (np.cumsum(size) - size), size) + np.arange(len(data))] = data
    return out, sizes.sum(1)


def buffers_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a column of texts or bytes without nulls, and the size of each value."""
    values = values.cast(pa.large_binary())
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], np.diff(ends)


def coded(values: pa.Array, schema) -> Coded:
    """The records of all values of a column."""
    kind = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(kind, dict):
        return coded(values, kind)
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    if isinstance(kind, list):
        if len(kind) != 2 or "null" not in kind:
            raise ValueError("union of several types")
        at = 1 - kind.index("null")
        there = pc.is_valid(values).to_numpy(zero_copy_only=False)
        data, size = coded(values.drop_null(), kind[at])
        sizes = np.zeros(len(values), np.int64)
        sizes[there] = size
        return beside([numbers(np.where(there, at, 1 - at)), (data, sizes)])
    if values.null_count:
        raise ValueError("null where the schema has none")
    if kind in WIDTHS and values.type in (pa.int32(), WIDTHS[kind]):
        return numbers(values.to_numpy())
    if kind in PLAIN and values.type == PLAIN[kind][0]:
        plain = values.to_numpy(zero_copy_only=False).astype(PLAIN[kind][1])
        return plain.view(np.uint8), np.full(len(plain), plain.itemsize)
    if kind == "string" and pa.types.is_string(values.type) or kind == "bytes" and pa.types.is_binary(values.type):
        data, size = buffers_of(values)
        return beside([numbers(size), (data, size)])
    if kind == "record" and pa.types.is_struct(values.type):
        columns = dict(zip((f.name for f in values.type), values.flatten()))
        if not schema["fields"] or any(f["name"] not in columns for f in schema["fields"]):
            raise ValueError("missing field")
        return beside([coded(columns[f["name"]], f["type"]) for f in schema["fields"]])
    if kind == "array" and pa.types.is_list(values.type):
        count = pc.list_value_length(values).to_numpy().astype(np.int64)
        data, each = coded(values.flatten(), schema["items"])
        ends = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(count)])]
        head, size = numbers(count)
        some = np.repeat(count > 0, size)  # an empty list is only its end
        one = np.ones(len(values), np.int64)
        return beside([(head[some], size * (count > 0)), (data, np.diff(ends)), (np.zeros(len(values), np.uint8), one)])
    raise ValueError(f"no column of {kind}")


def encode_column(values: pa.Array, schema) -> pa.Array:
    """A column as Avro records by a parsed schema."""
    data, size = coded(values, schema)
    ends = np.concatenate([[0], np.cumsum(size)])
    if ends[-1] >= 1 << 31:
        raise ValueError("too many bytes for one column")
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
