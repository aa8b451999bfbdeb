"""Removal of long byte strings that the corpus holds more than once.

All windows of ``length`` bytes that also start somewhere else are found exactly, by a
radix sort of the suffixes that stops at ``length`` bytes; what such windows cover is
removed. The most significant digit is the core of the window: all of it but ``WORD``
bytes, placed around its ``WORD``-byte substring with the smallest hash. Equal windows have
equal cores, and neighbouring windows mostly share one, so a run of windows travels as one
record. A passage that is shorter than a core doesn't bring windows together, however
many texts have it.

1. Count the cores of the corpus. Runs whose core occurs once are unique.
2. Bring the text of the other runs together by core. Copies that a task has
   seen already are marked at once and don't travel.
3. Sort the windows by their ``length / WORD`` further digits, one pass for each,
   dropping every window that is alone in its group. Groups that are left after the
   last pass are the repeated windows.

Null texts count as empty. Rows that repeat an id are texts of their own: equal rows
repeat each other. Matches never reach from one document into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import stored, table, text_bytes
from tidings.llm.hashing import MULTIPLIER, substring_hashes
from tidings.operators.joins import join_dimension

LENGTH, WORD = 400, 100
#: Windows of a text that are handled at once, and bytes of text sorted at once.
CHUNK, SORT_BYTES = 1 << 19, 2 << 20
#: Bytes of run texts that a task remembers to recognise copies.
REMEMBERED_BYTES = 64 << 20


def word_hashes(text: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``width`` bytes."""
    return substring_hashes(text, np.arange(len(text) + 1 - width), np.arange(width, len(text) + 1))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    blocks = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:len(x) - width + 1], left[width - 1:len(x)])


def runs(text: bytes, length: int, word: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a core: first window, number of windows, hash of the
    core. The leftmost word wins a tie, so that equal windows agree."""
    found = []
    for start in range(0, len(text) - length + 1, CHUNK):
        part = text[start:start + CHUNK + length - 1]
        h = word_hashes(part, word)
        place = np.uint64((1 << 21) - 1)
        least = (_sliding_min((h & ~place) | np.arange(len(h), dtype=np.uint64), length - word + 1) & place).astype(np.int64)
        # A core lies up to some whole words before the sample word, inside of its windows.
        before = np.minimum((least - np.arange(len(least))) // word, -(-(length - word) // word) - 1)
        core = least - before * word
        first = np.flatnonzero(np.diff(core, prepend=-1) | np.diff(least, prepend=-1))
        key = substring_hashes(part, core[first], core[first] + length - word)
        found.append((first + start, np.diff(first, append=len(least)), key.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.array([], np.int64),) * 3


def repeated_windows(texts: list[bytes], length: int, word: int) -> np.ndarray:
    """Whether each window of the joined texts (False where it reaches over an end)
    equals another one."""
    whole = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    digits = word_hashes(whole, word)
    active = np.concatenate([np.arange(e - len(t), e - length + 1) for t, e in zip(texts, ends)])
    group = np.zeros(len(active), np.uint64)
    for at in [*range(0, length - word, word), length - word]:
        key = (group * np.uint64(MULTIPLIER)) ^ digits[active + at]
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        alone = np.ones(len(key), bool)
        alone[order[1:][same]] = alone[order[:-1][same]] = False
        active, group = active[~alone], key[~alone]
    marks = np.zeros(len(whole) + 1, bool)
    marks[active] = True
    return marks


def find_repeats(docs: DataFrame, length: int = LENGTH, word: int = WORD) -> DataFrame:
    """``docs`` (id, text_key, text) as (id, text_key, first, last): ranges of repeated windows."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = batch.columns
            for i, text in enumerate(texts.to_pylist()):
                first, count, key = runs(text, length, word)
                if len(first):
                    row = np.full(len(first), i)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(row)), keys.take(pa.array(row)), pa.array(first), pa.array(count), pa.array(key)],
                        ["id", "text_key", "first", "count", "word"])

    all_runs = stored(docs.sparkSession, docs.mapInArrow(
        sample, "id long, text_key long, first long, count long, word long"), "runs")
    often = all_runs.groupBy(F.col("word").alias("often")).count().where("count > 1").select("often")
    by_text = join_dimension(all_runs, often, "word", "often", salt_cols=["text_key", "first"]).groupBy("id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "count", "word"))).alias("runs"))
    with_text = _join(docs, by_text, "inner").select("id", "text_key", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple | None] = {}
        held = 0
        for batch in batches:
            rows = []
            for doc, text_key, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                for run in own:
                    first, count = run["first"], run["count"]
                    part, me = text[first:first + count + length - 1], (doc, text_key, first, count)
                    if part in seen:
                        rows.append((*me, None, None))
                        if seen[part]:
                            rows.append((*seen[part], None, None))
                            seen[part] = None
                        continue
                    if held > REMEMBERED_BYTES:
                        seen.clear()
                        held = 0
                    seen[part] = me
                    held += len(part) + 250
                    rows.append((*me, run["word"], part))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])],
                    ["id", "text_key", "first", "count", "word", "part"])

    # Marked runs have no word and are dealt by their text instead.
    parts = with_text.mapInArrow(cut, "id long, text_key long, first long, count long, word long, part binary") \
        .withColumn("word", F.coalesce("word", "text_key"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, last = 0, None

        def ranges() -> pa.RecordBatch:
            found = []
            if rows:
                marks, at = repeated_windows([r[3] for r in rows], length, word), 0
                for doc, text_key, first, part in rows:
                    edges = np.flatnonzero(np.diff(marks[at:at + len(part) - length + 1], prepend=False, append=False))
                    found += [(doc, text_key, first + a, first + b - 1) for a, b in edges.reshape(-1, 2).tolist()]
                    at += len(part)
                rows.clear()
            return as_batch(found)

        def as_batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 4)],
                                              ["id", "text_key", "first", "last"])

        for batch in batches:
            marked = []
            for doc, text_key, first, count, key, part in zip(*(c.to_pylist() for c in batch.columns)):
                if part is None:
                    marked.append((doc, text_key, first, first + count - 1))
                    continue
                if size > SORT_BYTES and key != last:
                    yield ranges()
                    size = 0
                rows.append((doc, text_key, first, part))
                size, last = size + len(part), key
            yield as_batch(marked)
        yield ranges()

    return parts.repartition("word").sortWithinPartitions("word").mapInArrow(
        sort, "id long, text_key long, first long, last long")


def _join(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    right = other.withColumnsRenamed({"id": "__id", "text_key": "__key"})
    return docs.join(right, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")), how)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   word: int = WORD) -> DataFrame:
    """Per document: what is left of its text (bytes), its size, the bytes removed and
    the number of removed spans."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")) \
        .withColumn("text_key", F.xxhash64("text")).select("id", "text_key", "text")
    spans = find_repeats(source, length, word).groupBy("id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, end, n = [], 0, 0
                for span in spans or ():
                    if span["first"] > end or not n:
                        n += 1
                        kept.append(text[end:span["first"]])
                    end = max(end, span["last"] + length)
                left = b"".join([*kept, text[end:]])
                rows.append((left, len(text), len(text) - len(left), n))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                [id_col, "kept_text", "n_bytes", "n_removed", "n_spans"])

    return _join(source, spans, "left").select("id", "text", "spans").mapInArrow(
        remove, f"`{id_col}` long, kept_text binary, n_bytes long, n_removed long, n_spans long")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when repeated strings of 400 bytes are removed."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
