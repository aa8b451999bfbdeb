"""Packing documents into training sequences by the sum-of-squares rule.

A document becomes the ids of its text and an end id. Documents longer than a
sequence are cut into full pieces and a rest; the others stay whole. Each piece
goes to the open sequence that makes the sum over all gap sizes of (number of open
sequences with that gap) squared smallest, which keeps a mix of gaps that later
pieces can fill exactly. Longest pieces go first, and a new sequence is opened only
for a piece that fits no open one.

Only the lengths are shuffled. Every task packs its own share of the pieces, so
that at most its last few sequences stay partly empty. Null texts count as empty
and yield the end id alone. Rows that repeat an id are packed one by one.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import Remembered, table, text_bytes

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Cost of a gap that no open sequence has.
NONE_OPEN = np.int64(1 << 60)
#: A comma or full stop that ends a word; tokens never join it to the word.
SINGLE_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[\x20\n])")


class WordEncoder:
    """Ids of whole texts for a tokenizer that drops white space and never joins
    characters across it, so that each word can be encoded once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known = Remembered(lambda word: self.encode([word])[0])

    def encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words],
                                                 add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def __call__(self, text: bytes) -> np.ndarray:
        words = SINGLE_STOP.sub(rb" \1", text).split()
        ids = list(map(self.known.get, words))
        if None in ids:
            gaps = [k for k, found in enumerate(ids) if found is None]
            missing = {words[k]: self.known.older.get(words[k]) for k in gaps}
            new = [w for w, found in missing.items() if found is None]
            missing.update(zip(new, self.encode(new) if new else ()))
            for word, found in missing.items():
                self.known.add(word, found)
            for k in gaps:
                ids[k] = missing[words[k]]
        return np.frombuffer(b"".join(ids), "<u4")


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: number, start in the document's ids, length,
    CRC-32 of the ids and, if asked for, the ids themselves."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer_path), np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.concatenate([encode(text), end])
                for k, start in enumerate(range(0, len(ids), length)):
                    piece = ids[start:start + length]
                    rows.append((doc, k, start, len(piece), zlib.crc32(piece.tobytes()),
                                 *([piece.astype(np.int32)] if with_ids else [])))
            columns = list(zip(*rows)) or [()] * (5 + with_ids)
            kinds = [batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                [id_col, "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_bytes(text_col).alias("text")).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids)


class SumOfSquares:
    """Open sequences by gap; ``place`` returns (sequence number, offset)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change of the sum when one more, or one fewer, sequence has a gap.
        self.more = np.ones(capacity + 1, np.int64)
        self.more[0] = 0
        self.fewer = np.full(capacity + 1, NONE_OPEN)
        self.fewer[capacity] = NONE_OPEN // 2  # a new sequence, when the piece fits no open one
        self.count = 0

    def _set(self, gap: int) -> None:
        n = len(self.open[gap])
        if gap:
            self.more[gap] = 2 * n + 1
            self.fewer[gap] = 1 - 2 * n if n else NONE_OPEN

    def place(self, size: int) -> tuple[int, int]:
        cap = self.capacity
        gap = size + int(np.argmin(self.fewer[size:] + self.more[:cap + 1 - size]))
        if gap == cap:
            sequence, self.count = self.count, self.count + 1
        else:
            sequence = self.open[gap].pop()
            self._set(gap)
        if gap > size:
            self.open[gap - size].append(sequence)
            if gap - size < cap:
                self._set(gap - size)
        return sequence, cap - gap


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (with a column ``length``) with their sequence and their offset in it."""
    at = pieces.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, bins = TaskContext.get().partitionId() << 40, SumOfSquares(length)
        for batch in batches:
            where = [bins.place(n) for n in batch.column(at).to_pylist()]
            sequence, offset = zip(*where) if where else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    spread = F.xxhash64(*(c for c in pieces.columns if c != "ids"))
    dealt = pieces.repartition(spread).sortWithinPartitions(F.desc("length"), spread)
    return dealt.mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(table(spark, data_dir, "documents"), path))
