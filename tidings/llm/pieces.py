"""Encoding and decoding with the pieces of a SentencePiece model.

A text is cut into the pieces whose log scores have the largest sum (Viterbi). The
pieces lie in a double-array trie, so that all pieces that start at a byte are found
in one walk. Characters without a piece become byte pieces. A space is written as
the marker U+2581, and one marker is put before the text; a marker in the text itself
becomes byte pieces, so that decoding gives back exactly the text.

Null and empty texts have no pieces. Rows that repeat an id are encoded one by one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidings.llm.common import Remembered, table, text_bytes

MARKER = "▁".encode()
#: A word with the spaces before it; no piece reaches from one into the next.
WORD = re.compile(rb"\x20*[^\x20]+|\x20+")
#: How much worse than the worst piece a character without a piece counts.
UNKNOWN_PENALTY = 10.0


class DoubleArray:
    """A trie in two arrays: the child of state s by byte c is ``base[s] + c + 1``,
    if ``check`` there is s. ``value`` has a state's piece id or -1."""

    def __init__(self, keys: dict[bytes, int]):
        root: dict = {}
        for key, value in keys.items():
            node = root
            for c in key:
                node = node.setdefault(c, {})
            node[-1] = value
        size = 1 << 16
        self.base, self.check, self.value = array("i", [0]) * size, array("i", [-1]) * size, array("i", [-1]) * size
        self.check[0] = 0
        # Slots before ``dense`` are nearly all taken, so the search skips them.
        todo, dense = [(0, root)], 1
        while todo:
            state, node = todo.pop()
            self.value[state] = node.get(-1, -1)
            children = sorted(c for c in node if c >= 0)
            if not children:
                continue
            at, taken = max(dense, children[0] + 1), 0
            began = at
            while True:
                if at + 256 >= len(self.check):
                    for a, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                        a.extend(array("i", [empty]) * len(a))
                base = at - children[0] - 1
                if self.check[at] < 0 and all(self.check[base + c + 1] < 0 for c in children):
                    break
                taken += self.check[at] >= 0
                at += 1
            if len(children) > 1 and taken > 0.9 * (at - began) or at - began > 500:
                dense = at
            self.base[state] = base
            for c in children:
                self.check[base + c + 1] = state
            todo += [(base + c + 1, node[c]) for c in children]

    def prefixes(self, text: bytes, start: int) -> Iterator[tuple[int, int]]:
        """(end, id) of every key that begins at ``start``."""
        base, check, value, state = self.base, self.check, self.value, 0
        for i in range(start, len(text)):
            child = base[state] + text[i] + 1
            if check[child] != state:
                return
            state = child
            if value[state] >= 0:
                yield i + 1, value[state]


class Pieces:
    """Encoder and decoder over pieces with log scores.

    ``pieces`` maps the UTF-8 bytes of a piece to (id, log score); ``byte_ids`` has the
    ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        if any(MARKER in p.lstrip(MARKER) and not p.startswith(MARKER) for p in pieces):
            raise ValueError("a piece reaches over the start of a word")
        self.trie = DoubleArray({p: i for p, (i, _) in pieces.items()})
        self.score = {i: s for i, s in pieces.values()}
        self.byte_ids, self.unknown = byte_ids, min(self.score.values(), default=0.0) - UNKNOWN_PENALTY
        self.bytes_of = {i: p.replace(MARKER, b" ") for p, (i, _) in pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # A character without a piece is charged once, at the first of its bytes.
        self.charge = np.zeros(max([*self.score, *byte_ids]) + 1)
        self.charge[[i for b, i in enumerate(byte_ids) if b & 0xC0 != 0x80]] = self.unknown
        self.charge[list(self.score)] = list(self.score.values())
        self.known = Remembered(lambda word: np.array(
            self.best(word.replace(MARKER, b"\xff").replace(b" ", MARKER)), np.int32).tobytes())

    def best(self, text: bytes) -> list[int]:
        """Ids of the best cut of ``text``, whose spaces are markers already and whose
        own markers are the invalid byte 0xFF."""
        n = len(text)
        score, back = [float("-inf")] * (n + 1), [(0, -1)] * (n + 1)
        score[0], start = 0.0, 0
        while start < n:
            c = text[start]
            width = 1 if c < 0xC0 or c == 0xFF else 2 if c < 0xE0 else 3 if c < 0xF0 else 4
            end = min(start + width, n)
            here, whole = score[start], False
            for stop, piece in self.trie.prefixes(text, start):
                whole |= stop == end
                if (s := here + self.score[piece]) > score[stop]:
                    score[stop], back[stop] = s, (start, piece)
            if not whole and here + self.unknown > score[end]:
                score[end], back[end] = here + self.unknown, (start, -1)
            start = end
        ids: list[int] = []
        while n:
            start, piece = back[n]
            raw = text[start:n].replace(b"\xff", MARKER)
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(raw)]
            n = start
        return ids[::-1]

    def encode(self, text: bytes) -> np.ndarray:
        if not text:
            return np.array([], np.int32)
        return np.frombuffer(b"".join(map(self.known.__getitem__, WORD.findall(b" " + text))), np.int32)

    def log_score(self, ids: np.ndarray) -> float:
        """The summed score of a cut that ``encode`` found."""
        return float(self.charge[ids].sum())

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def load_pieces(model_path: str) -> Pieces:
    """Pieces of a model file. A byte-pair model has ranks instead of log scores: its
    pieces then count as equally likely, and ranks only break ties."""
    from sentencepiece import SentencePieceProcessor
    m = SentencePieceProcessor(model_file=model_path)
    ids = range(m.get_piece_size())
    normal = [i for i in ids if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
    scores = np.array([m.get_score(i) for i in normal])
    if (scores == np.round(scores)).all():
        scores = -np.log(len(scores)) - np.arange(len(scores)) / len(scores)
    byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Pieces({m.id_to_piece(i).encode(): (i, float(s)) for i, s in zip(normal, scores)}, byte_ids)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its piece ids, their number and summed log score, and whether
    decoding them gives back the text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = [pieces.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()),
                 pa.array(map(pieces.log_score, ids), pa.float64()),
                 pa.array([pieces.decode(x) == t for x, t in zip(ids, texts)], pa.bool_())],
                [id_col, "ids", "n_pieces", "log_score", "exact"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_bytes(text_col).alias("text")).mapInArrow(
        encode, f"`{id_col}` {kind}, ids array<int>, n_pieces long, log_score double, exact boolean")


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in place of them and of any column ``text_col``."""
    rest = [c for c in encoded.columns if c not in (ids_col, text_col)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_path)
        for batch in batches:
            texts = [pieces.decode(np.array(x or [], np.int32)) for x in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array([t.decode("utf-8", "replace") for t in texts])],
                [*rest, text_col])

    return encoded.mapInArrow(decode, encoded.select(*rest).schema.add(text_col, "string"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(table(spark, data_dir, "documents"), path)
