"""Compression of vectors to short codes by product quantisation.

A vector is cut into equal consecutive parts; each part is stored as the number of the
nearest entry in the codebook of its position. Codebooks come from a few rounds over all
vectors: every part is assigned to its nearest entry, then each entry moves to the mean of
its parts. A round sends only the sums and counts of the entries to the driver.

The nearest entry is searched through memorised grid cells. Space is cut into coarse boxes;
for each box a task remembers which entries can be nearest to a point in it: those whose
least distance to the box isn't above the smallest greatest distance of any entry. Only
these are compared exactly. Boxes are kept in a hash table of fixed size that holds their
full coordinates, so that two boxes are never mixed up.

Components are scaled and rounded down, so all sums are exact. Vectors that are null or hold
a null or a number that isn't finite are left out, as they have no place. Shorter vectors
are filled up with zeros, as is the last part. Equal distances go to the entry that comes
first. Rows that repeat an id each count and get their own code; an empty table gives an
empty result. Other columns are ignored whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import stored, table
from tidings.llm.hashing import MULTIPLIER, mixed
from tidings.llm.vectors import complete, matrix, whole
from tidings.operators.joins import join_dimension

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are kept in steps of one over this.
SCALE = 4096
#: Boxes that a task remembers per part; must be a power of two.
BOXES = 1 << 14


class NearestEntry:
    """Finds the nearest of some entries for many points of whole numbers."""

    def __init__(self, entries: np.ndarray, boxes: int = BOXES):
        self.entries = entries
        # The side of a box is a power of two near half of the entries' spread.
        spread = np.ptp(entries, axis=0).mean() if len(entries) else 0
        self.shift = max(0, int(np.log2(max(spread / 2, 1))))
        self.cells = np.full((boxes, entries.shape[1]), np.iinfo(np.int64).min, np.int64)
        self.possible = np.zeros((boxes, len(entries)), bool)
        self.factors = mixed(np.arange(1, entries.shape[1] + 1, dtype=np.uint64) * np.uint64(MULTIPLIER)) | np.uint64(1)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """Per box, the entries that can be nearest to a point in it."""
        low = cells << self.shift
        high = low + (1 << self.shift) - 1
        least, most = (np.empty((len(cells), len(self.entries)), np.int64) for _ in range(2))
        for i, entry in enumerate(self.entries):
            below, above = low - entry, entry - high
            least[:, i] = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
            most[:, i] = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
        return least <= most.min(1, keepdims=True)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Per point, the entries that are left to compare."""
        cells = points >> self.shift
        slot = (mixed((cells.astype(np.uint64) * self.factors).sum(1, dtype=np.uint64))
                & np.uint64(len(self.cells) - 1)).astype(np.int64)
        new = np.flatnonzero((self.cells[slot] != cells).any(1))
        if len(new):
            slots, first = np.unique(slot[new], return_index=True)
            self.cells[slots] = cells[new[first]]
            self.possible[slots] = self.undominated(cells[new[first]])
        out = self.possible[slot]
        # Boxes that had to leave their place to another one of the same batch.
        rest = np.flatnonzero((self.cells[slot] != cells).any(1))
        if len(rest):
            out[rest] = self.undominated(cells[rest])
        return out

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance to it, per point."""
        possible = self.candidates(points)
        best = np.full(len(points), np.iinfo(np.int64).max)
        code = np.zeros(len(points), np.int64)
        for i, entry in enumerate(self.entries):
            at = np.flatnonzero(possible[:, i])
            distance = ((points[at] - entry) ** 2).sum(1)
            nearer = distance < best[at]
            best[at[nearer]], code[at[nearer]] = distance[nearer], i
        return code, best


def prepared(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             scale: int = SCALE) -> DataFrame:
    """``(id, label, vector)`` of the complete vectors, scaled to whole numbers."""
    return rows.where(complete(vector_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole(vector_col, scale).alias("vector"))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` of a ``prepared`` table.

    They start as the parts of the vectors with the smallest ids. An entry without parts
    stays as it is.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = max(1, -(-longest // parts))
    books = np.zeros((parts, len(first), width), np.int64)
    if first:
        books[:] = matrix(pa.array([r.vector for r in first], pa.list_(pa.int64())), parts * width).reshape(
            -1, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = _assigned_sums(vectors, books)
        for r in sums.collect():
            books[r.part, r.entry] = [r[f"s{i}"] // r.n for i in range(width)]
    return books


def _assigned_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Count and component sums of the parts nearest to each entry."""
    parts, _, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(b) for b in books]
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            points = matrix(batch.column(0), parts * width).reshape(-1, parts, width)
            for p in range(parts):
                code, _ = nearest[p](points[:, p])
                count[p] += np.bincount(code, minlength=count.shape[1])
                np.add.at(total[p], code, points[:, p])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (part, entry, count[part, entry], *total[part, entry].T)], schema=pa.schema(
                [(name, pa.int64()) for name in names]))

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{n} bigint" for n in names))
    return found.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]])


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``(id, label, code, error)`` of a ``prepared`` table: two hex digits per part, and
    the squared distance between the vector and what its code stands for."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(b) for b in books]
        for batch in batches:
            points = matrix(batch.column(2), parts * width).reshape(-1, parts, width)
            found = [nearest[p](points[:, p]) for p in range(parts)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(d for _, d in found), pa.int64())], ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("id", "label", "vector").mapInArrow(
        encode, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint")


def decode_vector(code: str, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(books, bytes.fromhex(code))]) / scale


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with the summed error of each row's label; nulls are one label."""
    key = F.concat(F.lit("="), F.col("label").cast("string"))
    rows = coded.withColumn("_label", F.coalesce(key, F.lit("")))
    sums = rows.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return join_dimension(rows, sums, "_label", "_label", salt_cols=["id"]).drop("_label")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all complete embeddings, with their errors and a digest of the codebooks."""
    vectors = stored(spark, prepared(table(spark, data_dir, "embeddings")), "whole-vectors")
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(spark, encode_vectors(vectors, books), "vector-codes")
    return with_label_error(coded).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
