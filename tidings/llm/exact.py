"""Exact deduplication by Grace hashing.

Texts count as equal when they agree after every run of white space became one
space. Records are partitioned by a digest of that text until a bucket fits in
memory: first over the tasks (Spark's shuffle files), then within a task by the
further digits of the digest (Spark's external sort, which spills). Each bucket is
read into a hash table with open addressing (Python's dict) whose keys are the
complete texts, so that equality is decided by content.

Before the shuffle every task folds its own copies into one record with a count.
A text that makes up a third of the corpus thus reaches its bucket once per task,
not once per document. Null texts count as empty; rows without an id are counted
but never chosen while another copy has one; rows that repeat an id share its
verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import WHITE_SPACE, table

#: Bytes of text that one table may hold before it is written out.
TABLE_BYTES = 48 << 20


def _fold(whole_buckets: bool, limit: int):
    """Fold equal texts into (digest, text, smallest id, copies).

    With ``whole_buckets`` the input is sorted by digest and a table is emptied
    only between two digests, so that no text is in two tables.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list] = {}
        held, last = 0, None

        def emptied() -> pa.RecordBatch:
            rows = list(found.values())
            digest, keep, copies = zip(*rows) if rows else ((), (), ())
            texts = pa.array([None] * len(rows) if whole_buckets else list(found), pa.binary())
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(digest, pa.binary()), texts, pa.array(keep, pa.int64()),
                 pa.array(copies, pa.int64())], ["digest", "content", "keep_id", "copies"])

        for batch in batches:
            for digest, text, doc, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if held > limit and not (whole_buckets and digest == last):
                    yield emptied()
                    held = 0
                last = digest
                entry = found.get(text)
                if entry is None:
                    found[text] = [digest, doc, copies]
                    held += len(text) + 200
                else:
                    entry[2] += copies
                    if doc is not None and (entry[1] is None or doc < entry[1]):
                        entry[1] = doc
        yield emptied()
    return run


def _normal(text_col: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per document: the id that stays for its text, the number of copies, whether
    this is the one that stays, and the SHA-256 of the normalised text."""
    named = docs.select(F.col(id_col).cast("long").alias("doc"), _normal(text_col).alias("content")) \
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
    schema = "digest binary, content binary, keep_id long, copies long"
    groups = (
        named.select("digest", F.col("content").cast("binary"), "doc", F.lit(1).cast("long").alias("copies"))
        .mapInArrow(_fold(False, table_bytes), schema)
        .repartition("digest").sortWithinPartitions("digest")
        .select("digest", "content", "keep_id", "copies")
        .mapInArrow(_fold(True, table_bytes), schema)
        .select("digest", "keep_id", F.col("copies").alias("group_size")))
    return named.select("doc", "digest").join(groups, "digest").select(
        F.col("doc").alias(id_col), "keep_id", "group_size",
        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document for each text, with all its columns.

    An id may be missing or stand for several texts, so rows are told apart by id and text.
    """
    key = lambda digest: F.concat_ws("/", digest, F.col(id_col).cast("long"))
    stay = equal_texts(docs, id_col, text_col).where("kept").select(key("text_sha256").alias("__row")).distinct()
    return docs.withColumn("__row", key(F.sha2(_normal(text_col), 256))).join(stay, "__row", "left_semi") \
        .dropDuplicates(["__row"]).drop("__row")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text of the corpus."""
    return equal_texts(table(spark, data_dir, "documents"))
