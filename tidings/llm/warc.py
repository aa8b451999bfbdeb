"""Web archives (WARC 1.1): written through Spark and read back in splits.

Every record is a gzip member of its own. Spark's text writer puts the members
into the files, with an empty member as the separator, so that each file is a
valid gzip stream and goes through Spark's commit protocol to any file system.

Reading splits a file by byte ranges: each task scans its range for the gzip magic
(the ten constant header bytes that zlib writes), decodes what follows as a
candidate member and owns the records whose magic lies in its range. A magic
inside compressed data does not start a member; such a part is joined to the
member before it. Names must not end in .gz, else Spark unzips a file in one task.

Pages with a payload of at least 100 bytes that equals that of a page with a
smaller id become revisit records, which refer to that page instead of repeating
it. Null payloads count as empty. Control characters and spaces in addresses are
percent-encoded.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import table, text_bytes
from tidings.session import new_work_dir

#: Payloads below this many bytes are always written in full.
LEAST_SHARED_BYTES = 100
LEVEL = 6


def member(data: bytes) -> bytes:
    z = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return z.compress(data) + z.flush()


EMPTY_MEMBER = member(b"")
MAGIC = EMPTY_MEMBER[:10]
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {RESPONSE if refers is None else REVISIT}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: quote(m[0]), url))
    if refers is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """A record for each row of ``pages`` in the archive files of folder ``path``."""
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
                        text_bytes(html_col).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Only pages that repeat an earlier payload have an entry here.
    first = rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left").select(
        "page", "url", "payload", "digest", F.when(F.col("first") != F.col("page"), F.col("first")).alias("refers"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [member(_record(*row, date)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    (rows.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").text(path))


def _parsed(data: bytes) -> tuple | None:
    """The fields of a decoded record; None if it isn't a WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        return None
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    whole = fields["warc-type"] != REVISIT
    length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
            fields.get("warc-refers-to", "").strip("<>") or None,
            len(payload) if whole else int(length[1]) if length else None,
            hashlib.sha256(payload).hexdigest() if whole else fields.get("warc-payload-digest", "").rpartition(":")[2],
            payload if whole else None)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive files in ``path``. A record that can't be decoded
    to its end fails the job instead of being left out."""
    parts = (spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
             .select(F.col("value").cast("binary")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z = None  # of a member whose end hasn't come yet
        for batch in batches:
            rows = []
            for part in batch.column(0).to_pylist():
                if z is None and not part:
                    continue  # what stands before the first magic of a file
                if z is None:
                    z, data = zlib.decompressobj(31), []
                data.append(z.decompress(MAGIC + part))
                if z.eof:
                    whole, z = b"".join(data), None
                    if whole and (row := _parsed(whole)):
                        rows.append(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, KINDS)], NAMES)
        if z is not None:
            raise ValueError("an archive record ends beyond its part of the file")

    return parts.mapInArrow(decode, RECORD)


NAMES = [x.split()[0] for x in RECORD.split(", ")]
KINDS = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in RECORD.split(", ")]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive and list the records found in it."""
    path = new_work_dir(spark, "archive")
    write_archive(table(spark, data_dir, "pages"), path)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return read_archive(spark, path).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"), "target_uri")
