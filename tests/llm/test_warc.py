import glob
import gzip
import hashlib

import pytest

from tidings.llm.warc import MAGIC, member, read_archive, write_archive
from tidings.session import new_work_dir


@pytest.fixture
def pages(spark):
    long = "<p>shared</p>" * 20
    rows = [(1, "http://a/1", long), (2, "http://a/ 2\r\nX: y", long), (3, None, None), (4, "", ""), (5, "http://ü/", "é\x00\r\n\r\n<"),
            (6, "http://a", "short"), (7, "http://b", "short"), (8, "x", "z" * 3_000_000), (9, "x", long)]
    rows += [(i, f"http://c/{i}", hashlib.sha256(b"%d" % i).hexdigest() * 40) for i in range(10, 400)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), rows


def test_round_trip_in_many_splits(spark, pages):
    path = new_work_dir(spark, "archive-test")
    write_archive(pages[0], path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        read = read_archive(spark, path)
        assert read.rdd.getNumPartitions() > 20
        got = {int(r.record_id.split(":")[-1]): r for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == len(pages[1])
    for page, _, html in pages[1]:
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if page in (2, 9):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:1", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    assert got[3].target_uri is None and got[2].target_uri == "http://a/%202%0D%0AX:%20y"


def test_files_are_plain_gzip(spark, pages):
    path = new_work_dir(spark, "archive-test")
    write_archive(pages[0], path)
    text = b"".join(gzip.open(f).read() for f in glob.glob(path.removeprefix("file:") + "/part-*"))
    assert text.count(b"WARC/1.1\r\n") == len(pages[1])


def test_magic_inside_a_member_does_not_end_it(spark, tmp_path):
    import os
    import zlib
    noise = MAGIC.join(os.urandom(50) for _ in range(5))
    block = b"HTTP/1.1 200 OK\r\n\r\n" + noise
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: %d\r\n\r\n"
              % len(block)) + block + b"\r\n\r\n"
    z = zlib.compressobj(0, zlib.DEFLATED, 31)  # stored, not compressed: the magic stays as it is
    stored = z.compress(record) + z.flush()
    (tmp_path / "a.warc").write_bytes(MAGIC + stored[10:] + member(record))
    assert [bytes(r.payload) for r in read_archive(spark, str(tmp_path)).collect()] == [noise] * 2


def test_empty_table(spark, pages):
    path = new_work_dir(spark, "archive-test")
    write_archive(pages[0].limit(0), path)
    assert read_archive(spark, path).count() == 0
