"""Round trips through WARC files, over made-up pages that contain records themselves."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcase.llm import web_archives

INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [(1, "http://a b\r\nX: y", "WARC/1." * 300), (2, None, "WARC/1." * 300), (3, "u", None), (4, "u", ""), (5, "u", INNER),
         (6, "u", "x" + INNER * 2 + "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"), (7, "u", "\r\n\r\n"), (8, "u", "é日\0" * 500),
         (9, "u", "é日\0" * 500), (9, "again", "é日\0" * 500), (None, "u", "é日\0" * 500), (10, "u", "W" * 2000 + "WARC/1"), (11, "u", "WARC/1.1\r\n"),
         *((100 + i, "u", (INNER if i % 3 else "abc") * (i % 7)) for i in range(90))]


def number(record_id):
    return int(record_id[10:-1]) if record_id and record_id[10:-1] else None


@pytest.mark.parametrize("compression, split, files", [("gzip", "128MB", 3), ("none", "3000", 2), ("none", "128MB", 1)])
def test_round_trip(spark, tmp_path, compression, split, files):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path, before = str(tmp_path / "archives"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    web_archives.write_archives(web_archives.archive_records(pages.withColumn("n", F.lit(1))).repartition(files), path, compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = web_archives.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    shared, want = {1: 2, 8: 9}, Counter()
    for page, _, html in PAGES:
        payload = (html or "").encode()
        want[page, len(payload), hashlib.sha1(payload).hexdigest(), shared.get(page), "" if page in shared else html or ""] += 1
    assert Counter((number(r.record_id), r.payload_bytes, r.payload_digest, number(r.refers_to), r.payload) for r in found) == want
    assert all(r.intact and r.record_type == ("revisit" if r.refers_to else "response") for r in found)
    assert {r.target_uri for r in found} == {"http://a%20b%0D%0AX:%20y", "u", "again", None}


def test_records_up_to_a_broken_one(spark, tmp_path):
    """A length that leads nowhere hides what follows; a cut record isn't intact."""
    record = lambda n, size, body: f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{n}>\r\nContent-Length: {size}\r\n\r\n{body}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes((record("a", 2, "ok") + record("b", 4, "short") + record("c", 2, "ok")).encode())
    (tmp_path / "b.warc").write_bytes(record("d", 2, "ok").encode() + record("e", 50, "cut").encode())
    (tmp_path / "c.warc").write_bytes(b"no archive")
    found = {r.record_id: (r.payload, r.intact) for r in web_archives.read_archives(spark, str(tmp_path)).collect()}
    assert found["<a>"] == ("ok", True) and found["<d>"] == ("ok", True) and "<c>" not in found and not found["<e>"][1]


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archives.write_archives(web_archives.archive_records(pages), str(tmp_path / "archives"))
    assert web_archives.read_archives(spark, str(tmp_path / "archives")).collect() == []
