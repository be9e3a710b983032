"""WARC archives: round trips, revisits, archives of other makers and damaged files."""

import base64
import gzip
import hashlib
import io
import os

from pyspark.sql import functions as F

from paddock.llm import jobs, warc
from paddock.llm.storage import new_folder


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_rows(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("own"))


def test_query_equals_plain_python(spark, tmp_path):
    long_text = "<p>très long</p>" * 200_000
    rows = [(1, "http://a.org/1", "same"), (5, "http://a.org/5", "same"), (3, None, "same"), (7, "http://b.org", None),
            (8, "http://b.org/\r\nX: y", ""), (9, "x", long_text), (10, "y", "\r\n\r\nWARC/1.1\r\n\r\n"), (-4, "z", "ünder")]
    page_rows(spark, rows).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    expected = {}
    for page, _, html in rows:
        keeper = max(p for p, _, h in rows if (h or "") == (html or ""))
        data = (html or "").encode()
        expected[page] = (len(data), sha1(data), "response" if keeper == page else "revisit",
                          None if keeper == page else keeper, None)
    assert got == expected


def test_payloads_come_back_and_members_hold_one_record(spark):
    path = new_folder(spark, "warc-test")
    rows = [(i, f"http://a.org/{i}", f"text {i} " * i) for i in range(40)]
    assert warc.write_warc(page_rows(spark, rows), path) == 40
    got = warc.read_warc(spark, path).collect()
    assert {r.record_id: r.payload.decode() for r in got} == {f"urn:page:{i}": text for i, _, text in rows}
    for name in {r.file for r in got}:
        data = open(name.removeprefix("file:"), "rb").read()
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == data.count(b"\x1f\x8b\x08\x00\x00\x00\x00\x00")


def test_small_payloads_repeated_ids_and_missing_ids(spark):
    path = new_folder(spark, "warc-test")
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (4, "u", "abc"), (None, "u", "abc"), (None, "u", "x"), (None, "u", "x")]
    assert warc.write_warc(page_rows(spark, rows), path, least_revisit_bytes=3) == 8
    got = sorted((r.record_id, r.record_type, r.refers_to or "") for r in warc.read_warc(spark, path).collect())
    assert got == [("urn:page:", "response", ""), ("urn:page:", "response", ""), ("urn:page:", "revisit", "urn:page:4"),
                   ("urn:page:1", "response", ""), ("urn:page:2", "response", ""), ("urn:page:3", "revisit", "urn:page:4"),
                   ("urn:page:4", "response", ""), ("urn:page:4", "response", "")]


def test_no_pages(spark):
    path = new_folder(spark, "warc-test")
    assert warc.write_warc(page_rows(spark, []), path) == 0
    assert warc.read_warc(spark, path).collect() == []


def test_archives_of_other_makers_and_damage():
    one = warc.record("response", "urn:page:1", "u", None, sha1(b"abc"), 3, b"abc", "2025-01-01T00:00:00Z")
    wrong = warc.record("response", "urn:page:2", "u", None, sha1(b"abc"), 3, b"abd", "2025-01-01T00:00:00Z")
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n"
    whole = gzip.compress(info + one + wrong)
    kinds = [(r.get("record_type"), r["problem"]) for r in warc.read_records(io.BytesIO(whole))]
    assert kinds == [("warcinfo", None), ("response", None), ("response", "digest")]
    cut = gzip.compress(one) + gzip.compress(os.urandom(100_000))[:-50_000]  # made-up damage: a file cut off within a member
    assert [r["problem"] for r in warc.read_records(io.BytesIO(cut))] == [None, "damaged"]
    assert [r["problem"] for r in warc.read_records(io.BytesIO(gzip.compress(one[:-9])))] == ["damaged"]
