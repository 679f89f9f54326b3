"""Web archives: written, read back and compared with a plain computation."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from vitalspark.llm import web_archive

# Pages made up for the tests.
PAGES = [(1, "http://a.example/x y\r\n", "<p>été</p>"), (2, None, "<p>été</p>"), (3, "http://a.example/3", None),
         (4, "http://b.example/4", ""), (5, "http://b.example/5", "x\r\n\r\ny" * 50_000), (6, "http://b.example/6", "<p>one</p>"),
         (7, "http://b.example/7", "WARC/1.1\r\n\r\n"), (8, "http://a.example/8", "<p>été</p>")]


def plain_records(pages):
    payloads = {page: (html or "").encode() for page, _, html in pages}
    latest = {payload: max(p for p in payloads if payloads[p] == payload) for payload in payloads.values()}
    return {(page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
             *(("response", None) if latest[data] == page else ("revisit", latest[data]))) for page, data in payloads.items()}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive.register(spark)
    path = f"file://{tmp_path_factory.mktemp('archive')}"
    pages = spark.createDataFrame([(*page, 0) for page in PAGES], "page_id long, url string, html string, part int")
    web_archive.records_of_pages(pages.repartition(3)).write.format("warc").mode("append").save(path)
    return path


def test_stored_pages_come_back(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()
        got = [tuple(row) for row in web_archive.web_archive(spark, folder).collect()]
        assert len(got) == len(pages)
        assert set(got) == plain_records(pages)


def test_payloads_and_headers_come_back(spark, archive):
    rows = {row.record_id: row for row in spark.read.format("warc").load(archive).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        row = rows[f"urn:page:{page}"]
        assert (rows[row.refers_to or row.record_id].payload or b"").decode() == (html or "")
        assert (row.payload is None) == (row.record_type == "revisit")
    assert rows["urn:page:1"].target_uri == "http://a.example/x%20y%0D%0A"
    assert rows["urn:page:2"].target_uri is None


def test_filters_choose_records_before_payloads(spark, archive):
    records = spark.read.format("warc").load(archive)
    found = records.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://b."))
    assert {row.record_id for row in found.collect()} == {f"urn:page:{i}" for i in (4, 5, 6, 7)}
    assert records.where(F.col("payload_bytes") > 1000).count() == 1
    assert records.where(F.col("record_id").isin("urn:page:1", "urn:page:9")).count() == 1
    assert records.where("refers_to is null").count() == 5


def test_members_without_lengths_and_damaged_payloads():
    row = {"record_id": "urn:page:1", "record_type": "response", "target_uri": None, "warc_date": "2025-01-01T00:00:00Z",
           "payload_digest": web_archive.base32_sha1(b"abc"), "payload_bytes": 3, "refers_to": None, "payload": b"abc"}
    record = web_archive.record_bytes(row)
    assert gzip.decompress(web_archive.gzip_member(record)) == record

    def read(data, decode=True):
        return list(web_archive.read_records(io.BufferedReader(io.BytesIO(data)), len(data), lambda _: True, decode))

    mixed = gzip.compress(record) + web_archive.gzip_member(record) + gzip.compress(record)
    assert [r["payload"] for r in read(mixed)] == [b"abc"] * 3
    assert len(read(mixed, decode=False)) == 3
    with pytest.raises(ValueError, match="damaged"):
        read(gzip.compress(record.replace(b"abc", b"abd")))
    with pytest.raises(ValueError, match="cut off"):
        read(gzip.compress(record)[:-20])


def test_repeated_rows_missing_ids_and_no_pages(spark):
    schema = "page_id long, url string, html string"
    rows = [(1, "u", "a"), (2, "u", "a"), (2, "u", "a"), (None, "u", "a"), (None, None, "b")]
    got = web_archive.records_of_pages(spark.createDataFrame(rows, schema)).select("record_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("urn:page:1", "revisit", "urn:page:2"), ("urn:page:2", "response", None), ("urn:page:2", "response", None),
        ("urn:page:none", "revisit", "urn:page:2"), ("urn:page:none", "response", None)], key=str)
    small = web_archive.records_of_pages(spark.createDataFrame(rows, schema), min_bytes=2)
    assert small.where("record_type = 'response'").count() == 5
    assert web_archive.records_of_pages(spark.createDataFrame([], schema)).count() == 0
