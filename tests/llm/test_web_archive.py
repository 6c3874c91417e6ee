import gzip
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan
from pyspark.sql.types import StructType

from panelwright.llm.storage import file_system
from panelwright.llm.web_archive import WarcReader, page_records, read_records, register_warc

PAGES = "page_id long, url string, html string, digest string"


def pages():
    """Pages made up for the test: copies, short copies, nulls and a payload that looks like headers."""
    long = "<p>é</p>\r\n\r\n" * 30
    return [(5, "http://a/", long, "x"), (2, "http://a/2\r\nWARC-Type: fake", long, "x"), (9, None, long, "x"), (3, "http://b/", "short", "x"),
            (4, "http://b/%2520y%0Az", "short", "x"), (6, "http://c/", None, "x"), (None, "http://d/", long, None), (7, "http://e/", "y" * 700_000, "x")]


def archive(spark, folder, rows):
    register_warc(spark)
    page_records(spark.createDataFrame(rows, PAGES)).write.format("warc").mode("append").save(str(folder))
    return spark.read.format("warc")


def test_round_trip(spark, tmp_path):
    read = archive(spark, tmp_path / "w", pages())
    got = {r.record_id: r for r in read.load(str(tmp_path / "w")).collect()}
    assert len(got) == 8
    for i, url, html, _ in pages():
        r, data = got[f"urn:page:{'' if i is None else i}"], (html or "").encode()
        assert r.payload_length == len(data)
        assert r.target_uri == (url and url.replace("\r\n", "%0D%0A"))  # only line breaks change
        if html == pages()[0][2] and i != 2:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", "urn:page:2", b"")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)


def test_filters_reach_the_reader(spark, tmp_path):
    read = archive(spark, tmp_path / "w", pages())
    found = read.schema("record_id string, record_type string, target_uri string").load(str(tmp_path / "w")).filter(
        (F.col("record_type") == "response") & F.col("target_uri").startswith("http://b"))
    assert {r.record_id for r in found.collect()} == {"urn:page:3", "urn:page:4"}


def test_reader_takes_header_filters_and_leaves_others():
    length = GreaterThan(("payload_length",), 5)
    reader = WarcReader("file:/none", StructType())
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), length])) == [length]
    assert [reader.wanted(dict(record_type=x)) for x in ("revisit", "response", None)] == [True, False, False]


def test_empty_table(spark, tmp_path):
    assert archive(spark, tmp_path / "w", []).load(str(tmp_path / "w")).count() == 0


@pytest.mark.parametrize("pack", [lambda x: b"".join(x), lambda x: b"".join(map(gzip.compress, x))])
def test_archives_from_elsewhere(pack):
    """Records as other tools write them, made up for the test."""
    record = lambda kind, body: b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"
    data = pack([record(b"warcinfo", b"i" * 200_000), record(b"resource", b"one\r\n\r\n"), record(b"resource", b"")])
    rows = list(read_records(io.BytesIO(data), lambda r: r["record_type"] == "resource", True))
    assert [(r["payload"], r["payload_length"]) for r in rows] == [(b"one\r\n\r\n", 7), (b"", 0)]


@pytest.mark.parametrize("pack", [lambda x: b"".join(x), lambda x: b"".join(map(gzip.compress, x))])
def test_http_records_without_an_empty_line(pack):
    """Broken records made up for the test; the next record stays whole."""
    record = lambda body: (b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Target-URI: http://a/x%%2520y%%0Az\r\n"
                           b"Content-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n")
    data = pack([record(b"HTTP/1.1 200 OK"), record(b"HTTP/1.1 200 OK\r\n\r\npage")])
    rows = list(read_records(io.BytesIO(data), lambda r: True, True))
    assert [(r["payload"], r["payload_length"]) for r in rows] == [(b"HTTP/1.1 200 OK", 15), (b"page", 4)]
    assert rows[0]["target_uri"] == "http://a/x%2520y%0Az"


def test_addresses_of_object_stores():
    system, path = file_system("s3a://bucket/folder?region=eu-west-1")  # with a region, nothing is looked up
    assert (system.type_name, path) == ("s3", "bucket/folder")
