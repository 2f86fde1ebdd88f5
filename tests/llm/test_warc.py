"""Tests for WARC reading, writing and deduplication. All pages and URLs are synthetic."""

import gzip
import re
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from accessmart.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.made_up import table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FORGED_WARC_HEADER = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def build_third_party_record(record_type: str, url: str, payload: bytes) -> bytes:
    """Build an individually gzipped third-party record without WARC-Page-ID or WARC-Refers-To."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + (payload if record_type == "response" else b"")
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{url}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Payload-Digest: sha1:{digest(payload)}\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def round_trip(spark, base_dir, rows, **options):
    write_archives(table(spark, rows, PAGES_SCHEMA), str(base_dir / "out"), **options)
    return resolve_revisits(read_archives(spark, str(base_dir / "out")))


@pytest.mark.usefixtures("no_broadcast")
def test_payloads_round_trip_and_are_stored_once(spark, tmp_path):
    texts = [
        FORGED_WARC_HEADER,
        FORGED_WARC_HEADER,
        None,
        "",
        "x" * 2**24,
        *["<p>hot</p>"] * 300,
        *map(str, range(99)),
    ]
    rows = [(n, f"http://example.com/{n}", text) for n, text in enumerate(texts)]
    payloads = [(text or "").encode() for text in texts]
    last_page_id = {payload: n for n, payload in enumerate(payloads)}
    expected = [
        (
            n,
            digest(p),
            len(p),
            p,
            *(
                ("response", None)
                if last_page_id[p] == n
                else ("revisit", last_page_id[p])
            ),
        )
        for n, p in enumerate(payloads)
    ]
    columns = (
        "page_id",
        "payload_digest",
        "payload_bytes",
        "payload",
        "record_type",
        "refers_to",
    )
    assert_same_rows(round_trip(spark, tmp_path, rows).select(*columns), expected)
    stored = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out/*.warc.gz")
    )
    assert stored.count(b"<p>hot</p>") == 1


def test_revisit_record_conforms_to_warc_spec(spark, tmp_path):
    round_trip(spark, tmp_path, [(1, "http://a", "hi"), (2, "http://b", "hi")])
    files = tmp_path.glob("out/*.warc.gz")
    text = "".join(gzip.decompress(path.read_bytes()).decode() for path in files)
    text = re.sub(r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", "ID", text)
    expected_lines = [
        "WARC/1.1",
        "WARC-Type: revisit",
        "WARC-Record-ID: ID",
        "WARC-Date: NOW",
        "WARC-Target-URI: http://a",
        "WARC-Page-ID: 1",
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To: ID",
        "WARC-Refers-To-Target-URI: http://b",
        "WARC-Refers-To-Date: NOW",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 78",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "",
        "",
        "",
    ]
    assert "\r\n".join(expected_lines) in re.sub(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", "NOW", text
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    round_trip(spark, tmp_path, [(n, "http://a", str(n)) for n in range(9)])
    members = []
    for path in tmp_path.glob("out/*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [member.count(b"WARC/1.1\r\n") for member in members] == [1] * 9


def test_round_trip_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    rows = [
        (None, None, "abc"),
        (1, "a\r\nWARC-Type: x", "abc"),
        *[(2, "b", "abc")] * 2,
    ]
    rows += [(3, "c", "é"), (4, "d", "é")]
    result_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=3)
    revisits = [(None, "about:blank", 2), (1, "a%0D%0AWARC-Type: x", 2)]
    responses = [(page_id, url, None) for page_id, url, _ in rows[2:]]
    assert_same_rows(
        result_df.select("page_id", "url", "refers_to"), revisits + responses
    )


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()


def test_deduplicates_third_party_archives(spark, tmp_path):
    source_dir = tmp_path / "crawl"
    payload = bytes(range(256))
    source_dir.mkdir()
    record_types = {"a": "response", "b": "response", "c": "revisit", "d": "request"}
    (source_dir / "1.warc.gz").write_bytes(
        b"".join(
            build_third_party_record(record_types[url], url, payload)
            for url in record_types
        )
    )
    deduplicate_archives(spark, str(source_dir), str(tmp_path / "out"))
    assert_same_rows(
        read_archives(spark, str(tmp_path / "out")).selectExpr(
            "url", "left(date, 4)", "payload"
        ),
        [("a", "2020", None), ("b", "2020", None), ("c", "2020", payload)],
    )
    (source_dir / "2.warc.gz").write_bytes(
        build_third_party_record("revisit", "e", b"gone")
    )
    with pytest.raises(ValueError, match="1 revisits"):
        deduplicate_archives(spark, str(source_dir), str(tmp_path / "again"))


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        gzip.decompress(build_third_party_record("response", "a", b"abc"))[:-6]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_large_partition_is_split_by_records_per_file(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", f"page {page_id % 3}")
        for page_id in range(20)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(1)
    output_dir = tmp_path / "archives"
    write_archives(pages_df, str(output_dir), records_per_file=6)
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    ]
    assert sorted(content.count(b"WARC/1.1\r\n") for content in file_contents) == [
        2,
        6,
        6,
        6,
    ]
    result_df = resolve_revisits(read_archives(spark, str(output_dir)))
    assert_same_rows(result_df.selectExpr("page_id", "url", "string(payload)"), rows)
