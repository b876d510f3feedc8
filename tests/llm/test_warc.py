"""Tests for reading and writing WARC archives. The pages and corrupt files are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from tests.faults import fail_first_task_attempt
from tests.llm.corpora import make_documents_df, check_same_rows
from ticklake.llm.warc import records
from ticklake.llm.warc.pages import archive_pages, read_archived_pages
from ticklake.llm.warc.source import WarcReader, read_warc, write_warc

SCHEMA = "page_id long, url string, html string"
LARGE_BODY = "é" * 500
NESTED_WARC_BODY = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40_000
PAGES = [
    *[
        (1, "http://a.example/", LARGE_BODY),
        (9, "http://b.example/", LARGE_BODY),
        (None, None, LARGE_BODY),
    ],
    *[
        (2, "http://a.example/2", LARGE_BODY[1:] + "x"),
        (3, "http://a.example/3", LARGE_BODY[1:] + "x"),
    ],
    *[
        (4, None, None),
        (5, "", ""),
        (6, "http://a.example/\r\nWARC-Type: x", "<p>\0</p>"),
    ],
    *[(7, "http://c.example/", NESTED_WARC_BODY)] * 2,
]


def make_warc_record(
    record_type: str, uri: str | None, block: bytes, content_type="application/http"
) -> bytes:
    uri_header = f"warc-target-uri:\r\n {uri}\r\n" if uri else ""
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{uri_header}Content-Type: {content_type}\r\n"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


GZIPPED_BODY = gzip.compress(b"packed")
ENCODING_HEADERS = b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
THIRD_PARTY_RECORDS = [
    make_warc_record("warcinfo", None, b"software: none", "application/warc-fields"),
    make_warc_record(
        "request", "http://x.example/", b"GET / HTTP/1.1\r\nHost: x.example\r\n\r\n"
    ),
    make_warc_record(
        "response",
        "http://x.example/",
        b"HTTP/1.1 200 OK\r\n"
        + ENCODING_HEADERS
        + b"%x\r\n%s\r\n0\r\n\r\n" % (len(GZIPPED_BODY), GZIPPED_BODY),
    ),
    make_warc_record(
        "response", "http://y.example/", b"HTTP/1.1 404 Not Found\r\n\r\ngone"
    ),
]


@pytest.fixture
def foreign(tmp_path) -> str:
    """Write the same records uncompressed, gzipped per record, and as a single gzip member."""
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "_draft.warc").write_bytes(THIRD_PARTY_RECORDS[3])
    return str(tmp_path)


@pytest.mark.parametrize("options", [{}, {"level": 0, "file_bytes": 1_000}])
def test_pages_round_trip(spark, tmp_path, options):
    archive_pages(make_documents_df(spark, PAGES, SCHEMA), str(tmp_path), **options)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (1, None)
        record_fields = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert check_same_rows(
        read_archived_pages(spark, str(tmp_path)).drop("url").collect(), expected
    )

    rows = read_warc(
        spark, str(tmp_path), ["record_id", "refers_to", "target_uri"]
    ).collect()
    (original_id,) = (
        row.record_id for row in rows if row.target_uri == "http://b.example/"
    )
    assert [row.refers_to for row in rows if row.refers_to] == [original_id] * 2
    for file in tmp_path.glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    df = spark.createDataFrame([(b"one",), (b"two",)], "payload binary").coalesce(1)
    write_warc(fail_first_task_attempt(df), str(tmp_path))
    assert check_same_rows(
        read_warc(spark, str(tmp_path), ["payload"]).collect(), df.collect()
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(make_documents_df(spark, [], SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_third_party_archives(spark, foreign):
    df = read_warc(
        spark, foreign, ["record_type", "target_uri", "http_status", "payload"]
    )
    expected = [
        ("warcinfo", None, None, b"software: none"),
        ("request", "http://x.example/", None, b""),
        ("response", "http://x.example/", 200, b"packed"),
        ("response", "http://y.example/", 404, b"gone"),
    ]
    assert check_same_rows(df.collect(), expected * 3)


def test_filter_pushdown_matches_spark_and_does_not_leak_between_queries(
    spark, foreign
):
    warc_df = read_warc(
        spark, foreign, ["file", "record_type", "target_uri", "http_status"]
    )
    reference_df = spark.createDataFrame(warc_df.toArrow())
    for condition in [
        "record_type IN ('response', 'request') AND target_uri LIKE 'http://x%'",
        "target_uri != 'http://x.example/' AND file LIKE '%.gz'",
        "NOT http_status <=> 200 AND record_type < 'w'",
        "record_type NOT IN ('request', NULL) OR target_uri IS NULL",
        "true",
    ]:
        assert check_same_rows(
            warc_df.filter(condition).collect(),
            reference_df.filter(condition).collect(),
        )


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    payload = b"".join(
        hashlib.sha256(bytes([n])).hexdigest().encode() for n in range(256)
    )
    corrupt_member = bytearray(
        records.compress(make_warc_record("resource", None, payload, "text/plain"), 6)
    )
    corrupt_member[-2_000:] = bytes(2_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + records.compress(THIRD_PARTY_RECORDS[3], 6)
    )
    responses_df = read_warc(spark, str(tmp_path)).filter("record_type = 'response'")
    assert [row.payload for row in responses_df.collect()] == [b"gone"]
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_complete_records_from_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS)[:-9])
    assert (
        read_warc(
            spark, str(tmp_path / "cut.warc"), ["date"], skip_damaged=True
        ).count()
        == 3
    )


def test_split_file_with_nested_archives_yields_each_record_once(spark, tmp_path):
    nested_archive = b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)) * 300
    blocks = [nested_archive if i % 7 == 3 else b"%d" % i * 900 for i in range(30)]
    members = (
        gzip.compress(make_warc_record("resource", None, block, "x"), 0)
        for block in blocks
    )
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    df = read_warc(spark, str(tmp_path), ["payload"], partition_bytes=50_000)
    assert df.rdd.getNumPartitions() > 10
    assert sorted(row.payload for row in df.collect()) == sorted(blocks)


def test_partition_planning_prunes_and_combines_files(foreign):
    def count_splits_per_partition(*filters, **options) -> list[int]:
        reader = WarcReader(StructType(), {"path": foreign, **options})
        assert not list(reader.pushFilters(list(filters)))
        return [len(partition.value) for partition in reader.partitions()]

    assert count_splits_per_partition() == [3]
    assert len(count_splits_per_partition(partition_bytes="200")) > 3
    assert count_splits_per_partition(datasource.StringEndsWith(("file",), ".gz")) == [
        2
    ]
