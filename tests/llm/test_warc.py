"""Tests that archives conform to the WARC format and round-trip without data loss."""

import base64
import hashlib
import io
from collections import Counter

import pytest
import zstandard

from boardcast.llm import queries, warc_format
from boardcast.llm.warc import (
    ArchiveSettings,
    to_arrow_uri,
    read_archives,
    write_archives,
)
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL and a body that attempt WARC header injection.
EDGE_CASE_PAGES = [
    (9, "https://example.com/a", "<p>same</p>"),
    (-3, "https://example.com/ñ b\r\nWARC-Type: warcinfo", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, "", None),
    (5, None, ""),
    (6, "https://example.com/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00🚀"),
    (7, "https://example.com/long", generate_text(7, 300_000)),
    *[(8, "https://example.com/twice", "<p>twice</p>")] * 2,
    *[(10, "https://example.com/twice", "<p>twice</p>")] * 2,
]


def build_expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload, records = {}, Counter()
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records[(page_id, len(payload), digest, *type_and_reference)] += 1
    return records


@pytest.mark.parametrize(
    "pages, least_bytes", [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 12), ([], 0)]
)
def test_round_trip(spark, as_on_a_cluster, tmp_path, pages, least_bytes):
    path = str(tmp_path / "with space 100%")
    extra_columns = (f"1 AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    write_archives(pages_df, path, ArchiveSettings(least_revisit_bytes=least_bytes))
    records = read_archives(spark, path).collect()
    assert build_expected_records(pages, least_bytes) == Counter(
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    )
    expected_payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert all(
        row.payload == (None if row.refers_to else expected_payloads[row.page_id])
        for row in records
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, path)


def test_records_are_readable_by_offset_with_embedded_dictionary(
    spark, medium, tmp_path
):
    index_df = write_archives(
        queries.read_table(spark, medium, "pages"), str(tmp_path / "out")
    )
    pages = {
        row["page_id"]: row["html"].encode()
        for row in read_sample_rows(medium, "pages")
    }
    size_with_dictionary = size_without_dictionary = 0
    for entry in index_df.collect():
        archive = (tmp_path / "out" / entry.archive).read_bytes()
        assert archive[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.decompress(
            archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        record = decompressor.decompress(
            archive[entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(pages.pop(entry.page_id) + b"\r\n\r\n")
        size_with_dictionary += entry.length
        size_without_dictionary += len(
            zstandard.compress(record, ArchiveSettings.level)
        )
    assert not pages and size_with_dictionary < 0.8 * size_without_dictionary


def test_maps_hadoop_uri_schemes_to_arrow_schemes():
    assert to_arrow_uri("s3a://example/s3a:crawl") == "s3://example/s3a:crawl"
    assert to_arrow_uri("hdfs://example:8020/crawl") == "hdfs://example:8020/crawl"


def test_truncated_archive_raises_error():
    record = warc_format.serialize_record(
        {"page_id": 1, "url": None, "payload": b"text"}, "2025-01-01"
    )
    two_frame_archive = zstandard.compress(record[:-6]) + zstandard.compress(
        record[-6:]
    )
    [parsed_record] = warc_format.read_records(io.BytesIO(two_frame_archive))
    assert parsed_record.block.endswith(b"text")
    for truncated in (two_frame_archive[:-3], zstandard.compress(record[:-6])):
        with pytest.raises(ValueError):
            list(warc_format.read_records(io.BytesIO(truncated)))


def test_warc_round_trip_query_on_sample_pages(spark, small):
    pages = [tuple(row.values()) for row in read_sample_rows(small, "pages")]
    assert Counter(
        map(tuple, queries.warc_round_trip(spark, small).collect())
    ) == build_expected_records(pages)
