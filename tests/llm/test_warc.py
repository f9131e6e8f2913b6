import base64
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    pages,
    random_text,
    stored_rows,
)
from thermotrail.llm import queries
from thermotrail.llm.seekable import BundleReader, BundleWriter
from thermotrail.llm.warc import describe_records, read_records, write_archive
from thermotrail.llm.warc_records import format_record, parse_record

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def expected_listing(rows, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def test_bundle_is_valid_zstandard_with_independently_readable_frames():
    records = [random_text(n, 40 * n).encode() for n in range(30)]
    writer = BundleWriter(frame_bytes=2000)
    positions = [writer.add(record) for record in records]
    content = writer.finish()
    assert zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    ).read() == b"".join(records)
    # Deliberately corrupt the first frame.
    content[20:24] = b"oops"
    reader = BundleReader(pa.BufferReader(bytes(content)))
    assert len(reader) == positions[-1][0] + 1 > 10
    assert all(
        reader.frame(n)[offset:].startswith(record)
        for record, (n, offset) in zip(records, positions, strict=True)
        if n
    )
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(bytes(content[:-1])))


def test_record_is_validated_against_digest():
    page = {
        "record_id": "urn:x",
        "page_id": 1,
        "url": "http://a/b c\r\nX: y",
        "payload": b"hello",
        "original": None,
    }
    record = format_record(page, "2024-03-01T12:00:00Z")
    assert parse_record(record)["url"] == "http://a/b%20c%0D%0AX:%20y"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"hello", b"jello"))


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        random_text(1, 400_000),
        *["<p>hot</p>"] * 200,
    ]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(payloads)]
    rows += [
        (-1, None, "<p>hot</p>"),
        (None, "https://example.org/é", "one"),
        rows[3],
        rows[20],
    ]
    archive_dir = str(tmp_path / "web archive")
    index_df = write_archive(
        pages(spark, rows),
        archive_dir,
        captured_at=NOON,
        frame_bytes=4000,
        bundle_bytes=3000,
    )
    records_df = read_records(index_df, archive_dir)
    assert sorted_rows(describe_records(records_df).collect()) == sorted_rows(
        expected_listing(rows)
    )

    records = records_df.collect()
    payload_by_id = {record.record_id: record.payload for record in records}
    restored = (
        (r.page_id, r.url, payload_by_id[r.refers_to_record or r.record_id].decode())
        for r in records
    )
    assert sorted_rows(restored) == sorted_rows(
        (page_id, url, html or "") for page_id, url, html in rows
    )
    assert len(list((tmp_path / "web archive").glob("bundles/*.warc.zst"))) > 3
    filtered_df = read_records(index_df.filter("page_id = 6"), archive_dir)
    assert [record.payload.decode() for record in filtered_df.collect()] == [
        payloads[6]
    ]
    with pytest.raises(AnalysisException, match="exists"):
        write_archive(pages(spark, rows[:1]), archive_dir)


@pytest.mark.parametrize(
    "rows",
    [[], [(n, "u", html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]],
)
def test_skips_dedup_for_small_payloads_and_allows_empty_archive(spark, tmp_path, rows):
    index_df = write_archive(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    listing_df = describe_records(read_records(index_df, str(tmp_path)))
    assert sorted_rows(listing_df.collect()) == sorted_rows(expected_listing(rows, 4))


def test_archived_sample_pages_match_expected_listing(spark, sample_dir):
    expected = expected_listing(
        stored_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert sorted_rows(
        queries.archived_pages(spark, sample_dir).collect()
    ) == sorted_rows(expected)
