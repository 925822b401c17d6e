"""Test WARC archives for lossless round trips, compatibility with standard tools and random access to records."""

import hashlib
import io
import re

import pyarrow as pa
import pytest
import zstandard

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import generate_text
from wardbook.llm.__main__ import main
from wardbook.llm.seekable import FrameReader, FrameWriter
from wardbook.llm.warc import fetch_records, read_archive, write_archive

SCHEMA = "page_id bigint, url string, html string"
# Synthetic test data, including the payload and URL that mimic WARC record headers.
PAGES = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<p>{generate_text(100, page_id)}</p>",
        )
        for page_id in range(30)
    ),
    *(
        (page_id, "https://example.org/copy", "é" * 500)
        for page_id in (41, 45, 43, None)
    ),
    *((page_id, "https://example.org/small", "x" * 999) for page_id in (50, 51)),
    *[(55, "https://example.org/twice", "y" * 1000)] * 2,
    (60, None, None),
    (61, "", ""),
    (
        62,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (63, "https://example.org/long", generate_text(400_000, "long")),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = spark.createDataFrame(PAGES, SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS text", "3 AS record_id"
    )
    return archive_dir, write_archive(
        pages_df.coalesce(2), str(archive_dir), frame_bytes=4000
    )


def test_payloads_are_stored_or_deduplicated_as_revisit_records(spark, archive):
    revisit_page_ids = (41, 43, None)
    expected = [
        (page_id, None if page_id in revisit_page_ids else (html or "").encode())
        for page_id, _, html in PAGES
    ]
    records = read_archive(spark, str(archive[0])).collect()
    assert_same_rows([(record.page_id, record.payload) for record in records], expected)
    records_by_page_id = {record.page_id: record for record in records}
    assert {records_by_page_id[page_id].refers_to for page_id in revisit_page_ids} == {
        records_by_page_id[45].record_id
    }
    assert (records_by_page_id[60].url, records_by_page_id[62].url) == (
        "about:blank",
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_standard_zstd_decoder_reads_bundles_as_warc(archive):
    stream = b"".join(
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(path.read_bytes()), read_across_frames=True)
        .read()
        for path in archive[0].glob("*.warc.zst")
    )
    headers = re.findall(
        rb"WARC/1\.1\r\nWARC-Type: \w+\r\nWARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>\r\n",
        stream,
    )
    assert len(headers) == len(PAGES) and len(stream) == sum(
        length for (length,) in rows(archive[1], "length")
    )


def test_fetches_records_by_frame_and_offset(spark, archive):
    archive_dir, index_df = archive
    record_ids_df = index_df.where("frame > 0 AND offset > 0").select("record_id")
    expected = (
        read_archive(spark, str(archive_dir))
        .join(record_ids_df, "record_id", "left_semi")
        .collect()
    )
    assert len(expected) > 5
    assert_same_rows(
        fetch_records(
            record_ids_df.union(spark.sql("SELECT 'unknown'")), str(archive_dir)
        ).collect(),
        expected,
    )


def test_corrupt_frame_raises_and_other_frames_remain_readable():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, frame_bytes=30)
    assert [writer.add(record) for record in (b"a" * 20, b"b" * 10, b"c" * 50)] == [
        (0, 0),
        (0, 20),
        (1, 0),
    ]
    writer.finish()
    corrupt_bytes = bytearray(sink.getvalue())
    corrupt_bytes[11] ^= 0xFF
    reader = FrameReader(pa.BufferReader(corrupt_bytes))
    assert len(reader) == 2 and reader.read(1) == b"c" * 50
    with pytest.raises(zstandard.ZstdError):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(corrupt_bytes[:-1]))


def test_job_reports_full_payload_length_and_digest_for_every_page(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 45) if page_id in (41, 43, None) else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    main(["web_archive", "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/result")).collect(), expected
    )
    assert list(tmp_path.glob("out/files/*.warc.zst"))


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        write_archive(empty_df, str(tmp_path)).collect()
        == read_archive(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(empty_df, str(tmp_path))
