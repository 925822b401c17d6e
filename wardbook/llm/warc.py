"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

    bundle-*.warc.zst   the records, grouped into independent frames and followed by a seek table
    index/              Parquet, mapping each record id to its bundle, frame and offset within the frame

The index is committed last, and only the bundles it lists are part of the archive.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    when,
)

from wardbook.defaults import TODAY
from wardbook.llm.batches import Batches, Columns, map_partitions, split_text_batches
from wardbook.llm.seekable import FrameReader, FrameWriter
from wardbook.llm.shared_files import create_file, qualify_uri, open_file
from wardbook.llm.tables import materialize_lookup
from wardbook.operators.joins import join_aggregate
from wardbook.sources.files import HadoopPath
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = "record_id string, page_id bigint, url string, record_type string, refers_to string, payload binary"

# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARC_VERSION = "WARC/1.1"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    capture_date: date = TODAY,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to `archive_dir` and return the archive index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes the response
    and the others become revisits. Each task writes the pages it reads, so payloads are only shuffled if there
    are too many revisits to broadcast. Raises FileExistsError if the directory contains a committed archive.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Invalid URI characters
    are percent-encoded. Null ids sort lowest. Rows with the same id and payload produce records with the same
    id and type. Other columns are ignored, and an empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    if HadoopPath(spark, archive_dir).matching("index/*.parquet"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    uri = qualify_uri(spark, archive_dir)
    timestamp = f"{capture_date:%Y-%m-%dT%H:%M:%SZ}"
    html = coalesce(col("html").cast("string"), lit(""))
    join_key = struct(
        col("page_id").cast("bigint").alias("page_id"), sha1(html).alias("digest")
    )
    pages = pages.select(
        join_key.alias("key"), col("url").cast("string"), html.alias("text")
    )
    records = pages.join(
        _find_revisits(pages, min_revisit_bytes), "key", "left"
    ).select(
        "key.*",
        "url",
        col("text").cast("binary"),
        _record_id("key.page_id").alias("record_id"),
        when(isnotnull("response_page"), _record_id("response_page")).alias(
            "refers_to"
        ),
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        batches = split_text_batches(batches)
        for first_batch in batches:
            bundle = f"bundle-{uuid.uuid4().hex}.warc.zst"
            with create_file(f"{uri}/{bundle}") as file:
                writer = FrameWriter(file, frame_bytes)
                for batch in chain([first_batch], batches):
                    encoded = [
                        _encode_record(page, timestamp) for page in batch.to_pylist()
                    ]
                    frames, offsets = zip(*map(writer.add, encoded))
                    bundle_names, lengths = [bundle] * len(batch), [
                        len(record) for record in encoded
                    ]
                    yield batch["record_id"], batch[
                        "page_id"
                    ], bundle_names, frames, offsets, lengths
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    return publish(
        map_partitions(records, write_partition, _INDEX_SCHEMA), f"{archive_dir}/index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records, one bundle per task, as `record_id`, `page_id`, `url`, `record_type` and `payload`.

    A revisit has a null payload, and `refers_to` holds the record id of its response.
    """
    uri = qualify_uri(spark, archive_dir)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for bundle in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with open_file(f"{uri}/{bundle}") as file:
                reader = FrameReader(file)
                for frame in range(len(reader)):
                    yield _to_columns(_decode_records(reader.read(frame)))

    bundles = read_index(spark, archive_dir).select("bundle").distinct()
    return map_partitions(
        bundles.repartition(max(1, bundles.count())), read_partition, _RECORD_SCHEMA
    )


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Look up records by `record_id`, returning the same schema as `read_archive`. Unknown ids are ignored.

    Only frames containing a requested record are read, each exactly once.
    """
    spark = record_ids.sparkSession
    uri = qualify_uri(spark, archive_dir)

    def fetch_partition(batches: Batches) -> Iterator[Columns]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(f"{uri}/{bundle}") as file:
                reader = FrameReader(file)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    data = reader.read(frame)
                    records = (
                        data[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield _to_columns(_decode_records(b"".join(records)))

    locations = read_index(spark, archive_dir).join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    return map_partitions(
        locations.repartition("bundle", "frame").sortWithinPartitions(
            "bundle", "frame"
        ),
        fetch_partition,
        _RECORD_SCHEMA,
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the `response_page` of each revisit, keyed by page to avoid join skew on very common payloads."""
    large_pages = materialize(
        pages.where(octet_length("text") >= min_revisit_bytes).select("key.*")
    )
    responses = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("response_page"), count("*").alias("n")
    )
    revisits = (
        join_aggregate(large_pages, responses.where("n > 1"), "digest", "inner")
        .where(~equal_null("page_id", "response_page"))
        .select(struct("page_id", "digest").alias("key"), "response_page")
    )
    return materialize_lookup(revisits.distinct(), values_per_row=8)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, deterministic across retries and runs."""
    hex_digest = md5(concat_ws(":", col(page_id_col).cast("string"), "key.digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _encode_record(page: dict, timestamp: str) -> bytes:
    payload = page["text"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['refers_to']}>" if is_revisit else None,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header(_WARC_VERSION, fields) + block + _BLANK_LINE


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _decode_records(data: bytes) -> Iterator[tuple]:
    """Parse records using their Content-Length, so payloads that look like WARC records are handled safely."""
    position = 0
    while position < len(data):
        header_end = data.index(_BLANK_LINE, position)
        version, *lines = data[position:header_end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["Content-Length"])
        if version != _WARC_VERSION or not data.startswith(_BLANK_LINE, block_end):
            raise ValueError(f"the record at byte {position} of its frame is damaged")
        is_revisit = fields["WARC-Type"] == "revisit"
        yield (
            fields["WARC-Record-ID"].strip("<>"),
            int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
            (
                None
                if is_revisit
                else data[block_start:block_end].partition(_BLANK_LINE)[2]
            ),
        )
        position = block_end + len(_BLANK_LINE)


def _to_columns(records: Iterable[tuple]) -> Columns:
    return list(zip(*records))
