"""Store a corpus as a single stream of token ids in flat files that a training job can memory-map.

The stream is sorted by ascending `doc_id` and split into shards. All numbers are little-endian.

    <shard>.tokens    token ids as uint16, or uint32 if the vocabulary requires it
    <shard>.offsets   uint64 token offset of each document in that file, followed by the end offset
    <shard>.ids       int64 document ids; null ids come first and are counted in the manifest
    manifest/         Parquet, one row per shard; `base` is the total token count of all earlier shards

The manifest is written last, and only the shards it lists are part of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from wardbook.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    find_run_offsets,
    chunk_by_weight,
)
from wardbook.llm.batches import Batches, Columns, map_partitions, map_texts
from wardbook.llm.shared_files import create_file, qualify_uri, map_array
from wardbook.llm.tables import (
    with_running_total,
    ensure_min_partitions,
    select_id_and_text,
)
from wardbook.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer
from wardbook.sources.files import HadoopPath
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

_SHARD_SCHEMA = "shard int, name string, id_type string, n_documents bigint, n_null_ids bigint, n_tokens bigint"
_SHARDS_PER_BLOCK = 4096
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    output_dir: str,
    end_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the stream to `output_dir`, and return its manifest.

    Texts are tokenized before the shuffle, so only ids are shuffled. `shards` defaults to the number of input
    partitions. Raises FileExistsError if the directory already contains a committed stream.

    A null or empty text is stored as just `end_id`. Null document ids sort first. Rows with duplicate ids are
    all kept, ordered by their encoded bytes. Other columns are ignored, and an empty input produces a stream
    with no shards.
    """
    spark = docs.sparkSession
    docs = ensure_min_partitions(select_id_and_text(docs))
    if HadoopPath(spark, output_dir).matching("manifest/*.parquet"):
        raise FileExistsError(f"{output_dir} already holds a token stream")
    uri = qualify_uri(spark, output_dir)
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    id_type = tokenizer.open().id_type
    shard_bounds = _compute_shard_bounds(
        docs, shards or docs.rdd.getNumPartitions() or 1
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        shard_ids = np.searchsorted(
            shard_bounds, batch["doc_id"].fill_null(np.iinfo(np.int64).min)
        )
        return (
            shard_ids,
            batch["doc_id"],
            to_binary_array(*tokenizer.open().encode(batch["text"], end_id)),
        )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        runs = (
            batch[a:b]
            for batch in batches
            for a, b in pairwise(find_run_offsets(batch["shard"].to_numpy()))
        )
        for shard, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py()):
            name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
            counts = _write_shard(f"{uri}/{name}", shard_runs, id_type)
            yield [[value] for value in (shard, name, id_type, *counts)]

    encoded = map_texts(
        docs,
        encode_batch,
        "shard int, doc_id bigint, token_ids binary",
        TOKENIZER_BATCH_BYTES,
    )
    sorted_docs = encoded.repartitionById(
        len(shard_bounds) + 1, "shard"
    ).sortWithinPartitions(*encoded.columns)
    shard_stats = materialize(
        map_partitions(sorted_docs, write_partition, _SHARD_SCHEMA)
    )
    block = floor(col("shard") / _SHARDS_PER_BLOCK)
    return publish(
        with_running_total(shard_stats, "base", col("n_tokens"), [], block, ["shard"]),
        f"{output_dir}/manifest",
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{input_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document with `doc_id`, its `start` offset in the stream, `n_tokens` and `token_ids`.

    `token_ids` always contains little-endian uint32 values, regardless of the dtype on disk.
    """
    uri = qualify_uri(spark, input_dir)
    manifest = read_manifest(spark, input_dir)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_shard(f"{uri}/{shard['name']}", shard)

    partitioned = manifest.repartitionById(max(1, manifest.count()), "shard")
    return map_partitions(
        partitioned,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _compute_shard_bounds(docs: DataFrame, shards: int) -> np.ndarray:
    """Return the maximum `doc_id` of each shard except the last. Uses only ids to avoid reading texts twice."""
    id_ranges = docs.select("doc_id").dropna().repartitionByRange(shards, "doc_id")
    upper_bounds = (
        id_ranges.groupBy(spark_partition_id())
        .agg(F.max("doc_id").alias("last_id"))
        .collect()
    )
    return np.array(sorted(row.last_id for row in upper_bounds)[:-1], np.int64)


def _write_shard(
    path_prefix: str, batches: Batches, id_type: str
) -> tuple[int, int, int]:
    """Stream batches to the three shard files and return the document, null id and token counts."""
    n_documents = n_null_ids = n_tokens = 0
    with (
        create_file(f"{path_prefix}.tokens") as token_file,
        create_file(f"{path_prefix}.offsets") as offset_file,
        create_file(f"{path_prefix}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            data, byte_offsets = to_flat_bytes(batch["token_ids"])
            end_offsets = n_tokens + byte_offsets[1:] // np.dtype(id_type).itemsize
            token_file.write(data)
            offset_file.write(end_offsets.astype("<u8"))
            id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_null_ids += batch["doc_id"].null_count
            n_tokens = int(end_offsets[-1])
    return n_documents, n_null_ids, n_tokens


def _read_shard(path_prefix: str, shard: dict) -> Iterator[Columns]:
    count = shard["n_documents"]
    offsets = np.array(
        map_array(f"{path_prefix}.offsets", "<u8", 0, count + 1), np.int64
    )
    doc_ids = pa.array(
        map_array(f"{path_prefix}.ids", "<i8", 0, count),
        mask=np.arange(count) < shard["n_null_ids"],
    )
    for chunk in chunk_by_weight(np.diff(offsets), _TOKENS_PER_READ):
        bounds = offsets[chunk.start : chunk.stop + 1]
        ids = map_array(
            f"{path_prefix}.tokens",
            shard["id_type"],
            int(bounds[0]),
            int(bounds[-1] - bounds[0]),
        )
        token_ids = to_binary_array(np.array(ids, "<u4"), bounds - bounds[0])
        yield doc_ids[chunk], shard["base"] + bounds[:-1], np.diff(bounds), token_ids
