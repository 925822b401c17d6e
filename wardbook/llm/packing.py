"""Pack documents into fixed-capacity training sequences without splitting documents that fit in one sequence.

Spark counts the chunks of each length. The packing is planned on that histogram, which has one row per
possible length. Each chunk is then assigned a slot by its rank among chunks of the same length, so the corpus
is packed globally even though each task processes only part of it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from wardbook.functions.columns import quoted
from wardbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
)
from wardbook.llm.batches import Columns, map_texts
from wardbook.llm.packing_plan import SequenceBatch, plan_batches
from wardbook.llm.tables import (
    MAX_BROADCAST_VALUES,
    with_running_total,
    ensure_min_partitions,
    select_id_and_text,
    unique_column_name,
)
from wardbook.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer
from wardbook.sources.scratch import materialize

DEFAULT_CAPACITY = 2048

# Rank chunks of each length across this many blocks, since full chunks and duplicates skew the length key.
_BLOCKS_PER_LENGTH = 1024
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split any text over `capacity` into full chunks plus a remainder.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start` (the offset in the document), `length`,
    `token_ids` as little-endian 16-bit integers (32-bit if the vocabulary requires it), and `ids_crc32`, the
    checksum of the ids encoded as 32-bit integers.

    A null or empty text produces one chunk containing only `end_id`. Null and duplicate ids get no special
    handling, and other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = tokenizer.open().encode(batch["text"], end_id)
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_index = offsets_to_run_ids(lengths_to_offsets(chunk_counts))
        chunk_index = ranges(0, chunk_counts)
        bounds = np.append(offsets[doc_index] + chunk_index * capacity, len(token_ids))
        ids_uint32 = token_ids.astype("<u4")
        checksums = [
            zlib.crc32(ids_uint32[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        doc_ids = batch["doc_id"].take(doc_index)
        return (
            doc_ids,
            chunk_index,
            chunk_index * capacity,
            np.diff(bounds),
            checksums,
            to_binary_array(token_ids, bounds),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids binary"
    return map_texts(
        ensure_min_partitions(select_id_and_text(docs)),
        chunk_batch,
        schema,
        TOKENIZER_BATCH_BYTES,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    groups: int = 512,
    small_share: float = 1 / 16,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_and_chunk`. Both are zero-based with no gaps.

    `groups` and `small_share` are passed to `plan_batches`; more groups waste less space but take longer to plan.
    Ties and duplicate rows each get their own slot, and the result does not depend on the partitioning.
    Existing `sequence_id` and `offset` columns are replaced and all others are kept. Empty input returns no rows.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    rank_col = unique_column_name(chunks, "rank")
    slot_col = unique_column_name(chunks, "slot")
    slot_table = _build_slot_table(
        plan_batches(histogram, capacity, groups, small_share)
    )
    slots = chunks.sparkSession.createDataFrame(slot_table).select(
        struct("*").alias(slot_col)
    )
    if len(slot_table) * len(_SLOT_FIELDS) <= MAX_BROADCAST_VALUES:
        slots = broadcast(slots)

    key_cols = ["doc_id", "piece", "ids_crc32"]
    block = pmod(xxhash64(*key_cols), lit(_BLOCKS_PER_LENGTH))
    ranked = with_running_total(chunks, rank_col, lit(1), ["length"], block, key_cols)
    run = col(slot_col)
    index_in_run = col(rank_col) - run["first_rank"]
    join_condition = (
        (col("length") == run["length"])
        & (index_in_run >= 0)
        & (col(rank_col) < run["end_rank"])
    )
    placement_cols = {
        "sequence_id": run["first_sequence"]
        + call_function("div", index_in_run, run["per_sequence"]),
        "offset": run["first_offset"]
        + index_in_run % run["per_sequence"] * col("length"),
    }
    return (
        ranked.join(slots, join_condition)
        .withColumns(placement_cols)
        .select(*map(quoted, chunks.columns), *placement_cols)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `token_ids` and `pieces` (source chunk metadata).

    The number of token ids in each group is bounded by the sequence capacity.
    """
    chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            chunks, lit(b""), lambda acc, chunk: concat(acc, chunk["token_ids"])
        ).alias("token_ids"),
        transform(chunks, lambda chunk: chunk.dropFields("token_ids")).alias("pieces"),
    )


def _build_slot_table(batches: list[SequenceBatch]) -> pa.Table:
    """Build one row per run in each batch, with its range of chunk ranks and its starting sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for batch in batches:
        offset = 0
        for length, per_sequence in batch.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + batch.count * per_sequence,
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += batch.count * per_sequence
            offset += length * per_sequence
        sequence_id += batch.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T),
        list(_SLOT_FIELDS),
    )
