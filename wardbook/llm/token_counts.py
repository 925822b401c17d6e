"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back to the
worker-local cache and then to the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardbook.llm.arrays import to_flat_bytes, lengths_to_offsets, splitmix64
from wardbook.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    split_text_batches,
)
from wardbook.llm.tables import ensure_min_partitions, select_id_and_text
from wardbook.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer

_KEY_BYTES = 16
_NUM_COUNT_TASKS = 4


class TokenCountTable:
    """An open-addressing hash table that maps pre-tokens shorter than 16 bytes to their token counts.

    Each 17-byte slot stores the full pre-token, so hash collisions cannot cause false matches. The load
    factor is at most 0.5.
    """

    def __init__(self, pre_tokens: pa.Array, lengths: np.ndarray) -> None:
        slot_count = 2 << max(len(pre_tokens) - 1, 1).bit_length()
        self._keys = np.zeros((slot_count, 2), "<u8")
        self._lengths = np.full(slot_count, -1, np.int8)
        keys = _encode_keys(pre_tokens)
        slots = self._home(keys)
        is_short = pc.binary_length(pre_tokens).to_numpy() < _KEY_BYTES
        pending = np.flatnonzero(is_short & (lengths <= np.iinfo(np.int8).max))
        while len(pending):
            insertable = pending[self._lengths[slots[pending]] < 0]
            inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
            self._keys[slots[inserted]], self._lengths[slots[inserted]] = (
                keys[inserted],
                lengths[inserted],
            )
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % slot_count

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count for each pre-token, or -1 if it is not in the table."""
        keys = _encode_keys(pre_tokens)
        lengths = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            is_match = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_match]] = self._lengths[slots[is_match]]
            is_collision = ~is_match & (self._lengths[slots] >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return lengths

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            splitmix64(splitmix64(keys[:, 0]) + keys[:, 1]) & (len(self._lengths) - 1)
        ).astype(np.int64)


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    table_entries: int = 1 << 17,
    sample_documents: int = 10_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full text of each input row.

    The broadcast table holds the `table_entries` most frequent pre-tokens from a sample of about
    `sample_documents` documents. Both settings affect performance only: counts always match the tokenizer's.

    Null or empty text has 0 bytes and 0 tokens. Rows with null or duplicate ids are counted normally,
    other columns are ignored, and empty input returns no rows.
    """
    docs_df = select_id_and_text(docs_df)
    tokenizer = SharedTokenizer(docs_df.sparkSession, tokenizer_file)
    frequent_pre_tokens = _find_frequent_pre_tokens(
        docs_df, tokenizer, table_entries, sample_documents
    )
    lengths = (
        tokenizer.open().cache.look_up(frequent_pre_tokens).value_lengths().to_numpy()
    )
    broadcast_table = docs_df.sparkSession.sparkContext.broadcast(
        TokenCountTable(frequent_pre_tokens, lengths)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        encoder = tokenizer.open()
        pre_tokens, offsets = encoder.pre_tokens(batch["text"])
        lengths = broadcast_table.value.look_up(pre_tokens.dictionary)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = encoder.cache.look_up(
            pre_tokens.dictionary.take(misses)
        ).value_lengths()
        token_offsets = lengths_to_offsets(lengths[pre_tokens.indices.to_numpy()])[
            offsets
        ]
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]).fill_null(0),
            np.diff(token_offsets),
        )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_texts(
        ensure_min_partitions(docs_df), count_batch, schema, TOKENIZER_BATCH_BYTES
    )


def _find_frequent_pre_tokens(
    docs_df: DataFrame, tokenizer: SharedTokenizer, top_k: int, sample_size: int
) -> pa.Array:
    """Estimate the `top_k` most frequent pre-tokens by merging per-partition top counts from a sample."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        top_counts = []
        for batch in split_text_batches(batches, TOKENIZER_BATCH_BYTES):
            pre_tokens, _ = tokenizer.open().pre_tokens(batch["text"])
            batch_counts = pa.table(
                {
                    "pre_token": pre_tokens.dictionary,
                    "uses": np.bincount(pre_tokens.indices),
                }
            )
            batch_counts = batch_counts.filter(
                pc.less(pc.binary_length(batch_counts["pre_token"]), _KEY_BYTES)
            )
            top_counts = [
                _merge_top_counts(pa.concat_tables([*top_counts, batch_counts]), top_k)
            ]
        yield from (
            batch.columns for table in top_counts for batch in table.to_batches()
        )

    downsample_factor = max(1, -(-docs_df.count() // sample_size))
    sample_df = (
        docs_df.select("text")
        .sample(1 / downsample_factor, seed=0)
        .repartition(_NUM_COUNT_TASKS)
    )
    counts_df = map_partitions(
        sample_df, count_partition, "pre_token binary, uses bigint"
    ).where(col("uses") > 1)
    return (
        _merge_top_counts(counts_df.toArrow(), top_k)["pre_token"]
        .combine_chunks()
        .cast(pa.large_binary())
    )


def _merge_top_counts(partial_counts: pa.Table, top_k: int) -> pa.Table:
    totals = partial_counts.group_by("pre_token", use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return totals.rename_columns({"uses_sum": "uses"}).sort_by(
        [("uses", "descending")]
    )[:top_k]


def _encode_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Encode each pre-token as two 64-bit words: its first 15 bytes, then its byte length capped at 16."""
    data, offsets = to_flat_bytes(pre_tokens)
    sizes = np.diff(offsets)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
    )
    keys = windows[offsets[:-1]] * (np.arange(_KEY_BYTES) < sizes[:, None])
    keys[:, -1] = np.minimum(sizes, _KEY_BYTES)
    return keys.view("<u8")
