"""Detect benchmark contamination in documents using approximate matching with q-gram lemma filtering.

Text is normalised to lowercase letters and digits, with each run of other characters collapsed to one space. A
passage of m characters that occurs with k edits retains at least m - q + 1 - kq of its q-grams, all within k + 1
adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, 2006). Shared q-grams are therefore
counted in overlapping bands of diagonals, and only bands that reach this bound are aligned. The filter has
no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardbook.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    chunk_by_weight,
)
from wardbook.llm.batches import Columns, map_texts
from wardbook.llm.tables import (
    filter_by_row_keys,
    row_key,
    ensure_min_partitions,
    select_id_and_text,
)
from wardbook.llm.words import SEPARATOR_CODE, encode_casefolded
from wardbook.operators.joins import union_by_name
from wardbook.sources.scratch import materialize

_BAND_STEP = 16
_HIT_BATCH_SIZE = 1 << 20
_BAND_BATCH_SIZE = 1 << 13
# Padding between documents; never matches a real character.
_SENTINEL_CODE = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MATCH_SCHEMA = "key struct<id: bigint, hash: bigint>, item_id bigint, start bigint, end bigint, edits bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. An item matches if one of its passages occurs with at most `error_rate` edits per character.

    Passages are `window` characters long and start every `stride` characters, so any copied span of
    window + stride characters contains one. A shorter item is a single passage, but items under `shortest_item`
    characters are skipped to avoid chance matches. An index of `passages_per_block` passages takes under 150 MB;
    larger benchmarks are searched one block at a time.
    """

    window: int = 80
    stride: int = 10
    error_rate: float = 0.08
    q: int = 9
    shortest_item: int = 30
    passages_per_block: int = 150_000

    def __post_init__(self) -> None:
        if not self.q <= self.shortest_item <= self.window:
            raise ValueError("q, shortest_item and window must be in ascending order")

    def edit_budget(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edits allowed per passage, capped so that at least one q-gram stays intact."""
        return np.minimum(
            np.floor(self.error_rate * lengths + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )


class PassageIndex:
    """Inverted index over a block of passages, mapping each q-gram to its passages and positions."""

    def __init__(self, passages: pa.Table, config: MatchConfig) -> None:
        data, byte_offsets = to_flat_bytes(passages["passage"].combine_chunks())
        self.item_ids = (
            passages["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._q = config.q
        self._codes = data.view(np.uint32)
        self._starts = byte_offsets[:-1] // 4
        self.lengths = np.diff(byte_offsets) // 4
        self._budgets = config.edit_budget(self.lengths)
        self.most_edits = int(self._budgets.max())
        gram_counts = self.lengths - self._q + 1
        self._least_shared = gram_counts - self._budgets * self._q

        grams = _hash_qgrams(self._codes, self._q)[ranges(self._starts, gram_counts)]
        sort_order = np.argsort(grams)
        self._posting_offsets = find_run_offsets(grams[sort_order])
        self._grams = grams[sort_order[self._posting_offsets[:-1]]]
        self._passage_of = offsets_to_run_ids(lengths_to_offsets(gram_counts)).astype(
            np.int32
        )[sort_order]
        self._place_of = ranges(0, gram_counts).astype(np.int16)[sort_order]
        # Most document q-grams are not in the index, so prefilter them with a sparse table of hash prefixes.
        self._unused_bits = 32 - min(len(self._grams).bit_length() + 5, 24)
        self._may_be_known = np.zeros(1 << 32 - self._unused_bits, bool)
        self._may_be_known[self._grams >> self._unused_bits] = True

    def search(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches in a character code stream as (passage ids, end positions, edit distances)."""
        for passage_ids, diagonals in self._promising_bands(stream):
            for start in range(0, len(passage_ids), _BAND_BATCH_SIZE):
                chunk = slice(start, start + _BAND_BATCH_SIZE)
                yield self._align(stream, passage_ids[chunk], diagonals[chunk])

    def _promising_bands(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage id and first diagonal of each band that meets the q-gram lemma bound."""
        grams = _hash_qgrams(stream, self._q)
        positions = np.flatnonzero(self._may_be_known.take(grams >> self._unused_bits))
        gram_indices = np.searchsorted(self._grams, grams[positions]).clip(
            max=len(self._grams) - 1
        )
        is_indexed = self._grams[gram_indices] == grams[positions]
        positions = positions[is_indexed]
        gram_indices = gram_indices[is_indexed]
        posting_starts = self._posting_offsets[gram_indices]
        hit_counts = self._posting_offsets[gram_indices + 1] - posting_starts

        step = self._band_step()
        max_match_length = self.lengths.max() + self.most_edits
        for chunk in chunk_by_weight(hit_counts, _HIT_BATCH_SIZE):
            # Extend the chunk to fully cover any match that starts within it.
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    positions, positions[chunk.stop - 1] + max_match_length
                ),
            )
            postings = ranges(posting_starts[chunk], hit_counts[chunk])
            diagonals = (
                np.repeat(positions[chunk], hit_counts[chunk])
                - self._place_of[postings]
            )
            bands = diagonals // step
            band_keys = bands * len(self.lengths) + self._passage_of[postings]
            in_previous_band = diagonals - bands * step < self.most_edits
            band_keys = np.sort(
                np.concatenate(
                    [band_keys, band_keys[in_previous_band] - len(self.lengths)]
                )
            )
            run_offsets = find_run_offsets(band_keys)
            bands, passage_ids = np.divmod(
                band_keys[run_offsets[:-1]], len(self.lengths)
            )
            meets_bound = np.diff(run_offsets) >= self._least_shared[passage_ids]
            yield passage_ids[meets_bound], bands[meets_bound] * step

    def _align(
        self, stream: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute semi-global edit distances for all bands at once, widening each band by the edit budget."""
        band_offsets = np.arange(
            self._band_step() + 3 * self.most_edits, dtype=np.int16
        )[:, None]
        band_starts = diagonals - self.most_edits
        num_rows = int(self.lengths[passage_ids].max())
        doc_codes = stream.take(
            band_starts + np.arange(num_rows + len(band_offsets))[:, None], mode="clip"
        )
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int16)
        for row in range(num_rows):
            passage_codes = self._codes.take(
                self._starts[passage_ids] + row, mode="clip"
            )
            next_costs = costs + (
                doc_codes[row : row + len(band_offsets)] != passage_codes
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < self.lengths[passage_ids], next_costs, costs)
            if row % 8 == 7 or row == num_rows - 1:
                within_budget = np.flatnonzero(
                    costs.min(axis=0) <= self._budgets[passage_ids]
                )
                passage_ids = passage_ids[within_budget]
                band_starts = band_starts[within_budget]
                costs = costs.take(within_budget, axis=1)
                doc_codes = doc_codes.take(within_budget, axis=1)
        return (
            passage_ids,
            band_starts + self.lengths[passage_ids] + costs.argmin(axis=0),
            costs.min(axis=0),
        )

    def _band_step(self) -> int:
        return max(_BAND_STEP, self.most_edits)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching benchmark item (`item_id`, `text`). Clean documents are omitted.

    The output has `doc_id`, `item_id`, the minimum `edits` over matched passages, and the code point offsets
    `start` and `end` (exclusive) spanning them all, accurate to within the edit budget. Documents are not shuffled.

    Null and empty texts never match. Null is a valid id. Rows with the same id and text are deduplicated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    leaks = _find_matches(docs, benchmark, config).groupBy("key", "item_id")
    leaks = leaks.agg(
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return leaks.select(
        col("key.id").alias("doc_id"), "item_id", "edits", "start", "end"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    return filter_by_row_keys(
        docs,
        _find_matches(docs, benchmark, config).select("key").distinct(),
        "left_anti",
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    docs = ensure_min_partitions(select_id_and_text(docs)).select(
        row_key().alias("key"), "text"
    )
    passages = materialize(_split_into_passages(benchmark, config).distinct())
    num_blocks = -(-passages.count() // config.passages_per_block)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for block_id in range(num_blocks):
        block = passages.where(
            pmod(xxhash64("item_id", "passage"), lit(num_blocks)) == block_id
        ).toArrow()
        if len(block):
            match_dfs.append(_search_block(docs, PassageIndex(block, config)))
    return union_by_name(match_dfs)


def _split_into_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def extract_passages(batch: pa.RecordBatch) -> Columns:
        codes, _, offsets = _normalise(batch["text"])
        lengths = np.diff(offsets) - 1
        max_starts = (lengths - config.window).clip(min=0)
        counts = np.where(
            lengths >= config.shortest_item, -(-max_starts // config.stride) + 1, 0
        )
        item_idx = offsets_to_run_ids(lengths_to_offsets(counts))
        starts = offsets[item_idx] + np.minimum(
            ranges(0, counts) * config.stride, max_starts[item_idx]
        )
        sizes = np.minimum(lengths[item_idx], config.window)
        return batch["item_id"].take(item_idx), to_binary_array(
            codes[ranges(starts, sizes)], lengths_to_offsets(sizes)
        )

    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
    return map_texts(
        items, extract_passages, "item_id bigint, passage binary", batch_bytes=1 << 16
    )


def _search_block(docs: DataFrame, passage_index: PassageIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(passage_index)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        index = broadcast_index.value
        codes, positions, offsets = _normalise(batch["text"])
        # Padding longer than any edit budget prevents matches from crossing document boundaries.
        pad_width = index.most_edits + 1
        stream = np.insert(codes, np.repeat(offsets, pad_width), _SENTINEL_CODE)
        cumulative_padding = pad_width * np.arange(1, len(offsets) + 1)
        matches = [np.empty((5, 0), np.int64)]
        for passage_ids, ends, edits in index.search(stream):
            doc_idx = (
                np.searchsorted(offsets + cumulative_padding, ends - 1, "right") - 1
            )
            ends = ends - cumulative_padding[doc_idx]
            first = np.maximum(ends - index.lengths[passage_ids], offsets[doc_idx])
            last = np.minimum(ends, offsets[doc_idx + 1]) - 1
            item_idx = index.item_ids.indices.to_numpy()[passage_ids]
            matches.append(
                _merge_by_item(
                    np.stack(
                        [
                            doc_idx,
                            item_idx,
                            positions[first],
                            positions[last] + 1,
                            edits,
                        ]
                    )
                )
            )
        doc_idx, item_idx, starts, ends, edits = np.concatenate(matches, axis=1)
        return (
            batch["key"].take(doc_idx),
            index.item_ids.dictionary.take(item_idx),
            starts,
            ends,
            edits,
        )

    return map_texts(docs, search_batch, _MATCH_SCHEMA)


def _merge_by_item(matches: np.ndarray) -> np.ndarray:
    """Merge matches, stored as (document, item, start, end, edits) columns, into one per document and item."""
    matches = matches[:, np.lexsort(matches[:2])]
    group_starts = find_run_offsets(*matches[:2])[:-1]
    merged = np.minimum.reduceat(matches, group_starts, axis=1)
    merged[3] = np.maximum.reduceat(matches[3], group_starts)
    return merged


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return character codes with one separator after each word, their source positions, and per-text offsets."""
    codes, text_offsets = encode_casefolded(texts.to_pylist(), str.isalnum)
    keep_mask = codes != SEPARATOR_CODE
    keep_mask[1:] |= keep_mask[:-1].copy()
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, text_offsets)
    return (
        codes[positions],
        positions - np.repeat(text_offsets[:-1], np.diff(offsets)),
        offsets,
    )


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only increase hit counts, so they cause no false negatives."""
    hashes = np.zeros(max(0, len(codes) - q + 1), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
