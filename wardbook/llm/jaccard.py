"""Near-duplicate detection by Jaccard similarity of word shingles, using a MinHash LSH forest.

Each tree of the forest (Bawa, Condie and Ganesan, 2005) is a trie of signatures. A document's path is eight
one-byte MinHash labels packed into a 64-bit integer, so sorting the paths makes documents with a common
prefix adjacent. The search starts at the leaves and shortens the matched prefix until the forest reaches the
target recall. Each step only compares documents that a longer prefix has not already grouped.
Candidates are then verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from wardbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    find_run_offsets,
    splitmix64,
)
from wardbook.llm.candidates import candidate_groups, compute_hamming_threshold
from wardbook.llm.linking import cluster_similar_rows
from wardbook.llm.tables import filter_by_row_keys, select_id_and_text
from wardbook.llm.words import HASH_BASE, is_visible, split_words
from wardbook.operators.joins import join_aggregate
from wardbook.sources.scratch import materialize

TREE_DEPTH = 8

# Maximum number of cells of the document-shingle matrix to allocate at once.
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSimilarity:
    """Links texts whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on whitespace and compared case-insensitively. A text with fewer words forms one shingle.
    A pair exactly at the threshold is found with probability at least `recall`, which rises with similarity.
    With more `trees`, the search reaches that recall at longer prefixes and produces fewer false candidates.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if self.trees % 4:
            raise ValueError("the number of trees must be a multiple of 4")

    def prefix_lengths(self) -> list[int]:
        """Return the prefix length per tree, shortening them round-robin until the target recall is reached.

        Half of the false negative budget is reserved for the sketch filter.
        """
        lengths = np.full(self.trees, TREE_DEPTH)
        while np.prod(1 - self.threshold**lengths) > (1 - self.recall) / 2:
            if lengths.max() == 1:
                raise ValueError(
                    f"{self.trees} trees cannot reach a recall of {self.recall}"
                )
            lengths[lengths.argmax()] -= 1
        return lengths.tolist()

    def size(self, content: Column) -> Column:
        return octet_length(content)

    def sign(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of texts with words, sketches (two low bits per label) and codes (one path per tree)."""
        shingles, offsets = self._shingles(contents)
        has_words = np.diff(offsets) > 0
        num_hashes = self.trees * TREE_DEPTH
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][has_words]
        minhashes = np.zeros((num_hashes, len(contents)), np.uint64)
        permuted = np.empty_like(values)
        permutations = np.random.default_rng(0).integers(
            1 << 32, size=(num_hashes, 2), dtype=np.uint32
        )
        for minhash, (multiplier, increment) in zip(minhashes, permutations):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            minhash[has_words] = np.minimum.reduceat(permuted, starts)
        labels = splitmix64(minhashes).T.astype(np.uint8, order="C")
        sketches = np.packbits(np.hstack([labels & 1, labels & 2]), axis=1)
        return has_words, sketches.view(np.uint64), labels.view(np.uint64)

    def candidate_groups(self, nodes: DataFrame) -> DataFrame:
        """Find candidates by bucketing on each tree's shortest searched prefix, skipping singleton buckets."""
        leaves = nodes.select("node", posexplode("codes").alias("tree", "path"))
        prefix_length = lit(self.prefix_lengths())[col("tree")]
        prefix = call_function(
            "shiftrightunsigned", col("path"), 8 * (TREE_DEPTH - prefix_length)
        )
        leaves = leaves.select(xxhash64("tree", prefix).alias("bucket"), "node", "tree")
        shared_buckets = leaves.groupBy("bucket").count().where("count > 1")
        entries = join_aggregate(leaves, shared_buckets, "bucket", "left_semi").join(
            nodes, "node"
        )
        path = col("codes")[col("tree")]
        entries = entries.select("bucket", "node", "sketch", path.alias("path"))
        # Even when two MinHash values differ, each of their two sketch bits can match by chance.
        p_mismatch = 1 - self.threshold
        label_distance_pmf = [1 - 3 * p_mismatch / 4, p_mismatch / 2, p_mismatch / 4]
        max_distance = compute_hamming_threshold(
            label_distance_pmf, self.trees * TREE_DEPTH, (1 - self.recall) / 2
        )
        return candidate_groups(
            materialize(entries), max_distance, ["path"], _iter_prefix_groups
        )

    def are_linked(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Test pairs against the threshold, counting intersections as binary matrix products over shared shingles."""
        shingle_ids, text_ids = self._incidence(contents)
        sizes = np.bincount(text_ids, minlength=len(contents))
        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        col_ids = lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
        num_cols = int(is_shared.sum())
        intersections = np.zeros((len(left), len(right)))
        block_width = max(1, min(num_cols, _MAX_MATRIX_CELLS // len(contents)))
        for start in range(0, num_cols, block_width):
            block = slice(*np.searchsorted(col_ids, [start, start + block_width]))
            incidence = np.zeros((len(contents), block_width), np.float32)
            incidence[text_ids[block], col_ids[block] - start] = 1
            intersections += incidence[left] @ incidence[right].T
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= self.threshold
        )

    def are_central(self, contents: pa.Array, is_pivot: np.ndarray) -> np.ndarray:
        """Flag texts near the centroid, defined as the set of shingles found in a majority of the pivots."""
        shingle_ids, text_ids = self._incidence(contents)
        in_centroid = np.bincount(shingle_ids, is_pivot[text_ids]) > is_pivot.sum() / 2
        sizes = np.bincount(text_ids)
        intersections = np.bincount(text_ids, in_centroid[shingle_ids])
        return (
            intersections / (sizes + in_centroid.sum() - intersections)
            > (1 + self.threshold) / 2
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit shingle hashes and each text's offset into it."""
        words = split_words(texts.to_pylist(), is_visible)
        word_counts = np.diff(words.offsets)
        pad_length = self.words - 1
        # Padding after each text completes a short text's shingle and stops it from including the next text.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_length), 0)
        hashes = np.zeros(len(padded) - pad_length, np.uint64)
        for position in range(self.words):
            hashes *= np.uint64(HASH_BASE)
            hashes += padded[position : position + len(hashes)]
        shingle_counts = np.maximum(word_counts - pad_length, word_counts > 0)
        starts = words.offsets[:-1] + pad_length * np.arange(len(texts))
        return splitmix64(hashes[ranges(starts, shingle_counts)]), lengths_to_offsets(
            shingle_counts
        )

    def _incidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle index, text index) pairs as two arrays."""
        shingles, offsets = self._shingles(texts)
        shingle_ids = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pairs = np.sort(shingle_ids * len(texts) + offsets_to_run_ids(offsets))
        return np.divmod(pairs[find_run_offsets(pairs)[:-1]], len(texts))


def cluster_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum id in the connected component) and `n_links` for each input row.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates and repeated
    rows. A text that is null or has no words matches nothing. `class_id` is null only if every id in the cluster
    is null. Other columns are ignored, and empty input returns no rows.
    """
    clustered = cluster_similar_rows(
        select_id_and_text(docs).toDF("id", "content"), similarity
    )
    return clustered.select(col("key.id").alias("doc_id"), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row with the minimum id from each `cluster_near_duplicates` cluster, preserving all columns."""
    clustered = cluster_similar_rows(
        select_id_and_text(docs).toDF("id", "content"), similarity
    ).where("n_links > 0")
    duplicates = materialize(
        clustered.groupBy("key", "is_first").count().where("NOT is_first OR count > 1")
    )
    unique_docs = filter_by_row_keys(docs, duplicates.select("key"), "left_anti")
    repeated_keys = duplicates.where("is_first").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_keys(docs, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _iter_prefix_groups(
    batch: pa.RecordBatch, subtrie_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield run offsets for sorted paths sharing 8 leading labels, then 7, and so on until each subtrie is one run."""
    paths = batch["path"].to_numpy()
    subtrie_ids = offsets_to_run_ids(subtrie_offsets)
    for dropped_labels in range(TREE_DEPTH):
        offsets = find_run_offsets(subtrie_ids, paths >> 8 * dropped_labels)
        yield offsets
        if len(offsets) == len(subtrie_offsets):
            break
