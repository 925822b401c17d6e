"""Generate candidate groups for exact comparison from locality-sensitive hashing (LSH) buckets.

Two nodes in a bucket form a candidate pair if their bit sketches are close in Hamming distance. For nodes
with few candidates, each pair is a separate group. Nodes with many candidates are merged with them into
one dense group, represented by a spanning forest. This avoids quadratic work both for large clusters of
near-duplicates and for long chains of loosely similar nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    size,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardbook.llm.arrays import offsets_to_run_ids, ranges, chunk_by_weight
from wardbook.llm.batches import Batches, Columns, map_partitions, rebatch_by_group
from wardbook.llm.components import connected_components, union_pairs
from wardbook.llm.tables import materialize_lookup
from wardbook.llm.tiles import (
    TILE_PAIR_KEYS,
    SMALL_TILE_SIZE,
    arrange_meetings,
    tile_count,
)
from wardbook.sources.scratch import materialize

# A node with more candidates than this in one bucket is part of a dense group.
DENSE_DEGREE = 8

_PAIR_BATCH_SIZE = 1 << 16

# Maps a batch and its tile-pair offsets to the offsets of progressively wider row ranges to search.
Neighbourhoods = Callable[[pa.RecordBatch, np.ndarray], Iterable[np.ndarray]]


def compute_hamming_threshold(
    distance_pmf: Sequence[float], num_hashes: int, miss_rate: float
) -> int:
    """Return the Hamming distance that two sketches exceed with probability at most `miss_rate`.

    `distance_pmf[n]` is the probability that one of the `num_hashes` independent hashes differs in n bits.
    """
    probabilities = np.polynomial.polynomial.polypow(distance_pmf, num_hashes)
    return int(np.searchsorted(np.cumsum(probabilities), 1 - miss_rate))


def whole_buckets(
    batch: pa.RecordBatch, meeting_offsets: np.ndarray
) -> Iterable[np.ndarray]:
    return [meeting_offsets]


def candidate_groups(
    entries: DataFrame,
    max_distance: int,
    order: Sequence[str] = (),
    neighbourhoods: Neighbourhoods = whole_buckets,
) -> DataFrame:
    """Return (`group`, `node`) rows such that each candidate pair shares exactly one group.

    `entries` must contain `bucket`, `node`, `sketch` (an array of 64-bit words) and the `order` columns.
    Each bucket is sorted by `order` before its `neighbourhoods` are searched.
    """
    oversized_buckets = _find_oversized_buckets(entries, max_distance)
    members = entries.join(oversized_buckets, "bucket", "left").withColumns(
        {
            "group": col("bucket"),
            "is_core": isnotnull("leader") & _is_near_leader(max_distance),
            "core_tiles": zeroifnull("core_tiles"),
            "fringe_tiles": coalesce("fringe_tiles", lit(1)),
        }
    )

    def find_candidates(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, TILE_PAIR_KEYS):
            yield from _find_close_pairs(
                batch, neighbourhoods(batch, offsets), max_distance
            )

    tile_pairs = arrange_meetings(members, ["sketch", *order], order)
    close_pairs = map_partitions(
        tile_pairs, find_candidates, "node bigint, other bigint, is_dense boolean"
    )
    edges = materialize(
        close_pairs.union(
            members.where("is_core").select("node", "leader", lit(True))
        ).distinct()
    )

    dense_components = connected_components(edges.where("is_dense"))
    sparse_pairs = (
        edges.where("NOT is_dense")
        .join(dense_components, "node", "left")
        .join(dense_components.toDF("other", "other_root"), "other", "left")
        .where("root = other_root IS NOT TRUE")
    )
    pair_groups = sparse_pairs.select(
        xxhash64("node", "other"), explode(array("node", "other"))
    )
    return (
        dense_components.select("root", "node").union(pair_groups).toDF("group", "node")
    )


def _find_oversized_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Find buckets larger than one tile. A bucket's leader is its minimum node, whose candidates form the core."""
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("node")
    )
    leaders = entries.join(
        materialize_lookup(sizes.where(col("size") > SMALL_TILE_SIZE), 3),
        ["bucket", "node"],
    )
    leaders = leaders.select(
        "bucket", col("node").alias("leader"), col("sketch").alias("leader_sketch")
    )
    values_per_row = size("leader_sketch") + 4
    oversized_buckets = (
        entries.join(materialize_lookup(leaders, values_per_row), "bucket")
        .withColumn("is_core", _is_near_leader(max_distance))
        .groupBy(*leaders.columns)
        .agg(
            tile_count(count_if("is_core")).alias("core_tiles"),
            tile_count(count_if(~col("is_core"))).alias("fringe_tiles"),
        )
    )
    return materialize_lookup(oversized_buckets, values_per_row)


def _is_near_leader(max_distance: int) -> Column:
    differing_bits = zip_with(
        "sketch", "leader_sketch", lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    return (
        aggregate(differing_bits, lit(0), lambda acc, bits: acc + bits) <= max_distance
    )


def _find_close_pairs(
    batch: pa.RecordBatch, neighbourhoods: Iterable[np.ndarray], max_distance: int
) -> Iterator[Columns]:
    """Compare each row with the later rows added by each neighbourhood, skipping pairs already in one group."""
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    sketches = (
        batch["sketch"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(batch), -1)
        .T.copy()
    )
    is_left, is_right = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    rows = np.arange(len(batch))
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(batch), np.int64)
    search_starts = rows + 1
    for offsets in neighbourhoods:
        pair_counts = offsets[offsets_to_run_ids(offsets) + 1] - search_starts
        for chunk in chunk_by_weight(pair_counts, _PAIR_BATCH_SIZE):
            src = np.repeat(rows[chunk], pair_counts[chunk])
            dst = ranges(search_starts[chunk], pair_counts[chunk])
            group_ids = roots[node_indices]
            should_compare = (is_left[src] == is_right[dst]) & (
                group_ids[src] != group_ids[dst]
            )
            src = src[should_compare]
            dst = dst[should_compare]
            distances = np.zeros(len(src), np.uint16)
            for words in sketches:
                distances += np.bitwise_count(words[src] ^ words[dst])
            src = src[distances <= max_distance]
            dst = dst[distances <= max_distance]

            degrees += np.bincount(np.concatenate([src, dst]), minlength=len(batch))
            is_dense = np.maximum(degrees[src], degrees[dst]) > DENSE_DEGREE
            src, dst = node_indices[src], node_indices[dst]
            union_pairs(roots, src[is_dense], dst[is_dense])
            min_indices, max_indices = np.sort([src[~is_dense], dst[~is_dense]], axis=0)
            yield nodes[max_indices], nodes[min_indices], np.zeros(
                len(min_indices), bool
            )
        search_starts = search_starts + pair_counts
    is_merged = nodes[roots] != nodes
    yield nodes[is_merged], nodes[roots][is_merged], np.ones(is_merged.sum(), bool)
