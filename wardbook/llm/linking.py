"""A generic similarity self-join that returns clusters and link counts instead of a list of pairs.

1. Compute a signature for each row within its partition, and collapse exact duplicates into one node.
2. Generate groups of candidate nodes from the signatures alone, using the similarity measure's index.
3. Fetch content for the candidates only, and compare them exactly, one tile pair at a time. Each tile pair
   returns a link count and a spanning edge per node.
4. Cluster the nodes by connected components, and join each node's result back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.llm.arrays import chunk_by_weight
from wardbook.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_partitions,
    rebatch_by_group,
)
from wardbook.llm.components import connected_components, union_pairs
from wardbook.llm.tables import row_key, ensure_min_partitions, materialize_lookup
from wardbook.llm.tiles import TILE_PAIR_KEYS, arrange_meetings, assign_tile, tile_count
from wardbook.operators.joins import join_aggregate
from wardbook.sources.scratch import materialize

# Number of members sampled to estimate a large group's centroid. Results are exact for any centroid.
_NUM_PIVOTS = 7

_SIGNATURE_SCHEMA = "key struct<id: bigint, hash: bigint>, check bigint, size bigint, sketch array<bigint>, codes array<bigint>"


class SimilarityMeasure(Protocol):
    """A similarity measure with a threshold and an index. Its distance must satisfy the triangle inequality."""

    def size(self, content: Column) -> Column:
        """Return the content size in bytes."""

    def sign(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of linkable items, plus sketches and index codes as matrices of 64-bit words."""

    def candidate_groups(self, nodes: DataFrame) -> DataFrame:
        """Generate (`group`, `node`) candidates from (`node`, `sketch`, `codes`) rows."""

    def are_linked(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of which pairs of `left` and `right` items meet the threshold."""

    def are_central(self, contents: pa.Array, is_pivot: np.ndarray) -> np.ndarray:
        """Return a mask of the items within half the distance threshold of the pivots' centroid."""


def cluster_similar_rows(rows: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return `key`, `n_links`, `class_id` and `is_first` (in its cluster) for each (`id`, `content`) row.

    Each row counts as a separate member, even if its id is null or duplicated. `class_id` is the cluster's minimum id.
    """
    signatures = materialize(_compute_signatures(rows, measure))
    linkable = signatures.where(isnotnull("sketch")).withColumn(
        "digest", struct("key.hash", "check")
    )
    nodes = linkable.groupBy("digest").agg(
        F.min("key.id").alias("id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", "sketch", "codes")),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    candidates = measure.candidate_groups(nodes.select("node", "sketch", "codes"))
    candidates = materialize(candidates.join(nodes.drop("sketch", "codes"), "node"))
    candidate_keys = candidates.select(
        struct("id", "digest.hash").alias("key"), "node"
    ).distinct()
    contents = rows.select(row_key("id", "content").alias("key"), "content").join(
        materialize_lookup(candidate_keys, 3), "key"
    )
    contents = materialize(contents.drop("key").dropDuplicates(["node"]))
    links = materialize(
        _verify_candidates(candidates.drop("id", "digest"), contents, measure)
    )

    assignments = nodes.join(_assign_clusters(links, nodes), "node", "left").where(
        "copies > 1 OR links > 0"
    )
    assignments = assignments.select(
        "digest",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
        (col("node") != col("first_node")).alias("is_later_node"),
    )
    unlinkable = signatures.where(isnull("sketch"))
    all_rows = linkable.join(assignments, "digest", "left").unionByName(
        unlinkable, allowMissingColumns=True
    )
    class_id = coalesce("class_id", "key.id")
    is_first = equal_null("key.id", class_id) & expr("is_later_node IS NOT TRUE")
    return all_rows.select(
        "key",
        zeroifnull("n_links").alias("n_links"),
        class_id.alias("class_id"),
        is_first.alias("is_first"),
    )


def _compute_signatures(rows: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Compute row signatures. A second hash, `check`, extends the key's hash to 128 bits for exact deduplication."""

    def compute_batch_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in chunk_by_weight(full_batch["size"].to_numpy(), BATCH_BYTES)
        ):
            is_linkable, *signature = measure.sign(batch["content"])
            yield batch["key"], batch["check"], batch["size"], *(
                _to_list_array(matrix, is_linkable) for matrix in signature
            )

    keyed_rows = ensure_min_partitions(rows).select(
        row_key("id", "content").alias("key"),
        xxhash64(lit(1), "content").alias("check"),
        zeroifnull(measure.size(col("content"))).alias("size"),
        "content",
    )
    return map_partitions(keyed_rows, compute_batch_signatures, _SIGNATURE_SCHEMA)


def _to_list_array(matrix: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    lists = pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.view(np.int64).ravel()
    )
    return lists.take(pa.array(np.arange(len(matrix)), mask=~is_valid))


def _verify_candidates(
    candidates: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return (`node`, `other`, `links`): a node, a member of its cluster, and a partial count of its linked rows."""
    candidates = candidates.join(
        materialize(_mark_core_members(candidates, contents, measure)),
        ["group", "node"],
        "left",
    )
    candidates = candidates.fillna({"is_core": False})
    is_core = col("is_core")

    def count_tiles(is_member: Column) -> Column:
        return tile_count(
            count_if(is_member), F.sum(col("size") * is_member.cast("int"))
        )

    group_stats = candidates.groupBy("group").agg(
        count_tiles(is_core).alias("core_tiles"),
        count_tiles(~is_core).alias("fringe_tiles"),
        F.min(when(is_core, col("node"))).alias("core_node"),
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
    )
    candidates = materialize(join_aggregate(candidates, group_stats, "group", "inner"))

    def compare_tiles(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, TILE_PAIR_KEYS):
            yield np.concatenate(
                [
                    _compare_tile_pair(batch[a:b], measure)
                    for a, b in pairwise(offsets.tolist())
                ],
                axis=1,
            )

    tile_pairs = arrange_meetings(
        candidates.where("fringe_tiles > 0").join(contents, "node"),
        ["copies", "content"],
    )
    core_links = candidates.where(is_core).select(
        "node", "core_node", col("core_rows") - col("copies")
    )
    return map_partitions(
        tile_pairs, compare_tiles, "node bigint, other bigint, links bigint"
    ).union(core_links)


def _mark_core_members(
    candidates: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Flag the members near the centroid of each multi-tile group. These are guaranteed to link with each other."""
    tile_counts = candidates.groupBy("group").agg(
        tile_count(count("*"), F.sum("size")).alias("tiles")
    )
    candidates = candidates.select("group", "node").join(
        materialize_lookup(tile_counts.where("tiles > 1"), 2), "group"
    )
    sample_rank = row_number().over(
        Window.partitionBy("group").orderBy(xxhash64("node"))
    )
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    pivots = (
        candidates.withColumn("draw", sample_rank)
        .where(col("draw") <= _NUM_PIVOTS)
        .withColumn("tile", all_tiles)
    )
    tiled = candidates.withColumn("tile", assign_tile("tiles")).unionByName(
        pivots, allowMissingColumns=True
    )

    def find_core_members(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, ["group", "tile"]):
            for tile in (batch[a:b] for a, b in pairwise(offsets.tolist())):
                is_pivot = tile["draw"].is_valid().to_numpy(zero_copy_only=False)
                core = tile.filter(
                    measure.are_central(tile["content"], is_pivot) & ~is_pivot
                )
                yield core["group"], core["node"], np.ones(len(core), bool)

    partitioned = tiled.join(contents, "node").repartition("group", "tile")
    partitioned = partitioned.sortWithinPartitions("group", "tile", "draw")
    return map_partitions(
        partitioned, find_core_members, "group bigint, node bigint, is_core boolean"
    )


def _compare_tile_pair(
    tile_pair: pa.RecordBatch, measure: SimilarityMeasure
) -> np.ndarray:
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile_pair[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    src, dst = np.nonzero(measure.are_linked(tile_pair["content"], left, right))
    src, dst = left[src], right[dst]
    if len(left) + len(right) > len(tile_pair):
        src, dst = src[src < dst], dst[src < dst]
    roots = np.arange(len(tile_pair))
    link_counts = np.zeros(len(tile_pair), np.int64)
    union_pairs(roots, src, dst)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    return np.stack([nodes, nodes[roots], link_counts])[:, link_counts > 0]


def _assign_clusters(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each linked `node` with its total `links` and its cluster's `class_id` and `first_node`."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        connected_components(links)
        .join(link_counts, "node")
        .join(nodes.select("node", "id", "digest"), "node")
    )
    members = materialize(members)
    first_node = min_by("node", struct(isnull("id"), "id", "digest"))
    clusters = members.groupBy("root").agg(
        F.min("id").alias("class_id"), first_node.alias("first_node")
    )
    return join_aggregate(
        members.select("root", "node", "links"), clusters, "root", "inner"
    )
