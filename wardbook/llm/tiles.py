"""Partition the pairwise comparisons within each group into tile pairs of bounded size.

Each group is split into tiles and each tile pair is compared once, which distributes large groups across tasks
without materializing member pairs as rows. A group may have a core of members known to be in the same cluster.
Core tiles are paired only with non-core (fringe) tiles, so the cost of a tightly clustered group is linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

TILE_PAIR_KEYS = ("group", "low_tile", "high_tile")

SMALL_TILE_SIZE = 128
LARGE_TILE_SIZE = 1024
TILE_BYTES = 4 << 20

# Each member is replicated once per tile in its group, so tiles stay small only up to this tile count.
_MAX_SMALL_TILES = 12


def tile_count(num_members: Column, content_bytes: Column | int = 0) -> Column:
    """Return the number of tiles needed for the given member count and total content size."""
    small_tiles = least(ceil(num_members / SMALL_TILE_SIZE), lit(_MAX_SMALL_TILES))
    tiles_by_bytes = least(ceil(lit(content_bytes) / TILE_BYTES), num_members)
    return greatest(
        small_tiles, ceil(num_members / LARGE_TILE_SIZE), tiles_by_bytes
    ).cast("int")


def assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(tile_count_col)).cast("int")


def arrange_meetings(
    members_df: DataFrame, payload_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Replicate each (`group`, `node`, `is_core`, `core_tiles`, `fringe_tiles`) row to its tile pairs.

    A tile pair's rows are contiguous within one partition and sorted by `order_cols`. Callers should compare
    every `is_left` row with every `is_right` row. Both flags are set when a tile is paired with itself.
    """
    is_core = col("is_core")
    fringe_tiles = col("fringe_tiles")
    own_tile = when(is_core, fringe_tiles + assign_tile("core_tiles")).otherwise(
        assign_tile("fringe_tiles")
    )
    num_pairs = fringe_tiles + when(is_core, 0).otherwise(col("core_tiles"))
    other_tile = explode(sequence(lit(0), num_pairs - 1))
    replicated_df = members_df.where(num_pairs > 0).select(
        "group", "node", *payload_cols, own_tile.alias("own"), other_tile.alias("met")
    )
    replicated_df = replicated_df.select(
        "group",
        least("own", "met").alias("low_tile"),
        greatest("own", "met").alias("high_tile"),
        (col("own") <= col("met")).alias("is_left"),
        (col("own") >= col("met")).alias("is_right"),
        "node",
        *payload_cols,
    )
    # Assign each group's tile pairs round-robin. Hashing each pair would put several of the largest in one task.
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pair_index_sql = "bigint(high_tile) * (high_tile + 1) div 2 + low_tile"
    partition_id = expr(
        f"int(pmod(hash(`group`) + {pair_index_sql}, {num_partitions}))"
    )
    return replicated_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*TILE_PAIR_KEYS, *order_cols)
