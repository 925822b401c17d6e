"""Traversal of parent-child hierarchies of arbitrary depth.

Both operators multiply the path length covered on each iteration and checkpoint the result to the shared scratch
directory, so query plans stay short and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from wardbook.operators.joins import union_by_name
from wardbook.sources.files import HadoopPath
from wardbook.sources.scratch import materialize, new_scratch_dir

# Combines a column's values from the upper (ancestor) and lower (descendant) segments of a path.
PathAggregator = Callable[[Column, Column], Column]

_JUMPS_PER_PASS = 3


def resolve_roots(
    edges: DataFrame, aggregators: Mapping[str, PathAggregator] | None = None
) -> DataFrame:
    """Resolve each (`id`, `parent`) edge to its root, the ancestor that has no edge of its own.

    Returns each edge with `parent` replaced by the root, the number of `steps` to it, and each column in
    `aggregators` aggregated along the path. Other columns are unchanged. Edges that lead into a cycle are
    dropped.
    """
    aggregators = {
        "parent": lambda upper, lower: upper,
        "steps": lambda upper, lower: upper + lower,
        **(aggregators or {}),
    }
    paths = edges.withColumns({"steps": lit(1).cast("bigint"), "arrived": lit(False)})
    # Most nodes are leaves, so iterate over internal nodes only. One final join then resolves every edge.
    internal_paths = paths.join(
        edges.selectExpr("parent AS id").distinct(), "id", "left_semi"
    )
    resolved = _resolve_paths(
        materialize(internal_paths.select("id", "arrived", *aggregators)), aggregators
    )
    return _extend_paths(paths, resolved, aggregators).where("arrived").drop("arrived")


def _resolve_paths(
    unresolved: DataFrame, aggregators: Mapping[str, PathAggregator]
) -> DataFrame:
    """Extend paths by pointer jumping until all reach a root (`arrived`), except those that lead into a cycle."""
    spark, resolved = unresolved.sparkSession, []
    while True:
        known_paths = union_by_name([unresolved, *resolved])
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _extend_paths(unresolved, known_paths, aggregators)

        scratch_dir = new_scratch_dir(spark)
        unresolved.write.partitionBy("arrived").parquet(scratch_dir)
        dir_entries, reader = HadoopPath(spark, scratch_dir).names(), spark.read.schema(
            unresolved.drop("arrived").schema
        )
        partitions = {
            is_resolved: reader.parquet(f"{scratch_dir}/{name}").withColumn(
                "arrived", lit(is_resolved)
            )
            for is_resolved, name in ((True, "arrived=true"), (False, "arrived=false"))
            if name in dir_entries
        }
        # Depths are contiguous, so if an iteration resolves nothing, all remaining paths lead into cycles.
        if len(partitions) < 2:
            return (
                union_by_name([*resolved, *partitions.values()])
                if partitions
                else known_paths
            )
        resolved.append(partitions[True])
        unresolved = partitions[False]


def _extend_paths(
    paths: DataFrame, known_paths: DataFrame, aggregators: Mapping[str, PathAggregator]
) -> DataFrame:
    """Extend each path with its parent's known path. Set `arrived` if that path is absent or already resolved."""
    parent_paths = known_paths.select("id", struct("arrived", *aggregators)).toDF(
        "parent", "above"
    )
    parent_is_root = isnull("above")
    updated_columns = {
        name: when(parent_is_root, col(name)).otherwise(
            aggregator(col(f"above.{name}"), col(name))
        )
        for name, aggregator in aggregators.items()
    }
    updated_columns["arrived"] = expr("coalesce(above.arrived, true)")
    return (
        paths.join(parent_paths, "parent", "left")
        .withColumns(updated_columns)
        .drop("above")
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every distinct (`source`, `target`) pair connected by one or more edges. Cycles are allowed.

    The result can be much larger than the input, so use this for vocabularies, not fact tables.
    """

    def add_two_hop_pairs(pairs: DataFrame) -> DataFrame:
        two_hop_pairs = (
            pairs.toDF("source", "via")
            .join(pairs.toDF("via", "target"), "via")
            .drop("via")
        )
        return pairs.union(two_hop_pairs).distinct()

    pairs, pair_count = edges.select("source", "target"), -1
    while True:
        pairs = materialize(add_two_hop_pairs(pairs))
        pair_count, prev_count = pairs.count(), pair_count
        if pair_count == prev_count:
            return pairs
