"""Flatten observation hierarchies by resolving each observation to its root form, at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from wardbook.jobs import job
from wardbook.operators.hierarchy import resolve_roots
from wardbook.sources.records import Records


def _path(upper: Column, lower: Column) -> Column:
    return concat(upper, lit(" > "), lower)


def flatten_trees(records: Records) -> DataFrame:
    """Return each observation's root, depth and question path. `effective` means no node on the path is voided.

    Rows with a missing ancestor or a cycle in their ancestry belong to no form and are excluded.
    """
    nodes = records.dictionary.describe(
        records.obs, "concept_id", question="full_name"
    ).selectExpr(
        "obs_id AS id",
        "obs_group_id AS parent",
        "coalesce(question, '?') AS path",
        "NOT voided AS effective",
    )
    roots = nodes.where("parent IS NULL")
    resolved = resolve_roots(
        nodes.where("parent IS NOT NULL"),
        {"path": _path, "effective": lambda upper, lower: upper & lower},
    )
    descendants = resolved.join(
        roots.selectExpr("id AS parent", "struct(path, effective) AS root"), "parent"
    ).select(
        "id",
        "parent",
        col("steps").cast("int"),
        _path(col("root.path"), col("path")),
        col("root.effective") & col("effective"),
    )
    return roots.selectExpr(
        "id AS obs_id", "id AS root_id", "0 AS depth", "path", "effective"
    ).union(descendants)


@job
def obs_tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every observation to the form it belongs to, at any depth."""
    return flatten_trees(Records(spark, data_dir))
