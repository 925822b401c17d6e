"""Skew-tolerant ranking and row numbering per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, desc, expr, lit, struct


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    *,
    ties: bool = False,
) -> DataFrame:
    """Return the top `n` rows per key with their `rank`. With `ties`, return all rows in the top `n` dense ranks.

    Spark applies the rank limit both before and after the shuffle, so only a hot key's top rows from each
    input partition are shuffled.
    """
    rank_expr = dense_rank() if ties else F.row_number()
    ranked = df.withColumn(
        "rank", rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, ties: bool = False
) -> DataFrame:
    """Return the first row per key by descending `order_by`, nulls last. With `ties`, return all tied rows."""
    return top_n_per_key(
        df, keys, [desc(column) for column in order_by], ties=ties
    ).drop("rank")


def with_row_number_desc(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    id_column: str,
    output_column: str,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Add a 1-based row number per key, by descending `order_by` with nulls last, then descending unique id.

    One window per key would sort a hot key in a single task. Instead, rows are numbered within blocks of
    at most `block_size` ids, then offset by the key's cumulative block counts. The input is read twice.
    """
    block_key = struct(
        *keys, order_by, expr(f"{id_column} div {block_size}").alias("ids")
    )
    with_blocks = df.withColumn("block", block_key)
    preceding_blocks = (
        Window.partitionBy(*[f"block.{key}" for key in keys])
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy("block")
        .count()
        .select("block", F.sum("count").over(preceding_blocks).alias("offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("block").orderBy(desc(id_column))
    )
    row_number = (coalesce("offset", lit(0)) + block_row_number).cast("int")
    return (
        with_blocks.join(offsets, "block")
        .withColumn(output_column, row_number)
        .drop("block", "offset")
    )
