"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64, zeroifnull

from wardbook.sources.records import get_table_path
from wardbook.sources.scratch import materialize

# Broadcast threshold, as a number of 8-byte values (16 MB).
MAX_BROADCAST_VALUES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, so other columns are pruned and cannot collide with temporary columns."""
    return docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build an (id, content hash) key that handles null or duplicate ids and avoids skew from duplicate texts."""
    return struct(
        col(id_col).cast("bigint").alias("id"), xxhash64(content_col).alias("hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_lookup(df: DataFrame, values_per_row: Column | int) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough. Larger ones use a shuffle join."""
    lookup_df = materialize(df)
    num_values = lookup_df.select(F.sum(lit(values_per_row))).first()[0] or 0
    return broadcast(lookup_df) if num_values <= MAX_BROADCAST_VALUES else lookup_df


def filter_by_row_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents against a single-column DataFrame of `row_key` values."""
    key_col = unique_column_name(docs_df, "row_key")
    return docs_df.join(
        materialize_lookup(keys_df.toDF(key_col), 2), row_key() == col(key_col), how
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add an exclusive running total of `amount`, partitioned by `keys` and ordered by `block`, then `order_cols`.

    Each block is summed independently and only block totals are combined, so skewed keys are safe.
    """
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "block_base")
    df = df.withColumn(block_col, block)
    frame_bounds = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys).orderBy(block_col).rowsBetween(*frame_bounds)
    )
    row_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(*order_cols)
        .rowsBetween(*frame_bounds)
    )
    offsets_df = (
        df.groupBy(*keys, block_col)
        .agg(F.sum(amount).alias(offset_col))
        .withColumn(offset_col, zeroifnull(F.sum(offset_col).over(block_window)))
    )
    running_total = col(offset_col) + zeroifnull(F.sum(amount).over(row_window))
    return (
        df.join(offsets_df, [*keys, block_col])
        .withColumn(output_col, running_total)
        .drop(block_col, offset_col)
    )
