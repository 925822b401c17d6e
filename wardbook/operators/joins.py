"""Join and union helpers with consistent semantics across reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

_KEEP_ALL_PARTITIONS = 1 << 24


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Allow skew join splitting. Apply this between a join and another operation on the same key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
    depends on the output partitioning. Otherwise, all rows of a key go to one task. The `coalesce` merges no
    partitions here; it only makes Spark treat the partitioning as unknown.
    """
    return df.coalesce(_KEEP_ALL_PARTITIONS)


def join_aggregate(
    facts: DataFrame, aggregate: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a DataFrame aggregated by the join key, while still allowing AQE to split skewed partitions."""
    return facts.join(allow_skew_split(aggregate), on, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on `key` and deduplicate. Shared columns are coalesced, preferring the left value.

    Each input is read twice, so pass materialized DataFrames.
    """
    shared_columns = [
        column for column in right.columns if column in left.columns and column != key
    ]
    right_aliases = {column: f"second_{column}" for column in shared_columns}
    joined = left.join(right.withColumnsRenamed(right_aliases), key, "left")
    merged = joined.withColumns(
        {column: coalesce(column, right_aliases[column]) for column in shared_columns}
    )
    # AQE cannot split a skewed full outer join, but it can split a left join and an anti join.
    right_only = join_aggregate(right, left.select(key).distinct(), key, "left_anti")
    return union_by_name([merged.drop(*right_aliases.values()), right_only]).distinct()


def fill_missing_counts(
    spine: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `counts` to the complete set of rows in `spine`, filling missing counts with 0."""
    measures = [column for column in counts.columns if column not in keys]
    return spine.join(counts, list(keys), "left").fillna(0, measures)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row."""
    combined = union_by_name(totals)
    return combined.agg(*[F.max(column).alias(column) for column in combined.columns])
