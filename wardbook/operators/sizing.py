"""Shuffle partition sizing based on row counts.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Ids compress so well that a single task can
end up sorting or hashing many millions of them, so these helpers scale the partition count with the row count
instead. Sampling only affects how rows are partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from wardbook.operators.joins import union_by_name
from wardbook.sources.scratch import materialize_and_count

ROWS_PER_TASK = 500_000

# Rows sampled per task, and the fraction of ROWS_PER_TASK that a key must exceed to count as hot.
_SAMPLE_ROWS_PER_TASK = 100
_HOT_KEY_FRACTION = 0.1


class Sample(NamedTuple):
    """A materialized random sample of `size` rows, each representing `weight` source rows."""

    rows: DataFrame
    size: int
    weight: int

    @classmethod
    def of(cls, rows: DataFrame) -> Sample:
        weight = math.ceil(ROWS_PER_TASK / _SAMPLE_ROWS_PER_TASK)
        return cls(*materialize_and_count(rows.sample(1 / weight, seed=0)), weight)

    def select(self, *columns: str) -> Sample:
        return self._replace(rows=self.rows.select(*columns))

    def table_size(self) -> int:
        """Estimate the row count of the source table."""
        return self.size * self.weight

    def frequent(self) -> DataFrame:
        """Return the hot keys: distinct rows too frequent to send to one task. There are at most a few per task."""
        estimated_counts = self.rows.groupBy(*self.rows.columns).agg(
            (count("*") * self.weight).alias("copies")
        )
        return estimated_counts.where(
            col("copies") > ROWS_PER_TASK * _HOT_KEY_FRACTION
        ).drop("copies")

    def matches(self, other: DataFrame) -> int:
        """Estimate the row count of the source table joined to `other`, without shuffling `other`."""
        downsample_factor = self.size // ROWS_PER_TASK + 1
        subsample = broadcast(self.rows.sample(1 / downsample_factor, seed=1))
        return (
            other.join(subsample, self.rows.columns).count()
            * self.weight
            * downsample_factor
        )


def fits_the_cores(rows: DataFrame, size: int) -> bool:
    """Return whether `size` rows fit in one task per core, the parallelism that AQE already maintains."""
    return size <= ROWS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into enough partitions for `size` rows, unless the default parallelism is sufficient."""
    return (
        rows
        if fits_the_cores(rows, size)
        else rows.repartition(math.ceil(size / ROWS_PER_TASK), *keys)
    )


def deduplicate_rows(
    rows: DataFrame, size: int, sample: Sample | None = None
) -> DataFrame:
    """Deduplicate a DataFrame of about `size` rows, dropping duplicates of hot keys before the shuffle.

    Passing an existing `sample`, which may have extra columns, avoids an additional scan.
    """
    if not fits_the_cores(rows, size):
        hot_keys = (sample or Sample.of(rows)).select(*rows.columns).frequent()
        join_conditions = [
            rows[column].eqNullSafe(hot_keys[column]) for column in rows.columns
        ]
        rows = rows.join(broadcast(hot_keys), join_conditions, "left_anti").union(
            hot_keys
        )
    return repartition_by_size(rows, size, *rows.columns).distinct()


def count_distinct_per_column(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return exact distinct counts, one row per key. `measures` maps each output name to the column to count.

    Each column is shuffled separately, because a single aggregation would hold the values of all columns at once.
    """
    materialized, size = materialize_and_count(rows.select(*keys, *measures.values()))
    sample = None if fits_the_cores(materialized, size) else Sample.of(materialized)
    counts = union_by_name(
        deduplicate_rows(materialized.select(*keys, column), size, sample)
        .groupBy(*keys)
        .agg(count(column).alias(measure))
        for measure, column in measures.items()
    )
    return counts.groupBy(*keys).agg(
        *[F.max(measure).alias(measure) for measure in measures]
    )
