"""Pre-shuffle pruning of rows that a join or ranking does not need."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, isnotnull

from wardbook.operators.joins import union_by_name
from wardbook.operators.sizing import Sample, fits_the_cores, repartition_by_size
from wardbook.sources.scratch import materialize_and_count

# Number of 64-bit words per Bloom filter tier. Only nonzero words are stored, so this caps the rows per tier.
FILTER_WORDS = 1 << 20
BROADCAST_ROWS = 500_000

_IDS_PER_BLOCK = 4096


def apply_bloom_filter(rows: DataFrame, key: str, filter_keys: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in the single-column `filter_keys`, plus a few false positives.

    The Bloom filter is a broadcast table of bounded size, so `rows` is not shuffled. Bigint keys get a second
    tier for id blocks: ids increase over time, so that tier still prunes other periods when billions of keys
    have saturated the first.
    """
    tiers = (
        ["{}", f"{{}} div {_IDS_PER_BLOCK}"]
        if filter_keys.dtypes[0][1] == "bigint"
        else ["{}"]
    )

    def get_word_and_mask(column: str, tier: int) -> tuple[str, str]:
        hash_expr = f"xxhash64({tiers[tier].format(column)})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
        return f"pmod({hash_expr}, {FILTER_WORDS}) + {tier * FILTER_WORDS}", f"({mask})"

    stack_args = ", ".join(
        expr for tier in range(len(tiers)) for expr in get_word_and_mask("wanted", tier)
    )
    words = filter_keys.toDF("wanted").selectExpr(
        f"stack({len(tiers)}, {stack_args}) AS (filter_word, filter_bits)"
    )
    bloom_filter = broadcast(
        words.groupBy("filter_word").agg(bit_or("filter_bits").alias("filter_bits"))
    )
    rows = rows.where(isnotnull(key))
    for word, mask in (
        get_word_and_mask(key, tier) for tier in reversed(range(len(tiers)))
    ):
        rows = rows.join(
            bloom_filter,
            F.expr(f"filter_word = {word} AND filter_bits & {mask} = {mask}"),
            "left_semi",
        )
    return rows


class Cohort(NamedTuple):
    """A narrow, materialized DataFrame and its row count, used to filter fact tables."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> Cohort:
        return cls(*materialize_and_count(rows))

    @classmethod
    def union(cls, cohorts: Sequence[Cohort]) -> Cohort:
        return cls(
            union_by_name(cohort.rows for cohort in cohorts),
            sum(cohort.size for cohort in cohorts),
        )

    def select(self, *columns: str) -> Cohort:
        return Cohort(self.rows.select(*columns), self.size)

    def join(
        self,
        facts: DataFrame,
        key: str,
        drawn_from: DataFrame | None = None,
        sample: Sample | None = None,
    ) -> DataFrame:
        """Inner join `facts` to the cohort on `key`, pruning unmatched facts before the shuffle.

        For a large cohort, the partition count depends on the cohort size plus the number of matching facts,
        estimated by sampling `facts`, or their source table `drawn_from` if they are expensive to compute.
        Adaptive query execution cannot split those partitions, so hot keys use a separate join that it can split.
        Passing an existing `sample` of that table's keys avoids resampling, and also sizes the join of a smaller
        cohort with many facts.
        """
        if self.size <= BROADCAST_ROWS:
            return facts.join(broadcast(self.rows), key)
        candidates = apply_bloom_filter(facts, key, self.rows.select(key))
        if sample is None and not fits_the_cores(self.rows, self.size):
            sample = Sample.of(
                (facts if drawn_from is None else drawn_from).select(key).dropna()
            )
        size = self.size + (sample.matches(self.rows) if sample else 0)
        if fits_the_cores(self.rows, size):
            # Force a sort-merge join: ids compress so well that Spark would broadcast cohorts far above BROADCAST_ROWS.
            return candidates.join(self.rows.hint("merge"), key)

        hot_keys = broadcast(sample.frequent().dropna())
        joined = repartition_by_size(
            candidates.join(hot_keys, key, "left_anti"), size, key
        ).join(repartition_by_size(self.rows, size, key), key)
        if hot_keys.isEmpty():
            return joined
        return joined.union(
            facts.join(hot_keys, key, "left_semi").join(
                self.rows.join(hot_keys, key, "left_semi"), key
            )
        )
