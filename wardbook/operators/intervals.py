"""Operators on time intervals.

Each operator buckets its input by day or time slice before applying a window function, so no window partition
has to hold all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    dense_rank,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    make_date,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    year,
)

from wardbook.operators.joins import join_aggregate, union_by_name
from wardbook.period import Period


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per `day` of the period."""
    offsets = spark.range(0, period.days, 1, period.days // 100_000 + 1)
    return offsets.select(
        date_add(period.first_day, col("id").cast("int")).alias("day")
    )


def compute_daily_totals(
    changes: DataFrame,
    period: Period,
    *,
    running: Sequence[str],
    daily: Sequence[str] = (),
) -> DataFrame:
    """Return cumulative sums of `running` measures and per-day sums of `daily` measures for each `day` of the period.

    Changes before the period form its opening balance. Each day's change is also carried forward to the start
    of every later year, so the years can be summed in parallel.
    """
    measures = [*running, *daily]
    sums = [F.sum(measure).alias(measure) for measure in measures]
    start = period.first_day
    net_changes = changes.where(col("day") < period.day_after).groupBy("day").agg(*sums)

    years = sequence(year(greatest("day", start)), lit(period.end.year))
    posting_date = greatest("day", start, make_date("year", lit(1), lit(1)))
    daily_values = [
        when(posting_date == col("day"), col(measure)).alias(measure)
        for measure in daily
    ]
    postings = net_changes.withColumn("year", explode(years)).select(
        posting_date.alias("day"), *running, *daily_values
    )

    daily_totals = (
        union_by_name([postings, build_date_spine(changes.sparkSession, period)])
        .groupBy("day")
        .agg(*sums)
        .fillna(0, measures)
    )
    year_to_date = Window.partitionBy(year("day")).orderBy("day")
    return daily_totals.withColumns(
        {measure: F.sum(measure).over(year_to_date) for measure in running}
    )


def merge_date_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    id_column: str,
) -> DataFrame:
    """Merge overlapping or adjacent date ranges per key. A null end date means the range is open-ended.

    Returns the keys, the merged range, its row count (`merged_rows`) and its minimum id (`first_id`).
    """
    open_end_sentinel = 1 << 40
    end_day = coalesce(unix_date(end_column), lit(open_end_sentinel))
    ranges_by_start = df.groupBy(*keys, start_column).agg(
        F.max(end_day).alias("reach"),
        count("*").alias("merged_rows"),
        F.min(id_column).alias("first_id"),
    )

    window = Window.partitionBy(*keys).orderBy(start_column)
    prev_max_end = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = ranges_by_start.withColumn(
        "after_gap", unix_date(start_column) > prev_max_end + 1
    )
    islands = gaps.withColumn("run", count_if("after_gap").over(window))

    max_end = F.max("reach")
    return (
        islands.groupBy(*keys, "run")
        .agg(
            F.min(start_column).alias(start_column),
            when(
                max_end < open_end_sentinel,
                date_from_unix_date(max_end.try_cast("int")),
            ).alias(end_column),
            F.sum("merged_rows").alias("merged_rows"),
            F.min("first_id").alias("first_id"),
        )
        .drop("run")
    )


def join_events_to_intervals(
    events: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    moment: str,
    group: str,
    interval_id: str,
    slices: int = 16,
) -> DataFrame:
    """Range join events to intervals on `key`, keeping the minimum matching `interval_id` per event and `group`.

    `intervals` has inclusive `begins` and `ends` columns; a null end means the interval is open-ended.

    Time is divided into `slices` by quantiles of the interval start, and the intervals in each slice are split
    into disjoint segments. Each event then matches at most one segment per group, and joining on key and slice
    spreads a hot key across tasks. Intervals are never self-joined.
    """
    probabilities = [i / slices for i in range(slices)]
    bounds = (
        intervals.select(
            percentile_approx("begins", probabilities).cast("array<string>")
        ).first()[0]
        or []
    )

    def get_slice_index(column: str) -> Column:
        cases = [
            f"WHEN {column} < timestamp_ntz '{bound}' THEN {i}"
            for i, bound in enumerate(bounds)
        ]
        return (
            expr(f"CASE {' '.join(cases)} ELSE {len(bounds)} END") if bounds else lit(0)
        )

    partition_keys = [key, "time_slice", group]
    endpoints_in_slice = [
        when(get_slice_index(name) == col("time_slice"), col(name)).alias(name)
        for name in ("begins", "ends")
    ]
    sliced_intervals = (
        intervals.where("begins <= coalesce(ends, begins)")
        .withColumn(
            "time_slice",
            explode(sequence(get_slice_index("begins"), get_slice_index("ends"))),
        )
        .groupBy(*partition_keys, *endpoints_in_slice)
        .agg(F.min(interval_id).alias("least"))
    )
    buckets = _bucket_segments(
        _split_into_disjoint_segments(sliced_intervals, partition_keys), partition_keys
    )
    candidates = join_aggregate(
        events.withColumn("time_slice", get_slice_index(moment)),
        buckets,
        partition_keys[:2],
        "inner",
    )
    range_template = (
        "({0}since IS NULL OR {0}since <= {1}) AND ({0}until IS NULL OR {1} < {0}until)"
    )
    interval_id_expr = f"explode(filter(segments, s -> {range_template.format('s.', moment)}).least) AS {interval_id}"
    return candidates.where(range_template.format("", moment)).select(
        *events.columns, group, expr(interval_id_expr)
    )


def _split_into_disjoint_segments(
    intervals: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Split intervals into disjoint [`since`, `until`) segments, indexed by `place`.

    `least` is the minimum id of the intervals covering a segment. A null endpoint means the slice boundary.
    As in a segment tree, each interval's index range is decomposed into aligned power-of-two blocks. Each block
    propagates its minimum id to its segments, so n intervals cost O(n log n).
    """
    endpoints_expr = (
        "if(ends IS NULL, array(begins), array(begins, ends + INTERVAL 1 MICROSECOND))"
    )
    window = Window.partitionBy(*partition_keys)
    end_index = lead("place").over(
        Window.partitionBy(*partition_keys, "begins", "ends").orderBy("is_end")
    )
    index_ranges = (
        intervals.selectExpr("*", f"posexplode({endpoints_expr}) AS (is_end, since)")
        .withColumn("place", dense_rank().over(window.orderBy("since")))
        .withColumn("stop", coalesce(end_index, F.max("place").over(window) + 1))
        .withColumn("stop", expr("if(is_end = 1, place, stop)"))
    )
    # In addition to its range blocks, each endpoint emits a size-1 block that holds only its timestamp.
    blocks = (
        index_ranges.selectExpr(
            "*", "explode(sequence(0, int(log2(stop - place + 1)))) AS level"
        )
        .selectExpr(
            "*",
            "shiftright(place - 1, level) + 1 AS low",
            "shiftright(stop, level) AS high",
        )
        .selectExpr(
            *partition_keys,
            "level",
            """stack(3,
                level = 0,                   place,    NULL,  since,
                low < high AND low % 2 = 1,  low,      least, NULL,
                low < high AND high % 2 = 1, high - 1, least, NULL
            ) AS (is_used, block, least, since)""",
        )
    )
    aggregates = F.min("least").alias("least"), F.max("since").alias("since")
    indices_expr = (
        "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1))"
    )
    return (
        blocks.where("is_used")
        .groupBy(*partition_keys, "level", "block")
        .agg(*aggregates)
        .withColumn("place", expr(indices_expr))
        .groupBy(*partition_keys, "place")
        .agg(*aggregates)
        .withColumn("until", lead("since").over(window.orderBy("place")))
        .where("least IS NOT NULL")
    )


def _bucket_segments(segments: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Bucket consecutive `segments`. With n segments, an event checks about sqrt(n) buckets and searches one."""
    return segments.groupBy(*partition_keys, floor(sqrt("place")).alias("bundle")).agg(
        min_by("since", "place").alias("since"),
        max_by("until", "place").alias("until"),
        collect_list(struct("since", "until", "least")).alias("segments"),
    )
