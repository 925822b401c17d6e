"""Pivot, unpivot and total-row helpers for reshaping data into report layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wardbook.functions.columns import explode_matching_cases, deduplicate_names

DAY_COLUMNS = tuple(f"day_{day}" for day in range(1, 32))


def pivot_by_day_of_month(
    counts: DataFrame, keys: Sequence[str], date_column: str, measure: str
) -> DataFrame:
    """Sum `measure` per key into 31 day-of-month columns, filling empty cells with 0."""
    daily_sums = [
        expr(f"sum(if(dayofmonth({date_column}) = {day}, {measure}, 0)) AS {column}")
        for day, column in enumerate(DAY_COLUMNS, start=1)
    ]
    return counts.groupBy(*keys).agg(*daily_sums)


def with_total_row(
    df: DataFrame,
    measure: str,
    total_labels: Mapping[str, object],
    where: Column | None = None,
) -> DataFrame:
    """Sum `measure` by the columns named in `total_labels`, and add a total row labelled with the mapped values.

    The total includes the rows that satisfy `where`, and is still emitted as 0 if there are none.
    """
    group_key = struct(*total_labels)
    total_key = struct(
        *[lit(value).alias(column) for column, value in total_labels.items()]
    )
    always_true = lit(True)
    keys = explode_matching_cases(
        [(always_true, group_key), (always_true if where is None else where, total_key)]
    )
    zero_total = df.sparkSession.range(0, 1, 1, 1).select(total_key, lit(0))
    summed = (
        df.select(keys.alias("line"), measure)
        .union(zero_total)
        .groupBy("line")
        .agg(F.sum(measure).alias(measure))
    )
    return summed.select("line.*", measure)


def unpivot_totals(
    totals: DataFrame,
    columns: Sequence[str],
    line_items: Sequence[tuple[int, str, Column]],
) -> DataFrame:
    """Unpivot a single row of totals into (number, label, value) report line items."""
    structs = [
        struct(*[lit(value).alias(column) for column, value in zip(columns, item)])
        for item in line_items
    ]
    return totals.select(inline(array(*structs)))


def concat_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slots_by_column: Mapping[str, Sequence[int]],
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Concatenate each key's distinct non-null `value`s into comma-separated columns, sorted by `order`.

    Each output column uses the rows whose `slot` is listed for it in `slots_by_column`, and is null if it has no
    values. `measures` must be aggregates that can be reapplied to their own results. Values are deduplicated
    before the shuffle, so a group is never larger than its output row.
    """
    distinct_values = df.groupBy(*keys, "slot", "value").agg(
        F.min(order).alias("first_seen"), *measures
    )
    entries_by_key = distinct_values.groupBy(*keys).agg(
        *measures, _collect_ordered_entries("slot", "value")
    )
    array_columns, string_columns = {}, {}
    for column, slots in slots_by_column.items():
        slots_sql = ", ".join(map(str, slots)) or "NULL"
        array_columns[column] = expr(
            f"array_distinct(filter(entries, entry -> entry.slot IN ({slots_sql})).value)"
        )
        string_columns[column] = expr(
            f"if(size(`{column}`) > 0, array_join(`{column}`, ','), NULL)"
        )
    return (
        entries_by_key.withColumns(array_columns)
        .withColumns(string_columns)
        .drop("entries")
    )


def collect_cells(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Collect a `cells` array of (`heading`, `value`) structs per key, sorted by heading.

    Each cell holds its heading's distinct values, comma-separated and sorted by `order`. Headings with no values
    are omitted.
    """
    distinct_values = df.groupBy(*keys, "heading", "value").agg(
        F.min(order).alias("first_seen")
    )
    is_populated = col("heading").isNotNull() & (size("entries") > 0)
    cell = struct("heading", array_join("entries.value", ",").alias("value"))
    return (
        distinct_values.repartition(*keys)
        .groupBy(*keys, "heading")
        .agg(_collect_ordered_entries("value"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(when(is_populated, cell))).alias("cells"))
    )


def _collect_ordered_entries(*fields: str) -> Column:
    """Collect `fields` from rows with a non-null `value` into an `entries` array sorted by `first_seen`."""
    entry = when(col("value").isNotNull(), struct("first_seen", *fields))
    return sort_array(collect_list(entry)).alias("entries")


def pivot_cells(df: DataFrame, cells_column: str = "cells") -> DataFrame:
    """Pivot an array of (heading, value) cells into one column per distinct heading, with no column limit.

    Finding the headings takes an extra scan, so pass a materialized DataFrame.
    """
    headings = sorted(
        heading
        for (heading,) in df.select(explode(f"{cells_column}.heading"))
        .distinct()
        .collect()
    )
    fixed_columns = [column for column in df.columns if column != cells_column]
    with_cell_map = df.withColumn(cells_column, map_from_entries(cells_column))
    values = [try_element_at(cells_column, lit(heading)) for heading in headings]
    pivoted = with_cell_map.select("*", *values).drop(cells_column)
    return pivoted.toDF(
        *fixed_columns, *deduplicate_names(headings, taken=fixed_columns)
    )
