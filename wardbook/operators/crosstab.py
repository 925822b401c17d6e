"""Crosstabs of distinct counts for any report, grouped by row and column keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    grouping,
    lit,
    struct,
    when,
)

from wardbook.operators.joins import union_by_name
from wardbook.operators.reshape import pivot_cells


def crosstab_cells(
    report: DataFrame,
    rows: Sequence[str],
    columns: Sequence[str],
    distinct_keys: Sequence[str],
    *,
    total_row: bool = False,
    total_column: bool = False,
) -> DataFrame:
    """Return one row per observed cell, with the distinct count of non-null `distinct_keys` in `count`.

    `is_total` flags cells in the total row, and `is_line_total` flags cells in the total column. Totals are
    separate distinct counts rather than sums, so a patient who appears in two cells is counted once.
    """
    row_groupings = [list(rows), []] if total_row else [list(rows)]
    column_groupings = [list(columns), []] if total_column else [list(columns)]
    grouping_sets = [
        row_keys + column_keys
        for row_keys in row_groupings
        for column_keys in column_groupings
    ]
    return report.groupingSets(grouping_sets, *rows, *columns).agg(
        (grouping(rows[0]) == 1).alias("is_total"),
        (grouping(columns[0]) == 1).alias("is_line_total"),
        count_distinct(*distinct_keys).alias("count"),
    )


def _group_by_row_keys(
    cells: DataFrame, rows: Sequence[str], total_row: bool
) -> GroupedData:
    """Group cells by row keys. If requested, the total row is included even when there are no cells."""
    if total_row:
        cells = union_by_name(
            [
                cells,
                cells.sparkSession.range(0, 1, 1, 1).select(
                    lit(True).alias("is_total")
                ),
            ]
        )
    return cells.groupBy("is_total", *rows)


def pivot_fixed_columns(
    cells: DataFrame,
    rows: Sequence[str],
    pivot_column: str,
    values: Mapping[str, str],
    *,
    total_row: bool = False,
    total_column: bool = False,
) -> DataFrame:
    """Pivot cells into a fixed set of columns, filling empty cells with 0.

    `values` maps each output column name to a value of `pivot_column`.
    """
    conditions = {name: col(pivot_column) == value for name, value in values.items()}
    if total_column:
        conditions["total"] = col("is_line_total")
    counts = [
        F.max(when(condition, col("count"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        _group_by_row_keys(cells, rows, total_row)
        .agg(*counts)
        .fillna(0, list(conditions))
    )


def pivot_dynamic_columns(
    cells: DataFrame,
    rows: Sequence[str],
    columns: Sequence[str],
    *,
    total_row: bool = False,
) -> DataFrame:
    """Pivot materialized cells into one column per distinct combination of column keys."""
    key_label = concat_ws(
        " / ",
        *[coalesce(col(column).cast("string"), lit("(none)")) for column in columns],
    )
    heading = when(col("is_line_total"), "(total)").otherwise(key_label)
    cell = when(
        col("count").isNotNull(),
        struct(heading.alias("heading"), col("count").alias("value")),
    )
    return pivot_cells(
        _group_by_row_keys(cells, rows, total_row).agg(
            collect_list(cell).alias("cells")
        )
    )
