"""Row filters shared by most reports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardbook.functions.columns import as_list


def exclude_voided(df: DataFrame, keep_reasons: Collection[str] = ()) -> DataFrame:
    """Drop voided rows, except those voided for one of the given reasons."""
    if keep_reasons:
        return df.where(~col("voided") | col("void_reason").isin(*keep_reasons))
    return df.where("NOT voided")


def filter_by_labels(df: DataFrame, column: str, labels: Collection[str]) -> DataFrame:
    """Keep rows whose `column` is in `labels`. As in report definitions, an empty list disables the filter."""
    return df.where(col(column).isin(as_list(labels))) if labels else df
