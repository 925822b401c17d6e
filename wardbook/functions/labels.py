"""Helpers for converting codes and numbers to report labels, bands and rates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from wardbook.functions.columns import ColumnLike, as_column

SEX_GROUPS = ("female", "male", "other")


@dataclass(frozen=True)
class Band:
    """A labelled numeric range from `low` (inclusive) to `high` (exclusive)."""

    label: str
    low: float
    high: float = math.inf

    def holds(self, value: ColumnLike) -> Column:
        value = as_column(value)
        return (value >= self.low) & (value < self.high)


def band(value: ColumnLike, bands: Sequence[Band]) -> Column:
    """Return the label of the first band containing the value, or null if none matches."""
    return coalesce(*[when(bucket.holds(value), bucket.label) for bucket in bands])


def recode(
    code: ColumnLike, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a code in a small mapping. `default` can be a literal or a column."""
    code = as_column(code)
    codes_by_result: dict[object, list[str]] = {}
    for key, result in mapping.items():
        codes_by_result.setdefault(result, []).append(key)
    cases = [
        when(code.isin(codes), lit(result)) for result, codes in codes_by_result.items()
    ]
    return coalesce(*cases, lit(default))


def sex_group(gender: ColumnLike) -> Column:
    """Map a gender code to 'female', 'male' or 'other'. Unknown values map to 'other'."""
    return recode(gender, {"F": "female", "M": "male"}, "other")


def percentage(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Calculate a percentage, returning null if the denominator is zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)
