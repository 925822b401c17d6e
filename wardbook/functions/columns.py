"""Helpers for combining conditions and naming columns."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

ColumnLike = Column | str

# Report column specification: a sequence of labels, or a mapping of column names to labels.
Labels = Sequence[str] | Mapping[str, str]


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def as_list(names: Iterable[str]) -> list[str]:
    """Convert names to a list, wrapping a single string instead of splitting it into characters."""
    return [names] if isinstance(names, str) else list(names)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    if len(conditions) > 2:
        # Build a balanced expression tree so that hundreds of conditions do not overflow Spark's stack.
        return any_of(conditions[: len(conditions) // 2]) | any_of(
            conditions[len(conditions) // 2 :]
        )
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def holds(condition: ColumnLike) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def explode_matching_cases(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Emit one row per matching (condition, value) pair, so a single scan can feed several report lines."""
    empty_array = array()
    arrays = [
        when(condition, array(value)).otherwise(empty_array)
        for condition, value in cases
    ]
    if not arrays:
        raise ValueError("at least one rule, phrase or section is needed")
    return explode(concat(*arrays))


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name for SQL expressions, since headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def snake_case(label: str) -> str:
    """Convert a label to snake_case: 'Visit Status' -> visit_status, 'primaryContact' -> primary_contact."""
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", label)
    return re.sub(r"\W+", "_", words).strip("_").lower()


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to duplicate names. Comparison is case-insensitive, as in Spark column resolution."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def map_columns_to_labels(labels: Labels) -> dict[str, str]:
    """Map column names to labels, deriving the names from the labels unless a mapping is given."""
    if isinstance(labels, Mapping):
        return dict(labels)
    labels = as_list(labels)
    return dict(zip(deduplicate_names(map(snake_case, labels)), labels))
