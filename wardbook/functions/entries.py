"""Helpers for selecting one entry from a record's array of names, identifiers, addresses or attributes.

Selecting within the row avoids fan-out, so extra entries never inflate counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, try_element_at

from wardbook.functions.columns import ColumnLike, Labels, map_columns_to_labels


def first_live_entry(
    entries: ColumnLike, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first non-voided entry that matches the predicate."""
    return get(F.filter(entries, lambda entry: ~entry["voided"] & predicate(entry)), 0)


def preferred_entry(entries: str) -> Column:
    """Return the first non-voided preferred entry, falling back to the first non-voided entry."""
    return expr(
        f"coalesce(get(filter({entries}, entry -> entry.preferred AND NOT entry.voided), 0),"
        f" get(filter({entries}, entry -> NOT entry.voided), 0))"
    )


def attribute_entry(name: str) -> Column:
    """Return the last non-voided entry with the given name in the row's `attributes`."""
    matching_entries = F.filter(
        "attributes", lambda entry: ~entry["voided"] & (entry["name"] == name)
    )
    return try_element_at(matching_entries, lit(-1))


def attribute_value(name: str) -> Column:
    """Return the current raw value of an attribute."""
    return attribute_entry(name)["value"]


def attribute_columns(names: Labels) -> list[Column]:
    """Return one aliased column per attribute."""
    return [
        attribute_value(name).alias(column)
        for column, name in map_columns_to_labels(names).items()
    ]
