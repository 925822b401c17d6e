"""Parse and type-check the options of a catalog entry."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import TypeVar

from pyspark.sql import SparkSession

from wardbook.defaults import TODAY
from wardbook.functions.columns import map_columns_to_labels
from wardbook.sources.files import HadoopPath

_Choice = TypeVar("_Choice")
_REQUIRED = object()


class CatalogError(ValueError):
    """Raised when a catalog, catalog entry or request is malformed."""


@dataclass(frozen=True)
class CatalogContext:
    """The run date and definitions shared by all entries in a catalog.

    `type_aliases` maps site-specific report type names to built-in ones. `age_groups` and `range_groups` map
    names to unparsed lists of bands. Relative paths are resolved against `folder`.
    """

    today: date = TODAY
    type_aliases: Mapping[str, str] = field(default_factory=dict)
    age_groups: Mapping[str, object] = field(default_factory=dict)
    range_groups: Mapping[str, object] = field(default_factory=dict)
    folder: str = "."


class ReportOptions:
    """Typed accessors for report options.

    Hand-written catalogs often quote booleans and numbers, so those are also accepted as strings.
    """

    def __init__(
        self, raw_options: object, context: CatalogContext = CatalogContext()
    ) -> None:
        if not isinstance(raw_options, dict):
            raise CatalogError(f"expected an object of options, not {raw_options!r}")
        self.context = context
        self._written = raw_options
        self._asked: set[str] = set()

    def value(self, name: str, default: object = _REQUIRED) -> object:
        self._asked.add(name)
        value = self._written.get(name)
        if value is None and default is _REQUIRED:
            raise CatalogError(f"{name} is required")
        return default if value is None else value

    def text(self, name: str, default: object = _REQUIRED) -> str:
        value = self.value(name, default)
        if not isinstance(value, str):
            raise CatalogError(f"{name} must be text, not {value!r}")
        return value

    def flag(self, name: str, default: bool = False) -> bool:
        value = str(self.value(name, default)).strip().lower()
        if value not in ("true", "false"):
            raise CatalogError(f"{name} must be true or false, not {value!r}")
        return value == "true"

    def count(self, name: str, default: int | None = None) -> int | None:
        if self.value(name, None) is None:
            return default
        value = str(self.value(name)).strip()
        if not value.isdecimal() or int(value) < 1:
            raise CatalogError(f"{name} must be a whole number from 1, not {value!r}")
        return int(value)

    def names(self, name: str, *, required: bool = False) -> tuple[str, ...]:
        value = self.value(name, [])
        if not isinstance(value, list) or not all(
            isinstance(entry, str) for entry in value
        ):
            raise CatalogError(f"{name} must be a list of names, not {value!r}")
        if required and not value:
            raise CatalogError(f"{name} must name at least one")
        return tuple(value)

    def labels(self, name: str, *, required: bool = False) -> dict[str, str]:
        """Return labels keyed by column name. The option may be a list of labels or an explicit mapping."""
        value = self.value(name, [])
        if isinstance(value, dict):
            return dict(
                zip(
                    value,
                    ReportOptions({name: list(value.values())}).names(
                        name, required=required
                    ),
                )
            )
        return map_columns_to_labels(self.names(name, required=required))

    def choice(self, name: str, choices: Mapping[str, _Choice]) -> _Choice:
        """Look up the option's value in `choices`, defaulting to the first choice."""
        value = self.text(name, next(iter(choices)))
        if value not in choices:
            raise CatalogError(f"{name} must be one of {list(choices)}, not {value!r}")
        return choices[value]

    def refuse_others(self) -> None:
        """Reject options that were never read, since a misspelled filter would silently include extra rows."""
        if unknown := self._written.keys() - self._asked:
            raise CatalogError(f"unknown options {sorted(unknown)}")


def read_json(spark: SparkSession, path: str, expected_type: type) -> dict | list:
    """Parse a JSON file and check that its top-level value is of `expected_type` (`dict` or `list`)."""
    try:
        content = json.loads(HadoopPath(spark, path).read_text())
    except json.JSONDecodeError as error:
        raise CatalogError(f"{path} is not JSON: {error}") from error
    if not isinstance(content, expected_type):
        raise CatalogError(
            f"{path} must hold a JSON {'object' if expected_type is dict else 'list'}"
        )
    return content
