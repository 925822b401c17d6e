"""Load the report catalog and report requests from JSON files."""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from wardbook.defaults import TODAY
from wardbook.functions.columns import snake_case
from wardbook.period import Period
from wardbook.plans.options import (
    CatalogError,
    CatalogContext,
    ReportOptions,
    read_json,
)
from wardbook.plans.report_types import ReportPlan, build_plan
from wardbook.sources.files import HadoopPath

EXAMPLE_CATALOG = f"file://{Path(__file__).resolve().with_name('example_catalog.json')}"
EXAMPLE_REQUESTS = (
    f"file://{Path(__file__).resolve().with_name('example_requests.json')}"
)

_DEFINITION_KEYS = ("$typeAliases", "$ageGroups", "$rangeGroups")


@dataclass
class Catalog:
    """Plans for valid entries and error messages for invalid ones. An invalid entry does not block the rest."""

    plans: dict[str, ReportPlan] = field(default_factory=dict)
    faults: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True, order=True)
class ReportRequest:
    """A request to run a report, identified by its catalog key, for one period."""

    report: str
    period: Period


def read_catalog(spark: SparkSession, path: str, today: date = TODAY) -> Catalog:
    """Read a JSON object mapping report keys to their `type` and `config`, and validate each entry.

    The reserved keys `$typeAliases`, `$ageGroups` and `$rangeGroups` hold definitions shared by all entries.
    """
    entries = read_json(spark, path, dict)
    catalog = Catalog()
    definitions = [entries.pop(key, {}) for key in _DEFINITION_KEYS]
    if not all(isinstance(definition, dict) for definition in definitions):
        raise CatalogError(f"each of {_DEFINITION_KEYS} must be a JSON object")
    context = CatalogContext(
        today,
        *definitions,
        folder=HadoopPath(spark, path).qualified().rpartition("/")[0],
    )
    for key, entry in entries.items():
        try:
            catalog.plans[key] = build_plan(entry, context)
        except CatalogError as error:
            catalog.faults[key] = str(error)
    return catalog


def read_requests(spark: SparkSession, path: str) -> list[ReportRequest]:
    """Read and deduplicate a JSON list of requests, each with `report`, `start` and `end`.

    An entry with `monthly` set expands to one request per month.
    """
    requests = []
    for entry in map(ReportOptions, read_json(spark, path, list)):
        report, period = entry.text("report"), Period(
            entry.text("start"), entry.text("end")
        )
        requests += [
            ReportRequest(report, subperiod)
            for subperiod in (period.months() if entry.flag("monthly") else [period])
        ]
        entry.refuse_others()
    return list(dict.fromkeys(requests))


def report_folder_name(key: str) -> str:
    """Return the directory name for a report key.

    A checksum suffix avoids collisions between keys that differ only in case or punctuation.
    """
    return (
        key
        if key and snake_case(key) == key
        else f"{snake_case(key)}-{zlib.crc32(key.encode()):08x}"
    )
