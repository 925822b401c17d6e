"""Registry of runnable jobs and their reference SQL queries.

A job is a function of `(spark, data_dir, ...)` that returns a DataFrame. Most jobs have a `.sql` file of
the same name in the same directory, which defines the expected result for default options in DuckDB SQL.
It is written for clarity rather than speed, and the tests validate the job's output against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_Job = TypeVar("_Job", bound=Job)

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = (
    "billing",
    "charts",
    "loads",
    "medication",
    "plans",
    "reports",
    "streaming",
)
_JOB_REGISTRY: dict[str, Job] = {}


def job(function: _Job) -> _Job:
    """Register a function as a CLI job under its own name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover and return all hospital data jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))


def get_sql_statement(function: Job) -> str | None:
    """Return the job's reference SQL as a self-contained query, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_sql = (_PACKAGE_DIR / "clinical" / "record_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
