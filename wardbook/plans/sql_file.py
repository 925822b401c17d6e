"""User-defined reports, written as Spark SQL files that query the hospital's tables."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardbook.defaults import REPORTING_YEAR
from wardbook.jobs import job
from wardbook.period import Period
from wardbook.sources.files import HadoopPath
from wardbook.sources.records import Records
from wardbook.sources.schemas import TABLE_SCHEMAS
from wardbook.sources.sinks import publish

EXAMPLE_FILE = (
    f"file://{Path(__file__).resolve().with_name('encounters_by_location.sql')}"
)

_PLACEHOLDER = re.compile(r"#(startDate|endDate)#")
_COMMENT = r"--[^\n]*|/\*(?!\+).*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_SQL_TOKEN = re.compile(
    f"(?P<comment>{_COMMENT})|(?P<text>{_QUOTED})|{_PLACEHOLDER.pattern}", re.DOTALL
)


def bind_period(sql: str, period: Period) -> str:
    """Replace #startDate# and #endDate# with the period's dates, and strip SQL comments.

    Placeholders become plain text inside quotes and DATE literals elsewhere. A `Period` holds only dates,
    so the substitution is safe from SQL injection.
    """
    if not isinstance(period, Period):
        raise ValueError(f"{period!r} is not a period of dates")
    dates = {"startDate": period.start.isoformat(), "endDate": period.end.isoformat()}

    def replace_token(token: re.Match) -> str:
        if token["comment"]:
            return " "
        substituted = _PLACEHOLDER.sub(
            lambda placeholder: dates[placeholder[1]], token[0]
        )
        return substituted if token["text"] else f"DATE '{substituted}'"

    return _SQL_TOKEN.sub(replace_token, sql)


def run_sql(records: Records, period: Period, *, sql: str) -> DataFrame:
    """Run a single query, registering the tables it references as temporary views.

    The query is wrapped in parentheses so that DDL and DML statements fail to parse.
    """
    query = bind_period(sql, period).strip().removesuffix(";")
    for table in TABLE_SCHEMAS.keys() & set(re.findall(r"\w+", query.lower())):
        records.table(table).createOrReplaceTempView(table)
    return records.spark.sql(f"({query})")


def run_sql_file(records: Records, period: Period, *, path: str) -> DataFrame:
    """Run a query from a file on any file system that Spark can read."""
    return run_sql(records, period, sql=HadoopPath(records.spark, path).read_text())


@job
def sql_file_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    path: str = EXAMPLE_FILE,
) -> DataFrame:
    """Write the result of a SQL file for a period; by default, encounters by location and type."""
    return publish(run_sql_file(Records(spark, data_dir), period, path=path), output)
