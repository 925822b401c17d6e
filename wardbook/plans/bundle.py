"""Publish multiple reports with different schemas as one bundle for a reporting period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardbook.clinical.details import Details
from wardbook.clinical.observations import make_fields
from wardbook.clinical.programs import HIV_PROGRAM
from wardbook.clinical.visits import OUTPATIENT_AND_PHARMACY
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import alias_columns, quoted, snake_case
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.period import Period
from wardbook.reports.programs.enrollments import snapshot_patients
from wardbook.reports.visits.listings import list_visits
from wardbook.session import run_concurrently
from wardbook.sources.records import Records, Report
from wardbook.sources.sinks import ReportBundle


@dataclass(frozen=True)
class BundledReport:
    """A section of a bundle. `row_id` is the name of its optional row identifier column."""

    title: str
    report: Report
    row_id: str | None = None


STANDARD_BUNDLE = (
    BundledReport(
        "Visit Report",
        partial(
            list_visits,
            dated_by="stop",
            visit_types=OUTPATIENT_AND_PHARMACY,
            details=Details(
                patient=("identifier",),
                patient_attributes=("education",),
                visit_attributes=("Visit Status",),
                exclude=("date_started", "date_stopped"),
            ),
        ),
        row_id="visit_id",
    ),
    BundledReport(
        "Obs Canned Report",
        partial(
            snapshot_patients,
            program=HIV_PROGRAM,
            in_period=make_fields(["Pulse", "Weight"]),
            ever=make_fields(["Height"]),
            details=Details(patient=("identifier",), patient_attributes=("education",)),
        ),
        row_id="patient_id",
    ),
)


def combine_sections(
    reports: Sequence[BundledReport], section_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union the sections into one DataFrame.

    The column order is `section`, `title`, `row_id`, the columns common to all sections, then the rest.
    Columns whose types differ between sections are cast to string.
    """
    types_by_column: dict[str, set[str]] = {}
    for section_df in section_dfs:
        for column, data_type in section_df.dtypes:
            types_by_column.setdefault(column, set()).add(data_type)
    common_cols = [
        column
        for column in types_by_column
        if all(column in df.columns for df in section_dfs)
    ]

    labelled_dfs = []
    for number, (report, section_df) in enumerate(zip(reports, section_dfs), start=1):
        row_id = (col(report.row_id) if report.row_id else lit(None)).cast("bigint")
        extra_cols = [
            column
            for column in section_df.columns
            if column not in common_cols and column != report.row_id
        ]
        exprs = {name: col(quoted(name)) for name in common_cols + extra_cols}
        exprs |= {
            name: expr.cast("string")
            for name, expr in exprs.items()
            if len(types_by_column[name]) > 1
        }
        labels = {"section": lit(number), "title": lit(report.title), "row_id": row_id}
        labelled_dfs.append(
            section_df.select(*alias_columns(labels), *alias_columns(exprs))
        )
    return union_by_name(labelled_dfs)


def bundle_reports(
    records: Records, period: Period, *, reports: Sequence[BundledReport]
) -> DataFrame:
    """Return the bundle as one DataFrame without writing its sections."""
    return combine_sections(
        reports, [bundled.report(records, period) for bundled in reports]
    )


@job
def report_bundle(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    reports: Sequence[BundledReport] = STANDARD_BUNDLE,
) -> DataFrame:
    """Write each report with its own schema to a numbered directory and return their union."""
    records = Records(spark, data_dir)
    titles = [bundled.title for bundled in reports]
    publish_args = [
        (bundled.report(records, period), f"{number:02d}_{snake_case(bundled.title)}")
        for number, bundled in enumerate(reports, start=1)
    ]
    with ReportBundle(spark, output, f"{titles} of {data_dir} for {period}") as bundle:
        return combine_sections(
            reports, run_concurrently(spark, bundle.publish, publish_args)
        )
