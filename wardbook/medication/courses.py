"""Merge consecutive prescriptions with the same drug, dose and frequency into treatment courses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from wardbook.clinical.orders import get_prescriptions, is_active_on
from wardbook.clinical.programs import get_enrollments
from wardbook.clinical.visits import get_visit_encounters, get_recent_visits
from wardbook.defaults import TODAY
from wardbook.jobs import job
from wardbook.operators.intervals import merge_date_ranges
from wardbook.operators.joins import allow_skew_split
from wardbook.sources.records import Records

_TREATMENT_KEYS = ("drug_name", "dose", "frequency")


def merge_into_courses(
    prescriptions: DataFrame, group_keys: Sequence[str] = ("patient_id",)
) -> DataFrame:
    """Return one row per course, keyed by its first order. Open-ended prescriptions merge with all later ones."""
    courses = merge_date_ranges(
        prescriptions,
        [*group_keys, *_TREATMENT_KEYS],
        "start_date",
        "last_day",
        "order_id",
    )
    return courses.selectExpr(
        "first_id AS first_order_id",
        *group_keys,
        *_TREATMENT_KEYS,
        "start_date",
        "last_day",
        "merged_rows AS order_count",
    )


def _filter_active_during_enrollment(
    prescriptions: DataFrame, records: Records, program: str
) -> DataFrame:
    """Keep prescriptions that overlap an enrollment. Merging enrollments first caps them at one per patient-day."""
    enrollments = get_enrollments(records, [program]).selectExpr(
        "patient_id AS member",
        "patient_program_id",
        "date(date_enrolled) AS since",
        "date(date_completed) AS until",
    )
    valid_enrollments = enrollments.where("since <= coalesce(until, since)")
    windows = merge_date_ranges(
        valid_enrollments, ["member"], "since", "until", "patient_program_id"
    )
    overlap = "start_date <= coalesce(until, start_date) AND since <= coalesce(last_day, since)"
    return prescriptions.join(
        allow_skew_split(windows),
        expr(f"patient_id = member AND {overlap}"),
        "left_semi",
    )


def build_sections(
    records: Records,
    *,
    visits: int = 5,
    today: date = TODAY,
    program: str | None = None,
    enrolled_on: date | None = None,
    completed_on: date | None = None,
) -> DataFrame:
    """Return each patient's courses by recent visit, plus an 'other_active' section for others active on `today`.

    An enrollment window keeps only overlapping prescriptions and omits 'other_active'. The window is either each
    patient's enrollment in `program`, or the fixed dates `enrolled_on` and `completed_on` for all patients.
    """
    recent_visits = get_recent_visits(records, visits).selectExpr(
        "visit_id", "date_started AS visit_start"
    )
    prescriptions = get_prescriptions(records).join(
        get_visit_encounters(records, recent_visits, voided_too=True),
        "encounter_id",
        "left",
    )
    if program:
        prescriptions = _filter_active_during_enrollment(
            prescriptions, records, program
        )
    is_recent = col("visit_start").isNotNull()
    is_included = (
        is_recent
        if program or enrolled_on or completed_on
        else is_recent | is_active_on(today)
    )
    if enrolled_on:
        is_included &= col("last_day").isNull() | (col("last_day") >= lit(enrolled_on))
    if completed_on:
        is_included &= col("start_date") <= lit(completed_on)
    with_section = prescriptions.where(is_included).withColumn(
        "section", when(is_recent, "visit").otherwise("other_active")
    )
    return merge_into_courses(with_section, ["patient_id", "section", "visit_start"])


@job
def continuous_treatments(
    spark: SparkSession, data_dir: str, drugs: Sequence[str] = ()
) -> DataFrame:
    """Merge each patient's consecutive prescriptions into courses, optionally filtered to `drugs`."""
    return merge_into_courses(get_prescriptions(Records(spark, data_dir), drugs))


@job
def treatment_sections(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each patient's courses by recent visit, plus a section for other active prescriptions."""
    return build_sections(Records(spark, data_dir), **options)
