"""Care program enrollments and their state history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, expr

from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.intervals import join_events_to_intervals
from wardbook.sources.records import Records

HIV_PROGRAM = "HIV Program"
TB_PROGRAM = "TB Program"
MALARIA_PROGRAM = "Malaria Program"


def get_enrollments(records: Records, programs: Collection[str] = ()) -> DataFrame:
    """Return non-voided enrollments in the given programs, or in all programs if none are given."""
    return filter_by_labels(
        exclude_voided(records.patient_program), "program", programs
    )


def get_enrolled_patients(records: Records, programs: Collection[str]) -> DataFrame:
    """Return the distinct `patient_id`s with a non-voided enrollment in any of the programs at any time."""
    return get_enrollments(records, programs).select("patient_id").distinct()


def with_live_states(df: DataFrame) -> DataFrame:
    """Add `live_states`: the non-voided states, each with `entry_no`, its 1-based index in the original array."""
    indexed_state = (
        "struct(place + 1 AS entry_no, entry.state, entry.start_date, entry.end_date)"
    )
    non_voided_or_null = (
        f"transform(states, (entry, place) -> if(entry.voided, NULL, {indexed_state}))"
    )
    return df.withColumn("live_states", array_compact(expr(non_voided_or_null)))


def join_active_enrollments(
    df: DataFrame, records: Records, programs: Collection[str] = ()
) -> DataFrame:
    """Return each observation once per `program` its patient was enrolled in at `obs_datetime`.

    `patient_program_id` is the lowest ID among the matching enrollments.
    """
    intervals = get_enrollments(records, programs).selectExpr(
        "patient_id AS person_id",
        "program",
        "patient_program_id",
        "date_enrolled AS begins",
        "date_completed AS ends",
    )
    return join_events_to_intervals(
        df,
        intervals,
        key="person_id",
        moment="obs_datetime",
        group="program",
        interval_id="patient_program_id",
    )
