"""Reports on patients' program states and state transitions within a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from wardbook.clinical.details import Details
from wardbook.clinical.patients import IDENTITY_FIELDS
from wardbook.clinical.programs import (
    MALARIA_PROGRAM,
    get_enrollments,
    with_live_states,
)
from wardbook.defaults import REPORTING_YEAR
from wardbook.jobs import job
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish


def _get_states_in_period(records: Records, period: Period, program: str) -> DataFrame:
    """Return non-voided states that have a start date and overlap the period, regardless of enrollment dates."""
    states_df = with_live_states(get_enrollments(records, [program])).selectExpr(
        "patient_program_id", "patient_id", "inline(live_states)"
    )
    return states_df.where(period.overlaps("start_date", "end_date"))


def count_patients_per_state(
    records: Records, period: Period, *, program: str = MALARIA_PROGRAM
) -> DataFrame:
    """Count the distinct patients in each state at any point during the period."""
    states_df = _get_states_in_period(records, period, program).where(
        "state IS NOT NULL"
    )
    return states_df.groupBy("state").agg(
        count_distinct("patient_id").alias("patients")
    )


def list_patient_states(
    records: Records,
    period: Period,
    *,
    program: str = MALARIA_PROGRAM,
    details: Details = Details(patient=IDENTITY_FIELDS),
) -> DataFrame:
    """Return one row per patient state overlapping the period, with its dates and the age at its start."""
    return details.arrange(
        details.add_patient(
            _get_states_in_period(records, period, program),
            records,
            "patient_id",
            age_on="start_date",
        ),
        ["patient_program_id", "entry_no", "patient_id"],
        details.patient_columns,
        ["state", "start_date", "end_date"],
    )


def count_transitions(
    records: Records, period: Period, *, program: str = MALARIA_PROGRAM
) -> DataFrame:
    """Count the period's state transitions and their distinct patients by `from_state` and `to_state`.

    Each enrollment stores its states in an array, so they are sorted and paired without a window function.
    """
    valid_states_sql = "filter(live_states, entry -> entry.state IS NOT NULL AND entry.start_date IS NOT NULL)"
    sorted_states_sql = f"sort_array(transform({valid_states_sql}, entry -> struct(entry.start_date, entry.entry_no, entry.state)))"
    transition_sql = "struct(get(history, place - 1).state AS from_state, entry.state AS to_state, entry.start_date)"
    return (
        with_live_states(get_enrollments(records, [program]))
        .selectExpr("patient_id", f"{sorted_states_sql} AS history")
        .selectExpr(
            "patient_id",
            f"inline(transform(history, (entry, place) -> {transition_sql}))",
        )
        .where((col("from_state") != col("to_state")) & period.covers("start_date"))
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("transitions"),
            count_distinct("patient_id").alias("patients"),
        )
    )


@job
def program_state_count(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the period's patient counts per state. Defaults to the malaria program."""
    return publish(
        count_patients_per_state(Records(spark, data_dir), period, **options), output
    )


@job
def program_patient_states(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write each patient's program states during the period, with start and end dates."""
    return publish(
        list_patient_states(Records(spark, data_dir), period, **options), output
    )


@job
def program_transitions(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the period's program state transition counts."""
    return publish(
        count_transitions(Records(spark, data_dir), period, **options), output
    )
