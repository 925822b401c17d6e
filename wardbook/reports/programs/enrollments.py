"""Program enrollment reports: listing, crosstab, latest-value snapshot and attribute audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from wardbook.clinical.details import NO_DETAILS, Details
from wardbook.clinical.observations import (
    Field,
    get_field_observations,
    make_fields,
    latest_values,
)
from wardbook.clinical.programs import (
    HIV_PROGRAM,
    TB_PROGRAM,
    get_enrolled_patients,
    get_enrollments,
    join_active_enrollments,
    with_live_states,
)
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import (
    Labels,
    map_columns_to_labels,
    explode_matching_cases,
)
from wardbook.functions.entries import attribute_value, attribute_columns
from wardbook.functions.text import is_filled
from wardbook.jobs import job
from wardbook.operators.crosstab import crosstab_cells, pivot_fixed_columns
from wardbook.operators.joins import join_aggregate, allow_skew_split
from wardbook.period import Period
from wardbook.sources.records import Records, Report
from wardbook.sources.sinks import publish


@dataclass(frozen=True)
class AttributeRule:
    """Validation rule marking an enrollment attribute as required, or as disallowed in certain programs."""

    name: str
    required: bool = False
    excluded_from: Sequence[str] = ()


# Attribute names match the spelling stored by the enrollment screen.
ATTRIBUTE_RULES = (
    AttributeRule("ID_Number", required=True),
    AttributeRule("Co-morbidites", excluded_from=(HIV_PROGRAM,)),
    AttributeRule("Doctor", excluded_from=(TB_PROGRAM,)),
)

DEFAULT_LISTING_OPTIONS = {
    "programs": (HIV_PROGRAM,),
    "all_states": True,
    "details": Details(
        patient=("identifier", "gender", "city_village", "address3"),
        patient_attributes=("education", "primaryContact"),
        exclude=("program",),
    ),
}
DEFAULT_SNAPSHOT_OPTIONS = {
    "program": HIV_PROGRAM,
    "in_period": make_fields(["Pulse", "Weight", "Systolic", "Temperature"]),
    "ever": make_fields({"height_ever": "Height", "temperature_ever": "Temperature"}),
    "details": Details(
        patient=("identifier", "postal_code", "city_village"),
        patient_attributes=("caste", "education"),
    ),
}


def list_enrollments(
    records: Records,
    period: Period,
    *,
    programs: Sequence[str] = (),
    new_only: bool = False,
    all_states: bool = False,
    attributes: Labels = (),
    details: Details = NO_DETAILS,
) -> DataFrame:
    """Return the non-voided enrollments that overlap the period, with their current state.

    With `new_only`, only enrollments that start in the period are included. The current state is the most
    recently started open state. `all_states` returns one row per non-voided state instead.
    An enrollment with no matching state gets a single row with `entry_no` 0.
    """
    period_filter = (
        period.covers("date_enrolled")
        if new_only
        else period.overlaps("date_enrolled", "date_completed")
    )
    open_states_sql = "filter(live_states, entry -> entry.end_date IS NULL)"
    current_entry_no_sql = f"array_max(transform({open_states_sql}, entry -> struct(entry.start_date, entry.entry_no))).entry_no"
    selected_states_sql = (
        "live_states"
        if all_states
        else "filter(live_states, entry -> entry.entry_no = current_no)"
    )
    listing_df = (
        with_live_states(get_enrollments(records, programs).where(period_filter))
        .select(
            "*",
            expr(current_entry_no_sql).alias("current_no"),
            *attribute_columns(attributes),
        )
        .selectExpr("*", f"inline_outer({selected_states_sql})")
        .withColumn("is_current", col("entry_no") == col("current_no"))
        .fillna({"entry_no": 0, "is_current": False})
    )
    return details.arrange(
        details.add_patient(listing_df, records, "patient_id", age_on="date_enrolled"),
        [
            "patient_program_id",
            "entry_no",
            "patient_id",
            "program",
            "date_enrolled",
            "date_completed",
        ],
        [
            "state",
            "start_date",
            "end_date",
            "is_current",
            *map_columns_to_labels(attributes),
        ],
        details.patient_columns,
    )


def snapshot_patients(
    records: Records,
    period: Period,
    *,
    program: str,
    in_period: Mapping[str, Field],
    ever: Mapping[str, Field],
    only_while_enrolled: bool = False,
    details: Details = NO_DETAILS,
) -> DataFrame:
    """Return the latest observation values for every patient ever enrolled in the program.

    `in_period` fields are limited to the period, while `ever` fields are not.
    """
    cohort_df = get_enrolled_patients(records, [program])
    obs_df = get_field_observations(records, {**in_period, **ever})
    is_all_time_field = records.dictionary.asks(
        *[field.question for field in ever.values()]
    )
    obs_df = obs_df.where(is_all_time_field | period.covers("obs_datetime"))
    if only_while_enrolled:
        obs_df = join_active_enrollments(obs_df, records, [program])
    else:
        obs_df = allow_skew_split(
            join_aggregate(
                obs_df, cohort_df.toDF("person_id"), "person_id", "left_semi"
            )
        )
    latest_df = obs_df.groupBy(col("person_id").alias("patient_id")).agg(
        *latest_values(records, in_period, period.covers("obs_datetime")),
        *latest_values(records, ever),
    )
    snapshot_df = details.add_patient(
        cohort_df.join(latest_df, "patient_id", "left"),
        records,
        "patient_id",
        lit(period.end),
    )
    return details.arrange(
        snapshot_df, ["patient_id"], details.patient_columns, latest_df.columns
    )


def audit_attributes(
    records: Records, *, rules: Sequence[AttributeRule] = ATTRIBUTE_RULES
) -> DataFrame:
    """Return one row per non-voided enrollment and violated rule. Blank attributes are treated as missing."""
    violation_cases = []
    for rule in rules:
        is_present = is_filled(attribute_value(rule.name))
        is_excluded = col("program").isin(*rule.excluded_from)
        checks = {
            "missing": lit(rule.required) & ~is_present & ~is_excluded,
            "excluded": is_present & is_excluded,
        }
        for finding, condition in checks.items():
            violation = struct(
                lit(rule.name).alias("attribute_name"), lit(finding).alias("finding")
            )
            violation_cases.append((condition, violation))
    violations_df = get_enrollments(records).withColumn(
        "breach", explode_matching_cases(violation_cases)
    )
    return violations_df.select(
        "patient_program_id", "breach.*", "patient_id", "program"
    )


tb_and_hiv_enrollments = partial(
    list_enrollments,
    programs=(TB_PROGRAM, HIV_PROGRAM),
    details=Details(patient=("identifier", "gender")),
)


@job
def program_enrollment_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the period's HIV program enrollments, with all their states and patient details."""
    return publish(
        list_enrollments(
            Records(spark, data_dir), period, **DEFAULT_LISTING_OPTIONS | options
        ),
        output,
    )


@job
def program_gender_crosstab(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    *,
    report: Report = tb_and_hiv_enrollments,
    rows: Sequence[str] = ("gender",),
    column: str = "program",
    values: Labels = (TB_PROGRAM, HIV_PROGRAM),
    distinct: Sequence[str] = ("identifier",),
    total_row: bool = True,
    total_column: bool = True,
) -> DataFrame:
    """Write a crosstab of distinct enrolled patients by gender and program. Totals count each patient once."""
    report_df = report(Records(spark, data_dir), period)
    total_options = {"total_row": total_row, "total_column": total_column}
    cells_df = crosstab_cells(report_df, rows, [column], distinct, **total_options)
    return publish(
        pivot_fixed_columns(
            cells_df, rows, column, map_columns_to_labels(values), **total_options
        ),
        output,
    )


@job
def program_snapshot(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the latest vital signs of every patient enrolled in the HIV program."""
    return publish(
        snapshot_patients(
            Records(spark, data_dir), period, **DEFAULT_SNAPSHOT_OPTIONS | options
        ),
        output,
    )


@job
def program_attribute_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find enrollments that are missing a required attribute or have one that their program disallows."""
    return audit_attributes(Records(spark, data_dir), **options)
