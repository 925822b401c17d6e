"""Flatten submitted forms into row-level listings.

If `questions` is given, a listing has one column per question. Otherwise it has a `cells` column with the
heading and values of every answered question, which `pivot_cells` turns into columns. Fields are included
at any nesting depth unless `levels` limits it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook.clinical.details import (
    NO_ENCOUNTER_FILTER,
    NO_DETAILS,
    Details,
    EncounterFilter,
    get_encounter_details,
    with_encounter_details,
)
from wardbook.clinical.forms import MAX_FORM_DEPTH, get_form_members
from wardbook.clinical.observations import (
    observations,
    pivot_observations,
    with_display_value,
)
from wardbook.clinical.patients import IDENTITY_FIELDS
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import Labels, map_columns_to_labels
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.joins import union_by_name
from wardbook.operators.pruning import Cohort, apply_bloom_filter
from wardbook.operators.reshape import collect_cells, pivot_cells
from wardbook.period import Period
from wardbook.sources.dictionary import display_name
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

ENCOUNTER_DATES = {"encounter": "encounter_datetime", "entry": "date_created"}

VITALS_LISTING = {
    "forms": ("Vitals",),
    "levels": MAX_FORM_DEPTH,
    "questions": (
        "Pulse",
        "Temperature",
        "RR",
        "SPO2",
        "Systolic",
        "Diastolic",
        "Posture",
    ),
    "details": Details(patient=("identifier",), visit=("visit_type",)),
}
NAMED_FORM_LISTING = {
    "form_names": ("Test Form",),
    "questions": ("Pulse", "Pain Score", "Symptoms"),
    "details": Details(
        patient=("identifier",),
        patient_attributes=("education",),
        visit=("visit_type",),
        visit_attributes=("Visit Status",),
        providers=True,
    ),
}
TUBERCULOSIS_INTAKE_LISTING = {
    "template": "Tuberculosis Intake Template",
    "levels": MAX_FORM_DEPTH,
    "questions": {
        "weight": "Weight",
        "site": "Tuberculosis, Site",
        "adverse_effects": "Tuberculosis, Adverse Effects",
    },
    "details": Details(patient=IDENTITY_FIELDS),
}
TUBERCULOSIS_COMPLETIONS = {
    "template": "Tuberculosis Outcome Template",
    "levels": MAX_FORM_DEPTH,
    "questions": ("Tuberculosis, Treatment Completion Date",),
    "details": Details(patient=IDENTITY_FIELDS),
}


def _get_form_fields(
    forms: DataFrame, records: Records, questions: Labels, levels: int | None
) -> DataFrame:
    """Return non-null fields with their form's columns, plus a placeholder row per form to preserve empty forms."""
    fields = with_display_value(
        observations(records, map_columns_to_labels(questions).values() or None),
        records,
    )
    non_null_fields = fields.where("value IS NOT NULL").select(
        "obs_id", "obs_group_id", "concept_id", "value"
    )
    form_cohort = Cohort.of(forms)
    return union_by_name(
        [
            get_form_members(form_cohort, non_null_fields, records, levels),
            form_cohort.rows,
        ]
    )


def _collect_form_cells(
    df: DataFrame,
    records: Records,
    keys: Sequence[str],
    questions: Labels,
    short_names: bool,
) -> DataFrame:
    if questions:
        return pivot_observations(df, records, keys, questions)
    labeled = records.dictionary.describe(
        df, "concept_id", heading=display_name(short_names)
    )
    return collect_cells(labeled, keys, order="obs_id")


def _cell_columns(questions: Labels) -> list[str]:
    return list(map_columns_to_labels(questions)) or ["cells"]


def list_forms(
    records: Records,
    period: Period,
    *,
    forms: Sequence[str],
    questions: Labels = (),
    levels: int | None = None,
    setting: EncounterFilter = NO_ENCOUNTER_FILTER,
    details: Details = NO_DETAILS,
    short_names: bool = True,
) -> DataFrame:
    """Return one row per non-voided form in the period, even if empty. `forms` names their top-level questions."""
    records.dictionary.look_up([*forms, *map_columns_to_labels(questions).values()])
    form_obs = observations(records, forms, period).selectExpr(
        "obs_id AS form_id", "person_id", "obs_datetime", "encounter_id"
    )
    form_values = _collect_form_cells(
        _get_form_fields(form_obs, records, questions, levels),
        records,
        form_obs.columns,
        questions,
        short_names,
    )
    enriched = with_encounter_details(
        form_values, records, details, setting, "person_id"
    )
    return details.arrange(
        details.add_patient(enriched, records, "person_id", age_on="obs_datetime"),
        ["form_id", "person_id", "obs_datetime"],
        [*details.provider_columns, *details.patient_columns, *details.visit_columns],
        _cell_columns(questions),
    )


def list_named_forms(
    records: Records,
    period: Period,
    *,
    form_names: Sequence[str] = (),
    questions: Labels = (),
    setting: EncounterFilter = NO_ENCOUNTER_FILTER,
    details: Details = NO_DETAILS,
    short_names: bool = True,
) -> DataFrame:
    """Return one row per non-voided encounter with observations in the period tagged with one of `form_names`."""
    obs = filter_by_labels(
        observations(records, period=period).where("form_name IS NOT NULL"),
        "form_name",
        form_names,
    )
    form_values = _collect_form_cells(
        with_display_value(obs, records),
        records,
        ["encounter_id"],
        questions,
        short_names,
    )
    rows = _build_encounter_rows(
        form_values, exclude_voided(records.encounter), records, setting, details
    )
    detail_columns = [
        *details.provider_columns,
        *details.patient_columns,
        *details.visit_columns,
    ]
    return details.arrange(
        rows, ["encounter_id", "patient_id"], detail_columns, _cell_columns(questions)
    )


def list_template_encounters(
    records: Records,
    period: Period,
    *,
    template: str,
    questions: Labels = (),
    dated_by: str = "encounter",
    levels: int | None = None,
    setting: EncounterFilter = NO_ENCOUNTER_FILTER,
    details: Details = NO_DETAILS,
    short_names: bool = True,
) -> DataFrame:
    """Return one row per non-voided encounter that used the template, merging all instances of the template.

    `dated_by` selects the date that the period filters on: the 'encounter' date or its data 'entry' date.
    """
    records.dictionary.look_up([template, *map_columns_to_labels(questions).values()])
    encounters = exclude_voided(records.encounter).where(
        period.covers(ENCOUNTER_DATES[dated_by])
    )
    form_obs = observations(records, [template]).selectExpr(
        "obs_id AS form_id", "encounter_id"
    )
    form_obs = apply_bloom_filter(
        form_obs, "encounter_id", encounters.select("encounter_id")
    )
    form_values = _collect_form_cells(
        _get_form_fields(form_obs, records, questions, levels),
        records,
        ["encounter_id"],
        questions,
        short_names,
    )
    return details.arrange(
        _build_encounter_rows(form_values, encounters, records, setting, details),
        ["encounter_id", "patient_id", "encounter_datetime"],
        [*details.provider_columns, *details.patient_columns, *details.visit_columns],
        _cell_columns(questions),
    )


def _build_encounter_rows(
    form_values: DataFrame,
    encounters: DataFrame,
    records: Records,
    setting: EncounterFilter,
    details: Details,
) -> DataFrame:
    encounter_details = get_encounter_details(
        encounters, records, details, setting, "patient_id", "encounter_datetime"
    )
    rows = setting.keep_enrolled(
        form_values.join(encounter_details, "encounter_id"), records, "patient_id"
    )
    return details.add_patient(rows, records, "patient_id", age_on="encounter_datetime")


def list_patients_by_date(
    records: Records,
    period: Period,
    *,
    template: str,
    questions: Sequence[str],
    levels: int | None = None,
    details: Details = NO_DETAILS,
) -> DataFrame:
    """List distinct (patient, date) pairs where a date in the period answers `questions` in a non-voided template."""
    records.dictionary.look_up([template, *questions])
    date_obs = observations(records, questions).where(period.covers("value_datetime"))
    templates = observations(records, [template]).select(col("obs_id").alias("form_id"))
    members = get_form_members(templates, date_obs, records, levels)
    patient_dates = members.selectExpr(
        "person_id", "date(value_datetime) AS completion_date"
    ).distinct()
    return details.arrange(
        details.add_patient(
            patient_dates, records, "person_id", age_on="completion_date"
        )
    )


@job
def vitals_form_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the Vitals forms in a period, flattening each nested form into one row."""
    return publish(
        list_forms(Records(spark, data_dir), period, **VITALS_LISTING | options), output
    )


@job
def form_builder_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the submitted forms identified by the `form_name` of their observations."""
    return publish(
        list_named_forms(
            Records(spark, data_dir), period, **NAMED_FORM_LISTING | options
        ),
        output,
    )


@job
def template_encounter_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the encounters that used the tuberculosis intake template, with a column per member."""
    encounters = list_template_encounters(
        Records(spark, data_dir), period, **TUBERCULOSIS_INTAKE_LISTING | options
    )
    return publish(encounters, output)


@job
def vitals_template_sheet(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the encounters entered in a period that recorded vital signs, with a column per question found.

    Returns the rows before pivoting, with `cells` as an array, so the schema does not depend on the data.
    """
    default_options = {"template": "Vitals", "dated_by": "entry"}
    encounters = materialize(
        list_template_encounters(
            Records(spark, data_dir), period, **default_options | options
        )
    )
    publish(pivot_cells(encounters), output)
    return encounters


@job
def patients_by_date_value(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the patients whose tuberculosis treatment completion date falls in a period."""
    patients = list_patients_by_date(
        Records(spark, data_dir), period, **TUBERCULOSIS_COMPLETIONS | options
    )
    return publish(patients, output)
