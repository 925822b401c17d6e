"""Observation listings (per observation, encounter or program enrollment) and free-text search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardbook.clinical.details import (
    NO_ENCOUNTER_FILTER,
    NO_DETAILS,
    Details,
    EncounterFilter,
    get_encounter_details,
    with_encounter_details,
)
from wardbook.clinical.forms import get_question_observations
from wardbook.clinical.observations import observations, with_display_value
from wardbook.clinical.programs import join_active_enrollments
from wardbook.clinical.visits import OUTPATIENT_AND_PHARMACY
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import as_list, explode_matching_cases
from wardbook.functions.text import contains_ignore_case
from wardbook.functions.value_filter import ValueFilter
from wardbook.jobs import job
from wardbook.operators.reshape import collect_cells, pivot_cells
from wardbook.period import Period
from wardbook.sources.dictionary import display_name
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

# Administrative questions excluded from clinical views.
ADMINISTRATIVE_QUESTIONS = ("REGISTRATION FEES", "COMMENTS", "Patient file")


@dataclass(frozen=True)
class ObservationFilter:
    """Filter criteria for an observation listing. An empty sequence disables that filter.

    Groups in `questions` expand to their members. `classes` filters on the question's concept class.
    `values` accepts numeric ranges, such as '0..20' or '100..', and coded answer names.
    """

    questions: Sequence[str] = ()
    classes: Sequence[str] = ()
    values: Sequence[str] = ()

    def rows(self, records: Records, period: Period) -> DataFrame:
        """Return the matching non-voided observations in the period, with their display `value`."""
        obs_df = (
            get_question_observations(records, self.questions, period)
            if self.questions
            else observations(records, period=period)
        )
        if self.values:
            value_filter = ValueFilter.parse(self.values)
            obs_df = obs_df.where(
                value_filter.in_range("value_numeric")
                | records.dictionary.answers(*value_filter.literals)
            )
        if self.classes:
            obs_df = records.dictionary.keep(
                obs_df, "concept_id", col("class_name").isin(as_list(self.classes))
            )
        return with_display_value(obs_df, records)


ALL_OBSERVATIONS = ObservationFilter()

DEFAULT_FILTERS = {
    "selection": ObservationFilter(values=("0..20", "100..", "True")),
    "setting": EncounterFilter(visit_types=OUTPATIENT_AND_PHARMACY),
}
DEFAULT_LISTING_OPTIONS = DEFAULT_FILTERS | {
    "details": Details(
        patient=("identifier", "gender", "city_village"),
        patient_attributes=("education",),
        visit=("visit_id", "visit_type"),
        visit_attributes=("Visit Status",),
        providers=True,
    )
}


def list_observations(
    records: Records,
    period: Period,
    *,
    selection: ObservationFilter = ALL_OBSERVATIONS,
    setting: EncounterFilter = NO_ENCOUNTER_FILTER,
    details: Details = NO_DETAILS,
    short_names: bool = True,
) -> DataFrame:
    """Return one row per selected observation, with its concept name and display value."""
    obs_df = selection.rows(records, period)
    labeled_df = records.dictionary.describe(
        obs_df, "concept_id", concept_name=display_name(short_names)
    )
    enriched_df = with_encounter_details(
        labeled_df, records, details, setting, "person_id"
    )
    return details.arrange(
        details.add_patient(enriched_df, records, "person_id", age_on="obs_datetime"),
        [
            "obs_id",
            "person_id",
            "encounter_id",
            "obs_datetime",
            "concept_name",
            "value",
        ],
        details.provider_columns,
        details.visit_columns,
        details.patient_columns,
    )


def list_observations_by_encounter(
    records: Records,
    period: Period,
    *,
    selection: ObservationFilter = ALL_OBSERVATIONS,
    setting: EncounterFilter = NO_ENCOUNTER_FILTER,
    details: Details = NO_DETAILS,
    short_names: bool = True,
) -> DataFrame:
    """Return one row per encounter, with the heading and values of each answered question in `cells`."""
    obs_df = setting.keep_enrolled(
        selection.rows(records, period), records, "person_id"
    )
    labeled_df = records.dictionary.describe(
        obs_df, "concept_id", how="inner", heading=display_name(short_names)
    )
    base_columns = ["encounter_id", "patient_id", "visit_id", "encounter_datetime"]
    encounters_df = get_encounter_details(
        records.encounter, records, details, setting, *base_columns[1:]
    )
    listing_df = encounters_df.join(
        collect_cells(labeled_df, ["encounter_id"], order="obs_id"), "encounter_id"
    )
    enriched_df = details.add_patient(
        listing_df, records, "patient_id", age_on="encounter_datetime"
    )
    detail_columns = [
        *details.provider_columns,
        *details.visit_columns,
        *details.patient_columns,
    ]
    return details.arrange(enriched_df, base_columns, detail_columns, ["cells"])


def search_notes(records: Records, phrases: Sequence[str]) -> DataFrame:
    """Search the text of all non-voided observations, returning one row per observation and matched phrase."""
    matched_phrase = explode_matching_cases(
        (contains_ignore_case("value_text", phrase), lit(phrase))
        for phrase in dict.fromkeys(as_list(phrases))
    )
    matches_df = (
        observations(records)
        .where("value_text IS NOT NULL")
        .withColumn("phrase", matched_phrase)
    )
    enriched_df = matches_df.join(
        records.encounter.select("encounter_id", "visit_id"), "encounter_id", "left"
    )
    return enriched_df.select(
        "obs_id", "phrase", "person_id", "concept_id", "obs_datetime", "visit_id"
    )


def list_observations_during_enrollment(
    records: Records,
    *,
    programs: Sequence[str] = (),
    ignored_questions: Sequence[str] = ADMINISTRATIVE_QUESTIONS,
) -> DataFrame:
    """Return one row per non-voided observation and program the patient was enrolled in at the time."""
    obs_columns = ["person_id", "concept_id", "obs_datetime"]
    clinical_df = (
        observations(records)
        .where(~records.dictionary.asks(*ignored_questions))
        .select("obs_id", *obs_columns)
    )
    return join_active_enrollments(clinical_df, records, programs).select(
        "obs_id", "program", "patient_program_id", *obs_columns
    )


@job
def observation_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write outpatient observations with very low, very high or true values, plus patient and visit details."""
    return publish(
        list_observations(
            Records(spark, data_dir), period, **DEFAULT_LISTING_OPTIONS | options
        ),
        output,
    )


@job
def encounter_observation_sheet(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the observation listing pivoted to one row per encounter and one column per answered question.

    Returns the rows before pivoting, with `cells` as an array, so the schema does not depend on the data.
    """
    listing_df = materialize(
        list_observations_by_encounter(
            Records(spark, data_dir), period, **DEFAULT_FILTERS | options
        )
    )
    publish(pivot_cells(listing_df), output)
    return listing_df


@job
def note_mentions(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = ("INJ. TD", "INJ TD")
) -> DataFrame:
    """Search all free-text observations for the given phrases (tetanus injections by default)."""
    return search_notes(Records(spark, data_dir), phrases)


@job
def observations_during_enrollment(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List, for each program, the observations recorded while the patient was enrolled."""
    return list_observations_during_enrollment(Records(spark, data_dir), **options)
