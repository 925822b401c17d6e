"""Reports with one row per inpatient stay: period listing, admission details and discharge summary."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    when,
)

from wardbook.clinical.admissions import (
    ADMISSION,
    DISCHARGE,
    get_admission_events,
    is_live,
    get_inpatient_stays,
)
from wardbook.clinical.beds import with_ward
from wardbook.clinical.details import NO_DETAILS, Details
from wardbook.clinical.diagnoses import CODED_DIAGNOSIS
from wardbook.clinical.labs import (
    ACCESSION_COLUMNS,
    get_current_results_for_cohort,
    filter_first_and_last_accessions,
)
from wardbook.clinical.observations import (
    Field,
    ValueKind,
    earliest_value,
    get_field_observations,
    make_fields,
    latest_values,
    with_answer,
)
from wardbook.clinical.orders import get_prescriptions
from wardbook.clinical.patients import with_patient
from wardbook.clinical.visits import join_to_visits
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.dates import days_between, timestamp_ntz_literal
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.operators.joins import allow_skew_split, union_by_name
from wardbook.operators.pruning import Cohort
from wardbook.operators.ranking import latest_per_key
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

STAY_DATE_COLUMNS = {"admission": "admitted_at", "discharge": "discharged_at"}

DEFAULT_LISTING_OPTIONS = {
    "dated_by": "discharge",
    "fields": make_fields(["Height", "Weight"]),
    "details": Details(
        patient=("identifier", "patient_name", "gender", "address1", "city_village"),
        patient_attributes=("caste", "education"),
    ),
}

SUMMARY_FIELDS = {
    "last_weight": Field("Weight"),
    "summary": Field("Discharge Summary", ValueKind.TEXT),
    "advice": Field("Additional Advice on Discharge", ValueKind.TEXT),
    "follow_up": Field("Follow up Date", ValueKind.MOMENT),
}


def list_inpatients(
    records: Records,
    period: Period,
    *,
    dated_by: str = "admission",
    fields: Mapping[str, Field] | None = None,
    details: Details = NO_DETAILS,
) -> DataFrame:
    """Return stays whose 'admission' or 'discharge' falls in the period, with their latest `fields` values."""
    stays = get_inpatient_stays(records).where(
        period.covers(STAY_DATE_COLUMNS[dated_by])
    )
    if fields:
        # Materialize because the stays are used twice: to filter observations and to join their values back.
        stays = materialize(stays)
        stay_obs = join_to_visits(
            get_field_observations(records, fields), records, stays.select("visit_id")
        )
        field_values = stay_obs.groupBy("visit_id").agg(*latest_values(records, fields))
        listing = stays.join(field_values, "visit_id", "left")
    else:
        listing = stays
    enriched = details.add_patient(listing, records, "patient_id", age_on="admitted_at")
    return details.arrange(
        enriched, stays.columns, details.patient_columns, list(fields or ())
    )


def get_latest_admissions(records: Records, *, today: date = TODAY) -> DataFrame:
    """Return each patient's latest non-voided admission with its dates, nights to date, providers and last bed.

    The admission ends at the visit's first non-voided discharge strictly after the admission time.
    """
    events = exclude_voided(get_admission_events(records))
    admissions = events.where(is_live(ADMISSION)).selectExpr(
        "patient_id",
        "visit_id",
        "encounter_id",
        "encounter_datetime AS admitted_at",
        "providers AS admitted_by",
    )
    cohort = Cohort.of(
        latest_per_key(
            admissions, ["patient_id"], ["admitted_at", "encounter_id"]
        ).drop("encounter_id")
    )
    visit_encounters = cohort.join(
        exclude_voided(records.encounter).drop("patient_id"), "visit_id"
    )
    is_later_discharge = is_live(DISCHARGE) & (
        col("encounter_datetime") > col("admitted_at")
    )
    stays = (
        allow_skew_split(visit_encounters)
        .groupBy(*cohort.rows.columns)
        .agg(
            F.min(when(is_later_discharge, col("encounter_datetime"))).alias(
                "discharged_at"
            ),
            expr(
                "max(array_max(transform(bed_stays, stay -> struct(stay.date_started, stay.bed_id)))).bed_id AS bed_id"
            ),
        )
    )
    nights = days_between(
        "admitted_at", coalesce("discharged_at", timestamp_ntz_literal(today))
    ).alias("nights")
    stay_columns = [
        "patient_id",
        "visit_id",
        "admitted_at",
        "discharged_at",
        nights,
        "admitted_by",
    ]
    return with_ward(stays, records).select(*stay_columns, "bed_number", "ward")


def summarize_stays(
    records: Records, *, first_accessions: int = 1, last_accessions: int = 1
) -> DataFrame:
    """Summarize each admitted visit: dates, first and last weight, notes, diagnoses, drugs and lab tests."""
    dictionary = records.dictionary
    cohort = Cohort.of(get_inpatient_stays(records))
    visits = cohort.select("visit_id")
    summary_obs = with_answer(
        get_field_observations(records, SUMMARY_FIELDS, CODED_DIAGNOSIS), records
    )
    prescriptions = get_prescriptions(records).select("encounter_id", "drug_name")
    encounters = visits.join(
        exclude_voided(records.encounter).select("encounter_id", "visit_id"), "visit_id"
    )
    tests = allow_skew_split(
        get_current_results_for_cohort(records, visits, "visit_id")
    ).select("visit_id", *ACCESSION_COLUMNS, "concept_id")
    selected_tests = filter_first_and_last_accessions(
        tests.distinct(), first_accessions, last_accessions
    )
    entries = union_by_name(
        [
            union_by_name([summary_obs, prescriptions]).join(
                encounters, "encounter_id"
            ),
            dictionary.describe(selected_tests, "concept_id", test="full_name").select(
                "visit_id", "test"
            ),
        ]
    )

    collect_columns = {
        "diagnoses": when(dictionary.asks(CODED_DIAGNOSIS), col("answer")),
        "drugs": col("drug_name"),
        "lab_tests": col("test"),
    }
    visit_aggregates = entries.groupBy("visit_id").agg(
        earliest_value(
            "value_numeric", dictionary.asks(SUMMARY_FIELDS["last_weight"].question)
        ).alias("first_weight"),
        *latest_values(records, SUMMARY_FIELDS),
        *[
            sort_array(collect_set(column)).alias(name)
            for name, column in collect_columns.items()
        ],
    )
    summaries = cohort.rows.join(visit_aggregates, "visit_id", "left")
    return with_patient(
        summaries, records, "patient_id", ["identifier", "patient_name"]
    ).select(
        "visit_id",
        "identifier",
        "patient_name",
        "admitted_at",
        "discharged_at",
        "first_weight",
        *SUMMARY_FIELDS,
        *[coalesce(name, array()).alias(name) for name in collect_columns],
    )


@job
def inpatient_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the stays discharged in a period, with patient details and the latest height and weight."""
    return publish(
        list_inpatients(
            Records(spark, data_dir), period, **DEFAULT_LISTING_OPTIONS | options
        ),
        output,
    )


@job
def admission_details(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each patient's latest admission with its ward, bed and admitting staff, for the dashboard."""
    return get_latest_admissions(Records(spark, data_dir), today=today)


@job
def discharge_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the discharge summary of every admitted visit."""
    return publish(summarize_stays(Records(spark, data_dir), **options), output)
