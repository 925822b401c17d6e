"""Patient counts per confirmed diagnosis by sex, death and referral, and a flat register of all diagnoses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from wardbook.clinical.admissions import REFERRED_IN, REFERRED_OUT
from wardbook.clinical.diagnoses import (
    get_confirmed_diagnoses,
    diagnoses,
    get_group_statuses,
)
from wardbook.clinical.observations import observations
from wardbook.clinical.patients import with_patient
from wardbook.clinical.visits import (
    INPATIENT_AND_OUTPATIENT,
    join_to_visits,
    get_live_visits,
)
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.labels import SEX_GROUPS, sex_group
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels
from wardbook.operators.joins import join_aggregate
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish


def list_diagnoses(records: Records) -> DataFrame:
    """Return every non-voided diagnosis with its certainty and its confirmed and active flags."""
    diagnoses_with_status = join_aggregate(
        diagnoses(records),
        get_group_statuses(records, with_certainty=True),
        "obs_group_id",
    )
    register = diagnoses_with_status.select(
        "obs_id",
        "person_id",
        "obs_datetime",
        "diagnosis",
        "certainty",
        "is_confirmed",
        "is_active",
    )
    return register.fillna({"is_confirmed": False, "is_active": True})


def count_patients_by_sex(
    records: Records,
    period: Period,
    *,
    visit_types: Sequence[str] = INPATIENT_AND_OUTPATIENT,
) -> DataFrame:
    """Count distinct patients by visit type, confirmed diagnosis and sex, excluding voided encounters and visits."""
    visits = get_live_visits(records, visit_types).select("visit_id", "visit_type")
    cases = join_to_visits(get_confirmed_diagnoses(records, period), records, visits)
    patient_diagnoses = cases.select("visit_type", "diagnosis", "person_id").distinct()
    counts_by_sex = [count_if(col("sex") == group).alias(group) for group in SEX_GROUPS]
    return (
        with_patient(patient_diagnoses, records, "person_id", ["gender"])
        .withColumn("sex", sex_group("gender"))
        .groupBy("visit_type", "diagnosis")
        .agg(*counts_by_sex, count("*").alias("total"))
    )


def _get_visits_for_persons(
    records: Records, visit_types: Sequence[str], persons: DataFrame
) -> DataFrame:
    """Return visits of the given types for `persons`. Death and referral counts include voided visits."""
    visits = filter_by_labels(records.visit, "visit_type", visit_types).select(
        "visit_id", "visit_type", "patient_id"
    )
    return visits.join(
        persons.selectExpr("person_id AS patient_id"), "patient_id", "left_semi"
    )


def count_deaths(
    records: Records,
    period: Period,
    *,
    visit_types: Sequence[str] = INPATIENT_AND_OUTPATIENT,
) -> DataFrame:
    """Count deceased patients by visit type and diagnosis confirmed in the period, regardless of death date."""
    visits = _get_visits_for_persons(records, visit_types, records.person.where("dead"))
    cases = join_to_visits(
        get_confirmed_diagnoses(records, period), records, visits, voided_too=True
    )
    return cases.groupBy("visit_type", "diagnosis").agg(
        count_distinct("patient_id").alias("dead_patients")
    )


def count_referrals(
    records: Records,
    period: Period,
    *,
    visit_types: Sequence[str] = INPATIENT_AND_OUTPATIENT,
) -> DataFrame:
    """Count patients referred in and out by visit type and confirmed diagnosis, across all visits of that type."""
    visits = _get_visits_for_persons(records, visit_types, records.person)
    cases = join_to_visits(
        get_confirmed_diagnoses(records, period), records, visits, voided_too=True
    )
    patient_diagnoses = cases.select("visit_type", "person_id", "diagnosis").distinct()

    forms = {"refer_in": REFERRED_IN, "refer_out": REFERRED_OUT}
    all_visits = filter_by_labels(records.visit, "visit_type", visit_types).select(
        "visit_id", "visit_type"
    )
    referral_flags = (
        join_to_visits(
            observations(records, forms.values(), period),
            records,
            all_visits,
            voided_too=True,
        )
        .groupBy("visit_type", "person_id")
        .agg(
            *[
                bool_or(records.dictionary.asks(form)).alias(column)
                for column, form in forms.items()
            ]
        )
    )
    return (
        patient_diagnoses.join(referral_flags, ["visit_type", "person_id"], "left")
        .groupBy("visit_type", "diagnosis")
        .agg(*[count_if(column).alias(column) for column in forms])
    )


@job
def diagnosis_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten diagnosis groups into one table, with the confirmed and active flags that reports filter on."""
    return list_diagnoses(Records(spark, data_dir))


@job
def diagnosis_count(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write inpatient and outpatient morbidity: patient counts by confirmed diagnosis and sex."""
    return publish(
        count_patients_by_sex(Records(spark, data_dir), period, **options), output
    )


@job
def morbidity_deaths(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write counts of deceased inpatients and outpatients per confirmed diagnosis."""
    return publish(count_deaths(Records(spark, data_dir), period, **options), output)


@job
def morbidity_referrals(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write counts of inpatients and outpatients referred in and out per confirmed diagnosis."""
    return publish(count_referrals(Records(spark, data_dir), period, **options), output)
