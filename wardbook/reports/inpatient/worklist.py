"""Admission desk worklist: patients advised for admission and patients assigned a bed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, exists, lit, when

from wardbook.clinical.admissions import ADMISSION, TRANSFER
from wardbook.clinical.beds import with_ward
from wardbook.clinical.observations import observations
from wardbook.clinical.patients import patients
from wardbook.clinical.visits import join_to_visits, get_live_visits
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.columns import alias_columns
from wardbook.functions.dates import DAYS_PER_YEAR, days_between
from wardbook.functions.labels import recode
from wardbook.functions.text import concat_with_spaces
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels
from wardbook.operators.joins import full_outer_merge, union_by_name
from wardbook.operators.ranking import latest_per_key
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

ADVICE_TO_ADMIT = "Admit Patient"
DISPOSITION_NOTE = "Disposition Note"
ADMITTED_STATUS = "Admitted"


def _get_admission_advice_notes(
    records: Records, period: Period, latest_only: bool
) -> DataFrame:
    """Return disposition notes for admission advice created in the period, one row per note and provider."""
    records.dictionary.look_up([ADVICE_TO_ADMIT, DISPOSITION_NOTE])
    advice_obs = observations(records).where(
        records.dictionary.answers(ADVICE_TO_ADMIT) & period.covers("date_created")
    )
    advice = join_to_visits(
        advice_obs,
        records,
        get_live_visits(records).select("visit_id", "patient_id"),
        voided_too=True,
    )
    if latest_only:
        advice = latest_per_key(advice, ["patient_id"], ["obs_id"])
    return (
        observations(records, [DISPOSITION_NOTE])
        .join(advice.select("obs_group_id", "patient_id").distinct(), "obs_group_id")
        .join(
            records.encounter.select("encounter_id", "providers"),
            "encounter_id",
            "left",
        )
        .selectExpr(
            "patient_id",
            "value_text AS notes",
            "explode_outer(providers) AS disposition_by",
        )
    )


def _get_admitted_patient_beds(records: Records, period: Period) -> DataFrame:
    """Return the beds from each patient's latest admission or transfer, if its visit is marked as admitted."""
    movements = filter_by_labels(
        records.dated("encounter", period), "encounter_type", [ADMISSION, TRANSFER]
    )
    latest_movements = latest_per_key(
        movements, ["patient_id"], ["encounter_id"]
    ).select("visit_id", "bed_stays")
    is_admitted = exists(
        "attributes", lambda attr: ~attr["voided"] & (attr["value"] == ADMITTED_STATUS)
    )
    visits = (
        get_live_visits(records, started_in=period)
        .where(is_admitted)
        .select("visit_id", "patient_id")
    )
    bed_assignments = latest_movements.join(visits, "visit_id").selectExpr(
        "patient_id", "explode_outer(bed_stays.bed_id) AS bed_id"
    )
    return with_ward(bed_assignments, records).select(
        "patient_id", "bed_number", "ward"
    )


def reconcile_admissions(
    records: Records, period: Period, *, today: date = TODAY, corrected: bool = False
) -> DataFrame:
    """Full outer join admission advice and bed assignments on identifier. Advised patients with no bed are waiting.

    The default matches the legacy report: all advice is listed, advised patients' names are concatenated
    without a space, and any gender other than F maps to 'Male'. `corrected` keeps only each patient's
    latest advice and fixes the name and gender.
    """
    advice = _get_admission_advice_notes(
        records, period, latest_only=corrected
    ).withColumn("is_advice", lit(True))
    bed_assignments = _get_admitted_patient_beds(records, period).withColumn(
        "is_advice", lit(False)
    )
    registered_patients = patients(records).where(
        "main_name IS NOT NULL AND identifier IS NOT NULL"
    )

    given = "main_name.given_name"
    family = "main_name.family_name"
    unspaced_name = concat(given, coalesce(family, lit("")))
    legacy_name = when(col("is_advice"), unspaced_name).otherwise(
        concat_with_spaces(given, family)
    )
    patient_columns = {
        "identifier": "identifier",
        "age": F.round(days_between("birthdate", lit(today)) / DAYS_PER_YEAR).cast(
            "int"
        ),
        "name": "patient_name" if corrected else legacy_name,
        "gender": recode(
            "gender", {"F": "Female", "M": "Male"}, "Other" if corrected else "Male"
        ),
    }
    admission_columns = ["notes", "bed_number", "ward", "disposition_by"]
    enriched = union_by_name([advice, bed_assignments]).join(
        registered_patients.withColumnRenamed("person_id", "patient_id"), "patient_id"
    )
    deduplicated = materialize(
        enriched.select(
            *alias_columns(patient_columns), *admission_columns, "is_advice"
        ).distinct()
    )

    merged = full_outer_merge(
        deduplicated.where("is_advice").select(
            *patient_columns, "notes", "disposition_by"
        ),
        deduplicated.where("NOT is_advice").select(
            *patient_columns, "bed_number", "ward"
        ),
        "identifier",
    )
    return merged.select(*patient_columns, *admission_columns)


@job
def admission_worklist(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the worklist of admission advice and bed assignments, sorted by ward with nulls first."""
    return publish(
        reconcile_admissions(Records(spark, data_dir), period, **options),
        output,
        order_by=["ward"],
    )
