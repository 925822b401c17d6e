"""Admission, discharge and transfer (ADT) encounters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardbook.clinical.visits import get_live_visits
from wardbook.functions.columns import holds
from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.joins import join_aggregate, allow_skew_split
from wardbook.period import Period
from wardbook.sources.records import Records

ADMISSION = "ADMISSION"
TRANSFER = "TRANSFER"
DISCHARGE = "DISCHARGE"

# Void reason for an undone discharge. The discharge still counts, and the patient returns to the ward.
UNDO_DISCHARGE = "Undo Discharge"

# The forms that record a referral from and to another facility.
REFERRED_IN = "Refer In Details"
REFERRED_OUT = "Referral Form"


def is_live(encounter_type: str) -> Column:
    """Check whether an encounter has the given type and is not voided."""
    return (col("encounter_type") == encounter_type) & ~col("voided")


def is_undone_discharge() -> Column:
    """Check whether an encounter is an undone discharge, based on `void_reason` regardless of `voided`."""
    return (col("encounter_type") == DISCHARGE) & holds(
        col("void_reason") == UNDO_DISCHARGE
    )


def is_counted_discharge() -> Column:
    """Check whether an encounter is a non-voided discharge or an undone discharge."""
    return is_live(DISCHARGE) | is_undone_discharge()


def get_admission_events(records: Records) -> DataFrame:
    """Return the admissions and discharges of non-voided visits, including voided encounters.

    `patient_id` comes from the visit.
    """
    encounters = filter_by_labels(
        records.encounter, "encounter_type", [ADMISSION, DISCHARGE]
    ).drop("patient_id")
    return encounters.join(
        get_live_visits(records).select("visit_id", "patient_id"), "visit_id"
    )


def filter_admitted_visits(
    visits: DataFrame, records: Records, period: Period | None = None
) -> DataFrame:
    """Keep visits that have a non-voided admission, within `period` if given."""
    admissions = records.dated("encounter", period).where(is_live(ADMISSION))
    return allow_skew_split(
        visits.join(admissions.select("visit_id").distinct(), "visit_id", "left_semi")
    )


def get_inpatient_stays(records: Records) -> DataFrame:
    """Return each admitted visit with its first admission time and last discharge time, if any.

    Voided visits and encounters are excluded.
    """
    encounter_time = col("encounter_datetime")
    stays = (
        filter_by_labels(
            exclude_voided(records.encounter), "encounter_type", [ADMISSION, DISCHARGE]
        )
        .groupBy("visit_id")
        .agg(
            F.min(when(is_live(ADMISSION), encounter_time)).alias("admitted_at"),
            F.max(when(is_live(DISCHARGE), encounter_time)).alias("discharged_at"),
        )
        .where("admitted_at IS NOT NULL")
    )
    return allow_skew_split(
        get_live_visits(records)
        .select("visit_id", "patient_id")
        .join(stays, "visit_id")
    )


def filter_open_admissions(events: DataFrame, as_of_date: date) -> DataFrame:
    """Keep non-voided admissions before `as_of_date` that are still open at the start of that day.

    An admission is closed by a strictly later discharge of the same patient. Only each patient's last
    discharge matters, which avoids joining admissions to every discharge.
    """
    events = exclude_voided(events).where(col("encounter_datetime") < lit(as_of_date))
    last_discharges = (
        events.where(is_live(DISCHARGE))
        .groupBy("patient_id")
        .agg(F.max("encounter_datetime").alias("last_out"))
    )
    admissions = join_aggregate(
        events.where(is_live(ADMISSION)), last_discharges, "patient_id"
    )
    return admissions.where("last_out IS NULL OR last_out <= encounter_datetime")
