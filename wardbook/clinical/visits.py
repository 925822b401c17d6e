"""Visits and the encounters that link observations and orders to them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.ranking import top_n_per_key
from wardbook.period import Period
from wardbook.sources.records import Records

INPATIENT = "IPD"
OUTPATIENT = "OPD"
EMERGENCY = "Emergency"
INPATIENT_AND_OUTPATIENT = (INPATIENT, OUTPATIENT)
OUTPATIENT_AND_PHARMACY = (OUTPATIENT, "PHARMACY VISIT")


def get_live_visits(
    records: Records,
    visit_types: Collection[str] = (),
    started_in: Period | None = None,
) -> DataFrame:
    """Return non-voided visits of the given types, or of all types if none are given."""
    return filter_by_labels(
        exclude_voided(records.dated("visit", started_in)), "visit_type", visit_types
    )


def get_recent_visits(records: Records, limit: int) -> DataFrame:
    """Return each patient's latest `limit` non-voided visits, with `rank` 1 for the most recent."""
    return top_n_per_key(
        get_live_visits(records),
        ["patient_id"],
        [desc("date_started"), desc("visit_id")],
        limit,
    )


def get_visit_encounters(
    records: Records, visits: DataFrame, *columns: str, voided_too: bool = False
) -> DataFrame:
    """Join `visits` to their encounters (non-voided by default), adding `encounter_id` and `columns`."""
    encounters = records.encounter if voided_too else exclude_voided(records.encounter)
    return encounters.select("encounter_id", "visit_id", *columns).join(
        visits, "visit_id"
    )


def join_to_visits(
    facts: DataFrame, records: Records, visits: DataFrame, *, voided_too: bool = False
) -> DataFrame:
    """Inner join observations or orders to `visits` through their encounters (non-voided by default)."""
    return facts.join(
        get_visit_encounters(records, visits, voided_too=voided_too), "encounter_id"
    )
