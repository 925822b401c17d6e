"""Queries over the append-only order log, where a later row revises or cancels the order it references."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.joins import join_aggregate
from wardbook.period import Period
from wardbook.sources.records import Records

DRUG_ORDER = "Drug Order"
LAB_ORDER = "Lab Order"
RADIOLOGY_ORDER = "Radiology Order"
ULTRASOUND_ORDER = "USG Order"

IS_CANCELLATION = "order_action = 'DISCONTINUE'"


def get_uncancelled_orders(
    records: Records,
    order_types: Collection[str],
    created_in: Period | None = None,
    *,
    cancellations_too: bool = False,
) -> DataFrame:
    """Return non-voided orders that were never cancelled. Voided and out-of-period cancellations still count."""
    orders = filter_by_labels(
        exclude_voided(records.dated("clinical_orders", created_in)),
        "order_type",
        order_types,
    )
    if not cancellations_too:
        orders = orders.where(f"NOT {IS_CANCELLATION}")
    cancelled_ids = (
        records.clinical_orders.where(IS_CANCELLATION)
        .selectExpr("previous_order_id AS order_id")
        .distinct()
    )
    return join_aggregate(orders, cancelled_ids, "order_id", "left_anti")


def get_prescriptions(
    records: Records, drugs: Sequence[str] = (), drug_set: str | None = None
) -> DataFrame:
    """Return flattened, non-voided drug orders active on at least one day. `last_day` is null if open-ended.

    If `drugs` or `drug_set` is given, keep only orders for those concepts and that set's members.
    """
    orders = filter_by_labels(
        exclude_voided(records.clinical_orders), "order_type", [DRUG_ORDER]
    ).where(f"NOT {IS_CANCELLATION}")
    if drugs or drug_set:
        orders = records.dictionary.keep(
            orders, "concept_id", records.dictionary.is_listed(drugs, drug_set)
        )
    drug_fields = (
        "dose",
        "dose_units",
        "route",
        "frequency",
        "start_date",
        "date_stopped",
    )
    return orders.selectExpr(
        "order_id",
        "patient_id",
        "encounter_id",
        "concept_id",
        "drug.name AS drug_name",
        *[f"drug.{field}" for field in drug_fields],
        "least(drug.end_date, drug.date_stopped) AS last_day",
    ).where("start_date <= coalesce(last_day, start_date)")


def is_active_during(period: Period) -> Column:
    """Check whether a prescription's date range overlaps the period."""
    return period.overlaps("start_date", "last_day")


def is_active_on(day: date) -> Column:
    """Check whether a prescription is active on `day`. Its start and end dates are inclusive."""
    return is_active_during(Period(day, day))
