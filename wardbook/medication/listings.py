"""Prescription-level listings for a reporting period and for currently active regimens."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.clinical.details import Details
from wardbook.clinical.orders import get_prescriptions, is_active_during, is_active_on
from wardbook.clinical.patients import IDENTITY_FIELDS
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.jobs import job
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish


def list_prescriptions(
    records: Records,
    period: Period,
    *,
    details: Details = Details(patient=IDENTITY_FIELDS),
) -> DataFrame:
    """Return the prescriptions that are active on any day of the period.

    Dates are not clipped to the period. Patient age is calculated at the prescription's start date.
    """
    active_prescriptions = get_prescriptions(records).where(is_active_during(period))
    return details.arrange(
        details.add_patient(
            active_prescriptions, records, "patient_id", age_on="start_date"
        ),
        ["order_id", "patient_id"],
        details.patient_columns,
        [
            "drug_name",
            "dose",
            "dose_units",
            "route",
            "frequency",
            "start_date",
            "last_day",
        ],
    )


def list_regimens(
    records: Records,
    *,
    drugs: Sequence[str] = (),
    drug_set: str | None = None,
    active_only: bool = True,
    today: date = TODAY,
) -> DataFrame:
    """Return prescriptions for `drugs` and for the members of `drug_set`.

    If `active_only` is set, keep only those active on `today`.
    """
    prescriptions = get_prescriptions(records, drugs, drug_set)
    if active_only:
        prescriptions = prescriptions.where(is_active_on(today))
    return prescriptions.select(
        "order_id",
        "patient_id",
        "drug_name",
        "dose",
        "dose_units",
        "frequency",
        "start_date",
        "last_day",
    )


@job
def drug_order_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the prescriptions that overlap a period, with patient, dose, frequency and dates."""
    return publish(
        list_prescriptions(Records(spark, data_dir), period, **options), output
    )


@job
def active_drug_regimens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List each patient's active prescriptions for the given drugs, defaulting to the "All Other Drugs" set."""
    default_options = {} if options.get("drugs") else {"drug_set": "All Other Drugs"}
    return list_regimens(Records(spark, data_dir), **default_options | options)
