"""Patient registration listing for a reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.clinical.details import Details
from wardbook.clinical.patients import patients
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.dates import age_in_years, as_date
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

DEMOGRAPHICS = Details(
    patient=(
        "identifier",
        "patient_name",
        "gender",
        "birthdate",
        "age",
        "city_village",
        "county_district",
    )
)


def list_registrations(
    records: Records, period: Period, *, details: Details = DEMOGRAPHICS
) -> DataFrame:
    """Return non-voided patients registered in the period, with their age at registration.

    Deceased patients are included.
    """
    registered_df = exclude_voided(patients(records, details.patient_attributes)).where(
        period.covers("date_created")
    )
    listing_df = registered_df.withColumns(
        {
            "registered_on": as_date("date_created"),
            "age": age_in_years("birthdate", "date_created"),
        }
    )
    return details.arrange(
        listing_df, ["person_id", "registered_on"], details.patient_columns
    )


@job
def registered_patients(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the demographics of patients registered in the period."""
    return publish(
        list_registrations(Records(spark, data_dir), period, **options), output
    )
