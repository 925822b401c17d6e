"""Patient profiles for the dashboard header."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardbook.clinical.patients import patients
from wardbook.clinical.programs import get_enrollments
from wardbook.defaults import TODAY
from wardbook.functions.columns import Labels, map_columns_to_labels
from wardbook.functions.dates import age_in_years
from wardbook.functions.entries import (
    attribute_value,
    attribute_columns,
    first_live_entry,
)
from wardbook.functions.text import is_filled
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.operators.ranking import latest_per_key
from wardbook.sources.records import Records

PERSON_ATTRIBUTES = {"patient_class": "class", "caste": "caste"}


def _get_identifier_by_type(identifier_type: str) -> Column:
    return first_live_entry(
        "identifiers", lambda entry: entry["identifier_type"] == identifier_type
    )["identifier"]


def build_profiles(
    records: Records,
    *,
    address: Sequence[str] = (
        "address1",
        "address2",
        "city_village",
        "county_district",
    ),
    person_attributes: Labels = PERSON_ATTRIBUTES,
    program_attributes: Labels = ("Doctor", "Stage"),
    identifier_types: Labels = ("National ID",),
    identifier_attribute: str = "ID_Number",
    today: date = TODAY,
) -> DataFrame:
    """Return one profile row per non-voided person.

    The preferred identifier is the latest enrollment's program number, falling back to the patient identifier.
    """
    latest_enrollment = latest_per_key(
        get_enrollments(records),
        ["patient_id"],
        ["date_enrolled", "patient_program_id"],
    )
    enrollment_attributes = latest_enrollment.select(
        col("patient_id").alias("person_id"),
        attribute_value(identifier_attribute).alias("program_number"),
        *attribute_columns(program_attributes),
    )
    preferred_identifier = when(
        is_filled("program_number"), col("program_number")
    ).otherwise(col("identifier"))
    return (
        exclude_voided(patients(records, person_attributes))
        .join(enrollment_attributes, "person_id", "left")
        .select(
            "person_id",
            preferred_identifier.alias("preferred_identifier"),
            *[
                _get_identifier_by_type(identifier_type).alias(column)
                for column, identifier_type in map_columns_to_labels(
                    identifier_types
                ).items()
            ],
            "patient_name",
            "gender",
            age_in_years("birthdate", lit(today)).alias("age"),
            *address,
            *map_columns_to_labels(person_attributes),
            *map_columns_to_labels(program_attributes),
        )
    )


@job
def patient_profiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each patient's name, age, address, identifiers, and person and program attributes."""
    return build_profiles(Records(spark, data_dir), **options)
