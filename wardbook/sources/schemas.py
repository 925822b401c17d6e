"""The declared schema of every input table.

Timestamps are local time without a time zone, except appointment timestamps, which are UTC. Arrays are in
insertion order. A row or array element is *live* unless its own `voided` flag is set.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "person": """
        person_id bigint, uuid string, gender string, birthdate date, dead boolean,
        death_date timestamp_ntz, date_created timestamp_ntz, voided boolean,
        names array<struct<
            given_name string, middle_name string, family_name string, preferred boolean, voided boolean>>,
        identifiers array<struct<
            identifier string, identifier_type string, preferred boolean, voided boolean>>,
        addresses array<struct<
            address1 string, address2 string, address3 string, city_village string, county_district string,
            postal_code string, preferred boolean, voided boolean>>,
        attributes array<struct<name string, format string, value string, voided boolean>>,
        conditions array<struct<name string, status string, onset_date date>>""",
    "visit": """
        visit_id bigint, uuid string, patient_id bigint, visit_type string, date_started timestamp_ntz,
        date_stopped timestamp_ntz, location_id bigint, voided boolean,
        attributes array<struct<name string, value string, voided boolean>>""",
    "encounter": """
        encounter_id bigint, visit_id bigint, patient_id bigint, encounter_type string,
        encounter_datetime timestamp_ntz, date_created timestamp_ntz, location_id bigint, episode_id bigint,
        voided boolean, date_voided timestamp_ntz, void_reason string, providers array<string>,
        bed_stays array<struct<bed_id bigint, date_started timestamp_ntz, date_stopped timestamp_ntz>>""",
    "obs": """
        obs_id bigint, person_id bigint, encounter_id bigint, concept_id bigint, obs_group_id bigint,
        obs_datetime timestamp_ntz, date_created timestamp_ntz, value_coded bigint, value_numeric double,
        value_text string, value_datetime timestamp_ntz, voided boolean, date_voided timestamp_ntz,
        order_id bigint, form_name string""",
    "clinical_orders": """
        order_id bigint, uuid string, patient_id bigint, encounter_id bigint, concept_id bigint,
        order_type string, order_action string, previous_order_id bigint, date_created timestamp_ntz,
        voided boolean,
        drug struct<
            name string, form string, dose double, dose_units string, route string, frequency string,
            doses_per_day double, duration_unit string, instructions string, start_date date, end_date date,
            date_stopped date>""",
    "patient_program": """
        patient_program_id bigint, patient_id bigint, program string, episode_id bigint,
        date_enrolled timestamp_ntz, date_completed timestamp_ntz, voided boolean,
        states array<struct<state string, start_date date, end_date date, voided boolean>>,
        attributes array<struct<name string, value string, voided boolean>>""",
    "lab_result": """
        result_id bigint, order_id bigint, patient_id bigint, visit_id bigint, concept_id bigint,
        accession_id bigint, accession_time timestamp_ntz, result_type string, value string,
        abnormal boolean, referred_out boolean, lastupdated timestamp_ntz""",
    "billing_document": "document_id bigint, kind string, fetched_at timestamp_ntz, body string",
    "appointment": """
        uuid string, patient_id bigint, start_utc timestamp_ntz, end_utc timestamp_ntz, kind string,
        status string, video_link string""",
    "concept": """
        concept_id bigint, full_name string, short_name string, class_name string, datatype string,
        retired boolean, member_of array<string>,
        lab_test struct<section string, is_active string, result_types array<string>>""",
    "care_location": """
        location_id bigint, name string, parent_location bigint, tags array<string>,
        beds array<struct<
            bed_id bigint, bed_number string,
            tags array<struct<name string, date_created timestamp_ntz, date_stopped timestamp_ntz>>>>""",
    "growth_reference": """
        gender string, age double, p3 double, p15 double, p50 double, p85 double, p97 double""",
}

# Non-nullable scalar columns. A row's array columns are also never null.
REQUIRED_COLUMNS = {
    "person": "person_id uuid dead date_created voided".split(),
    "visit": "visit_id uuid patient_id visit_type date_started voided".split(),
    "encounter": "encounter_id patient_id encounter_type encounter_datetime date_created voided".split(),
    "obs": "obs_id person_id concept_id obs_datetime date_created voided".split(),
    "clinical_orders": (
        "order_id uuid patient_id encounter_id concept_id order_type order_action date_created voided".split()
    ),
    "patient_program": "patient_program_id patient_id program voided".split(),
    "lab_result": "result_id patient_id concept_id accession_id accession_time lastupdated".split(),
    "billing_document": "document_id kind fetched_at".split(),
    "appointment": "uuid patient_id start_utc end_utc kind status".split(),
    "concept": "concept_id full_name class_name datatype retired".split(),
    "care_location": "location_id name".split(),
}


class SchemaError(ValueError):
    """Raised when an input does not have the declared columns or values."""


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` if a column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in get_schema(table):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
