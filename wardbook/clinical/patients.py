"""Patient demographics, flattened to one row per patient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardbook.functions.columns import ColumnLike, Labels, map_columns_to_labels
from wardbook.functions.dates import age_in_years
from wardbook.functions.entries import attribute_entry, preferred_entry
from wardbook.sources.records import Records

ADDRESS_FIELDS = (
    "address1",
    "address2",
    "address3",
    "city_village",
    "county_district",
    "postal_code",
)
IDENTITY_FIELDS = ("identifier", "patient_name", "gender", "age")

# The person attribute that holds a non-resident's category.
NATIONALITY_ATTRIBUTE = "NonResidentialBhutaneseType"


def patients(records: Records, attributes: Labels = ()) -> DataFrame:
    """Every person, voided or not, with `identifier`, `patient_name`, the address fields and attributes.

    These come from the person's main entries, which are there too as `main_name` and `main_identifier`.
    """
    source_columns = {
        "main_name": "names",
        "main_identifier": "identifiers",
        "main_address": "addresses",
    }
    persons = records.person.withColumns(
        {column: preferred_entry(entries) for column, entries in source_columns.items()}
    )
    df = persons.selectExpr(
        "*",
        "main_identifier.identifier",
        "main_name.given_name || ' ' || coalesce(main_name.family_name, '') AS patient_name",
        *[f"main_address.{field}" for field in ADDRESS_FIELDS],
    )
    for column, attribute_name in map_columns_to_labels(attributes).items():
        df = _with_attribute(df, records, column, attribute_name)
    return df


def _with_attribute(
    persons: DataFrame, records: Records, column: str, attribute_name: str
) -> DataFrame:
    """Add an attribute column, resolving coded values (concept ID strings) to names, or null if invalid."""
    # Check the regex first because a failed cast incurs exception overhead, even in `try_cast`.
    is_concept_id = (
        r"entry.format = 'Concept' AND entry.value RLIKE r'\A(0|-?[1-9][0-9]*)\z'"
    )
    concept_id = expr(f"if({is_concept_id}, try_cast(entry.value AS bigint), NULL)")
    with_concept_id = persons.withColumn(
        "entry", attribute_entry(attribute_name)
    ).withColumn("code", concept_id)
    with_concept_name = records.dictionary.describe(
        with_concept_id, "code", code_name="full_name"
    )
    display_value = expr("if(entry.format = 'Concept', code_name, entry.value)")
    return with_concept_name.withColumn(column, display_value).drop(
        "entry", "code", "code_name"
    )


def with_patient(
    df: DataFrame,
    records: Records,
    join_key: str,
    fields: Sequence[str] = (),
    attributes: Labels = (),
    *,
    age_on: ColumnLike | None = None,
) -> DataFrame:
    """Left join columns from `patients`, null for unknown patients. The 'age' field is computed as of `age_on`.

    Join last or aggregate by patient first to avoid skew from patients with many rows.
    """
    requested_columns = [*fields, *map_columns_to_labels(attributes)]
    if not requested_columns:
        return df
    source_columns = dict.fromkeys(
        "birthdate" if column == "age" else column for column in requested_columns
    )
    persons = (
        records.person
        if source_columns.keys() <= set(records.person.columns)
        else patients(records, attributes)
    )
    joined = df.join(
        persons.select(col("person_id").alias(join_key), *source_columns),
        join_key,
        "left",
    )
    if "age" in fields:
        joined = joined.withColumn("age", age_in_years("birthdate", age_on))
    return joined.select(*df.columns, *requested_columns)
