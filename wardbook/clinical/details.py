"""Optional column groups and encounter filters shared by all listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, lit

from wardbook.clinical.patients import with_patient
from wardbook.clinical.programs import get_enrolled_patients
from wardbook.clinical.visits import get_live_visits
from wardbook.functions.columns import (
    ColumnLike,
    Labels,
    as_list,
    map_columns_to_labels,
)
from wardbook.functions.entries import attribute_columns
from wardbook.operators.filters import exclude_voided
from wardbook.operators.joins import join_aggregate
from wardbook.sources.records import Records


@dataclass(frozen=True)
class Details:
    """Optional columns for a listing. A table is joined only if one of its columns is requested.

    `patient` accepts identifier, patient_name, gender, birthdate, age and address fields. `visit` accepts
    visit_id, visit_type, date_started and date_stopped. `exclude` lists columns to drop from the result.
    """

    patient: Sequence[str] = ()
    patient_attributes: Labels = ()
    visit: Sequence[str] = ()
    visit_attributes: Labels = ()
    providers: bool = False
    exclude: Sequence[str] = ()

    @property
    def patient_columns(self) -> list[str]:
        return [*self.patient, *map_columns_to_labels(self.patient_attributes)]

    @property
    def visit_columns(self) -> list[str]:
        return [*self.visit, *map_columns_to_labels(self.visit_attributes)]

    @property
    def provider_columns(self) -> list[str]:
        return ["providers"] if self.providers else []

    def add_patient(
        self, df: DataFrame, records: Records, join_key: str, age_on: ColumnLike
    ) -> DataFrame:
        return with_patient(
            df, records, join_key, self.patient, self.patient_attributes, age_on=age_on
        )

    def arrange(self, df: DataFrame, *column_groups: Sequence[str]) -> DataFrame:
        """Select the column groups in order (default: all columns), skipping duplicate and excluded columns."""
        columns = dict.fromkeys(
            column for group in column_groups or [df.columns] for column in group
        )
        return df.select(*[column for column in columns if column not in self.exclude])


@dataclass(frozen=True)
class EncounterFilter:
    """Filters records by visit type, location and program. An empty list disables that filter.

    `visit_types` requires a non-voided encounter in a non-voided visit of a listed type. `location_tags`
    requires the encounter's location to have a listed tag. `programs` requires the patient to have been
    enrolled in a listed program.
    """

    visit_types: Sequence[str] = ()
    location_tags: Sequence[str] = ()
    programs: Sequence[str] = ()

    @property
    def needs_encounter(self) -> bool:
        return bool(self.visit_types or self.location_tags)

    def keep_enrolled(
        self, df: DataFrame, records: Records, join_key: str
    ) -> DataFrame:
        if not self.programs:
            return df
        return join_aggregate(
            df,
            get_enrolled_patients(records, self.programs).toDF(join_key),
            join_key,
            "left_semi",
        )


NO_DETAILS = Details()
NO_ENCOUNTER_FILTER = EncounterFilter()


def get_encounter_details(
    encounters: DataFrame,
    records: Records,
    details: Details,
    encounter_filter: EncounterFilter,
    *columns: str,
) -> DataFrame:
    """Return `encounter_id`, `columns`, and provider and visit details for encounters matching the filter."""
    if encounter_filter.location_tags:
        tagged_locations = records.care_location.where(
            arrays_overlap("tags", lit(as_list(encounter_filter.location_tags)))
        )
        encounters = encounters.join(
            records.broadcast_if_small(tagged_locations, "care_location"),
            "location_id",
            "left_semi",
        )
    if encounter_filter.visit_types:
        encounters = exclude_voided(encounters)
    encounter_columns = ["encounter_id", *columns, *details.provider_columns]
    if not (encounter_filter.visit_types or details.visit_columns):
        return encounters.select(*encounter_columns)

    visits = (
        get_live_visits(records, encounter_filter.visit_types)
        if encounter_filter.visit_types
        else records.visit
    )
    visit_details = visits.select(
        *dict.fromkeys(["visit_id", *details.visit]),
        *attribute_columns(details.visit_attributes),
    )
    joined = encounters.select(*dict.fromkeys([*encounter_columns, "visit_id"])).join(
        visit_details, "visit_id", "inner" if encounter_filter.visit_types else "left"
    )
    return joined.select(*dict.fromkeys([*encounter_columns, *details.visit_columns]))


def with_encounter_details(
    df: DataFrame,
    records: Records,
    details: Details,
    encounter_filter: EncounterFilter,
    patient_key: str,
) -> DataFrame:
    """Apply the filter to observations or orders and add their encounter's provider and visit details."""
    df = encounter_filter.keep_enrolled(df, records, patient_key)
    if not (
        encounter_filter.needs_encounter or details.providers or details.visit_columns
    ):
        return df
    encounters = get_encounter_details(
        records.encounter, records, details, encounter_filter
    )
    return df.join(
        encounters,
        "encounter_id",
        "inner" if encounter_filter.needs_encounter else "left",
    )
