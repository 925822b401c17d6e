"""Row-level visit reports: the period listing, the printable register and active patient worklists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wardbook.clinical.details import NO_DETAILS, Details
from wardbook.clinical.patients import IDENTITY_FIELDS, patients
from wardbook.clinical.visits import (
    OUTPATIENT_AND_PHARMACY,
    get_visit_encounters,
    get_live_visits,
)
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.dates import format_date, format_time
from wardbook.functions.entries import attribute_columns
from wardbook.functions.text import concat_with_spaces
from wardbook.jobs import job
from wardbook.operators.crosstab import crosstab_cells, pivot_dynamic_columns
from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.joins import join_aggregate, allow_skew_split, union_by_name
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

REGISTRATION = "REG"
VISIT_DATE_COLUMNS = {"start": "date_started", "stop": "date_stopped"}

DEFAULT_LISTING_OPTIONS = {
    "dated_by": "stop",
    "visit_types": OUTPATIENT_AND_PHARMACY,
    "details": Details(
        patient=(*IDENTITY_FIELDS, "address3", "city_village"),
        patient_attributes={
            "caste": "caste",
            "patient_class": "class",
            "education": "education",
            "occupation": "occupation",
            "primary_contact": "primaryContact",
        },
        visit_attributes=("Visit Status", "Admission Status"),
    ),
}


def list_visits(
    records: Records,
    period: Period,
    *,
    dated_by: str = "start",
    visit_types: Sequence[str] = (),
    details: Details = NO_DETAILS,
) -> DataFrame:
    """Return non-voided visits whose 'start' or 'stop' date, selected by `dated_by`, falls in the period.

    Age is calculated as of the visit's start date.
    """
    visits_df = get_live_visits(
        records, visit_types, started_in=period if dated_by == "start" else None
    )
    listing_df = visits_df.where(period.covers(VISIT_DATE_COLUMNS[dated_by])).select(
        "visit_id",
        "patient_id",
        "visit_type",
        *VISIT_DATE_COLUMNS.values(),
        *attribute_columns(details.visit_attributes),
    )
    return details.arrange(
        details.add_patient(listing_df, records, "patient_id", age_on="date_started")
    )


def build_visit_register(records: Records) -> DataFrame:
    """Return one row per visit and encounter creation date, excluding voided visits, encounters and patients."""
    encounters_df = exclude_voided(records.encounter)
    entry_dates_df = encounters_df.selectExpr(
        "visit_id", "date(date_created) AS entry_date"
    ).distinct()
    registrations_df = (
        filter_by_labels(encounters_df, "encounter_type", [REGISTRATION])
        .groupBy("patient_id")
        .agg(
            format_date(F.min("encounter_datetime"), "dd-MMM-yyyy").alias(
                "registration_date"
            )
        )
    )
    family_name = coalesce("main_name.family_name", lit(""))
    patients_df = exclude_voided(patients(records, ["Child Number"])).select(
        col("person_id").alias("patient_id"),
        col("uuid").alias("person_uuid"),
        "identifier",
        "child_number",
        concat_with_spaces(
            "main_name.given_name", "main_name.middle_name", family_name
        ).alias("full_name"),
        "gender",
    )
    formatted_start = concat_with_spaces(
        format_date("date_started", "EEEE-dd-MMM-yyyy"),
        format_time("date_started", "hh:mm:ss a"),
    )
    visits_df = get_live_visits(records).select(
        "visit_id",
        "patient_id",
        col("uuid").alias("visit_uuid"),
        formatted_start.alias("visit_date"),
    )
    register_df = visits_df.join(entry_dates_df, "visit_id")
    return join_aggregate(
        register_df,
        patients_df.join(registrations_df, "patient_id", "left"),
        "patient_id",
        "inner",
    ).select(
        "visit_uuid",
        "entry_date",
        *patients_df.columns[1:],
        "visit_date",
        "registration_date",
    )


def list_active_patients(records: Records) -> DataFrame:
    """Return non-voided patients with an open visit in three worklists: 'all', 'provider' and 'location'."""
    open_visits_df = get_live_visits(records).where("date_stopped IS NULL")
    visit_columns = ["visit_id", "patient_id", "date_started"]
    visit_providers_df = allow_skew_split(
        get_visit_encounters(
            records, open_visits_df.select(*visit_columns), "providers"
        )
    )
    locations_df = records.broadcast_if_small(
        records.care_location.select("location_id", "name"), "care_location"
    )
    entries_df = union_by_name(
        [
            open_visits_df.selectExpr(
                "'all' AS list_name", "'' AS list_key", *visit_columns
            ),
            visit_providers_df.selectExpr(
                "'provider' AS list_name",
                "explode(providers) AS list_key",
                *visit_columns,
            ).distinct(),
            open_visits_df.join(locations_df, "location_id").selectExpr(
                "'location' AS list_name", "name AS list_key", *visit_columns
            ),
        ]
    )
    group_keys = ["list_name", "list_key", "patient_id"]
    worklists_df = entries_df.groupBy(*group_keys).agg(
        count("*").alias("open_visits"), F.max("date_started").alias("latest_start")
    )
    patients_df = exclude_voided(patients(records)).selectExpr(
        "person_id AS patient_id", "identifier", "patient_name"
    )
    return worklists_df.join(patients_df, "patient_id").select(
        *group_keys, "identifier", "patient_name", "open_visits", "latest_start"
    )


@job
def visit_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the outpatient and pharmacy visits that ended in the period, with patient and visit details."""
    return publish(
        list_visits(
            Records(spark, data_dir), period, **DEFAULT_LISTING_OPTIONS | options
        ),
        output,
    )


@job
def visit_status_crosstab(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write a crosstab of distinct patients in the visit listing by gender and visit status.

    Returns the counts in long format.
    """
    crosstab_options = {
        "details": Details(
            patient=("identifier", "gender"), visit_attributes=("Visit Status",)
        )
    }
    visits_df = list_visits(
        Records(spark, data_dir),
        period,
        **DEFAULT_LISTING_OPTIONS | crosstab_options | options,
    )
    cells_df = materialize(
        crosstab_cells(visits_df, ["gender"], ["visit_status"], ["identifier"])
    )
    publish(
        pivot_dynamic_columns(cells_df, ["gender"], ["visit_status"]).drop("is_total"),
        output,
    )
    return cells_df.selectExpr("gender", "visit_status", "count AS patients")


@job
def visit_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the printable visit register, with one row per visit and data entry date."""
    return publish(build_visit_register(Records(spark, data_dir)), output)


@job
def active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients with an open visit: overall, by provider and by location."""
    return list_active_patients(Records(spark, data_dir))
