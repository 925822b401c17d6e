"""The vaccination card: all doses, and the highest dose of each vaccine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, floor, lit, when

from wardbook.clinical.forms import aggregate_obs_groups
from wardbook.clinical.observations import Field, ValueKind, latest_values
from wardbook.functions.dates import as_date
from wardbook.jobs import job
from wardbook.operators.ranking import latest_per_key, with_row_number_desc
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize

DOSE_CONCEPT = "Vaccination"
DOSE_FIELDS = {
    "vaccine": Field("Vaccine", ValueKind.ANSWER),
    "sequence_no": Field("Vaccination Sequence"),
    "given_on": Field("Vaccination Date", ValueKind.MOMENT),
    "manufacturer": Field("Vaccine Manufacturer", ValueKind.TEXT),
    "lot_number": Field("Vaccine Lot", ValueKind.TEXT),
    "expires_on": Field("Vaccine Expiry", ValueKind.MOMENT),
}

# Sequence numbers above this threshold are boosters: 11 is the first booster.
BOOSTER_SEQUENCE_THRESHOLD = 10


def get_doses(records: Records) -> DataFrame:
    """Return one row per non-voided vaccination with a non-null vaccine."""
    questions = [field.question for field in DOSE_FIELDS.values()]
    records.dictionary.look_up([DOSE_CONCEPT, *questions])
    sequence_no = floor("sequence_no")
    booster_label = concat(
        lit("Booster "), (sequence_no - BOOSTER_SEQUENCE_THRESHOLD).cast("string")
    )
    primary_label = when(
        sequence_no < BOOSTER_SEQUENCE_THRESHOLD, sequence_no.cast("string")
    )
    dose_label = when(
        sequence_no > BOOSTER_SEQUENCE_THRESHOLD, booster_label
    ).otherwise(primary_label)
    return (
        aggregate_obs_groups(
            records, DOSE_CONCEPT, questions, latest_values(records, DOSE_FIELDS)
        )
        .where("vaccine IS NOT NULL")
        .withColumnRenamed("obs_id", "dose_id")
        .withColumns(
            {
                "sequence_no": sequence_no,
                "dose_label": dose_label,
                "given_on": as_date("given_on"),
                "expires_on": as_date("expires_on"),
            }
        )
    )


def get_highest_doses(records: Records) -> DataFrame:
    """Return the dose with the highest sequence number per patient and vaccine, breaking ties by highest ID."""
    highest_doses = latest_per_key(
        get_doses(records), ["person_id", "vaccine"], ["sequence_no", "dose_id"]
    )
    return highest_doses.select(
        "person_id", "vaccine", "dose_id", "sequence_no", "dose_label", "given_on"
    )


def rank_doses(records: Records) -> DataFrame:
    """Return every dose with its `display_rank` per patient and vaccine, highest sequence number first."""
    doses = materialize(get_doses(records))
    ranked_doses = with_row_number_desc(
        doses, ["person_id", "vaccine"], "sequence_no", "dose_id", "display_rank"
    )
    return ranked_doses.select(
        "dose_id",
        "person_id",
        "vaccine",
        "display_rank",
        "sequence_no",
        "dose_label",
        "given_on",
        "manufacturer",
        "lot_number",
        "expires_on",
    )


@job
def latest_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's highest-numbered dose of each vaccine."""
    return get_highest_doses(Records(spark, data_dir))


@job
def vaccination_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all doses of each vaccine per patient, highest first, with manufacturer, lot and expiry."""
    return rank_doses(Records(spark, data_dir))
