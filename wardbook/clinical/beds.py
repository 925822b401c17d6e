"""Beds, wards and patient length of stay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wardbook.functions.dates import days_between, timestamp_ntz_literal
from wardbook.period import Period
from wardbook.sources.records import Records


def beds(records: Records) -> DataFrame:
    """Return every bed in `care_location` with its `tags`, using the location's parent as `ward_id`."""
    return records.care_location.selectExpr(
        "parent_location AS ward_id", "inline(beds)"
    )


def with_ward(df: DataFrame, records: Records) -> DataFrame:
    """Add `bed_number` and `ward` for `bed_id`, null where the bed is not listed or has no ward."""
    wards = records.care_location.selectExpr("location_id AS ward_id", "name AS ward")
    bed_lookup = (
        beds(records)
        .join(wards, "ward_id", "left")
        .select("bed_id", "bed_number", "ward")
    )
    return df.join(
        records.broadcast_if_small(bed_lookup, "care_location"), "bed_id", "left"
    )


def bed_stays(records: Records) -> DataFrame:
    """Return the bed stays of all encounters, including voided ones, with the encounter's `patient_id`."""
    return records.encounter.selectExpr("patient_id", "inline(bed_stays)")


def get_bed_spells(records: Records, period: Period, today: date) -> DataFrame:
    """Aggregate bed stays that start in `period` into one spell per patient and start time, with `stay_days`.

    A spell that starts and ends on the same day counts as one day. Otherwise `stay_days` is the sum of the
    nights of its stays, with open stays counted up to `today`.
    """
    nights = days_between(
        "date_started", coalesce("date_stopped", timestamp_ntz_literal(today))
    )
    spells = (
        bed_stays(records)
        .where(period.covers("date_started"))
        .groupBy("patient_id", col("date_started").alias("admitted_at"))
        .agg(
            F.max("date_stopped").alias("discharged_at"),
            F.sum(nights).alias("stay_days"),
        )
    )
    is_day_case = days_between("admitted_at", "discharged_at") == 0
    return spells.withColumn(
        "stay_days", when(is_day_case, 1).otherwise(col("stay_days"))
    )
