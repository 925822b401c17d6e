"""The ministry's monthly morbidity sheet: counts of each reportable diagnosis by day of the month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, last_day, lit

from wardbook.clinical.diagnoses import REPORTABLE_SET
from wardbook.clinical.patients import with_patient
from wardbook.defaults import REPORTING_MONTHS
from wardbook.functions.dates import as_date, truncate_to_month
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.operators.joins import union_by_name
from wardbook.operators.pruning import apply_bloom_filter
from wardbook.operators.reshape import DAY_COLUMNS, pivot_by_day_of_month
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

CHILD_AGE_LIMIT = 5


def build_morbidity_sheets(
    records: Records,
    months: Sequence[Period],
    *,
    diagnoses: Sequence[str] = (),
    corrected: bool = False,
) -> DataFrame:
    """Build a morbidity sheet for each month. Periods that are not exactly one calendar month produce no rows.

    Each sheet has a row per entry in `diagnoses` (the reportable set by default), even with no cases.
    Observations are counted by encounter date. The default matches the legacy report: it includes voided
    rows and all ages, and each month ends at 00:00 on its last day. `corrected` counts only non-voided
    rows for children under five and includes the entire last day.
    """
    month_starts = [month.start for month in months if month.is_calendar_month]
    is_reportable = records.dictionary.is_listed(
        diagnoses, None if diagnoses else REPORTABLE_SET
    )

    diagnosis_obs = records.dictionary.keep(records.obs, "value_coded", is_reportable)
    encounters = records.dated("encounter", Period.spanning(months))
    if corrected:
        diagnosis_obs = exclude_voided(diagnosis_obs)
        encounters = exclude_voided(encounters)
    else:
        encounters = encounters.where(
            col("encounter_datetime") <= last_day(as_date("encounter_datetime"))
        )
    # Observations are dated by their encounter, so only encounter IDs can prune other years before the join.
    diagnosis_obs = apply_bloom_filter(
        diagnosis_obs, "encounter_id", encounters.select("encounter_id")
    )
    labeled_obs = records.dictionary.describe(
        diagnosis_obs, "value_coded", diagnosis="full_name"
    )
    cases = labeled_obs.join(
        encounters.select("encounter_id", as_date("encounter_datetime").alias("day")),
        "encounter_id",
    )
    if corrected:
        cases = with_patient(cases, records, "person_id", ["age"], age_on="day").where(
            col("age") < CHILD_AGE_LIMIT
        )

    zero_counts = records.concept.where(is_reportable).select(
        col("full_name").alias("diagnosis"),
        explode(lit(month_starts).cast("array<date>")).alias("day"),
        lit(0).alias("count"),
    )
    counts = union_by_name(
        [cases.groupBy("diagnosis", "day").count(), zero_counts]
    ).withColumn("month", truncate_to_month("day"))
    sheets = pivot_by_day_of_month(
        counts.where(col("month").isin(month_starts)),
        ["month", "diagnosis"],
        "day",
        "count",
    )
    return sheets.withColumn("total", expr(" + ".join(DAY_COLUMNS)))


@job
def morbidity_by_day(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Period] = REPORTING_MONTHS,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the morbidity sheet of each month, reportable diagnoses by day, in a folder of its own."""
    sheets = build_morbidity_sheets(Records(spark, data_dir), months, **options)
    return publish(sheets, output, partition_by=["month"], order_by=["diagnosis"])


@job
def under_five_morbidity_by_day(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Period] = REPORTING_MONTHS,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the monthly morbidity sheets for children under five only, using non-voided rows and full months."""
    return morbidity_by_day(spark, data_dir, months, output, corrected=True, **options)
