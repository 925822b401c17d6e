"""Bed occupancy and length-of-stay reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    trunc,
    when,
)

from wardbook.clinical.beds import get_bed_spells, bed_stays, beds
from wardbook.clinical.patients import NATIONALITY_ATTRIBUTE, patients
from wardbook.clinical.visits import INPATIENT, get_live_visits
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.dates import as_date, days_between
from wardbook.functions.labels import percentage
from wardbook.jobs import job
from wardbook.operators.intervals import compute_daily_totals
from wardbook.operators.joins import cross_join_totals, union_by_name
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

GRAINS = ("day", "week", "month", "quarter", "year")

# Default nationality code for patients without a non-resident category.
RESIDENT = "B"

_IS_REGISTERED = "size(names) > 0 AND size(identifiers) > 0"


def list_spells(records: Records, period: Period, *, today: date = TODAY) -> DataFrame:
    """Return bed spells that started in the period, for patients with a name and an identifier."""
    registered_patients = patients(
        records, {"nationality": NATIONALITY_ATTRIBUTE}
    ).where(_IS_REGISTERED)
    patient_details = registered_patients.select(
        col("person_id").alias("patient_id"),
        "identifier",
        "patient_name",
        floor(days_between("birthdate", lit(today)) / 365).cast("int").alias("age"),
        "gender",
        coalesce("nationality", lit(RESIDENT)).alias("nationality"),
        "address1",
    )
    return get_bed_spells(records, period, today).join(patient_details, "patient_id")


def occupancy_of_period(
    records: Records, period: Period, *, today: date = TODAY, corrected: bool = False
) -> DataFrame:
    """Compute occupied bed days as a percentage of available bed days.

    The default matches the legacy report: it uses the full length of spells that started in the period
    and undercounts the period by one day. `corrected` uses the days of every stay that fall within the
    period, and the full period length.
    """
    if corrected:
        spells = _compute_stay_days(records, period, today)
        period_days = period.days
    else:
        spells = get_bed_spells(records, period, today)
        period_days = max(period.days - 1, 1)
    registered_patients = records.person.where(_IS_REGISTERED).selectExpr(
        "person_id AS patient_id"
    )
    occupied_days = spells.join(registered_patients, "patient_id", "left_semi").agg(
        F.sum("stay_days").alias("stay_days")
    )
    capacity = beds(records).agg(
        count("*").alias("beds"), lit(period_days).alias("period_days")
    )
    rate = percentage("stay_days", col("beds") * period_days)
    return cross_join_totals(occupied_days, capacity).withColumn("occupancy_rate", rate)


def _compute_stay_days(records: Records, period: Period, today: date) -> DataFrame:
    """Compute `stay_days` within the period for each deduplicated spell. A same-day stay counts as one day."""
    grouped_stays = (
        bed_stays(records)
        .where("date_started IS NOT NULL")
        .groupBy("patient_id", "date_started")
    )
    spells = grouped_stays.agg(
        F.max(coalesce(as_date("date_stopped"), lit(today))).alias("left_on")
    )
    start_date = as_date("date_started")
    end_exclusive = when(
        col("left_on") == start_date, date_add(start_date, 1)
    ).otherwise(col("left_on"))
    overlap_days = datediff(
        least(end_exclusive, period.day_after), greatest(start_date, period.first_day)
    )
    return spells.select("patient_id", overlap_days.alias("stay_days")).where(
        "stay_days > 0"
    )


def occupancy_over_time(
    records: Records,
    *,
    grain: str = "month",
    visit_type: str = INPATIENT,
    lost_tag: str = "Lost",
    earlier_beds: int = 53,
    earlier_until: date = date(2019, 11, 1),
    today: date = TODAY,
    corrected: bool = False,
) -> DataFrame:
    """Compute inpatient days, bed days and occupancy rate at the given `grain` over the full history.

    Visit and tag date ranges are end-exclusive. Capacity is `earlier_beds` through `earlier_until`, and
    the current bed count afterwards. The default matches the legacy report: bed days start at the first
    lost bed, and dates before the first admission are ignored. `corrected` counts bed days for every
    date and includes every tag with a valid start date.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    visits = _to_date_ranges(
        get_live_visits(records, [visit_type]), "date_started", today
    )
    bed_tags = beds(records).selectExpr("inline(tags)")
    tags = _to_date_ranges(
        bed_tags.where(col("name") == lost_tag), "date_created", today
    )
    if corrected:
        visits = visits.where("begins <= ends")
        tags = tags.where("begins <= ends")

    min_date, max_date = visits.agg(F.min("begins"), F.max("ends")).first()
    has_history = min_date is not None and min_date <= max_date
    history = Period(min_date, max_date) if has_history else Period(today, today)

    deltas = union_by_name(
        [
            visits.selectExpr("stack(2, begins, 1, ends, -1) AS (day, inpatients)"),
            tags.selectExpr(
                "stack(2, begins, 1, 1, ends, -1, 0) AS (day, lost_beds, ever_lost)"
            ),
        ]
    )
    if not corrected:
        deltas = deltas.where(history.covers("day"))
    daily_totals = compute_daily_totals(
        deltas, history, running=["inpatients", "lost_beds", "ever_lost"]
    ).where(lit(has_history))

    bed_count = beds(records).agg(count("*")).scalar()
    capacity = when(col("day") <= lit(earlier_until), earlier_beds).otherwise(bed_count)
    in_service = when(
        lit(corrected) | (col("ever_lost") > 0), capacity - col("lost_beds")
    )
    return (
        daily_totals.withColumn("in_service", in_service)
        .groupBy((col("day") if grain == "day" else trunc("day", grain)).alias(grain))
        .agg(
            F.sum("inpatients").alias("inpatient_days"),
            F.sum("in_service").alias("bed_days"),
        )
        .withColumn("occupancy_rate", percentage("inpatient_days", "bed_days"))
    )


def _to_date_ranges(df: DataFrame, start_column: str, today: date) -> DataFrame:
    return df.select(
        as_date(start_column).alias("begins"),
        coalesce(as_date("date_stopped"), lit(today)).alias("ends"),
    )


@job
def length_of_stay(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write bed spells started in a period with patient details and length of stay, sorted by admission time."""
    spells = list_spells(Records(spark, data_dir), period, **options)
    return publish(spells, output, order_by=["admitted_at", "patient_id"])


@job
def bed_occupancy_rate(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the facility's bed occupancy rate for a period, computed from bed stays."""
    return publish(
        occupancy_of_period(Records(spark, data_dir), period, **options), output
    )


@job
def bed_occupancy_series(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the bed occupancy time series in chronological order (monthly by default)."""
    series = occupancy_over_time(Records(spark, data_dir), **options)
    return publish(series, output, order_by=series.columns[:1])
