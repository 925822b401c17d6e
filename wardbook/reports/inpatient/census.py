"""Inpatient census reports: period and daily census, open admissions, and discharge times."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, struct

from wardbook.clinical.admissions import (
    ADMISSION,
    DISCHARGE,
    REFERRED_IN,
    REFERRED_OUT,
    UNDO_DISCHARGE,
    get_admission_events,
    filter_open_admissions,
    is_counted_discharge,
    is_live,
    is_undone_discharge,
)
from wardbook.clinical.beds import with_ward
from wardbook.clinical.observations import observations
from wardbook.clinical.visits import get_live_visits
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.columns import explode_matching_cases
from wardbook.functions.dates import as_date, time_of_day
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.intervals import compute_daily_totals
from wardbook.operators.joins import join_aggregate, cross_join_totals, union_by_name
from wardbook.operators.ranking import latest_per_key
from wardbook.period import Period
from wardbook.sources.filed_table import FiledTable, partition_by_year
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize, resolve_output_dir
from wardbook.sources.sinks import publish

_CLOSING_TOTAL_EXPR = "previous + admission - discharge AS total"
_MOVEMENT_COLUMNS = (
    "patient_id",
    "encounter_type",
    "encounter_datetime",
    "voided",
    "date_voided",
    "void_reason",
)


def count_ward_movements(
    admission_events: DataFrame, records: Records, period: Period
) -> DataFrame:
    """Return one row with the period's `admission`, `discharge`, `refer_in`, `refer_out` and `death` counts.

    An undone discharge counts as a discharge at its encounter time and as an admission at its void time.
    Referrals and deaths count only for patients who have been inpatients at some point.
    """
    undone_in_period = is_undone_discharge() & period.covers("date_voided")
    in_period = period.covers("encounter_datetime")
    movements = admission_events.select(
        "patient_id",
        is_live(ADMISSION).alias("was_admitted"),
        (~col("voided")).alias("was_inpatient"),
        ((is_live(ADMISSION) & in_period) | undone_in_period).alias("admission"),
        (is_counted_discharge() & in_period).alias("discharge"),
    )
    referrals = observations(records, [REFERRED_IN, REFERRED_OUT], period).select(
        col("person_id").alias("patient_id"),
        records.dictionary.asks(REFERRED_IN).alias("refer_in"),
        records.dictionary.asks(REFERRED_OUT).alias("refer_out"),
    )
    deaths = records.person.where(period.covers("death_date")).selectExpr(
        "person_id AS patient_id", "dead AS death"
    )

    events = union_by_name([movements, referrals, deaths])
    patient_counts = events.groupBy("patient_id").agg(
        *[count_if(event).alias(event) for event in events.columns[1:]]
    )
    return patient_counts.selectExpr(
        "sum(admission) AS admission",
        "sum(discharge) AS discharge",
        "sum(refer_in) FILTER (WHERE was_admitted > 0) AS refer_in",
        "sum(refer_out) FILTER (WHERE was_inpatient > 0) AS refer_out",
        "sum(death) FILTER (WHERE was_inpatient > 0) AS death",
    ).fillna(0)


def take_census(records: Records, period: Period) -> DataFrame:
    """Return the period's carried-over admissions, movement counts and closing total."""
    admission_events = materialize(
        get_admission_events(records).select(*_MOVEMENT_COLUMNS)
    )
    opening_count = filter_open_admissions(admission_events, period.start).agg(
        count("*").alias("previous")
    )
    census = cross_join_totals(
        opening_count, count_ward_movements(admission_events, records, period)
    )
    return census.selectExpr(
        "previous",
        "admission",
        "refer_in",
        "discharge",
        "refer_out",
        "death",
        _CLOSING_TOTAL_EXPR,
    )


def compute_daily_census(records: Records, period: Period) -> DataFrame:
    """Compute the census for each day of the period, using running sums instead of one query per day."""
    following_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = _aggregate_by_patient_day(records).withColumn(
        "closed_on", F.min("exit_day").over(following_days_window)
    )
    # An overnight admission is in the opening count from the next day through the patient's next discharge day.
    deltas = intervals.selectExpr("""stack(3,
            day,           0L,         admission, discharge,
            day + 1,       overnight,  0L,        0L,
            closed_on + 1, -overnight, 0L,        0L
        ) AS (day, previous, admission, discharge)""")
    daily_totals = compute_daily_totals(
        deltas, period, running=["previous"], daily=["admission", "discharge"]
    )
    return daily_totals.selectExpr(
        "day AS census_date", "previous", "admission", "discharge", _CLOSING_TOTAL_EXPR
    )


def _aggregate_by_patient_day(records: Records) -> DataFrame:
    """Aggregate admission events to one row per patient and `day`, to bound per-patient window partitions.

    `overnight` counts admissions with no later discharge on the same day. `exit_day` is set if the
    day has a non-voided discharge.
    """
    recorded_event = struct(
        col("encounter_datetime").alias("at"),
        is_live(ADMISSION).alias("admission"),
        is_counted_discharge().alias("discharge"),
        (~col("voided")).alias("is_live"),
    )
    reversal_event = expr(
        "struct(date_voided AS at, true AS admission, false AS discharge, false AS is_live)"
    )
    movements = explode_matching_cases(
        [(lit(True), recorded_event), (is_undone_discharge(), reversal_event)]
    )
    timestamp_counts = (
        get_admission_events(records)
        .withColumn("move", movements)
        .groupBy("patient_id", as_date("move.at").alias("day"), "move.at")
        .agg(
            count_if("move.admission").alias("admission"),
            count_if("move.discharge").alias("discharge"),
            expr("count_if(move.admission AND move.is_live) AS opens"),
            expr("bool_or(move.discharge AND move.is_live) AS closes"),
        )
    )
    last_discharge_at = F.max(expr("if(closes, at, NULL)")).over(
        Window.partitionBy("patient_id", "day")
    )
    return (
        timestamp_counts.withColumn("last_out", last_discharge_at)
        .groupBy("patient_id", "day")
        .agg(
            F.sum("admission").alias("admission"),
            F.sum("discharge").alias("discharge"),
            expr("sum(if(last_out > at, 0, opens)) AS overnight"),
            as_date(F.max("last_out")).alias("exit_day"),
        )
    )


def census_table(spark: SparkSession, path: str) -> FiledTable:
    """Return the daily census table, partitioned by year."""
    schema = "census_date date, previous bigint, admission bigint, discharge bigint, total bigint"
    return FiledTable(spark, path, schema, partition_by_year("census_date"))


def list_open_admissions(records: Records, today: date) -> DataFrame:
    """Return admissions still open at the start of `today`, each with its visit's latest open bed stay."""
    open_stays = (
        exclude_voided(records.encounter)
        .where(col("encounter_datetime") < lit(today))
        .selectExpr("visit_id", "inline(bed_stays)")
        .where("date_stopped IS NULL")
    )
    current_beds = latest_per_key(
        open_stays, ["visit_id"], ["date_started", "bed_id"]
    ).select("visit_id", "bed_id")
    admissions = with_ward(
        join_aggregate(
            filter_open_admissions(get_admission_events(records), today),
            current_beds,
            "visit_id",
        ),
        records,
    )
    return admissions.selectExpr(
        "encounter_id",
        "patient_id",
        "visit_id",
        "encounter_datetime AS admitted_at",
        "bed_number",
        "ward",
    )


def count_discharges_by_time(
    records: Records,
    period: Period,
    *,
    cutoff: time = time(11),
    corrected: bool = False,
) -> DataFrame:
    """Count discharges, including undone ones, before and after the cutoff for vacating beds.

    A discharge exactly at the cutoff is excluded from both counts; `corrected` counts it as after.
    """
    encounters = exclude_voided(
        records.dated("encounter", period), keep_reasons=[UNDO_DISCHARGE]
    )
    discharges = filter_by_labels(encounters, "encounter_type", [DISCHARGE]).join(
        get_live_visits(records), "visit_id", "left_semi"
    )
    discharge_time = time_of_day("encounter_datetime")
    cutoff_time = expr(f"INTERVAL '{cutoff.isoformat()}' HOUR TO SECOND")
    return discharges.agg(
        count_if(discharge_time < cutoff_time).alias("before_cutoff"),
        count_if(
            discharge_time >= cutoff_time if corrected else discharge_time > cutoff_time
        ).alias("after_cutoff"),
    )


@job
def daily_census(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write the ward census for a period: opening count, admissions, referrals, discharges and deaths."""
    return publish(take_census(Records(spark, data_dir), period), output)


@job
def census_by_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Upsert the daily census for a period, leaving rows for other dates unchanged."""
    census = compute_daily_census(Records(spark, data_dir), period)
    table = census_table(spark, resolve_output_dir(spark, output))
    in_period = period.covers("census_date")
    table.merge(
        census,
        lambda existing, updates: existing.where(~in_period).unionByName(updates),
    )
    return table.read().where(in_period)


@job
def open_admissions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List the admissions that are still open on a date, with bed and ward."""
    return list_open_admissions(Records(spark, data_dir), today)


@job
def discharge_timing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write a period's discharge counts before and after the cutoff (11:00 by default)."""
    return publish(
        count_discharges_by_time(Records(spark, data_dir), period, **options), output
    )
