"""The inpatient activity report, and delivery counts by maternal age."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, when

from wardbook.clinical import diagnoses
from wardbook.clinical.admissions import get_admission_events, filter_admitted_visits
from wardbook.clinical.beds import get_bed_spells
from wardbook.clinical.observations import observations
from wardbook.clinical.visits import EMERGENCY, get_live_visits
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.columns import any_of
from wardbook.functions.dates import days_between
from wardbook.functions.labels import Band
from wardbook.functions.text import contains_ignore_case
from wardbook.jobs import job
from wardbook.operators.joins import join_aggregate, cross_join_totals
from wardbook.operators.reshape import unpivot_totals
from wardbook.period import Period
from wardbook.reports.inpatient.census import count_ward_movements
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

# Concepts and phrases that identify the cases counted in the report.
DELIVERY = "Immediate post partum record"
OBSTETRIC_SET = "Pregnancy, Childbirth & the Puerperium"
ABORTION = "O00 Abortions"
CONSULTATION_NOTE = "Consultation Note"
SURGERY_DATE = "SF, Date of surgery"
ABSCONDED = "Absconded date and time"
TETANUS_PHRASES = ("INJ. TD", "INJ TD")

# Maternal age in days. The report's bands start about a year below the ages in their labels.
MATERNAL_AGE_BANDS = (
    Band("age_15_19", 5114, 6941),
    Band("age_20_24", 6941, 8767),
    Band("age_25_49", 8767, 17898),
)

# Maps each measure to its label, in report line order.
REPORT_LINE_LABELS = {
    "admission": "Admissions",
    "refer_in": "Referred in",
    "refer_out": "Referred out",
    "deliveries": "Deliveries",
    "death": "Deaths",
    "emergencies": "Emergency cases",
    "obstetric": "Obstetric admissions",
    "tetanus": "Tetanus injections",
    "patient_days": "Patient days",
    "surgeries": "Surgeries",
    "abortions": "Abortions",
    "absconded": "Absconded",
}


def _with_maternal_age(
    df: DataFrame, records: Records, bands: Sequence[Band]
) -> DataFrame:
    """Add `age_days` to observations. It is null unless the patient is female and below the top band's upper bound."""
    women = records.person.where("gender = 'F'").select("person_id", "birthdate")
    age = days_between("birthdate", "obs_datetime")
    upper_bound = max(band.high for band in bands)
    return df.join(women, "person_id", "left").withColumn(
        "age_days", when(age < upper_bound, age)
    )


def count_deliveries(
    records: Records, period: Period, *, bands: Sequence[Band] = MATERNAL_AGE_BANDS
) -> DataFrame:
    """Return one row with a count per maternal age band (in days), or no rows if there were no deliveries."""
    band_counts = [count_if(band.holds("age_days")).alias(band.label) for band in bands]
    deliveries = _with_maternal_age(
        observations(records, [DELIVERY], period), records, bands
    )
    counts = deliveries.agg(*band_counts, count("age_days").alias("all_ages"))
    return counts.where("all_ages > 0").drop("all_ages")


def _tetanus_flags(
    records: Records, is_current: Column, corrected: bool
) -> dict[str, Column]:
    """Build flags for tetanus injection notes. `tetanus` counts on admitted visits, `tetanus_anywhere` on any visit."""
    matches_dotted, matches_plain = (
        contains_ignore_case("value_text", phrase) for phrase in TETANUS_PHRASES
    )
    is_note = records.dictionary.asks(CONSULTATION_NOTE)
    if corrected:
        return {
            "tetanus": is_note & is_current & (matches_dotted | matches_plain),
            "tetanus_anywhere": lit(False),
        }
    return {
        "tetanus": is_current & matches_plain,
        "tetanus_anywhere": is_note & matches_dotted,
    }


def _count_visit_cases(records: Records, period: Period, corrected: bool) -> DataFrame:
    """Return one row of distinct (patient, visit) counts for obstetric cases, tetanus injections and abortions."""
    is_current = ~col("voided") & period.covers("obs_datetime")
    dictionary = records.dictionary
    diagnosis_flags = {
        "obstetric": dictionary.points_to(
            "value_coded", dictionary.is_member_of(OBSTETRIC_SET)
        ),
        "abortions": dictionary.answers(ABORTION),
    }
    case_flags = {
        name: is_current & diagnosis_flags[name] for name in diagnosis_flags
    } | _tetanus_flags(records, is_current, corrected)
    # The text search cannot be pushed down and would block pushdown of the other predicates. This broader one can be.
    is_candidate = any_of([*diagnosis_flags.values(), isnotnull("value_text")])
    candidates = records.obs.where(
        is_candidate & (is_current | dictionary.asks(CONSULTATION_NOTE))
    )
    cases = diagnoses.with_active_flag(
        candidates.where(any_of(case_flags.values())).withColumns(case_flags), records
    )
    flagged_obs = cases.withColumns(
        {name: col(name) & col("is_active") for name in diagnosis_flags}
    )

    encounters = records.encounter.where("visit_id IS NOT NULL").select(
        "encounter_id", "visit_id"
    )
    agg_exprs = [bool_or(name).alias(name) for name in case_flags]
    patient_visits = (
        flagged_obs.join(encounters, "encounter_id")
        .groupBy("person_id", "visit_id")
        .agg(*agg_exprs)
    )
    admitted_visits = filter_admitted_visits(
        get_live_visits(records), records, period
    ).selectExpr("visit_id", "true AS admitted")
    return join_aggregate(patient_visits, admitted_visits, "visit_id").selectExpr(
        "count_if(admitted AND obstetric) AS obstetric",
        "count_if(admitted AND abortions) AS abortions",
        "count_if((admitted AND tetanus) OR tetanus_anywhere) AS tetanus",
    )


def _count_dated_events(records: Records, period: Period) -> DataFrame:
    """Return one row counting the period's surgeries, absconders and deliveries, using a single scan."""
    matches_question = records.dictionary.asks
    occurred_in_period = period.covers("value_datetime")
    recorded_in_period = period.covers("obs_datetime")
    events = observations(records, [SURGERY_DATE, ABSCONDED, DELIVERY]).where(
        occurred_in_period | recorded_in_period
    )
    return _with_maternal_age(events, records, MATERNAL_AGE_BANDS).agg(
        count_if(matches_question(SURGERY_DATE) & occurred_in_period).alias(
            "surgeries"
        ),
        count_if(matches_question(ABSCONDED)).alias("absconded"),
        count_if(
            matches_question(DELIVERY) & recorded_in_period & isnotnull("age_days")
        ).alias("deliveries"),
    )


def _compute_case_totals(
    records: Records, period: Period, corrected: bool
) -> list[DataFrame]:
    records.dictionary.look_up(
        [
            DELIVERY,
            CONSULTATION_NOTE,
            SURGERY_DATE,
            ABSCONDED,
            ABORTION,
            *diagnoses.REQUIRED_CONCEPTS,
        ]
    )
    return [
        _count_dated_events(records, period),
        get_live_visits(records, [EMERGENCY], period).agg(
            count("*").alias("emergencies")
        ),
        _count_visit_cases(records, period, corrected),
    ]


def _to_report_lines(totals: Sequence[DataFrame]) -> DataFrame:
    combined_totals = cross_join_totals(*totals)
    numbered_labels = enumerate(REPORT_LINE_LABELS.items(), start=1)
    lines = [
        (line_no, label, col(measure))
        for line_no, (measure, label) in numbered_labels
        if measure in combined_totals.columns
    ]
    return unpivot_totals(combined_totals, ["line_no", "label", "total"], lines)


def count_cases(
    records: Records, period: Period, *, corrected: bool = False
) -> DataFrame:
    """Compute the seven clinical lines of the activity report.

    By default, as in the legacy report, 'INJ. TD' counts in any consultation note regardless of date, visit or
    voided status, and 'INJ TD' in any non-voided text in the period from an admitted visit. With `corrected`,
    both spellings count only in the period's non-voided consultation notes from admitted visits.
    """
    return _to_report_lines(_compute_case_totals(records, period, corrected))


def draw_up_return(
    records: Records, period: Period, *, today: date = TODAY, corrected: bool = False
) -> DataFrame:
    """Build all twelve report lines: clinical counts, census counts and patient days (null if there are no stays)."""
    patient_days = get_bed_spells(records, period, today).agg(
        F.sum("stay_days").alias("patient_days")
    )
    ward_movements = count_ward_movements(
        get_admission_events(records), records, period
    )
    return _to_report_lines(
        [
            *_compute_case_totals(records, period, corrected),
            ward_movements,
            patient_days,
        ]
    )


@job
def deliveries_by_age(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write delivery counts for a period by maternal age band."""
    return publish(
        count_deliveries(Records(spark, data_dir), period, **options), output
    )


@job
def inpatient_case_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the clinical lines of the inpatient activity report, from deliveries to absconders."""
    return publish(
        count_cases(Records(spark, data_dir), period, **options),
        output,
        order_by=["line_no"],
    )


@job
def inpatient_activity_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the full twelve-line inpatient activity report."""
    return publish(
        draw_up_return(Records(spark, data_dir), period, **options),
        output,
        order_by=["line_no"],
    )
