"""Summary report for the diabetes and hypertension clinic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from wardbook.clinical.patients import with_patient
from wardbook.clinical.programs import get_enrollments
from wardbook.defaults import REPORTING_YEAR
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels
from wardbook.operators.joins import join_aggregate, cross_join_totals
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

PROGRAMS = {"diabetes": "Diabetes", "hypertension": "Hypertension"}
FOLLOW_UP_FORMS = {
    "diabetes": "Diabetes follow up form",
    "hypertension": "Hypertension Form",
}
SEXES = {"male": "M", "female": "F"}


def _count_caseload(records: Records, period: Period, corrected: bool) -> DataFrame:
    in_caseload = period.overlaps("date_enrolled", "date_completed")
    if not corrected:
        in_caseload &= col("date_completed").isNull() | period.covers("date_completed")
    count_exprs = [
        count_if((col("program") == program) & condition).alias(f"{disease}_{measure}")
        for measure, condition in (
            ("total", in_caseload),
            ("new", period.covers("date_enrolled")),
        )
        for disease, program in PROGRAMS.items()
    ]
    return get_enrollments(records, PROGRAMS.values()).agg(*count_exprs)


def _count_follow_ups(records: Records, period: Period) -> DataFrame:
    """Count each follow-up form once per enrollment in its episode, using weights to avoid join fan-out."""
    dictionary = records.dictionary
    forms = records.dated("obs", period).where(
        dictionary.asks(*FOLLOW_UP_FORMS.values())
    )
    episode_counts = (
        forms.join(
            records.encounter.select("encounter_id", "episode_id"), "encounter_id"
        )
        .groupBy("episode_id", "person_id")
        .agg(
            *[
                count_if(dictionary.asks(form)).alias(disease)
                for disease, form in FOLLOW_UP_FORMS.items()
            ]
        )
    )
    counts_with_sex = with_patient(episode_counts, records, "person_id", ["gender"])
    follow_ups = materialize(
        filter_by_labels(counts_with_sex, "gender", SEXES.values())
    )

    diabetes_episodes = follow_ups.where("diabetes > 0").select("episode_id").distinct()
    matched_enrollments = join_aggregate(
        get_enrollments(records), diabetes_episodes, "episode_id", "left_semi"
    )
    diabetics = matched_enrollments.selectExpr(
        "patient_id AS person_id", "true AS is_diabetic"
    ).distinct()
    weights = (
        get_enrollments(records).groupBy("episode_id").agg(count("*").alias("weight"))
    )
    weighted = join_aggregate(
        join_aggregate(follow_ups, weights, "episode_id", "inner"),
        diabetics,
        "person_id",
    )

    sums_by_sex = [
        F.sum(when(col("gender") == code, col(disease) * col("weight"))).alias(
            f"{disease}_{sex}"
        )
        for disease in FOLLOW_UP_FORMS
        for sex, code in SEXES.items()
    ]
    return weighted.agg(
        *sums_by_sex,
        expr("sum(hypertension * weight) FILTER (WHERE is_diabetic) AS both_followups"),
    )


def summarize_chronic_care(
    records: Records, period: Period, *, corrected: bool = False
) -> DataFrame:
    """Return one row with caseload, new cases, follow-ups (by sex and for both diseases) and consultations.

    By default, the caseload excludes enrollments completed after the period, matching the legacy report;
    `corrected` includes them. Follow-up forms are counted even if voided.
    """
    summary = cross_join_totals(
        _count_caseload(records, period, corrected), _count_follow_ups(records, period)
    ).fillna(0)
    consultation_cols = [
        f"{disease}_{measure}" for disease in PROGRAMS for measure in ("new", *SEXES)
    ]
    return summary.withColumn("consultations", expr(" + ".join(consultation_cols)))


@job
def chronic_program_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the diabetes and hypertension clinic's caseload, new cases and follow-ups for a period."""
    return publish(
        summarize_chronic_care(Records(spark, data_dir), period, **options), output
    )
