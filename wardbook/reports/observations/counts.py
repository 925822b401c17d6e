"""Observation and patient counts by answer, value band, age and gender."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit, when

from wardbook.clinical.observations import observations, with_display_value
from wardbook.clinical.patients import with_patient
from wardbook.clinical.visits import (
    INPATIENT,
    INPATIENT_AND_OUTPATIENT,
    join_to_visits,
    get_live_visits,
)
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import all_of, any_of, as_list
from wardbook.functions.dates import as_date
from wardbook.functions.labels import Band, band
from wardbook.jobs import job
from wardbook.operators.crosstab import crosstab_cells, pivot_dynamic_columns
from wardbook.operators.joins import fill_missing_counts
from wardbook.period import Period
from wardbook.sources.records import Records, Report
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import publish

ALL_AGES = (Band("All Ages", 0),)

# Anaemia severity bands (haemoglobin in g/dL) and the age bands (in years) used to report them.
HAEMOGLOBIN_BANDS = (
    Band("severe", 0, 7),
    Band("moderate", 7, 10),
    Band("mild", 10, 12),
    Band("normal", 12, 25),
)
HAEMOGLOBIN_AGE_BANDS = (
    Band("under_5", 0, 5),
    Band("child", 5, 15),
    Band("adult", 15, 50),
    Band("older", 50, 150),
)


@dataclass(frozen=True)
class AnswerCountSpec:
    """Counting rules shared by a set of questions. Empty `visit_types` matches any visit type."""

    questions: Sequence[str]
    visit_types: Sequence[str] = ()
    closed_visits_only: bool = False
    once_per_patient: bool = False

    def takes_visit(self) -> Column:
        conditions = (
            [col("date_stopped").isNotNull()] if self.closed_visits_only else []
        )
        if self.visit_types:
            conditions.append(col("visit_type").isin(*self.visit_types))
        return all_of(conditions)


DEFAULT_COUNT_SPECS = (
    AnswerCountSpec(
        ("Chief Complaint", "Systolic", "Diastolic"),
        visit_types=INPATIENT_AND_OUTPATIENT,
    ),
    AnswerCountSpec(
        ("Smoking History", "Nutrition, Nutritional Status"), once_per_patient=True
    ),
)


def _get_answers(
    records: Records, period: Period, questions: Sequence[str]
) -> DataFrame:
    """Return the period's observations for `questions` that have a non-null `value`.

    The `question` column uses the caller's spelling.
    """
    obs_df = with_display_value(observations(records, questions, period), records)
    return obs_df.where("value IS NOT NULL").withColumn(
        "question", records.dictionary.spelled("concept_id", questions)
    )


def _count_per_patient(
    rows: DataFrame, records: Records, keys: Sequence[str], ages: Sequence[Band]
) -> DataFrame:
    """Count observations by `keys`, patient, `gender` and `age_band` as of the observation date."""
    daily_counts_df = rows.groupBy(
        *keys, "person_id", as_date("obs_datetime").alias("day")
    ).count()
    return (
        with_patient(
            daily_counts_df, records, "person_id", ["gender", "age"], age_on="day"
        )
        .withColumn("age_band", band("age", ages))
        .where("age_band IS NOT NULL")
        .groupBy(*keys, "age_band", "gender", "person_id")
        .agg(F.sum("count").alias("count"))
    )


def count_answers(
    records: Records,
    period: Period,
    *,
    counts: Sequence[AnswerCountSpec] = DEFAULT_COUNT_SPECS,
    ages: Sequence[Band] = ALL_AGES,
) -> DataFrame:
    """Count observations or patients by question, value, age group and gender for all specs in one pass."""
    dictionary = records.dictionary
    questions = [question for spec in counts for question in spec.questions]
    if len({question.lower() for question in questions}) < len(questions):
        raise ValueError("a question can be counted in one way only")

    visits_df = get_live_visits(records).select(
        "visit_id", "visit_type", "date_stopped"
    )
    answers_df = join_to_visits(
        _get_answers(records, period, questions), records, visits_df
    )
    filtered_df = answers_df.where(
        any_of(dictionary.asks(*spec.questions) & spec.takes_visit() for spec in counts)
    )

    per_patient_questions = [
        question
        for spec in counts
        if spec.once_per_patient
        for question in spec.questions
    ]
    weight = when(col("question").isin(per_patient_questions), 1).otherwise(
        col("count")
    )
    return (
        _count_per_patient(filtered_df, records, ["question", "value"], ages)
        .groupBy("question", "value", col("age_band").alias("age_group"), "gender")
        .agg(F.sum(weight).alias("total"))
    )


def count_by_range(
    records: Records,
    period: Period,
    *,
    questions: Sequence[str] = ("Haemoglobin",),
    values: Sequence[Band] = HAEMOGLOBIN_BANDS,
    ages: Sequence[Band] = HAEMOGLOBIN_AGE_BANDS,
    once_per_patient: bool = False,
) -> DataFrame:
    """Count readings or distinct patients for every combination of value band and age band."""
    readings_df = observations(records, questions, period).withColumn(
        "value_band", band("value_numeric", values)
    )
    agg_expr = (
        count("*").alias("patients")
        if once_per_patient
        else F.sum("count").alias("observations")
    )
    counts_df = (
        _count_per_patient(readings_df, records, ["value_band"], ages)
        .groupBy("value_band", "age_band")
        .agg(agg_expr)
    )
    band_grid_df = records.spark.range(0, 1, 1, 1).select(
        explode(array_distinct(lit([value_band.label for value_band in values]))).alias(
            "value_band"
        ),
        explode(array_distinct(lit([age_band.label for age_band in ages]))).alias(
            "age_band"
        ),
    )
    return fill_missing_counts(band_grid_df, counts_df, band_grid_df.columns)


def count_by_class(
    records: Records, period: Period, *, classes: Sequence[str] = ("Radiology",)
) -> DataFrame:
    """Count observations per question in the given concept classes, including those with no value."""
    counts_df = (
        observations(records, period=period)
        .groupBy("concept_id")
        .agg(count("*").alias("observations"))
    )
    in_class = col("class_name").isin(as_list(classes))
    enriched_df = records.dictionary.describe(
        counts_df, "concept_id", where=in_class, how="inner", concept_name="full_name"
    )
    return enriched_df.select("concept_id", "concept_name", "observations")


def count_values(
    records: Records,
    period: Period,
    *,
    questions: Sequence[str] = ("Albumin", "MCH", "Date of Operation", "Posture"),
) -> DataFrame:
    """Count observations by question and display value (coded answer, number, text or date)."""
    return (
        _get_answers(records, period, questions)
        .groupBy("question", "value")
        .agg(count("*").alias("observations"))
    )


def inpatient_pressures(records: Records, period: Period) -> DataFrame:
    """Return distinct blood pressure readings from non-voided inpatient visits, with identifier and gender."""
    visits_df = get_live_visits(records, [INPATIENT]).select("visit_id")
    readings_df = join_to_visits(
        _get_answers(records, period, ("Systolic", "Diastolic")), records, visits_df
    )
    distinct_readings_df = readings_df.select(
        "person_id", "question", "value"
    ).distinct()
    return with_patient(
        distinct_readings_df, records, "person_id", ["identifier", "gender"]
    )


@job
def obs_count_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write counts by question, answer, age group and gender.

    By default, counts observations for complaints and blood pressure, and patients for smoking and nutrition.
    """
    return publish(count_answers(Records(spark, data_dir), period, **options), output)


@job
def numeric_range_count(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the period's haemoglobin reading counts by anaemia severity and age band."""
    return publish(count_by_range(Records(spark, data_dir), period, **options), output)


@job
def obs_count_by_class(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write observation counts per concept in the selected classes (radiology by default)."""
    return publish(count_by_class(Records(spark, data_dir), period, **options), output)


@job
def obs_value_count(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write value frequencies for the selected questions."""
    return publish(count_values(Records(spark, data_dir), period, **options), output)


@job
def blood_pressure_crosstab(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    *,
    report: Report = inpatient_pressures,
    rows: Sequence[str] = ("gender",),
    columns: Sequence[str] = ("question", "value"),
    distinct: Sequence[str] = ("identifier",),
) -> DataFrame:
    """Write a crosstab of distinct inpatients by gender and blood pressure reading.

    Returns the counts in long format.
    """
    cells_df = materialize(
        crosstab_cells(
            report(Records(spark, data_dir), period), rows, columns, distinct
        )
    )
    publish(pivot_dynamic_columns(cells_df, rows, columns).drop("is_total"), output)
    return cells_df.select(*rows, *columns, col("count").alias("patients"))
