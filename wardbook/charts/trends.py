"""Measurement trends across a patient's recent visits and within a single visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, sort_array, struct

from wardbook.clinical.forms import get_question_observations
from wardbook.clinical.visits import join_to_visits, get_live_visits, get_recent_visits
from wardbook.jobs import job
from wardbook.sources.records import Records

TREND_QUESTIONS = (
    "Systolic",
    "Diastolic",
    "Weight",
    "BMI",
    "Blood Sugar Fasting",
    "Blood Sugar P.P",
    "Pulse",
)


def _get_numeric_readings(
    records: Records, questions: Sequence[str], visits: DataFrame
) -> DataFrame:
    """Return the numeric observations in `visits`, each as a `reading` struct that sorts by time, then by ID.

    Group questions are expanded to their members, which are labeled with their full names.
    """
    numeric_obs = get_question_observations(records, questions).where(
        "value_numeric IS NOT NULL"
    )
    numeric_obs = records.dictionary.describe(
        numeric_obs, "concept_id", how="inner", member="full_name"
    )
    return join_to_visits(
        numeric_obs, records, visits.select("visit_id", "patient_id")
    ).select(
        "visit_id",
        "patient_id",
        coalesce(records.dictionary.spelled("concept_id", questions), "member").alias(
            "question"
        ),
        struct("obs_datetime", "obs_id", "value_numeric").alias("reading"),
    )


def build_series(
    records: Records, *, questions: Sequence[str] = TREND_QUESTIONS, visits: int = 10
) -> DataFrame:
    """Return chronological arrays of timestamps and values from recent visits, per patient and question."""
    sorted_readings = sort_array(collect_list("reading")).alias("series")
    series = (
        _get_numeric_readings(records, questions, get_recent_visits(records, visits))
        .groupBy("patient_id", "question")
        .agg(sorted_readings)
    )
    return series.selectExpr(
        "patient_id",
        "question",
        "size(series) AS points",
        "series.obs_datetime AS times",
        "series.value_numeric AS readings",
    )


def get_first_and_last_values(
    records: Records, *, questions: Sequence[str] = ("Height", "Weight")
) -> DataFrame:
    """Return the initial value, latest value and reading count per non-voided visit and question."""
    return (
        _get_numeric_readings(records, questions, get_live_visits(records))
        .groupBy("visit_id", "question", "patient_id")
        .agg(
            F.min("reading").alias("initial"),
            F.max("reading").alias("latest"),
            count("*").alias("readings"),
        )
        .selectExpr(
            "visit_id",
            "question",
            "patient_id",
            "initial.value_numeric AS initial_value",
            "initial.obs_datetime AS initial_at",
            "latest.value_numeric AS latest_value",
            "latest.obs_datetime AS latest_at",
            "readings",
        )
    )


@job
def observation_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return time series of each patient's blood pressure, weight, blood sugar and pulse over recent visits."""
    return build_series(Records(spark, data_dir), **options)


@job
def visit_first_last_values(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the initial and latest height and weight of every visit, for certificates and visit pages."""
    return get_first_and_last_values(Records(spark, data_dir), **options)
