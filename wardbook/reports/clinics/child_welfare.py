"""The child welfare register and the indicator counts reported to the ministry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wardbook.clinical.observations import (
    observations,
    pivot_observations,
    with_answer,
    with_display_value,
)
from wardbook.clinical.patients import patients
from wardbook.clinical.visits import get_visit_encounters, get_live_visits
from wardbook.defaults import REPORTING_YEAR, TODAY
from wardbook.functions.columns import (
    Labels,
    map_columns_to_labels,
    explode_matching_cases,
)
from wardbook.functions.dates import age_in_years, format_date
from wardbook.functions.text import concat_with_spaces
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.operators.ranking import latest_per_key
from wardbook.period import Period
from wardbook.sources.dictionary import ConceptDictionary
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

# The register's person attributes and questions, in column order.
REGISTER_ATTRIBUTES = ("Child Number", "Birth Notification")
CONTACT_ATTRIBUTES = ("Phone Number",)
REGISTER_QUESTIONS = (
    "Type Of Visit",
    "Weight in Kgs",
    "Weight Category",
    "Height in cm",
    "Height Category",
    "MUAC",
    "Exclusive Breastfeeding",
    "Vitamin A",
    "Dewormed",
    "MNP Supplementation",
)


@dataclass(frozen=True)
class Indicator:
    """A question and answer to match observations against. Matches any answer if `answer` is not set."""

    question: str
    answer: str | None = None

    def is_met(self, dictionary: ConceptDictionary) -> Column:
        matches_question = dictionary.asks(self.question)
        return (
            matches_question & dictionary.answers(self.answer)
            if self.answer
            else matches_question
        )


# Each report's indicators, in display order. The two reports differ only in their first indicator.
_COMMON_INDICATORS = (
    Indicator("Type Of Visit", "2 = Re-Visit"),
    Indicator("Weight Category", "2=UW"),
    Indicator("Weight Category", "4=OW"),
    Indicator("Height Category", "2=Stunted"),
    Indicator("Exclusive Breastfeeding"),
)
INDICATORS = {
    "child_welfare": (Indicator("Type Of Visit", "1 = New Visit"), *_COMMON_INDICATORS),
    "injury": (
        Indicator("Injuries and Adverse Effects", "Road Traffic Accident"),
        *_COMMON_INDICATORS,
    ),
}


def _get_latest_observations(records: Records, questions: Sequence[str]) -> DataFrame:
    """Return each person's observations of a concept at its last encounter time in their latest visit.

    Ties on visit start time and on encounter time are all kept.
    """
    is_active = (
        records.dictionary.is_named(*questions)
        & ~col("retired")
        & col("short_name").isNotNull()
    )
    obs = records.dictionary.keep(
        observations(records, questions), "concept_id", is_active
    )
    latest_visits = latest_per_key(
        get_live_visits(records), ["patient_id"], ["date_started"], ties=True
    )
    latest_visit_encounters = get_visit_encounters(
        records, latest_visits.select("visit_id"), "encounter_datetime", voided_too=True
    )
    latest_times = (
        obs.join(latest_visit_encounters, "encounter_id")
        .groupBy("person_id", "concept_id")
        .agg(F.max("encounter_datetime").alias("encounter_datetime"))
    )
    obs_with_encounter_time = obs.join(
        exclude_voided(records.encounter).select("encounter_id", "encounter_datetime"),
        "encounter_id",
    )
    return obs_with_encounter_time.join(latest_times, latest_times.columns, "left_semi")


def build_register(
    records: Records,
    *,
    questions: Labels = REGISTER_QUESTIONS,
    attributes: Labels = REGISTER_ATTRIBUTES,
    contact_attributes: Labels = CONTACT_ATTRIBUTES,
    today: date = TODAY,
) -> DataFrame:
    """Return one row per non-voided person with a name, an identifier and measures from their latest visit.

    No age or date filter is applied.
    """
    latest_obs = with_display_value(
        _get_latest_observations(
            records, list(map_columns_to_labels(questions).values())
        ),
        records,
    )
    measures = pivot_observations(
        latest_obs, records, ["person_id"], questions, greatest=["encounter_datetime"]
    )
    persons = exclude_voided(
        patients(
            records,
            map_columns_to_labels(attributes)
            | map_columns_to_labels(contact_attributes),
        )
    )
    return measures.join(
        persons.where("main_name IS NOT NULL AND main_identifier IS NOT NULL"),
        "person_id",
    ).select(
        "person_id",
        format_date("encounter_datetime", "dd/MM/yyyy").alias("encounter_date"),
        *map_columns_to_labels(attributes),
        concat_with_spaces(
            "main_name.given_name", "main_name.middle_name", "main_name.family_name"
        ).alias("full_name"),
        age_in_years("birthdate", lit(today)).alias("age"),
        "gender",
        "address3",
        "address2",
        *map_columns_to_labels(contact_attributes),
        *map_columns_to_labels(questions),
    )


def tally_indicators(
    records: Records,
    period: Period,
    *,
    indicators: Mapping[str, Sequence[Indicator]] = INDICATORS,
) -> DataFrame:
    """Count observations (not patients) per report, indicator and answer. Zero counts are omitted."""
    indicator_keys = [
        (
            indicator,
            struct(lit(report).alias("report"), lit(ordering).alias("ordering")),
        )
        for report, report_indicators in indicators.items()
        for ordering, indicator in enumerate(report_indicators, start=1)
    ]
    questions = {indicator.question for indicator, _ in indicator_keys}
    records.dictionary.look_up(
        questions
        | {indicator.answer for indicator, _ in indicator_keys if indicator.answer}
    )

    counts = (
        observations(records, questions, period)
        .groupBy("concept_id", "value_coded")
        .count()
    )
    matched_key = explode_matching_cases(
        (indicator.is_met(records.dictionary), key) for indicator, key in indicator_keys
    )
    return (
        with_answer(counts, records)
        .where("answer IS NOT NULL")
        .withColumn("line", matched_key)
        .groupBy(
            "line.report",
            "line.ordering",
            col("value_coded").alias("answer_id"),
            "answer",
        )
        .agg(F.sum("count").alias("observations"))
    )


@job
def child_welfare_register(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the child welfare register: each person's details and ten measures from the latest visit."""
    return publish(build_register(Records(spark, data_dir), **options), output)


@job
def coded_indicator_tally(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the child welfare and injury indicator counts for a period."""
    return publish(
        tally_indicators(Records(spark, data_dir), period, **options), output
    )
