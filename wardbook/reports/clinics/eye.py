"""Summary report for the eye clinic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, nullifzero, when

from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import map_columns_to_labels
from wardbook.jobs import job
from wardbook.operators.reshape import unpivot_totals
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

# The eye form's questions, each with the answers that the summary counts.
PURPOSE_QUESTION = "Eye Form, Purpose of Visit"
PURPOSES = map_columns_to_labels(["New", "Followup", "Medical certificate"])
OUTCOME_QUESTION = "Eye, Admitted/Referred Out"
OUTCOMES = map_columns_to_labels(["Admitted", "Referred Out"])
MINOR_SURGERY = "Eye, Minor Surgeries"
ACCEPTANCE_FORM = "Eye PMT/Acceptance form"
EYE_DISEASES = "Diseases of the Eye"


def _count_entries(records: Records, period: Period, corrected: bool) -> DataFrame:
    """Compute all counts as one row in a single scan. Visit purposes require a matching `person` row."""
    dictionary = records.dictionary
    questions = [PURPOSE_QUESTION, OUTCOME_QUESTION, MINOR_SURGERY, ACCEPTANCE_FORM]
    dictionary.look_up([*questions, *PURPOSES.values(), *OUTCOMES.values()])
    in_scope = ~col("voided") & period.covers("obs_datetime")
    conditions = {
        name: in_scope & dictionary.asks(question) & dictionary.answers(answer)
        for question, answers in (
            (PURPOSE_QUESTION, PURPOSES),
            (OUTCOME_QUESTION, OUTCOMES),
        )
        for name, answer in answers.items()
    }
    conditions["surgeries"] = in_scope & dictionary.asks(MINOR_SURGERY)
    conditions["diseases"] = in_scope & dictionary.points_to(
        "value_coded", dictionary.is_member_of(EYE_DISEASES)
    )
    conditions["acceptances"] = dictionary.asks(ACCEPTANCE_FORM) & (
        in_scope | lit(not corrected)
    )

    visitor_id = when(dictionary.asks(PURPOSE_QUESTION), col("person_id")).alias(
        "visitor"
    )
    counts_by_visitor = (
        records.obs.where(
            (in_scope & dictionary.asks(*questions))
            | conditions["diseases"]
            | conditions["acceptances"]
        )
        .groupBy(visitor_id)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return (
        counts_by_visitor.join(
            records.person.select("person_id"), expr("visitor = person_id"), "left"
        )
        .withColumns(
            {
                purpose: when(isnotnull("person_id"), col(purpose))
                for purpose in PURPOSES
            }
        )
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .fillna(0)
    )


def summarize_eye_clinic(
    records: Records, period: Period, *, corrected: bool = False
) -> DataFrame:
    """Return non-zero visit purpose and outcome counts, plus total cases, minor surgeries and eye diagnoses.

    Acceptance forms count as follow-ups. By default, matching the legacy report, they are counted regardless
    of date or voided status, but only if there is at least one other follow-up. `corrected` counts the
    non-voided forms in the period instead.
    """
    followups = expr(
        "followup + acceptances"
        if corrected
        else "if(followup > 0, followup + acceptances, 0)"
    )
    row_specs = [
        (1, PURPOSES["new"], nullifzero("new")),
        (1, PURPOSES["followup"], nullifzero(followups)),
        (
            2,
            "Total Cases Examined in OPD",
            col("new") + followups + col("medical_certificate"),
        ),
        *[(3, answer, nullifzero(name)) for name, answer in OUTCOMES.items()],
        (4, "Total no. of Minor Surgeries", col("surgeries")),
        (5, "Total number of all disease patients", col("diseases")),
    ]
    counts = _count_entries(records, period, corrected)
    return unpivot_totals(counts, ["ordering", "label", "total"], row_specs).where(
        "total IS NOT NULL"
    )


@job
def eye_clinic_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the eye clinic's visit purposes, outcomes, minor surgeries and diagnoses for a period."""
    summary = summarize_eye_clinic(Records(spark, data_dir), period, **options)
    return publish(summary, output, order_by=["ordering", "label"])
