"""Validate stored forms against data entry rules, which imports and later edits can bypass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from wardbook.clinical.details import (
    NO_ENCOUNTER_FILTER,
    Details,
    with_encounter_details,
)
from wardbook.clinical.forms import get_form_members
from wardbook.clinical.observations import ValueKind, observations
from wardbook.functions.columns import any_of, holds, snake_case
from wardbook.jobs import job
from wardbook.sources.records import Records


@dataclass(frozen=True)
class EntryRule:
    """A rule that `question` may have a value of `kind` only if one of `enabled_by` has a non-zero numeric value.

    If `visit_types` is set, the rule applies only to those visit types. On others, the question is always enabled.
    """

    question: str
    enabled_by: Sequence[str]
    kind: ValueKind = ValueKind.CODE
    visit_types: Sequence[str] = ()


BLOOD_PRESSURE_RULES = (EntryRule("Posture", enabled_by=("Systolic", "Diastolic")),)


def audit_forms(
    records: Records,
    *,
    form: str = "Blood Pressure",
    rules: Sequence[EntryRule] = BLOOD_PRESSURE_RULES,
    levels: int = 2,
) -> DataFrame:
    """Return one row per non-voided form, with enabled and filled flags per rule and an overall `violation` flag."""
    dictionary = records.dictionary
    questions = [
        question for rule in rules for question in (rule.question, *rule.enabled_by)
    ]
    dictionary.look_up([form, *questions])
    forms = observations(records, [form]).selectExpr(
        "obs_id AS form_id", "person_id", "encounter_id"
    )
    if any(rule.visit_types for rule in rules):
        forms = with_encounter_details(
            forms,
            records,
            Details(visit=["visit_type"]),
            NO_ENCOUNTER_FILTER,
            "person_id",
        )

    agg_exprs, flags, violations = [], {}, []
    for rule in rules:
        enabled_col = f"{snake_case(rule.question)}_enabled"
        filled_col = f"{snake_case(rule.question)}_filled"
        agg_exprs += [
            bool_or(
                dictionary.asks(*rule.enabled_by) & (col("value_numeric") != 0)
            ).alias(enabled_col),
            bool_or(
                dictionary.asks(rule.question) & col(rule.kind.value).isNotNull()
            ).alias(filled_col),
        ]
        is_exempt = (
            ~holds(col("visit_type").isin(*rule.visit_types))
            if rule.visit_types
            else lit(False)
        )
        flags |= {
            enabled_col: holds(enabled_col) | is_exempt,
            filled_col: holds(filled_col),
        }
        violations.append(col(filled_col) & ~col(enabled_col))

    fields = get_form_members(
        forms.select("form_id"), observations(records, questions), records, levels
    )
    flagged_forms = forms.join(
        fields.groupBy("form_id").agg(*agg_exprs), "form_id", "left"
    ).withColumns(flags)
    return flagged_forms.select(
        "form_id", "person_id", *flags, any_of(violations).alias("violation")
    )


@job
def form_rule_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Audit stored blood pressure forms against the rule that a posture requires a pressure reading."""
    return audit_forms(Records(spark, data_dir), **options)
