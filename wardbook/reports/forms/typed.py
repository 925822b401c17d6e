"""Convert stored forms to typed records, applying the same defaults and fallbacks as the data entry screens."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from wardbook.clinical.forms import aggregate_obs_groups
from wardbook.clinical.observations import latest
from wardbook.functions.text import is_filled
from wardbook.jobs import job
from wardbook.sources.dictionary import ConceptDictionary
from wardbook.sources.records import Records

YES, NO = "True", "False"


@dataclass(frozen=True)
class FieldWithDefault:
    """A question and the default to use when no value is entered. The default's type determines the field type.

    A list means a multi-select question, a boolean means a coded True or False answer, and a number, string
    or date means a value of that type.
    """

    question: str
    default: list[str] | bool | float | str | date

    def entered(self, dictionary: ConceptDictionary) -> Column:
        """Build an aggregate over a form's child observations that returns the entered value, or null."""
        matches_question = dictionary.asks(self.question)
        match self.default:
            case list():
                selected_answers = sort_array(
                    collect_set(when(matches_question, col("answer")))
                )
                return when(size(selected_answers) > 0, selected_answers)
            case bool():
                return (
                    lower(
                        latest("answer", matches_question & dictionary.answers(YES, NO))
                    )
                    == YES.lower()
                )
            case str():
                return latest("value_text", matches_question)
            case date():
                return latest("value_datetime", matches_question).cast("date")
            case _:
                return latest("value_numeric", matches_question)


SAFE_ABORTION_FIELDS = {
    "living_children": FieldWithDefault("Number of living children", 1),
    "methods": FieldWithDefault(
        "Accepted Family Planning methods", ["Condoms", "Pills"]
    ),
    "pain_management": FieldWithDefault("Pain management given", True),
    "remarks": FieldWithDefault("Safe Abortion, Remarks", "Remarks"),
}


def read_with_defaults(
    records: Records,
    *,
    form: str = "Safe Abortion",
    fields: Mapping[str, FieldWithDefault] = SAFE_ABORTION_FIELDS,
) -> DataFrame:
    """Return one row per non-voided form, filling null fields with defaults and counting them in `defaults_used`."""
    questions = [field.question for field in fields.values()]
    records.dictionary.look_up([form, YES, NO, *questions])
    agg_exprs = [
        field.entered(records.dictionary).alias(name) for name, field in fields.items()
    ]
    return aggregate_obs_groups(records, form, questions, agg_exprs).select(
        col("obs_id").alias("form_id"),
        "person_id",
        *[
            coalesce(name, lit(field.default)).alias(name)
            for name, field in fields.items()
        ],
        sum((col(name).isNull().cast("int") for name in fields), lit(0)).alias(
            "defaults_used"
        ),
    )


def list_complaints(
    records: Records,
    *,
    entry: str = "Chief Complaint Data",
    coded: str = "Chief Complaint",
    free_text: str = "Non-Coded Chief Complaint",
    duration: str = "Chief Complaint Duration",
) -> DataFrame:
    """Return one row per non-voided entry that has a complaint, preferring the coded answer over free text."""
    dictionary = records.dictionary
    dictionary.look_up([entry, coded, free_text, duration])
    agg_exprs = [
        latest("answer", dictionary.asks(coded)).alias("coded"),
        latest(
            "value_text", dictionary.asks(free_text) & is_filled("value_text")
        ).alias("typed"),
        latest("value_numeric", dictionary.asks(duration)).alias("duration"),
    ]
    complaints = aggregate_obs_groups(
        records, entry, [coded, free_text, duration], agg_exprs
    ).selectExpr(
        "obs_id AS entry_id",
        "person_id",
        "obs_datetime",
        "coalesce(coded, typed) AS complaint",
        "coded IS NOT NULL AS is_coded",
        "duration",
    )
    return complaints.where("complaint IS NOT NULL")


@job
def form_defaults(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Convert stored forms to typed records, with multi-select answers as arrays and defaults applied."""
    return read_with_defaults(Records(spark, data_dir), **options)


@job
def chief_complaints(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List all chief complaints, falling back from the coded answer to free text."""
    return list_complaints(Records(spark, data_dir), **options)
