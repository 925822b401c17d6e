"""Observation queries. Each observation answers one question in one of four typed value columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, min_by, when

from wardbook.functions.columns import Labels, as_list, map_columns_to_labels
from wardbook.functions.dates import timestamp_text
from wardbook.functions.text import two_decimals
from wardbook.operators.filters import exclude_voided
from wardbook.operators.reshape import concat_distinct_values
from wardbook.period import Period
from wardbook.sources.records import Records


def observations(
    records: Records,
    questions: Iterable[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return non-voided observations for `questions` dated in `period`. None disables either filter."""
    obs = exclude_voided(records.dated("obs", period))
    return (
        obs
        if questions is None
        else obs.where(records.dictionary.asks(*as_list(questions)))
    )


def with_answer(df: DataFrame, records: Records) -> DataFrame:
    """Add `answer`, the full name of the coded value."""
    return records.dictionary.describe(df, "value_coded", answer="full_name")


def with_display_value(df: DataFrame, records: Records) -> DataFrame:
    """Add `answer` and `value`, which coalesces the answer, number, text and timestamp in that order."""
    display_value = coalesce(
        "answer",
        two_decimals("value_numeric"),
        "value_text",
        timestamp_text("value_datetime"),
    )
    return with_answer(df, records).withColumn("value", display_value)


def latest(value_column: str, condition: Column | None = None) -> Column:
    """Aggregate to the latest non-null value, ordered by observation time and then ID."""
    return max_by(value_column, _sort_key_if_not_null(value_column, condition))


def earliest_value(value_column: str, condition: Column | None = None) -> Column:
    """Aggregate to the earliest non-null value, ordered by observation time and then ID."""
    return min_by(value_column, _sort_key_if_not_null(value_column, condition))


def _sort_key_if_not_null(value_column: str, condition: Column | None) -> Column:
    sort_key = expr(f"if({value_column} IS NULL, NULL, struct(obs_datetime, obs_id))")
    return sort_key if condition is None else when(condition, sort_key)


class ValueKind(Enum):
    """Observation value types that a report can read, mapped to their column names."""

    NUMBER = "value_numeric"
    TEXT = "value_text"
    MOMENT = "value_datetime"
    CODE = "value_coded"
    ANSWER = "answer"
    SHOWN = "value"


@dataclass(frozen=True)
class Field:
    """A typed report column populated from one question."""

    question: str
    kind: ValueKind = ValueKind.NUMBER


def make_fields(
    questions: Labels, kind: ValueKind = ValueKind.NUMBER
) -> dict[str, Field]:
    """Build a field of the given kind for each question, keyed by column name."""
    return {
        column: Field(question, kind)
        for column, question in map_columns_to_labels(questions).items()
    }


def get_field_observations(
    records: Records, fields: Mapping[str, Field], *other_questions: str
) -> DataFrame:
    """Return the non-voided observations for `fields`, with the value columns those fields require."""
    obs = observations(
        records, [*[field.question for field in fields.values()], *other_questions]
    )
    kinds = {field.kind for field in fields.values()}
    if ValueKind.SHOWN in kinds:
        return with_display_value(obs, records)
    return with_answer(obs, records) if ValueKind.ANSWER in kinds else obs


def latest_values(
    records: Records, fields: Mapping[str, Field], condition: Column | None = None
) -> list[Column]:
    """Build aggregates for each field's latest value, to apply to the output of `get_field_observations`."""
    agg_exprs = []
    for column, field in fields.items():
        matches_question = records.dictionary.asks(field.question)
        agg_exprs.append(
            latest(
                field.kind.value,
                matches_question if condition is None else matches_question & condition,
            ).alias(column)
        )
    return agg_exprs


def pivot_observations(
    df: DataFrame,
    records: Records,
    group_keys: Sequence[str],
    questions: Labels,
    *,
    summed: Sequence[str] = (),
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per key and one column per question, concatenating its distinct display values.

    `df` holds observations with their display `value`. Keys with no matching question are retained.
    Columns in `summed` and `greatest` are also aggregated, using sum and max respectively.
    """
    questions_by_column = map_columns_to_labels(questions)
    measures = [F.sum(column).alias(column) for column in summed]
    measures += [F.max(column).alias(column) for column in greatest]
    matches_question = records.dictionary.asks(*questions_by_column.values())
    pivot_input = df.withColumns(
        {
            "slot": when(matches_question, col("concept_id")),
            "value": when(matches_question, col("value")),
        }
    )
    concept_ids_by_column = {
        column: records.dictionary.look_up([question])
        for column, question in questions_by_column.items()
    }
    return concat_distinct_values(
        pivot_input, group_keys, "obs_id", concept_ids_by_column, measures
    )
