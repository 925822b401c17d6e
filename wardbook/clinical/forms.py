"""Form queries. A form is a tree of observations in which `obs_group_id` references each row's parent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from wardbook.clinical.observations import ValueKind, observations, with_answer
from wardbook.functions.columns import any_of, as_list
from wardbook.operators.pruning import Cohort
from wardbook.operators.sizing import Sample
from wardbook.period import Period
from wardbook.sources.records import Records

# Maximum nesting depth produced by the data entry screens. Listings with fixed columns stop at this depth.
MAX_FORM_DEPTH = 3


def aggregate_obs_groups(
    records: Records,
    parent_concept: str,
    questions: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Return one row per non-voided `parent_concept` observation, aggregating its non-voided direct children.

    Children are limited to `questions` and include `answer`. Each result row has the parent's `obs_id`,
    `person_id` and `obs_datetime`. Parents and children share one scan and one aggregation, avoiding a join.
    """
    obs = with_answer(observations(records, [parent_concept, *questions]), records)
    is_parent = records.dictionary.asks(parent_concept)
    group_key = when(is_parent, col("obs_id")).otherwise(col("obs_group_id"))
    parent_exprs = [
        F.max(when(is_parent, col(column))).alias(column)
        for column in ("person_id", "obs_datetime")
    ]
    groups = obs.groupBy(group_key.alias("head_id")).agg(*parent_exprs, *agg_exprs)
    return groups.where("person_id IS NOT NULL").withColumnRenamed("head_id", "obs_id")


def get_form_members(
    forms: DataFrame | Cohort,
    field_obs: DataFrame,
    records: Records,
    levels: int | None = None,
    *,
    through: DataFrame | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Return each observation in `field_obs` once per ancestor form, with the columns of `forms`.

    `forms` identifies its root observations in `form_id`. A field must be within `levels` of its root (None
    means any depth) and reachable through non-voided parents only. Traversal is breadth-first from the roots,
    so other forms are scanned but never shuffled. A root that is part of a cycle is its own descendant.

    The roots are materialized; pass them as a `Cohort` to reuse them without recomputation. A caller that has
    materialized the non-voided observations with children can pass them as `through` to traverse only those.
    Their count does not predict the number of fields, so also pass a `sample` of the non-voided rows'
    `obs_group_id`s to estimate the size of the final join.
    """
    edges = observations(records).select("obs_id", "obs_group_id")
    traversal_edges = edges if through is None else through.select(*edges.columns)
    roots = forms if isinstance(forms, Cohort) else Cohort.of(forms)
    parents = [
        Cohort(roots.rows.withColumn("obs_group_id", col("form_id")), roots.size)
    ]
    while parents[-1].size and len(parents) != levels:
        children = (
            parents[-1].join(traversal_edges, "obs_group_id").where("obs_id <> form_id")
        )
        parents.append(
            Cohort.of(
                children.drop("obs_group_id").withColumnRenamed(
                    "obs_id", "obs_group_id"
                )
            )
        )
    return Cohort.union(parents).join(
        field_obs, "obs_group_id", drawn_from=edges, sample=sample
    )


def get_question_observations(
    records: Records, questions: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Return the period's distinct non-voided observations for `questions`, expanding groups into members.

    A group is a question with no value datatype in the concept dictionary. Its members are the observations
    that have a value and descend, at any depth, from one of its non-voided roots dated in the period.
    """
    dictionary = records.dictionary
    questions = as_list(questions)
    groups = dictionary.groups_among(questions)
    if not groups:
        return observations(records, questions, period)
    has_value = any_of(
        isnotnull(kind.value)
        for kind in (ValueKind.CODE, ValueKind.NUMBER, ValueKind.TEXT, ValueKind.MOMENT)
    )
    direct_matches = observations(records, questions, period).where(
        has_value | ~dictionary.asks(*groups)
    )
    candidates = observations(records, period=period).where(
        has_value & ~dictionary.asks(*questions)
    )
    roots = observations(records, groups, period).selectExpr("obs_id AS form_id")
    return direct_matches.unionByName(
        get_form_members(roots, candidates, records)
        .drop("form_id")
        .dropDuplicates(["obs_id"])
    )
