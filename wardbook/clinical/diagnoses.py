"""Diagnosis queries. A diagnosis is one row in an obs group whose other rows hold its certainty and status.

Reports select diagnoses by one of two rules. Morbidity reports require a *confirmed* diagnosis. The
inpatient return only requires an *active* one, meaning it has not been withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, when

from wardbook.clinical.observations import latest, observations, with_answer
from wardbook.functions.columns import explode_matching_cases
from wardbook.operators.joins import join_aggregate
from wardbook.operators.pruning import apply_bloom_filter
from wardbook.period import Period
from wardbook.sources.dictionary import ConceptDictionary
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize

# Question and answer concepts used in a diagnosis group.
DIAGNOSIS_GROUP_CONCEPT = "Visit Diagnoses"
CODED_DIAGNOSIS = "Coded Diagnosis"
CERTAINTY = "Diagnosis Certainty"
STATUS = "Diagnosis Status"
REVISED = "Diagnosis Revised"
CONFIRMED = "Confirmed"
RULED_OUT = "Ruled Out Diagnosis"
TRUE = "True"
REQUIRED_CONCEPTS = (
    DIAGNOSIS_GROUP_CONCEPT,
    CERTAINTY,
    STATUS,
    REVISED,
    CONFIRMED,
    RULED_OUT,
    TRUE,
)

# Concept set of diagnoses that must be reported to the ministry.
REPORTABLE_SET = "Reportable Diagnoses"


def diagnoses(records: Records, period: Period | None = None) -> DataFrame:
    """Return non-voided observations whose answer is of class Diagnosis, with its name as `diagnosis`."""
    is_diagnosis = col("class_name") == "Diagnosis"
    obs = records.dictionary.keep(
        observations(records, period=period), "value_coded", is_diagnosis
    )
    return records.dictionary.describe(obs, "value_coded", diagnosis="full_name")


def _is_withdrawal(dictionary: ConceptDictionary) -> Column:
    """Match rows that withdraw a diagnosis: a voided revision flag or a non-voided 'ruled out' status."""
    is_ruled_out = dictionary.asks(STATUS) & dictionary.answers(RULED_OUT)
    return when(col("voided"), dictionary.asks(REVISED)).otherwise(is_ruled_out)


def get_group_statuses(
    records: Records,
    group_ids: DataFrame | None = None,
    *,
    with_certainty: bool = False,
) -> DataFrame:
    """Compute `is_confirmed`, `is_active` and optionally `certainty` per `obs_group_id` with relevant rows.

    Confirmed: the parent is not voided, and the non-voided members confirm the diagnosis without ruling it
    out or marking it revised. Active: there is no voided revision flag and no non-voided 'ruled out' status.
    If `group_ids` is given, a Bloom filter prunes other groups before aggregation; false positives may remain.
    """
    dictionary = records.dictionary
    dictionary.look_up(REQUIRED_CONCEPTS)
    is_not_voided = ~col("voided")
    is_parent = is_not_voided & dictionary.asks(DIAGNOSIS_GROUP_CONCEPT)
    is_status_obs = dictionary.answers(CONFIRMED, RULED_OUT) | dictionary.asks(REVISED)
    if with_certainty:
        is_status_obs |= dictionary.asks(CERTAINTY)
    is_status_obs &= col("obs_group_id").isNotNull()

    parent_flag = explode_matching_cases(
        [(is_parent, lit(True)), (is_status_obs, lit(False))]
    )
    obs = records.obs.where(is_parent | is_status_obs).withColumn(
        "as_head", parent_flag
    )
    obs = obs.withColumn("obs_group_id", expr("if(as_head, obs_id, obs_group_id)"))
    if group_ids is not None:
        obs = apply_bloom_filter(obs, "obs_group_id", group_ids)
    is_member = ~col("as_head")
    is_non_voided_member = is_member & is_not_voided
    is_ruled_out = dictionary.answers(RULED_OUT)
    is_revision = dictionary.asks(REVISED)
    confirmation_count = count_if(is_non_voided_member & dictionary.answers(CONFIRMED))
    invalidation_count = count_if(
        is_non_voided_member & (is_ruled_out | (is_revision & dictionary.answers(TRUE)))
    )

    agg_exprs = [
        (
            bool_or("as_head") & (confirmation_count > 0) & (invalidation_count == 0)
        ).alias("is_confirmed"),
        (count_if(is_member & _is_withdrawal(dictionary)) == 0).alias("is_active"),
    ]
    if with_certainty:
        obs = with_answer(obs, records)
        agg_exprs.append(
            latest("answer", is_non_voided_member & dictionary.asks(CERTAINTY)).alias(
                "certainty"
            )
        )
    return obs.groupBy("obs_group_id").agg(*agg_exprs)


def get_confirmed_diagnoses(records: Records, period: Period) -> DataFrame:
    """Return the patient, encounter and name of each confirmed diagnosis dated in the period.

    Other rows in the group may have any date. The diagnoses are materialized because they are used twice:
    to prune the groups and to join against them.
    """
    period_diagnoses = diagnoses(records, period)
    period_diagnoses = materialize(
        period_diagnoses.select(
            "obs_group_id", "person_id", "encounter_id", "diagnosis"
        )
    )
    confirmed_groups = get_group_statuses(
        records, period_diagnoses.select("obs_group_id")
    ).where("is_confirmed")
    return join_aggregate(
        period_diagnoses, confirmed_groups, "obs_group_id", "left_semi"
    )


def with_active_flag(df: DataFrame, records: Records) -> DataFrame:
    """Add just the `is_active` flag to observations, reading only the few rows that withdraw a diagnosis."""
    dictionary = records.dictionary
    withdrawals = records.obs.where(
        dictionary.asks(STATUS, REVISED) & _is_withdrawal(dictionary)
    )
    withdrawn_groups = withdrawals.selectExpr(
        "obs_group_id", "false AS is_active"
    ).distinct()
    return join_aggregate(df, withdrawn_groups, "obs_group_id").fillna(
        {"is_active": True}
    )
