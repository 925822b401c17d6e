"""The latest state of each patient's coded and free-text diagnoses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from wardbook.clinical.diagnoses import (
    CERTAINTY,
    CODED_DIAGNOSIS,
    DIAGNOSIS_GROUP_CONCEPT,
    REVISED,
    RULED_OUT,
    TRUE,
)
from wardbook.clinical.observations import latest, observations, with_answer
from wardbook.functions.columns import explode_matching_cases
from wardbook.functions.text import is_filled
from wardbook.jobs import job
from wardbook.sources.records import Records

# Additional question concepts in a diagnosis group.
FREE_TEXT_DIAGNOSIS = "Non-coded Diagnosis"
DIAGNOSIS_ORDER = "Diagnosis Order"


def _entries(records: Records) -> DataFrame:
    """Return one row per non-voided, unrevised diagnosis group that has a diagnosis, using a single aggregation."""
    dictionary = records.dictionary
    questions = [
        CODED_DIAGNOSIS,
        FREE_TEXT_DIAGNOSIS,
        DIAGNOSIS_ORDER,
        CERTAINTY,
        REVISED,
    ]
    dictionary.look_up([DIAGNOSIS_GROUP_CONCEPT, RULED_OUT, TRUE, *questions])
    is_parent = dictionary.asks(DIAGNOSIS_GROUP_CONCEPT)
    is_child = isnotnull("obs_group_id") & (
        dictionary.asks(*questions) | dictionary.answers(RULED_OUT)
    )
    roles = explode_matching_cases([(is_parent, lit(True)), (is_child, lit(False))])
    obs = with_answer(
        observations(records).where(is_parent | is_child), records
    ).withColumn("as_head", roles)
    has_child_role = ~col("as_head")

    def matches_question(question: str) -> Column:
        return has_child_role & dictionary.asks(question)

    groups = obs.groupBy(
        expr("if(as_head, obs_id, obs_group_id)").alias("entry_id")
    ).agg(
        *[
            F.max(when(col("as_head"), col(column))).alias(column)
            for column in ("person_id", "obs_datetime")
        ],
        latest("answer", matches_question(CODED_DIAGNOSIS)).alias("coded"),
        latest(
            "value_text",
            matches_question(FREE_TEXT_DIAGNOSIS) & is_filled("value_text"),
        ).alias("free_text"),
        latest("answer", matches_question(DIAGNOSIS_ORDER)).alias("diagnosis_order"),
        latest("answer", matches_question(CERTAINTY)).alias("certainty"),
        (count_if(has_child_role & dictionary.answers(RULED_OUT)) > 0).alias(
            "is_inactive"
        ),
        count_if(matches_question(REVISED) & dictionary.answers(TRUE)).alias(
            "revisions"
        ),
    )
    entries = groups.selectExpr(
        "*", "coalesce(coded, free_text) AS diagnosis", "coded IS NOT NULL AS is_coded"
    )
    return entries.where(
        "person_id IS NOT NULL AND diagnosis IS NOT NULL AND revisions = 0"
    )


def list_patient_diagnoses(records: Records) -> DataFrame:
    """Return one row per patient and diagnosis, with order, certainty and status from the latest entry only."""
    state = struct("entry_id", "diagnosis_order", "certainty", "is_inactive")
    diagnoses = _entries(records).groupBy("person_id", "diagnosis", "is_coded")
    return diagnoses.agg(
        count("*").alias("entries"),
        F.min("obs_datetime").alias("first_at"),
        F.max("obs_datetime").alias("last_at"),
        max_by(state, struct("obs_datetime", "entry_id")).alias("state"),
    ).selectExpr("* EXCEPT (state)", "state.*")


@job
def patient_diagnosis_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patient's coded and free-text diagnoses with their current order, certainty and status."""
    return list_patient_diagnoses(Records(spark, data_dir))
