"""Diagnosis rollups over the concept set hierarchy, from individual diseases up to chapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from wardbook.clinical.diagnoses import CODED_DIAGNOSIS
from wardbook.clinical.observations import observations
from wardbook.defaults import REPORTING_YEAR
from wardbook.jobs import job
from wardbook.operators.hierarchy import transitive_closure
from wardbook.period import Period
from wardbook.sources.records import Records


def get_ancestor_sets(records: Records) -> DataFrame:
    """Return one row per `concept_id` and lowercase ancestor `set_name`, at any depth.

    Concepts are matched by ID, but sets are matched by name, so a set inherits the memberships of every
    concept with that name.
    """
    id_key = "struct(concept_id AS id, string(NULL) AS name)"
    name_key = "struct(bigint(NULL) AS id, lower({}) AS name)"
    memberships = records.concept.selectExpr(
        f"explode(array({id_key}, {name_key.format('full_name')})) AS source",
        "explode(member_of) AS parent",
    )
    closure = transitive_closure(
        memberships.selectExpr("source", f"{name_key.format('parent')} AS target")
    )
    return closure.selectExpr(
        "source.id AS concept_id", "target.name AS set_name"
    ).where("concept_id IS NOT NULL")


def roll_up_diagnoses(records: Records, period: Period) -> DataFrame:
    """Count coded diagnosis observations, distinct patients and distinct diagnoses per ancestor set.

    Set names are lowercase. An observation counts once per set, even if multiple paths reach that set.
    """
    patient_counts = (
        observations(records, [CODED_DIAGNOSIS], period)
        .groupBy("value_coded", "person_id")
        .count()
    )
    return (
        patient_counts.join(
            get_ancestor_sets(records).withColumnRenamed("concept_id", "value_coded"),
            "value_coded",
        )
        .groupBy("set_name")
        .agg(
            F.sum("count").alias("observations"),
            count_distinct("person_id").alias("patients"),
            count_distinct("value_coded").alias("diagnoses"),
        )
    )


@job
def diagnosis_set_rollup(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count a period's diagnoses and distinct patients at every level of the concept set hierarchy."""
    return roll_up_diagnoses(Records(spark, data_dir), period)
