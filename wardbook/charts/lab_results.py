"""Lab results for the patient chart: values and flags for each accession (sample) in recent visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from wardbook.clinical.labs import (
    ACCESSION_COLUMNS,
    get_current_results_for_cohort,
    filter_first_and_last_accessions,
)
from wardbook.clinical.visits import get_recent_visits
from wardbook.jobs import job
from wardbook.operators.joins import join_aggregate
from wardbook.operators.pruning import Cohort
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize

_ROW_KEYS = ["visit_id", "accession_id"]


def list_accessions(
    records: Records,
    *,
    visits: int = 10,
    show_normal: bool = True,
    first: int = 0,
    last: int = 0,
) -> DataFrame:
    """Return one row per visit and accession, with its current `results` and flags for the visit's first and last.

    If `show_normal` is false, results marked normal are excluded from the arrays. If `first` or `last` is set,
    only that many of each visit's earliest and latest accessions are kept.
    """
    visit_cohort = Cohort.of(
        get_recent_visits(records, visits).select(
            "visit_id", col("patient_id").alias("visit_patient")
        )
    )
    current_results = get_current_results_for_cohort(records, visit_cohort, "visit_id")
    result = struct("result_id", "test", "value", "abnormal", "referred_out")
    included_result = (
        result if show_normal else when(expr("abnormal IS NOT FALSE"), result)
    )
    accessions = materialize(
        records.dictionary.describe(current_results, "concept_id", test="full_name")
        .groupBy(*_ROW_KEYS, col("visit_patient").alias("patient_id"))
        .agg(
            F.min("accession_time").alias("accession_time"),
            count_if("abnormal").alias("abnormal_count"),
            sort_array(collect_list(included_result)).alias("results"),
        )
    )
    sort_key = struct(*ACCESSION_COLUMNS)
    visit_bounds = accessions.groupBy("visit_id").agg(
        F.min(sort_key).alias("initial"), F.max(sort_key).alias("latest")
    )
    if first or last:
        accessions = accessions.join(
            filter_first_and_last_accessions(
                accessions.select("visit_id", *ACCESSION_COLUMNS), first, last
            ),
            _ROW_KEYS,
            "left_semi",
        )
    flags = [
        (sort_key == col(bound)).alias(f"is_{bound}") for bound in ("initial", "latest")
    ]
    accessions_with_bounds = join_aggregate(accessions, visit_bounds, "visit_id")
    return accessions_with_bounds.select(
        *_ROW_KEYS, "patient_id", "accession_time", *flags, "abnormal_count", "results"
    )


@job
def lab_results_by_accession(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the lab results of each patient's recent visits, grouped by accession, with abnormal flags."""
    return list_accessions(Records(spark, data_dir), **options)
