"""Queries over the laboratory export, which has one row per saved version of a result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from wardbook.operators.joins import union_by_name
from wardbook.operators.pruning import Cohort, apply_bloom_filter
from wardbook.operators.ranking import latest_per_key, top_n_per_key
from wardbook.period import Period
from wardbook.sources.records import Records

HAS_VALUE = "value <> ''"

# Sort key for the accessions (lab samples) within a visit.
ACCESSION_COLUMNS = ("accession_time", "accession_id")


def get_current_results(records: Records, condition: Column | None = None) -> DataFrame:
    """Return each result's latest version if it matches `condition`, never falling back to an older one."""
    if condition is None:
        return _get_latest_versions(records.lab_result)
    return _get_latest_versions_for(records, records.lab_result.where(condition)).where(
        condition
    )


def get_current_results_for_cohort(
    records: Records, cohort: Cohort, join_key: str
) -> DataFrame:
    """Join current results to a cohort of visits or orders on `join_key`, keeping the cohort's columns."""
    latest_versions = _get_latest_versions_for(
        records, cohort.select(join_key).join(records.lab_result, join_key)
    )
    return cohort.join(latest_versions, join_key, drawn_from=records.lab_result)


def get_results_last_saved_in(records: Records, period: Period) -> DataFrame:
    """Return current results saved in the period. Earlier versions cannot supersede them, so are skipped."""
    recent_versions = records.lab_result.where(col("lastupdated") >= period.first_day)
    return _get_latest_versions(recent_versions).where(period.covers("lastupdated"))


def filter_first_and_last_accessions(
    df: DataFrame, first_n: int, last_n: int
) -> DataFrame:
    """Keep the rows of each visit's `first_n` and `last_n` accessions. Rows in both sets appear twice."""
    first_accessions = top_n_per_key(
        df, ["visit_id"], ACCESSION_COLUMNS, first_n, ties=True
    )
    last_accessions = top_n_per_key(
        df,
        ["visit_id"],
        [desc(column) for column in ACCESSION_COLUMNS],
        last_n,
        ties=True,
    )
    return union_by_name([first_accessions, last_accessions]).drop("rank")


def _get_latest_versions_for(records: Records, candidates: DataFrame) -> DataFrame:
    """Return the latest version of each candidate `result_id`, plus any Bloom filter false positives."""
    return _get_latest_versions(
        apply_bloom_filter(
            records.lab_result, "result_id", candidates.select("result_id")
        )
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["result_id"], ["lastupdated"])
