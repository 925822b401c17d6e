"""Visit counts by visit type and patient nationality category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, when

from wardbook.clinical.admissions import filter_admitted_visits
from wardbook.clinical.patients import NATIONALITY_ATTRIBUTE, with_patient
from wardbook.clinical.visits import (
    EMERGENCY,
    INPATIENT,
    OUTPATIENT,
    INPATIENT_AND_OUTPATIENT,
    get_live_visits,
)
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import map_columns_to_labels
from wardbook.functions.labels import recode
from wardbook.jobs import job
from wardbook.operators.reshape import with_total_row
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

# Sort order of visit types. Unlisted types, then the outpatient total, sort just before inpatients.
DISPLAY_ORDER = {
    OUTPATIENT: 0,
    "Dental": 1,
    "NCD": 2,
    "Eye": 3,
    "ENT": 4,
    "Lab": 5,
    EMERGENCY: 6,
    INPATIENT: 9,
}
OTHER_TYPES_ORDER = 7
OUTPATIENT_TOTAL = {"display_order": 8, "label": "Total OPD"}

NON_RESIDENT_CATEGORIES = ("NB1", "NB2", "NB3")


def count_visits_by_type(records: Records, period: Period) -> DataFrame:
    """Count visits started in the period by type, adding a total row for all non-inpatient types."""
    counts_df = (
        get_live_visits(records, started_in=period)
        .groupBy("visit_type")
        .agg(count("*").alias("visits"))
    )
    labeled_df = counts_df.withColumns(
        {
            "display_order": recode("visit_type", DISPLAY_ORDER, OTHER_TYPES_ORDER),
            "label": recode(
                "visit_type", {OUTPATIENT: "General OPD"}, col("visit_type")
            ),
        }
    )
    return with_total_row(
        labeled_df, "visits", OUTPATIENT_TOTAL, where=col("visit_type") != INPATIENT
    )


def count_inpatient_and_outpatient_visits(
    records: Records, period: Period
) -> DataFrame:
    """Return a single row counting IPD and OPD visits started in the period. Visit types must match exactly."""
    return get_live_visits(records, INPATIENT_AND_OUTPATIENT, period).agg(
        count_if(col("visit_type") == INPATIENT).alias("ipd_visits"),
        count_if(col("visit_type") == OUTPATIENT).alias("opd_visits"),
    )


def count_by_category(
    records: Records,
    period: Period,
    *,
    admitted_patients: bool = False,
    attribute: str = NATIONALITY_ATTRIBUTE,
    categories: Sequence[str] = NON_RESIDENT_CATEGORIES,
) -> DataFrame:
    """Count visits started in the period, or their distinct admitted patients, by type and person attribute.

    Patients without the attribute are excluded. Cells with no matches are null.
    """
    visits_df = get_live_visits(records, started_in=period)
    if admitted_patients:
        per_patient_df = (
            filter_admitted_visits(visits_df, records)
            .select("visit_type", "patient_id", lit(1).alias("count"))
            .distinct()
        )
    else:
        per_patient_df = visits_df.groupBy("visit_type", "patient_id").count()
    enriched_df = with_patient(
        per_patient_df, records, "patient_id", attributes={"category": attribute}
    )
    agg_exprs = [
        F.sum(when(lower("category") == category.lower(), col("count"))).alias(column)
        for column, category in map_columns_to_labels(categories).items()
    ]
    return (
        enriched_df.where("category IS NOT NULL").groupBy("visit_type").agg(*agg_exprs)
    )


@job
def visit_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write the period's visit counts by type in display order, with an outpatient total."""
    counts_df = count_visits_by_type(Records(spark, data_dir), period)
    return publish(counts_df, output, order_by=["display_order", "label"])


@job
def ipd_opd_visit_count(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write the period's inpatient and outpatient visit counts."""
    return publish(
        count_inpatient_and_outpatient_visits(Records(spark, data_dir), period), output
    )


@job
def visits_by_nationality(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write counts of non-resident visits by visit type and nationality category."""
    return publish(
        count_by_category(Records(spark, data_dir), period, **options), output
    )


@job
def admissions_by_nationality(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write counts of admitted non-residents by visit type and nationality category."""
    return publish(
        count_by_category(
            Records(spark, data_dir), period, admitted_patients=True, **options
        ),
        output,
    )
