"""Laboratory workload reports, and listings of lab orders and results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_if, expr, when

from wardbook.clinical.details import (
    NO_ENCOUNTER_FILTER,
    NO_DETAILS,
    Details,
    EncounterFilter,
    with_encounter_details,
)
from wardbook.clinical.labs import (
    HAS_VALUE,
    get_current_results,
    get_current_results_for_cohort,
    get_results_last_saved_in,
)
from wardbook.clinical.orders import LAB_ORDER, get_uncancelled_orders
from wardbook.clinical.patients import IDENTITY_FIELDS, with_patient
from wardbook.defaults import REPORTING_YEAR
from wardbook.functions.columns import as_list, map_columns_to_labels, holds
from wardbook.functions.labels import SEX_GROUPS, sex_group
from wardbook.functions.text import plain_number
from wardbook.functions.value_filter import ValueFilter
from wardbook.jobs import job
from wardbook.operators.crosstab import crosstab_cells, pivot_fixed_columns
from wardbook.operators.filters import filter_by_labels
from wardbook.operators.joins import allow_skew_split, fill_missing_counts
from wardbook.operators.pruning import Cohort
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

# Result type of tests whose value is chosen from a list, such as positive or negative.
DEFAULT_CHOICE = "D"

STANDARD_TESTS = ("HIV ELISA (Blood)", "Albumin", "MCH")
STANDARD_ORDER_LISTING = {
    "tests": ("Haemoglobin (Blood)",),
    "values": ("10..100",),
    "details": Details(
        patient=("identifier", "gender", "city_village"),
        patient_attributes=("education",),
        visit=("visit_type",),
        visit_attributes=("Visit Status",),
        providers=True,
        exclude=("patient_id", "test", "result_text"),
    ),
}


def count_results_per_test(
    records: Records, period: Period, *, corrected: bool = False
) -> DataFrame:
    """Count non-empty results last saved in the period, for each active test that has a department.

    Only tests with a list of choices get positive and negative counts. By default, `positive` counts normal
    results to match the legacy report. With `corrected`, it counts abnormal results.
    """
    is_choice = col("result_type") == DEFAULT_CHOICE
    is_positive = col("abnormal") if corrected else ~col("abnormal")
    counts = (
        get_results_last_saved_in(records, period)
        .where(HAS_VALUE)
        .groupBy("concept_id")
        .agg(
            count("*").alias("total_count"),
            count_if(is_choice & is_positive).alias("positive"),
            count_if(is_choice & ~is_positive).alias("negative"),
        )
    )
    tests = records.concept.where(
        "lab_test.is_active = 'Y' AND lab_test.section IS NOT NULL"
    )
    has_choices = array_contains("lab_test.result_types", DEFAULT_CHOICE)
    return fill_missing_counts(tests, counts, ["concept_id"]).select(
        "concept_id",
        col("lab_test.section").alias("department"),
        col("full_name").alias("test"),
        "total_count",
        *[
            when(has_choices, col(column)).alias(column)
            for column in ("positive", "negative")
        ],
    )


def list_patients_with_results(
    records: Records,
    period: Period,
    *,
    tests: Sequence[str] = STANDARD_TESTS,
    outcomes: Sequence[str] = (),
    details: Details = Details(patient=IDENTITY_FIELDS),
) -> DataFrame:
    """List current, non-empty results with a 'normal' or 'abnormal' outcome, for samples taken in the period."""
    has_outcome = expr(f"{HAS_VALUE} AND abnormal IS NOT NULL")
    predicate = (
        has_outcome
        & period.covers("accession_time")
        & records.dictionary.asks(*as_list(tests))
    )
    results = get_current_results(records, predicate).selectExpr(
        "*", "if(abnormal, 'abnormal', 'normal') AS outcome"
    )
    filtered = records.dictionary.describe(
        filter_by_labels(results, "outcome", outcomes), "concept_id", test="full_name"
    )
    rows = details.add_patient(filtered, records, "patient_id", age_on="accession_time")
    result_columns = ["test", "accession_time", "value", "outcome"]
    return details.arrange(
        rows, ["result_id", "patient_id"], details.patient_columns, result_columns
    )


def get_ordered_tests(
    records: Records, period: Period, tests: Sequence[str] = ()
) -> DataFrame:
    """Return uncancelled lab orders created in the period, with the test name in `test`."""
    orders = get_uncancelled_orders(records, [LAB_ORDER], period)
    if tests:
        orders = orders.where(records.dictionary.asks(*as_list(tests)))
    return records.dictionary.describe(orders, "concept_id", test="full_name")


def list_lab_orders(
    records: Records,
    period: Period,
    *,
    tests: Sequence[str] = (),
    values: Sequence[str] = (),
    referred_out: bool = True,
    setting: EncounterFilter = NO_ENCOUNTER_FILTER,
    details: Details = NO_DETAILS,
) -> DataFrame:
    """Return one row per ordered test and current result.

    `values` filters to results that fall in one of its numeric ranges or equal one of its literals. Without
    it, orders that have no result yet are included. `referred_out=False` excludes tests sent to another lab.
    """
    orders = get_ordered_tests(records, period, tests).selectExpr(
        "order_id", "patient_id", "encounter_id", "test", "date_created AS ordered_at"
    )
    order_cohort = Cohort.of(orders)
    results = get_current_results_for_cohort(
        records, order_cohort.select("order_id"), "order_id"
    ).select(
        "result_id",
        "order_id",
        "abnormal",
        "referred_out",
        col("value").alias("result_text"),
        plain_number("value").alias("result_value"),
    )
    if values:
        value_filter = ValueFilter.parse(values)
        results = results.where(
            value_filter.in_range("result_value")
            | col("result_text").isin(*value_filter.literals)
        )
    rows = order_cohort.rows.join(
        allow_skew_split(results), "order_id", "inner" if values else "left"
    )
    if not referred_out:
        rows = rows.where(~holds("referred_out"))

    enriched = with_encounter_details(rows, records, details, setting, "patient_id")
    return details.arrange(
        details.add_patient(enriched, records, "patient_id", age_on="ordered_at"),
        ["result_id", "order_id", "patient_id", "test", "ordered_at"],
        ["result_text", "result_value", "abnormal", "referred_out"],
        details.patient_columns,
        details.provider_columns,
        details.visit_columns,
    )


def count_tested_patients_by_sex(
    records: Records, period: Period, *, tests: Sequence[str] = ()
) -> DataFrame:
    """Count distinct patient identifiers by ordered test and sex, whether or not the order has a result."""
    patient_tests = (
        get_ordered_tests(records, period, tests)
        .where("test IS NOT NULL")
        .select("test", "patient_id")
        .distinct()
    )
    enriched = with_patient(
        patient_tests, records, "patient_id", ["identifier", "gender"]
    )
    cells = crosstab_cells(
        enriched.withColumn("sex", sex_group("gender")),
        ["test"],
        ["sex"],
        ["identifier"],
    )
    return pivot_fixed_columns(
        cells, ["test"], "sex", map_columns_to_labels(SEX_GROUPS)
    ).drop("is_total")


@job
def lab_test_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write total, positive and negative lab result counts per department and active test."""
    counts = count_results_per_test(Records(spark, data_dir), period, **options)
    return publish(counts, output, order_by=["department", "test"])


@job
def patients_with_lab_results(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write the patients with normal or abnormal results for the selected tests."""
    return publish(
        list_patients_with_results(Records(spark, data_dir), period, **options), output
    )


@job
def lab_order_listing(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write ordered tests with their results. Defaults to haemoglobin results from 10 to 100."""
    return publish(
        list_lab_orders(
            Records(spark, data_dir), period, **STANDARD_ORDER_LISTING | options
        ),
        output,
    )


@job
def lab_test_gender_crosstab(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Write distinct patient counts by ordered lab test and sex."""
    return publish(
        count_tested_patients_by_sex(Records(spark, data_dir), period, **options),
        output,
    )
