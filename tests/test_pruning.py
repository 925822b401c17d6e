"""Check that reports use predicate pushdown where possible and avoid shuffling irrelevant rows."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import rows
from tests.hospital import JANUARY
from tests.physical_plans import (
    get_physical_plan,
    recording_written_plans,
    measure_shuffle_records,
    collect_task_metrics,
)
from tests.test_scale import as_if_large
from wardbook import Records
from wardbook.clinical.diagnoses import get_confirmed_diagnoses
from wardbook.jobs import get_all_jobs
from wardbook.operators import pruning
from wardbook.operators.intervals import join_events_to_intervals
from wardbook.reports.diagnostics.laboratory import (
    list_lab_orders,
    list_patients_with_results,
)
from wardbook.reports.forms.listings import list_forms
from wardbook.reports.morbidity.diagnoses import count_patients_by_sex

__all__ = ["as_if_large"]


def get_pushed_filters(spark, data_dir, job_name, table):
    """Return the pushed filters for each scan of the given table in a job."""
    with recording_written_plans() as plans:
        plans.append(get_physical_plan(get_all_jobs()[job_name](spark, data_dir)))
    return re.findall(
        rf"/{table}\.parquet\], .*PushedFilters: \[(.*), ReadSchema", "".join(plans)
    )


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("eye_clinic_summary", "obs", r"\(obs_datetime.*In\(value_coded"),
        ("inpatient_activity_report", "obs", r"(In|EqualTo)\((concept_id|value_coded)"),
        ("morbidity_by_day", "obs", r"In\(value_coded"),
        ("diagnosis_count", "obs", r"In\(value_coded"),
        ("lab_test_counts", "lab_result", r"GreaterThanOrEqual\(lastupdated"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(spark, small_dir, name, table, pushed):
    scan_filters = get_pushed_filters(spark, small_dir, name, table)
    assert scan_filters and all(re.search(pushed, filters) for filters in scan_filters)


@pytest.mark.parametrize(
    "name", ["daily_census", "discharge_summaries", "inpatient_listing"]
)
def test_cohort_is_built_once(spark, small_dir, name):
    assert len(get_pushed_filters(spark, small_dir, name, "visit")) == 1


@pytest.mark.parametrize("name", ["vitals_form_listing", "template_encounter_listing"])
def test_form_roots_and_fields_are_each_scanned_once(spark, small_dir, name):
    assert (
        sum(
            "concept_id" in filters
            for filters in get_pushed_filters(spark, small_dir, name, "obs")
        )
        == 2
    )


def test_diagnoses_and_their_groups_are_each_scanned_once(spark, small_dir):
    assert len(get_pushed_filters(spark, small_dir, "diagnosis_count", "obs")) == 2


def test_materialized_form_roots_and_diagnoses_keep_null_keys_duplicate_ids_and_empty_forms(
    hospital,
):
    encounter_id = hospital.contact()
    empty_form_id = hospital.obs(None, "Vitals")
    duplicate_id = hospital.obs(encounter_id, "Vitals")
    hospital.obs(encounter_id, "Vitals", obs_id=duplicate_id)
    hospital.obs(encounter_id, "Pulse", 70, group=duplicate_id)
    hospital.obs(encounter_id, "Pulse", 99)
    group_id = hospital.diagnosis(encounter_id, "Gout")
    hospital.obs(
        None, "Coded Diagnosis", answer="Gout", group=group_id, obs_id=group_id + 1
    )
    hospital.obs(encounter_id, "Coded Diagnosis", answer="Gout")
    records = hospital.records()
    forms_df = list_forms(records, JANUARY, forms=["Vitals"], questions=["Pulse"])
    assert rows(forms_df, "form_id", "pulse") == [
        (empty_form_id, None),
        (duplicate_id, "70.00"),
    ]
    diagnoses_df = get_confirmed_diagnoses(records, JANUARY)
    assert rows(diagnoses_df, "encounter_id", "diagnosis") == [
        (None, "Gout"),
        (encounter_id, "Gout"),
    ]


def test_coverage_report_scan_count_is_independent_of_form_depth(hospital):
    def count_scans(depth):
        group_id = None
        for level in range(depth):
            group_id = hospital.obs(None, f"Level {level}", group=group_id)
        hospital.obs(None, "Pulse", 70, group=group_id)
        return len(
            get_pushed_filters(
                hospital.spark, hospital.data_dir(), "group_member_coverage", "obs"
            )
        )

    assert 0 < count_scans(1) == count_scans(4)


def test_surgeries_absconders_and_deliveries_share_a_scan(spark, small_dir):
    assert (
        len(get_pushed_filters(spark, small_dir, "inpatient_case_counts", "obs")) == 3
    )


def test_unrelated_forms_years_and_lab_tests_add_no_shuffle_records(hospital):
    def add_encounter(encounter_date, form, lab_test):
        encounter = hospital.contact(at=encounter_date)
        hospital.obs(
            encounter,
            "Pulse",
            70,
            group=hospital.obs(
                encounter, "Section", group=hospital.obs(encounter, form)
            ),
        )
        hospital.result(
            lab_test,
            "5",
            order_id=hospital.order(encounter, lab_test, "Lab Order"),
            abnormal=False,
        )
        return encounter

    def run_reports(records):
        return [
            rows(list_forms(records, JANUARY, forms=["Vitals"])),
            rows(count_patients_by_sex(records, JANUARY)),
            rows(list_lab_orders(records, JANUARY, tests=["MCH"])),
            rows(list_patients_with_results(records, JANUARY)),
        ]

    hospital.diagnosis(add_encounter("2019-01-10", "Vitals", "MCH"), "Gout")
    baseline_dir = hospital.data_dir()
    for _ in range(100):
        add_encounter("2019-01-10", "Other form", "RBS")
        hospital.diagnosis(add_encounter("2018-01-10", "Vitals", "RBS"), "Gout")
    all_records = hospital.records()
    expanded = Records(
        hospital.spark,
        baseline_dir,
        {"obs": all_records.obs, "lab_result": all_records.lab_result},
    )
    baseline = measure_shuffle_records(
        hospital.spark, lambda: run_reports(Records(hospital.spark, baseline_dir))
    )
    assert all(baseline[0]) and baseline[1] > 0
    assert (
        measure_shuffle_records(hospital.spark, lambda: run_reports(expanded))
        == baseline
    )


def test_cohort_size_is_computed_without_an_extra_scan(spark):
    ids_df = spark.range(1000).selectExpr("nullif(id % 7, 0) AS id")
    cohort, records_read = collect_task_metrics(
        spark, lambda: pruning.Cohort.of(ids_df), "Records Read"
    )
    assert cohort.size == sum(records_read) == 1000


def test_cohort_size_is_zero_when_empty_at_planning_time_or_runtime(spark):
    ids_df = spark.range(100)
    runtime_empty_df = ids_df.where("id * id < 0").distinct()
    for empty_df in (
        ids_df.where("false"),
        ids_df.limit(0),
        runtime_empty_df,
        ids_df.join(runtime_empty_df, "id"),
    ):
        assert pruning.Cohort.of(empty_df).size == 0


def test_saturated_bloom_filter_and_large_cohort_keep_all_matching_rows(
    spark, monkeypatch
):
    facts_df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-9000, 0, 3)
    monkeypatch.setattr(pruning, "FILTER_WORDS", 4)
    monkeypatch.setattr(pruning, "BROADCAST_ROWS", 10)
    assert 3000 < pruning.apply_bloom_filter(facts_df, "id", keys_df).count() < 20_000
    assert rows(pruning.Cohort.of(keys_df).join(facts_df, "id")) == rows(keys_df)


def test_interval_join_handles_50k_overlapping_intervals_on_one_key(spark):
    def timestamp_at(seconds_expr):
        return expr(
            f"timestamp_ntz '2031-05-01' + make_dt_interval(0, 0, 0, {seconds_expr})"
        )

    df = spark.range(50_000).withColumn("key", lit(1))
    intervals_df = df.withColumns(
        {
            "kind": lit("a"),
            "begins": timestamp_at("id"),
            "ends": timestamp_at("id + 1000"),
        }
    )
    events_df = df.withColumn("at", timestamp_at("id")).withColumnRenamed("id", "event")
    joined_df = join_events_to_intervals(
        events_df, intervals_df, key="key", moment="at", group="kind", interval_id="id"
    )
    assert rows(joined_df.groupBy(expr("id = greatest(event - 1000, 0)")).count()) == [
        (True, 50_000)
    ]
