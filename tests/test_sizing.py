"""Tests that partition sizing bounds the rows per task as inputs grow, without changing results."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.compare import assert_matches_statement, rows
from tests.hospital import JANUARY
from tests.physical_plans import recording_written_plans, collect_task_metrics
from tests.test_scale import get_final_adaptive_plan, as_if_large, facts
from wardbook import Records
from wardbook.jobs import get_all_jobs
from wardbook.operators import pruning, sizing
from wardbook.reports.forms.coverage import count_members
from wardbook.sources.schemas import get_schema
from wardbook.sources.scratch import materialize

__all__ = ["as_if_large", "facts"]


def test_coverage_report_bounds_task_size_with_skewed_patients_and_values(
    spark, hospital, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(pruning, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(pruning, "FILTER_WORDS", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    vitals_id = hospital.concept("Vitals")
    pulse_id = hospital.concept("Pulse")
    num_forms = 6000 * spark.sparkContext.defaultParallelism
    # Synthetic skew: each form has one pulse reading of 70, and half of the forms belong to one patient.
    obs_df = spark.range(2 * num_forms).selectExpr(
        "id AS obs_id",
        "if(id % 4 < 2, 0, id div 2) AS person_id",
        f"if(id % 2 = 0, {vitals_id}, {pulse_id}) AS concept_id",
        "if(id % 2 = 0, NULL, id - 1) AS obs_group_id",
        "if(id % 2 = 0, NULL, 70) AS value_numeric",
        "timestamp_ntz '2019-01-10' AS obs_datetime",
        "false AS voided",
    )
    records = Records(
        spark, hospital.data_dir(), {"obs": materialize(obs_df.to(get_schema("obs")))}
    )
    result, rows_read = collect_task_metrics(
        spark, lambda: rows(count_members(records, JANUARY)), "Total Records Read"
    )
    assert result == [
        (
            vitals_id,
            pulse_id,
            "Vitals",
            "Pulse",
            num_forms,
            num_forms,
            num_forms,
            num_forms // 2 + 1,
            1,
        )
    ]
    assert max(rows_read) < 1.2 * sizing.ROWS_PER_TASK


def test_large_cohort_uses_skew_join_without_losing_rows(spark, facts, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(pruning, "BROADCAST_ROWS", 10)
    entries_df = spark.range(-6000 * spark.sparkContext.defaultParallelism, 40)
    cohort = pruning.Cohort.of(
        entries_df.selectExpr("nullif(id div 2, 5) AS person_id", "id AS entry")
    )
    joined_df = cohort.join(facts, "person_id")
    assert "skew=true" in get_final_adaptive_plan(joined_df)
    assert rows(joined_df) == rows(facts.join(cohort.rows, "person_id"))


def test_cohort_above_row_limit_is_not_broadcast_despite_small_byte_size(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(pruning, "BROADCAST_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    cohort = pruning.Cohort.of(spark.range(2, 20).toDF("person_id"))
    assert "SortMergeJoin" in get_final_adaptive_plan(cohort.join(facts, "person_id"))


def test_precomputed_sample_sizes_partitions_for_one_to_many_join(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(pruning, "BROADCAST_ROWS", 10)
    facts_df = spark.range(15_000 * spark.sparkContext.defaultParallelism).selectExpr(
        "nullif(id % 3000, 0) AS id"
    )
    joined_df = pruning.Cohort.of(spark.range(3000)).join(
        facts_df, "id", sample=sizing.Sample.of(facts_df)
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == facts_df.dropna().count()
        and max(partition_sizes) < 1.5 * sizing.ROWS_PER_TASK
    )


def test_coverage_report_samples_observations_and_members_once_each(
    hospital, monkeypatch
):
    for module in (sizing, pruning):
        monkeypatch.setattr(module, "fits_the_cores", lambda rows, size: False)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    hospital.obs(None, "Pulse", 70, group=hospital.obs(None, "Vitals"))
    with recording_written_plans() as plans:
        report_df = hospital.run("group_member_coverage")
    assert rows(report_df, "group_name", "member_name", "observations") == [
        ("Vitals", "Pulse", 1)
    ]
    assert sum("Sample" in plan for plan in plans) == 2


@pytest.mark.parametrize("rows_per_task", [1000, sizing.ROWS_PER_TASK])
def test_distinct_counts_are_exact_with_nulls_and_skewed_values(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    df = spark.range(1500 * spark.sparkContext.defaultParallelism).selectExpr(
        "nullif(id % 3, 0) AS key",
        "if(id % 2 = 0, 7, id div 8) AS number",
        "if(id % 3 = 1, NULL, 'same') AS text",
    )
    counts_df = sizing.count_distinct_per_column(
        df, ["key"], {"numbers": "number", "texts": "text"}
    )
    assert rows(counts_df) == rows(
        df.groupBy("key").agg(count_distinct("number"), count_distinct("text"))
    )


@pytest.mark.parametrize("name", ["group_member_coverage", "lab_order_listing"])
def test_job_matches_sql_on_dirty_data_with_small_partitions(
    spark, scrambled_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(pruning, "BROADCAST_ROWS", 100)
    for module in (sizing, pruning):
        monkeypatch.setattr(module, "fits_the_cores", lambda rows, size: False)
    job = get_all_jobs()[name]
    assert assert_matches_statement(job(spark, scrambled_dir), job, scrambled_dir) > 0
