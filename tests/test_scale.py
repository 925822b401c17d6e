"""Scalability tests for large, skewed tables: scan pruning, broadcast size limits and skew joins."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, row_number

from tests.compare import rows
from tests.physical_plans import get_physical_plan, find_unscalable_operators
from wardbook import Records
from wardbook.billing.approvals import apply_approval_rules
from wardbook.clinical.observations import observations, with_answer
from wardbook.clinical.patients import with_patient
from wardbook.clinical.visits import get_recent_visits
from wardbook.defaults import REPORTING_YEAR
from wardbook.operators.joins import join_aggregate, allow_skew_split
from wardbook.sources.sinks import publish

# Makes Spark plan a few megabytes as it would terabytes, without relying on the settings in `build_session`.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_SCALE_CONF}
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which one patient accounts for a third of the rows."""
    return spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 750) AS person_id"
    )


def get_final_adaptive_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_observation_scan_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(
        observations(Records(spark, sample_dir), ["Weight"], REPORTING_YEAR).select(
            "value_numeric"
        )
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(concept_id",
            "GreaterThanOrEqual(obs_datetime",
            "LessThan(obs_datetime",
        )
    )
    assert "value_text" not in plan and "Join" not in plan


def test_concept_dictionary_is_broadcast_only_within_size_limit(
    spark, small_dir, monkeypatch
):
    def get_answers():
        records = Records(spark, small_dir)
        return with_answer(records.obs, records).select("obs_id", "answer")

    broadcast_df = get_answers()
    monkeypatch.setattr("wardbook.sources.records.BROADCAST_LIMIT_BYTES", 100)
    shuffled_df = get_answers()
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert rows(broadcast_df) == rows(shuffled_df)


def test_with_patient_uses_skew_join(spark, sample_dir, facts):
    enriched_df = with_patient(
        facts, Records(spark, sample_dir), "person_id", ["identifier"], ["education"]
    )
    assert "skew=true" in get_final_adaptive_plan(
        enriched_df.agg(F.max("id"), F.count("identifier"), F.count("education"))
    )


def test_join_aggregate_uses_skew_join(facts):
    summary_df = facts.groupBy("person_id").agg(F.max("id").alias("last_id"))
    total_distance = F.sum(col("last_id") - col("id"))
    assert "skew=true" in get_final_adaptive_plan(
        join_aggregate(facts, summary_df, "person_id").agg(total_distance)
    )
    assert "skew=true" not in get_final_adaptive_plan(
        facts.join(summary_df, "person_id", "left").agg(total_distance)
    )


def test_allow_skew_split_enables_skew_join_before_grouping_by_join_key(
    spark, sample_dir, facts
):
    joined_df = with_patient(facts, Records(spark, sample_dir), "person_id", ["gender"])
    agg_exprs = F.max("id"), F.count("gender")
    assert "skew=true" in get_final_adaptive_plan(
        allow_skew_split(joined_df).groupBy("person_id").agg(*agg_exprs)
    )
    assert "skew=true" not in get_final_adaptive_plan(
        joined_df.groupBy("person_id").agg(*agg_exprs)
    )


def test_recent_visits_are_limited_before_shuffle(spark, sample_dir):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_physical_plan(get_recent_visits(Records(spark, sample_dir), 5)),
    )


def test_sorted_report_distributes_skewed_sort_key_across_files(facts):
    rows_per_file = [
        count
        for _, count in rows(
            publish(facts, order_by=["person_id"]).groupBy(input_file_name()).count()
        )
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 10


def test_each_billing_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_final_adaptive_plan(apply_approval_rules(Records(spark, sample_dir))).count(
            "from_json"
        )
        == 2
    )


def test_plan_check_detects_cross_joins_and_unpartitioned_windows(facts):
    assert find_unscalable_operators([get_physical_plan(facts.crossJoin(facts))]) == [
        "a cross join"
    ]
    numbered_df = facts.select(row_number().over(Window.orderBy("person_id")))
    assert find_unscalable_operators([get_physical_plan(numbered_df)]) == [
        "a window over one partition"
    ]
