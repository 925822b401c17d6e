"""Profile the members recorded under each group question, and their completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardbook.clinical.forms import get_form_members
from wardbook.clinical.observations import observations, with_display_value
from wardbook.defaults import REPORTING_YEAR
from wardbook.jobs import job
from wardbook.operators.sizing import (
    Sample,
    count_distinct_per_column,
    deduplicate_rows,
    repartition_by_size,
)
from wardbook.period import Period
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize

_GROUP_MEMBER_KEYS = ["group_concept_id", "member_concept_id"]

# Maps each metric of a (group, member) pair to the column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {
    "filled_heads": "form_id",
    "observations": "obs_id",
    "patients": "person_id",
    "distinct_values": "value",
}


def count_members(
    records: Records, period: Period, *, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage per (group, member) question pair. Groups are in the period; members have any depth or date.

    `heads` counts a group's instances, and `filled_heads` those with a value for the member. Empty `groups` means all.
    """
    group_obs = observations(records, groups or None, period)
    group_obs = group_obs.selectExpr(
        "obs_id AS form_id", "concept_id AS group_concept_id"
    )
    values = with_display_value(observations(records), records).where(
        "value IS NOT NULL"
    )
    candidates = (
        get_form_members(group_obs, values, records)
        if groups
        else _find_members_of_all_groups(values, records, period)
    )
    members = candidates.where("obs_id <> form_id")
    counts = count_distinct_per_column(
        members.withColumnRenamed("concept_id", _GROUP_MEMBER_KEYS[1]),
        _GROUP_MEMBER_KEYS,
        _DISTINCT_COUNT_COLUMNS,
    )
    counts = counts.join(
        group_obs.groupBy(_GROUP_MEMBER_KEYS[0]).agg(count("*").alias("heads")),
        _GROUP_MEMBER_KEYS[0],
    )
    labeled = records.dictionary.describe(
        counts, _GROUP_MEMBER_KEYS[0], group_name="full_name"
    )
    labeled = records.dictionary.describe(
        labeled, _GROUP_MEMBER_KEYS[1], member_name="full_name"
    )
    return labeled.select(
        *_GROUP_MEMBER_KEYS,
        "group_name",
        "member_name",
        "heads",
        *_DISTINCT_COUNT_COLUMNS,
    )


def _find_members_of_all_groups(
    fields: DataFrame, records: Records, period: Period
) -> DataFrame:
    """Find the members of every group. Most observations are leaves, so they must be pruned from the traversal.

    A single join finds the parents: groups in the period, and nested groups of any date that may be under them.
    """
    sample = Sample.of(observations(records).select("obs_group_id"))
    in_period = period.covers("obs_datetime").alias("is_head")
    obs = observations(records).select(
        "obs_id", "obs_group_id", "concept_id", in_period
    )
    parents = materialize(
        _filter_with_children(
            obs.where("is_head OR obs_group_id IS NOT NULL"), records, sample
        )
    )
    group_obs = parents.where("is_head").selectExpr(
        "obs_id AS form_id", "concept_id AS group_concept_id"
    )
    return get_form_members(group_obs, fields, records, through=parents, sample=sample)


def _filter_with_children(df: DataFrame, records: Records, sample: Sample) -> DataFrame:
    """Keep rows that have a non-voided child. `sample` is drawn from the `obs_group_id` of non-voided observations."""
    # An observation can appear on both sides of the join: as itself, and as a child referencing its parent.
    join_size = 2 * sample.table_size()
    parent_ids = deduplicate_rows(
        observations(records).select("obs_group_id"), join_size, sample
    ).dropna()
    return repartition_by_size(df, join_size, "obs_id").join(
        parent_ids.toDF("obs_id"), "obs_id", "left_semi"
    )


@job
def group_member_coverage(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR, **options
) -> DataFrame:
    """Resolve every group question to its members and measure the completeness of each member."""
    return count_members(Records(spark, data_dir), period, **options)
