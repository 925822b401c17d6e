"""Observation panels and their values for the patient dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from wardbook.clinical.forms import get_form_members
from wardbook.clinical.observations import observations, with_display_value
from wardbook.clinical.visits import join_to_visits, get_recent_visits
from wardbook.functions.columns import explode_matching_cases
from wardbook.jobs import job
from wardbook.operators.joins import union_by_name
from wardbook.operators.ranking import latest_per_key
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize


@dataclass(frozen=True)
class Panel:
    """Configuration for a panel that shows `questions` from each patient's most recent `visits`.

    If `latest_only` is set, only the latest value per visit and question is shown.
    """

    name: str
    questions: Sequence[str]
    visits: int = 2
    latest_only: bool = False


_FORMS = (
    "Vitals",
    "Second Vitals",
    "History and Examination",
    "Gynaecology",
    "Obstetrics",
)
DASHBOARD = (
    *(Panel(form, [form]) for form in _FORMS),
    Panel(
        "Nutritional Values",
        ["Height", "Weight", "BMI", "BMI Status"],
        latest_only=True,
    ),
)

_ROOT_COLUMNS = ["panel", "form_id", "patient_id", "visit_id"]
_ANSWER_COLUMNS = ["obs_id", "concept_id", "value", "obs_datetime"]


def _get_root_observations(records: Records, panels: Sequence[Panel]) -> DataFrame:
    """Return the observations for the panels' questions, one row per matching panel, in a single scan."""
    dictionary = records.dictionary
    questions = [question for panel in panels for question in panel.questions]
    visits = get_recent_visits(records, max(panel.visits for panel in panels)).select(
        "visit_id", "patient_id", "rank"
    )
    obs = join_to_visits(
        with_display_value(observations(records, questions), records), records, visits
    )
    panel_cases = []
    for panel in panels:
        matches_panel = dictionary.asks(*panel.questions) & (
            col("rank") <= panel.visits
        )
        # Deduplicating by obs_id keeps every observation; latest_only panels deduplicate by question instead.
        dedup_key = col("obs_id").cast("string")
        if panel.latest_only:
            matches_panel = matches_panel & isnotnull("value")
            dedup_key = dictionary.spelled("concept_id", panel.questions)
        panel_cases.append(
            (
                matches_panel,
                struct(lit(panel.name).alias("panel"), dedup_key.alias("slot")),
            )
        )
    panel_obs = obs.withColumn("showing", explode_matching_cases(panel_cases))
    latest_obs = latest_per_key(
        panel_obs, ["visit_id", "showing"], ["obs_datetime", "obs_id"]
    )
    return latest_obs.selectExpr(
        "showing.panel", "obs_id AS form_id", "patient_id", "visit_id", *_ANSWER_COLUMNS
    )


def build_panels(records: Records, *, panels: Sequence[Panel] = DASHBOARD) -> DataFrame:
    """Return one row per panel, root observation and value, covering each root and all its descendants."""
    root_obs = materialize(_get_root_observations(records, panels))
    answers = with_display_value(observations(records), records).select(
        *_ANSWER_COLUMNS, "obs_group_id"
    )
    descendants = (
        get_form_members(root_obs.select(*_ROOT_COLUMNS), answers, records)
        .where("obs_id <> form_id")
        .drop("obs_group_id")
    )
    non_null_obs = union_by_name([root_obs, descendants]).where("value IS NOT NULL")
    return records.dictionary.describe(
        non_null_obs, "concept_id", question="full_name"
    ).selectExpr(
        "panel",
        "form_id AS head_id",
        "obs_id",
        "patient_id",
        "visit_id",
        "question",
        "value",
        "obs_datetime",
    )


@job
def observation_panels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the values in each patient's vitals, history, obstetric and nutrition panels for recent visits."""
    return build_panels(Records(spark, data_dir), **options)
