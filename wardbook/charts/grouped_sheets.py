"""Sheets that group a form's observations by the value of one of its questions, of any data type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count, lit

from wardbook.clinical.forms import get_form_members
from wardbook.clinical.observations import latest, observations, with_display_value
from wardbook.clinical.visits import join_to_visits, get_live_visits, get_recent_visits
from wardbook.functions.columns import as_list, snake_case, deduplicate_names
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels
from wardbook.operators.joins import join_aggregate, union_by_name
from wardbook.operators.reshape import collect_cells, pivot_cells
from wardbook.session import run_concurrently
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize
from wardbook.sources.sinks import ReportBundle


@dataclass(frozen=True)
class GroupedSheet:
    """Configuration for a sheet that groups the records of `form_names` or a `template` by `grouped_by`.

    With `form_names`, a record is one encounter's observations from those forms. With `template`, it is the
    direct children of one root observation. `visits` limits the sheet to each patient's most recent visits.
    If `questions` is empty, all questions are included.
    """

    grouped_by: str
    form_names: Sequence[str] = ()
    template: str | None = None
    visits: int | None = None
    questions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if bool(self.form_names) == bool(self.template):
            raise ValueError("a sheet needs either form names or a template")

    @property
    def title(self) -> str:
        return self.template or ", ".join(as_list(self.form_names))


STANDARD_SHEETS = (
    GroupedSheet("Type Of Visit", form_names=["Child Welfare"]),
    GroupedSheet("Pain Score", form_names=["Test Form"]),
    GroupedSheet(
        "Specimen Collection Date", template="Bacteriology Concept Set", visits=1
    ),
)

_ROW_KEYS = ["patient_id", "group_value"]


def _get_sheet_observations(records: Records, sheet: GroupedSheet) -> DataFrame:
    """Return the sheet's observations that have a `value`, with their `record_id` and the visit's patient."""
    visits = (
        get_recent_visits(records, sheet.visits)
        if sheet.visits
        else get_live_visits(records)
    )
    visits = visits.select("visit_id", "patient_id")
    if sheet.template:
        root_obs = join_to_visits(
            observations(records, [sheet.template]), records, visits
        )
        root_obs = root_obs.selectExpr(
            "obs_id AS form_id", "obs_id AS record_id", "patient_id"
        )
        obs = get_form_members(root_obs, observations(records), records, levels=1)
    else:
        obs = join_to_visits(
            filter_by_labels(observations(records), "form_name", sheet.form_names),
            records,
            visits,
        )
        obs = obs.withColumnRenamed("encounter_id", "record_id")
    non_null_obs = with_display_value(obs, records).where("value IS NOT NULL")
    return non_null_obs.select(
        "record_id", "patient_id", "obs_id", "obs_datetime", "concept_id", "value"
    )


def build_grouped_sheet(records: Records, sheet: GroupedSheet) -> DataFrame:
    """Return one row per patient and `group_value`, with a `records` count and the other answers as `cells`."""
    dictionary = records.dictionary
    obs = materialize(_get_sheet_observations(records, sheet))
    is_group_question = dictionary.asks(sheet.grouped_by)
    group_values = (
        obs.where(is_group_question)
        .groupBy("record_id", "patient_id")
        .agg(latest("value").alias("group_value"))
    )
    cell_obs = obs.where(~is_group_question).drop("patient_id")
    if sheet.questions:
        cell_obs = cell_obs.where(dictionary.asks(*as_list(sheet.questions)))
    labeled_obs = dictionary.describe(
        cell_obs, "concept_id", how="inner", heading="full_name"
    )
    cells = collect_cells(
        join_aggregate(labeled_obs, group_values, "record_id", "inner"),
        _ROW_KEYS,
        order="obs_id",
    )
    sheet_df = (
        group_values.groupBy(*_ROW_KEYS)
        .agg(count("*").alias("records"))
        .join(cells, _ROW_KEYS, "left")
    )
    return sheet_df.withColumn("cells", coalesce("cells", array()))


@job
def obs_to_obs_sheet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sheets: Sequence[GroupedSheet] = STANDARD_SHEETS,
) -> DataFrame:
    """Write forms grouped by one of their answers, pivoted to one column per question found.

    Returns the rows of all sheets with their cells as an array, so the schema does not depend on the data.
    """
    records = Records(spark, data_dir)
    folders = deduplicate_names(snake_case(sheet.title) for sheet in sheets)
    with ReportBundle(spark, output, f"{sheets} of {data_dir}") as bundle:

        def write_sheet(sheet: GroupedSheet, folder: str) -> DataFrame:
            sheet_df = materialize(build_grouped_sheet(records, sheet))
            bundle.publish(pivot_cells(sheet_df), folder)
            return sheet_df.select(lit(sheet.title).alias("sheet"), "*")

        return union_by_name(
            run_concurrently(spark, write_sheet, list(zip(sheets, folders)))
        )
