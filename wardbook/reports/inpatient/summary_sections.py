"""Printable discharge summary with sections and items configured by a layout file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from wardbook.clinical.admissions import filter_admitted_visits
from wardbook.clinical.observations import observations, with_display_value
from wardbook.clinical.patients import ADDRESS_FIELDS, with_patient
from wardbook.clinical.visits import get_live_visits
from wardbook.functions.columns import explode_matching_cases
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.operators.joins import union_by_name
from wardbook.operators.pruning import Cohort
from wardbook.plans.options import CatalogError, ReportOptions, read_json
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish

DEFAULT_LAYOUT_PATH = (
    f"file://{Path(__file__).resolve().with_name('summary_layout.json')}"
)


@dataclass(frozen=True)
class Section:
    """Configuration for one section. Questions show the visit's latest value, or the earliest if `initial` is set."""

    name: str
    display_order: int
    attributes: Sequence[str] = ()
    address_fields: Sequence[str] = ()
    questions: Sequence[str] = ()
    initial: bool = False

    def line(self, item: str) -> Column:
        """Return the struct key that identifies an item's summary line within a visit."""
        key_fields = {
            "section": self.name,
            "display_order": self.display_order,
            "item": item,
        }
        return struct(
            *[lit(value).alias(column) for column, value in key_fields.items()]
        )


def read_layout(spark: SparkSession, path: str) -> list[Section]:
    """Parse a JSON object that maps section names to their options, as in `summary_layout.json`."""
    sections = []
    for name, raw_options in read_json(spark, path, dict).items():
        options = ReportOptions(raw_options)
        section = Section(
            name,
            int(options.value("displayOrder")),
            *(
                options.names(key)
                for key in ("patientAttributes", "addressFields", "questions")
            ),
            initial=options.choice("scope", {"latest": False, "initial": True}),
        )
        options.refuse_others()
        if unknown := set(section.address_fields).difference(ADDRESS_FIELDS):
            raise CatalogError(f"unknown address fields {sorted(unknown)}")
        sections.append(section)
    return sections


def _build_patient_lines(
    records: Records, visits: Cohort, sections: Sequence[Section]
) -> DataFrame:
    fields = sorted({field for section in sections for field in section.address_fields})
    attribute_names = sorted(
        {name for section in sections for name in section.attributes}
    )
    aliases = {name: f"attribute_{index}" for index, name in enumerate(attribute_names)}
    items = [
        (section.line(field), field)
        for section in sections
        for field in section.address_fields
    ]
    items += [
        (section.line(name), aliases[name])
        for section in sections
        for name in section.attributes
    ]
    non_null_lines = explode_matching_cases(
        (isnotnull(column), line_key.withField("value", col(column)))
        for line_key, column in items
    )
    enriched = with_patient(
        visits.rows,
        records,
        "patient_id",
        fields,
        dict(zip(aliases.values(), attribute_names)),
    )
    return enriched.withColumn("line", non_null_lines).selectExpr(
        "visit_id", "line.*", "NULL::timestamp_ntz AS recorded_at"
    )


def _build_question_lines(
    records: Records, visits: Cohort, sections: Sequence[Section]
) -> DataFrame:
    items = [
        (section, question) for section in sections for question in section.questions
    ]
    answers = with_display_value(
        observations(records, [question for _, question in items]), records
    )
    encounters = visits.select("visit_id").join(
        exclude_voided(records.encounter).select("encounter_id", "visit_id"), "visit_id"
    )
    line_keys = explode_matching_cases(
        (records.dictionary.asks(item), section.line(item)) for section, item in items
    )
    answer = struct("obs_datetime", "obs_id", "value")
    use_earliest = col("line.section").isin(
        [section.name for section in sections if section.initial]
    )
    selected_answer = coalesce(
        F.min(when(use_earliest, answer)), F.max(when(~use_earliest, answer))
    )
    return (
        answers.where("value IS NOT NULL")
        .join(encounters, "encounter_id")
        .withColumn("line", line_keys)
        .groupBy("visit_id", "line")
        .agg(selected_answer.alias("chosen"))
        .selectExpr(
            "visit_id", "line.*", "chosen.value", "chosen.obs_datetime AS recorded_at"
        )
    )


def list_summary_lines(records: Records, sections: Sequence[Section]) -> DataFrame:
    """Return one row per admitted visit and non-null item. Text values are kept verbatim, including blanks."""
    builders = (
        [_build_patient_lines]
        if any(section.attributes or section.address_fields for section in sections)
        else []
    )
    builders += (
        [_build_question_lines]
        if any(section.questions for section in sections)
        else []
    )
    if not builders:
        raise CatalogError("the layout has no items")
    visits = Cohort.of(
        filter_admitted_visits(
            get_live_visits(records).select("visit_id", "patient_id"), records
        )
    )
    return union_by_name(build(records, visits, sections) for build in builders)


@job
def discharge_summary_sections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: str = DEFAULT_LAYOUT_PATH,
) -> DataFrame:
    """Write each admitted visit's discharge summary lines in display order, as configured by the layout file."""
    lines = list_summary_lines(Records(spark, data_dir), read_layout(spark, layout))
    return publish(
        lines, output, order_by=["visit_id", "display_order", "section", "item"]
    )
