"""Recent entries from all dashboard sections as a single long-format table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from wardbook.clinical.diagnoses import CODED_DIAGNOSIS
from wardbook.clinical.labs import get_current_results
from wardbook.clinical.observations import observations
from wardbook.clinical.orders import get_uncancelled_orders
from wardbook.clinical.programs import get_enrollments
from wardbook.clinical.visits import get_live_visits, get_recent_visits
from wardbook.functions.columns import explode_matching_cases
from wardbook.functions.dates import as_date
from wardbook.functions.labels import recode
from wardbook.jobs import job
from wardbook.operators.filters import filter_by_labels, exclude_voided
from wardbook.operators.joins import join_aggregate, union_by_name
from wardbook.sources.records import Records
from wardbook.sources.sinks import publish


@dataclass(frozen=True)
class Section:
    """A dashboard section showing entries of one `source` from the patient's most recent `visits` (all if None).

    The sources 'visits', 'lab_results', 'programs' and 'conditions' take no `names`. The others require them:
    questions for 'answers', root questions for 'panels', order types for 'orders' and form names for
    'forms'. Programs and conditions do not belong to a visit.
    """

    name: str
    source: str
    visits: int | None = None
    names: Sequence[str] = ()


STANDARD_SECTIONS = (
    Section("visit", "visits", visits=8),
    Section("lab", "lab_results", visits=6),
    Section("disposition", "answers", visits=1, names=("Disposition",)),
    Section("diagnosis", "answers", names=(CODED_DIAGNOSIS,)),
    Section(
        "panel",
        "panels",
        visits=2,
        names=("Vitals", "Second Vitals", "History and Examination"),
    ),
    Section("program", "programs"),
    Section("condition", "conditions"),
)

# The concept ID column used to look up an observation's title, by source.
_TITLE_COLUMN_BY_SOURCE = {"answers": "value_coded", "panels": "concept_id"}


def _entries(
    df: DataFrame,
    key_column: str,
    section: Column,
    entry_id_expr: str,
    date_column: str,
    title_column: str,
) -> DataFrame:
    """Project rows onto the common entry schema. `key_column` is the encounter, visit or patient ID column."""
    entries = df.select(
        key_column,
        section,
        expr(entry_id_expr).cast("bigint"),
        as_date(date_column),
        title_column,
    )
    return entries.toDF(key_column, "section", "entry_id", "entry_date", "title")


def _build_observation_entries(
    records: Records, sections: Sequence[Section]
) -> DataFrame:
    """Build the entries for all 'answers' and 'panels' sections in a single scan."""
    obs = observations(
        records, [name for section in sections for name in section.names]
    )
    matching_section = explode_matching_cases(
        (
            records.dictionary.asks(*section.names),
            struct(
                lit(section.name).alias("section"),
                col(_TITLE_COLUMN_BY_SOURCE[section.source]).alias("title_id"),
            ),
        )
        for section in sections
    )
    section_obs = obs.withColumn("shown", matching_section).select("*", "shown.*")
    obs_with_title = records.dictionary.describe(
        section_obs, "title_id", title="full_name"
    )
    return _entries(
        obs_with_title,
        "encounter_id",
        col("section"),
        "obs_id",
        "obs_datetime",
        "title",
    )


def _build_section_entries(records: Records, section: Section) -> DataFrame:
    section_name = lit(section.name)
    match section.source:
        case "visits":
            return _entries(
                get_live_visits(records),
                "visit_id",
                section_name,
                "visit_id",
                "date_started",
                "visit_type",
            )
        case "lab_results":
            results = records.dictionary.describe(
                get_current_results(records), "concept_id", test="full_name"
            )
            return _entries(
                results, "visit_id", section_name, "result_id", "accession_time", "test"
            )
        case "orders":
            orders = records.dictionary.describe(
                get_uncancelled_orders(records, section.names),
                "concept_id",
                item="full_name",
            )
            return _entries(
                orders, "encounter_id", section_name, "order_id", "date_created", "item"
            )
        case "forms":
            form_obs = filter_by_labels(
                observations(records).where("form_name IS NOT NULL"),
                "form_name",
                section.names,
            )
            forms = form_obs.groupBy("encounter_id", "form_name").agg(
                F.min("obs_id").alias("first_id"),
                F.min("obs_datetime").alias("filled_at"),
            )
            return _entries(
                forms,
                "encounter_id",
                section_name,
                "first_id",
                "filled_at",
                "form_name",
            )
        case "programs":
            return _entries(
                get_enrollments(records),
                "patient_id",
                section_name,
                "patient_program_id",
                "date_enrolled",
                "program",
            )
        case "conditions":
            conditions = records.person.selectExpr(
                "person_id AS patient_id", "posexplode(conditions) AS (place, entry)"
            )
            return _entries(
                conditions,
                "patient_id",
                section_name,
                "place + 1",
                "entry.onset_date",
                "entry.name",
            )
    raise ValueError(
        f"section {section.name!r} has the unknown source {section.source!r}"
    )


def _apply_visit_limits(
    entries: DataFrame, records: Records, sections: Sequence[Section]
) -> DataFrame:
    """Keep entries from non-voided visits within their section's visit limit, and add the visit's `patient_id`."""
    limits = {
        section.name: section.visits
        for section in sections
        if section.visits is not None
    }
    visit_ranks = get_recent_visits(records, max(limits.values(), default=0)).select(
        "visit_id", "rank"
    )
    visits = (
        get_live_visits(records)
        .select("visit_id", "patient_id")
        .join(visit_ranks, "visit_id", "left")
    )
    entries_with_limit = join_aggregate(
        entries, visits, "visit_id", "inner"
    ).withColumn("most", recode("section", limits))
    return entries_with_limit.where("most IS NULL OR rank <= most").drop(
        "visit_id", "rank", "most"
    )


def build_timeline(
    records: Records, *, sections: Sequence[Section] = STANDARD_SECTIONS
) -> DataFrame:
    """Return one row per patient, section and entry. Visits are ranked only once for all sections."""
    entry_dfs = [
        _build_section_entries(records, section)
        for section in sections
        if section.source not in _TITLE_COLUMN_BY_SOURCE
    ]
    if obs_sections := [
        section for section in sections if section.source in _TITLE_COLUMN_BY_SOURCE
    ]:
        entry_dfs.append(_build_observation_entries(records, obs_sections))
    encounter_dfs, visit_dfs, patient_dfs = (
        [df for df in entry_dfs if key_column in df.columns]
        for key_column in ("encounter_id", "visit_id", "patient_id")
    )
    if encounter_dfs:
        encounters = exclude_voided(records.encounter).select(
            "encounter_id", "visit_id"
        )
        visit_dfs.append(
            union_by_name(encounter_dfs)
            .join(encounters, "encounter_id")
            .drop("encounter_id")
        )
    if visit_dfs:
        patient_dfs.append(
            _apply_visit_limits(union_by_name(visit_dfs), records, sections)
        )
    return union_by_name(patient_dfs).select(
        "patient_id", "section", "entry_id", "entry_date", "title"
    )


@job
def patient_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the recent dashboard entries for all patients, applying each section's visit limit."""
    return publish(build_timeline(Records(spark, data_dir), **options), output)
