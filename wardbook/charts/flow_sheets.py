"""Flow sheets that pivot a patient's observations, drugs and lab results into columns over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, max_by, size, sort_array, when

from wardbook.clinical.forms import get_question_observations, aggregate_obs_groups
from wardbook.clinical.labs import HAS_VALUE, get_current_results
from wardbook.clinical.observations import (
    Field,
    ValueKind,
    get_field_observations,
    make_fields,
    latest,
    latest_values,
    observations,
    pivot_observations,
    with_display_value,
)
from wardbook.clinical.orders import get_prescriptions
from wardbook.clinical.visits import get_visit_encounters, get_recent_visits
from wardbook.functions.columns import Labels, any_of, map_columns_to_labels
from wardbook.functions.dates import as_date
from wardbook.jobs import job
from wardbook.operators.filters import exclude_voided
from wardbook.operators.joins import join_aggregate, allow_skew_split, union_by_name
from wardbook.sources.records import Records
from wardbook.sources.scratch import materialize

DIABETES_SHEET = {
    "fields": make_fields(["Weight", "Height", "Systolic", "Diastolic"])
    | {"foot_exam": Field("Diabetes, Foot Exam", ValueKind.ANSWER)},
    "drug_set": "Diabetes Drugs",
    "tests": {"rbs": "RBS", "fbs": "FBS", "hb1ac": "Hb1AC", "creatinine": "Creatinine"},
    "visits": 15,
}
VITALS_SHEET = {
    "fields": make_fields(
        [
            "Pulse",
            "Diastolic",
            "Systolic",
            "Temperature",
            "RR",
            "SPO2",
            "Height",
            "Weight",
        ]
    ),
    "visits": 10,
    "grain": "visit",
}


def build_flow_sheet(
    records: Records,
    *,
    fields: Mapping[str, Field],
    drugs: Sequence[str] = (),
    drug_set: str | None = None,
    tests: Labels = (),
    visits: int = 10,
    grain: str = "encounter",
) -> DataFrame:
    """Return one row per 'encounter' or 'visit' for each patient's latest visits, dropping rows with no values.

    Each row has the latest value of each field, the prescribed drugs in `drugs` or `drug_set`, and the latest
    non-empty result of each test ordered in that encounter or visit. A field that refers to a group is
    expanded into one column per member question found in the data.
    """
    dictionary = records.dictionary
    test_columns = map_columns_to_labels(tests)
    dictionary.look_up(
        [*[field.question for field in fields.values()], *test_columns.values()]
    )
    obs, fields = _expand_group_fields(records, fields)
    sources = [obs]
    agg_exprs = latest_values(records, fields)
    non_empty_conditions = [
        col(column).isNotNull() for column in (*fields, *test_columns)
    ]

    if drugs or drug_set:
        is_listed_drug = dictionary.is_listed(drugs, drug_set)
        prescriptions = dictionary.describe(
            get_prescriptions(records),
            "concept_id",
            where=is_listed_drug,
            how="inner",
            drug="full_name",
        )
        sources.append(prescriptions.select("encounter_id", "drug"))
        agg_exprs.append(sort_array(collect_set("drug")).alias("drugs"))
        non_empty_conditions.append(size("drugs") > 0)
    if tests:
        results = get_current_results(
            records, expr(HAS_VALUE) & dictionary.asks(*test_columns.values())
        )
        lab_results = results.join(
            exclude_voided(records.clinical_orders).select("order_id", "encounter_id"),
            "order_id",
        )
        sources.append(
            lab_results.selectExpr(
                "encounter_id", "concept_id", "result_id", "value AS result"
            )
        )
        for column, test in test_columns.items():
            agg_exprs.append(
                max_by("result", when(dictionary.asks(test), col("result_id"))).alias(
                    column
                )
            )

    encounters, keys = _get_encounters_and_keys(records, visits, grain)
    joined = allow_skew_split(union_by_name(sources).join(encounters, "encounter_id"))
    return joined.groupBy(*keys).agg(*agg_exprs).where(any_of(non_empty_conditions))


def _expand_group_fields(
    records: Records, fields: Mapping[str, Field]
) -> tuple[DataFrame, Mapping[str, Field]]:
    """Return the observations for `fields`, and the field mapping with groups expanded into their members."""
    questions = [field.question for field in fields.values()]
    groups = records.dictionary.groups_among(questions)
    if not groups:
        return get_field_observations(records, fields), fields
    obs = materialize(
        with_display_value(get_question_observations(records, questions), records)
    )
    observed_concepts = records.concept.join(
        obs.select("concept_id").distinct(), "concept_id", "left_semi"
    )
    observed_names = {
        name.lower(): name
        for (name,) in sorted(observed_concepts.select("full_name").collect())
    }
    members = [
        name
        for lower_name, name in observed_names.items()
        if lower_name not in map(str.lower, questions)
    ]
    groups_without_values = [
        group for group in groups if members and group.lower() not in observed_names
    ]
    retained_fields = {
        column: field
        for column, field in fields.items()
        if field.question not in groups_without_values
    }
    return obs, make_fields(members, ValueKind.SHOWN) | retained_fields


def _get_encounters_and_keys(
    records: Records, visits: int, grain: str
) -> tuple[DataFrame, list[str]]:
    """Return the non-voided encounters of recent visits and the grouping keys for `grain`."""
    recent_visits = get_recent_visits(records, visits)
    if grain == "encounter":
        keys = ["encounter_id", "patient_id", "encounter_datetime"]
        return (
            get_visit_encounters(records, recent_visits.select("visit_id"), *keys[1:]),
            keys,
        )
    if grain == "visit":
        keys = ["visit_id", "patient_id", "date_started"]
        return get_visit_encounters(records, recent_visits.select(*keys)), keys
    raise ValueError(f"grain must be 'encounter' or 'visit', not {grain!r}")


def build_specimen_sheet(
    records: Records,
    *,
    template: str = "Bacteriology Concept Set",
    dated_by: str = "Specimen Collection Date",
    questions: Labels | None = None,
) -> DataFrame:
    """Pivot a template's observations, grouped by patient and the date recorded for the `dated_by` question."""
    question_columns = map_columns_to_labels(
        questions or {"specimen_ids": "Specimen Id", "smear_results": "Smear Result"}
    )
    records.dictionary.look_up([template, dated_by, *question_columns.values()])
    collected_on = as_date(
        latest("value_datetime", records.dictionary.asks(dated_by))
    ).alias("collected_on")
    specimens = (
        aggregate_obs_groups(records, template, [dated_by], [collected_on])
        .where("collected_on IS NOT NULL")
        .selectExpr("obs_id AS specimen_id", "person_id", "collected_on")
    )
    # Include the parent observation in its own group so specimens with no child observations are still counted.
    is_parent = records.dictionary.asks(template)
    members = with_display_value(
        observations(records, [template, *question_columns.values()]), records
    ).select(
        when(is_parent, col("obs_id"))
        .otherwise(col("obs_group_id"))
        .alias("specimen_id"),
        is_parent.cast("int").alias("specimens"),
        "obs_id",
        "concept_id",
        "value",
    )
    joined = join_aggregate(members, specimens, "specimen_id", "inner")
    return pivot_observations(
        joined,
        records,
        ["person_id", "collected_on"],
        question_columns,
        summed=["specimens"],
    )


@job
def diabetes_flow_sheet(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build a flow sheet of diabetes observations, drugs and lab results by encounter."""
    return build_flow_sheet(Records(spark, data_dir), **DIABETES_SHEET | options)


@job
def vitals_flow_sheet(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest vital signs for each of a patient's ten most recent visits."""
    return build_flow_sheet(Records(spark, data_dir), **VITALS_SHEET | options)


@job
def specimen_flow_sheet(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build a flow sheet of each patient's bacteriology results by specimen collection date."""
    return build_specimen_sheet(Records(spark, data_dir), **options)
