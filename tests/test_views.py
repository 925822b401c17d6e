"""Tests for chart views and observation group expansion, using hand-computed expected rows."""

import json
from datetime import datetime

import pytest

from tests.compare import get_single_row, rows
from tests.hospital import JANUARY
from wardbook.charts.grouped_sheets import GroupedSheet
from wardbook.clinical.observations import make_fields
from wardbook.plans.options import CatalogError
from wardbook.plans.report_types import build_plan


@pytest.fixture
def vitals(hospital):
    """Add a Vitals form (pulse, nested blood pressure, voided subgroup) and an ungrouped systolic reading."""
    encounter_id = hospital.contact()
    form_id = hospital.obs(encounter_id, "Vitals")
    hospital.obs(encounter_id, "Pulse", 70, group=form_id)
    pressure_group_id = hospital.obs(encounter_id, "Blood Pressure", group=form_id)
    for value, voided in ((120, False), (999, True)):
        systolic_group_id = hospital.obs(
            encounter_id, "Systolic Data", group=pressure_group_id, voided=voided
        )
        hospital.obs(encounter_id, "Systolic", value, group=systolic_group_id)
    hospital.obs(encounter_id, "Systolic", 555)
    return hospital


def test_crosstab_expands_groups_to_members(vitals):
    obs_report = {
        "type": "observations",
        "config": {"conceptNamesToFilter": ["Systolic Data", "Blood Pressure"]},
    }
    grouping = {
        "rowGroups": ["Gender"],
        "columnGroups": ["Concept Name", "value"],
        "distinctGroups": ["identifier"],
    }
    crosstab_plan = build_plan(
        {"type": "aggregation", "config": {"report": obs_report} | grouping}
    )
    assert rows(build_plan(obs_report).report(vitals.records(), JANUARY), "value") == [
        ("120.00",)
    ]
    crosstab_df = crosstab_plan.report(vitals.records(), JANUARY)
    assert get_single_row(crosstab_df) == {
        "is_total": False,
        "gender": "F",
        "Systolic / 120.00": 1,
    }


def test_series_and_flow_sheets_expand_groups_to_members(vitals):
    series_df = vitals.run("observation_series", questions=["Systolic Data"])
    assert rows(series_df, "question", "readings") == [("Systolic", [120])]
    flow_sheet_df = vitals.run(
        "vitals_flow_sheet", fields=make_fields(["Vitals"])
    ).drop("date_started")
    assert get_single_row(flow_sheet_df) == {
        "visit_id": 1,
        "patient_id": 1,
        "pulse": "70.00",
        "systolic": "120.00",
    }


def test_template_sheet_includes_field_nested_five_levels_deep(hospital):
    encounter_id, group_id = hospital.contact(), None
    for question in ("Vitals", "One", "Two", "Three", "Four"):
        group_id = hospital.obs(encounter_id, question, group=group_id)
    hospital.obs(encounter_id, "Pulse", 70, group=group_id)
    assert rows(hospital.run("vitals_template_sheet"), "cells") == [
        ([("Pulse", "70.00")],)
    ]


def test_group_member_coverage(vitals):
    vitals.obs(None, "Vitals")
    vitals.obs(None, "Pulse", 70, group=1, at="2021-01-01", person_id=2)
    cyclic_obs_id = vitals.obs(None, "Loop", 1)
    vitals.row("obs", cyclic_obs_id)["obs_group_id"] = vitals.obs(
        None, "Back", 2, group=cyclic_obs_id, at="2018-01-01"
    )
    assert rows(
        vitals.run("group_member_coverage").drop(
            "group_concept_id", "member_concept_id"
        )
    ) == [
        ("Blood Pressure", "Systolic", 1, 1, 1, 1, 1),
        ("Loop", "Back", 1, 1, 1, 1, 1),
        ("Systolic Data", "Systolic", 1, 1, 1, 1, 1),
        ("Vitals", "Pulse", 2, 1, 2, 2, 1),
        ("Vitals", "Systolic", 2, 1, 1, 1, 1),
    ]
    assert rows(
        vitals.run("group_member_coverage", groups=["loop"]), "member_name"
    ) == [("Back",)]


def test_coverage_handles_out_of_period_parents_duplicate_ids_and_nulls(hospital):
    form_id = hospital.obs(None, "Form", group=999)
    earlier_group_id = hospital.obs(
        None, "Section", "note", group=form_id, at="2018-01-01"
    )
    undated_group_id = hospital.obs(
        None, "Part", group=earlier_group_id, obs_datetime=None
    )
    pulse_obs_id = hospital.obs(None, "Pulse", 70, group=undated_group_id)
    hospital.obs(
        None, "Pulse", 71, group=undated_group_id, obs_id=pulse_obs_id, person_id=None
    )
    hospital.obs(None, "Pulse", 72, group=undated_group_id, obs_id=None)
    hospital.obs(None, "Twin", obs_id=form_id)
    hospital.obs(None, "Form", obs_id=None)
    hospital.obs(None, "Pulse", 73, group=hospital.obs(None, "Form"), voided=True)
    hospital.obs(None, "Pulse", 74, group=hospital.obs(None, "Form", concept_id=None))
    assert rows(
        hospital.run("group_member_coverage").drop(
            "group_concept_id", "member_concept_id"
        )
    ) == [
        ("Form", "Pulse", 3, 1, 1, 1, 2),
        ("Form", "Section", 3, 1, 1, 1, 1),
        ("Twin", "Pulse", 1, 1, 1, 1, 2),
        ("Twin", "Section", 1, 1, 1, 1, 1),
    ]


def test_observation_panels(vitals):
    for question, value in (("Weight", 60), ("WEIGHT", 61), ("Weight", None)):
        vitals.obs(1, question, value)
    vitals.visit(1, started="2019-02-01")
    vitals.obs(vitals.contact(1, at="2018-01-01"), "Height", 170)
    assert rows(
        vitals.run("observation_panels"),
        "panel",
        "head_id",
        "obs_id",
        "question",
        "value",
    ) == [
        ("Nutritional Values", 10, 10, "WEIGHT", "61.00"),
        ("Vitals", 1, 2, "Pulse", "70.00"),
        ("Vitals", 1, 5, "Systolic", "120.00"),
    ]


def test_lab_results_by_accession(hospital):
    visit_id = hospital.visit(hospital.person())
    samples = [
        (7, "01-12", "9", True),
        (7, "01-10", "", None),
        (8, "01-11", "4", False),
        (9, "01-11", "5", False),
    ]
    for accession_id, day, value, abnormal in samples:
        accession_fields = {
            "accession_id": accession_id,
            "accession_time": f"2019-{day}",
        }
        hospital.result(
            "MCH",
            value,
            visit_id=visit_id,
            abnormal=abnormal,
            patient_id=5,
            **accession_fields,
        )
    for saved_at, saved_visit_id in (("2019-01-10", visit_id), ("2019-01-11", None)):
        hospital.result("MCH", "moved", saved_at, result_id=50, visit_id=saved_visit_id)

    def get_view_rows(**options):
        view_df = hospital.run("lab_results_by_accession", **options).drop(
            "visit_id", "accession_time"
        )
        return rows(view_df.withColumn("results", view_df.results.value))

    assert get_view_rows() == [
        (7, 1, True, False, 1, ["9", ""]),
        (8, 1, False, False, 0, ["4"]),
        (9, 1, False, True, 0, ["5"]),
    ]
    assert get_view_rows(show_normal=False, first=1, last=1) == [
        (7, 1, True, False, 1, ["9", ""]),
        (9, 1, False, True, 0, []),
    ]


def test_patient_diagnosis_list(hospital):
    jan_encounter_id = hospital.contact(hospital.person())
    mar_encounter_id = hospital.contact(1, at="2019-03-01")
    hospital.obs(
        jan_encounter_id,
        "Diagnosis order",
        answer="Primary",
        group=hospital.diagnosis(jan_encounter_id, "Gout"),
    )
    latest_diagnosis_id = hospital.diagnosis(mar_encounter_id, "Gout", "Presumed")
    hospital.obs(
        mar_encounter_id,
        "Any status",
        answer="Ruled Out Diagnosis",
        group=latest_diagnosis_id,
    )
    hospital.obs(
        mar_encounter_id,
        "Diagnosis Revised",
        answer="True",
        group=hospital.diagnosis(mar_encounter_id, "Gout"),
    )
    non_coded_diagnosis_id = hospital.obs(mar_encounter_id, "Visit Diagnoses")
    hospital.obs(
        mar_encounter_id,
        "Diagnosis order",
        answer="Secondary",
        group=non_coded_diagnosis_id,
    )
    for text in ("Gout", " "):
        hospital.obs(
            mar_encounter_id, "Non-coded Diagnosis", text, group=non_coded_diagnosis_id
        )
    january = datetime(2019, 1, 10, 9)
    march = datetime(2019, 3, 1)
    assert rows(hospital.run("patient_diagnosis_list")) == [
        (
            1,
            "Gout",
            False,
            1,
            march,
            march,
            non_coded_diagnosis_id,
            "Secondary",
            None,
            False,
        ),
        (
            1,
            "Gout",
            True,
            2,
            january,
            march,
            latest_diagnosis_id,
            None,
            "Presumed",
            True,
        ),
    ]


def test_obs_to_obs_sheet(hospital, tmp_path):
    patient_id = hospital.person()
    same_score_answers = [
        {"Pain Score": 3, "Pulse": 80, "Note": "a"},
        {"Pain Score": 3, "Pulse": 70},
    ]
    for answers in (*same_score_answers, {"Pain Score": 5}, {"Pulse": 1}):
        encounter_id = hospital.contact(patient_id)
        for question, value in answers.items():
            hospital.obs(encounter_id, question, value, form_name="Test Form")
        specimen_group_id = hospital.obs(encounter_id, "Bacteriology Concept Set")
        hospital.obs(
            None,
            "Specimen Collection Date",
            group=specimen_group_id,
            value_datetime="2019-01-05",
        )
        hospital.obs(None, "Specimen Id", f"S{encounter_id}", group=specimen_group_id)
    assert rows(hospital.run("obs_to_obs_sheet", output=tmp_path)) == [
        (
            "Bacteriology Concept Set",
            1,
            "2019-01-05 00:00:00",
            1,
            [("Specimen Id", "S4")],
        ),
        ("Test Form", 1, "3.00", 2, [("Note", "a"), ("Pulse", "80.00,70.00")]),
        ("Test Form", 1, "5.00", 1, []),
    ]
    assert hospital.spark.read.parquet(f"{tmp_path}/test_form").columns[3:] == [
        "Note",
        "Pulse",
    ]
    note_sheet = GroupedSheet("Note", form_names=["Test Form"], questions=["Pulse"])
    assert rows(hospital.run("obs_to_obs_sheet", sheets=[note_sheet])) == [
        ("Test Form", 1, "a", 1, [("Pulse", "80.00")])
    ]


def test_discharge_summary_sections_follow_layout_config(hospital, tmp_path):
    patient_id = hospital.person(
        attributes=[{"name": "class", "value": "B"}], addresses=[{"address2": "Lane"}]
    )
    admission_id = hospital.encounter(hospital.visit(patient_id, "IPD"), "ADMISSION")
    weights = [("Weight", 60), ("WEIGHT", 58), ("Weight", None)]
    for question, value in (*weights, ("Other Notes", "x"), ("Other Notes", " ")):
        hospital.obs(admission_id, question, value)
    hospital.obs(hospital.contact(patient_id), "Weight", 99)
    recorded_at = datetime(2019, 1, 10, 9)
    assert rows(hospital.run("discharge_summary_sections")) == [
        (1, "at_admission", 2, "Weight", "60.00", recorded_at),
        (1, "at_discharge", 3, "Weight", "58.00", recorded_at),
        (1, "notes", 5, "Other Notes", " ", recorded_at),
        (1, "patient", 0, "address2", "Lane", None),
        (1, "patient", 0, "class", "B", None),
    ]
    layout_path = tmp_path / "layout.json"
    section = {"displayOrder": 1, "questions": ["other notes"], "scope": "initial"}
    layout_path.write_text(json.dumps({"mine": section}))
    custom_sections_df = hospital.run("discharge_summary_sections", layout=layout_path)
    assert rows(custom_sections_df) == [(1, "mine", 1, "other notes", "x", recorded_at)]
    layout_path.write_text(
        json.dumps({"mine": section | {"addressFields": ["planet"]}})
    )
    with pytest.raises(CatalogError, match="address fields"):
        hospital.run("discharge_summary_sections", layout=layout_path)
