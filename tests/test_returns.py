"""Test the visit, morbidity, clinic, imaging and laboratory reports against hand-computed results."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.compare import get_single_row, rows
from tests.hospital import JANUARY
from wardbook import Period
from wardbook.reports.clinics import child_welfare, chronic, eye
from wardbook.reports.diagnostics import imaging, laboratory
from wardbook.reports.morbidity import diagnoses, rollup, sheets
from wardbook.reports.visits import counts


def test_outpatient_total_excludes_inpatient_and_voided_visits(hospital):
    for visit_type in ("OPD", "OPD", "Eye", "IPD", "Camp"):
        hospital.visit(1, visit_type)
    hospital.visit(1, "OPD", voided=True)
    assert rows(counts.count_visits_by_type(hospital.records(), JANUARY)) == [
        (0, "General OPD", 2),
        (3, "Eye", 1),
        (7, "Camp", 1),
        (8, "Total OPD", 4),
        (9, "IPD", 1),
    ]


def test_coded_attribute_requires_exact_concept_id_match(hospital):
    concept_id = hospital.concept("nb2")
    for value in (
        str(concept_id),
        f"0{concept_id}",
        f" {concept_id}",
        "unknown",
        "9" * 30,
    ):
        origin = {"name": "Origin", "format": "Concept", "value": value}
        hospital.visit(
            hospital.person(
                attributes=[
                    origin | {"value": str(concept_id)},
                    origin,
                    origin | {"voided": True},
                ]
            )
        )
    assert rows(
        counts.count_by_category(hospital.records(), JANUARY, attribute="Origin")
    ) == [("OPD", None, 1, None)]


def test_diagnosis_confirmed_and_active_flags(hospital):
    encounter = hospital.contact()
    hospital.diagnosis(encounter, "plain")
    hospital.diagnosis(encounter, "presumed", certainty="Presumed")
    hospital.obs(
        encounter,
        "Diagnosis Status",
        answer="Ruled Out Diagnosis",
        group=hospital.diagnosis(encounter, "ruled out"),
    )
    hospital.obs(
        encounter,
        "Diagnosis Revised",
        answer="True",
        group=hospital.diagnosis(encounter, "revised"),
    )
    hospital.obs(
        encounter,
        "Diagnosis Revised",
        answer="False",
        group=hospital.diagnosis(encounter, "edited"),
        voided=True,
    )
    hospital.row("obs", hospital.diagnosis(encounter, "head voided"))["voided"] = True

    assert rows(
        diagnoses.list_diagnoses(hospital.records()),
        "diagnosis",
        "is_confirmed",
        "is_active",
    ) == [
        ("edited", True, False),
        ("head voided", False, True),
        ("plain", True, True),
        ("presumed", False, True),
        ("revised", False, True),
        ("ruled out", False, False),
    ]


@pytest.mark.parametrize(
    ("corrected", "expected"), [(False, (1, 0, 1)), (True, (0, 1, 1))]
)
def test_morbidity_sheet_age_filter_and_last_day_boundary(
    hospital, corrected, expected
):
    hospital.obs(hospital.contact(at="2019-01-05"), "Coded Diagnosis", answer="Measles")
    infant = hospital.person(birthdate="2018-10-01")
    hospital.obs(
        hospital.contact(infant, at="2019-01-31 09:00"),
        "Coded Diagnosis",
        answer="Measles",
    )
    report_df = sheets.build_morbidity_sheets(
        hospital.records(), [JANUARY], diagnoses=["measles"], corrected=corrected
    )
    assert rows(report_df, "day_5", "day_31", "total") == [expected]


def test_morbidity_sheets_are_built_only_for_single_calendar_months(hospital):
    hospital.concept("Measles", member_of=["Reportable Diagnoses"])
    records = hospital.records()
    non_month_periods = [
        Period("2019-01-02", "2019-01-31"),
        Period("2019-03-01", "2019-04-30"),
    ]
    assert sheets.build_morbidity_sheets(records, non_month_periods).isEmpty()
    report_df = sheets.build_morbidity_sheets(
        records, [*non_month_periods, Period.month(2019, 2)]
    )
    assert rows(report_df, "month", "diagnosis", "total") == [
        (date(2019, 2, 1), "Measles", 0)
    ]


def test_rollup_counts_diagnosis_once_per_set_and_ignores_sets_of_same_named_concepts(
    hospital,
):
    hospital.concept("Flu", member_of=["Viral", "Respiratory"])
    hospital.concept("FLU", member_of=["Elsewhere"])
    hospital.concept("VIRAL", member_of=["All"])
    hospital.concept("Respiratory", member_of=["All"])
    hospital.concept("All", member_of=["viral"])
    hospital.obs(hospital.contact(), "Coded Diagnosis", answer="Flu")
    rollup_df = rollup.roll_up_diagnoses(hospital.records(), JANUARY)
    assert rows(rollup_df) == [
        ("all", 1, 1, 1),
        ("respiratory", 1, 1, 1),
        ("viral", 1, 1, 1),
    ]


def test_register_merges_visits_with_same_start_time(hospital):
    hospital.concept("MUAC", short_name="M")
    child = hospital.person()
    for day, colour in (
        ("2019-01-01", "red"),
        ("2019-02-01", "yellow"),
        ("2019-02-01", "green"),
        ("2019-02-01", "yellow"),
    ):
        hospital.obs(hospital.contact(child, at=day), "MUAC", answer=colour)
    register_df = child_welfare.build_register(
        hospital.records(), questions=["MUAC"], today=date(2000, 6, 14)
    )
    assert rows(register_df, "encounter_date", "age", "muac") == [
        ("01/02/2019", 9, "yellow,green")
    ]


def test_indicators_can_overlap(hospital):
    for answer in ("Yes", "Yes", "No"):
        hospital.obs(hospital.contact(), "Dewormed", answer=answer)
    indicators = {
        "mine": [
            child_welfare.Indicator("Dewormed", "yes"),
            child_welfare.Indicator("dewormed"),
        ]
    }
    counts_df = child_welfare.tally_indicators(
        hospital.records(), JANUARY, indicators=indicators
    )
    assert rows(counts_df, "ordering", "answer", "observations") == [
        (1, "Yes", 2),
        (2, "No", 1),
        (2, "Yes", 2),
    ]


@pytest.mark.parametrize(("corrected", "caseload"), [(False, 0), (True, 1)])
def test_enrollment_ending_after_period_counts_only_when_corrected(
    hospital, corrected, caseload
):
    hospital.enrollment(1, "Diabetes", "2018-12-01", "2019-02-15")
    summary_df = chronic.summarize_chronic_care(
        hospital.records(), JANUARY, corrected=corrected
    )
    assert get_single_row(summary_df)["diabetes_total"] == caseload


@pytest.mark.parametrize(("corrected", "followups"), [(False, 2), (True, 1)])
def test_old_acceptance_forms_count_as_eye_follow_ups_unless_corrected(
    hospital, corrected, followups
):
    hospital.obs(hospital.contact(), "Eye Form, Purpose of Visit", answer="Followup")
    hospital.obs(hospital.contact(at="2018-03-01"), "Eye PMT/Acceptance form")
    summary_df = eye.summarize_eye_clinic(
        hospital.records(), JANUARY, corrected=corrected
    )
    assert rows(summary_df, "ordering", "total") == [
        (1, followups),
        (2, followups),
        (4, 0),
        (5, 0),
    ]


def test_site_vocabulary_overrides_concept_and_set_names(hospital):
    hospital.concept("Cataract", member_of=["Chapter VII"])
    hospital.obs(hospital.contact(), "Small eye operation")
    hospital.obs(hospital.contact(), "Coded Diagnosis", answer="Cataract")
    data_dir = hospital.data_dir()
    vocabulary = {
        "Eye, Minor Surgeries": "small eye operation",
        "diseases of the eye": "Chapter VII",
    }
    Path(data_dir, "vocabulary.json").write_text(json.dumps(vocabulary))
    summary_df = eye.eye_clinic_summary(hospital.spark, data_dir)
    assert rows(summary_df, "ordering", "total") == [(2, 0), (4, 1), (5, 1)]


def test_imaging_patients_are_deduplicated_per_date_and_summed_across_months(hospital):
    patient = hospital.person()
    for day in ("2019-01-05", "2019-01-05", "2019-02-05"):
        hospital.order(
            hospital.contact(patient, at=day), "Chest view", "Radiology Order"
        )
    hospital.order(
        hospital.contact(patient),
        "Chest view",
        "Radiology Order",
        "DISCONTINUE",
        previous=None,
    )
    report_df = imaging.count_patients_by_day(
        hospital.records(), Period("2019-01-01", "2019-02-28")
    )
    assert rows(report_df, "order_type", "day_5", "day_10") == [
        ("Radiology Order", 2, 0)
    ]


@pytest.mark.parametrize(("corrected", "cases"), [(False, 1), (True, 0)])
def test_cancellation_counts_as_ultrasound_case_unless_corrected(
    hospital, corrected, cases
):
    hospital.concept("Liver scan", short_name="Liver", member_of=["USG"])
    encounter = hospital.contact()
    hospital.order(
        encounter,
        "Liver scan",
        "USG Order",
        "DISCONTINUE",
        hospital.order(encounter, "Liver scan", "USG Order"),
    )
    report_df = imaging.count_ultrasound_cases(
        hospital.records(), JANUARY, corrected=corrected
    )
    assert rows(report_df) == [
        (1, "Liver", cases, 0, cases),
        (2, "Grand Total Patient Scanned", None, None, cases),
    ]


def test_study_in_two_regions_counts_twice(hospital):
    hospital.concept(
        "Trunk view", member_of=["Radiology", "CHEST", "Abdomen", "Abdomen"]
    )
    hospital.order(hospital.contact(), "Trunk view", "Radiology Order")
    report_df = imaging.count_xrays_by_region(hospital.records(), JANUARY)
    assert rows(report_df) == [
        (1, "Chest/Lungs", 1),
        (4, "Abdomen", 1),
        (14, "Total cases", 2),
    ]


@pytest.mark.parametrize(
    ("corrected", "expected"), [(False, (3, 2, 1)), (True, (3, 1, 2))]
)
def test_positive_and_negative_lab_result_counts(hospital, corrected, expected):
    hospital.concept(
        "Malaria smear",
        lab_test={"section": "Blood", "is_active": "Y", "result_types": ["D"]},
    )
    for value, abnormal in (("no", False), ("no", False), ("yes", True), ("", False)):
        hospital.result("Malaria smear", value, result_type="D", abnormal=abnormal)
    report_df = laboratory.count_results_per_test(
        hospital.records(), JANUARY, corrected=corrected
    )
    assert rows(report_df, "total_count", "positive", "negative") == [expected]
